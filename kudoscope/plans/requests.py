"""Build the API requests that the sender makes for selected users.

User IDs are passed to every instance unchanged; the sender is responsible for resolving them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope.sources.instances import Instance
from kudoscope.sources.outbox import FOLLOW, LIST_ADD

# API endpoint for each action.
ENDPOINTS = {FOLLOW: "following/create", LIST_ADD: "users/lists/push"}


def explode_by_instance(users: DataFrame, instances: Sequence[Instance]) -> DataFrame:
    """Replicate each row per instance, adding its name as `instance`. Exploding avoids a join."""
    names = F.lit([instance.name for instance in instances]).cast("array<string>")
    return users.withColumn("instance", F.explode(names))


def _build_requests(
    users: DataFrame, instances: Sequence[Instance], action: str
) -> DataFrame:
    constants = {"action": F.lit(action), "endpoint": F.lit(ENDPOINTS[action])}
    return explode_by_instance(users, instances).withColumns(constants)


def follow_requests(users: DataFrame, instances: Sequence[Instance]) -> DataFrame:
    """Build one follow request per row of `users` and instance."""
    return _build_requests(users, instances, FOLLOW).withColumn(
        "list_id", F.lit(None).cast("string")
    )


def list_requests(members: DataFrame, instances: Sequence[Instance]) -> DataFrame:
    """Build one list request per row of `members` and home instance, using the row's `list_id`."""
    return _build_requests(
        members, [instance for instance in instances if instance.is_home], LIST_ADD
    )


def build_home_list_requests(
    users: DataFrame, instances: Sequence[Instance]
) -> DataFrame:
    """Build requests like `list_requests`, using each home instance's configured list."""
    names = F.lit([instance.name for instance in instances]).cast("array<string>")
    list_ids = F.lit([instance.list_id for instance in instances]).cast("array<string>")
    list_id = F.map_from_arrays(names, list_ids)[F.col("instance")]
    return list_requests(users, instances).withColumn("list_id", list_id)
