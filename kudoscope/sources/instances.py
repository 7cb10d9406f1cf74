"""Configuration of the server instances that requests are sent to."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

_MAX_INSTANCES = 10_000


@dataclass(frozen=True)
class Instance:
    """A server instance. `my_userid` and `list_id` identify the owner's account and list on it."""

    name: str
    is_home: bool = False
    my_userid: str | None = None
    list_id: str | None = None


def load_instances(config_df: DataFrame) -> list[Instance]:
    """Collect the manually maintained config table, whose rows become literals in query plans."""
    instances_df = config_df.select(
        "instance", "is_home", "my_userid", "target_list_id"
    )
    rows = instances_df.take(_MAX_INSTANCES + 1)
    if len(rows) > _MAX_INSTANCES:
        raise ValueError(
            f"the configuration lists more than {_MAX_INSTANCES} instances"
        )
    return [Instance(*row) for row in rows]


def get_home_account_ids(instances: list[Instance]) -> list[str]:
    """Return the owner's distinct account IDs on the home instances, sorted."""
    return sorted(
        {instance.my_userid for instance in instances if instance.is_home} - {None}
    )
