"""Username history and collisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope.operators.sequences import (
    assign_range_blocks,
    with_next,
    with_position,
    with_previous,
)
from kudoscope.plans.facts import exclude_users
from kudoscope.plans.leaderboard import with_user_totals
from kudoscope.plans.responses import flatten_reactions, parse_reaction_pages
from kudoscope.scratch import materialize


def user_name_history(responses: DataFrame, home_host: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's name and host from the reaction polls.

    Highly active users appear in many polls, so observations are split into range blocks to
    limit skew.
    """
    observations = (
        flatten_reactions(parse_reaction_pages(responses), home_host)
        .dropna(subset=["userid", "username", "fetched_at"])
        .groupBy("userid", F.col("fetched_at").alias("valid_from"))
        .agg(F.min(F.struct("username", "host")).alias("handle"))
    )
    blocks = assign_range_blocks(observations, "userid", "valid_from")
    lagged = with_previous(blocks, "userid", "valid_from", "handle", "previous")
    periods = materialize(
        lagged.filter(~F.col("handle").eqNullSafe(F.col("previous"))).drop("previous")
    )
    periods = with_next(periods, "userid", "valid_from", "valid_from", "valid_to")
    return with_position(periods, "userid", ["valid_from"], "version").select(
        "userid", F.col("version").cast("int"), "handle.*", "valid_from", "valid_to"
    )


def name_collisions(reactions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Find usernames whose chart totals are misleading because of shared names or renames.

    `own_num` counts the reactions made under the name, and `bar_num` is the total its bar shows.
    """
    handles = reactions.groupBy("userid", "username", "host").agg(
        F.count("noteid").alias("num")
    )
    handles = materialize(exclude_users(handles, excluded))
    name_totals = handles.groupBy("username").agg(
        F.count_distinct("host").alias("hosts"), F.sum("num").alias("own_num")
    )
    chart_totals = (
        with_user_totals(
            handles.groupBy("userid", "username").agg(F.sum("num").alias("num"))
        )
        .groupBy("username")
        .agg(F.count("*").alias("users"), F.sum("num").alias("bar_num"))
    )
    return (
        chart_totals.join(name_totals, "username")
        .filter((F.col("users") > 1) | (F.col("bar_num") > F.col("own_num")))
        .select("username", "users", "hosts", "own_num", "bar_num")
    )
