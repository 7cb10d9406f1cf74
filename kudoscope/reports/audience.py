"""Audience reports: reactions by user and by host."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kudoscope.operators.joins import split_join
from kudoscope.operators.partitions import task_count
from kudoscope.operators.ranking import top_per_group
from kudoscope.operators.sequences import with_running_sums
from kudoscope.plans import facts
from kudoscope.plans.leaderboard import count_by_user
from kudoscope.scratch import materialize

# Spark SQL for `Warehouse.sql`. Reactions to unknown notes are kept, under a null account.
REACTIONS_PER_ACCOUNT_FROM_HOST_SQL = """
    SELECT n.accountid,
           sum(r.copies * coalesce(n.copies, 1)) AS reactions,
           count(DISTINCT r.noteid) AS notes,
           count(DISTINCT r.userid) AS users
    FROM (
        SELECT noteid, userid, count(*) AS copies FROM reactionlist WHERE host = :host GROUP BY ALL
    ) AS r
    LEFT JOIN (
        SELECT noteid, accountid, count(*) AS copies FROM notelist GROUP BY ALL
    ) AS n ON n.noteid = r.noteid
    GROUP BY n.accountid
"""


def account_top_reactors(
    notes: DataFrame, reactions: DataFrame, excluded: DataFrame, k: int = 10
) -> DataFrame:
    """Return each account's top `k` reactors and the fraction of its notes each reacted to."""
    audiences = facts.build_account_audiences(
        notes, facts.exclude_users(reactions, excluded)
    )
    coverage = (F.col("num") / F.col("notes")).alias("coverage")
    return (
        top_per_group(audiences, ["accountid"], [F.desc("num"), "userid"], k)
        .join(facts.count_notes_per_account(notes), "accountid")
        .select("accountid", "position", "userid", "num", coverage)
    )


def host_breakdown(
    reactions: DataFrame, excluded: DataFrame, home_host: str
) -> DataFrame:
    """Count reactions, users and notes per host, per origin (`home` or `remote`) and overall.

    User and note IDs are deduplicated per host. For each ID, one row is flagged to count toward
    each origin and one toward the total, so the rollup gets distinct counts by summing host counts.
    """
    counted_reactions = facts.counted_reactions(reactions, excluded)
    origin = F.when(F.col("host") == home_host, "home").otherwise("remote")
    id_map = F.create_map(F.lit(True), "userid", F.lit(False), "noteid")
    is_user = F.col("is_user")
    prev_origin = F.col("previous")
    ids_by_host = (
        counted_reactions.select("host", F.explode(id_map).alias("is_user", "id"))
        .groupBy("host", "is_user", "id")
        .agg(F.count_if(is_user).alias("reactions"))
        .repartition(
            task_count(reactions.sparkSession, reactions.count()), "is_user", "id"
        )
        .withColumn("origin", origin)
    )
    id_window = Window.partitionBy("is_user", "id").orderBy("origin")
    # Rollup levels are 0 (host), 1 (origin) and 2 (all). A row counts in levels up to its `reach`.
    max_level = (
        F.when(prev_origin.isNull(), 2)
        .when(prev_origin != F.col("origin"), 1)
        .otherwise(0)
    )
    host_counts = (
        ids_by_host.withColumn("previous", F.lag("origin").over(id_window))
        .groupBy("origin", "host", "is_user", max_level.alias("reach"))
        .agg(F.sum("reactions").alias("reactions"), F.count("*").alias("ids"))
    )
    level_index = F.col("height")
    id_count = F.when(level_index <= F.col("reach"), F.col("ids")).otherwise(0)
    rollup = materialize(
        host_counts.select(
            "*", F.posexplode(F.lit(["host", "origin", "all"])).alias("height", "level")
        )
        .groupBy(
            "level",
            F.when(level_index < 2, F.col("origin")).alias("origin"),
            F.when(level_index < 1, F.col("host")).alias("host"),
        )
        .agg(
            F.sum("reactions").alias("reactions"),
            F.sum(F.when(is_user, id_count)).alias("users"),
            F.sum(F.when(~is_user, id_count)).alias("notes"),
        )
    )
    return rollup.withColumn(
        "share", F.col("reactions") / rollup.agg(F.max("reactions")).scalar()
    )


def reactor_ranking(reactions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Rank all users by reaction count, with their share and cumulative share of reactions.

    `position` breaks ties by user ID, and `rank` is the same for equal counts.
    """
    counts = count_by_user(facts.counted_reactions(reactions, excluded))
    ranked, totals = with_running_sums(
        counts, [F.desc("num"), "userid"], position=F.lit(1), so_far=F.col("num")
    )
    ranks = ranked.groupBy("num").agg(F.min("position").alias("rank"))
    total = F.lit(totals["so_far"])
    return split_join(ranked, ranks, "num").select(
        "userid",
        "num",
        "position",
        "rank",
        F.try_divide("num", total).alias("share"),
        F.try_divide("so_far", total).alias("running_share"),
    )
