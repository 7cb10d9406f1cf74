"""Account recommendations based on community popularity.

Users are clustered into communities using all their reaction edges. Each community has a popularity
ranking (`chart`) that orders accounts by how many of its members react to them. Candidates come
from the user's community ranking first, with the global ranking as a fallback.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope.network.circles import detect_communities
from kudoscope.operators.joins import prefilter, split_join
from kudoscope.operators.partitions import task_count
from kudoscope.operators.ranking import top_per_group
from kudoscope.operators.sequences import (
    explode_count,
    assign_range_blocks,
    with_position,
)
from kudoscope.plans.facts import build_reaction_edges
from kudoscope.scratch import materialize

# Community ranking keys are prefixed so that they cannot collide with the global ranking key.
_COMMUNITY, _OVERALL = "community ", "overall"


def recommend_accounts(
    notes: DataFrame, reactions: DataFrame, before: datetime, k: int = 5
) -> DataFrame:
    """Return `(userid, position, accountid)` for the top `k` accounts each user has not reacted to.

    Only notes earlier than `before` are used. The result is the exact top `k` over all accounts:
    a user with `n` edges excludes at most `n + 1` entries of a ranking, including their own account,
    so the top `n + 1 + k` entries of each ranking suffice. Cost is linear in the number of edges.
    """
    past_notes = notes.filter(F.col("timestamp") < F.lit(before))
    edges = materialize(
        build_reaction_edges(past_notes, prefilter(reactions, past_notes, "noteid"))
    )
    ranking_keys = F.array(F.concat(F.lit(_COMMUNITY), "community"), F.lit(_OVERALL))
    depths = edges.groupBy("userid").agg((F.count("*") + 1 + k).alias("depth"))
    memberships = materialize(
        detect_communities(edges)
        .withColumnRenamed("member", "userid")
        .join(depths, "userid")
        .select("userid", "depth", F.explode(ranking_keys).alias("chart"))
    )
    tasks = task_count(
        notes.sparkSession, memberships.agg(F.sum("depth")).first()[0] or 0
    )
    pair_keys = ["userid", "accountid"]
    candidates = (
        _lookup_candidates(
            memberships, _build_popularity_rankings(edges, memberships), tasks
        )
        .filter(F.col("accountid") != F.col("userid"))
        .select(*pair_keys, "rank", (F.col("chart") != _OVERALL).alias("in_community"))
        # Existing edges are unioned in with a null rank, which flags the account for exclusion.
        .unionByName(edges.select(pair_keys), allowMissingColumns=True)
        .repartition(tasks, *pair_keys)
        .groupBy(pair_keys)
        .agg(
            F.min(F.when(F.col("in_community"), F.col("rank"))).alias("community_rank"),
            F.min("rank").alias("rank"),
            F.bool_or(F.isnull("rank")).alias("is_contact"),
        )
        .filter(~F.col("is_contact"))
    )
    top_k = top_per_group(
        candidates, ["userid"], [F.asc_nulls_last("community_rank"), "rank"], k
    )
    return top_k.select("userid", "position", "accountid")


def _lookup_candidates(
    memberships: DataFrame, rankings: DataFrame, tasks: int
) -> DataFrame:
    """Return `(userid, chart, rank, accountid)` for the top `depth` entries of each user's rankings.

    Every user joins to the top of the global ranking. To avoid skew, users are hashed into shards
    and each ranking is replicated per shard, up to the maximum depth that the shard needs.
    """
    memberships = memberships.withColumn(
        "shard", F.pmod(F.xxhash64("userid"), F.lit(tasks))
    )
    shards = memberships.groupBy("chart", "shard").agg(F.max("depth").alias("depth"))
    user_ranks, shard_ranks = (
        explode_count(df, F.col("depth"), "rank") for df in (memberships, shards)
    )
    join_keys = ["chart", "shard", "rank"]
    # Spark's size estimate ignores the explode, so force a sort-merge join to prevent a broadcast.
    entries = split_join(shard_ranks, rankings.hint("merge"), ["chart", "rank"])
    return (
        user_ranks.repartition(tasks, *join_keys)
        .join(entries.repartition(tasks, *join_keys).hint("merge"), join_keys)
        .select("userid", "chart", "rank", "accountid")
    )


def _build_popularity_rankings(edges: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return `(chart, rank, accountid)`, ranking accounts by how many members react to them."""
    votes = (
        split_join(edges, memberships, "userid")
        .groupBy("chart", "accountid")
        .agg(F.count("*").alias("votes"))
    )
    order = [F.desc("votes"), "accountid"]
    ranked = with_position(
        assign_range_blocks(votes, "chart", *order), "chart", order, "rank"
    )
    return ranked.select("chart", "rank", "accountid")
