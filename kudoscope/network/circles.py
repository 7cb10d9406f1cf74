"""Social graph analysis: reciprocity, influence, k-cores, reachability and communities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope.operators import graphs
from kudoscope.operators.communities import bipartite_communities
from kudoscope.operators.joins import prefilter, split_join
from kudoscope.plans import facts
from kudoscope.plans.follows import filter_above_threshold

# Users and notes are nodes in the same graph, so their ids are prefixed to avoid collisions.
_USER_MARK, _NOTE_MARK = "u", "n"


def mutual_accounts(notes: DataFrame, reactions: DataFrame) -> DataFrame:
    """Return pairs of accounts that react to each other. `balance` is 1 if they do so equally."""
    endpoints = ("userid", "accountid")
    is_forward = F.col("userid") < F.col("accountid")
    authors = notes.select(F.col("accountid").alias("userid")).distinct()
    return (
        facts.build_reaction_edges(notes, prefilter(reactions, authors, "userid"))
        .groupBy(
            F.least(*endpoints).alias("account_a"),
            F.greatest(*endpoints).alias("account_b"),
        )
        .agg(
            F.sum(F.when(is_forward, F.col("num"))).alias("a_to_b"),
            F.sum(F.when(~is_forward, F.col("num"))).alias("b_to_a"),
        )
        .dropna()
        .withColumn(
            "balance", F.least("a_to_b", "b_to_a") / F.greatest("a_to_b", "b_to_a")
        )
    )


def account_influence(
    notes: DataFrame, reactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return `(userid, score)` from PageRank on user-to-account edges weighted by reaction count."""
    edges = facts.build_reaction_edges(notes, reactions).select(
        "userid", "accountid", "num"
    )
    scores = graphs.pagerank(edges.toDF("src", "dst", "weight"), iterations, damping)
    return scores.withColumnRenamed("node", "userid")


def core_audience(
    reactions: DataFrame, excluded: DataFrame, threshold: int
) -> DataFrame:
    """Return the users in the k-core of the user-note graph, where k is `threshold + 1`.

    Users and notes with `threshold` reactions or fewer are pruned repeatedly until none remain.
    """
    edges = facts.distinct_reactions(facts.exclude_users(reactions, excluded)).select(
        F.concat(F.lit(_USER_MARK), "userid").alias("src"),
        F.concat(F.lit(_NOTE_MARK), "noteid").alias("dst"),
    )
    core = graphs.core_degrees(edges, min_degree=threshold + 1)
    return core.filter(F.col("node").startswith(_USER_MARK)).select(
        F.substr("node", F.lit(len(_USER_MARK) + 1)).alias("userid"),
        F.col("degree").alias("core_reactions"),
        F.col("initial_degree").alias("all_reactions"),
    )


def audience_hops(
    notes: DataFrame, reactions: DataFrame, start_ids: Sequence[str], threshold: int
) -> DataFrame:
    """Return hop distances from `start_ids`, following edges from accounts to frequent reactors.

    A frequent reactor has reacted to more than `threshold` notes of the account in `via`.
    """
    frequent_edges = filter_above_threshold(
        facts.build_reaction_edges(notes, reactions), threshold
    )
    ids = F.lit(sorted(set(start_ids))).cast("array<string>")
    start_nodes = notes.sparkSession.tvf.explode(ids).toDF("node")
    hops = graphs.shortest_hops(
        frequent_edges.select("accountid", "userid").toDF("src", "dst"), start_nodes
    )
    return hops.withColumnRenamed("node", "userid")


def detect_communities(reaction_edges: DataFrame) -> DataFrame:
    """Run `bipartite_communities` on users and the accounts that they react to.

    Edge weights are log-scaled reaction counts, so that a few very active users do not dominate
    an account's community assignment.
    """
    edges = reaction_edges.select("userid", "accountid", F.floor(100 * F.log1p("num")))
    return bipartite_communities(edges.toDF("member", "hub", "weight"))


def reactor_communities(notes: DataFrame, reactions: DataFrame) -> DataFrame:
    """Group users who react to the same accounts, as a basis for themed lists.

    Returns one row per user who reacted to someone else's note. `community_id` is the id of the
    community's seed account, and `loyalty` is the fraction of the user's total edge weight that
    falls within the community.
    """
    members = detect_communities(facts.build_reaction_edges(notes, reactions))
    sizes = members.groupBy("community").agg(F.count("*").alias("community_size"))
    return split_join(members, sizes, "community").select(
        F.col("member").alias("userid"),
        F.col("community").alias("community_id"),
        "community_size",
        (F.col("inside") / F.col("volume")).alias("loyalty"),
    )
