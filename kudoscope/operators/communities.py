"""Community detection in a weighted bipartite graph of members and hubs.

The objective is bipartite modularity (Barber, "Modularity and community detection in bipartite
networks", 2007): the intra-community weight in excess of that expected from the nodes' weighted
degrees. The expected term stops a hub connected to every member from collapsing the graph into one
community. All nodes on one side can be reassigned independently and in parallel, so modularity
never decreases.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudoscope.operators.joins import split_join
from kudoscope.scratch import materialize


def bipartite_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return `(member, community, inside, volume)` from distinct `(member, hub, weight)` edges.

    Weights must be positive integers, so that sums do not depend on row order. A community is
    labelled by its seed hub. `inside` is the member's intra-community weight and `volume` is its
    weighted degree. Iteration stops once modularity improves by less than `min_gain`, which is
    guaranteed because modularity cannot exceed 1.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    edges = materialize(edges)
    hubs = materialize(
        _weighted_degrees(edges, "hub").withColumn("community", F.col("hub"))
    )
    total_weight = float(hubs.agg(F.sum("volume")).first()[0] or 1)
    edges = materialize(
        split_join(edges, _weighted_degrees(edges, "member"), "member"),
        supersedes=edges,
    )

    members = None
    hub_edges = None
    modularity = -math.inf
    while True:
        members = materialize(
            _assign_members(edges, hubs, total_weight), supersedes=members
        )
        previous_modularity = modularity
        modularity = -(members.agg(F.sum("shortfall")).first()[0] or 0.0) / total_weight
        if modularity - previous_modularity < min_gain:
            return members.select("member", "community", "inside", "volume")
        hub_edges = materialize(
            split_join(edges, members.select("member", "community"), "member")
            .groupBy("hub", "community")
            .agg(F.sum("weight").alias("weight")),
            supersedes=hub_edges,
        )
        hubs = materialize(_assign_hubs(hub_edges, hubs, total_weight), supersedes=hubs)
        hubs = materialize(
            _merge_communities(hubs, hub_edges, total_weight), supersedes=hubs
        )


def _weighted_degrees(
    edges: DataFrame, node_col: str, output_col: str = "volume"
) -> DataFrame:
    return edges.groupBy(node_col).agg(F.sum("weight").alias(output_col))


def _expected_weight(
    volume_col: str, other_volume_col: str, total_weight: float
) -> Column:
    return F.col(volume_col) / total_weight * F.col(other_volume_col)


def _best_communities(
    candidates: DataFrame, node_col: str, total_weight: float
) -> DataFrame:
    """Select the community that maximises observed minus expected weight for each node."""
    cost = (_expected_weight("volume", "pull", total_weight) - F.col("weight")).alias(
        "shortfall"
    )
    assignment = F.struct(cost, "community", F.col("weight").alias("inside"), "volume")
    return (
        candidates.groupBy(node_col)
        .agg(F.min(assignment).alias("best"))
        .select(node_col, "best.*")
    )


def _assign_members(
    edges: DataFrame, hubs: DataFrame, total_weight: float
) -> DataFrame:
    community_volumes = hubs.groupBy("community").agg(F.sum("volume").alias("pull"))
    labels = split_join(hubs.select("hub", "community"), community_volumes, "community")
    candidates = (
        split_join(edges, labels, "hub")
        .groupBy("member", "volume", "community", "pull")
        .agg(F.sum("weight").alias("weight"))
    )
    return _best_communities(candidates, "member", total_weight)


def _assign_hubs(
    hub_edges: DataFrame, hubs: DataFrame, total_weight: float
) -> DataFrame:
    candidates = split_join(
        hub_edges, _weighted_degrees(hub_edges, "community", "pull"), "community"
    )
    candidates = split_join(candidates, hubs.select("hub", "volume"), "hub")
    return _best_communities(candidates, "hub", total_weight)


def _merge_communities(
    hubs: DataFrame, hub_edges: DataFrame, total_weight: float
) -> DataFrame:
    """Merge pairs of communities that are each other's best match by modularity gain.

    Single-node moves get stuck in a local optimum, as a hub and its members keep each other's label.
    """
    volumes = (
        hubs.select(
            "community", F.col("volume").alias("hubs"), F.lit(0).alias("members")
        )
        .union(hub_edges.select("community", F.lit(0), "weight"))
        .groupBy("community")
        .agg(F.sum("hubs").alias("hubs"), F.sum("members").alias("members"))
    )
    pairs = (
        split_join(
            hub_edges, hubs.select("hub", F.col("community").alias("own")), "hub"
        )
        .filter(F.col("own") != F.col("community"))
        .groupBy(
            F.least("own", "community").alias("a"),
            F.greatest("own", "community").alias("b"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
    for side in ("a", "b"):
        pairs = split_join(
            pairs, volumes.toDF(side, f"{side}_hubs", f"{side}_members"), side
        )
    expected = _expected_weight("a_hubs", "b_members", total_weight) + _expected_weight(
        "b_hubs", "a_members", total_weight
    )
    candidate = F.struct((expected - F.col("weight")).alias("shortfall"), "a", "b")
    mutual_matches = (
        pairs.filter(F.col("weight") > expected)
        .select(F.explode(F.array("a", "b")).alias("chooser"), candidate.alias("offer"))
        .groupBy("chooser")
        .agg(F.min("offer").alias("offer"))
        .groupBy(F.col("offer.b").alias("community"), F.col("offer.a").alias("into"))
        .count()
        .filter(F.col("count") == 2)
    )
    merged = split_join(hubs, mutual_matches, "community", "left")
    community = F.coalesce("into", "community").alias("community")
    return merged.select("hub", "volume", community)
