"""Graph algorithms implemented as iterative joins and aggregations.

Edges have the columns `src` and `dst`. No step collects a node's neighbours into a single task:
they are either partially aggregated before the shuffle or processed by skew-aware joins.
Iteration state is materialized to scratch tables.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope.operators.joins import semi_join, split_join
from kudoscope.scratch import materialize

# Number of iterations in one query plan before its lineage is truncated.
_STEPS_PER_TABLE = 4


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(F.inline(F.array(F.struct("src", "dst"), reverse_edge)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)`. Each component is labelled by its minimum node, which has no row.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). A chain of length n takes about log(n) iterations.
    """
    canonical_edges = materialize(
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
        )
        .distinct()
    )
    while not _is_star_forest(canonical_edges):
        canonical_edges = materialize(
            _small_star(_large_star(canonical_edges)), supersedes=canonical_edges
        )
    return canonical_edges.select(
        F.col("src").alias("node"), F.col("dst").alias("component")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return split_join(
        edges, edges.groupBy("src").agg(F.min("dst").alias("least")), "src"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_src = F.when(F.col("dst") == F.col("least"), F.col("src")).otherwise(
        F.col("dst")
    )
    return (
        _with_min_neighbour(edges)
        .select(new_src.alias("src"), F.col("least").alias("dst"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("src")
    flags = nodes.agg(
        (F.bool_or(F.col("dst") < F.col("src")) & (F.count("*") > 1)).alias("inner")
    )
    return flags.filter("inner").isEmpty()


def core_degrees(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return `(node, degree, initial_degree)` for the k-core, where k is `min_degree`.

    Edges must be undirected and distinct. Each iteration only subtracts the edges of newly pruned
    nodes. The edge table is rewritten whenever half of its edges have been removed, so an
    iteration reads at most twice the size of the remaining graph.
    """
    edges = materialize(edges)
    should_prune = F.col("degree") < min_degree
    nodes = _symmetrize_edges(edges).groupBy("src").agg(F.count("*").alias("degree"))
    nodes = materialize(nodes.withColumn("initial_degree", F.col("degree")))
    stored_degree_sum = None
    while True:
        prune_count, degree_sum = nodes.agg(
            F.count_if(should_prune), F.sum("degree")
        ).first()
        if not prune_count:
            return nodes.withColumnRenamed("src", "node")
        stored_degree_sum = stored_degree_sum or degree_sum
        if 2 * degree_sum <= stored_degree_sum:
            remaining = edges
            for endpoint in ("src", "dst"):
                remaining = split_join(
                    remaining,
                    nodes.select(F.col("src").alias(endpoint)),
                    endpoint,
                    "left_semi",
                )
            edges = materialize(remaining, supersedes=edges)
            stored_degree_sum = degree_sum
        decrements = (
            semi_join(_symmetrize_edges(edges), nodes.filter(should_prune), "src")
            .groupBy(F.col("dst").alias("src"))
            .agg(F.count("*").alias("lost"))
        )
        new_degree = (F.col("degree") - F.coalesce("lost", F.lit(0))).alias("degree")
        retained = nodes.filter(~should_prune).join(decrements, "src", "left")
        nodes = materialize(
            retained.select("src", new_degree, "initial_degree"), supersedes=nodes
        )


def shortest_hops(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Run a breadth-first search from the distinct `start_nodes` and return `(node, hops, via)`.

    `via` is the node's minimum predecessor on any shortest path.
    """
    edges = materialize(edges)
    frontier = start_nodes.select(
        "node", F.lit(0).alias("hops"), F.lit(None).cast("string").alias("via")
    )
    visited, hops, checkpoint = frontier, 0, None
    while True:
        hops += 1
        frontier = materialize(
            split_join(
                edges, frontier.select(F.col("node").alias("src")), "src", "left_semi"
            )
            .groupBy(F.col("dst").alias("node"))
            .agg(F.lit(hops).alias("hops"), F.min("src").alias("via"))
            .join(visited.select("node"), "node", "left_anti")
        )
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
        if hops % _STEPS_PER_TABLE == 0:
            visited = checkpoint = materialize(visited, supersedes=checkpoint)


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return `(node, score)` after a fixed number of iterations over distinct edges with a `weight`.

    Dangling nodes redistribute their score uniformly, so in each iteration every node receives the
    same teleport mass. The rest of its score is earlier teleport mass propagated along edges.
    Propagation is independent of the teleport masses, and after the first step it only involves
    nodes with incoming edges. The loop therefore runs on that subgraph alone, which is small when
    most nodes have only outgoing edges.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.select(F.col("src").alias("node"), "weight")
        .unionByName(edges.select(F.col("dst").alias("node")), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("weight").alias("outgoing"),
            F.bool_or(F.isnull("weight")).alias("receives"),
        )
    )
    transitions = split_join(
        edges, nodes.withColumnRenamed("node", "src"), "src"
    ).withColumn("passed", damping * F.col("weight") / F.col("outgoing"))
    walks = _propagate_mass(nodes, transitions, iterations)
    # Only one row per walk length is collected to the driver.
    masses = dict(walks.groupBy("length").sum("amount").collect()) or {0: 1.0}
    teleports = _teleport_masses(
        [masses.get(length, 0.0) for length in range(iterations + 1)]
    )
    teleport = F.get(F.lit(teleports), iterations - F.col("length"))
    return walks.groupBy("node").agg(F.sum(F.col("amount") * teleport).alias("score"))


def _propagate_mass(
    nodes: DataFrame, transitions: DataFrame, max_length: int
) -> DataFrame:
    """Return `(node, length, amount)`: the mass after `length` steps if each node starts with 1."""
    inner_transitions = materialize(
        transitions.filter("receives").select("src", "dst", "passed")
    )
    node_mass = nodes.select(
        "node", F.lit(0).alias("length"), F.lit(1.0).alias("amount")
    )
    materialized, pending = [node_mass], []
    for length in range(1, max_length + 1):
        src_mass = node_mass.select(F.col("node").alias("src"), "amount")
        node_mass = (
            split_join(
                transitions if length == 1 else inner_transitions, src_mass, "src"
            )
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("amount") * F.col("passed")).alias("amount"))
        )
        pending.append(node_mass.withColumn("length", F.lit(length)))
        if len(pending) == _STEPS_PER_TABLE or length == max_length:
            materialized.append(materialize(reduce(DataFrame.unionByName, pending)))
            node_mass = materialized[-1].filter(F.col("length") == length)
            pending = []
    return reduce(DataFrame.unionByName, materialized)


def _teleport_masses(masses: list[float]) -> list[float]:
    """Compute the per-node teleport mass that makes the scores sum to 1 in each iteration.

    `masses[j]` is the total mass remaining after `j` steps if each node starts with 1.
    """
    teleports: list[float] = []
    for _ in masses:
        propagated = sum(
            teleport * mass
            for teleport, mass in zip(reversed(teleports), masses[1:], strict=False)
        )
        teleports.append((1 - propagated) / masses[0])
    return teleports
