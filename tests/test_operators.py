"""Tests for generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kudoscope.operators import graphs, joins, sequences
from kudoscope.operators.communities import bipartite_communities
from kudoscope.operators.ranking import keep_first_per_key, top_per_group
from kudoscope.operators.similarity import similar_sets
from tests.support import collect_multiset, configured, create_df, collect_rows

EDGE_SCHEMA = "src STRING, dst STRING"
KEYS = st.sampled_from([None, "", "a"])
KEYED_ROWS = st.lists(st.tuples(KEYS, KEYS, st.integers(0, 2)), max_size=12)
FEW_EXAMPLES = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@pytest.fixture
def many_blocks(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@FEW_EXAMPLES
@given(batch=KEYED_ROWS, stored=KEYED_ROWS)
def test_batch_load_matches_incremental_loads(spark, batch, stored):
    seen_keys = {row[:2] for row in stored}
    expected = Counter()
    for time in range(3):
        new_rows = [row for row in batch if row[2] == time and row[:2] not in seen_keys]
        expected.update(new_rows)
        seen_keys.update(row[:2] for row in new_rows)

    batch, stored = (
        create_df(spark, "a STRING, b STRING, time INT", rows)
        for rows in (batch, stored)
    )
    assert (
        collect_multiset(
            keep_first_per_key(
                joins.filter_new_rows(batch, stored, ["a", "b"]), ["a", "b"], "time"
            )
        )
        == expected
    )


@pytest.mark.parametrize("k", [0, 3, 1200])
def test_top_per_group(spark, k):
    sizes = {"big": 3000, "small": 2, None: 5}
    records = [(key, value) for key, size in sizes.items() for value in range(size)]

    top_df = top_per_group(
        create_df(spark, "key STRING, value INT", records), ["key"], ["value"], k
    )
    assert collect_multiset(top_df) == Counter(
        (key, value, value + 1) for key, value in records if value < k
    )


def test_block_windows_match_lag_lead_and_row_number(spark, many_blocks):
    rng = random.Random(1)
    keys = rng.choices(["a", "hot", "z", ""], weights=[1, 20, 2, 1], k=300)
    records = sorted(
        (key, time, rng.choice([None, 1, 2])) for time, key in enumerate(keys)
    )
    expected = []
    for _, group in groupby(records, key=lambda record: record[0]):
        rows = list(group)
        padded = [None, *[value for *_, value in rows], None]
        expected += [
            (*row, padded[i], padded[i + 2], i + 1) for i, row in enumerate(rows)
        ]

    rows = create_df(spark, "key STRING, time INT, value INT", records)
    blocks = sequences.assign_range_blocks(rows, "key", "time")
    assert (
        blocks.filter("key = 'hot'").select(sequences.BLOCK_COLUMN).distinct().count()
        > 4
    )
    blocks = sequences.with_previous(blocks, "key", "time", "value", "previous")
    blocks = sequences.with_next(blocks, "key", "time", "value", "next")
    blocks = sequences.with_position(blocks, "key", ["time"], "position")
    assert collect_multiset(blocks.drop(sequences.BLOCK_COLUMN)) == Counter(expected)


def test_running_sums_carry_across_blocks(spark, many_blocks):
    amounts = [i * i % 17 for i in range(200)]
    input_df = create_df(spark, "place INT, amount BIGINT", enumerate(amounts))

    result_df, totals = sequences.with_running_sums(
        input_df, ["place"], so_far=F.col("amount")
    )
    assert collect_multiset(result_df, "place", "so_far") == Counter(
        enumerate(accumulate(amounts))
    )
    assert totals == {"so_far": sum(amounts)}


def test_explode_count_across_chunks(spark):
    counts = [0, 1, 3, 4, 7]
    input_df = create_df(spark, "count BIGINT", [(count,) for count in counts])

    exploded_df = sequences.explode_count(input_df, F.col("count"), "number", chunk=3)
    assert collect_multiset(exploded_df) == Counter(
        (count, n + 1) for count in counts for n in range(count)
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample([f"c{i}" for i in range(150)], 150)
    edges = [*pairwise(chain), *[("zhub", f"s{i}") for i in range(100)], ("x", "x")]
    edges += [(f"r{rng.randrange(90)}", f"r{rng.randrange(90)}") for _ in range(60)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    components = graphs.connected_components(
        create_df(spark, EDGE_SCHEMA, edges + edges[:20])
    )
    assert collect_multiset(components) == Counter(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )


@pytest.mark.parametrize("threshold", ["-1", "24b", "10MB"])
@pytest.mark.parametrize(
    "wanted", [[], [None], ["b", "b", "d"], ["", None, "c"]], ids=str
)
def test_lookups_keep_all_matches_at_any_broadcast_threshold(spark, threshold, wanted):
    keys = [None, "", "a", "b", "b", "c", "d", "e"]
    history_df, lookup_df = (
        create_df(spark, "key STRING", zip(values)) for values in (keys, wanted)
    )
    matches = Counter((key,) for key in keys if key in wanted)

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            matches
            <= collect_multiset(joins.prefilter(history_df, lookup_df, "key"))
            <= Counter(zip(keys))
        )
        assert collect_multiset(
            joins.semi_join(history_df, lookup_df, "key")
        ) == matches - Counter([(None,)])


@pytest.mark.parametrize("threshold", ["-1", "24b", "10MB"])
def test_k_core_pruning_runs_to_convergence(spark, threshold):
    triangle_with_tail = [*combinations("abc", 2), *pairwise("cdefgh"), ("x", "y")]

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        core = graphs.core_degrees(
            create_df(spark, EDGE_SCHEMA, triangle_with_tail), min_degree=2
        )
    assert sorted(collect_rows(core)) == [("a", 2, 2), ("b", 2, 2), ("c", 2, 3)]


def test_shortest_hops_handles_long_paths_and_cycles(spark):
    path = [f"p{i:02}" for i in range(19)]
    edges = [
        *pairwise(path),
        (path[-1], path[0]),
        ("other", "p01"),
        ("unreached", "p05"),
    ]
    start_nodes = create_df(spark, "node STRING", [("p00",), ("other",)])

    hops = graphs.shortest_hops(create_df(spark, EDGE_SCHEMA, edges), start_nodes)
    beyond_one_hop = [
        (path[depth], depth, path[depth - 1]) for depth in range(2, len(path))
    ]
    within_one_hop = [("p00", 0, None), ("other", 0, None), ("p01", 1, "other")]
    assert collect_multiset(hops) == Counter(within_one_hop + beyond_one_hop)


@pytest.mark.parametrize("acyclic", [False, True])
def test_pagerank_matches_power_iteration(spark, acyclic):
    rng = random.Random(4)
    sources, targets = ("abcde", "fgh") if acyclic else ("abcdefg", "defghi")
    weights = {
        (rng.choice(sources), rng.choice(targets)): rng.randint(1, 5) for _ in range(20)
    }
    nodes = {node for edge in weights for node in edge}
    out_weights = {
        node: sum(w for (src, _), w in weights.items() if src == node) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(6):
        dangling_share = sum(
            scores[node] for node in nodes if not out_weights[node]
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    edges = create_df(
        spark,
        f"{EDGE_SCHEMA}, weight BIGINT",
        [(*edge, w) for edge, w in weights.items()],
    )
    assert dict(collect_rows(graphs.pagerank(edges, 6, 0.85))) == pytest.approx(
        scores, rel=1e-9
    )


@pytest.mark.parametrize(("min_jaccard", "min_shared"), [(0.5, 6), (0.2, 1), (1.0, 3)])
def test_similar_sets_finds_all_matching_pairs(
    spark, monkeypatch, min_jaccard, min_shared
):
    monkeypatch.setattr("kudoscope.operators.similarity._OWNERS_PER_SLICE", 3)
    rng = random.Random(5)
    sets = {"half": set(range(6)), "whole": set(range(12))}
    sets |= {f"ring{i}": set(range(8 + i % 2)) for i in range(20)}
    for cluster, size in enumerate([4, 6, 9, 15, 40, 2500]):
        base_items = rng.sample(range(size * 3), size)
        for member in range(9):
            sampled_items = (
                rng.sample(base_items, rng.randint(size // 2, size))
                if member > 1
                else base_items
            )
            sets[f"f{cluster}m{member}"] = {
                -1,
                -2,
                *sampled_items,
                *rng.sample(range(60), member // 3),
            }
    expected = {
        (a, b): len(sets[a] & sets[b])
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= min_shared
        and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= min_jaccard
    }

    members = [(owner, item) for owner, items in sets.items() for item in items]
    pairs = similar_sets(
        create_df(spark, "owner STRING, item INT", members), min_jaccard, min_shared
    )
    assert expected
    assert collect_multiset(pairs, "owner_a", "owner_b", "shared") == Counter(
        (*pair, shared) for pair, shared in expected.items()
    )


def test_planted_communities_are_detected_despite_global_hub(spark):
    rng, edges = random.Random(6), []
    for group in "abcd":
        for i in range(40):
            hubs = ["star", *[f"{group}{hub}" for hub in rng.sample(range(5), 3)]]
            edges += [(f"{group}-fan{i}", hub, rng.randint(1, 3)) for hub in hubs]

    members = bipartite_communities(
        create_df(spark, "member STRING, hub STRING, weight BIGINT", edges)
    )
    groups_by_community = defaultdict(list)
    for member, community in collect_rows(members, "member", "community"):
        groups_by_community[community].append(member[0])
    assert sorted(groups_by_community.values()) == [[group] * 40 for group in "abcd"]
