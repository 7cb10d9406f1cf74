"""Test exact and near deduplication against brute-force reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kudoscope.llm import queries
from kudoscope.llm.exact_dedup import exact_copies
from kudoscope.llm.simhash import find_near_duplicate_pairs, near_copies
from kudoscope.llm.verdicts import kept_documents_once
from kudoscope.statements import load_statement
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    create_edge_case_documents,
    generate_text,
    collect_sorted_rows,
    table,
)
from tests.support import collect_multiset, configured
from tests.test_plans import LARGE_DATA_CONFIG

# Two texts with the same MD5 hash, published by Marc Stevens in 2024.
MD5_COLLISION_TEXTS = [
    f"TEXTCOLLBYfGiJUETHQ4h{letter}cKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    for letter in "AE"
]


def find_duplicates_with_sql(documents):
    with duckdb.connect() as connection:
        connection.register("documents", documents.select("doc_id", "text").toArrow())
        return collect_multiset(
            connection.sql(
                load_statement("copies_ignoring_white_space")
            ).to_arrow_table()
        )


def test_exact_dedup_matches_reference_sql_on_sample_data(spark, sample_folder):
    expected = find_duplicates_with_sql(
        queries.read_table(spark, sample_folder, "documents")
    )

    assert collect_multiset(queries.exact_duplicates(spark, sample_folder)) == expected
    assert any(group_size > 2 for _, _, group_size, _, _ in expected)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_exact_dedup_matches_reference_sql_on_edge_cases(spark, threshold):
    documents = create_edge_case_documents(
        spark, (11, "ab c"), (12, "a  bc"), (13, "a b c"), (14, "a\u00a0bc")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        actual = collect_multiset(
            queries.copies_ignoring_white_space(documents).drop("row_key")
        )

    assert actual == find_duplicates_with_sql(documents)


def test_exact_dedup_separates_hash_collisions_and_keeps_min_id(spark):
    documents = table(
        spark, DOCUMENT_SCHEMA, zip([5, 4, 3, 6], MD5_COLLISION_TEXTS * 2)
    )

    assert documents.select(F.md5("text")).distinct().count() == 1
    assert collect_sorted_rows(
        exact_copies(documents), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (3, 3, 2, True),
        (4, 4, 2, True),
        (5, 3, 2, False),
        (6, 4, 2, False),
    ]


def test_hash_collision_does_not_affect_other_groups(spark):
    documents = create_edge_case_documents(
        spark, *zip([20, None, 22], MD5_COLLISION_TEXTS * 2)
    )
    actual = collect_multiset(
        queries.copies_ignoring_white_space(documents).drop("row_key")
    )

    assert actual == find_duplicates_with_sql(documents)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    documents = create_edge_case_documents(spark)
    deduplicated = kept_documents_once(documents, exact_copies(documents))

    assert deduplicated.dtypes == documents.dtypes
    dropped = {EDGE_CASE_DOCUMENTS[1], EDGE_CASE_DOCUMENTS[7]}
    assert collect_sorted_rows(deduplicated, *documents.columns[:4]) == sort_rows(
        set(EDGE_CASE_DOCUMENTS) - dropped
    )


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def test_connected_components_match_all_pairs_comparison(spark):
    words = generate_text("chain", 400).split()
    edit_chain = []
    for step in range(60):
        words[step * 6] = f"edit{step}"
        edit_chain.append((200 - step, " ".join(words)))
    rows = [*EDGE_CASE_DOCUMENTS, *edit_chain, (300, generate_text("shared").upper())]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = {value: {value} for value in fingerprints}
    for a, b in combinations(list(components), 2):
        if (a ^ b).bit_count() <= 2:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)

    def get_component_id(fingerprint):
        ids = {
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[fingerprint]
        }
        return min(ids - {None}, default=None)

    actual = near_copies(
        create_edge_case_documents(spark, *rows[len(EDGE_CASE_DOCUMENTS) :])
    ).toArrow()
    assert max(map(len, components.values())) > 2
    assert collect_multiset(actual, "doc_id", "fingerprint", "component_id") == Counter(
        (row[0], f"{value:016x}", get_component_id(value))
        for row, value in zip(rows, fingerprints)
    )
    assert collect_multiset(actual.filter(actual["kept"]), "doc_id") == Counter(
        (get_component_id(value),)
        for value in components
        if value == min(components[value])
    )


@pytest.mark.parametrize(
    ("distance", "key_blocks", "bucket_size"), [(2, 3, 4), (3, 1, 40)]
)
def test_finds_all_pairs_in_oversized_buckets(spark, distance, key_blocks, bucket_size):
    rng = random.Random(4)
    flippable_bits = [0, 1, 5, 10, 15, 20, 22, 31, 32, 47, 63]
    base_fingerprint = rng.getrandbits(64)
    bit_flips = [rng.sample(flippable_bits, rng.randrange(6)) for _ in range(300)]
    unsigned = {base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    signed = sorted(
        value - (value >> 63 << 64) for value in unsigned | {0, 3, 2**64 - 1}
    )

    fingerprints = table(spark, "bits BIGINT", zip(signed))
    assert set(
        collect_sorted_rows(
            find_near_duplicate_pairs(fingerprints, distance, key_blocks, bucket_size)
        )
    ) == {
        (b, a)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }


@pytest.mark.parametrize("operator", [exact_copies, near_copies])
def test_skewed_duplicate_group_is_split_across_tasks(spark, operator):
    text = F.when(F.col("id") % 3 == 0, "the same").otherwise(F.md5(F.hex("id")))
    documents = (
        spark.range(30_000, numPartitions=8).select("id", text).toDF("doc_id", "text")
    )
    skew_config = {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    with configured(spark, LARGE_DATA_CONFIG | skew_config):
        result = (
            operator(documents).withColumn("task", F.spark_partition_id()).toPandas()
        )

    duplicates = result[result.doc_id % 3 == 0]
    assert result.kept.sum() == 20_001 and list(duplicates.doc_id[duplicates.kept]) == [
        0
    ]
    assert duplicates.task.value_counts().max() < len(duplicates) / 3


@pytest.mark.parametrize("operator", [exact_copies, near_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(table(spark, DOCUMENT_SCHEMA, [])).collect() == []
