"""Tests that disk usage and per-task data volume stay small on large tables."""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kudoscope import Warehouse, dry_runs
from kudoscope.models import recommendations
from kudoscope.operators import partitions
from kudoscope.operators.joins import filter_new_rows
from kudoscope.plans import facts
from kudoscope.reports import audience, estimates
from kudoscope.scratch import materialize
from tests.samples import CUTOFF, generate_messy_tables
from tests.support import (
    collect_multiset,
    configured,
    create_df,
    notes_body,
    get_executed_plan,
    write_source_tables,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def max_shuffle_partitions(plan: str) -> int:
    return max(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\), ", plan)))


def assert_landing_files_compressed(spark, folder: Path, monkeypatch, dry_run) -> None:
    body = notes_body(*[(f"n{i}", "text", None) for i in range(100)])
    responses = [(f"account{i}", 200, body, CUTOFF) for i in range(20)]
    instances = generate_messy_tables()["instance_config"]
    archive = write_source_tables(
        folder / "archive", note_responses=responses, instance_config=instances
    )
    monkeypatch.setattr(
        Warehouse, "branch", lambda self: Warehouse(spark, folder / "branch", self)
    )
    dry_run(spark, archive)

    file_contents = [
        file.read_bytes() for file in folder.glob("branch/landing/*/*/part-*")
    ]
    assert sum(map(len, file_contents)) < len(responses) * len(body) / 5
    assert sum(
        len(gzip.decompress(content).splitlines()) for content in file_contents
    ) == len(responses)


def test_weekly_landing_files_are_compressed(spark, tmp_path, monkeypatch):
    assert_landing_files_compressed(
        spark, tmp_path, monkeypatch, dry_runs.incremental_cycle
    )


@pytest.mark.parametrize(
    "dry_run", [dry_runs.account_cycle, dry_runs.stream_ingest_notes]
)
def test_bulk_landing_files_are_compressed(spark, tmp_path, monkeypatch, dry_run):
    assert_landing_files_compressed(spark, tmp_path, monkeypatch, dry_run)


def test_selecting_earliest_row_per_new_key_uses_one_shuffle(spark):
    rows = [("old", 0), ("new", 1), ("new", 1), ("new", 2), (None, 3), (None, 4)]
    batch_df = create_df(spark, "key STRING, time INT", rows)
    existing_df = create_df(spark, "key STRING", [("old",), ("old",), ("other",)])

    with configured(spark, NO_BROADCAST):
        new_df = filter_new_rows(batch_df, existing_df, ["key"], "time").distinct()
        assert get_executed_plan(new_df).count("Exchange") == 1
        assert collect_multiset(new_df) == {("new", 1): 1, (None, 3): 1}


def test_only_hot_keys_are_shuffled_to_aggregate_duplicates(spark):
    key = (
        F.when(F.col("id") % 3 == 0, -1)
        .otherwise(F.floor(F.col("id") / 3))
        .cast("string")
    )
    reactions = spark.range(0, 30_000, 1, 4).withColumns(
        dict.fromkeys(facts.REACTION_KEY, key)
    )

    weighted_pdf = facts.with_duplicate_counts(reactions).toPandas()
    assert weighted_pdf.copies[weighted_pdf.noteid == "-1"].tolist() == [10_000]
    assert (
        weighted_pdf.groupby("noteid").copies.sum().drop("-1").tolist() == [2] * 10_000
    )
    assert len(weighted_pdf) > 19_000


def test_host_breakdown_avoids_expand_and_scales_partitions_with_row_count(
    spark, monkeypatch
):
    def capture_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    plans = []
    monkeypatch.setattr(audience, "materialize", capture_plan_and_materialize)
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    rows = [
        (f"n{n}", f"u{u}", host) for n in range(10) for u in range(20) for host in "abc"
    ]
    reactions = create_df(spark, "noteid STRING, userid STRING, host STRING", rows)
    result = audience.host_breakdown(
        reactions, create_df(spark, "userid STRING", []), "b"
    )

    assert collect_multiset(
        result, "level", "origin", "reactions", "users", "notes"
    ) == {
        ("host", "home", 200, 20, 10): 1,
        ("host", "remote", 200, 20, 10): 2,
        ("origin", "home", 200, 20, 10): 1,
        ("origin", "remote", 400, 20, 10): 1,
        ("all", None, 600, 20, 10): 1,
    }
    assert "Expand" not in plans[0] and max_shuffle_partitions(plans[0]) >= 60


def test_candidate_lookup_avoids_partition_skew_on_popular_chart(spark):
    depths = [(f"u{user}", "overall", 2 if user else 9) for user in range(5000)]
    user_depths = create_df(spark, "userid STRING, chart STRING, depth BIGINT", depths)
    entries = [("overall", rank, f"a{rank}") for rank in range(1, 5)]
    charts = create_df(spark, "chart STRING, rank BIGINT, accountid STRING", entries)

    candidates = recommendations._lookup_candidates(user_depths, charts, tasks=50)
    candidates = candidates.withColumn("task", F.spark_partition_id()).toPandas()
    assert dict(candidates.accountid.value_counts()) == {
        "a1": 5000,
        "a2": 5000,
        "a3": 1,
        "a4": 1,
    }
    assert not candidates.duplicated(["userid", "accountid"]).any()
    assert candidates.task.value_counts().max() < 1000


def test_reaction_deduplication_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 500)
    pairs = [(f"n{note}", f"u{user}") for note in range(50) for user in range(200)]
    dirty_rows = [pairs[0]] * 5000 + pairs[:1000] + [(None, "u0"), ("n0", None)]
    reactions = create_df(spark, "noteid STRING, userid STRING", pairs + dirty_rows)

    partition_sizes = collect_multiset(
        facts.distinct_reactions(reactions).select(F.spark_partition_id())
    )
    assert (
        partition_sizes.total() == len(pairs) and max(partition_sizes.values()) <= 500
    )
    assert collect_multiset(
        estimates.estimate_count_quantiles(reactions), "subject", "population", "num"
    ) == {
        ("note", 50, 200): 6,
        ("user", 200, 50): 6,
    }
