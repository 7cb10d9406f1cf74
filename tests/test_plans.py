"""Test that physical plans scale to large and skewed tables."""

import re
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kudoscope import Warehouse, catalog, dry_runs, queries
from kudoscope.operators import similarity
from kudoscope.operators.joins import semi_join, prefilter
from kudoscope.operators.ranking import sort_evenly
from kudoscope.plans import facts, follows, responses
from tests.support import configured, create_df, get_executed_plan

# Disable broadcast joins and lower the skew threshold to a few kilobytes to simulate large data.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_follow_candidates_pushes_down_filters_and_prunes_columns(spark, sample_folder):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(queries.follow_candidates(spark, sample_folder))

    assert "GreaterThanOrEqual(timestamp," in plan
    assert "GreaterThanOrEqual(noteid," in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "noteid:string,timestamp:timestamp",
        "noteid:string,userid:string",
    }


def test_skewed_join_key_is_split_across_tasks(spark):
    noteid = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).cast("string")
    )
    reactions = (
        spark.range(90_000).select(noteid, F.md5(F.hex("id"))).toDF("noteid", "userid")
    )
    notes = spark.range(5000).select(
        F.col("id").cast("string").alias("noteid"),
        F.timestamp_seconds("id").alias("timestamp"),
    )
    with configured(spark, LARGE_DATA_CONFIG):
        dated_reactions = facts.dated_reactions(notes, reactions, "UTC")
        task_ids = (
            dated_reactions.withColumn("task", F.spark_partition_id()).toPandas().task
        )

    assert len(task_ids) == 90_000
    assert task_ids.value_counts().max() < 90_000 / 15


def test_duplicate_reactions_are_split_across_join_and_sort_tasks(spark, monkeypatch):
    def sort_with_join_task_id(df, *sort_cols):
        return sort_evenly(
            df.withColumn("join_task", F.spark_partition_id()), *sort_cols
        )

    monkeypatch.setattr(follows, "sort_evenly", sort_with_join_task_id)
    key = F.when(F.col("id") < 30_000, 0).otherwise(F.col("id") % 5000).cast("string")
    columns = dict.fromkeys(["noteid", "userid", "username", "host"], key)
    reactions = spark.range(0, 90_000, 1, 18).withColumns(columns)
    notes = spark.range(5000).selectExpr(
        "string(id) AS noteid", "timestamp_seconds(id) AS timestamp", "'' AS text"
    )
    # After compression, the duplicate rows alone stay below these size thresholds.
    size_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k",
    }
    with configured(spark, LARGE_DATA_CONFIG | size_config):
        joined = follows.recent_reactions(
            notes, reactions, datetime.fromtimestamp(0, UTC)
        )
        task_ids = joined.select(
            "join_task", F.spark_partition_id().alias("sort_task")
        ).toPandas()

    assert len(task_ids) == 90_000
    assert max(task_ids[stage].value_counts().max() for stage in task_ids) < 30_000 / 3


def test_prefilter_reduces_rows_when_keys_exceed_broadcast_threshold(spark):
    history = spark.range(50_000).select("id", F.md5(F.hex("id")).alias("key"))

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "12k"}):
        filtered = prefilter(history, history.where("id < 2000"), "key")
        assert filtered.where("id < 2000").count() == 2000
        assert 2000 < filtered.count() < 6000


def test_written_timestamps_have_min_max_statistics_for_data_skipping(
    spark, messy_folder, tmp_path
):
    notes = Warehouse(spark, messy_folder).notes()
    Warehouse(spark, tmp_path).table(catalog.NOTES).append(notes)

    row_group = pq.read_metadata(next(tmp_path.rglob("*.parquet"))).row_group(0)
    assert row_group.column(notes.columns.index("timestamp")).statistics.has_min_max


def test_items_shared_by_all_owners_generate_no_candidate_pairs(spark):
    members = [
        (owner, item) for owner in range(200) for item in (-1, -2, -3, -4, -5, owner)
    ]
    cells = similarity._with_cells(create_df(spark, "owner INT, item INT", members))

    prefixes = similarity._with_prefixes(cells, 0.5, 6).where("cell <= long_end")
    assert prefixes.agg(F.min("item"), F.count("*")).first() == (0, 200)


@pytest.mark.parametrize(
    "query",
    [
        queries.account_poll_plan,
        queries.account_top_reactors,
        queries.top_notes_per_week,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_folder, query):
    with configured(spark, LARGE_DATA_CONFIG):
        assert re.search(
            r"WindowGroupLimit .*Partial",
            get_executed_plan(query(spark, sample_folder)),
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.list_candidates,
        queries.reaction_shares,
        queries.reaction_leaderboard,
        queries.name_collisions,
        queries.host_breakdown,
        dry_runs.list_outbox,
        dry_runs.reaction_histogram,
    ],
)
def test_report_scans_reactions_table_once(spark, messy_folder, monkeypatch, query):
    original_write = type(spark.range(0)).write
    plans = []

    def capture_plan_on_write(df):
        plans.append(get_executed_plan(df))
        return original_write.fget(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(capture_plan_on_write))
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans.append(get_executed_plan(query(spark, messy_folder)))

    assert len(re.findall("FileScan .*reactionlist", "\n".join(plans))) == 1


def test_latest_notes_avoids_full_sort(spark, sample_folder):
    assert "TakeOrderedAndProject" in get_executed_plan(
        queries.latest_notes(spark, sample_folder)
    )


def test_filters_do_not_duplicate_json_parsing(spark, sample_folder):
    raw_responses = Warehouse(spark, sample_folder).read(catalog.NOTE_RESPONSES)
    valid_pages = responses.with_note_rejection_reason(
        responses.parse_note_pages(raw_responses)
    ).where("reason IS NULL")

    # Expect one parse for the elements, plus a syntax check that only runs on possibly malformed bodies.
    parsed_fields = re.findall(
        r"from_json\(StructField\((\w+)",
        get_executed_plan(responses.flatten_notes(valid_pages)),
    )
    assert parsed_fields == ["values", "closed"]


def test_keyed_table_semi_join_is_pushed_below_aggregation(spark, tmp_path):
    table = Warehouse(spark, tmp_path).keyed_table(catalog.FOUND_REACTIONS)
    for noteid in "ab":
        table.upsert(create_df(spark, table.spec.schema, [(noteid, "u", None)]))

    lookup_keys = create_df(spark, "noteid STRING", [("a",), ("c",)])
    plan = get_executed_plan(semi_join(table.read(), lookup_keys, "noteid"))
    assert plan.index("partial_min") < plan.index("LeftSemi")


@pytest.mark.parametrize(
    "query",
    [
        queries.list_candidates,
        queries.pending_follows,
        queries.follow_threshold_sweep,
        queries.daily_engagement,
        queries.host_breakdown,
        queries.reactor_ranking,
    ],
)
def test_totals_grids_and_ranks_avoid_cross_joins_and_global_windows(
    spark, messy_folder, query
):
    with configured(spark, LARGE_DATA_CONFIG):
        plan = get_executed_plan(query(spark, messy_folder))

    assert not re.search("CartesianProduct|NestedLoop|Broadcast|Python", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
