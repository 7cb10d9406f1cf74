"""Test tables, the warehouse, landing folders and scratch storage."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from kudoscope import Landing, Warehouse, catalog
from kudoscope.catalog import TableSpec
from kudoscope.scratch import materialize, create_scratch_folder, scratch_scope
from kudoscope.sources.tables import MissingTableError, TableExistsError
from tests.support import collect_multiset, create_df, collect_rows, write_source_tables

PAIRS_SPEC = TableSpec("pairs", "key STRING, value INT", keys=("key",))


def create_pairs_df(spark, *records):
    return create_df(spark, PAIRS_SPEC.schema, records)


def test_write_modes(spark, tmp_path):
    table = Warehouse(spark, tmp_path / "odd [name] 100%").table(PAIRS_SPEC)
    assert not table.exists() and table.read().isEmpty()

    table.save(create_pairs_df(spark), "fail")
    with pytest.raises(TableExistsError):
        table.save(create_pairs_df(spark, ("refused", 0)), "fail")
    with pytest.raises(ValueError):
        table.save(create_pairs_df(spark, ("refused", 0)), "overwrite")
    table.save(create_pairs_df(spark, ("a", 1), ("a", 1), (None, None)), "append")
    snapshot = table.read()
    table.save(table.read().distinct(), "replace")
    table.save(create_pairs_df(spark, ("b", 2)), "append")

    assert collect_multiset(snapshot) == {("a", 1): 2, (None, None): 1}
    assert collect_multiset(table.read()) == Counter([("a", 1), (None, None), ("b", 2)])


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_read_ignores_uncommitted_writes(spark, tmp_path, mode):
    table = Warehouse(spark, tmp_path).table(PAIRS_SPEC)
    table.append(create_pairs_df(spark, ("kept", 1)))
    fail_on_last_row = F.when(F.col("id") < 7, "x").otherwise(F.raise_error("lost"))
    with pytest.raises(SparkRuntimeException):
        table.save(
            spark.range(8).select(
                fail_on_last_row.alias("key"), F.lit(2).alias("value")
            ),
            mode,
        )
    # Simulate a crash just before commit: all data files exist, but the _SUCCESS marker is missing.
    table.save(create_pairs_df(spark, ("unmarked", 3)), mode)
    next(tmp_path.glob(f"pairs/*/part={table.last_part()}/_SUCCESS")).unlink()
    table.append(create_pairs_df(spark, ("later", 4)))

    assert collect_multiset(table.read()) == Counter([("kept", 1), ("later", 4)])


def test_upsert_keeps_latest_row_per_key_across_merges_and_consolidation(
    spark, tmp_path
):
    table = Warehouse(spark, tmp_path).keyed_table(PAIRS_SPEC)
    table.parts_per_merge = 2
    expected = {}
    for updates in [
        {"a": 1, "b": 1, None: 1},
        {"a": None, None: 2},
        {"b": 0},
        {"c": 4, None: 3},
    ]:
        table.upsert(create_pairs_df(spark, *updates.items()))
        expected |= updates
        assert collect_multiset(table.read()) == Counter(expected.items())
    assert (tmp_path / "pairs" / "generation=0" / "part=2-4").exists()
    assert collect_multiset(table.consolidate()) == Counter(expected.items())


def test_small_appends_are_compacted_without_rewriting_history(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table(PAIRS_SPEC)
    table.parts_per_merge = 3
    table.append(create_pairs_df(spark, *[("old", 0)] * 500))
    part_numbers = []
    for value in range(1, 15):
        part_numbers.append(table.last_part())
        table.append(create_pairs_df(spark, ("new", value)))
    last_part = table.last_part()

    assert (
        table.append(create_pairs_df(spark)).isEmpty()
        and table.last_part() == last_part
    )
    assert collect_multiset(table.read(), "key") == {("old",): 500, ("new",): 14}
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 5
    rows_on_disk = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert rows_on_disk <= 500 + 3 * 14
    assert sorted(collect_rows(table.appended_after(part_numbers[4]), "value")) == [
        (n,) for n in range(5, 15)
    ]
    assert collect_rows(table.last_written()) == [("new", 14)]


def test_branch_inherits_data_without_modifying_parent(spark, tmp_path):
    parent = Warehouse(
        spark, write_source_tables(tmp_path, excluded_users=[("imported",)])
    )
    parent.table(catalog.EXCLUDED_USERS).append(
        create_df(spark, "userid STRING", [("appended",)])
    )
    files_before = set(tmp_path.rglob("*"))

    branch = parent.branch()
    branch.table(catalog.EXCLUDED_USERS).append(
        create_df(spark, "userid STRING", [("tried",)])
    )

    assert sorted(collect_rows(branch.excluded())) == [
        ("appended",),
        ("imported",),
        ("tried",),
    ]
    assert set(tmp_path.rglob("*")) == files_before


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="notelist"):
        Warehouse(spark, tmp_path).notes()


def test_sql_parameter_binding_prevents_injection(spark, messy_folder):
    store = Warehouse(spark, messy_folder)
    query = (
        "SELECT count(*) FROM reactionlist JOIN notelist USING (noteid) WHERE host = {}"
    )

    assert store.sql(query.format("?"), ["far.example"]).first()[0] > 0
    assert store.sql(query.format(":host"), {"host": "x' OR '1'='1"}).first()[0] == 0


def test_sql_reads_current_rows_and_requires_only_referenced_tables(spark, tmp_path):
    store = Warehouse(spark, tmp_path / "odd [name] 100%")
    for value in (1, 2):
        store.keyed_table(PAIRS_SPEC).upsert(create_pairs_df(spark, ("ann", value)))
        histogram = create_pairs_df(spark, ("ann", 10 * value)).toDF("username", "num")
        store.published_table(catalog.REACTION_HISTOGRAM).replace(histogram)

    joined = store.sql(
        "SELECT value, num FROM Pairs JOIN `reaction_histogram` ON key = username"
    )
    assert collect_rows(joined) == [(2, 20)]
    for warehouse, table_name in (
        (store, "notelist"),
        (Warehouse(spark, tmp_path / "other"), "pairs"),
    ):
        with pytest.raises(AnalysisException, match=table_name):
            warehouse.sql(f"SELECT * FROM {table_name}")


@pytest.mark.parametrize("spec", [catalog.NOTE_RESPONSES, catalog.ACTION_RESULTS])
def test_landing_round_trip_preserves_records(spark, messy_folder, tmp_path, spec):
    records = Warehouse(spark, messy_folder).read(spec)
    landing = Landing(spark, str(tmp_path))
    landing.land(spec, records)

    assert collect_multiset(landing.read(spec)) == collect_multiset(records)


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    scratch_file = materialize(spark.range(3)).inputFiles()[0]
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(scratch_file.removeprefix("file://")).is_relative_to(checkpoint_dir)


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    unscoped_folder = Path(create_scratch_folder(spark))
    with scratch_scope():
        scoped_folder = Path(create_scratch_folder(spark))
        assert scoped_folder.exists()

    assert unscoped_folder.exists() and not scoped_folder.exists()


def test_materialize_deletes_superseded_scratch_tables_but_not_source_tables(
    spark, tmp_path
):
    source_df = Warehouse(
        spark, write_source_tables(tmp_path, excluded_users=[("u",)])
    ).excluded()
    first_df = materialize(source_df, supersedes=source_df)
    first_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    second_df = materialize(first_df, supersedes=first_df)

    assert not first_file.exists()
    assert collect_rows(second_df) == collect_rows(source_df) == [("u",)]


def test_landing_read_allows_empty_folder_but_raises_on_missing_folder(spark, tmp_path):
    assert Landing(spark, str(tmp_path)).read(catalog.NOTE_RESPONSES).isEmpty()
    with pytest.raises(FileNotFoundError):
        Landing(spark, f"{tmp_path}/mistyped").read(catalog.NOTE_RESPONSES)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
