"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kudoscope import catalog
from kudoscope.sources.published import PublishedTable
from kudoscope.sources.tables import Table
from kudoscope.statements import load_statement

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def notes_body(*notes: tuple) -> str:
    """Build a JSON response body from `(id, text, createdAt)` tuples."""
    return json.dumps([dict(zip(("id", "text", "createdAt"), note)) for note in notes])


def reactions_body(*users: tuple) -> str:
    """Build a JSON response body from `(id, username, host)` tuples. Trailing fields are optional."""
    return json.dumps(
        [{"user": dict(zip(("id", "username", "host"), user))} for user in users]
    )


def _arrow_table(schema: str, records: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(_arrow_table(schema, records))


def write_source_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all source tables as plain Parquet files. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for spec in catalog.SOURCE_TABLES:
        table = _arrow_table(spec.schema, tables.get(spec.name, []))
        pq.write_table(table, folder / f"{spec.name}.parquet")
    return str(folder)


def run_statement(name: str, folder: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB against the source tables in `folder`."""
    with duckdb.connect() as connection:
        for spec in catalog.SOURCE_TABLES:
            connection.read_parquet(f"{folder}/{spec.name}.parquet").create_view(
                spec.name
            )
        return connection.sql(load_statement(name)).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, rounding floats to ten significant digits."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return [
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in zip(*values)
    ]


def collect_multiset(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(collect_rows(result, *columns))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a process crash."""


class CrashInjector:
    """Simulates a job crash right after the first write to each table in a registered folder."""

    def __init__(self, monkeypatch) -> None:
        self._written: dict[str, set[tuple]] = {}
        for table_cls, method_name in ((Table, "_write"), (PublishedTable, "replace")):
            monkeypatch.setattr(
                table_cls, method_name, self._then_stop(getattr(table_cls, method_name))
            )

    def _then_stop(self, write: Callable) -> Callable:
        def write_then_crash(table, df: DataFrame, *args) -> DataFrame:
            result = write(table, df, *args)
            target = (table.path, *args) if table.spec.published else (table.path,)
            for folder, written_targets in list(self._written.items()):
                if (
                    table.path.startswith(f"{folder}/")
                    and target not in written_targets
                ):
                    written_targets.add(target)
                    raise Stopped(table.path)
            return result

        return write_then_crash

    def after_each_table(self, folder: str) -> None:
        self._written[folder] = set()

    def never(self, folder: str) -> int:
        """Disable crash injection for `folder` and return the number of crashes injected."""
        return len(self._written.pop(folder))
