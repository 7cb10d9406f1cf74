"""Parquet tables with atomic writes.

A plain Parquet append or overwrite that fails midway corrupts the table. Here each write goes to
its own directory, `generation=G/part=P`, and is committed once Spark writes the `_SUCCESS` marker.
An append adds a part; an overwrite starts a new generation. Nothing is renamed or deleted, so
writes are also atomic on object stores, and a job can write to a table that it is reading.
Concurrent writers to the same table are not supported.

Parts of similar size are compacted into one part, `part=FIRST-LAST`, that supersedes them. Both
the part count and write amplification therefore grow logarithmically with the number of appends.
"""

import dataclasses
import json
import re
from collections.abc import Iterator, Sequence
from itertools import groupby, takewhile
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kudoscope.catalog import TableSpec
from kudoscope.operators.ranking import sort_evenly, with_position_hash
from kudoscope.scratch import materialize, scratch_scope
from kudoscope.sources import files

WriteMode = Literal["fail", "append", "replace"]

_GENERATION = re.compile(r"/generation=(\d+)$")
_PART = re.compile(r"/part=(?:(\d+)-)?(\d+)$")
_SPEC_FILE = "_table.json"
# In a compacted part, this column holds the number of the part each row was first written to.
_WRITTEN_MARKER = "_written"


class TableExistsError(Exception):
    """Raised when a write in `fail` mode targets an existing table."""


class MissingTableError(FileNotFoundError):
    """Raised when a required table has never been written."""


class _Part(NamedTuple):
    generation: int
    number: int
    first: int

    @property
    def span(self) -> int:
        return self.number - self.first + 1


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from `values`, e.g. to record a job's progress."""
    literals = [F.lit(value).alias(name) for name, value in values.items()]
    return spark.range(1, numPartitions=1).select(literals)


def read_table_spec(spark: SparkSession, path: str) -> TableSpec | None:
    """Read the spec saved by the first write to the table at `path`, or return None if absent."""
    if not files.exists(spark, f"{path}/{_SPEC_FILE}"):
        return None
    fields = json.loads(files.read_bytes(spark, f"{path}/{_SPEC_FILE}"))
    return TableSpec(
        **{k: tuple(v) if isinstance(v, list) else v for k, v in fields.items()}
    )


class Table:
    """A table that supports atomic appends and overwrites.

    `history` seeds the table with external rows. They are read in place and remain part of the
    table until its first overwrite.
    """

    parts_per_merge = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        history: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._schema = StructType.fromDDL(spec.schema)
        self._history = history

    def exists(self) -> bool:
        """Return whether the table has history or a committed write, even if it is empty."""
        return self._history is not None or bool(self._current_parts())

    def read(self) -> DataFrame:
        """Return a snapshot unaffected by later writes. A missing table reads as empty."""
        parts = self._current_parts()
        is_overwritten = bool(parts) and parts[0].generation > 0
        if self._history is None or is_overwritten:
            return self._rows(parts)
        return self._history.unionByName(self._rows(parts)) if parts else self._history

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` and return the new rows, read back from storage.

        An empty append is skipped unless it is the table's first write.
        """
        parts = self._current_parts()
        if not parts:
            return self._write(df, 0)
        with scratch_scope():
            df = materialize(df.select(self._typed_columns()))
            if df.isEmpty():
                return self._rows([])
            self._merge_small_parts(parts)
            return self._write(df, parts[0].generation)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return its rows, read back from storage."""
        parts = self._current_parts()
        return self._write(df, parts[0].generation + 1 if parts else 1)

    def save(self, df: DataFrame, mode: WriteMode = "fail") -> DataFrame:
        """Write `df`. `mode` controls the behavior when the table already exists."""
        if mode not in ("fail", "append", "replace"):
            raise ValueError(f"mode must be fail, append or replace, not {mode!r}")
        if mode == "fail" and self.exists():
            raise TableExistsError(self.path)
        return self.replace(df) if mode == "replace" else self.append(df)

    def last_part(self) -> int:
        """Return the latest part number (monotonically increasing), or 0 before the first write."""
        return max((part.number for part in self._current_parts()), default=0)

    def appended_after(self, part_number: int) -> DataFrame | None:
        """Return rows appended after `part_number`, or None if the table was overwritten since."""
        parts = self._current_parts()
        if parts and parts[0].generation > 0 and parts[0].number > part_number:
            return None
        recent_df = self._numbered(
            [part for part in parts if part.number > part_number]
        )
        return recent_df.filter(F.col(_WRITTEN_MARKER) > part_number).drop(
            _WRITTEN_MARKER
        )

    def last_written(self) -> DataFrame:
        """Return the rows from the latest append or overwrite."""
        parts = self._current_parts()
        df = self._numbered(parts[-1:])
        if parts and parts[-1].span > 1:
            df = df.filter(
                F.col(_WRITTEN_MARKER) == df.agg(F.max(_WRITTEN_MARKER)).first()[0]
            )
        return df.drop(_WRITTEN_MARKER)

    def consolidate(self) -> DataFrame:
        """Compact the table into one sorted part, so that key range scans touch few files."""
        sort_columns = self.spec.sort_by or self.spec.keys or self._schema.names
        return self.replace(sort_evenly(with_position_hash(self.read()), *sort_columns))

    def _newest_first(self) -> Iterator[_Part]:
        """Yield all parts, committed or not, newest first. Each generation is listed lazily."""
        matches = map(
            _GENERATION.search, files.glob_paths(self.spark, self.path, "generation=*")
        )
        for generation in sorted(
            (int(match[1]) for match in matches if match), reverse=True
        ):
            paths = files.glob_paths(
                self.spark, self.path, f"generation={generation}/part=*"
            )
            ranges = (match.groups() for match in map(_PART.search, paths) if match)
            parts = (
                _Part(generation, int(last), int(first or last))
                for first, last in ranges
            )
            yield from sorted(parts, reverse=True)

    def _current_parts(self) -> list[_Part]:
        active_parts: list[_Part] = []
        for _, parts in groupby(self._newest_first(), lambda part: part.generation):
            for part in parts:
                is_superseded = (
                    bool(active_parts) and part.number >= active_parts[0].first
                )
                if not is_superseded and files.exists(
                    self.spark, f"{self._folder(part)}/_SUCCESS"
                ):
                    active_parts.insert(0, part)
            if active_parts:
                break
        return active_parts

    def _folder(self, part: _Part) -> str:
        name = f"{part.first}-{part.number}" if part.span > 1 else part.number
        return f"{self.path}/generation={part.generation}/part={name}"

    def _numbered(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return (
                self.spark.range(1)
                .select(*nulls, F.lit(0).alias(_WRITTEN_MARKER))
                .limit(0)
            )
        schema = (
            f"{self.spec.schema}, {_WRITTEN_MARKER} INT, generation INT, part STRING"
        )
        paths = [files.escape_glob(self._folder(part)) for part in parts]
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        part_number = F.coalesce(_WRITTEN_MARKER, F.col("part").try_cast("int"))
        return df.select(*self._schema.names, part_number.alias(_WRITTEN_MARKER))

    def _rows(self, parts: Sequence[_Part]) -> DataFrame:
        return self._numbered(parts).drop(_WRITTEN_MARKER)

    def _merge_small_parts(self, parts: Sequence[_Part]) -> None:
        merge_factor = self.parts_per_merge
        # Exclude the first part from compaction, since it may be an overwrite of any size.
        while (
            len(parts) > merge_factor
            and parts[-merge_factor].span < merge_factor * parts[-1].span
        ):
            merged = self._next_part(parts[0].generation)._replace(
                first=parts[-merge_factor].first
            )
            df = self._numbered(parts[-merge_factor:])
            self._write_part(df.hint("rebalance", *self.spec.partition_by), merged)
            parts = [*parts[:-merge_factor], merged]

    def _next_part(self, generation: int) -> _Part:
        # Include uncommitted parts so that a failed write's directory is never reused.
        recent = takewhile(
            lambda part: part.generation >= generation - 1, self._newest_first()
        )
        part_number = max((part.number for part in recent), default=0) + 1
        return _Part(generation, part_number, part_number)

    def _typed_columns(self) -> list[Column]:
        return [F.col(field.name).cast(field.dataType) for field in self._schema]

    def _write_part(self, df: DataFrame, part: _Part) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._folder(part), partitionBy=list(self.spec.partition_by))

    def _write(self, df: DataFrame, generation: int) -> DataFrame:
        if not files.exists(self.spark, spec_file := f"{self.path}/{_SPEC_FILE}"):
            spec_json = json.dumps(dataclasses.asdict(self.spec))
            files.write_bytes(self.spark, spec_file, spec_json.encode())
        part = self._next_part(generation)
        self._write_part(df.select(self._typed_columns()), part)
        return self._rows([part])


class KeyedTable(Table):
    """A merge-on-read table with one row per key.

    An upsert writes only the incoming rows, so its cost does not grow with the table.
    Parts are merged by key at read time and during compaction.
    """

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df` (at most one row per key) and return its rows, read back from storage."""
        return self.append(df)

    def _numbered(self, parts: Sequence[_Part]) -> DataFrame:
        df = super()._numbered(parts)
        if len(parts) <= 1:
            return df
        aggs = [
            (
                F.min(name)
                if self.spec.keeps_least
                else F.max_by(name, _WRITTEN_MARKER)
            ).alias(name)
            for name in self._schema.names
            if name not in self.spec.keys
        ]
        merged_df = df.groupBy(*self.spec.keys).agg(
            *aggs, F.max(_WRITTEN_MARKER).alias(_WRITTEN_MARKER)
        )
        return merged_df.select(df.columns)
