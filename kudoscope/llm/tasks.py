"""Run Python functions on the executors over Arrow batches of a few megabytes."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kudoscope.scratch import create_scratch_folder
from kudoscope.sources import files

_BATCH_BYTES = 2 << 20
_BATCH_ROWS = 4096

_shipped_to: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was loaded from an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_to or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = files.qualify_path(
        spark, create_scratch_folder(spark, outlives_scope=True)
    )
    zip_path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_to.add(spark.sparkContext)


def _split_large_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.nbytes > _BATCH_BYTES and len(batch) > 1:
            middle = len(batch) // 2
            yield from _split_large_batches([batch[:middle], batch[middle:]])
        elif len(batch):
            yield batch


def map_batches(
    df: DataFrame,
    schema: StructType | str,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Stream each partition through `transform`, which yields column lists matching `schema`."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(_split_large_batches(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_column(
    df: DataFrame,
    column_name: str,
    schema: str,
    transform: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Replace a column with the columns in `schema` by applying `transform` to it in batches."""
    passthrough_fields = [field for field in df.schema if field.name != column_name]

    def transform_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield [
                *batch.drop_columns(column_name).columns,
                *transform(batch[column_name]),
            ]

    return map_batches(
        df,
        StructType([*passthrough_fields, *StructType.fromDDL(schema)]),
        transform_batches,
    )


def map_rows(
    df: DataFrame, schema: str, transform: Callable[[Iterator[tuple]], Iterable[tuple]]
) -> DataFrame:
    """Stream each partition through `transform`, which consumes and yields any number of tuples."""

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def transform_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        buffer, buffer_size = [], 0
        for row in transform(iter_rows(batches)):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, (bytes, str))
            )
            if buffer_size >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield list(zip(*buffer))
                buffer, buffer_size = [], 0
        if buffer:
            yield list(zip(*buffer))

    return map_batches(df, schema, transform_batches)
