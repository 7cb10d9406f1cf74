"""The landing zone, where the poller and the sender write their records as JSON Lines."""

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kudoscope import catalog
from kudoscope.catalog import TableSpec
from kudoscope.sources import files

_CORRUPT_RECORD_COLUMN = "raw_line"
_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Gzip files are not splittable, so write large partitions as multiple files for parallel reads.
_COMPRESSED_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "10000"}


class Landing:
    """A landing zone with one subdirectory per record type, named after its table.

    An *arrival* is an entry in one of these subdirectories: a file or, preferably, a directory with
    all the files of one polling round. Arrivals must be atomic and immutable: write under a name
    that starts with `_` or `.`, then rename.

    A malformed response record is passed through with the raw line as its body, so that it is
    quarantined downstream. A malformed record of any other type fails the job.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table's landing directory exists."""
        return files.exists(self.spark, self._folder(spec))

    def arrivals(self, spec: TableSpec) -> list[str]:
        """List the table's arrivals as paths relative to the landing root."""
        self._check_root()
        paths = files.glob_paths(self.spark, self._folder(spec), "[^_.]*")
        return [f"{spec.name}/{path.rpartition('/')[2]}" for path in paths]

    def read(self, spec: TableSpec, arrivals: Iterable[str] | None = None) -> DataFrame:
        """Read the table's records from `arrivals` (default: all), ignoring other tables' paths."""
        arrivals = self.arrivals(spec) if arrivals is None else arrivals
        table_arrivals = [
            arrival for arrival in arrivals if arrival.startswith(f"{spec.name}/")
        ]
        paths = [
            files.escape_glob(f"{self.root}/{arrival}") for arrival in table_arrivals
        ]
        return _preserve_corrupt_records(
            self.spark.read.load(paths, **_build_read_options(spec))
        )

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's records in file arrival order."""
        self._check_root()
        # By default, Spark ignores new files dated more than a week before the latest file.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        pattern = files.build_entry_glob(self.root, spec.name)
        return _preserve_corrupt_records(
            reader.load(pattern, **_build_read_options(spec))
        )

    def land(
        self,
        spec: TableSpec,
        df: DataFrame,
        name: str | None = None,
        compress: bool = False,
    ) -> None:
        """Write `df` as a single arrival. Streams read its files in partition order.

        If `compress` is set, the files are gzipped. Landing readers decompress them transparently.
        """
        directory = self._folder(spec)
        write_id = uuid.uuid4().hex
        writer = df.write.options(
            timeZone="UTC", **(_COMPRESSED_WRITE_OPTIONS if compress else {})
        )
        writer.json(f"{directory}/_{write_id}", timestampFormat=_MICROSECOND_FORMAT)
        # Reset modification times: streams order files by them, but tasks finish in any order.
        now_ms = time.time_ns() // 1_000_000
        for index, path in enumerate(
            sorted(files.glob_paths(self.spark, directory, f"_{write_id}/part-*"))
        ):
            file_system, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            file_system.setTimes(hadoop_path, now_ms + index, -1)
        files.move(
            self.spark, f"{directory}/_{write_id}", f"{directory}/{name or write_id}"
        )

    def replay(self, spec: TableSpec, df: DataFrame) -> None:
        """Land archived responses so that a stream reads them in `fetched_at` order."""
        num_partitions = max(
            df.rdd.getNumPartitions(), self.spark.sparkContext.defaultParallelism
        )
        self.land(
            spec, df.repartitionByRange(num_partitions, "fetched_at"), compress=True
        )

    def _folder(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}"

    def _check_root(self) -> None:
        if not files.exists(self.spark, self.root):
            raise FileNotFoundError(f"there is no landing folder {self.root}")


def _build_read_options(spec: TableSpec) -> dict[str, str]:
    options = {"format": "json", "timeZone": "UTC", "recursiveFileLookup": "true"}
    if spec.schema != catalog.RESPONSE_SCHEMA:
        return {**options, "schema": spec.schema, "mode": "FAILFAST"}
    schema = f"{spec.schema}, {_CORRUPT_RECORD_COLUMN} STRING"
    return {
        **options,
        "schema": schema,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }


def _preserve_corrupt_records(df: DataFrame) -> DataFrame:
    if _CORRUPT_RECORD_COLUMN not in df.columns:
        return df
    return df.withColumn("body", F.coalesce(_CORRUPT_RECORD_COLUMN, "body")).drop(
        _CORRUPT_RECORD_COLUMN
    )
