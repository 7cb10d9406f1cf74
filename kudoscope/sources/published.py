"""Output tables for downstream tools, stored as plain Parquet directories."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kudoscope.catalog import TableSpec
from kudoscope.sources import files


class PublishedTable:
    """A table whose directory contains only current rows, so any Parquet reader can load it.

    Each partition is written under `_staged` and then moved into place. The previous version is
    archived under `_superseded`. A failure between the two moves leaves the partition missing until
    the job is rerun.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = f"{root}/{spec.name}"
        self.spec = spec
        self._root = root
        self._schema = StructType.fromDDL(spec.schema)

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return files.exists(self.spark, self.path)

    def read(self, *partition_values: object) -> DataFrame:
        """Read rows matching the leading partition values, or an empty DataFrame if none exist."""
        directory = f"{self._root}/{self._relative_path(partition_values)}"
        paths = (
            [files.escape_glob(directory)]
            if files.exists(self.spark, directory)
            else []
        )
        options = {"basePath": self.path} if paths else {}
        df = self.spark.read.load(paths, "parquet", self._schema, **options)
        return df.select(self._schema.names)

    def replace(self, df: DataFrame, *partition_values: object) -> DataFrame:
        """Overwrite the given partition with `df` and return its rows, read back from storage."""
        if len(partition_values) != len(self.spec.partition_by):
            raise ValueError(
                f"{self.spec.name} is partitioned by {self.spec.partition_by}"
            )
        relative_path = self._relative_path(partition_values)
        version = uuid.uuid4().hex
        staging_path = f"{self._root}/_staged/{version}"
        target = f"{self._root}/{relative_path}"
        data_fields = [
            field for field in self._schema if field.name not in self.spec.partition_by
        ]
        df.select([F.col(f.name).cast(f.dataType) for f in data_fields]).write.parquet(
            staging_path
        )
        if files.exists(self.spark, target):
            files.move(
                self.spark,
                target,
                f"{self._root}/_superseded/{relative_path}/{version}",
            )
        files.move(self.spark, staging_path, target)
        return self.read(*partition_values)

    def _relative_path(self, values: tuple) -> str:
        segments = (
            f"{name}={value}" for name, value in zip(self.spec.partition_by, values)
        )
        return "/".join([self.spec.name, *segments])
