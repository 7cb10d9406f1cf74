"""Access to the tables stored under a warehouse root directory."""

import re
from contextlib import ExitStack
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from kudoscope import catalog
from kudoscope.catalog import TableSpec
from kudoscope.scratch import create_scratch_folder
from kudoscope.sources import files
from kudoscope.sources.instances import Instance, load_instances
from kudoscope.sources.landing import Landing
from kudoscope.sources.published import PublishedTable
from kudoscope.sources.tables import (
    KeyedTable,
    MissingTableError,
    Table,
    read_table_spec,
)

_TABLE_SPECS = {
    spec.name: spec for spec in vars(catalog).values() if isinstance(spec, TableSpec)
}
# Temporary views are session-scoped, so only one statement at a time may register and use them.
_views_lock = Lock()


class Warehouse:
    """The tables of one deployment, each stored in a subdirectory named after it.

    Plain Parquet data at `<name>.parquet` is treated as the history of that source table, so an
    export from another system can be used as a warehouse as is. The export is never modified.
    Responses and results without such an archive are read from the `landing` subdirectory.
    """

    def __init__(
        self, spark: SparkSession, root: str, parent: "Warehouse | None" = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.landing = Landing(spark, f"{self.root}/landing")
        self._parent = parent

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, whether or not it exists yet."""
        return Table(self.spark, f"{self.root}/{spec.name}", spec, self._history(spec))

    def keyed_table(self, spec: TableSpec) -> KeyedTable:
        """Return a table for `spec` that supports upserts, whether or not it exists yet."""
        return KeyedTable(self.spark, f"{self.root}/{spec.name}", spec)

    def published_table(self, spec: TableSpec) -> PublishedTable:
        """Return a table for `spec` that downstream tools read, whether or not it exists yet."""
        return PublishedTable(self.spark, self.root, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, raising if it is missing so a mistyped path is not treated as no data."""
        table = self._open(spec)
        if not table.exists():
            raise self._missing(spec)
        return table.read()

    def branch(self) -> "Warehouse":
        """Create a scratch warehouse that inherits the source tables without copying them."""
        return Warehouse(self.spark, create_scratch_folder(self.spark), parent=self)

    def section(self, name: str) -> "Warehouse":
        """Return a warehouse in a subdirectory, for tables scoped to a single job or run."""
        return Warehouse(self.spark, f"{self.root}/{name}")

    def stream_history(
        self, spec: TableSpec, bytes_per_batch: int = 2**38
    ) -> DataFrame:
        """Stream a source table's history, with no ordering guarantee."""
        if files.exists(self.spark, self._history_path(spec)):
            pattern = files.build_entry_glob(self.root, f"{spec.name}.parquet")
            reader = self.spark.readStream.schema(spec.schema)
            return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)
        if self.landing.has(spec):
            return self.landing.stream(spec)
        raise self._missing(spec)

    def sql(self, query: str, parameters: dict | list | None = None) -> DataFrame:
        """Run a SQL query against current table snapshots, exposed as temporary views by name.

        Only tables mentioned in the query are opened, so the others need not exist.
        """
        tokens = {*re.findall(r"\w+", query.lower()), *query.lower().split("`")}
        entries = {
            path.rpartition("/")[2]
            for path in files.glob_paths(self.spark, self.root, "*")
        }
        table_names = [
            name for name in entries | set(_TABLE_SPECS) if name.lower() in tokens
        ]
        specs = (
            _TABLE_SPECS.get(n) or read_table_spec(self.spark, f"{self.root}/{n}")
            for n in table_names
        )
        tables = [
            table for table in map(self._open, filter(None, specs)) if table.exists()
        ]
        with _views_lock, ExitStack() as cleanup:
            for table in tables:
                table.read().createOrReplaceTempView(f"`{table.spec.name}`")
                cleanup.callback(self.spark.catalog.dropTempView, table.spec.name)
            return self.spark.sql(query, args=parameters)

    def archived_and_landed(self, spec: TableSpec) -> DataFrame:
        """Read a source table, including its landed records even if it has an archive."""
        has_both = files.exists(
            self.spark, self._history_path(spec)
        ) and self.landing.has(spec)
        return (
            self.read(spec).unionByName(self.landing.read(spec))
            if has_both
            else self.read(spec)
        )

    def responses(self, spec: TableSpec) -> DataFrame:
        """Read a response archive with enough partitions to decode it on every core.

        Response bodies are highly compressible, so a few small files can take minutes to parse.
        """
        df = self.read(spec)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if df.rdd.getNumPartitions() < parallelism
            else df
        )

    def notes(self) -> DataFrame:
        """Read the notes table."""
        return self.read(catalog.NOTES)

    def reactions(self) -> DataFrame:
        """Read the reactions table."""
        return self.read(catalog.REACTIONS)

    def excluded(self) -> DataFrame:
        """Read the users excluded from the list and the chart."""
        return self.read(catalog.EXCLUDED_USERS)

    def accounts(self) -> DataFrame:
        """Read the polled accounts."""
        return self.read(catalog.POLLED_ACCOUNTS)

    def results(self) -> DataFrame:
        """Read the results that the sender recorded for earlier requests."""
        return self.read(catalog.ACTION_RESULTS)

    def instances(self) -> list[Instance]:
        """Load the configured server instances."""
        return load_instances(self.read(catalog.INSTANCE_CONFIG))

    def _open(self, spec: TableSpec) -> Table | PublishedTable:
        if spec.published:
            return self.published_table(spec)
        return self.keyed_table(spec) if spec.keys else self.table(spec)

    def _missing(self, spec: TableSpec) -> MissingTableError:
        return MissingTableError(
            f"there is no table {spec.name} in {(self._parent or self).root}"
        )

    def _history_path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}.parquet"

    def _history(self, spec: TableSpec) -> DataFrame | None:
        if spec not in catalog.SOURCE_TABLES:
            return None
        if self._parent is not None:
            parent_table = self._parent.table(spec)
            return parent_table.read() if parent_table.exists() else None
        path = self._history_path(spec)
        if files.exists(self.spark, path):
            return self.spark.read.schema(spec.schema).parquet(files.escape_glob(path))
        return self.landing.read(spec) if self.landing.has(spec) else None
