"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing an intermediate result truncates its lineage, protects it from executor loss, and
gives the planner accurate size statistics, so later joins broadcast it only when it is small.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from kudoscope.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, outlives_scope: bool = False) -> str:
    """Create an empty folder that is deleted when the `scratch_scope` or the application exits."""
    folder = f"{_get_shared_folder(spark).rstrip('/')}/kudoscope-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    if not outlives_scope and (scope := _scope.get()):
        scope.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the folders that `create_scratch_folder` created inside the block."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def materialize(df: DataFrame, supersedes: DataFrame | None = None) -> DataFrame:
    """Compute `df` once, write it to a scratch table, and return a DataFrame that reads the table.

    If `supersedes` is an earlier result of this function, its table is deleted after the write, so
    a loop keeps at most two iterations on disk.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    # Disable dictionary encoding for faster writes and file sizes closer to the in-memory size.
    df.write.option("parquet.enable.dictionary", "false").parquet(folder, mode="append")
    if supersedes is not None and supersedes in _folders:
        file_system, hadoop_path = files.resolve_hadoop_path(
            spark, _folders.pop(supersedes)
        )
        file_system.delete(hadoop_path, True)
    table = spark.read.schema(df.schema).parquet(folder)
    _folders[table] = folder
    return table
