"""Run pipeline stages with checkpoints, so an interrupted job loses only its current stage."""

from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from kudoscope.scratch import scratch_scope
from kudoscope.sources import files

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def write_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    tables_dir: str,
    output_dir: str,
) -> dict[str, str]:
    """Write each stage's result to `output_dir/<name>/attempt-<n>` and return the paths by name.

    The first stage receives `docs`, which must be a file scan, and each later stage receives the
    previous stage's output. Stages with a `_SUCCESS` marker are skipped. An interrupted stage is
    rerun in a new attempt folder, so nothing is overwritten. Raises `FileExistsError` if
    `output_dir` was initialised for different input files.
    """
    spark, stage_paths = docs.sparkSession, {}
    _claim_output(output_dir, docs)
    for name, stage in stages:
        attempts = files.glob_paths(spark, f"{output_dir}/{name}", "attempt-*")
        folder = next(
            (path for path in attempts if files.exists(spark, f"{path}/_SUCCESS")), None
        )
        if folder is None:
            last_attempt = max(
                (int(path.rpartition("-")[2]) for path in attempts), default=0
            )
            folder = files.qualify_path(
                spark, f"{output_dir}/{name}/attempt-{last_attempt + 1}"
            )
            with scratch_scope():
                writer = stage(spark, docs, tables_dir).write
                writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
                )
                writer.parquet(folder)
        stage_paths[name], docs = folder, spark.read.parquet(files.escape_glob(folder))
    return stage_paths


def _claim_output(output_dir: str, docs: DataFrame) -> None:
    spark = docs.sparkSession
    marker_path = f"{output_dir}/_input"
    input_paths_hash = (
        sha256("\n".join(sorted(docs.inputFiles())).encode()).hexdigest().encode()
    )
    if not files.exists(spark, marker_path):
        files.write_bytes(spark, marker_path, input_paths_hash)
    if files.read_bytes(spark, marker_path) != input_paths_hash:
        raise FileExistsError(f"{output_dir} was begun for other input files")
