"""Spark session setup with the recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    # Joins rely on adaptive execution to split partitions skewed by viral notes or heavy users.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spark's default INT96 timestamps have no statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Loops and micro-batches rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The action ledger never evicts a request, so its state must be able to exceed the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from spark-submit."""
    options = {**_RECOMMENDED_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName("kudoscope").config(map=options).getOrCreate()
