"""Partition sizing based on row counts.

Adaptive query execution (AQE) sizes tasks by compressed bytes and never exceeds the session's
shuffle partition count. Narrow rows take many times their compressed size in a hash table or sort.
Stages that buffer such rows therefore repartition to an explicit count, which AQE does not coalesce.
"""

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK = 500_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses every core and averages at most `ROWS_PER_TASK` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
