"""Share-of-total, sorting and top-k-per-group operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT_BUCKETS = 1024


def with_share(counts: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add each row's fraction of the sum of `value_col`, or null if that sum is zero.

    `counts` is scanned twice, so it should be materialized.
    """
    total = counts.agg(F.sum(value_col)).scalar()
    return counts.withColumn(output_col, F.try_divide(value_col, total))


def sort_by_count_desc(counts: DataFrame) -> DataFrame:
    """Sort by `num` descending, using the other columns as tiebreakers."""
    return counts.orderBy(
        F.desc("num"), *[name for name in counts.columns if name != "num"]
    )


def with_position_hash(df: DataFrame) -> DataFrame:
    """Add a hash of each row's input position to distinguish duplicates in `sort_evenly`.

    Adaptive query execution sizes tasks by compressed bytes, and duplicates compress to almost
    nothing. The hash does not, so duplicates are split in joins and sorts like any other skewed key.
    `df` must not have been shuffled, or row positions could change when a task is retried.
    """
    return df.withColumn("_origin", F.xxhash64(F.monotonically_increasing_id()))


def sort_evenly(df: DataFrame, *order: str) -> DataFrame:
    """Sort rows, breaking ties by position hash so that duplicates are spread across tasks."""
    return df.orderBy(*order, "_origin").drop("_origin")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `position`.

    No task processes a whole group. For small `k`, Spark's window group limit prunes each input
    partition before the shuffle; for larger `k`, a salted first pass does the same.
    """

    def select_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("position", position).filter(
            F.col("position") <= k
        )

    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = select_top_k(df, *keys, F.pmod(F.hash(*df.columns), F.lit(_SALT_BUCKETS)))
    return select_top_k(df, *keys)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Keep all rows tied for first per key. Lower-ranked rows are pruned before the shuffle."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")
