"""Window functions for groups that are too large for a single task.

A standard window sorts each group in one task. These operators first range-partition the rows by
sort order into blocks of roughly equal size. Windows then run within each block, and state is
carried across block boundaries by one summary row per group and block.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kudoscope.scratch import materialize

BLOCK_COLUMN = "_block"


def assign_range_blocks(df: DataFrame, *order: Column | str) -> DataFrame:
    """Assign a block id to each row. `order` lists the group keys first, then the sort columns.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(BLOCK_COLUMN, F.spark_partition_id())
    )


def with_previous(
    blocks: DataFrame, key: str, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add `value_col` from the key's previous row, like `lag`. Times must be unique per key."""
    return _with_neighbour(blocks, key, time_col, value_col, output_col, step=-1)


def with_next(
    blocks: DataFrame, key: str, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add `value_col` from the key's next row, like `lead`. Times must be unique per key."""
    return _with_neighbour(blocks, key, time_col, value_col, output_col, step=1)


def _with_neighbour(
    blocks: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    output_col: str,
    step: int,
) -> DataFrame:
    boundary_value = (
        F.min_by(value_col, time_col) if step > 0 else F.max_by(value_col, time_col)
    )
    key_window = Window.partitionBy(key).orderBy(BLOCK_COLUMN)
    boundaries = (
        blocks.groupBy(key, BLOCK_COLUMN)
        .agg(boundary_value.alias("_edge"))
        .withColumn("_edge", F.lead("_edge", step).over(key_window))
    )
    block_window = Window.partitionBy(key, BLOCK_COLUMN).orderBy(time_col)
    is_boundary = F.lead(BLOCK_COLUMN, step).over(block_window).isNull()
    neighbour = F.when(is_boundary, F.col("_edge")).otherwise(
        F.lead(value_col, step).over(block_window)
    )
    return (
        blocks.join(boundaries, [key, BLOCK_COLUMN])
        .withColumn(output_col, neighbour)
        .drop("_edge")
    )


def with_earlier_max(
    blocks: DataFrame, key: str, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum `value_col` over the key's preceding rows. Times must be unique per key."""
    key_window = (
        Window.partitionBy(key)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_maxima = (
        blocks.groupBy(key, BLOCK_COLUMN)
        .agg(F.max(value_col).alias(output_col))
        .withColumn(output_col, F.max(output_col).over(key_window))
    )
    block_window = (
        Window.partitionBy(key, BLOCK_COLUMN)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_max = F.greatest(output_col, F.max(value_col).over(block_window))
    return blocks.join(prefix_maxima, [key, BLOCK_COLUMN]).withColumn(
        output_col, running_max
    )


def with_position(
    blocks: DataFrame, key: str, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number the rows of each non-null key from 1, like `row_number`."""
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy(BLOCK_COLUMN))
    offsets = (
        blocks.groupBy(key, BLOCK_COLUMN)
        .count()
        .select(key, BLOCK_COLUMN, (running_count - F.col("count")).alias(output_col))
    )
    local_position = F.row_number().over(
        Window.partitionBy(key, BLOCK_COLUMN).orderBy(*order)
    )
    return blocks.join(offsets, [key, BLOCK_COLUMN]).withColumn(
        output_col, F.col(output_col) + local_position
    )


def with_running_sums(
    df: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add running sums of integer columns over a global ordering, and also return the totals.

    Collects one row per block to the driver, so at most one per shuffle partition.
    """
    blocks = assign_range_blocks(df, *order)
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    by_block = {
        row[BLOCK_COLUMN]: row
        for row in blocks.groupBy(BLOCK_COLUMN).agg(*sums).collect()
    }
    block_ids = range(max(by_block, default=0) + 1)
    block_window = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns, totals = {}, {}
    for name, amount in amounts.items():
        block_sums = (
            by_block[block_id][name] if block_id in by_block else 0
            for block_id in block_ids
        )
        *offsets, totals[name] = accumulate(block_sums, initial=0)
        columns[name] = F.get(F.lit(offsets), F.col(BLOCK_COLUMN)) + F.sum(amount).over(
            block_window
        )
    return blocks.withColumns(columns).drop(BLOCK_COLUMN), totals


def explode_count(
    df: DataFrame, count: Column, output_col: str, chunk: int = 10_000
) -> DataFrame:
    """Explode each row into rows numbered 1 to `count`, in chunks to support very large counts."""
    chunks = df.filter(count > 0).withColumn(
        "_from", F.explode(F.sequence(F.lit(1), count, F.lit(chunk)))
    )
    numbers = F.sequence("_from", F.least(F.col("_from") + (chunk - 1), count))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(output_col, F.explode(numbers))
        .drop("_from")
    )
