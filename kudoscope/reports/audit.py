"""Data quality checks for the note and reaction tables, which declare no constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudoscope.plans.facts import REACTION_KEY

_KEY_CHECKS = ("null_key", "repeated_key", "conflicting_key")


def store_audit(notes: DataFrame, reactions: DataFrame) -> DataFrame:
    """Count failing rows per table and check. A row can fail several checks.

    Both tables are checked for `null_key`, `repeated_key` (duplicates after a key's first row) and
    `conflicting_key` (all rows of a key with conflicting values). Notes are also checked for
    `null_timestamp`, and reactions for `unknown_note`.
    """
    # Compare hashes to avoid shuffling the full text.
    hashed_notes = notes.withColumn("text", F.unhex(F.sha2("text", 256)))
    null_timestamp_count = F.count_if(F.col("timestamp").isNull()).alias(
        "null_timestamp"
    )
    note_failures = _count_failures_by_key(
        hashed_notes, ["noteid"], null_timestamp_count
    )

    known_notes = notes.select("noteid").distinct().withColumn("known", F.lit(True))
    is_unknown_note = F.col("noteid").isNotNull() & F.col("known").isNull()
    reaction_failures = (
        _count_failures_by_key(reactions, REACTION_KEY)
        .groupBy("noteid")
        .agg(*_build_sum_columns(["total_rows", *_KEY_CHECKS]))
        .join(known_notes, "noteid", "left")
        .withColumn("unknown_note", F.when(is_unknown_note, F.col("total_rows")))
    )
    return _summarize_checks("notelist", note_failures, "null_timestamp").unionByName(
        _summarize_checks("reactionlist", reaction_failures, "unknown_note")
    )


def _count_failures_by_key(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count each key's total rows and the rows that fail each check."""
    values = F.struct(*[name for name in df.columns if name not in key_cols])
    is_key_complete = F.concat(*key_cols).isNotNull()
    row_count = F.count("*")
    return df.groupBy(*key_cols).agg(
        row_count.alias("total_rows"),
        F.when(~is_key_complete, row_count).alias("null_key"),
        F.when(is_key_complete, row_count - 1).alias("repeated_key"),
        F.when(is_key_complete & (F.min(values) != F.max(values)), row_count).alias(
            "conflicting_key"
        ),
        *extra_aggs,
    )


def _build_sum_columns(names: Sequence[str]) -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in names]


def _summarize_checks(
    table_name: str, counts: DataFrame, extra_check: str
) -> DataFrame:
    checks = [*_KEY_CHECKS, extra_check]
    return (
        counts.agg(*_build_sum_columns(["total_rows", *checks]))
        .unpivot("total_rows", checks, "check_name", "failing_rows")
        .select(
            F.lit(table_name).alias("table_name"),
            "check_name",
            "failing_rows",
            "total_rows",
        )
    )
