"""Filter documents by their per-document verdicts.

Filters compute verdicts on narrow rows without the text column. Verdicts are joined back on
`row_key`, which also distinguishes documents with null or duplicate ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudoscope.operators.joins import split_join
from kudoscope.operators.ranking import top_per_group


def row_key() -> Column:
    """Build a non-null join key from the document id and a hash of its text."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text")).alias(
        "row_key"
    )


def dedup_priority(*order_by: Column) -> Column:
    """Build a deduplication sort key: `order_by`, then id with nulls last. The lowest key is kept.

    The key is unique even for duplicate rows, whose ties are broken by input position. That is
    nondeterministic, so materialize the column before using it more than once.
    """
    return F.struct(
        *order_by,
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("place"),
    ).alias("seniority")


def _with_row_key(documents: DataFrame) -> DataFrame:
    # Nest the caller's columns in a struct to avoid name collisions with intermediate columns.
    return documents.select(row_key(), F.struct("*").alias("document"))


def kept_documents(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the documents whose verdict is `kept`, preserving all columns and duplicate rows."""
    kept_keys = verdicts.filter("kept").select("row_key").distinct()
    return split_join(
        _with_row_key(documents), kept_keys, "row_key", "left_semi"
    ).select("document.*")


def kept_documents_once(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Like `kept_documents`, but deduplicated by id and text."""
    tiebreaker = (
        F.col("document").dropFields("text").cast("string").alias("other_columns")
    )
    deduplicated = top_per_group(
        _with_row_key(documents).select("*", tiebreaker),
        ["row_key"],
        ["other_columns"],
        1,
    )
    kept_keys = verdicts.filter("kept").select("row_key")
    return deduplicated.join(kept_keys, "row_key", "left_semi").select("document.*")
