"""Exact deduplication: group by a 128-bit hash, then compare bytes within each group."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudoscope.llm.columns import WHITE_SPACE, string_or_empty
from kudoscope.llm.verdicts import row_key, dedup_priority
from kudoscope.operators.joins import semi_join, split_join
from kudoscope.scratch import materialize


def without_white_space(text: Column) -> Column:
    """Remove whitespace so that texts differing only in whitespace compare equal."""
    return F.regexp_replace(text, f"[{WHITE_SPACE}]+", "")


def exact_copies(
    documents: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    prefer_longest: bool = False,
) -> DataFrame:
    """Return `(doc_id, keep_id, group_size, kept, text_sha256, row_key)` for every input row.

    Texts are duplicates if they are byte-identical after `normalise`. Each group keeps the smallest
    id, or with `prefer_longest` the smallest id among the longest original texts. `text_sha256` is
    the digest of the normalised text, for comparisons with other corpora.

    The first pass groups by MD5 hash only. Texts that share a hash are then re-read and compared
    byte for byte, first within each partition, so a partition shuffles only one copy of each
    distinct text. MD5 collisions can be crafted, so a group containing one is regrouped by content.
    Results are joined back to the rows with skew-aware joins that split hot keys.

    Null texts are treated as empty, and long texts are hashed and compared without truncation.
    Null ids sort last. Identical rows count as duplicates: each gets an output row, and exactly one
    row per group is `kept`. Other columns are ignored, and empty input produces empty output.
    """
    text = string_or_empty("text")
    priority_cols = [(-F.length(text)).alias("shortness")] if prefer_longest else []
    content = normalise(text) if normalise else text
    # The generator blocks pushdown of filters on the hash, which would duplicate `normalise`.
    hashed_docs = documents.select(
        "doc_id",
        row_key(),
        dedup_priority(*priority_cols),
        F.explode(F.array(content.cast("binary"))).alias("content"),
    ).withColumns({"hash": F.md5("content"), "text_sha256": F.sha2("content", 256)})

    hashes = materialize(hashed_docs.drop("content"))
    duplicate_groups = materialize(_find_duplicate_groups(hashes, "hash"))
    distinct_contents = semi_join(
        hashed_docs.select("hash", "content"), duplicate_groups, "hash"
    ).distinct()
    collisions = materialize(
        distinct_contents.groupBy("hash").count().filter("count > 1").select("hash")
    )
    if collisions.isEmpty():
        return _flag_duplicates(hashes, duplicate_groups, "hash")

    non_colliding_docs = split_join(hashes, collisions, "hash", "left_anti")
    colliding_docs = materialize(semi_join(hashed_docs, collisions, "hash"))
    resolved_collisions = _flag_duplicates(
        colliding_docs, _find_duplicate_groups(colliding_docs, "content"), "content"
    )
    return _flag_duplicates(non_colliding_docs, duplicate_groups, "hash").unionByName(
        resolved_collisions
    )


def _find_duplicate_groups(df: DataFrame, key_col: str) -> DataFrame:
    """Return the canonical row's priority (`keeper`) and the `group_size` for each duplicated key."""
    aggregations = F.min("seniority").alias("keeper"), F.count("*").alias("group_size")
    return df.groupBy(key_col).agg(*aggregations).filter("group_size > 1")


def _flag_duplicates(
    df: DataFrame, duplicate_groups: DataFrame, key_col: str
) -> DataFrame:
    canonical = F.coalesce("keeper", "seniority")
    return split_join(df, duplicate_groups, key_col, "left").select(
        "doc_id",
        canonical.doc_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("seniority.place") == canonical.place).alias("kept"),
        "text_sha256",
        "row_key",
    )
