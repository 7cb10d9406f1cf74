"""Detect near-duplicate pages from the hashes and lengths of their lines."""

from collections import Counter
from collections.abc import Callable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kudoscope.llm.html_lines import Line, Region
from kudoscope.operators.sequences import with_running_sums
from kudoscope.scratch import materialize

DuplicatePredicate = Callable[[dict, dict], bool]

_IN_ARTICLE, _HEADLINE = 1, 2
# Large enough to cover a date and a counter, but too small for almost any article.
_STAMP_CHARS = 64


def signature(line: Line) -> int:
    """Return a 61-bit hash of the line, followed by its headline and in-article flag bits."""
    flags = _HEADLINE * line.is_headline | _IN_ARTICLE * (line.region == Region.ARTICLE)
    return xxh3_64_intdigest(line.text.encode()) >> 3 << 2 | flags


def unpacked(row: dict) -> dict:
    """Decode a page's `signatures` and `sizes` in place and return the row.

    `body` maps line hashes to character counts. It covers only the article if the article contains
    a headline, and the whole page otherwise.
    """
    signatures = row.pop("signatures")
    row["lines"] = [sig >> 2 for sig in signatures]
    row["in_article"] = bytes(sig & _IN_ARTICLE for sig in signatures)
    row["declared"] = any(sig & _IN_ARTICLE and sig & _HEADLINE for sig in signatures)
    row["body"], row["headlines"] = Counter(), set()
    for line_hash, sig, size in zip(row["lines"], signatures, row.pop("sizes")):
        if sig & _IN_ARTICLE or not row["declared"]:
            row["body"][line_hash] += size
            if sig & _HEADLINE:
                row["headlines"].add(line_hash)
    return row


def are_near_copies(page: dict, other: dict, beyond_doubt: bool = False) -> bool:
    """Return whether two pages are near-duplicates on the same host.

    Pages match if they share their headlines and at least 90% of each body. Short articles in a
    large template can be false positives, so with `beyond_doubt` this rule also requires equal
    paths or a marked-up article on both pages. Pages also match if they differ by at most
    `_STAMP_CHARS`, share at least two thirds of each body, and have the same headlines or path.
    """
    if page["host"] != other["host"]:
        return False
    common = page["body"] & other["body"]
    shared_chars = common.total()
    diff_chars = max(page["body"].total(), other["body"].total()) - shared_chars
    same_path = page["path"] == other["path"]
    same_headlines = page["headlines"] | other["headlines"] <= common.keys()
    if diff_chars <= _STAMP_CHARS and 2 * diff_chars <= shared_chars:
        return same_path or same_headlines
    is_confident = same_path or (page["declared"] and other["declared"])
    return (
        same_headlines
        and 9 * diff_chars <= shared_chars
        and (is_confident or not beyond_doubt)
    )


def with_page_positions(
    pages: DataFrame, is_duplicate: DuplicatePredicate, batch_size: int
) -> DataFrame:
    """Add a `row` number ordered by host and path, and a batch ID `run` per `batch_size` pages.

    Consecutive duplicates form a group that shares one position, `place`, even across batch
    boundaries. `leads` flags the first page of each group.
    """

    def flag_leaders(table: pa.Table) -> pa.Table:
        batch = table.sort_by("row")
        pairs = pairwise(map(unpacked, batch.to_pylist()))
        return batch.append_column(
            "leads", [[True, *(not is_duplicate(*pair) for pair in pairs)]]
        )

    numbered_df, _ = with_running_sums(pages, ["host", "path", "digest"], row=F.lit(1))
    batch_id, next_batch_id = (
        F.floor((F.col("row") + offset) / batch_size) for offset in (0, 1)
    )
    batches = numbered_df.withColumn(
        "run", F.explode(F.array_distinct(F.array(batch_id, next_batch_id)))
    )
    flagged_df = batches.groupBy("run").applyInArrow(
        flag_leaders, batches.withColumn("leads", F.lit(True)).schema
    )
    flagged_df = materialize(flagged_df.filter(F.col("run") == batch_id))
    indexed_df, _ = with_running_sums(
        flagged_df, ["row"], place=F.col("leads").cast("int")
    )
    return materialize(indexed_df, supersedes=flagged_df)
