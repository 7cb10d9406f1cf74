"""Extract main text by diffing each page against those with the nearest URLs on the same host.

Neighbouring pages tend to share a template but not an article. Each page's lines are aligned with
a neighbour's by longest common subsequence, and the shared lines are removed as boilerplate.

Only line hashes are sorted and compared. The pages are read a second time to apply the deletions,
which avoids materialising a copy of them on the cluster.
"""

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kudoscope.llm.alignment import longest_common_subsequence
from kudoscope.llm.columns import string_or_empty
from kudoscope.llm.html_lines import Line, parse_html
from kudoscope.llm.main_region import filter_lines, select_main_lines
from kudoscope.llm.page_versions import (
    DuplicatePredicate,
    are_near_copies,
    signature,
    unpacked,
    with_page_positions,
)
from kudoscope.llm.tasks import map_column
from kudoscope.llm.urls import extract_host, extract_path
from kudoscope.operators.joins import split_join
from kudoscope.operators.ranking import top_per_group
from kudoscope.scratch import materialize

# Deduplication key: pages on the same host with identical lines are compared only once.
_PAGE_KEY = ["host", "digest"]


def extract_main_text(
    pages: DataFrame,
    num_neighbours: int = 3,
    trust_markup: bool = True,
    batch_size: int = 256,
) -> DataFrame:
    """Return `(page_id, url, text, shared_lines)` per row, joining the retained lines with spaces.

    Each page is compared with the `num_neighbours` nearest pages on its host in path order. Lines
    shared with a majority of them are removed and counted in `shared_lines`. Pages with identical
    lines count as one page at their smallest path. So do adjacent near-duplicates, though each
    keeps its own text. A candidate neighbour is skipped if it is a near-duplicate of the page or
    contains all of its lines, with no limit on how many are skipped. Hosts are processed in
    overlapping batches of `batch_size` pages, so neither host nor batch size affects the result.

    Short articles in a large template can be mistaken for near-duplicates. If no other page reveals
    their template, those that are not high-confidence duplicates are compared with each other.

    Diffing cannot detect boilerplate that varies between pages, such as adverts and reader
    comments, and it would remove a sentence that two articles happen to share. `trust_markup`
    addresses both for pages with semantic markup. Marked boilerplate is dropped. A line inside an
    `<article>` is removed only if a full set of neighbours and all other nearby pages contain it.
    If an `<article>` or `<main>` region contains the headline or half of the remaining text, lines
    outside it are dropped. Without such a region, the fallback is the smallest container with the
    headline and over half of the remaining text, plus any containers with the same style.

    Null or empty HTML produces empty text, and very long HTML is parsed and aligned in full. A page
    with no host, or the only page on its host, has no neighbours. Ties on path are broken by a hash
    of the lines. IDs are only passed through, so they may be null. Duplicate rows each get the same
    text. Other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= num_neighbours <= batch_size // 2:
        raise ValueError("partners must lie between 1 and half of run_pages")

    def parse_lines(htmls: pa.Array) -> Iterator[list[Line]]:
        for html in htmls.to_pylist():
            lines = parse_html(html).lines
            if trust_markup:
                yield filter_lines(lines, (not line.is_furniture for line in lines))
            else:
                yield [Line(line.text) for line in lines]

    def compute_signatures(htmls: pa.Array) -> list[Sequence]:
        parsed = list(parse_lines(htmls))
        signatures = [list(map(signature, lines)) for lines in parsed]
        sizes = [[len(line.text) for line in lines] for lines in parsed]
        return [list(map(_digest, signatures)), signatures, sizes]

    def serialize_lines(htmls: pa.Array) -> list[Sequence]:
        parsed = list(parse_lines(htmls))
        digests = [_digest(map(signature, lines)) for lines in parsed]
        return [digests, [json.dumps(lines, ensure_ascii=False) for lines in parsed]]

    html_df = pages.select(
        "page_id", "url", extract_host("url"), string_or_empty("html").alias("html")
    )
    valid_host_df = html_df.filter(F.col("host") != "").select(
        "host", extract_path("url"), "html"
    )
    schema = "digest BINARY, signatures ARRAY<BIGINT>, sizes ARRAY<INT>"
    distinct_df = (
        map_column(valid_host_df, "html", schema, compute_signatures)
        .filter(F.size("signatures") > 0)
        .groupBy(_PAGE_KEY)
        .agg(
            F.min("path").alias("path"),
            F.any_value("signatures").alias("signatures"),
            F.any_value("sizes").alias("sizes"),
        )
    )
    shared_df = materialize(_find_shared_lines(distinct_df, num_neighbours, batch_size))
    lines_df = map_column(
        html_df, "html", "digest BINARY, lines STRING", serialize_lines
    )
    joined_df = split_join(lines_df, shared_df, _PAGE_KEY, "left").select(
        "page_id",
        "url",
        F.struct("lines", F.coalesce("shared", F.array())).alias("page"),
    )
    return map_column(
        joined_df, "page", "text STRING, shared_lines INT", _strip_boilerplate
    )


def _digest(signatures: Iterable[int]) -> bytes:
    return xxh3_128_digest(np.fromiter(signatures, "<i8").tobytes())


def _find_shared_lines(
    pages: DataFrame, num_neighbours: int, batch_size: int
) -> DataFrame:
    """Return `(host, digest, shared)` for pages with lines to remove; `shared` lists their indices."""
    indexed_df = with_page_positions(pages, are_near_copies, batch_size)
    shared_df = _search_neighbours(indexed_df, num_neighbours, are_near_copies)

    groups = indexed_df.groupBy("place").agg(
        (F.min("path") < F.max("path")).alias("several_paths")
    )
    multipath = split_join(
        indexed_df, groups.filter("several_paths"), "place", "left_semi"
    )
    ambiguous = materialize(
        multipath.join(shared_df, _PAGE_KEY, "left_anti").select(pages.columns)
    )
    if ambiguous.isEmpty():
        return shared_df
    is_duplicate = partial(are_near_copies, beyond_doubt=True)
    indexed_df = with_page_positions(ambiguous, is_duplicate, batch_size)
    return shared_df.unionByName(
        _search_neighbours(indexed_df, num_neighbours, is_duplicate)
    )


def _search_neighbours(
    indexed_df: DataFrame, num_neighbours: int, is_duplicate: DuplicatePredicate
) -> DataFrame:
    """Compare each page with the leader (first page) of each nearby near-duplicate group.

    A page's search radius grows until each side has enough neighbours or reaches the host boundary.
    """
    leaders = indexed_df.filter("leads").drop("run")
    bounds = leaders.groupBy("host").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    max_per_side = radius = 2 * num_neighbours
    window = F.sequence(F.min("place") - radius, F.max("place") + radius).alias("place")
    candidate_keys = (
        indexed_df.groupBy("run").agg(window).withColumn("place", F.explode("place"))
    )
    pages, results = indexed_df, []
    while True:
        candidates = split_join(candidate_keys, leaders, "place")
        diffs = _compare_pages(pages, candidates, num_neighbours, radius, is_duplicate)
        expand_left = (F.col("before") < num_neighbours) & (
            F.col("place") - radius > F.col("first")
        )
        expand_right = (F.col("after") < num_neighbours) & (
            F.col("place") + radius < F.col("last")
        )
        diffs = materialize(
            split_join(diffs, bounds, "host").withColumn(
                "short", expand_left | expand_right
            )
        )
        results.append(
            diffs.filter("NOT short AND size(shared) > 0").select(*_PAGE_KEY, "shared")
        )
        if diffs.filter("short").isEmpty():
            return reduce(DataFrame.unionByName, results)
        radius *= 16
        pages = indexed_df.join(diffs.filter("short"), _PAGE_KEY, "left_semi")
        pages = materialize(pages.withColumn("run", F.col("row")))
        candidate_keys = _find_distant_candidates(
            pages, leaders, max_per_side, radius, is_duplicate
        )


def _compare_pages(
    pages: DataFrame,
    candidates: DataFrame,
    num_neighbours: int,
    radius: int,
    is_duplicate: DuplicatePredicate,
) -> DataFrame:
    """Find each page's `shared` lines and count its eligible neighbours `before` and `after` it."""

    def compare_batch(batch: pa.Table) -> pa.Table:
        rows = batch.sort_by("place").to_pylist()
        leaders = [unpacked(row) for row in rows if row["offered"]]
        positions = [leader["place"] for leader in leaders]
        results = []
        for page in (unpacked(dict(row)) for row in rows if not row["offered"]):
            pos = page["place"]
            window = slice(
                bisect_left(positions, pos - radius),
                bisect_right(positions, pos + radius),
            )
            neighbours = _rank_candidates(page, leaders[window], is_duplicate)
            before = sum(other["place"] < pos for other in neighbours)
            after = len(neighbours) - before
            shared = _find_template_lines(page, neighbours, num_neighbours)
            results.append((page["host"], page["digest"], pos, before, after, shared))
        fields = [
            ("before", pa.int32()),
            ("after", pa.int32()),
            ("shared", pa.list_(pa.int32())),
        ]
        schema = pa.schema([*batch.select([*_PAGE_KEY, "place"]).schema, *fields])
        return pa.table(list(map(list, zip(*results))), schema)

    schema = "host STRING, digest BINARY, place BIGINT, before INT, after INT, shared ARRAY<INT>"
    return (
        pages.withColumn("offered", F.lit(False))
        .unionByName(candidates.withColumn("offered", F.lit(True)))
        .groupBy("run")
        .applyInArrow(compare_batch, schema)
    )


def _find_distant_candidates(
    pages: DataFrame,
    leaders: DataFrame,
    limit: int,
    radius: int,
    is_duplicate: DuplicatePredicate,
) -> DataFrame:
    """Return `(run, place)` for each page's nearest eligible neighbours within `radius`.

    At most `limit` neighbours are returned on each side of a page.
    """

    def check_comparable(pairs: pa.StructArray) -> list[Sequence]:
        sides = (map(unpacked, side.to_pylist()) for side in pairs.flatten())
        return [
            [_is_comparable(page, other, is_duplicate) for page, other in zip(*sides)]
        ]

    content = F.struct("host", "path", "place", "signatures", "sizes")
    bucket = F.floor(F.col("place") / radius)
    probe_buckets = F.explode(F.sequence(bucket - 1, bucket + 1))
    queries = pages.select(
        "host", "run", content.alias("page"), probe_buckets.alias("stretch")
    )
    candidates = leaders.select(
        "host", "place", content.alias("other"), bucket.alias("stretch")
    )
    pairs = (
        split_join(candidates, queries, ["host", "stretch"])
        .withColumn("step", F.col("place") - F.col("page.place"))
        .filter(F.abs("step") <= radius)
        .select("run", "place", "step", F.struct("page", "other").alias("pair"))
    )
    eligible_df = map_column(pairs, "pair", "suits BOOLEAN", check_comparable).filter(
        "suits"
    )
    distances_df = eligible_df.withColumns(
        {"side": F.col("step") > 0, "step": F.abs("step")}
    )
    return top_per_group(distances_df, ["run", "side"], ["step"], limit).select(
        "run", "place"
    )


def _is_comparable(page: dict, other: dict, is_duplicate: DuplicatePredicate) -> bool:
    return (
        other["host"] == page["host"]
        and other["place"] != page["place"]
        and not set(page["lines"]).issubset(other["lines"])
        and not is_duplicate(page, other)
    )


def _rank_candidates(
    page: dict, leaders: list[dict], is_duplicate: DuplicatePredicate
) -> list[dict]:
    """Return the eligible `leaders`, ranked by longest common path prefix, then by proximity."""

    def distance(other: dict) -> tuple[int, int]:
        common_path = commonprefix([page["path"], other["path"]])
        return -len(common_path), abs(other["place"] - page["place"])

    candidates = (
        other for other in leaders if _is_comparable(page, other, is_duplicate)
    )
    return sorted(candidates, key=distance)


def _find_template_lines(page: dict, neighbours: list[dict], top_k: int) -> list[int]:
    alignments = (
        longest_common_subsequence(page["lines"], other["lines"])
        for other in neighbours
    )
    votes = Counter(chain.from_iterable(islice(alignments, top_k)))
    majority = {
        line for line, count in votes.items() if 2 * count > min(top_k, len(neighbours))
    }
    non_article_lines = {line for line in majority if not page["in_article"][line]}
    article_lines = {
        line for line in majority - non_article_lines if votes[line] == top_k
    }
    while article_lines and (alignment := next(alignments, None)) is not None:
        article_lines.intersection_update(alignment)
    return sorted(non_article_lines | article_lines)


def _strip_boilerplate(pages: pa.StructArray) -> list[Sequence]:
    """Remove the shared lines, then select the main content region from the remaining lines."""
    texts, counts = [], []
    for lines_json, shared in zip(*(column.to_pylist() for column in pages.flatten())):
        lines, to_drop = json.loads(lines_json), set(shared)
        remaining = filter_lines(
            map(Line._make, lines), (i not in to_drop for i in range(len(lines)))
        )
        texts.append(" ".join([line.text for line in select_main_lines(remaining)]))
        counts.append(len(to_drop))
    return [texts, counts]
