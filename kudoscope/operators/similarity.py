"""Exact set similarity self-join using Jaccard similarity.

Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). If two sets share at least `n` items and both are sorted by ascending item frequency, their
prefixes (all but the last `n - 1` items) must overlap. Only rare items therefore generate
candidate pairs, and a set's most frequent items are only looked up to verify the remaining
candidates. No pair is missed and every item counts toward the similarity.

Identical sets are deduplicated before the search, leaving one representative (`leader`) per group.
The resulting pairs are then expanded back to all owners.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kudoscope.operators.joins import split_join
from kudoscope.scratch import materialize

# Items are ordered by cell: a log-scale frequency class, subdivided by hash. The number of cells
# is fixed, so finding a prefix boundary never requires sorting a huge set in a single task.
_CLASSES_PER_DOUBLING = 4
_CELLS_PER_CLASS = 1024
# Prefix items and identical sets with more owners than this are salted across multiple tasks.
_OWNERS_PER_SLICE = 1000


def similar_sets(members: DataFrame, min_jaccard: float, min_shared: int) -> DataFrame:
    """Return `(owner_a, owner_b, shared, jaccard)` for all pairs that meet both thresholds.

    `members` must have one distinct, non-null `(owner, item)` row per set item. In each pair,
    `owner_a` is less than `owner_b`.
    """
    if not 0 < min_jaccard <= 1 or min_shared < 1:
        raise ValueError("min_jaccard must be in (0, 1] and min_shared at least 1")
    members = materialize(_with_cells(members))
    duplicate_sets = materialize(_find_duplicate_sets(members, min_shared))
    redundant_sets = duplicate_sets.filter(F.col("owner") != F.col("leader"))
    members = split_join(members, redundant_sets, "owner", "left_anti")
    members = materialize(_with_prefixes(members, min_jaccard, min_shared))

    overlap = F.col("shared")
    jaccard = overlap / (F.col("sizes") - overlap)
    representatives = duplicate_sets.filter(F.col("owner") == F.col("leader"))
    pairs = (
        _count_shared(_find_candidate_pairs(members, min_jaccard, min_shared), members)
        .filter((overlap >= min_shared) & (jaccard >= min_jaccard))
        .select("listed", "other", overlap, jaccard.alias("jaccard"))
        .union(representatives.select("owner", "leader", "size", F.lit(1.0)))
    )
    pairs = _expand_duplicate_sets(
        _expand_duplicate_sets(pairs, duplicate_sets, "listed", "a"),
        duplicate_sets,
        "other",
        "b",
    )
    return pairs.filter(
        (F.col("listed") != F.col("other")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("owner_a"),
        F.greatest("a", "b").alias("owner_b"),
        overlap,
        "jaccard",
    )


def _salt_bucket_count() -> Column:
    """Return an aggregate expression for the number of salt buckets a group of owners needs."""
    return F.ceil(F.count("*") / _OWNERS_PER_SLICE).alias("slices")


def _owner_salt(owner_col: str) -> Column:
    return F.pmod(F.xxhash64(owner_col), "slices")


def _find_duplicate_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Return `(owner, leader, size, slice)` for duplicate sets, matched by 128-bit fingerprint."""
    fingerprint = {
        "size": F.count("*"),
        "hash_xor": F.bit_xor(F.xxhash64("item")),
        "hash_sum": F.sum(F.xxhash64(F.lit(1), "item").cast("decimal(20)")),
    }
    sets = members.groupBy("owner").agg(
        *[expr.alias(name) for name, expr in fingerprint.items()]
    )
    sets = sets.filter(F.col("size") >= min_size)
    duplicate_groups = (
        sets.groupBy(*fingerprint)
        .agg(
            F.min("owner").alias("leader"),
            F.count("*").alias("owners"),
            _salt_bucket_count(),
        )
        .filter(F.col("owners") > 1)
    )
    duplicate_sets = split_join(sets, duplicate_groups, list(fingerprint))
    return duplicate_sets.select(
        "owner", "leader", "size", _owner_salt("owner").alias("slice")
    )


def _expand_duplicate_sets(
    pairs: DataFrame, duplicate_sets: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Expand each pair to one row per owner represented by `join_key`, added as `output_col`."""
    owners = duplicate_sets.select("leader", "slice", "owner").toDF(
        join_key, "slice", output_col
    )
    salted = split_join(pairs, owners.drop(output_col).distinct(), join_key, "left")
    expanded = split_join(salted, owners, [join_key, "slice"], "left")
    return expanded.withColumn(output_col, F.coalesce(output_col, join_key)).drop(
        "slice"
    )


def _min_overlap(fraction: float, size: Column, min_shared: int) -> Column:
    """Return `max(ceil(fraction * size), min_shared)`, biased low for floating-point error."""
    return F.greatest(F.ceil(size * (fraction * (1 - 1e-12))), F.lit(min_shared))


def _with_cells(members: DataFrame) -> DataFrame:
    frequency_class = F.floor(F.log2("count") * _CLASSES_PER_DOUBLING)
    cell = frequency_class * _CELLS_PER_CLASS + F.pmod(
        F.xxhash64("item"), F.lit(_CELLS_PER_CLASS)
    )
    cells = (
        members.groupBy("item").count().select("item", cell.cast("int").alias("cell"))
    )
    return split_join(members, cells, "item")


def _with_prefixes(
    members: DataFrame, min_jaccard: float, min_shared: int
) -> DataFrame:
    """Add each set's `size`, its item count in later cells (`beyond`) and its prefix boundaries.

    A set uses its short prefix when it is the smaller of a pair and its long prefix when it is the
    larger. Each prefix is described by its last cell (`_end`) and its suffix length (`_rest`).
    """
    owner_window = Window.partitionBy("owner")
    size = F.col("size")
    count = F.col("count")
    remaining = F.col("beyond")
    cells = (
        members.groupBy("owner", "cell")
        .count()
        .withColumn("size", F.sum(count).over(owner_window))
        .filter(size >= min_shared)
        .withColumn("beyond", size - F.sum(count).over(owner_window.orderBy("cell")))
    )
    prefix_columns = {}
    for prefix, fraction in (
        ("short", 2 * min_jaccard / (1 + min_jaccard)),
        ("long", min_jaccard),
    ):
        in_prefix = remaining + count >= _min_overlap(fraction, size, min_shared)
        prefix_columns[f"{prefix}_end"] = F.max(F.when(in_prefix, F.col("cell"))).over(
            owner_window
        )
        prefix_columns[f"{prefix}_rest"] = F.min(F.when(in_prefix, remaining)).over(
            owner_window
        )
    return split_join(
        members, cells.withColumns(prefix_columns).drop("count"), ["owner", "cell"]
    )


def _find_candidate_pairs(
    members: DataFrame, min_jaccard: float, min_shared: int
) -> DataFrame:
    """Return pairs that can still meet the thresholds, with their prefix overlap as `shared`.

    `listed` is the set whose prefix ends first, at cell `end`. Any other shared items are in its
    suffix.
    """

    def select_prefix(prefix: str, side: str) -> DataFrame:
        end = F.col(f"{prefix}_end")
        suffix_length = F.col(f"{prefix}_rest")
        fields = {
            "owner": "owner",
            "size": "size",
            "beyond": "beyond",
            "end": end,
            "rest": suffix_length,
        }
        return (
            members.filter(F.col("cell") <= end)
            .select("item", *fields.values())
            .toDF("item", *[f"{side}_{field}" for field in fields])
        )

    def choose_by_prefix_end(if_small: str, if_large: str) -> Column:
        small_ends_first = F.col("small_end") <= F.col("large_end")
        return F.when(small_ends_first, F.col(if_small)).otherwise(F.col(if_large))

    small_size = F.col("small_size")
    large_size = F.col("large_size")
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (F.col("small_owner") < F.col("large_owner"))
    )
    required_overlap = _min_overlap(
        min_jaccard / (1 + min_jaccard), F.col("sizes"), min_shared
    )
    max_suffix_overlap = F.least(
        "small_beyond", "large_beyond", choose_by_prefix_end("small_rest", "large_rest")
    )
    return materialize(
        _salted_join(select_prefix("short", "small"), select_prefix("long", "large"))
        .filter(
            is_ordered
            & (small_size >= _min_overlap(min_jaccard, large_size, min_shared))
        )
        .groupBy(
            choose_by_prefix_end("small_owner", "large_owner").alias("listed"),
            choose_by_prefix_end("large_owner", "small_owner").alias("other"),
            F.least("small_end", "large_end").alias("end"),
            (small_size + large_size).alias("sizes"),
        )
        .agg(F.count("*").alias("shared"), F.min(max_suffix_overlap).alias("possible"))
        .filter(F.col("shared") + F.col("possible") >= required_overlap)
    )


def _salted_join(small: DataFrame, large: DataFrame) -> DataFrame:
    """Join on `item`, handling hot keys by salting `small` and replicating `large` per salt."""
    hot_keys = materialize(
        small.groupBy("item").agg(_salt_bucket_count()).filter(F.col("slices") > 1)
    )
    small, large = (
        split_join(side, hot_keys, "item", "left").fillna({"slices": 1})
        for side in (small, large)
    )
    return split_join(
        small.withColumn("slice", _owner_salt("small_owner")),
        large.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))),
        ["item", "slices", "slice"],
    )


def _count_shared(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the total overlap by looking up the `listed` set's suffix items in `other`."""
    suffixes = members.filter(F.col("cell") > F.col("short_end")).select(
        F.col("owner").alias("listed"), "item", "cell"
    )
    probe_items = split_join(candidates, suffixes, "listed").filter(
        F.col("cell") > F.col("end")
    )
    other_items = members.select(F.col("owner").alias("other"), "item")
    matches = split_join(probe_items, other_items, ["other", "item"], "left_semi")
    pair_key = ["listed", "other", "sizes"]
    return (
        candidates.select(*pair_key, "shared")
        .unionByName(matches.select(*pair_key, F.lit(1).alias("shared")))
        .groupBy(*pair_key)
        .agg(F.sum("shared").alias("shared"))
    )
