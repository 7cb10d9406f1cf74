"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Fingerprinting follows Charikar (2002). The search follows Manku, Jain and Das Sarma, "Detecting
Near-Duplicates for Web Crawling" (2007): if two fingerprints differ in at most d bits and are split
into b blocks, at least b - d of the blocks match.
"""

from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kudoscope.llm.columns import string_or_empty
from kudoscope.llm.tasks import map_column
from kudoscope.llm.verdicts import row_key, dedup_priority
from kudoscope.operators.graphs import connected_components
from kudoscope.operators.joins import split_join
from kudoscope.scratch import materialize

_BITS = 64
_SEED = 42
_HASH_BATCH_SIZE = 1 << 15
_BUCKET_KEY = ["mask", "masked"]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    # On bytes, `lower` and `split` handle only ASCII letters and whitespace.
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def near_copies(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key_blocks: int = 3,
    bucket_size: int = 128,
) -> DataFrame:
    """Flag near-duplicates, returning `(doc_id, fingerprint, component_id, kept, row_key)` per row.

    Documents are connected if the Hamming distance between their fingerprints is at most
    `max_distance`. `component_id` is the smallest id in the connected component, and that row is
    `kept`. The fingerprint is formatted as 16 hex digits. `key_blocks` and `bucket_size` affect
    only performance; see `find_near_duplicate_pairs`. Fingerprints are deduplicated before the
    search.

    A text shorter than `shingle_words` forms a single shingle, and long texts are not truncated.
    A bit set in exactly half of the hashes is 0. Null or blank texts have fingerprint zero and are
    matched like any other. `component_id` is null only if all ids in the component are null.
    Duplicate rows each produce an output row, and exactly one row per component is `kept`. Other
    columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    texts_df = documents.select(
        "doc_id",
        row_key(),
        dedup_priority(),
        string_or_empty("text").cast("binary").alias("text"),
    )
    hashed_df = materialize(
        map_column(texts_df, "text", "bits BIGINT", compute_fingerprints)
    )
    distinct_df = materialize(
        hashed_df.groupBy("bits").agg(F.min("seniority").alias("seniority"))
    )
    edges = find_near_duplicate_pairs(
        distinct_df.select("bits"), max_distance, key_blocks, bucket_size
    )
    components = connected_components(edges).withColumnRenamed("node", "bits")
    members = distinct_df.join(components, "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    canonical_docs = members.groupBy("component").agg(
        F.min("seniority").alias("keeper")
    )
    canonical_lookup = split_join(
        members.select("bits", "component"), canonical_docs, "component"
    )
    return split_join(hashed_df, canonical_lookup, "bits").select(
        "doc_id",
        F.format_string("%016x", "bits").alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("seniority.place") == F.col("keeper.place")).alias("kept"),
        "row_key",
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    key_blocks: int = 3,
    bucket_size: int = 128,
) -> DataFrame:
    """Return `(src, dst)` at least once for each pair of distinct `bits` within `max_distance`.

    Fingerprints are split into `max_distance + key_blocks` blocks and assigned to one bucket per
    combination of `key_blocks` blocks. At distance 2, this gives ten keys of 38 or 39 bits, so
    random collisions stay rare up to about a hundred billion fingerprints.

    Only buckets with at most `bucket_size` members are self-joined. Members of an oversized bucket,
    such as variants of one template, can differ only in the unmasked bits, so those bits are split
    recursively until every bucket is small enough. No pairs are missed, and the work per
    fingerprint is bounded.
    """
    if max_distance < 0 or not 1 <= key_blocks <= _BITS - max_distance:
        raise ValueError(
            f"max_distance and key_blocks must give between 1 and {_BITS} blocks"
        )
    # Any bucket above this size has enough unmasked bits to be split again.
    is_oversized = F.col("count") > max(bucket_size, 2**max_distance)
    masks = _to_long_array(_extend_mask(0, max_distance, key_blocks))
    entries = fingerprints.select("bits", F.explode(masks).alias("mask"))
    pair_dfs = []
    while True:
        entries = entries.withColumn("masked", F.col("bits").bitwiseAND(F.col("mask")))
        bucket_counts = entries.groupBy(*_BUCKET_KEY).count().filter(F.col("count") > 1)
        candidates = materialize(split_join(entries, bucket_counts, _BUCKET_KEY))
        pair_dfs.append(_verified_pairs(candidates.filter(~is_oversized), max_distance))
        # Safe to collect: the number of masks is bounded by the parameters, not the data size.
        split_masks = [
            row.mask
            for row in candidates.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
        if not split_masks:
            return reduce(DataFrame.unionByName, pair_dfs)
        extended_masks = F.map_from_arrays(
            _to_long_array(split_masks),
            F.array(
                *(_to_long_array(_extend_mask(m, max_distance, 1)) for m in split_masks)
            ),
        )
        entries = candidates.filter(is_oversized).select(
            "bits", F.explode(extended_masks[F.col("mask")]).alias("mask")
        )
        entries = entries.distinct()


def _extend_mask(mask: int, max_distance: int, key_blocks: int) -> list[int]:
    """Return extensions of `mask`; near-duplicates that match on `mask` match on at least one."""
    unmasked_bits = [1 << bit for bit in range(_BITS) if not mask >> bit & 1]
    n_blocks = max_distance + key_blocks
    blocks = [sum(unmasked_bits[index::n_blocks]) for index in range(n_blocks)]
    return [mask | sum(selected) for selected in combinations(blocks, key_blocks)]


def _to_long_array(masks: list[int]) -> Column:
    signed = [(mask + 2**63) % 2**64 - 2**63 for mask in masks]
    return F.lit(signed).cast("array<bigint>")


def _verified_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        entries.select(*_BUCKET_KEY, F.col("bits").alias(name))
        for name in ("src", "dst")
    )
    hamming_distance = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    is_match = (F.col("src") > F.col("dst")) & (hamming_distance <= max_distance)
    return left.join(right, _BUCKET_KEY).filter(is_match).select("src", "dst")
