"""Join operators for heavily skewed keys."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kudoscope.operators.ranking import keep_first_per_key

# Size of a single-string row in Spark's internal format, excluding the string itself.
_ROW_OVERHEAD_BYTES = 24
# Each bitmap row holds an index and one 64-bit word.
_BITMAP_ROW_BYTES, _WORD_BITS = 24, 64


def split_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, splitting skewed keys across multiple tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. That excludes the most
    common case here, a join with an aggregate on the same key. Adding the key's hash as an extra
    join key leaves the result unchanged but forces dedicated shuffles, so the split always applies.
    A side that turns out to be small is still broadcast. For non-inner joins, the skewed side
    must be `left`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left, right = (side.withColumn("_route", F.hash(*keys)) for side in (left, right))
    return left.join(right, [*keys, "_route"], how).drop("_route")


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str], *order: str
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `existing`, using null-safe equality.

    If `order` is given, also apply `keep_first_per_key` to the new rows. Existing rows rank ahead
    of the batch, so one shuffle handles both steps and leaves the result partitioned by key.
    """
    # A unique id breaks ties between existing duplicates, so each task shuffles only one per key.
    existing_keys = existing.select(
        *keys, F.monotonically_increasing_id().alias("_held")
    )
    combined = batch.unionByName(existing_keys, allowMissingColumns=True)
    first_rows = keep_first_per_key(combined, keys, F.asc_nulls_last("_held"), *order)
    return first_rows.filter(F.isnull("_held")).drop("_held")


def prefilter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop rows whose `key` is not in `lookup`, as far as is possible without shuffling `df`.

    The result is a superset of the null-safe matches. The range of the lookup keys is always
    pushed down to the scan, which skips whole files if keys increase over time, as note ids do.
    The size of the keys is measured explicitly because Spark's estimate ignores filters. If they
    fit within the session's broadcast threshold they are broadcast. Otherwise a bitmap of their
    hashes is sized to fit, which is effective for about 100 times as many keys.
    """
    return _prefilter(df, lookup, key)[0]


def semi_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows with a non-null `key` in `lookup`, unshuffled if `lookup` is small."""
    lookup = lookup.dropna(subset=key)
    filtered, is_exact = _prefilter(df, lookup, key)
    return (
        filtered
        if is_exact
        else split_join(filtered, lookup.select(key).distinct(), key, "left_semi")
    )


def _prefilter(df: DataFrame, lookup: DataFrame, key: str) -> tuple[DataFrame, bool]:
    """Return the candidate matches on a string key, and whether the filter is exact."""
    column = F.col(key)
    count, size_bytes, min_key, max_key, has_null = lookup.agg(
        F.count("*"),
        F.sum(F.zeroifnull(F.octet_length(key)) + _ROW_OVERHEAD_BYTES),
        F.min(key),
        F.max(key),
        F.bool_or(column.isNull()),
    ).first()
    may_match = column.between(min_key, max_key) | (column.isNull() & F.lit(has_null))
    in_range = df.filter(may_match)
    threshold = _broadcast_threshold(df.sparkSession)
    if (size_bytes or 0) <= threshold:
        keys = F.broadcast(lookup.select(column.alias("_wanted")))
        return (
            in_range.join(keys, column.eqNullSafe(F.col("_wanted")), "left_semi"),
            True,
        )
    num_words = threshold // _BITMAP_ROW_BYTES
    if count < num_words * _WORD_BITS:
        return _filter_by_bitmap(in_range, lookup, key, num_words), False
    return in_range, False


def _filter_by_bitmap(
    df: DataFrame, lookup: DataFrame, key: str, num_words: int
) -> DataFrame:
    """Keep rows whose key hashes to the same bit as a lookup key in a bitmap of `num_words` rows."""
    word_index = F.pmod(F.xxhash64(key), F.lit(num_words))
    bit_index = F.pmod(F.hash(key), F.lit(_WORD_BITS))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.bit_get("_bits", bit_index) == 1)
    return df.join(F.broadcast(bitmap), is_set, "left_semi")


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
