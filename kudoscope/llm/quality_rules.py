"""Filter out documents whose text statistics are outliers for their language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudoscope.llm.robust_covariance import RobustCovariance, chi_square_quantile
from kudoscope.llm.text_statistics import log_word_length, sqrt_ratio, text_statistics
from kudoscope.llm.verdicts import row_key
from kudoscope.operators.joins import split_join
from kudoscope.operators.ranking import top_per_group
from kudoscope.scratch import materialize

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filter.

    Attributes:
        min_words: Minimum word count (base rule).
        max_repeat_percent: Maximum percentage of words in repeated n-grams (base rule).
        tail_probability: Outlier cutoff, as a tail probability under a normal distribution.
            Statistics of real text have heavier tails, so the actual rejection rate is higher.
        min_peers: Minimum number of distinct documents needed to use a covariance estimate.
        noisy_words: Word count at which the covariance is doubled. Short texts have noisy
            statistics, so the covariance is inflated in inverse proportion to the word count.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    tail_probability: float = 1e-6
    min_peers: int = 30
    noisy_words: int = 20


def _character_features() -> list[tuple[Column, float]]:
    """Return the character-level features, each paired with its minimum standard deviation.

    Most documents contain no symbols, so that feature's standard deviation cannot be estimated
    from the most typical half of the data and is given a higher minimum.
    """
    return [
        (log_word_length(), 0.05),
        (sqrt_ratio("n_capitals", "word_chars"), 0.03),
        (sqrt_ratio("n_punctuation", "word_chars"), 0.03),
        (sqrt_ratio("n_symbols", "word_chars"), 0.04),
    ]


def _repetition_features(
    valid_df: DataFrame, min_peers: int
) -> list[tuple[Column, float]]:
    """Return the repeated-word and duplicate-line features with their minimum standard deviations.

    Each standard deviation is estimated from the IQR of the nonzero values, and is large enough to
    keep their median within three standard deviations of zero. A large default is used when there
    are fewer than `min_peers` such values. The default also caps the estimate, so a large volume
    of repetitive junk cannot loosen the threshold.

    Duplicate lines usually contain repeated words too. To avoid double counting, both features
    are scaled down until their combined standardised distance equals the larger of the two.
    """
    ratios = [
        sqrt_ratio("n_repeat_words", "n_words"),
        sqrt_ratio("n_dup_lines", "n_lines"),
    ]
    stddevs = [0.10, 0.15]
    quartiles_df = (
        valid_df.drop("doc_id", "row_key", "origin")
        .filter(F.greatest(*ratios) > 0)
        .distinct()
        .select(F.posexplode(F.array(*ratios)).alias("index", "share"))
        .filter(F.col("share") > 0)
        .groupBy("index")
        # Round so that the percentile needs only a thousand counters, regardless of corpus size.
        .agg(
            F.count("*"),
            F.percentile(F.ceil(1000 * F.col("share")) / 1000, [0.25, 0.5, 0.75]),
        )
    )
    for index, count, (q1, median, q3) in quartiles_df.collect():
        if count >= min_peers:
            stddev = max((q3 - q1) / _NORMAL_IQR, median / 3)
            stddevs[index] = min(stddev, stddevs[index])
    scaled = [ratio / stddev for ratio, stddev in zip(ratios, stddevs)]
    shrink_factor = F.zeroifnull(F.try_divide(F.greatest(*scaled), F.hypot(*scaled)))
    return [(ratio * shrink_factor, stddev) for ratio, stddev in zip(ratios, stddevs)]


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `row_key`, text statistics, `base_failed`, `distance` and `kept` per row.

    A minimum covariance determinant estimate is fitted per `lang` and `source` on the documents
    that pass the base rules. It is robust as long as more than half of them are inliers. Documents
    with identical statistics are deduplicated first, so mass duplication cannot skew the fit. A
    document is `kept` if it passes the base rules and its Mahalanobis `distance` is within the
    outlier threshold.

    A source with too few documents in a language falls back to the estimate for that language,
    and a rare language to that of the corpus; `peers` identifies the group used. If the corpus is
    also too small, the distance is null and only the base rules apply.

    Null or empty texts have zero words, and long texts are not truncated. Values exactly at a
    threshold pass. A null language or source is treated as a regular value. Ids are not used and
    may be null; duplicate rows get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    origin = F.array(
        F.col("lang").cast("string"), F.col("source").cast("string")
    ).alias("origin")
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    stats_df = materialize(
        text_statistics(documents.select("doc_id", row_key(), origin, "text"))
    )
    repetition_features = _repetition_features(
        stats_df.filter(~base_failed), rules.min_peers
    )
    features, min_stddevs = zip(*_character_features(), *repetition_features)
    estimator = RobustCovariance(min_stddevs)
    features_df = stats_df.withColumns(
        {"base_failed": base_failed, "point": F.array(*features)}
    )

    points = _with_peer_groups(features_df.filter("NOT base_failed")).select(
        "group", "point"
    )
    estimates = estimator.fit(points.distinct()).filter(
        F.col("size") >= rules.min_peers
    )
    candidates = split_join(
        _with_peer_groups(stats_df.select("origin").distinct()), estimates, "group"
    )
    origin_estimates = materialize(
        top_per_group(candidates, ["origin"], ["breadth"], 1)
    )

    threshold = chi_square_quantile(1 - rules.tail_probability, len(features)) ** 0.5
    inflation = 1 + rules.noisy_words / F.greatest("n_words", F.lit(1))
    return (
        split_join(features_df, origin_estimates, "origin", "left")
        .withColumn(
            "distance", F.round(F.sqrt(estimator.squared_distance() / inflation), 6)
        )
        .select(
            *stats_df.drop("origin").columns,
            "base_failed",
            F.col("group").alias("peers"),
            "distance",
            (~F.col("base_failed") & (F.zeroifnull("distance") <= threshold)).alias(
                "kept"
            ),
        )
    )


def _with_peer_groups(df: DataFrame) -> DataFrame:
    """Explode each row into three peer groups: language and source, language, and whole corpus."""
    groups = F.array(*(F.to_json(F.slice("origin", 1, length)) for length in (2, 1, 0)))
    return df.select("*", F.posexplode(groups).alias("breadth", "group"))
