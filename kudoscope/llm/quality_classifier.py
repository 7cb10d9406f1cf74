"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. This makes the model
linear, so its normal equations have a fixed size and can be summed across partitions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope.llm.tasks import map_batches, map_column
from kudoscope.llm.text_statistics import log_word_length, sqrt_ratio, text_statistics
from kudoscope.operators.joins import split_join
from kudoscope.scratch import materialize

# Prevents a feature with low variance in the training set from dominating the distances.
_MIN_STDDEV = 0.05
# For calibration, ridge scores are clipped to this range and rounded to at most 2,001 values.
_SCORE_RANGE, _SCORE_DECIMALS = (-0.5, 1.5), 3


def extract_quality_features(documents: DataFrame) -> DataFrame:
    """Return `(doc_id, statistics)`, with a feature vector computed only from the document text."""
    statistics = F.array(
        F.log1p("n_words"),
        F.log1p("n_words") - F.log1p("n_lines"),
        log_word_length(),
        sqrt_ratio("n_symbols", "word_chars"),
        sqrt_ratio("n_capitals", "word_chars"),
        sqrt_ratio("n_digits", "word_chars"),
        sqrt_ratio("n_punctuation", "word_chars"),
        sqrt_ratio("n_distinct_words", "n_words"),
        sqrt_ratio("n_repeat_words", "n_words"),
        sqrt_ratio("n_dup_lines", "n_lines"),
    )
    counts_df = text_statistics(documents.select("doc_id", "text"))
    return counts_df.select("doc_id", statistics.alias("statistics"))


@dataclass(frozen=True)
class FourierFeatures:
    """A random Fourier feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, count: int, seed: int
    ) -> "FourierFeatures":
        """Sample `count // 2` random frequencies, each giving a sine and a cosine feature."""
        normal = np.random.default_rng(seed).standard_normal(
            (len(length_scales), count // 2)
        )
        return cls(normal / length_scales[:, None])

    def __call__(self, vectors: pa.Array) -> np.ndarray:
        input_dim, num_frequencies = self.frequencies.shape
        angles = vectors.flatten().to_numpy().reshape(-1, input_dim) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(num_frequencies)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model. The ridge score is `prior` plus the weighted sum of the features.

    `knots` and `probabilities` define the piecewise linear isotonic calibration curve.
    """

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, features_df: DataFrame) -> DataFrame:
        """Replace the `statistics` column with `score`, the probability of label 1."""

        def predict_proba(statistics: pa.Array) -> list[np.ndarray]:
            ridge_scores = self.prior + self.features(statistics) @ self.weights
            return [np.interp(ridge_scores, self.knots, self.probabilities).round(6)]

        return map_column(features_df, "statistics", "score DOUBLE", predict_proba)


def score_quality(
    documents: DataFrame, labels: DataFrame, **options: float
) -> DataFrame:
    """Train a classifier on all `labels` and return `(doc_id, score)` for every document.

    `labels` has columns `(doc_id, label)`, where `label` is 0 or 1. The texts are read once.
    `options` are passed to `fit_quality_classifier`.

    Null text is scored as empty text, and very long text is not truncated. Null labels and labels
    with a null or unknown ID are ignored; multiple labels for one ID are averaged. If only one
    class is present, every score equals that label; with no labels, every score is 0.5. Identical
    texts get identical scores, even with null or duplicate IDs. Other columns are ignored, and
    empty input produces empty output.
    """
    features_df = materialize(extract_quality_features(documents))
    targets = labels.groupBy("doc_id").agg(
        F.avg(F.col("label").cast("double")).alias("label")
    )
    examples = materialize(
        split_join(features_df, targets.dropna(), "doc_id").drop("doc_id")
    )
    if examples.isEmpty():
        return features_df.select("doc_id", F.lit(0.5).alias("score"))
    return fit_quality_classifier(examples, **options).score(features_df)


def fit_quality_classifier(
    examples: DataFrame,
    feature_count: int = 256,
    bandwidth: float = 3.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityClassifier:
    """Fit a classifier in three passes over a non-empty DataFrame of `(statistics, label)`.

    `bandwidth` is the kernel width in standard deviations of each statistic, and `penalty` is the
    L2 regularisation strength. Calibration uses leave-one-out scores, which ridge regression
    provides in closed form, so no holdout set is needed.
    """
    input_dim = len(examples.first().statistics)
    stddevs = F.array(
        *(F.stddev_pop(F.col("statistics")[index]) for index in range(input_dim))
    )
    prior, stddevs = examples.agg(F.avg("label"), stddevs).first()
    length_scales = bandwidth * np.maximum(stddevs, _MIN_STDDEV)
    features = FourierFeatures.draw(length_scales, feature_count, seed)

    gram, moment = _normal_equations(examples, features, prior)
    # Avoid `inv`: OpenBLAS's threaded LU can deadlock in a process that has forked to start a JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = (eigenvectors / (eigenvalues + penalty)) @ eigenvectors.T
    weights = inverse @ moment

    def score_leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            design_matrix = features(batch["statistics"])
            labels = batch["label"].to_numpy()
            leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
            scores = labels - (labels - prior - design_matrix @ weights) / (
                1 - leverage
            )
            yield [scores.clip(*_SCORE_RANGE).round(_SCORE_DECIMALS), labels]

    scores_df = map_batches(examples, "score DOUBLE, label DOUBLE", score_leave_one_out)
    bins = sorted(
        scores_df.groupBy("score").agg(F.count("*"), F.sum("label")).collect()
    )
    return QualityClassifier(features, prior, weights, *fit_isotonic_curve(bins))


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'(y - prior) as per-partition sums, merged element-wise in a shuffle."""
    size = 2 * features.frequencies.shape[1] + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        products = np.zeros((size, size))
        for batch in batches:
            residuals = batch["label"].to_numpy() - prior
            augmented = np.column_stack([features(batch["statistics"]), residuals])
            products += augmented.T @ augmented
        cells = np.flatnonzero(np.triu(products))
        yield [cells, products.flat[cells]]

    partial_sums = map_batches(examples, "cell BIGINT, value DOUBLE", sum_partition)
    upper = np.zeros((size, size))
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        upper.flat[cell] = value
    products = upper + np.triu(upper, 1).T
    return products[:-1, :-1], products[:-1, -1]


def fit_isotonic_curve(
    bins: Sequence[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to `(score, example count, label sum)` bins sorted by score.

    Uses the pool adjacent violators algorithm: bins merge while their mean labels are out of order.
    """
    pools: list[tuple[int, int, float]] = []
    for _, count, positives in bins:
        length = 1
        while pools and pools[-1][2] * count >= positives * pools[-1][1]:
            length, count, positives = map(
                sum, zip(pools.pop(), (length, count, positives))
            )
        pools.append((length, count, positives))
    lengths, counts, positives = zip(*pools)
    knots = np.array([score for score, _, _ in bins])
    return knots, np.repeat(np.divide(positives, counts), lengths)
