"""Logistic regression on hashed character n-grams of a URL's host and path.

Features, gradients and scores are all DataFrame expressions. Only the weight vector, whose size
is configurable, is held on the driver.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudoscope.llm.columns import constant_vector
from kudoscope.llm.urls import extract_host, extract_path
from kudoscope.scratch import materialize

# Sentinel feature index, used to sum the loss in the same aggregation as the gradient.
_LOSS_INDEX = -1
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class UrlFeatures:
    """N-grams of the given `lengths`, hashed into `buckets`, plus an index for the intercept."""

    lengths: Sequence[int] = (3, 4, 5)
    buckets: int = 1 << 15

    def column(self) -> Column:
        """Build sparse features from `host` and `path` as an array of `(index, value)`."""
        intercept = F.struct(
            F.lit(self.buckets).alias("index"), F.lit(1.0).alias("value")
        )
        return F.concat(
            F.array(intercept), self._of_part("host"), self._of_part("path")
        )

    def _of_part(self, name: str) -> Column:
        padded = F.concat(F.lit("^"), F.col(name), F.lit("$"))
        patterns = (F.lit(f"(?s)(?=(.{{{length}}}))") for length in self.lengths)
        ngrams = F.concat(
            *(F.regexp_extract_all(padded, pattern, 1) for pattern in patterns)
        )
        hashed = F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(name), ngram), self.buckets)
        )

        def normalize(indexes: Column) -> Column:
            value = (1 / F.sqrt(F.size(indexes))).alias("value")
            return F.transform(
                indexes, lambda index: F.struct(index.alias("index"), value)
            )

        # Normalize each part separately so that a long path cannot outweigh the host.
        return F.transform(F.array(hashed), normalize)[0]


def _margin(features: Column, weights: np.ndarray) -> Column:
    vector = constant_vector(weights)
    return F.aggregate(
        features, F.lit(0.0), lambda acc, x: acc + x.value * vector[x.index]
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier."""

    features: UrlFeatures
    weights: np.ndarray

    def block_probability(self) -> Column:
        """Predict the block probability from the `host` and `path` columns."""
        return F.round(_sigmoid(_margin(self.features.column(), self.weights)), 4)


def fit_url_model(
    labelled: DataFrame,
    features: UrlFeatures = UrlFeatures(),
    penalty: float = 1e-3,
    tolerance: float = 1e-3,
) -> UrlModel:
    """Fit a model on all `(url, blocked)` rows until the gradient norm is at most `tolerance`.

    Class weights are balanced, and `penalty` is the L2 regularization strength. Rows with a null
    label are dropped and the rest are deduplicated. With no training rows, every score is 0.5.
    """
    urls = labelled.select(
        extract_host("url"), extract_path("url"), F.col("blocked").cast("boolean")
    )
    deduplicated = urls.dropna(subset="blocked").distinct()
    examples = materialize(
        deduplicated.select("blocked", features.column().alias("features"))
    )
    counts = dict(examples.groupBy("blocked").count().collect())
    class_weight = 0.5 / F.when(F.col("blocked"), counts.get(True, 1)).otherwise(
        counts.get(False, 1)
    )
    label = F.col("blocked").cast("double")
    margin = F.col("margin")
    log_loss = (
        F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - label * margin
    )
    loss_term = F.struct(
        F.lit(_LOSS_INDEX).alias("index"), (class_weight * log_loss).alias("value")
    )
    terms = [
        (class_weight * (_sigmoid(margin) - label)).alias("slope"),
        F.inline(F.array_append("features", loss_term)),
    ]
    multiplier = F.when(F.col("index") == _LOSS_INDEX, 1.0).otherwise(F.col("slope"))

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scored = examples.withColumn("margin", _margin(F.col("features"), weights))
        aggregated = (
            scored.select(terms)
            .groupBy("index")
            .agg(F.sum(multiplier * F.col("value")))
        )
        sums = np.zeros(len(weights) + 1)
        for index, value in aggregated.collect():
            sums[index] = value
        return (
            sums[_LOSS_INDEX] + penalty / 2 * weights @ weights,
            sums[:_LOSS_INDEX] + penalty * weights,
        )

    weights = _minimise(
        compute_loss_and_gradient, np.zeros(features.buckets + 1), tolerance
    )
    return UrlModel(features, weights.round(6))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimize a strongly convex objective with L-BFGS (Nocedal, 1980) and backtracking."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(x)
    while np.linalg.norm(gradient) > tolerance:
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for delta_x, delta_grad in history:
            step = step + delta_x * (
                alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)
            )
        while (trial := objective(x + step))[0] > loss + 1e-4 * gradient @ step + 1e-12:
            step = step / 2
        history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    return x
