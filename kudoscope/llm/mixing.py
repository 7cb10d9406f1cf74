"""Resample a corpus to target domain weights when documents have soft domain memberships.

A document with n tokens, posteriors p and sampling rate r adds r * n * p[k] to the expected token
count of domain k. The rates are fitted by non-negative least squares, minimising the sum over
domains of (expected - target)^2 / (the domain's current token count).

The solver is projected gradient descent with momentum (Beck and Teboulle, 2009), with all rates
initialised to 1. With documents weighted by token count, a document's gradient is the dot product
of its posteriors and the domains' relative residuals, and a step size of 1 is always safe. Each
iteration is one aggregation over all documents. Rates are recomputed from a few coefficients per
step rather than stored, so applying them to the texts requires no join or shuffle.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudoscope.llm.columns import constant_vector, string_or_empty
from kudoscope.llm.domains import DomainClassifier
from kudoscope.scratch import materialize

_log = logging.getLogger(__name__)


def _replay_rate_updates(steps: Sequence[Sequence[float]], max_rate: float) -> Column:
    """Compute the rate from `posteriors` by replaying `steps`, each `[momentum, *residuals]`."""
    if not steps:
        return F.lit(1.0)
    width = len(steps[0])
    coeffs = constant_vector(np.ravel(steps))

    def apply_step(state: Column, offset: Column) -> Column:
        lookahead = state.rate + coeffs[offset] * (state.rate - state.before)
        gradient = sum(
            F.col("posteriors")[k - 1] * coeffs[offset + k] for k in range(1, width)
        )
        projected = F.least(
            F.greatest(lookahead - gradient, F.lit(0.0)), F.lit(float(max_rate))
        )
        return F.struct(projected.alias("rate"), state.rate.alias("before"))

    initial_state = F.struct(F.lit(1.0).alias("rate"), F.lit(1.0).alias("before"))
    offsets = F.sequence(F.lit(0), F.lit((len(steps) - 1) * width), F.lit(width))
    return F.aggregate(offsets, initial_state, apply_step).rate


def _deterministic_uniform(seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed, `doc_id` and `text`."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    return (bits / 2**53).alias("draw")


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates for a corpus, with token totals per domain.

    Each document is sampled `copies` times, which is its rate after unbiased stochastic rounding.
    The random draw is hash-based, so results are deterministic across retries and reruns.
    """

    available: dict[str | None, float]
    targets: dict[str | None, float]
    expected: dict[str | None, float]
    _classifier: DomainClassifier
    _memberships: DataFrame
    _rate: Column
    _seed: int

    def rates(self) -> DataFrame:
        """Return `(doc_id, n_tokens, domain, posteriors, rate, copies)` for each fitted row.

        `domain` is the most probable domain, with ties broken by the classifier's domain order.
        `posteriors` lists each named domain with its probability.
        """
        domains = self._classifier.domains
        names = F.lit([name for name in domains if name is not None]).cast(
            "array<string>"
        )
        argmax_position = F.array_position(
            "posteriors", F.array_max("posteriors")
        ).cast("int")
        pairs = F.arrays_zip(
            names.alias("domain"), F.col("posteriors").alias("probability")
        )
        return self._with_copies(self._memberships).select(
            "doc_id",
            "n_tokens",
            F.get(names, argmax_position - 1).alias("domain"),
            F.slice(pairs, 1, F.size(names)).alias("posteriors"),
            "rate",
            "copies",
        )

    def sample(self, documents: DataFrame) -> DataFrame:
        """Emit each row of `documents` `copies` times, preserving all columns."""
        # Nest the input columns in a struct to avoid name collisions with intermediate columns.
        df = documents.select(
            F.struct("*").alias("document"), _deterministic_uniform(self._seed)
        )
        rates_df = self._with_copies(
            self._classifier.memberships(df, string_or_empty("document.text"))
        )
        sampled = rates_df.select(
            "document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        )
        return sampled.select("document.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        rates_df = df.withColumn("rate", F.round(self._rate, 6))
        return rates_df.withColumn(
            "copies", F.floor(F.col("rate") + F.col("draw")).cast("int")
        )


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = 100.0,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates that split `token_budget` across domains in proportion to `weights`.

    Tokens are words. The budget defaults to the current total of the domains in `weights`. A domain
    without a weight keeps its total, and the weight of a domain with less than one token is
    redistributed to the others. No document is repeated more than `max_rate` times. The solver
    converges when every total is within `tolerance` of its target, relative to the sum of all
    targets. If the targets are infeasible, it stops with a warning once a step without momentum
    reduces the loss by less than that fraction.

    Null or empty text has zero tokens and the prior memberships. Very long text is counted in full
    and sampled whole or not at all. IDs only seed the random draw, so they may be null. Duplicate
    rows are each counted and get the same number of copies. Other columns are ignored, and empty
    input produces empty output.
    """
    if (
        min(weights.values(), default=-1) < 0
        or not any(weights.values())
        or max_rate < 1
    ):
        raise ValueError(
            "weights are nonnegative and not all zero, and max_rate is 1 or more"
        )
    texts = documents.select("doc_id", _deterministic_uniform(seed), "text")
    memberships = materialize(
        classifier.memberships(texts, string_or_empty("text")).drop("text")
    )
    domains = classifier.domains

    def sum_domain_tokens(steps: Sequence[Sequence[float]]) -> np.ndarray:
        tokens = F.col("n_tokens") * _replay_rate_updates(steps, max_rate)
        shares = (F.col("tokens") * F.col("posteriors")[k] for k in range(len(domains)))
        sums = [F.zeroifnull(F.sum(share)) for share in shares]
        return np.array(memberships.withColumn("tokens", tokens).agg(*sums).first())

    available = sum_domain_tokens([])
    targets = _target_token_counts(domains, available, weights, token_budget)
    scale = np.maximum(available, 1.0)
    abs_tolerance = tolerance * targets.sum()
    steps, expected, previous, steps_since_restart = [], available, available, 0
    while np.abs(expected - targets).max() > abs_tolerance:
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = expected + momentum * (expected - previous)
        steps.append([momentum, *((lookahead - targets) / scale)])
        previous, expected = expected, sum_domain_tokens(steps)
        prev_loss, loss = (
            np.sum((sums - targets) ** 2 / scale) for sums in (previous, expected)
        )
        stalled = prev_loss - loss <= tolerance * prev_loss
        if stalled and not steps_since_restart:
            _log.warning(
                "the targets %s are out of reach; expecting %s", targets, expected
            )
            break
        steps_since_restart = 0 if stalled else steps_since_restart + 1
    by_domain = (
        dict(zip(domains, sums.tolist())) for sums in (available, targets, expected)
    )
    return Mixture(
        *by_domain, classifier, memberships, _replay_rate_updates(steps, max_rate), seed
    )


def _target_token_counts(
    domains: Sequence[str | None],
    available: np.ndarray,
    weights: Mapping[str, float],
    budget: float | None,
) -> np.ndarray:
    is_weighted = np.array([name in weights for name in domains]) & (available >= 1)
    shares = is_weighted * np.array([weights.get(name, 0.0) for name in domains], float)
    budget = available[is_weighted].sum() if budget is None else budget
    return np.where(is_weighted, budget * shares / (shares.sum() or 1.0), available)
