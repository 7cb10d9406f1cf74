"""Predict each document's domain probabilities using naive Bayes on hashed words."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudoscope.llm.columns import constant_vector, string_or_empty, total, split_words


def _hashed_words(text: Column, buckets: int) -> Column:
    return F.transform(split_words(text), lambda word: F.pmod(F.hash(word), buckets))


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model, with a row of `log_likelihoods` and a log prior for each of its `domains`.

    The domain None is a catch-all class for domains that were not requested.
    """

    domains: tuple[str | None, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def memberships(self, df: DataFrame, text: Column) -> DataFrame:
        """Add `n_tokens` (the word count) and `posteriors` (in the order of `domains`).

        Words are not conditionally independent, so the summed log-likelihood is divided by the
        square root of the word count. For a text with no words, the posteriors equal the priors.
        """

        def compute_logit(log_prior: float, log_likelihoods: np.ndarray) -> Column:
            weights = constant_vector(log_likelihoods)
            log_likelihood_sum = F.aggregate(
                "words", F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return float(log_prior) + log_likelihood_sum / F.sqrt(
                F.greatest(F.size("words"), F.lit(1))
            )

        logits = F.array(*map(compute_logit, self.log_priors, self.log_likelihoods))
        n_tokens = F.size("words").cast("long").alias("n_tokens")
        exp_logits = F.transform(
            "logits", lambda logit: F.exp(logit - F.array_max("logits"))
        )
        # The generator blocks predicate pushdown, which would duplicate these expensive expressions.
        return (
            df.withColumn("words", _hashed_words(text, self.log_likelihoods.shape[1]))
            .select(
                *df.columns,
                F.inline(F.array(F.struct(n_tokens, logits.alias("logits"))))
            )
            .withColumn("odds", exp_logits)
            .withColumn(
                "posteriors", F.transform("odds", lambda x: x / total(F.col("odds")))
            )
            .drop("logits", "odds")
        )


def fit_domain_classifier(
    training_df: DataFrame,
    domains: Sequence[str],
    buckets: int = 1 << 14,
    smoothing: float = 0.1,
) -> DomainClassifier:
    """Fit a classifier on all `(text, domain)` rows, collecting at most `buckets` counts per domain.

    Labels outside `domains` are grouped under the domain None, and rows with a null label are
    ignored. Domains with no labelled words are dropped; if none remain, the model always predicts None.
    `smoothing` is the weight used to interpolate each domain's word distribution with the mean
    across domains, so that words do not favour a domain just because it has few training examples.
    """
    classes = (*domains, None)
    label = F.col("domain").cast("string")
    label_index = F.coalesce(
        *(F.when(label == name, index) for index, name in enumerate(domains)),
        F.lit(len(domains))
    )
    # Append an extra bucket after the word buckets to count documents.
    bucket_ids = F.array_append(
        _hashed_words(string_or_empty("text"), buckets), buckets
    )
    occurrences = training_df.filter(label.isNotNull()).select(
        label_index.alias("number"), F.explode(bucket_ids)
    )
    counts = np.zeros((len(classes), buckets + 1))
    for index, bucket, count in (
        occurrences.groupBy(*occurrences.columns).count().collect()
    ):
        counts[index, bucket] = count

    nonempty_indices = np.flatnonzero(counts[:, :-1].any(axis=1))
    if not len(nonempty_indices):
        return DomainClassifier((None,), np.zeros(1), np.zeros((1, 1)))
    word_counts = counts[nonempty_indices, :-1]
    doc_counts = counts[nonempty_indices, -1]
    word_probs = word_counts / word_counts.sum(axis=1, keepdims=True)
    mean_probs = word_probs.mean(axis=0)
    lift = np.divide(
        word_probs, mean_probs, out=np.ones_like(word_probs), where=mean_probs > 0
    )
    return DomainClassifier(
        tuple(classes[index] for index in nonempty_indices),
        np.log(doc_counts / doc_counts.sum()),
        np.log((1 - smoothing) * lift + smoothing).round(4),
    )
