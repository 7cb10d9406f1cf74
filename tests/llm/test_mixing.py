"""Tests for domain posteriors and the sampling rates that meet per-domain token targets."""

from collections import Counter

import numpy as np
import pytest

from kudoscope.llm import queries
from kudoscope.llm.domains import fit_domain_classifier
from kudoscope.llm.mixing import fit_mixture
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    create_edge_case_documents,
    generate_text,
    table,
)
from tests.support import collect_multiset, get_executed_plan

LABELLED_SCHEMA = "text STRING, domain STRING"


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (generate_text(n, 300, lang), lang)
        for n in range(5)
        for lang in ("en", "de", "fr", "es")
    ]
    labelled = table(spark, LABELLED_SCHEMA, [*rows, (None, "en"), ("no label", None)])
    return fit_domain_classifier(labelled, ["en", "de", "fr", "unseen"], buckets=1024)


@pytest.fixture(scope="module")
def blends(spark):
    """Return short documents that mix up to three languages, making their domain ambiguous."""
    word_counts = np.random.default_rng(5).integers(0, [6, 3, 3], (400, 3))
    texts = (
        " ".join(
            generate_text(seed, num_words, lang)
            for num_words, lang in zip(row, ("en", "de", "fr"))
        )
        for seed, row in enumerate(word_counts)
    )
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def posterior_matrix(rates, domains):
    assert all(
        [posterior["domain"] for posterior in row] == domains
        for row in rates.posteriors
    )
    return np.array(
        [[posterior["probability"] for posterior in row] for row in rates.posteriors]
    ).T


def token_matrix(rates, domains):
    return posterior_matrix(rates, domains) * rates.n_tokens.to_numpy()


def test_meets_token_targets_with_soft_memberships(classifier, blends):
    weights = {"en": 1, "de": 2, "fr": 1, "unseen": 9}
    mixture = fit_mixture(blends, classifier, weights, token_budget=1600)
    rates = mixture.rates().toPandas()

    assert classifier.domains == ("en", "de", "fr", None)
    assert np.mean(posterior_matrix(rates, ["en", "de", "fr"]).max(axis=0) < 0.9) > 0.3
    token_totals = token_matrix(rates, ["en", "de", "fr"]) @ rates.rate
    assert token_totals == pytest.approx([400, 800, 400], abs=0.2)
    assert mixture.expected == pytest.approx(mixture.targets, abs=0.2)
    assert rates.rate.min() >= 0 and (abs(rates.copies - rates.rate) < 1).all()
    assert rates.copies.sum() == pytest.approx(rates.rate.sum(), rel=0.1)


def test_infeasible_targets_yield_constrained_least_squares_fit(spark, blends, caplog):
    labelled = table(
        spark,
        LABELLED_SCHEMA,
        [(generate_text(0, 900, lang), lang) for lang in ("en", "de")],
    )
    classifier = fit_domain_classifier(
        labelled, ["en", "de"], buckets=1024, smoothing=0.6
    )
    mixture = fit_mixture(
        blends, classifier, {"en": 0, "de": 1}, max_rate=2, tolerance=1e-3
    )
    rates = mixture.rates().toPandas()

    tokens = token_matrix(rates, ["en", "de"])
    available = tokens.sum(axis=1)
    targets = np.array([0, tokens.sum()])
    reference_rates = np.ones(len(rates))
    for _ in range(20_000):
        gradient = (
            (tokens @ reference_rates - targets)
            / available
            @ tokens
            / np.maximum(rates.n_tokens, 1)
        )
        reference_rates = np.clip(reference_rates - gradient.to_numpy(), 0, 2)

    def loss(candidate_rates):
        return np.sum((tokens @ candidate_rates - targets) ** 2 / available)

    assert (rates.rate.min(), rates.rate.max()) == (0, 2)
    assert loss(rates.rate) == pytest.approx(loss(reference_rates), rel=0.03)
    assert "out of reach" in caplog.text


def test_sample_replicates_rows_by_copy_count_without_udf_or_shuffle(spark, classifier):
    documents = create_edge_case_documents(
        spark, *[(20 + n, generate_text(n, 900, "de")) for n in range(9)]
    )
    mixture = fit_mixture(documents, classifier, {"en": 0.5, "de": 0.5})
    rates = mixture.rates().collect()
    sample = mixture.sample(documents)

    assert (
        len(rates) == len(EDGE_CASE_DOCUMENTS) + 9 and sample.dtypes == documents.dtypes
    )
    assert {0, 1, 4} <= {row.copies for row in rates}
    expected = Counter((row.doc_id,) for row in rates for _ in range(row.copies))
    assert collect_multiset(sample, "doc_id") == expected
    assert not any(
        node in get_executed_plan(sample) for node in ("Python", "Arrow", "Exchange")
    )


def test_ties_resolve_to_first_listed_domain(spark):
    labelled = table(spark, LABELLED_SCHEMA, [("same words", "a"), ("same words", "b")])
    documents = table(spark, DOCUMENT_SCHEMA, [(1, "same words"), (2, None)])
    mixture = fit_mixture(
        documents, fit_domain_classifier(labelled, ["b", "a"]), {"a": 1, "b": 1}
    )

    assert collect_multiset(mixture.rates(), "domain", "copies") == {("b", 1): 2}


def test_mixing_is_noop_without_labels_or_rows(spark, classifier):
    untrained_classifier = fit_domain_classifier(
        table(spark, LABELLED_SCHEMA, []), ["en"]
    )
    rates = fit_mixture(
        create_edge_case_documents(spark), untrained_classifier, {"en": 1}
    ).rates()
    empty_df = table(spark, DOCUMENT_SCHEMA, [])

    assert collect_multiset(rates, "domain", "copies") == {
        (None, 1): len(EDGE_CASE_DOCUMENTS)
    }
    assert fit_mixture(empty_df, classifier, {"en": 1}).sample(empty_df).collect() == []
    with pytest.raises(ValueError):
        fit_mixture(empty_df, classifier, {"en": -1})


def test_true_language_shares_match_target_weights_on_sample_data(spark, sample_folder):
    documents = queries.read_table(spark, sample_folder, "documents")
    rates = (
        queries.mixing_rates(spark, sample_folder).join(documents, "doc_id").toPandas()
    )
    token_shares = (rates.rate * rates.n_tokens).groupby(
        rates.lang
    ).sum() / rates.n_tokens.sum()

    assert (rates.domain == rates.lang).mean() > 0.97
    assert token_shares.to_dict() == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.02)
