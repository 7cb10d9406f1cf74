"""Tests for URL rules and the trained URL classifier. All URLs are synthetic."""

import random

import numpy as np
import pytest

from kudoscope.llm.queries import URL_RULES
from kudoscope.llm.url_filter import UrlRule, classify_urls
from kudoscope.llm.url_model import UrlFeatures, UrlModel, fit_url_model
from kudoscope.llm.urls import extract_host, extract_path
from tests.llm.corpus import (
    PAGE_SCHEMA,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    with_colliding_columns,
)
from tests.support import get_executed_plan

LABELLED_SCHEMA = "url STRING, blocked BOOLEAN"
ZERO_WEIGHT_MODEL = UrlModel(UrlFeatures(buckets=8), np.zeros(9))


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/en/" + "é" * 100_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "a.net/x": ("", "", None, "allow"),
        "http://A.net": ("a.net", "", None, "allow"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "://NET/#x": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "x://É.Example.net/en/\n?y": (
            "É.example.net",
            "/en/\n",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://anexample.net/en/": ("anexample.net", "/en/", "net/", "block"),
        "http://example.com/de/://b/": (
            "example.com",
            "/de/://b/",
            "example.com/de/",
            "block",
        ),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    }
    pages = with_colliding_columns(
        table(spark, PAGE_SCHEMA, [(None, url) for url in cases] * 2)
    )

    verdicts = classify_urls(pages, ZERO_WEIGHT_MODEL, URL_RULES)
    assert collect_sorted_rows(
        verdicts, "host", "path", "rule", "verdict"
    ) == sort_rows([*cases.values()] * 2)
    assert classify_urls(pages.limit(0), ZERO_WEIGHT_MODEL).collect() == []


def test_block_rule_takes_precedence_on_tie(spark):
    pages = table(spark, PAGE_SCHEMA, [(1, "http://a.org/")])
    rules = [UrlRule("block", "a.org"), UrlRule("allow", "a.org")]

    for ordered_rules in (rules, rules[::-1]):
        assert (
            classify_urls(pages, ZERO_WEIGHT_MODEL, ordered_rules).first().verdict
            == "block"
        )


def generate_labelled_urls(count, seed):
    """Generate labelled URLs with random hosts; 10% have a spam term in the host, 10% in the path."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        host_prefix, *path = generate_text((seed, i), 4).lower().rstrip(".").split()
        host_prefix += rng.choice(["casino", "-pills"]) if i % 10 == 0 else "news"
        path += ["free-spins"] * (i % 10 == 1)
        url = f"http://{host_prefix}{rng.randrange(999)}.example/{'/'.join(path)}"
        rows.append((url, i % 10 < 2))
    return rows


@pytest.fixture(scope="module")
def training(spark):
    return table(spark, LABELLED_SCHEMA, generate_labelled_urls(300, seed=1))


@pytest.fixture(scope="module")
def model(spark, training):
    unlabelled_df = table(spark, LABELLED_SCHEMA, [("http://casino.example/", None)])
    return fit_url_model(training.union(unlabelled_df), UrlFeatures(buckets=4096))


def test_model_classifies_unseen_hosts_without_udfs_or_shuffles(spark, model, tmp_path):
    held_out = generate_labelled_urls(500, seed=2)
    pages = table(
        spark,
        PAGE_SCHEMA,
        [(page_id, url) for page_id, (url, _) in enumerate(held_out)],
    )
    pages.write.parquet(pages_path := str(tmp_path / "pages"))

    verdicts = classify_urls(spark.read.parquet(pages_path), model)
    is_correct = [
        held_out[row.page_id][1] == (row.verdict == "block")
        for row in verdicts.collect()
    ]
    assert np.mean(is_correct) > 0.98
    assert not any(
        node in get_executed_plan(verdicts) for node in ("Python", "Arrow", "Exchange")
    )


def test_weights_minimise_regularised_loss(training, model):
    parsed_df = training.select(extract_host("url"), extract_path("url"), "blocked")
    gradient = 1e-3 * model.weights
    for blocked, features in parsed_df.select(
        "blocked", model.features.column()
    ).collect():
        indexes, values = map(np.array, zip(*features))
        error = 1 / (1 + np.exp(-model.weights[indexes] @ values)) - blocked
        np.add.at(gradient, indexes, error * values * 0.5 / (60 if blocked else 240))

    assert np.linalg.norm(gradient) < 1.1e-3


def test_model_trained_without_labels_defaults_to_allow(spark):
    model = fit_url_model(
        table(spark, LABELLED_SCHEMA, [(None, None)]), UrlFeatures(buckets=8)
    )
    prediction = classify_urls(
        table(spark, PAGE_SCHEMA, [(1, "http://a.org/")]), model
    ).first()

    assert (prediction.verdict, prediction.block_probability) == ("allow", 0.5)
