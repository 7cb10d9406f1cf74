"""Tests for text statistics, the robust quality rules and the quality classifier."""

import random
import re
from itertools import combinations, islice, permutations, starmap

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kudoscope.llm import queries
from kudoscope.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_classifier,
    fit_isotonic_curve,
    score_quality,
)
from kudoscope.llm.quality_rules import evaluate_quality
from kudoscope.llm.robust_covariance import RobustCovariance, chi_square_quantile
from kudoscope.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    sort_rows,
    create_edge_case_documents,
    generate_text,
    collect_sorted_rows,
    table,
)

POINT_SCHEMA = "group STRING, point ARRAY<DOUBLE>"
LABEL_SCHEMA = "doc_id BIGINT, label INT"
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_statistics(text):
    word_pattern = "[^\x20\x09-\x0d]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngram_starts = {}
    for start in range(len(words) - 4):
        ngram_starts.setdefault(tuple(words[start : start + 5]), []).append(start)
    n_repeat_words = len(
        {
            start + i
            for starts in ngram_starts.values()
            if starts[1:]
            for start in starts
            for i in range(5)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_statistics_match_reference_and_small_corpus_uses_only_base_rules(spark):
    text_at_threshold = "a b c d e " * 2 + " ".join(map(str, range(40)))
    extra_rows = [
        (11, text_at_threshold),
        (12, text_at_threshold[:-3]),
        (13, "z " * 6),
        (14, "z " * 5),
    ]
    expected = [
        (row[0], *reference_statistics(row[1] or ""))
        for row in [*EDGE_CASE_DOCUMENTS, *extra_rows]
    ]

    actual = collect_sorted_rows(
        evaluate_quality(create_edge_case_documents(spark, *extra_rows)),
        "doc_id",
        *BASE_COLUMNS,
        "kept",
        "distance",
    )
    assert actual == sort_rows((*row, not row[-1], None) for row in expected)


def test_text_statistics_are_independent_of_other_rows_in_batch(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b\n", "é", "\u00a0", "\x1c", "\n", "\r\v\f\t"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 8)], k=n % 40))
        for n in range(2000)
    ]
    documents = table(spark, "doc_id BIGINT, text STRING", enumerate(texts))

    actual = collect_sorted_rows(
        text_statistics(documents), "doc_id", *BASE_COLUMNS[:-1], "n_distinct_words"
    )
    assert actual == sort_rows(
        (n, *reference_statistics(text)[:-1], len(set(text.encode().split())))
        for n, text in enumerate(texts)
    )
    blank_stats = text_statistics(
        table(spark, "text STRING", [(None,), ("",), (" \n",)])
    )
    assert {count for row in blank_stats.collect() for count in row} == {0}


def test_outliers_are_detected_per_language_and_source(spark):
    def generate_tabular_text(seed):
        return generate_text(seed).replace(" ", " | ")

    def generate_two_word_sentences(num_words):
        """Return text with the same atypical ratios at any length, plausible only when short."""
        sentences = starmap("{}{} {}{}.".format, permutations(SYLLABLES["en"], 4))
        return " ".join(map(str.capitalize, islice(sentences, num_words // 2)))

    inliers = [(n, generate_text(n), "en", "stories") for n in range(60)]
    inliers += [(100 + n, generate_tabular_text(n), "en", "tables") for n in range(40)]
    inliers += [
        (200, generate_text("a"), "en", None),
        (201, generate_text("b"), None, "rare"),
    ]
    inliers += [(202, generate_two_word_sentences(10), "en", "stories")]
    outliers = [(300 + n, generate_text(n).upper(), "en", "stories") for n in range(25)]
    outliers += [(400, generate_tabular_text("flood"), "en", "stories")] * 200
    outliers += [
        (401, generate_text("c"), "en", "tables"),
        (402, generate_text("d").upper(), None, None),
    ]
    outliers += [(403, generate_two_word_sentences(300), "en", "stories")]

    result = evaluate_quality(
        table(spark, DOCUMENT_SCHEMA, inliers + outliers)
    ).toPandas()
    assert not result.base_failed.any() and len(result) == len(inliers + outliers)
    assert (result.kept == (result.doc_id < 300)).all()
    peer_groups = dict(zip(result.doc_id, result.peers))
    assert [peer_groups[0], peer_groups[200], peer_groups[201]] == [
        '["en","stories"]',
        '["en"]',
        "[]",
    ]


def test_rejects_mostly_duplicate_lines_when_peers_have_few_duplicates(spark):
    def generate_text_with_duplicates(seed, num_duplicates):
        """Return three long lines, three one-word lines and duplicates of the one-word lines."""
        words = generate_text(seed, 400).split()
        long_lines = [" ".join(words[start::3]) for start in range(3)]
        short_lines = ["then", "here", "anon"]
        return "\n".join(
            [
                *long_lines,
                *short_lines,
                *random.Random(seed).choices(short_lines, k=num_duplicates),
            ]
        )

    rows = [(n, generate_text_with_duplicates(n, 0), "en", "plain") for n in range(40)]
    rows += [
        (n, generate_text_with_duplicates(n, n % 2) + "\nend\nof\nit", "en", "a")
        for n in range(40, 120)
    ]
    rows += [(200, generate_text_with_duplicates(200, 1), "en", "plain")]
    body, repeated_line = (
        " ".join(generate_text(num_words, num_words).split()) for num_words in (400, 40)
    )
    rows += [(201, "\n".join([repeated_line, body, repeated_line]), "en", "plain")]
    rows += [(300, generate_text_with_duplicates(300, 24), "en", "plain")]

    result = evaluate_quality(table(spark, DOCUMENT_SCHEMA, rows)).toPandas()
    assert not result.base_failed.any()
    assert list(result.doc_id[~result.kept]) == [300]


def test_rules_keep_high_quality_and_reject_low_quality_sample_documents(
    spark, sample_folder
):
    labels = queries.read_table(spark, sample_folder, "labels")
    result = (
        queries.quality_outliers(spark, sample_folder).join(labels, "doc_id").toPandas()
    )
    keep_rate = result[~result.base_failed].groupby("quality").kept.mean()

    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.1


def test_estimates_match_exhaustive_search_and_resist_outliers_across_shards(spark):
    rng = np.random.default_rng(1)
    estimator = RobustCovariance([1e-3] * 2, 0.5, 500, 60)
    small_sample = np.vstack([rng.normal(size=(10, 2)), rng.normal(9, 1, (4, 2))])
    covariance = np.array([[4.0, 1.5], [1.5, 1.0]])
    clean = rng.multivariate_normal([1, -2], covariance, 8000)
    contaminated = np.vstack([clean[:3000], rng.normal([-6, 6], 0.5, (1500, 2))])
    groups = {
        "few": small_sample,
        "clean": clean,
        "soiled": contaminated,
        "single": small_sample[:1],
    }
    points = table(
        spark, POINT_SCHEMA, [(name, p) for name, rows in groups.items() for p in rows]
    )

    estimates = {row.group: row for row in estimator.fit(points).collect()}
    min_det_subset = min(
        combinations(small_sample, 7),
        key=lambda subset: np.linalg.det(np.cov(np.transpose(subset))),
    )
    assert estimates["few"].centre == pytest.approx(np.mean(min_det_subset, axis=0))
    assert estimates["single"].centre == pytest.approx(small_sample[0])
    assert estimates["soiled"].centre == pytest.approx([1, -2], abs=0.15)
    whitening = np.reshape(estimates["clean"].whitening, (2, 2))
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.15)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 1) == pytest.approx(5.0239, abs=1e-4)
    assert chi_square_quantile(0.5, 6) == pytest.approx(5.3481, abs=1e-4)
    assert chi_square_quantile(0.999, 10) == pytest.approx(29.588, abs=1e-3)


def test_classifier_is_accurate_and_calibrated_on_held_out_labels(spark, sample_folder):
    labels = queries.read_table(spark, sample_folder, "labels")
    scores = (
        queries.quality_scores(spark, sample_folder)
        .join(labels, "doc_id", "left")
        .toPandas()
    )
    held_out = scores[scores.held_out].dropna()

    assert len(scores) == 1000 and scores.score.between(0, 1).all()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
    assert np.mean((held_out.score - held_out.quality) ** 2) < 0.02


def test_scores_are_independent_of_held_out_labels_language_and_source(spark, tmp_path):
    def compute_scores(run_name, lang, flipped_ids):
        data_dir = str(tmp_path / run_name)
        rows = [
            (
                n,
                generate_text(n, 30).upper() if n % 3 else generate_text(n, 30),
                lang,
                lang,
            )
            for n in range(60)
        ]
        labels = [(n, int((n % 3 == 0) != (n in flipped_ids))) for n in range(60)]
        table(spark, DOCUMENT_SCHEMA, rows).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        table(spark, "doc_id BIGINT, quality INT", labels).write.parquet(
            f"{data_dir}/labels.parquet"
        )
        return collect_sorted_rows(queries.quality_scores(spark, data_dir))

    baseline = compute_scores("first", "en", flipped_ids=set())
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    assert (
        held_out_ids
        and compute_scores("second", "de", flipped_ids=held_out_ids) == baseline
    )


def test_aggregated_normal_equations_match_ridge_solution(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(600, 2))
    labels = (np.hypot(*points.T) < 1).astype(float)
    examples = table(
        spark, "statistics ARRAY<DOUBLE>, label DOUBLE", zip(points, labels)
    )

    model = fit_quality_classifier(
        examples.repartition(5), 64, bandwidth=1.0, penalty=0.1
    )
    features = model.features(pa.array(list(points)))
    gram = features.T @ features + 0.1 * np.eye(64)
    assert model.weights == pytest.approx(
        np.linalg.solve(gram, features.T @ (labels - model.prior))
    )
    scored = model.score(examples).toPandas()
    assert ((scored.score > 0.5) == scored.label).mean() > 0.95


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(3).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(scales, 20_000, seed=0)(pa.array(list(points)))
    squared_distances = np.square((points[:, None] - points) / scales).sum(axis=2)

    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 4), st.integers(0, 4)), min_size=1, max_size=8)
)
def test_isotonic_curve_matches_min_max_formula(counts):
    bins = [
        (score, total, min(total, positives))
        for score, (total, positives) in enumerate(counts)
    ]

    def pooled_mean(first, last):
        _, totals, positives = zip(*bins[first : last + 1])
        return sum(positives) / sum(totals)

    indices = range(len(bins))
    expected = [
        max(min(pooled_mean(a, b) for b in indices[i:]) for a in indices[: i + 1])
        for i in indices
    ]
    assert fit_isotonic_curve(bins)[1] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("labels", "lowest", "highest"),
    [
        ([(None, 1), (7, None), (99, 0)], 0.5, 0.5),
        ([(7, 1)], 1, 1),
        ([(1, 0), (2, 0), (3, 0), (3, 1), (7, 1), (8, 1), (8, 1)], 0, 1),
    ],
)
def test_scores_all_edge_case_rows_regardless_of_labels(spark, labels, lowest, highest):
    scores = collect_sorted_rows(
        score_quality(
            create_edge_case_documents(spark), table(spark, LABEL_SCHEMA, labels)
        )
    )

    assert sort_rows(row[:1] for row in scores) == sort_rows(
        row[:1] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(lowest <= score <= highest for _, score in scores)


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, DOCUMENT_SCHEMA, [])

    assert evaluate_quality(empty_df).collect() == []
    assert score_quality(empty_df, table(spark, LABEL_SCHEMA, [(1, 1)])).collect() == []
