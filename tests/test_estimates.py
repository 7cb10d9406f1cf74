"""Estimates stay within their error bounds of the exact figures."""

import random
from collections import Counter

import pytest

from kudoscope import catalog, dry_runs, queries
from kudoscope.network.lookalikes import audience_overlap
from kudoscope.reports.estimates import heavy_reactors
from tests.support import create_df, collect_rows, run_statement

BOTH_FOLDERS = pytest.mark.parametrize("folder", ["sample_folder", "messy_folder"])


@BOTH_FOLDERS
def test_reach_is_within_five_percent(request, spark, folder):
    folder = request.getfixturevalue(folder)
    estimated = sorted(collect_rows(dry_runs.approx_weekly_reach(spark, folder)))
    exact = sorted(collect_rows(run_statement("exact_reach", folder)))

    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], 0.05, abs=1
    )


@BOTH_FOLDERS
def test_percentiles_are_within_a_tenth_of_a_point(request, spark, folder):
    folder = request.getfixturevalue(folder)
    notes, users = zip(*collect_rows(run_statement("distinct_reactions", folder)))
    counts = {
        "note": list(Counter(notes).values()),
        "user": list(Counter(users).values()),
    }

    estimates = collect_rows(queries.approx_count_quantiles(spark, folder))
    assert len(estimates) == 12
    for subject, percentile, population, num in estimates:
        values = counts[subject]
        assert population == len(values) and num in values
        assert (
            100 * sum(value <= num for value in values) / population >= percentile - 0.1
        )
        assert (
            100 * sum(value < num for value in values) / population <= percentile + 0.1
        )


@pytest.mark.parametrize("arrangement", ["first", "last", "scattered"])
def test_a_user_exactly_at_the_share_is_found_in_any_row_order(spark, arrangement):
    users = ["at"] * 100 + ["below"] * 99 + [f"once{number}" for number in range(4801)]
    if arrangement == "last":
        users.reverse()
    elif arrangement == "scattered":
        random.Random(1).shuffle(users)
    reactions = create_df(
        spark, "noteid STRING, userid STRING", [("n", user) for user in users]
    )

    heavy = heavy_reactors(reactions, create_df(spark, "userid STRING", []), 0.02)
    assert collect_rows(heavy) == [("at", 100, 5000)]


def test_overlapping_audiences_are_found_and_distant_ones_are_not(spark, sample_folder):
    exact = {
        row[:4]: row[4]
        for row in collect_rows(run_statement("exact_audience_overlap", sample_folder))
    }
    estimates = queries.approx_audience_overlap(spark, sample_folder)
    found = {row[:4]: row[4] for row in collect_rows(estimates)}

    strong = {pair for pair, similarity in exact.items() if similarity >= 0.2}
    assert len(strong & found.keys()) >= 0.9 * len(strong) > 0
    assert all(
        exact[pair] >= 0.1 and abs(found[pair] - exact[pair]) <= 0.1 for pair in found
    )


def test_large_and_small_audiences_are_told_apart_right_at_the_minimum(spark):
    audiences, expected = {}, []
    for number, unit in enumerate([10, 10, 300, 300, 3000, 3000]):
        first = 100_000 * number
        audiences[f"{number} base"] = range(first, first + 6 * unit)
        audiences[f"{number} fifth"] = range(first + 4 * unit, first + 10 * unit)
        audiences[f"{number} tenth"] = range(first - 4 * unit, first + unit)
        expected.append((f"{number} base", f"{number} fifth", 6 * unit, 6 * unit, 0.2))
    audiences["inside"] = range(503_000, 506_600)
    audiences["just too small"] = range(507_000, 510_599)
    notes = create_df(
        spark, catalog.NOTES.schema, [("", name, None, name) for name in audiences]
    )
    pairs = [(name, str(user)) for name, users in audiences.items() for user in users]

    found = collect_rows(
        audience_overlap(notes, create_df(spark, "noteid STRING, userid STRING", pairs))
    )
    assert sorted(found) == [*expected, ("5 base", "inside", 18_000, 3_600, 0.2)]
