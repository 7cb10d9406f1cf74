"""Test the follow rule, list rule and histogram on a dataset small enough to verify by hand."""

from collections import Counter

import pytest

from kudoscope import Settings, dry_runs, queries
from tests.support import collect_multiset, collect_rows, utc, write_source_tables

NOTES = [
    ("old", "n1", utc("2024-01-22T14:59:59.999"), "me"),
    ("edge", "n2", utc("2024-01-22T15:00:00"), "me"),
    ("", "n3", utc("2024-01-25T03:00:00"), "me"),
    ("こんにちは", "n4", utc("2024-01-25T03:00:00"), "me"),
    ("future", "n6", utc("2024-02-05T00:00:00"), "me"),
]
REACTED_NOTES_BY_USER = {
    ("u1", "ann", "home.example"): "n2 n3 n4",
    ("u2", "bo", "home.example"): "n1 n2",
    ("u2", "bo2", "home.example"): "n3",
    ("u3", "ann", "remote.example"): "n3 n3 n6",
    ("u4", "cy", "home.example"): "n9",
    ("ux", "self", "home.example"): "n2 n3 n4",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("rules"),
        notelist=NOTES,
        reactionlist=[
            (noteid, *user)
            for user, noteids in REACTED_NOTES_BY_USER.items()
            for noteid in noteids.split()
        ],
        excluded_users=[("ux",)],
        instance_config=[
            ("home", "h", True, "me", "regulars"),
            ("mirror", "m", False, None, None),
        ],
    )


def test_recent_counts_include_cutoff_notes_future_notes_and_excluded_users(
    spark, folder
):
    counts = queries.recent_user_counts(spark, folder)
    assert collect_rows(counts) == [("u1", 3), ("u3", 3), ("ux", 3), ("u2", 2)]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (Settings(follow_threshold=2), ["u1", "u3", "ux"]),
        (Settings(follow_threshold=3), []),
        (Settings(follow_threshold=2, lookback_days=8), ["u1", "u2", "u3", "ux"]),
        (Settings(follow_threshold=2, zone="UTC"), ["u3"]),
    ],
)
def test_follow_threshold_is_exclusive(spark, folder, settings, expected):
    candidates = queries.follow_candidates(spark, folder, settings)
    assert [userid for userid, _ in collect_rows(candidates)] == expected


def test_username_change_splits_reaction_share(spark, folder):
    assert collect_rows(queries.reaction_shares(spark, folder)) == [
        ("u1", "ann", 3, 0.3),
        ("u3", "ann", 3, 0.3),
        ("u2", "bo", 2, 0.2),
        ("u2", "bo2", 1, 0.1),
        ("u4", "cy", 1, 0.1),
    ]


def test_min_share_is_inclusive(spark, folder):
    candidates = queries.list_candidates(spark, folder, Settings(min_share=0.3))
    assert collect_rows(candidates, "userid") == [("u1",), ("u3",)]


def test_list_requests_are_deduplicated_by_user_and_target_home_instance(spark, folder):
    requests = dry_runs.list_outbox(spark, folder, Settings(min_share=0.1))
    assert collect_multiset(requests) == Counter(
        ("list_add", "home", "users/lists/push", userid, "regulars")
        for userid in ["u1", "u2", "u3", "u4"]
    )


def test_follow_requests_target_every_instance(spark, folder):
    requests = dry_runs.follow_outbox(
        spark, folder, Settings(follow_threshold=2, zone="UTC")
    )
    assert collect_multiset(requests) == Counter(
        ("follow", instance, "following/create", "u3", None)
        for instance in ["home", "mirror"]
    )


def test_leaderboard_repeats_user_count_for_each_username(spark, folder):
    leaderboard = queries.reaction_leaderboard(spark, folder)
    assert collect_rows(leaderboard) == [
        ("ann", 3),
        ("ann", 3),
        ("bo", 3),
        ("bo2", 3),
        ("cy", 1),
    ]


def test_histogram_sums_counts_by_username(spark, folder):
    histogram = dry_runs.reaction_histogram(spark, folder)
    assert collect_rows(histogram) == [("ann", 6), ("bo", 3), ("bo2", 3), ("cy", 1)]


def test_latest_notes_breaks_timestamp_ties_by_descending_note_id(spark, folder):
    latest_notes = queries.latest_notes(spark, folder, Settings(newest_notes=2))
    assert collect_rows(latest_notes, "noteid", "position") == [("n6", 1), ("n4", 2)]


def test_recent_reactions_are_sorted_by_ascending_note_timestamp(spark, folder):
    timestamps = collect_rows(queries.recent_reactions(spark, folder), "timestamp")
    assert len(timestamps) == 11 and timestamps == sorted(timestamps)
