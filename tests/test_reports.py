"""Test that actionable reports return the expected rows for handcrafted inputs."""

import json
from datetime import date, timedelta

from kudoscope import queries
from tests.support import (
    configured,
    notes_body,
    collect_rows,
    reactions_body,
    run_statement,
    utc,
    write_source_tables,
)

HOME = "home.example"
POLLED_AT = utc("2024-01-27T04:00:00")


def hours_ago(hours):
    return POLLED_AT - timedelta(hours=hours)


def test_deleted_notes_are_detected_within_page_time_range(spark, tmp_path):
    def build_page(*ages, null_text_ages=()):
        text_by_age = dict.fromkeys(ages, "") | dict.fromkeys(null_text_ages)
        return notes_body(
            *[
                (f"n{age}", text_by_age[age], hours_ago(age).isoformat())
                for age in text_by_age
            ]
        )

    # Account -> (page body, stored note ages, expected deleted note ages). Ages are in hours.
    cases = {
        "empty": (build_page(), [-1, 2], [2]),
        "three left": (build_page(1, 3, 4), [1, 2, 3, 4, 500], [2, 500]),
        "bare tail": (
            build_page(*range(1, 97), null_text_ages=(98, 99, 100, 102)),
            range(1, 200),
            [97, 101],
        ),
        "late notes": (
            build_page(1, 3, 800, *range(4, 100), 900),
            [*range(-1, 200), 500],
            [2],
        ),
    }
    folder = write_source_tables(
        tmp_path,
        notelist=[
            ("", f"n{age}", hours_ago(age), account)
            for account, case in cases.items()
            for age in case[1]
        ],
        note_responses=[
            *[(account, 200, case[0], POLLED_AT) for account, case in cases.items()],
            *[(account, 429, "", hours_ago(-2)) for account in cases],
        ],
    )

    assert sorted(collect_rows(queries.deleted_notes(spark, folder))) == sorted(
        (account, f"n{age}", hours_ago(age), POLLED_AT)
        for account in cases
        for age in cases[account][2]
    )


def test_full_page_detects_deletions_across_posting_gap(spark, tmp_path):
    recent, older = range(1, 61), range(300, 700, 10)
    # Account -> (note ages on the page, expected deleted note ages). Ages are in hours.
    cases = {
        "pause": ([*recent, *older], [200, 305, 685]),
        "two older": ([*range(1, 99), 300, 310], [200, 305]),
        "late inside": ([*recent, *older[:37], 5000, 6000, 690], [200, 305, 685]),
        "late at the end": ([*recent, *older[:39], 5000], [200, 305]),
        "late and repeated": ([*recent, *older[:38], 5000, 5000], [200, 305]),
        "dated ahead": ([*recent, *older[:39], -5], [200, 305]),
    }
    pages = {
        account: notes_body(
            *[(f"n{age}", "", hours_ago(age).isoformat()) for age in ages]
        )
        for account, (ages, _) in cases.items()
    }
    stored_ages = (1, 200, 305, 685, 695, 4000)
    folder = write_source_tables(
        tmp_path,
        notelist=[
            ("", f"n{age}", hours_ago(age), account)
            for account in cases
            for age in stored_ages
        ],
        note_responses=[
            (account, 200, page, POLLED_AT) for account, page in pages.items()
        ],
    )

    expected = sorted(
        (account, f"n{age}", hours_ago(age), POLLED_AT)
        for account in cases
        for age in cases[account][1]
    )
    assert sorted(collect_rows(queries.deleted_notes(spark, folder))) == expected
    assert sorted(collect_rows(run_statement("deleted_notes", folder))) == expected


def test_reaction_time_is_bounded_by_previous_complete_page_and_first_seen_time(
    spark, tmp_path
):
    def build_body(*reactions):
        return json.dumps(
            [{"type": emoji, "user": {"id": user}} for user, emoji in reactions]
        )

    pages = {
        9: build_body(("first", None)),
        7: build_body(*[("first", "changed")] * 100),
        5: build_body(
            ("second", "\U0001f600"), ("second", None), ("second", "～"), (None, "x")
        ),
    }
    folder = write_source_tables(
        tmp_path,
        notelist=[("", "n1", hours_ago(10), "me")],
        reaction_responses=[
            ("n1", 200, page, hours_ago(age)) for age, page in pages.items()
        ],
    )

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert sorted(collect_rows(queries.reaction_timeline(spark, folder))) == [
            ("n1", "first", None, hours_ago(10), hours_ago(9)),
            ("n1", "second", "～", hours_ago(9), hours_ago(5)),
        ]


def test_list_member_is_stale_only_if_no_rule_selects_them(spark, tmp_path):
    added_on = date(2024, 1, 6)
    reaction_counts = {
        ("mine", "my fan"): 5,
        ("theirs", "their fan"): 500,
        ("theirs", "faded"): 1,
    }
    list_adds = [
        (user, list_id)
        for _, user in reaction_counts
        for list_id in ("home", "other", "unmanaged")
    ]
    folder = write_source_tables(
        tmp_path,
        instance_config=[(HOME, "", True, "me", "home")],
        polled_accounts=[("me", "home"), ("them", "other")],
        notelist=[("", "mine", POLLED_AT, "me"), ("", "theirs", POLLED_AT, "them")],
        reactionlist=[
            (*key, None, HOME)
            for key, count in reaction_counts.items()
            for _ in range(count)
        ],
        action_results=[
            ("list_add", HOME, "", *request, 204, added_on) for request in list_adds
        ],
    )

    assert sorted(
        collect_rows(queries.list_departures(spark, folder), "list_id", "userid")
    ) == [
        ("home", "faded"),
        ("other", "faded"),
        ("other", "my fan"),
    ]


def test_full_or_failed_page_yields_no_withdrawals_and_is_queued_for_repoll(
    spark, tmp_path
):
    initial_page = reactions_body(("u1", "ann"))
    full_page = reactions_body(*[("u2", "bo")] * 100)
    latest_pages = {"emptied": "[]", "full": full_page, "failed": None}
    folder = write_source_tables(
        tmp_path,
        reactionlist=[(noteid, "u1", "ann", HOME) for noteid in latest_pages],
        reaction_responses=[
            *[(noteid, 200, initial_page, hours_ago(5)) for noteid in latest_pages],
            *[(noteid, 200, body, POLLED_AT) for noteid, body in latest_pages.items()],
        ],
    )

    withdrawn = queries.withdrawn_reactions(spark, folder)
    assert collect_rows(withdrawn) == [("emptied", "u1", POLLED_AT, hours_ago(5))]
    queue = collect_rows(queries.repoll_queue(spark, folder), "noteid", "cause")
    assert sorted(queue) == [("failed", "failed"), ("full", "full_page")]


def test_unfollow_candidates_include_only_old_follows_of_inactive_users(
    spark, tmp_path
):
    old_date = date(2024, 1, 2)
    recent_date = date(2024, 1, 3)
    follows = [
        ("quiet", 200, old_date),
        ("active", 200, old_date),
        ("fresh", 200, recent_date),
        ("refused", 404, old_date),
        ("followed again", 200, old_date),
        ("followed again", 200, recent_date),
        ("quiet", 429, recent_date),
    ]
    folder = write_source_tables(
        tmp_path,
        notelist=[("", "n1", POLLED_AT, "me")],
        reactionlist=[("n1", "active", "ann", HOME)],
        action_results=[
            ("follow", HOME, "", user, None, *result) for user, *result in follows
        ],
    )

    candidates = queries.unfollow_candidates(spark, folder)
    assert collect_rows(candidates) == [(HOME, "quiet", old_date, None, 28)]
