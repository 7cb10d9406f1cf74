"""Tests for batch jobs: idempotency, crash recovery, invalid input and batching invariance."""

import json
import random
import re
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kudoscope import Landing, Settings, Warehouse, catalog, dry_runs, queries
from kudoscope.catalog import NOTE_RESPONSES, REACTION_RESPONSES
from kudoscope.jobs import chart, current, cycle, erasure, maintenance, reach, run_log
from kudoscope.jobs.ingest import (
    FailedResponsesError,
    classify_responses,
    ingest_notes,
    ingest_reactions,
)
from kudoscope.sources.outbox import Outbox
from tests.samples import BAD_BODIES, CUTOFF, generate_messy_tables
from tests.support import (
    Stopped,
    CrashInjector,
    collect_multiset,
    create_df,
    notes_body,
    collect_rows,
    get_executed_plan,
    reactions_body,
    run_statement,
    utc,
    write_source_tables,
)

HOME = "home.example"
CREATED = "2024-01-22T15:00:00.000Z"
BETWEEN_POLLS = utc("2024-01-25T00:00:00")
CYCLES = {
    "outbox_after_cycle": cycle.weekly_cycle,
    "account_outbox_after_cycle": cycle.account_cycle,
}


def make_responses(spark, *responses):
    """Build a responses DataFrame from `(request_key, hour, body)` tuples."""
    records = [
        (key, 200, body, CUTOFF + timedelta(hours=hour))
        for key, hour, body in responses
    ]
    return create_df(spark, catalog.RESPONSE_SCHEMA, records)


def landed(store):
    landing = store.landing
    for spec in (NOTE_RESPONSES, REACTION_RESPONSES):
        landing.land(spec, store.read(spec))
    return landing


def test_ingest_notes_keeps_first_poll_and_is_idempotent(spark, tmp_path):
    first_body = notes_body(
        ("n1", "first", CREATED), ("n1", "first", CREATED), ("n2", None, "bad")
    )
    second_body = notes_body(
        ("n1", "edited", CREATED), ("n2", "", None), (None, "no id", CREATED)
    )
    responses = make_responses(
        spark,
        ("me", 0, notes_body(("n1", "lost with its page", CREATED), ("n3", "", "bad"))),
        ("me", 1, first_body),
        ("me", 1, first_body),
        ("me", 2, second_body),
        ("me", 3, "<html>"),
    )
    store = Warehouse(spark, tmp_path)
    expected = {
        ("first", "n1", CUTOFF, "me"): 2,
        ("", "n2", None, "me"): 1,
        ("no id", None, CUTOFF, "me"): 1,
    }

    assert collect_multiset(ingest_notes(store, responses)) == expected
    assert ingest_notes(store, responses).isEmpty()
    assert collect_multiset(store.notes()) == expected
    reasons = collect_rows(store.read(catalog.REJECTED_RESPONSES), "reason")
    assert sorted(reasons) == [("not a JSON array",), ("unparsable createdAt",)]


def test_strict_ingest_writes_nothing_on_failed_response(spark, tmp_path):
    valid_response = ("me", 0, notes_body(("n1", "text", CREATED)))
    store = Warehouse(spark, tmp_path)

    with pytest.raises(FailedResponsesError, match="you: object instead of an array"):
        ingest_notes(
            store, make_responses(spark, valid_response, ("you", 0, "{}")), strict=True
        )
    assert not list(tmp_path.iterdir())
    assert (
        ingest_notes(store, make_responses(spark, valid_response), strict=True).count()
        == 1
    )


def test_ingest_reactions_deduplicates_by_note_and_user(spark, tmp_path):
    store = Warehouse(spark, tmp_path)
    existing_rows = [
        ("n1", "u1", "ann", HOME),
        ("n2", "u2", "bo", HOME),
        ("n1", None, None, HOME),
    ]
    store.table(catalog.REACTIONS).append(
        create_df(spark, catalog.REACTIONS.schema, existing_rows)
    )
    responses = make_responses(
        spark,
        ("n1", 0, reactions_body(("u1", "renamed"), ("u2", "bo"), (None, "nobody"))),
        ("n1", 1, reactions_body(("u2", "later", "far.example"))),
        ("unwanted", 0, reactions_body(("u1", "ann"))),
    )
    noteids_df = create_df(spark, "noteid STRING", [("n1",), ("n1",)])

    assert collect_rows(ingest_reactions(store, responses, HOME, noteids_df)) == [
        ("n1", "u2", "bo", HOME)
    ]


def test_corrupt_landing_record_is_quarantined(spark, tmp_path):
    store = Warehouse(spark, tmp_path)
    landing = Landing(spark, f"{tmp_path}/landing")
    landing.land(
        NOTE_RESPONSES,
        make_responses(spark, ("me", 0, notes_body(("n1", "text", CREATED)))),
    )
    # A synthetic JSON line, deliberately truncated.
    line = '{"request_key": "me", "bo'
    (tmp_path / "landing" / "note_responses" / "cut.json").write_text(line)

    assert ingest_notes(store, landing.read(NOTE_RESPONSES)).count() == 1
    rejected_df = store.read(catalog.REJECTED_RESPONSES)
    assert collect_rows(rejected_df, "body", "reason") == [
        (line, "unreadable landed record")
    ]


def test_quarantine_preserves_raw_bodies(spark, tmp_path):
    store = Warehouse(spark, tmp_path)
    invalid_df = make_responses(
        spark, *[("key", hour, body) for hour, body in enumerate(BAD_BODIES)]
    )
    classify_responses(
        store, invalid_df.union(invalid_df), make_responses(spark, ("n1", 0, "[]"))
    )

    rejected_df = store.read(catalog.REJECTED_RESPONSES)
    assert collect_multiset(rejected_df, "source", "body") == Counter(
        ("notes", body) for body in BAD_BODIES
    )


def retry_until_complete(run, *args):
    while True:
        with suppress(Stopped):
            return run(*args)


def run_with_stops(run, store, stopper):
    """Crash a cycle after its first write to each table and retry until it completes."""
    landing = landed(store)
    stopper.after_each_table(store.root)
    outbox = retry_until_complete(run, store, landing, Settings())
    return store, stopper.never(store.root), outbox


def run_calmly(run, store):
    run(store, landed(store), Settings())
    return store


@pytest.fixture(scope="module")
def cycles(spark, messy_folder, pool):
    with pytest.MonkeyPatch.context() as monkeypatch:
        crash_injector = CrashInjector(monkeypatch)
        base_store = Warehouse(spark, messy_folder)
        yield {
            name: (
                pool.submit(run_with_stops, run, base_store.branch(), crash_injector),
                pool.submit(run_calmly, run, base_store.branch()),
            )
            for name, run in CYCLES.items()
        }


@pytest.mark.parametrize("name", CYCLES)
def test_cycle_recovers_from_crash_at_every_stage(cycles, messy_folder, name):
    (recovered_store, crash_count, outbox), baseline_store = (
        future.result() for future in cycles[name]
    )

    assert crash_count == 6
    assert collect_multiset(outbox) == collect_multiset(
        run_statement(name, messy_folder)
    )
    for spec in (catalog.NOTES, catalog.REACTIONS, catalog.REJECTED_RESPONSES):
        assert collect_multiset(recovered_store.read(spec)) == collect_multiset(
            baseline_store.read(spec)
        )


def create_warehouse(spark, folder, **tables):
    config = [("home", "h", True, "me", "regulars")]
    accounts = [("me", "regulars")]
    root = write_source_tables(
        folder, instance_config=config, polled_accounts=accounts, **tables
    )
    return Warehouse(spark, root)


@pytest.mark.parametrize("run", [cycle.weekly_cycle, cycle.account_cycle])
def test_next_cycle_reads_only_new_files_including_late_arrivals(spark, tmp_path, run):
    store = create_warehouse(spark, tmp_path)
    settings = Settings(follow_threshold=0)

    def land_and_run(noteid, userid, hour):
        notes = notes_body((noteid, "", CREATED))
        reactions = reactions_body((userid, "name"))
        store.landing.land(NOTE_RESPONSES, make_responses(spark, ("me", hour, notes)))
        store.landing.land(
            REACTION_RESPONSES, make_responses(spark, (noteid, hour, reactions))
        )
        follows = run(store, store.landing, settings).where("action = 'follow'")
        return sorted(collect_rows(follows, "userid"))

    assert land_and_run("n1", "u1", 9) == [("u1",)]
    # Corrupt the processed files so that rereading them would fail the test.
    for file in tmp_path.glob("landing/*/*/part-*"):
        file.write_text("damaged")
    assert land_and_run("n2", "u2", -900) == [("u1",), ("u2",)]
    assert not store.table(catalog.REJECTED_RESPONSES).exists()


@pytest.mark.parametrize("run", [cycle.weekly_cycle, run_log.incremental_cycle])
def test_invalid_response_fails_only_first_strict_run(spark, tmp_path, run):
    store = create_warehouse(spark, tmp_path)
    valid_response = ("me", 0, notes_body(("n1", "text", CREATED)))
    store.landing.land(
        NOTE_RESPONSES, make_responses(spark, valid_response, ("you", 0, "{}"))
    )

    with pytest.raises(FailedResponsesError):
        run(store, store.landing, Settings(), strict=True)
    assert store.notes().isEmpty()
    run(store, store.landing, Settings(), strict=True)
    assert store.notes().count() == store.read(catalog.REJECTED_RESPONSES).count() == 1


def test_run_is_logged_once_despite_crashes_and_reruns(spark, tmp_path, monkeypatch):
    store = create_warehouse(spark, tmp_path)
    settings = Settings(follow_threshold=0)
    notes = ("me", 0, notes_body(("n1", "", CREATED), ("n2", "", CREATED)))
    reactions = ("n1", 0, reactions_body(("u1", "ann"), ("u2", "bo"), ("u3", "cy")))
    store.landing.land(NOTE_RESPONSES, make_responses(spark, notes, notes))
    store.landing.land(
        REACTION_RESPONSES, make_responses(spark, reactions, ("n2", 0, None))
    )
    run = partial(run_log.incremental_cycle, store, store.landing)
    expected = [(settings.as_of, 1, 2, 1, 2, 3, 3, 3)]

    CrashInjector(monkeypatch).after_each_table(store.root)
    assert collect_rows(retry_until_complete(run, settings)) == expected
    store.table(catalog.REACTIONS).consolidate()
    assert collect_rows(run(settings)) == expected
    with pytest.raises(ValueError, match="has begun"):
        run(replace(settings, as_of=date(2024, 1, 1)))


def test_cumulative_run_log_counts_match_full_load(spark, messy_folder, tmp_path):
    early_tables = generate_messy_tables()
    for name in ("note_responses", "reaction_responses"):
        early_tables[name] = [
            row for row in early_tables[name] if row[3] < BETWEEN_POLLS
        ]

    def get_totals(folder):
        source_counts = collect_multiset(
            run_statement("response_classes", folder), "source"
        )
        added_counts = [
            run_statement(name, folder).num_rows
            for name in ("new_notes", "new_reactions")
        ]
        return [source_counts["notes",], source_counts["reactions",], *added_counts]

    log = (
        dry_runs.incremental_cycle(spark, messy_folder).toPandas().sort_values("as_of")
    )
    running_totals = log[
        ["note_polls", "reaction_polls", "notes_added", "reactions_added"]
    ].cumsum()
    early_totals = get_totals(write_source_tables(tmp_path, **early_tables))
    full_totals = get_totals(messy_folder)
    assert [day.day for day in log.as_of] == [13, 20, 27, 30]
    assert running_totals.values.tolist() == [
        [0] * 4,
        early_totals,
        full_totals,
        full_totals,
    ]
    request_counts = collect_multiset(
        run_statement("outbox_after_load", messy_folder), "action"
    )
    assert list(log.iloc[-1, -2:]) == [
        request_counts["follow",],
        request_counts["list_add",],
    ]


def test_erasure_removes_all_user_data_and_preserves_other_data(
    spark, tmp_path, monkeypatch
):
    other_reaction = {
        "type": "\U0001f600",
        "user": {"id": "stays", "tags": [1, {"a": None}]},
    }
    # Synthetic bodies: an ID with a Unicode escape, a truncated page and an unrelated error.
    bodies = [
        f'[{{"user":{{"id":"g\\u006fne"}}}}, {json.dumps(other_reaction)}]',
        '[{"id":"gone',
        "{}",
    ]
    source = create_warehouse(
        spark,
        tmp_path / "old",
        notelist=[("", "n1", CUTOFF, "gone")],
        reactionlist=[("n1", userid, None, HOME) for userid in ("gone", "stays", None)],
        reaction_responses=[
            (f"n{n}", 200, body, CUTOFF) for n, body in enumerate(bodies)
        ],
    )
    target = Warehouse(spark, tmp_path / "new")
    users = create_df(spark, "userid STRING", [("gone",)])

    CrashInjector(monkeypatch).after_each_table(target.root)
    retry_until_complete(erasure.erase_users, source, target, users)
    (_, redacted_body), *other_rows = sorted(
        collect_rows(target.read(REACTION_RESPONSES), "request_key", "body")
    )
    assert json.loads(redacted_body) == [{}, other_reaction] and other_rows == [
        ("n1", None),
        ("n2", "{}"),
    ]
    assert collect_multiset(target.reactions(), "userid") == Counter(
        [("stays",), (None,)]
    )
    assert not any(
        b"gone" in file.read_bytes() for file in (tmp_path / "new").rglob("part-*")
    )
    rerun_report = erasure.erase_users(
        target, Warehouse(spark, tmp_path / "again"), users
    )
    assert set(collect_multiset(rerun_report, "rows_removed", "rows_changed")) == {
        (0, 0)
    }
    for existing_target, users_to_erase in ((source, users), (target, users.limit(0))):
        with pytest.raises(FileExistsError):
            erasure.erase_users(source, existing_target, users_to_erase)


def test_consolidation_sorts_table_and_preserves_rows(spark, messy_folder):
    store = Warehouse(spark, messy_folder).branch()
    table = store.table(catalog.REACTIONS)
    table.append(store.reactions())
    before = collect_multiset(store.reactions())
    table.consolidate()

    assert collect_multiset(store.reactions()) == before
    noteids = collect_rows(store.reactions().dropna(), "noteid")
    assert noteids == sorted(noteids)


def test_daily_reach_refreshes_recent_days_incrementally(spark, messy_folder):
    store = Warehouse(spark, messy_folder).branch()
    before = dict(
        collect_rows(reach.write_daily_reach(store, "Asia/Tokyo"), "day", "reactions")
    )
    store.table(catalog.NOTES).append(
        create_df(spark, catalog.NOTES.schema, [("", "x", CUTOFF, "a0")])
    )
    new_reactions = create_df(
        spark, catalog.REACTIONS.schema, [("x", "u1", "ann", HOME)]
    )
    store.table(catalog.REACTIONS).append(new_reactions)

    day = date(2024, 1, 23)
    after = reach.write_daily_reach(store, "Asia/Tokyo", first_day=day)
    assert collect_multiset(after, "day", "reactions") == Counter(
        (before | {day: before[day] + 1}).items()
    )


def test_rerun_overwrites_only_its_own_outbox_requests(spark, messy_folder):
    store = Warehouse(spark, messy_folder).branch()
    today = Settings()
    last_week = replace(today, as_of=date(2024, 1, 23))
    previous_requests = collect_multiset(cycle.write_outbox(store, last_week))
    list_adds = collect_multiset(
        cycle.write_outbox(store, today).where("action = 'list_add'")
    )

    cycle.write_follow_requests(store, replace(today, follow_threshold=10**6))

    assert (
        list_adds and collect_multiset(Outbox(store, today.as_of).read()) == list_adds
    )
    assert collect_multiset(Outbox(store, last_week.as_of).read()) == previous_requests
    columns = Outbox(store, today.as_of).read().columns
    folder = f"{store.root}/outbox"
    for parquet_data in (spark.read.parquet(folder), pq.read_table(Path(folder))):
        assert collect_multiset(parquet_data, *columns) == previous_requests + list_adds


def test_direct_parquet_read_returns_only_latest_histogram(spark, messy_folder):
    store = Warehouse(spark, messy_folder).branch()
    folder = f"{store.root}/reaction_histogram"
    for _ in range(2):
        chart.write_histogram(store)
    assert collect_multiset(spark.read.parquet(folder)) == collect_multiset(
        run_statement("reaction_histogram", messy_folder)
    )

    store.table(catalog.REACTIONS).replace(store.reactions().limit(0))
    chart.write_histogram(store)
    assert spark.read.parquet(folder).isEmpty()


def test_follow_candidates_prunes_compacted_partitions_with_random_ids(spark, tmp_path):
    rng = random.Random(2)
    settings = Settings(follow_threshold=0)
    note_times = {
        f"{rng.getrandbits(32):08x}": CUTOFF + timedelta(days=day)
        for day in range(-25, 5)
    }
    reactions = [
        (noteid, f"u{rng.randrange(9)}", None, HOME)
        for noteid in [*note_times, "late"] * 10
    ]
    notes = [("", noteid, time, "me") for noteid, time in note_times.items()]
    store = create_warehouse(
        spark, tmp_path / "store", notelist=notes, reactionlist=reactions
    )
    maintenance.compact_reactions(store, "America/New_York")
    new_notes = [("", "late", CUTOFF, "me"), ("redated", notes[0][1], CUTOFF, "me")]
    new_reactions = [(notes[-1][1], "u1", None, HOME)]
    for spec, rows in ((catalog.NOTES, new_notes), (catalog.REACTIONS, new_reactions)):
        store.table(spec).append(create_df(spark, spec.schema, rows))

    candidates = queries.follow_candidates(spark, store.root, settings)
    assert re.search(
        r"PartitionFilters: \[[^\]]*note_date", get_executed_plan(candidates)
    )
    assert maintenance.reactions_since(store, CUTOFF).count() < len(reactions) / 4
    reference_folder = write_source_tables(
        tmp_path / "whole",
        notelist=notes + new_notes,
        reactionlist=reactions + new_reactions,
    )
    assert collect_multiset(candidates) == collect_multiset(
        run_statement("recent_user_counts", reference_folder)
    )


def test_compaction_reconciles_row_counts_and_enables_partition_pruning(
    spark, messy_folder
):
    store = Warehouse(spark, messy_folder).branch()
    first_result = collect_multiset(maintenance.compact_reactions(store, "Asia/Tokyo"))
    maintenance.compact_reactions(store, "Asia/Tokyo")
    compacted_df = store.read(catalog.COMPACTED_REACTIONS)

    assert collect_multiset(compacted_df) == first_result
    keyless_count = store.read(catalog.KEYLESS_REACTIONS).count()
    assert (
        compacted_df.agg(F.sum("copies")).first()[0] + keyless_count
        == store.reactions().count()
    )
    last_week_df = compacted_df.where(F.col("note_date") >= date(2024, 1, 23))
    assert "PartitionFilters: [isnotnull(note_date" in get_executed_plan(last_week_df)


@pytest.mark.parametrize(
    ("merge", "spec", "name"),
    [
        (current.upsert_note_edits, NOTE_RESPONSES, "current_notes"),
        (
            partial(current.upsert_user_directory, home_host=HOME),
            REACTION_RESPONSES,
            "user_directory",
        ),
    ],
    ids=["notes", "users"],
)
@pytest.mark.parametrize("newer_first", [True, False])
def test_upserts_are_order_independent_and_idempotent(
    spark, messy_folder, merge, spec, name, newer_first
):
    store = Warehouse(spark, messy_folder).branch()
    responses = store.read(spec)
    in_first_batch = (F.col("fetched_at") > BETWEEN_POLLS) == newer_first

    merge(store, responses.where(in_first_batch))
    merged = collect_multiset(merge(store, responses.where(~in_first_batch)))

    assert merged == collect_multiset(run_statement(name, messy_folder))
    assert collect_multiset(merge(store, responses)) == merged


@pytest.mark.parametrize("order", ["ab", "ba"])
def test_upsert_tie_breaking_is_order_independent(spark, tmp_path, order):
    store = Warehouse(spark, tmp_path)
    for value in order:
        responses = make_responses(spark, (value, 0, notes_body(("n1", value))))
        notes = current.upsert_note_edits(store, responses)
        responses = make_responses(spark, (value, 0, reactions_body(("u1", value))))
        users = current.upsert_user_directory(store, responses, HOME)

    assert collect_rows(notes, "text") == [("b",)]
    assert collect_rows(users, "username") == [("a",)]
