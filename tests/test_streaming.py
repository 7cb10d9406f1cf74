"""Test that streaming results are correct regardless of batching, arrival order and crashes."""

import random
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from kudoscope import Landing, Settings, Warehouse, catalog
from kudoscope.catalog import ACTION_RESULTS, NOTE_RESPONSES, REACTION_RESPONSES
from kudoscope.sources.outbox import Outbox
from kudoscope.streaming import ledger, loading, poller, reactors
from kudoscope.streaming.runner import start
from tests.samples import generate_messy_tables
from tests.support import (
    Stopped,
    CrashInjector,
    collect_multiset,
    create_df,
    notes_body,
    collect_rows,
    reactions_body,
    run_statement,
    utc,
)

RESPONSE_TABLES = (NOTE_RESPONSES, REACTION_RESPONSES)
SETTINGS = Settings()
BATCH_CUTOFFS = (utc("2024-01-20T04:05:00"), utc("2024-01-27T04:00:00"))


@dataclass(frozen=True)
class StreamingCase:
    sources: tuple
    start: Callable
    result: Callable
    in_time_order: bool = False


CASES = {
    "outbox_after_load": StreamingCase(
        RESPONSE_TABLES,
        lambda *args: loading.stream_cycle(*args, lambda: SETTINGS),
        lambda store: Outbox(store, SETTINGS.as_of).read(),
        in_time_order=True,
    ),
    "notes_after_load": StreamingCase(
        (NOTE_RESPONSES,), loading.stream_notes, Warehouse.notes, in_time_order=True
    ),
    "reactions_after_load": StreamingCase(
        (REACTION_RESPONSES,),
        lambda *args: loading.stream_reactions(*args, SETTINGS.home_host),
        Warehouse.reactions,
        in_time_order=True,
    ),
    "reactor_totals": StreamingCase(
        (REACTION_RESPONSES,),
        reactors.stream_reactor_totals,
        lambda store: store.read(catalog.REACTOR_TOTALS).drop("last_part"),
    ),
    "follow_alerts": StreamingCase(
        RESPONSE_TABLES,
        lambda *args: reactors.stream_follow_alerts(*args, lambda: SETTINGS),
        lambda store: reactors.follow_alerts(store, SETTINGS),
    ),
    "poll_health": StreamingCase(
        RESPONSE_TABLES,
        poller.stream_poll_health,
        lambda store: store.read(catalog.POLL_HEALTH),
    ),
    "poll_outages": StreamingCase(
        (REACTION_RESPONSES,),
        poller.stream_poll_outages,
        lambda store: store.read(catalog.POLL_OUTAGES),
    ),
    "action_ledger": StreamingCase(
        (ACTION_RESULTS,),
        ledger.stream_action_ledger,
        lambda store: store.read(catalog.ACTION_LEDGER),
    ),
}


def split_into_batches(records, in_time_order):
    rng, batches = random.Random(3), ([], [], [])
    for record in records:
        batch_index = (
            sum(record[-1] >= cutoff for cutoff in BATCH_CUTOFFS)
            if in_time_order
            else rng.randrange(3)
        )
        batches[batch_index].append(record)
    return batches


def run_with_stops(store, case, stopper):
    """Process three batches, crashing and restarting after each write in the second batch."""
    landing = store.landing
    batches = {
        spec: split_into_batches(generate_messy_tables()[spec.name], case.in_time_order)
        for spec in case.sources
    }

    def land_batch(batch_index):
        for spec in case.sources:
            landing.land(
                spec,
                create_df(
                    store.spark, spec.schema, batches[spec][batch_index]
                ).coalesce(2),
            )

    def run_stream():
        case.start(store, *map(landing.stream, case.sources)).awaitTermination()

    land_batch(0)
    run_stream()
    land_batch(1)
    stopper.after_each_table(store.root)
    while True:
        try:
            run_stream()
            break
        except (StreamingQueryException, Stopped) as error:
            assert "Stopped" in f"{error!r} {error}"
    crash_count = stopper.never(store.root)
    land_batch(2)
    run_stream()
    return crash_count, collect_multiset(case.result(store))


@pytest.fixture(scope="module")
def outcomes(spark, messy_folder, pool):
    with pytest.MonkeyPatch.context() as monkeypatch:
        stopper = CrashInjector(monkeypatch)
        base_store = Warehouse(spark, messy_folder)
        yield {
            name: pool.submit(run_with_stops, base_store.branch(), case, stopper)
            for name, case in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_stream_matches_sql_regardless_of_batching_order_and_crashes(
    outcomes, messy_folder, name
):
    crash_count, result = outcomes[name].result()

    assert crash_count > 0
    assert result == collect_multiset(run_statement(name, messy_folder))


def land(landing, spec, *responses):
    """Write `(request_key, time of day, body)` responses to the landing folder as a single file."""
    records = [
        (key, 200, body, utc(f"2024-01-27T{time}")) for key, time, body in responses
    ]
    landing.land(spec, create_df(landing.spark, spec.schema, records).coalesce(1))


def test_late_response_merges_or_splits_outages_in_running_stream(spark, tmp_path):
    store = Warehouse(spark, tmp_path)
    landing = Landing(spark, f"{tmp_path}/landing")
    land(
        landing, REACTION_RESPONSES, ("n1", "04:00:59", None), ("n2", "04:02:00", None)
    )
    query = poller.stream_poll_outages(
        store, landing.stream(REACTION_RESPONSES), "1 second"
    )

    def collect_outage_durations():
        query.processAllAvailable()
        return [
            minutes
            for minutes, in collect_rows(store.read(catalog.POLL_OUTAGES), "minutes")
        ]

    try:
        assert collect_outage_durations() == [1, 1]
        land(landing, REACTION_RESPONSES, ("n1", "04:01:30", None))
        assert collect_outage_durations() == [3]
        land(landing, REACTION_RESPONSES, ("n3", "04:01:31", "[]"))
        assert collect_outage_durations() == [1, 1]
    finally:
        query.stop()


def test_outages_span_midnight_but_end_at_minute_without_failures(spark, tmp_path):
    store = Warehouse(spark, tmp_path)
    midnight = utc("2024-01-20T00:00:00")
    day_minutes = 1440
    outages = [
        (-9, 3),
        (-2, day_minutes + 4),
        (day_minutes + 3, 1),
        (2 * day_minutes - 2, 2),
        (2 * day_minutes + 1, 2),
        (3 * day_minutes, 1),
    ]
    polls = [
        (f"n{minute % 2}", 500, None, midnight + timedelta(minutes=minute))
        for start_minute, duration in outages
        for minute in range(start_minute, start_minute + duration)
    ]
    store.landing.land(
        REACTION_RESPONSES, create_df(spark, catalog.RESPONSE_SCHEMA, polls)
    )
    poller.stream_poll_outages(
        store, store.landing.stream(REACTION_RESPONSES)
    ).awaitTermination()

    assert collect_rows(store.read(catalog.POLL_OUTAGES).orderBy("started_at")) == [
        (midnight + timedelta(minutes=start_minute), n, n, n, min(n, 2))
        for start_minute, n in outages
    ]


def test_follow_alerts_buffer_reactions_until_note_arrives(spark, tmp_path):
    store = Warehouse(spark, tmp_path)
    landing = Landing(spark, f"{tmp_path}/landing")

    def run_and_collect_alerts(threshold=0, lookback_days=7):
        settings = Settings(follow_threshold=threshold, lookback_days=lookback_days)
        streams = map(landing.stream, RESPONSE_TABLES)
        reactors.stream_follow_alerts(
            store, *streams, lambda: settings
        ).awaitTermination()
        return collect_rows(reactors.follow_alerts(store, settings))

    land(landing, REACTION_RESPONSES, ("n1", "04:00:00", reactions_body(("u1", "ann"))))
    assert run_and_collect_alerts() == []
    body = notes_body(("n1", "", "2024-01-26T00:00:00Z"))
    land(landing, NOTE_RESPONSES, ("me", "05:00:00", body))
    assert run_and_collect_alerts() == [("u1", 1, utc("2024-01-27T05:00:00"))]
    assert run_and_collect_alerts(threshold=1) == []
    # No new files have arrived, so these alerts can only come from previously stored state.
    assert run_and_collect_alerts(lookback_days=6) == [
        ("u1", 1, utc("2024-01-27T05:00:00"))
    ]
    assert run_and_collect_alerts(lookback_days=3) == []


def test_refresh_counts_reflects_appends_and_replacements(spark, tmp_path):
    store = Warehouse(spark, tmp_path)
    counts = store.keyed_table(catalog.NAME_COUNTS)
    reactions = store.table(catalog.REACTIONS)
    reaction_df = create_df(
        spark, catalog.REACTIONS.schema, [("n1", "u1", None, "home.example")]
    )

    for modes, expected in [
        (["append"], 1),
        ([], 1),
        (["append"] * 2, 3),
        (["replace"], 1),
    ]:
        for mode in modes:
            reactions.save(reaction_df, mode)
        assert collect_rows(loading.refresh_counts(counts, reactions), "num") == [
            (expected,)
        ]


def test_late_poll_moves_latest_discovery_time_earlier(spark, empty_folder):
    store = Warehouse(spark, empty_folder).branch()
    landing = store.landing
    body = reactions_body(("u1", "ann"))
    land(
        landing, REACTION_RESPONSES, ("n1", "05:00:00", body), ("n2", "09:00:00", body)
    )
    land(landing, REACTION_RESPONSES, ("n2", "03:00:00", body))

    query = reactors.stream_reactor_totals(store, landing.stream(REACTION_RESPONSES, 1))
    query.awaitTermination()

    assert collect_rows(store.read(catalog.REACTOR_TOTALS)) == [
        ("u1", 2, utc("2024-01-27T03:00:00"), utc("2024-01-27T05:00:00"), 2)
    ]


def test_reactor_totals_remain_correct_after_checkpoint_loss(
    spark, empty_folder, monkeypatch
):
    store = Warehouse(spark, empty_folder).branch()
    attempt_ids = iter("ab")
    monkeypatch.setattr(
        reactors,
        "start",
        lambda section, *args: start(section.section(next(attempt_ids)), *args),
    )
    for noteid in ("n1", "n2"):
        land(
            store.landing,
            REACTION_RESPONSES,
            (noteid, "05:00:00", reactions_body(("u1", "ann"))),
        )
        responses = store.landing.stream(REACTION_RESPONSES)
        reactors.stream_reactor_totals(store, responses).awaitTermination()

    assert collect_rows(store.read(catalog.REACTOR_TOTALS), "userid", "num") == [
        ("u1", 2)
    ]


def test_per_file_replay_matches_batch_load_and_late_file_logs_warning(
    spark, tmp_path, caplog
):
    store = Warehouse(spark, tmp_path)
    polls = [
        ("me", 200, notes_body(("n1", f"as of {h}")), utc(f"2024-01-27T0{h}"))
        for h in "756"
    ]

    def run_stream():
        query = loading.stream_notes(store, store.landing.stream(NOTE_RESPONSES, 1))
        query.awaitTermination()
        return query.lastProgress["batchId"]

    store.landing.replay(
        NOTE_RESPONSES, create_df(spark, catalog.RESPONSE_SCHEMA, polls)
    )
    assert run_stream() == 2 and "out of order" not in caplog.text
    assert collect_rows(store.notes(), "text") == [("as of 5",)]
    assert store.table(catalog.NOTES).last_part() == 1
    land(store.landing, NOTE_RESPONSES, ("me", "04:00:00", "[]"))
    assert run_stream() == 3 and "out of order" in caplog.text


def test_refresh_counts_upserts_only_changed_users(spark, tmp_path):
    store = Warehouse(spark, tmp_path)
    counts = store.keyed_table(catalog.NAME_COUNTS)
    reactions = store.table(catalog.REACTIONS)
    for users in (range(1000), [7]):
        rows = [("n1", f"u{user}", None, "home.example") for user in users]
        reactions.append(create_df(spark, catalog.REACTIONS.schema, rows))
        assert loading.refresh_counts(counts, reactions).count() == 1000

    assert collect_rows(counts.last_written(), "userid", "num") == [("u7", 2)]


def test_poll_health_recomputes_only_hours_with_late_responses(spark, tmp_path):
    store = Warehouse(spark, tmp_path)
    start_time = utc("2024-01-01T00:00:00")
    for key, hours in (("n1", range(1000)), ("n2", [0, 999])):
        polls = [(key, 200, "[]", start_time + timedelta(hours=hour)) for hour in hours]
        store.landing.land(
            REACTION_RESPONSES, create_df(spark, catalog.RESPONSE_SCHEMA, polls)
        )
        poller.stream_poll_health(
            store, *map(store.landing.stream, RESPONSE_TABLES)
        ).awaitTermination()

    health_table = store.keyed_table(catalog.POLL_HEALTH)
    assert collect_multiset(health_table.read(), "responses") == {(1,): 998, (2,): 2}
    assert health_table.last_written().count() == 2
