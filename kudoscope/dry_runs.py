"""Dry runs of every job that writes tables, executed on a scratch branch of the warehouse.

A dry run previews a job's output for the archived responses and results, for example before
changing a rule. It runs the actual job, including its writes, but never modifies the source
warehouse. Each function returns the output read back from the branch.
"""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kudoscope import catalog
from kudoscope.catalog import NOTE_RESPONSES, REACTION_RESPONSES, TableSpec
from kudoscope.concurrency import run_concurrently
from kudoscope.jobs import (
    chart,
    current,
    cycle,
    erasure,
    ingest,
    maintenance,
    reach,
    run_log,
)
from kudoscope.plans.responses import build_note_feed
from kudoscope.reports.actions import RUN_STATUS_SQL
from kudoscope.settings import DEFAULTS, Settings, local_midnight
from kudoscope.sources.instances import get_home_account_ids
from kudoscope.sources.landing import Landing
from kudoscope.sources.outbox import Outbox
from kudoscope.sources.warehouse import Warehouse
from kudoscope.streaming import ledger, loading, poller, reactors


def _land_archived_responses(branch: Warehouse, *specs: TableSpec) -> Landing:
    """Copy archived responses to the landing zone unchanged.

    The files are compressed because plain JSON would be much larger than the archive.
    """
    steps = [
        partial(branch.landing.land, spec, branch.read(spec), compress=True)
        for spec in specs
    ]
    run_concurrently(branch.spark, *steps)
    return branch.landing


def _replay_as_stream(branch: Warehouse, spec: TableSpec) -> DataFrame:
    """Replay archived responses as a file stream from the landing zone, in fetch order."""
    branch.landing.replay(spec, branch.read(spec))
    return branch.landing.stream(spec)


def account_note_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return every polled version of the home account's notes, read from the landing zone."""
    branch = Warehouse(spark, folder).branch()
    responses = _land_archived_responses(branch, NOTE_RESPONSES).read(NOTE_RESPONSES)
    return build_note_feed(responses, get_home_account_ids(branch.instances()))


def ingest_notes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load notes and return the appended rows."""
    branch = Warehouse(spark, folder).branch()
    return cycle.load_notes(
        branch, _land_archived_responses(branch, NOTE_RESPONSES), settings
    )


def ingest_reactions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load reactions to the latest notes and return the appended rows."""
    branch = Warehouse(spark, folder).branch()
    return cycle.load_reactions(
        branch, _land_archived_responses(branch, REACTION_RESPONSES), settings
    )


def backfill_reactions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill reactions for all notes and return the full reactions table."""
    branch = Warehouse(spark, folder).branch()
    cycle.load_reactions(
        branch,
        _land_archived_responses(branch, REACTION_RESPONSES),
        settings,
        all_notes=True,
    )
    return branch.reactions()


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each response as valid, empty or rejected (quarantined)."""
    branch = Warehouse(spark, folder).branch()
    return ingest.classify_responses(
        branch, branch.responses(NOTE_RESPONSES), branch.responses(REACTION_RESPONSES)
    )


def follow_outbox(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the follow requests generated from the currently stored notes and reactions."""
    return cycle.write_follow_requests(
        Warehouse(spark, folder).branch(), settings
    ).drop("num")


def list_outbox(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the list requests generated from the currently stored notes and reactions."""
    return cycle.write_list_requests(Warehouse(spark, folder).branch(), settings).drop(
        "num"
    )


def weekly_cycle(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a full cycle for a single owner and return the outbox."""
    branch = Warehouse(spark, folder).branch()
    return cycle.weekly_cycle(
        branch,
        _land_archived_responses(branch, NOTE_RESPONSES, REACTION_RESPONSES),
        settings,
    )


def account_cycle(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a full cycle for every polled account and return the outbox."""
    branch = Warehouse(spark, folder).branch()
    return cycle.account_cycle(
        branch,
        _land_archived_responses(branch, NOTE_RESPONSES, REACTION_RESPONSES),
        settings,
    )


def incremental_cycle(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS, saturdays: int = 3
) -> DataFrame:
    """Replay a series of incremental runs and return the run log.

    Runs for each of the last `saturdays` Saturdays before `as_of`, then for `as_of` itself. Each
    archived response lands before the first run on or after its fetch date, or before the final
    run if there is no such run.
    """
    warehouse = Warehouse(spark, folder)
    branch = warehouse.branch()
    last_saturday = settings.as_of - timedelta(days=settings.as_of.isoweekday() % 7 + 1)
    prior_dates = [
        last_saturday - timedelta(weeks=weeks) for weeks in reversed(range(saturdays))
    ]
    is_landed = F.lit(False)
    for run_date in [*prior_dates, settings.as_of]:
        day_end = local_midnight(run_date + timedelta(days=1), settings.zone)
        is_due = (
            F.col("fetched_at") < day_end if run_date in prior_dates else F.lit(True)
        )
        for spec in (NOTE_RESPONSES, REACTION_RESPONSES):
            branch.landing.land(
                spec, warehouse.read(spec).filter(is_due & ~is_landed), compress=True
            )
        log = run_log.incremental_cycle(
            branch, branch.landing, replace(settings, as_of=run_date)
        )
        is_landed = is_due
    return log


def run_status(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Query the stored tables with SQL for the run's request statuses and quarantined responses."""
    warehouse = Warehouse(spark, folder)
    branch = warehouse.branch()
    results = warehouse.stream_history(catalog.ACTION_RESULTS)
    responses = branch.responses(NOTE_RESPONSES), branch.responses(REACTION_RESPONSES)
    run_concurrently(
        spark,
        partial(cycle.write_outbox, branch, settings),
        partial(ingest.classify_responses, branch, *responses),
        ledger.stream_action_ledger(branch, results).awaitTermination,
    )
    return branch.sql(RUN_STATUS_SQL, {"as_of": settings.as_of})


def reaction_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return reaction counts per username, sorted by count descending."""
    return chart.write_histogram(Warehouse(spark, folder).branch())


def store_write_modes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the result of each write mode on a copy of the reactions table."""
    return maintenance.check_write_modes(
        Warehouse(spark, folder).branch(), settings.home_host
    )


def compact_reactions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the reactions deduplicated by key and partitioned by note date."""
    return maintenance.compact_reactions(
        Warehouse(spark, folder).branch(), settings.zone
    )


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Report the deletes and updates that erasing the excluded users would make in each table."""
    warehouse = Warehouse(spark, folder)
    return erasure.erase_users(
        warehouse, warehouse.branch().section("erased"), warehouse.excluded()
    )


def upsert_note_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert note edits and return the current text of every note."""
    branch = Warehouse(spark, folder).branch()
    return current.upsert_note_edits(branch, branch.responses(NOTE_RESPONSES))


def upsert_user_directory(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert into the user directory and return the current username and host of every user."""
    branch = Warehouse(spark, folder).branch()
    responses = branch.responses(REACTION_RESPONSES)
    return current.upsert_user_directory(branch, responses, settings.home_host)


def approx_weekly_reach(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct reacting users per day, per week and overall from stored daily sketches."""
    daily_reach = reach.write_daily_reach(
        Warehouse(spark, folder).branch(), settings.zone
    )
    return reach.reach_by_period(daily_reach)


def stream_ingest_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the note response stream and return the full notes table."""
    branch = Warehouse(spark, folder).branch()
    responses = _replay_as_stream(branch, NOTE_RESPONSES)
    loading.stream_notes(branch, responses).awaitTermination()
    return branch.notes()


def stream_ingest_reactions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drain the reaction response stream and return the appended reactions."""
    branch = Warehouse(spark, folder).branch()
    responses = _replay_as_stream(branch, REACTION_RESPONSES)
    loading.stream_reactions(branch, responses, settings.home_host).awaitTermination()
    return branch.table(catalog.REACTIONS).appended_after(0)


def stream_refresh_outbox(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the monitor until both response streams are drained and return the outbox."""
    branch = Warehouse(spark, folder).branch()
    streams = _replay_as_stream(branch, NOTE_RESPONSES), _replay_as_stream(
        branch, REACTION_RESPONSES
    )
    loading.stream_cycle(branch, *streams, lambda: settings).awaitTermination()
    return Outbox(branch, settings.as_of).read()


def stream_reactor_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the reaction response stream and return the running reaction totals per user."""
    warehouse = Warehouse(spark, folder)
    branch = warehouse.branch()
    responses = warehouse.stream_history(REACTION_RESPONSES)
    reactors.stream_reactor_totals(branch, responses).awaitTermination()
    return branch.keyed_table(catalog.REACTOR_TOTALS).read().drop("last_part")


def stream_follow_alerts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drain both response streams and return which users qualified for a follow, and when."""
    warehouse = Warehouse(spark, folder)
    branch = warehouse.branch()
    streams = warehouse.stream_history(NOTE_RESPONSES), warehouse.stream_history(
        REACTION_RESPONSES
    )
    reactors.stream_follow_alerts(branch, *streams, lambda: settings).awaitTermination()
    return reactors.follow_alerts(branch, settings)


def stream_poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """Drain both response streams and return the poller's hourly health metrics."""
    warehouse = Warehouse(spark, folder)
    branch = warehouse.branch()
    streams = warehouse.stream_history(NOTE_RESPONSES), warehouse.stream_history(
        REACTION_RESPONSES
    )
    poller.stream_poll_health(branch, *streams).awaitTermination()
    return branch.keyed_table(catalog.POLL_HEALTH).read()


def stream_poll_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the reaction response stream and return the detected poller outages."""
    warehouse = Warehouse(spark, folder)
    branch = warehouse.branch()
    responses = warehouse.stream_history(REACTION_RESPONSES)
    poller.stream_poll_outages(branch, responses).awaitTermination()
    return branch.table(catalog.POLL_OUTAGES).read()


def stream_action_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the sender's result stream and return the action ledger."""
    warehouse = Warehouse(spark, folder)
    branch = warehouse.branch()
    results = warehouse.stream_history(catalog.ACTION_RESULTS)
    ledger.stream_action_ledger(branch, results).awaitTermination()
    return branch.keyed_table(catalog.ACTION_LEDGER).read()
