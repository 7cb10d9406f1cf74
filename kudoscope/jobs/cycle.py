"""The weekly run: load notes, load reactions, then write the follow and list requests.

A run reads only the files that have landed since the previous run finished. Each stage is
idempotent and reads the committed output of earlier stages, so an interrupted run can be completed
by rerunning it.

With `strict`, a failed note response aborts the first run that encounters it, before either store
is modified. The response is quarantined, and the next run loads the remaining responses.
"""

from functools import partial

from pyspark.sql import DataFrame

from kudoscope import catalog
from kudoscope.catalog import NOTE_RESPONSES, REACTION_RESPONSES
from kudoscope.concurrency import run_concurrently
from kudoscope.jobs import ingest
from kudoscope.jobs.maintenance import reactions_since
from kudoscope.plans import follows, lists, polling
from kudoscope.plans.requests import (
    follow_requests,
    build_home_list_requests,
    list_requests,
)
from kudoscope.scratch import materialize
from kudoscope.settings import Settings
from kudoscope.sources.arrivals import new_arrivals
from kudoscope.sources.landing import Landing
from kudoscope.sources.outbox import FOLLOW, LIST_ADD, Outbox
from kudoscope.sources.warehouse import Warehouse


def write_follow_requests(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Overwrite the run's follow requests and return the persisted rows."""
    reactions = reactions_since(warehouse, settings.cutoff)
    candidates = follows.follow_candidates(warehouse.notes(), reactions, settings)
    requests = follow_requests(candidates, warehouse.instances())
    return Outbox(warehouse, settings.as_of).replace(FOLLOW, requests)


def write_list_requests(
    warehouse: Warehouse, settings: Settings, name_counts: DataFrame | None = None
) -> DataFrame:
    """Overwrite the run's list requests and return the persisted rows.

    Pass precomputed `name_counts` to avoid scanning the reaction store.
    """
    if name_counts is None:
        name_counts = materialize(lists.count_by_name(warehouse.reactions()))
    members = lists.select_list_members(
        name_counts, warehouse.excluded(), settings.min_share
    )
    requests = build_home_list_requests(members, warehouse.instances())
    return Outbox(warehouse, settings.as_of).replace(LIST_ADD, requests)


def write_outbox(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Overwrite all of the run's requests and return the persisted rows."""
    follow_requests, list_requests = run_concurrently(
        warehouse.spark,
        partial(write_follow_requests, warehouse, settings),
        partial(write_list_requests, warehouse, settings),
    )
    return follow_requests.unionByName(list_requests)


def load_notes(
    warehouse: Warehouse, landing: Landing, settings: Settings, strict: bool = False
) -> DataFrame:
    """Load newly landed note responses and return the added notes."""
    with new_arrivals(
        warehouse, landing, "notes", settings.as_of, [NOTE_RESPONSES]
    ) as arrivals:
        return _ingest_notes(warehouse, landing.read(NOTE_RESPONSES, arrivals), strict)


def load_reactions(
    warehouse: Warehouse, landing: Landing, settings: Settings, all_notes: bool = False
) -> DataFrame:
    """Load newly landed responses for the latest notes and return the added reactions.

    With `all_notes`, run a backfill. The backfill tracks its loaded arrivals separately, so it
    also picks up responses that the other jobs skipped.
    """
    job_name = "backfill" if all_notes else "reactions"
    latest_notes = (
        None
        if all_notes
        else polling.latest_notes(warehouse.notes(), settings.newest_notes)
    )
    with new_arrivals(
        warehouse, landing, job_name, settings.as_of, [REACTION_RESPONSES]
    ) as arrivals:
        responses = landing.read(REACTION_RESPONSES, arrivals)
        return ingest.ingest_reactions(
            warehouse, responses, settings.home_host, latest_notes
        )


def weekly_cycle(
    warehouse: Warehouse, landing: Landing, settings: Settings, strict: bool = False
) -> DataFrame:
    """Run the cycle for a single-owner store and return the run's outbox."""
    with new_arrivals(warehouse, landing, "cycle", settings.as_of) as arrivals:
        _ingest_notes(warehouse, landing.read(NOTE_RESPONSES, arrivals), strict)
        latest_notes = polling.latest_notes(warehouse.notes(), settings.newest_notes)
        responses = landing.read(REACTION_RESPONSES, arrivals)
        ingest.ingest_reactions(warehouse, responses, settings.home_host, latest_notes)
    return write_outbox(warehouse, settings)


def account_cycle(
    warehouse: Warehouse, landing: Landing, settings: Settings
) -> DataFrame:
    """Run the cycle for all polled accounts at once and return the run's outbox.

    The account is a grouping column, so the number of Spark jobs does not depend on the number of
    accounts. An account's failed responses are quarantined and do not block other accounts.
    """
    accounts = warehouse.accounts()
    instances = warehouse.instances()
    with new_arrivals(warehouse, landing, "account_cycle", settings.as_of) as arrivals:
        ingest.ingest_notes(warehouse, landing.read(NOTE_RESPONSES, arrivals))
        notes = warehouse.notes()
        poll_plan = polling.account_poll_plan(notes, accounts, settings.newest_notes)
        responses = landing.read(REACTION_RESPONSES, arrivals)
        ingest.ingest_reactions(warehouse, responses, settings.home_host, poll_plan)

    outbox = Outbox(warehouse, settings.as_of, catalog.ACCOUNT_OUTBOX)
    recent_reactions = reactions_since(warehouse, settings.cutoff)
    candidates = follows.account_follow_candidates(
        notes, recent_reactions, accounts, settings
    )
    outbox.replace(FOLLOW, follow_requests(candidates, instances))
    members = lists.account_list_members(
        notes, warehouse.reactions(), accounts, warehouse.excluded(), settings.min_share
    )
    outbox.replace(LIST_ADD, list_requests(members, instances))
    return outbox.read()


def _ingest_notes(
    warehouse: Warehouse, responses: DataFrame, strict: bool
) -> DataFrame:
    pages = ingest.decode_notes(responses)
    if strict:
        ingest.raise_on_new_failures(warehouse, pages)
    return ingest.store_notes(warehouse, pages)
