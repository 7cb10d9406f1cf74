"""Load responses into the two append-only stores.

Each key keeps the values from its first poll; later edits, renames and deletions are ignored.
Loading many polls in one batch produces the same rows as loading them individually in
chronological order, and reloading a poll is a no-op.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope import catalog
from kudoscope.catalog import TableSpec
from kudoscope.concurrency import run_concurrently
from kudoscope.operators.joins import semi_join, prefilter, filter_new_rows
from kudoscope.plans.facts import REACTION_KEY
from kudoscope.plans.responses import (
    NOTES,
    REACTIONS,
    RESPONSE_KEY,
    classify,
    decode,
    drop_null_text,
    flatten_notes,
    flatten_reactions,
    parse_note_pages,
    parse_reaction_pages,
    with_note_rejection_reason,
    with_rejection_reason,
    union_responses,
)
from kudoscope.scratch import materialize
from kudoscope.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


class FailedResponsesError(Exception):
    """Raised when a strict load encounters unusable responses and aborts without loading data."""


def ingest_notes(
    warehouse: Warehouse, responses: DataFrame, strict: bool = False
) -> DataFrame:
    """Append new notes and return the appended rows, read back from storage.

    Failed responses are quarantined. With `strict`, a failure that is not already quarantined
    aborts the job before any table is modified.
    """
    return store_notes(warehouse, decode_notes(responses), strict)


def ingest_reactions(
    warehouse: Warehouse,
    responses: DataFrame,
    home_host: str,
    notes: DataFrame | None = None,
) -> DataFrame:
    """Append new (note, user) pairs and return the appended rows, read back from storage.

    If `notes` is given, only the responses for its `noteid`s are loaded. Failed responses are
    quarantined and do not abort the job.
    """
    if notes is not None:
        request_keys = notes.select(F.col("noteid").alias("request_key"))
        responses = semi_join(responses, materialize(request_keys), "request_key")
    return store_reactions(warehouse, decode_reactions(responses), home_host)


def decode_notes(responses: DataFrame) -> DataFrame:
    """Decode note responses into materialized pages with `source` and `reason` columns."""
    return _materialize_pages(
        with_note_rejection_reason(parse_note_pages(responses)).withColumn(
            "source", F.lit(NOTES)
        )
    )


def decode_reactions(responses: DataFrame) -> DataFrame:
    """Decode reaction responses into materialized pages with `source` and `reason` columns."""
    return _materialize_pages(
        with_rejection_reason(parse_reaction_pages(responses)).withColumn(
            "source", F.lit(REACTIONS)
        )
    )


def store_notes(
    warehouse: Warehouse, pages: DataFrame, strict: bool = False
) -> DataFrame:
    """Store the output of `decode_notes`. This is the write step of `ingest_notes`."""
    if strict and (message := _describe_failures(_new_failures(warehouse, pages))):
        raise FailedResponsesError(message)
    incoming = drop_null_text(flatten_notes(pages.filter(F.col("reason").isNull())))
    return _append_and_quarantine(warehouse, catalog.NOTES, pages, incoming, ["noteid"])


def store_reactions(
    warehouse: Warehouse, pages: DataFrame, home_host: str
) -> DataFrame:
    """Store the output of `decode_reactions`. This is the write step of `ingest_reactions`."""
    incoming = flatten_reactions(pages.filter(F.col("reason").isNull()), home_host)
    return _append_and_quarantine(
        warehouse, catalog.REACTIONS, pages, incoming, REACTION_KEY
    )


def raise_on_new_failures(warehouse: Warehouse, pages: DataFrame) -> None:
    """Raise if there are new failed pages, quarantining them first so the next run can proceed."""
    if message := _describe_failures(_new_failures(warehouse, pages)):
        _quarantine_failures(warehouse, pages)
        raise FailedResponsesError(message)


def classify_responses(
    warehouse: Warehouse, note_responses: DataFrame, reaction_responses: DataFrame
) -> DataFrame:
    """Classify responses as usable, empty or undecodable, and quarantine the undecodable ones."""
    pages = _materialize_pages(
        with_rejection_reason(
            decode(union_responses(note_responses, reaction_responses))
        )
    )
    warehouse.table(catalog.REJECTED_RESPONSES).append(_new_failures(warehouse, pages))
    return classify(pages)


def _materialize_pages(pages: DataFrame) -> DataFrame:
    return materialize(
        pages.withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))
    )


def _describe_failures(failures: DataFrame) -> str | None:
    example = failures.select("request_key", "reason").first()
    return (
        example
        and f"responses failed, such as one for {example.request_key}: {example.reason}"
    )


def _new_failures(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    failures = pages.filter(F.isnotnull("reason")).drop("items").distinct()
    quarantine = warehouse.table(catalog.REJECTED_RESPONSES)
    if not quarantine.exists():
        return failures
    known_failures = prefilter(
        quarantine.read(), pages.filter(F.isnotnull("reason")), "request_key"
    )
    return filter_new_rows(failures, known_failures, ["source", *RESPONSE_KEY, "body"])


def _quarantine_failures(warehouse: Warehouse, pages: DataFrame) -> None:
    if message := _describe_failures(pages.filter(F.isnotnull("reason"))):
        quarantine = warehouse.table(catalog.REJECTED_RESPONSES)
        quarantine.append(_new_failures(warehouse, pages))
        _log.warning("%s; see %s", message, quarantine.path)


def _append_and_quarantine(
    warehouse: Warehouse,
    spec: TableSpec,
    pages: DataFrame,
    incoming: DataFrame,
    key_cols: list[str],
) -> DataFrame:
    def append_new_rows() -> DataFrame:
        table = warehouse.table(spec)
        note_ids = materialize(incoming.select("noteid").distinct())
        new_rows = filter_new_rows(
            incoming,
            prefilter(table.read(), note_ids, "noteid"),
            key_cols,
            "fetched_at",
        )
        # `distinct` drops duplicate responses. Repeats within a body differ in position and are kept.
        return table.append(new_rows.distinct())

    quarantine_failures = partial(_quarantine_failures, warehouse, pages)
    return run_concurrently(warehouse.spark, append_new_rows, quarantine_failures)[0]
