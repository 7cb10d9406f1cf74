"""Keep the notes and reactions tables, and the outbox derived from them, up to date.

Each micro-batch goes through the batch loaders, which deduplicate it against the target tables.
The first record to arrive for each key is kept, so the result matches a batch load if polls land
in chronological order. Out-of-order batches are still loaded, with a warning.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kudoscope import catalog
from kudoscope.jobs import ingest
from kudoscope.jobs.cycle import write_follow_requests, write_list_requests
from kudoscope.operators.joins import prefilter
from kudoscope.plans.lists import count_by_name
from kudoscope.plans.responses import NOTES, REACTIONS, union_responses
from kudoscope.scratch import materialize
from kudoscope.settings import Settings
from kudoscope.sources.tables import KeyedTable, Table, create_single_row_df
from kudoscope.sources.warehouse import Warehouse
from kudoscope.streaming.runner import start

_log = logging.getLogger(__name__)


def stream_notes(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append unseen notes to the notes table as polls land, regardless of the notes' age."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _load_notes(warehouse, batch_df)

    return start(warehouse.section("note_stream"), responses, process_batch, interval)


def stream_reactions(
    warehouse: Warehouse,
    responses: DataFrame,
    home_host: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append unseen reactions to their table as polls land, even if their note is not stored."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _load_reactions(warehouse, batch_df, home_host)

    return start(
        warehouse.section("reaction_stream"), responses, process_batch, interval
    )


def stream_cycle(
    warehouse: Warehouse,
    note_responses: DataFrame,
    reaction_responses: DataFrame,
    get_settings: Callable[[], Settings],
    interval: str | None = None,
) -> StreamingQuery:
    """Run the full cycle on each micro-batch: load notes, load reactions, then refresh the outbox.

    `get_settings` is called for every batch, so that `as_of` can advance with the current date.
    """
    job_warehouse = warehouse.section("monitor_stream")
    counts_table = job_warehouse.keyed_table(catalog.NAME_COUNTS)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        settings = get_settings()
        _load_notes(warehouse, batch_df.filter(F.col("source") == NOTES))
        _load_reactions(
            warehouse, batch_df.filter(F.col("source") == REACTIONS), settings.home_host
        )
        write_follow_requests(warehouse, settings)
        name_counts_df = refresh_counts(
            counts_table, warehouse.table(catalog.REACTIONS)
        )
        write_list_requests(warehouse, settings, name_counts_df)

    responses_df = union_responses(note_responses, reaction_responses)
    return start(job_warehouse, responses_df, process_batch, interval)


def _load_notes(warehouse: Warehouse, batch_df: DataFrame) -> None:
    pages_df = ingest.decode_notes(batch_df)
    ingest.store_notes(warehouse, pages_df)
    _check_poll_order(warehouse, NOTES, pages_df)


def _load_reactions(warehouse: Warehouse, batch_df: DataFrame, home_host: str) -> None:
    pages_df = ingest.decode_reactions(batch_df)
    ingest.store_reactions(warehouse, pages_df, home_host)
    _check_poll_order(warehouse, REACTIONS, pages_df)


def _check_poll_order(warehouse: Warehouse, source: str, pages_df: DataFrame) -> None:
    """Update the source's `fetched_at` high-water mark and warn about out-of-order polls."""
    micros = F.unix_micros("fetched_at")
    batch_min, batch_max = pages_df.agg(F.min(micros), F.max(micros)).first()
    if batch_max is None:
        return
    latest_polls = warehouse.keyed_table(catalog.NEWEST_POLLS)
    high_water_mark = (
        latest_polls.read().filter(F.col("source") == source).select(micros).first()
    )
    if high_water_mark and batch_min < high_water_mark[0] != batch_max:
        _log.warning(
            "polls of %s came up to %.0f s out of order; what newer ones showed first stays stored",
            source,
            (high_water_mark[0] - batch_min) / 1e6,
        )
    if not high_water_mark or batch_max > high_water_mark[0]:
        max_ts = F.timestamp_micros(F.lit(batch_max))
        latest_polls.upsert(
            create_single_row_df(warehouse.spark, source=source, fetched_at=max_ts)
        )


def refresh_counts(counts_table: KeyedTable, reactions: Table) -> DataFrame:
    """Incrementally update the all-time counts by name, reading only uncounted reactions.

    Only changed counts are written. Each records the last part of the reactions table that it
    includes, which prevents double-counting.
    """
    checkpoint = counts_table.last_written().first()
    last_part = F.lit(reactions.last_part())
    appended_df = (
        None if checkpoint is None else reactions.appended_after(checkpoint.last_part)
    )
    if appended_df is None:
        return counts_table.replace(
            count_by_name(reactions.read()).withColumn("last_part", last_part)
        )
    delta_df = materialize(count_by_name(appended_df)).withColumn(
        "last_part", last_part
    )
    existing_df = prefilter(counts_table.read(), delta_df, "userid").drop("last_part")
    counts_table.upsert(
        delta_df.unionByName(existing_df, allowMissingColumns=True)
        .groupBy(*counts_table.spec.keys)
        .agg(F.sum("num").alias("num"), F.max("last_part").alias("last_part"))
        .dropna(subset="last_part")
    )
    return counts_table.read()
