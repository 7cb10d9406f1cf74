"""Run the weekly cycle incrementally, with no limit on notes, and log metrics for each run."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kudoscope import catalog
from kudoscope.catalog import NOTE_RESPONSES, REACTION_RESPONSES, TableSpec
from kudoscope.concurrency import run_concurrently
from kudoscope.jobs import ingest
from kudoscope.jobs.cycle import write_outbox
from kudoscope.plans.responses import NOTES, REACTIONS, RESPONSE_KEY
from kudoscope.settings import Settings
from kudoscope.sources.arrivals import get_loaded_arrivals, new_arrivals
from kudoscope.sources.landing import Landing
from kudoscope.sources.outbox import FOLLOW, LIST_ADD
from kudoscope.sources.tables import create_single_row_df
from kudoscope.sources.warehouse import Warehouse

_JOB_NAME = "incremental_cycle"


def incremental_cycle(
    warehouse: Warehouse, landing: Landing, settings: Settings, strict: bool = False
) -> DataFrame:
    """Load all newly landed responses, write the day's outbox, and return the full run log.

    All attempts for a run date update the same log row, with counts relative to the stores before
    the first attempt, so a rerun or retry logs the same metrics as a single run. Run dates must not
    decrease. With `strict`, a failed note response aborts the first run that encounters it.
    """
    as_of = settings.as_of
    run_log = warehouse.keyed_table(catalog.RUN_LOG)
    baseline = _start_run(warehouse, as_of)
    with new_arrivals(warehouse, landing, _JOB_NAME, as_of) as pending_arrivals:
        arrivals = [
            *get_loaded_arrivals(warehouse, _JOB_NAME, as_of),
            *pending_arrivals,
        ]
        note_pages, reaction_pages = run_concurrently(
            warehouse.spark,
            partial(ingest.decode_notes, landing.read(NOTE_RESPONSES, arrivals)),
            partial(
                ingest.decode_reactions, landing.read(REACTION_RESPONSES, arrivals)
            ),
        )
        if strict:
            ingest.raise_on_new_failures(warehouse, note_pages)
        new_notes = ingest.store_notes(warehouse, note_pages)
        new_reactions = ingest.store_reactions(
            warehouse, reaction_pages, settings.home_host
        )
    request_counts = dict(
        write_outbox(warehouse, settings).groupBy("action").count().collect()
    )

    def count_added_rows(
        metric: str, spec: TableSpec, baseline_part: int, attempt_rows: DataFrame
    ) -> Column:
        if (
            appended_rows := warehouse.table(spec).appended_after(baseline_part)
        ) is not None:
            return F.lit(appended_rows.count()).alias(metric)
        # The store was consolidated after the first attempt, so add to the logged count instead.
        log_entry = run_log.read().filter(F.col("as_of") == as_of).first()
        return F.lit(
            attempt_rows.count() + (log_entry[metric] if log_entry else 0)
        ).alias(metric)

    dedup_cols = ["source", *RESPONSE_KEY, "body", "reason"]
    polls = (
        note_pages.select(dedup_cols)
        .union(reaction_pages.select(dedup_cols))
        .distinct()
    )
    run_log.upsert(
        polls.agg(
            F.lit(as_of).alias("as_of"),
            F.count_if(F.col("source") == NOTES).alias("note_polls"),
            F.count_if(F.col("source") == REACTIONS).alias("reaction_polls"),
            F.count("reason").alias("failed_polls"),
            count_added_rows(
                "notes_added", catalog.NOTES, baseline.notes_part, new_notes
            ),
            count_added_rows(
                "reactions_added",
                catalog.REACTIONS,
                baseline.reactions_part,
                new_reactions,
            ),
            F.lit(request_counts.get(FOLLOW, 0)).alias("follow_requests"),
            F.lit(request_counts.get(LIST_ADD, 0)).alias("list_requests"),
        )
    )
    return run_log.read()


def _start_run(warehouse: Warehouse, as_of: date) -> Row:
    """Get or record the last part of each store before the first attempt for `as_of`."""
    run_starts = warehouse.table(catalog.RUN_STARTS)
    latest = run_starts.read().orderBy(F.desc("as_of")).first()
    if latest and latest.as_of > as_of:
        raise ValueError(
            f"the run of {latest.as_of} has begun, so none of {as_of} can follow"
        )
    if latest and latest.as_of == as_of:
        return latest
    baseline = {
        "as_of": as_of,
        "notes_part": warehouse.table(catalog.NOTES).last_part(),
        "reactions_part": warehouse.table(catalog.REACTIONS).last_part(),
    }
    run_starts.append(create_single_row_df(warehouse.spark, **baseline))
    return Row(**baseline)
