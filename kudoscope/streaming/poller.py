"""Monitor the poller through its responses, which may be duplicated or arrive out of order.

Both streams record each response, without its body, in a log table, and re-aggregate only the
hours or minutes affected by each micro-batch.
"""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kudoscope import catalog
from kudoscope.functions.times import floor_timestamp
from kudoscope.operators.joins import split_join
from kudoscope.plans.responses import (
    REACTIONS,
    RESPONSE_KEY,
    classify,
    decode,
    union_responses,
)
from kudoscope.scratch import materialize
from kudoscope.sources.tables import KeyedTable
from kudoscope.sources.warehouse import Warehouse
from kudoscope.streaming.runner import start

_MINUTE = timedelta(minutes=1)
_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)
_MAX_RANGES = 32
_RATE_LIMITED = 429


def _append_batch_to_log(
    log_table: KeyedTable, batch_df: DataFrame, period: timedelta
) -> DataFrame:
    """Upsert a batch into the log and return all logged responses for the affected periods."""
    responses_df = classify(decode(batch_df.dropna(subset=RESPONSE_KEY)))
    logged_df = log_table.upsert(
        responses_df.withColumn("period", floor_timestamp("fetched_at", period))
    )
    return _read_log_for_periods(log_table, logged_df)


def _read_log_for_periods(log_table: KeyedTable, df: DataFrame) -> DataFrame:
    """Read the logged responses for every `period` in `df`.

    Range predicates enable file skipping: one for each of the most recent affected days, and one
    covering all earlier days. The periods are broadcast, as there are at most 1,440 per day.
    """
    periods_df = df.select("period").distinct()
    micros = F.unix_micros("period")
    days_df = periods_df.groupBy(floor_timestamp("period", _DAY)).agg(
        F.min(micros), F.max(micros)
    )
    ranges = sorted((lower, upper) for _, lower, upper in days_df.collect())
    if older_ranges := ranges[:-_MAX_RANGES]:
        ranges[:-_MAX_RANGES] = [(older_ranges[0][0], older_ranges[-1][1])]
    ts_ranges = (
        [F.timestamp_micros(F.lit(bound)) for bound in bounds] for bounds in ranges
    )
    predicates = (F.col("period").between(lower, upper) for lower, upper in ts_ranges)
    pruned_df = log_table.read().filter(reduce(or_, predicates, F.lit(False)))
    lookup_df = F.broadcast(periods_df.toDF("wanted"))
    return pruned_df.join(lookup_df, F.col("period") == F.col("wanted"), "left_semi")


def stream_poll_health(
    warehouse: Warehouse,
    note_responses: DataFrame,
    reaction_responses: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain response, failure, empty-page and rate-limit counts per source and UTC hour."""
    job_warehouse = warehouse.section("poll_health_stream")
    log_table = job_warehouse.keyed_table(catalog.POLL_LOG)
    health_table = warehouse.keyed_table(catalog.POLL_HEALTH)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        by_hour = _append_batch_to_log(log_table, batch_df, _HOUR).groupBy(
            "source", F.col("period").alias("hour_start")
        )
        health_table.upsert(
            by_hour.agg(
                F.count("*").alias("responses"),
                F.count_if(F.col("kind") == "rejected").alias("rejected"),
                F.count_if(F.col("kind") == "empty").alias("empty_pages"),
                F.count_if(F.col("status") == _RATE_LIMITED).alias("rate_limited"),
                F.sum(F.zeroifnull("elements")).alias("elements"),
            )
        )

    return start(
        job_warehouse,
        union_responses(note_responses, reaction_responses),
        process_batch,
        interval,
    )


def stream_poll_outages(
    warehouse: Warehouse, reaction_responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of outages: runs of consecutive minutes in which most reaction polls failed.

    A late response can split an outage or merge two, so the table is overwritten after each batch.
    Note counts are recomputed only for outages whose other metrics have changed.
    """
    job_warehouse = warehouse.section("poll_outages_stream")
    log_table = job_warehouse.keyed_table(catalog.POLL_LOG)
    minutes_table = job_warehouse.keyed_table(catalog.POLL_MINUTES)
    outages_table = warehouse.table(catalog.POLL_OUTAGES)
    is_failure = F.col("kind") == "rejected"

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        by_minute = _append_batch_to_log(log_table, batch_df, _MINUTE).groupBy(
            F.col("period").alias("minute")
        )
        minutes_table.upsert(
            by_minute.agg(
                F.count("*").alias("responses"),
                F.count_if(is_failure).alias("failures"),
            )
        )
        runs_df = _find_failure_runs(minutes_table.read())
        runs_df = materialize(
            runs_df.join(outages_table.read(), runs_df.columns, "left")
        )
        recomputed_df = _with_failed_note_counts(
            runs_df.filter(F.col("notes").isNull()).drop("notes"), log_table
        )
        outages_table.replace(runs_df.dropna(subset="notes").unionByName(recomputed_df))

    responses_df = reaction_responses.withColumn("source", F.lit(REACTIONS))
    return start(job_warehouse, responses_df, process_batch, interval)


def _find_failure_runs(minutes_df: DataFrame) -> DataFrame:
    """Find runs of consecutive minutes in which most polls failed.

    Minutes are first sessionized per day. Only runs that touch midnight (at most two per day) are
    then grouped together to be merged across days.
    """
    failed_df = minutes_df.filter(2 * F.col("failures") > F.col("responses"))
    minute_runs_df = failed_df.withColumns(
        {"started_at": F.col("minute"), "minutes": F.lit(1)}
    )
    daily_runs_df = _merge_adjacent_runs(
        minute_runs_df, within=floor_timestamp("started_at", _DAY)
    )
    day_seconds = int(_DAY.total_seconds())
    offset = F.pmod(F.unix_seconds("started_at"), day_seconds)
    is_inside_day = (offset > 0) & (
        offset + F.col("minutes") * _MINUTE.seconds < day_seconds
    )
    return _merge_adjacent_runs(
        daily_runs_df, within=F.when(is_inside_day, F.col("started_at"))
    )


def _merge_adjacent_runs(runs_df: DataFrame, within: Column) -> DataFrame:
    # Each session window extends 30 seconds past its run, so only contiguous runs are merged.
    gap_duration = F.make_interval(secs=(F.col("minutes") + 0.5) * _MINUTE.seconds)
    sums = (F.sum(name).alias(name) for name in ("minutes", "responses", "failures"))
    return (
        runs_df.withColumn("within", within)
        .groupBy("within", F.session_window("started_at", gap_duration))
        .agg(F.min("started_at").alias("started_at"), *sums)
        .drop("within", "session_window")
    )


def _with_failed_note_counts(runs_df: DataFrame, log_table: KeyedTable) -> DataFrame:
    """Add a `notes` column counting the distinct notes whose polls failed during each run."""
    offsets = F.explode(F.sequence(F.lit(0), F.col("minutes") - 1))
    minute = F.timestamp_seconds(
        F.unix_seconds("started_at") + F.col("offset") * _MINUTE.seconds
    )
    run_minutes_df = runs_df.withColumn("offset", offsets).withColumn("period", minute)
    failed_df = _read_log_for_periods(log_table, run_minutes_df).filter(
        F.col("kind") == "rejected"
    )
    return (
        split_join(failed_df, run_minutes_df, "period")
        .groupBy(runs_df.columns)
        .agg(F.count_distinct("request_key").alias("notes"))
    )
