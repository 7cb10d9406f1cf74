"""Maintenance jobs for the reaction store."""

from dataclasses import replace
from datetime import datetime
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope import catalog
from kudoscope.functions.times import local_date
from kudoscope.operators.joins import semi_join, split_join
from kudoscope.plans.facts import REACTION_KEY, get_note_dates
from kudoscope.plans.follows import filter_notes_since
from kudoscope.sources.tables import TableExistsError, WriteMode, create_single_row_df
from kudoscope.sources.warehouse import Warehouse


def compact_reactions(warehouse: Warehouse, zone: str) -> DataFrame:
    """Deduplicate reactions by key, partition them by note date, and return the persisted rows.

    Rows with a null key column go to a quarantine table. The source store is not modified, and the
    previous compacted table remains active until the new one is fully written.
    """
    reactions_table = warehouse.table(catalog.REACTIONS)
    notes_part = warehouse.table(catalog.NOTES).last_part()
    reactions_part = reactions_table.last_part()
    reactions = warehouse.reactions()
    # Re-read if a stream appended concurrently: the recorded part must match the rows exactly.
    while reactions_part != (reactions_part := reactions_table.last_part()):
        reactions = warehouse.reactions()
    has_null_key = F.col("noteid").isNull() | F.col("userid").isNull()
    warehouse.table(catalog.KEYLESS_REACTIONS).replace(reactions.filter(has_null_key))

    username_nulls_last = F.struct(F.col("username").isNull(), "username", "host")
    deduplicated = (
        reactions.filter(~has_null_key)
        .groupBy(REACTION_KEY)
        .agg(F.min(username_nulls_last).alias("first"), F.count("*").alias("copies"))
        .select(*REACTION_KEY, "first.username", "first.host", "copies")
    )
    note_dates = get_note_dates(warehouse.notes(), zone).withColumnRenamed(
        "day", "note_date"
    )
    # Rebalancing writes a small date partition as one file and splits a large one across tasks.
    rebalanced = split_join(deduplicated, note_dates, "noteid", "left").hint(
        "rebalance", "note_date"
    )
    compacted_table = warehouse.table(catalog.COMPACTED_REACTIONS)
    written = compacted_table.replace(rebalanced)
    state = create_single_row_df(
        warehouse.spark,
        compacted_part=compacted_table.last_part(),
        notes_part=notes_part,
        reactions_part=reactions_part,
        zone=zone,
    )
    warehouse.table(catalog.COMPACTION_STATE).replace(state)
    return written


def reactions_since(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Return `(noteid, userid, copies)` for a superset of the reactions to notes since `cutoff`.

    Reads the recent and null-date partitions of the compacted table plus all rows appended since
    compaction, without relying on the id format. Falls back to a full scan if no compaction has
    run or a store has been replaced.
    """

    def with_unit_count(df: DataFrame) -> DataFrame:
        return df.select(*REACTION_KEY, F.lit(1).cast("long").alias("copies"))

    state_table = warehouse.table(catalog.COMPACTION_STATE)
    if not state_table.exists():
        return with_unit_count(warehouse.reactions())
    state = state_table.read().first()
    compacted_table = warehouse.table(catalog.COMPACTED_REACTIONS)
    new_notes = warehouse.table(catalog.NOTES).appended_after(state.notes_part)
    new_reactions = warehouse.table(catalog.REACTIONS).appended_after(
        state.reactions_part
    )
    if (
        new_notes is None
        or new_reactions is None
        or compacted_table.last_part() != state.compacted_part
    ):
        return with_unit_count(warehouse.reactions())
    # A note re-ingested with a recent timestamp after compaction is still in its old date partition.
    note_versions = semi_join(
        warehouse.notes(), filter_notes_since(new_notes, cutoff), "noteid"
    )
    extra_dates = (
        note_versions.select(local_date("timestamp", state.zone).alias("day"))
        .dropna()
        .distinct()
    )
    note_date = F.col("note_date")
    partition_filter = note_date.isNull() | (
        note_date >= cutoff.astimezone(ZoneInfo(state.zone)).date()
    )
    partition_filter |= note_date.isin([row.day for row in extra_dates.collect()])
    recent_reactions = (
        compacted_table.read().filter(partition_filter).select(*REACTION_KEY, "copies")
    )
    return recent_reactions.unionByName(with_unit_count(new_reactions))


def check_write_modes(warehouse: Warehouse, home_host: str) -> DataFrame:
    """Smoke-test a storage location by copying the reactions to a new table in every write mode.

    The steps create the table from the local users' rows, append the remote users' rows, try to
    create it again, and replace it with the distinct rows. Return the table's counts after each step.
    """
    reactions = warehouse.reactions()
    is_local = F.col("host") == home_host
    steps: list[tuple[WriteMode, DataFrame]] = [
        ("fail", reactions.filter(is_local)),
        ("append", reactions.filter(~is_local)),
        ("fail", reactions),
        ("replace", reactions.distinct()),
    ]
    table = warehouse.table(replace(catalog.REACTIONS, name="reactionlist_copy"))
    step_reports = []
    for step, (mode, df) in enumerate(steps, start=1):
        try:
            table.save(df, mode)
            written = True
        except TableExistsError:
            written = False
        step_reports.append(
            table.read().agg(
                F.lit(step).alias("step"),
                F.lit(mode).alias("mode"),
                F.lit(written).alias("written"),
                F.count("*").alias("row_count"),
                F.count_distinct("userid").alias("users"),
            )
        )
    return reduce(DataFrame.unionByName, step_reports)
