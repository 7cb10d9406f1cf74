"""Streaming per-user metrics computed from poll responses, which may arrive out of order.

A reaction's `found_at` is the time of the earliest poll containing it. Late data can lower it.
"""

from collections.abc import Callable
from datetime import UTC

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kudoscope import catalog
from kudoscope.operators.joins import semi_join, prefilter, split_join
from kudoscope.operators.ranking import top_per_group
from kudoscope.plans.facts import REACTION_KEY, exclude_users
from kudoscope.plans.follows import filter_notes_since
from kudoscope.plans.responses import (
    NOTES,
    REACTIONS,
    drop_null_text,
    flatten_notes,
    parse_note_pages,
    parse_reaction_pages,
    union_responses,
)
from kudoscope.scratch import materialize, scratch_scope
from kudoscope.settings import Settings
from kudoscope.sources.tables import KeyedTable, create_single_row_df
from kudoscope.sources.warehouse import Warehouse
from kudoscope.streaming.runner import start

_ALERTS_SECTION = "follow_alerts_stream"


def _get_first_seen_reactions(responses: DataFrame) -> DataFrame:
    user_id = F.explode("items.user.id").alias("userid")
    return (
        parse_reaction_pages(responses)
        .select(F.col("request_key").alias("noteid"), "fetched_at", user_id)
        .dropna()
        .groupBy(REACTION_KEY)
        .agg(F.min("fetched_at").alias("found_at"))
    )


def _get_first_seen_notes(responses: DataFrame) -> DataFrame:
    polled_notes = drop_null_text(flatten_notes(parse_note_pages(responses))).dropna()
    return polled_notes.groupBy("noteid", "timestamp").agg(
        F.min("fetched_at").alias("found_at")
    )


def _upsert_first_seen(target: KeyedTable, incoming: DataFrame) -> None:
    """Upsert rows that are new or have an earlier `found_at`, keeping the old value as `held_at`."""
    incoming = materialize(incoming)
    keys = list(target.spec.keys)
    existing = prefilter(target.read(), incoming.select("noteid").distinct(), "noteid")
    previous_times = existing.select(*keys, F.col("found_at").alias("held_at"))
    is_new_or_earlier = F.col("held_at").isNull() | (
        F.col("found_at") < F.col("held_at")
    )
    target.upsert(incoming.join(previous_times, keys, "left").filter(is_new_or_earlier))


def stream_reactor_totals(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain per-user reaction totals, deduplicating reactions across polls.

    Each micro-batch upserts into the first-seen reactions table, then applies those changes to the
    totals incrementally. The totals record the last part they include, so every change is applied
    exactly once, even after a restart, a replay or the loss of the stream's checkpoint.
    """
    section = warehouse.section("reactor_totals_stream")
    reactions = section.keyed_table(catalog.FOUND_REACTIONS)
    totals = warehouse.keyed_table(catalog.REACTOR_TOTALS)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _refresh_totals(totals, reactions)
        _upsert_first_seen(
            reactions,
            exclude_users(_get_first_seen_reactions(batch_df), warehouse.excluded()),
        )
        _refresh_totals(totals, reactions)

    return start(section, responses, process_batch, interval)


def _refresh_totals(totals: KeyedTable, reactions: KeyedTable) -> None:
    """Apply the latest write to `reactions` to the totals, unless it is already included."""
    last_applied = totals.last_written().first()
    last_part = reactions.last_part()
    if last_part == (last_applied.last_part if last_applied else 0):
        return
    progress_columns = {"last_part": F.lit(last_part)}
    is_incremental = last_applied is not None and last_applied.last_part < last_part
    changes = (
        reactions.appended_after(last_applied.last_part) if is_incremental else None
    )
    if changes is None:
        all_reactions = reactions.read().withColumn(
            "held_at", F.lit(None).cast("timestamp")
        )
        totals.replace(
            _apply_changes_to_totals(totals.read().limit(0), all_reactions).withColumns(
                progress_columns
            )
        )
        return
    affected_users = changes.select("userid").distinct()
    updated_totals = _apply_changes_to_totals(
        prefilter(totals.read(), affected_users, "userid"), changes
    )
    if not changes.filter(F.col("held_at").isNotNull()).isEmpty():
        updated_totals = _recompute_stale_last_found(updated_totals, reactions.read())
    totals.upsert(updated_totals.withColumns(progress_columns))


def _apply_changes_to_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Return updated totals for the users in `changes`.

    A row is flagged `stale` if the user's latest reaction now has an earlier `found_at`.
    """
    user_deltas = changes.groupBy("userid").agg(
        F.count_if(F.col("held_at").isNull()).alias("added"),
        F.min("found_at").alias("earliest"),
        F.max("found_at").alias("latest"),
        F.max("held_at").alias("latest_moved"),
    )
    return user_deltas.join(totals, "userid", "left").select(
        "userid",
        (F.zeroifnull("num") + F.col("added")).alias("num"),
        F.least("first_found_at", "earliest").alias("first_found_at"),
        F.greatest("last_found_at", "latest").alias("last_found_at"),
        (F.col("latest_moved") == F.col("last_found_at")).alias("stale"),
    )


def _recompute_stale_last_found(totals: DataFrame, reactions: DataFrame) -> DataFrame:
    """Recompute `last_found_at` from `reactions`, only for users flagged `stale`."""
    totals = materialize(totals)
    stale_user_reactions = semi_join(reactions, totals.filter("stale"), "userid")
    corrected = stale_user_reactions.groupBy("userid").agg(
        F.max("found_at").alias("corrected")
    )
    last_found_at = F.coalesce("corrected", "last_found_at")
    return totals.join(corrected, "userid", "left").withColumn(
        "last_found_at", last_found_at
    )


def stream_follow_alerts(
    warehouse: Warehouse,
    note_responses: DataFrame,
    reaction_responses: DataFrame,
    get_settings: Callable[[], Settings],
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per user above the follow threshold, with the time they exceeded it.

    A reaction counts once both it and its recent note have been polled, in either order. Each
    micro-batch reloads the settings and recomputes only the affected users. Alerts are stored
    separately for each cutoff and threshold and are backfilled from the stream's first-seen
    tables, so no input file is read twice.
    """
    section = warehouse.section(_ALERTS_SECTION)
    notes = section.keyed_table(catalog.FOUND_NOTES)
    reactions = section.keyed_table(catalog.FOUND_REACTIONS)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _upsert_first_seen(
            notes, _get_first_seen_notes(batch_df.filter(F.col("source") == NOTES))
        )
        _upsert_first_seen(
            reactions,
            _get_first_seen_reactions(batch_df.filter(F.col("source") == REACTIONS)),
        )
        _refresh_alerts(warehouse, notes, reactions, get_settings())

    with scratch_scope():
        _refresh_alerts(warehouse, notes, reactions, get_settings())
    return start(
        section,
        union_responses(note_responses, reaction_responses),
        process_batch,
        interval,
    )


def _refresh_alerts(
    warehouse: Warehouse, notes: KeyedTable, reactions: KeyedTable, settings: Settings
) -> None:
    """Recompute alerts for the users affected by writes since the last refresh."""
    section = _get_alerts_section(warehouse, settings)
    progress = section.table(catalog.ALERT_PROGRESS)
    latest_parts = {
        "notes_part": notes.last_part(),
        "reactions_part": reactions.last_part(),
    }
    notes_part, reactions_part = processed_parts = progress.read().first() or (0, 0)
    if tuple(processed_parts) == tuple(latest_parts.values()):
        return

    def read_changes(table: KeyedTable, after_part: int) -> DataFrame:
        changes = table.appended_after(after_part)
        return table.read() if changes is None else changes

    by_note = filter_notes_since(notes.read(), settings.cutoff).groupBy("noteid")
    recent_notes = materialize(by_note.agg(F.min("found_at").alias("recent_at")))
    affected_reactions = reactions.read()
    if progress.exists():
        changed_note_reactions = semi_join(
            affected_reactions,
            filter_notes_since(read_changes(notes, notes_part), settings.cutoff),
            "noteid",
        )
        affected_users = (
            read_changes(reactions, reactions_part)
            .unionByName(changed_note_reactions)
            .select("userid")
            .distinct()
        )
        affected_reactions = semi_join(
            affected_reactions, materialize(affected_users), "userid"
        )
    eligible_reactions = split_join(
        prefilter(affected_reactions, recent_notes, "noteid"), recent_notes, "noteid"
    ).select("userid", F.greatest("found_at", "recent_at").alias("known_at"))
    alerts = _find_earned_follows(
        materialize(eligible_reactions), settings.follow_threshold
    )
    section.keyed_table(catalog.FOLLOW_ALERTS).upsert(alerts)
    progress.replace(create_single_row_df(warehouse.spark, **latest_parts))


def follow_alerts(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Return the alerts the stream has raised so far for the given settings."""
    return (
        _get_alerts_section(warehouse, settings)
        .keyed_table(catalog.FOLLOW_ALERTS)
        .read()
    )


def _get_alerts_section(warehouse: Warehouse, settings: Settings) -> Warehouse:
    cutoff = f"{settings.cutoff.astimezone(UTC):%Y%m%dT%H%MZ}"
    return warehouse.section(
        f"{_ALERTS_SECTION}/{cutoff}-above-{settings.follow_threshold}"
    )


def _find_earned_follows(eligible_reactions: DataFrame, threshold: int) -> DataFrame:
    qualifying_rank = threshold + 1
    return (
        top_per_group(eligible_reactions, ["userid"], ["known_at"], qualifying_rank)
        .filter(F.col("position") == qualifying_rank)
        .select("userid", F.col("known_at").alias("earned_at"))
        .join(
            eligible_reactions.groupBy("userid").agg(F.count("*").alias("num")),
            "userid",
        )
    )
