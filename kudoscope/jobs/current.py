"""Current-state tables for note text and usernames.

The append-only tables keep the first observed values. Current-state tables are initialized from
them and then updated from polls. `seen_at` is the time of the poll that supplied a row's values,
and `outcome` compares them with the initial row: `inserted`, `updated` or `unchanged`. A hash of
the initial row is stored, so the outcome does not depend on how the polls were batched.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudoscope import catalog
from kudoscope.operators.joins import prefilter
from kudoscope.plans.responses import (
    flatten_notes,
    flatten_reactions,
    parse_note_pages,
    parse_reaction_pages,
)
from kudoscope.scratch import materialize
from kudoscope.sources.tables import KeyedTable
from kudoscope.sources.warehouse import Warehouse


def upsert_note_edits(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Upsert the latest polled text of each note and return the table.

    Ties on fetch time go to the greatest text, so the result is independent of response order.
    """
    table = warehouse.keyed_table(catalog.CURRENT_NOTES)
    if not table.exists():
        notes = warehouse.table(catalog.NOTES).read().dropna(subset="noteid")
        _initialize_table(
            table, notes.groupBy("noteid").agg(F.max("text").alias("text"))
        )
    latest_notes = (
        flatten_notes(parse_note_pages(responses))
        .dropna(subset=["noteid", "text", "fetched_at"])
        .groupBy("noteid")
        .agg(
            F.max(F.struct(F.col("fetched_at").alias("seen_at"), "text")).alias(
                "latest"
            )
        )
        .select("noteid", "latest.*")
    )
    return _upsert_latest(table, latest_notes, ["text"], greater_wins_ties=True)


def upsert_user_directory(
    warehouse: Warehouse, responses: DataFrame, home_host: str
) -> DataFrame:
    """Upsert the latest polled username and host of each user and return the directory.

    The table is initialized with each user's most frequent stored handle (username and host).
    All ties go to the lexicographically smallest handle.
    """
    handle_cols = ["username", "host"]
    table = warehouse.keyed_table(catalog.USER_DIRECTORY)
    if not table.exists():
        reactions = (
            warehouse.table(catalog.REACTIONS)
            .read()
            .dropna(subset=["userid", "username"])
        )
        handle_counts = reactions.groupBy("userid", *handle_cols).count()
        top_handles = handle_counts.groupBy("userid").agg(
            F.min(F.struct(-F.col("count"), *handle_cols)).alias("usual")
        )
        _initialize_table(
            table, top_handles.select("userid", "usual.username", "usual.host")
        )
    recency_sort_key = F.struct(
        (-F.unix_micros("fetched_at")).alias("age"),
        *handle_cols,
        F.col("fetched_at").alias("seen_at")
    )
    latest_handles = (
        flatten_reactions(parse_reaction_pages(responses), home_host)
        .dropna(subset=["userid", "username", "fetched_at"])
        .groupBy("userid")
        .agg(F.min(recency_sort_key).alias("latest"))
        .select("userid", "latest.*")
    )
    return _upsert_latest(table, latest_handles, handle_cols, greater_wins_ties=False)


def _digest(value_cols: Sequence[str]) -> Column:
    return F.unhex(F.sha2(F.to_json(F.array(*value_cols)), 256))


def _initialize_table(table: KeyedTable, df: DataFrame) -> None:
    digest = _digest(df.drop(*table.spec.keys).columns)
    state_cols = {
        "seen_at": F.lit(None),
        "outcome": F.lit("unchanged"),
        "start_digest": digest,
    }
    table.upsert(df.withColumns(state_cols))


def _upsert_latest(
    table: KeyedTable,
    updates: DataFrame,
    value_cols: Sequence[str],
    greater_wins_ties: bool,
) -> DataFrame:
    """Upsert the rows of `updates` that are newer than the existing rows and return the table."""
    (key,) = table.spec.keys
    updates = materialize(updates)
    existing = prefilter(table.read(), updates, key).select(
        key,
        F.struct(*value_cols).alias("held"),
        F.col("seen_at").alias("held_at"),
        "start_digest",
    )
    new_values = F.struct(*value_cols)
    old_values = F.col("held")
    new_seen_at = F.col("seen_at")
    old_seen_at = F.col("held_at")
    wins_tie = new_values > old_values if greater_wins_ties else new_values < old_values
    is_newer = (
        old_seen_at.isNull()
        | (new_seen_at > old_seen_at)
        | ((new_seen_at == old_seen_at) & wins_tie)
    )
    outcome = (
        F.when(F.isnull("start_digest"), "inserted")
        .when(F.col("start_digest") != _digest(value_cols), "updated")
        .otherwise("unchanged")
    )
    table.upsert(
        updates.join(existing, key, "left")
        .filter(is_newer)
        .withColumn("outcome", outcome)
    )
    return table.read().drop("start_digest")
