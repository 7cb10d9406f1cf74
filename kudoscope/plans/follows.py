"""The follow-back rule: follow users whose reaction count on recent notes exceeds a threshold.

The rule counts rows in the join of reactions and notes, so duplicates on either side increase the
count. It has no upper time bound and ignores the exclusion list.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope.operators.joins import prefilter, split_join
from kudoscope.operators.ranking import sort_evenly, with_position_hash
from kudoscope.plans.facts import with_duplicate_counts
from kudoscope.settings import Settings


def filter_notes_since(notes: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the notes created at or after `cutoff`."""
    return notes.filter(F.col("timestamp") >= F.lit(cutoff))


def filter_above_threshold(counts: DataFrame, threshold: int) -> DataFrame:
    """Return the rows whose `num` is strictly greater than `threshold`."""
    return counts.filter(F.col("num") > threshold)


def recent_reactions(
    notes: DataFrame, reactions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the joined rows the rule counts, with note timestamp and text, oldest note first."""
    recent_notes = filter_notes_since(notes, cutoff).select(
        "noteid", "timestamp", "text"
    )
    filtered_reactions = prefilter(reactions, recent_notes, "noteid").select(
        "noteid", "userid", "username", "host"
    )
    joined = split_join(recent_notes, with_position_hash(filtered_reactions), "noteid")
    # Including userid in the sort key spreads a viral note across multiple range partitions.
    return sort_evenly(joined, "timestamp", "noteid", "userid")


def count_note_reaction_pairs(
    notes: DataFrame, reactions: DataFrame, *note_columns: str
) -> DataFrame:
    """Count joined note-reaction rows as `num`, grouped by `note_columns` and user.

    Duplicate notes and hot reaction keys are pre-aggregated into weights to avoid join fan-out.
    """
    weights = notes.groupBy("noteid", *note_columns).agg(
        F.count("*").alias("note_copies")
    )
    return (
        split_join(
            with_duplicate_counts(prefilter(reactions, notes, "noteid")),
            weights,
            "noteid",
        )
        .groupBy(*note_columns, "userid")
        .agg(F.sum(F.col("copies") * F.col("note_copies")).alias("num"))
    )


def recent_user_counts(
    notes: DataFrame, reactions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return `(userid, num)` for each user who reacted to a recent note."""
    return count_note_reaction_pairs(filter_notes_since(notes, cutoff), reactions)


def follow_candidates(
    notes: DataFrame, reactions: DataFrame, settings: Settings
) -> DataFrame:
    """Return `(userid, num)` for the users to follow, treating all notes as one account's."""
    counts = recent_user_counts(notes, reactions, settings.cutoff)
    return filter_above_threshold(counts, settings.follow_threshold)


def account_follow_candidates(
    notes: DataFrame, reactions: DataFrame, accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Return `(accountid, userid, num)` for the users each polled account should follow."""
    recent_notes = filter_notes_since(notes, settings.cutoff)
    account_notes = split_join(
        recent_notes, accounts.select("accountid"), "accountid", "left_semi"
    )
    return filter_above_threshold(
        count_note_reaction_pairs(account_notes, reactions, "accountid"),
        settings.follow_threshold,
    )
