"""Cleaned views of the notes and reactions stores.

The stores enforce no key constraints and may contain duplicates and nulls. Reactions have no
timestamp of their own, so the note's timestamp is used wherever one is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope.functions.times import local_date
from kudoscope.operators import partitions
from kudoscope.operators.joins import split_join

REACTION_KEY = ["noteid", "userid"]

# A reaction whose duplicates make up at least this fraction of all rows would overload a task.
_HOT_KEY_SHARE = 0.005


def exclude_users(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose `userid` is null or in `excluded`."""
    return df.dropna(subset="userid").join(excluded, "userid", "left_anti")


def counted_reactions(reactions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the reactions that count toward all-time shares, including duplicates."""
    return exclude_users(reactions.dropna(subset="noteid"), excluded)


def distinct_reactions(reactions: DataFrame) -> DataFrame:
    """Return the distinct, non-null `(noteid, userid)` pairs.

    Nearly all pairs are unique, so a task must hold almost its entire input. Inputs too large for
    one task are therefore repartitioned based on row count, after pre-aggregating hot keys.
    """
    pairs = reactions.select(REACTION_KEY).dropna()
    row_count = reactions.count()
    if row_count > partitions.ROWS_PER_TASK:
        num_partitions = partitions.task_count(reactions.sparkSession, row_count)
        pairs = (
            with_duplicate_counts(pairs)
            .select(REACTION_KEY)
            .repartition(num_partitions, *REACTION_KEY)
        )
    return pairs.distinct()


def with_duplicate_counts(reactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `(noteid, userid, *extra_columns, copies)` for rows with a non-null reaction key.

    `copies` is the number of original rows that a row represents; compacted rows already have it.
    Aggregating all duplicates would shuffle the whole table to save a few rows. Instead, a first
    pass with a fixed number of counters finds every hot key, and only the keys it reports are
    aggregated. Other keys may still have duplicate rows.
    """
    columns = [*REACTION_KEY, *extra_columns]
    key_hash = F.xxhash64(*REACTION_KEY)
    copies = F.col("copies") if "copies" in reactions.columns else F.lit(1).cast("long")
    weighted = reactions.dropna(subset=REACTION_KEY).select(
        *columns, copies.alias("copies")
    )
    hot_key_hashes = (
        weighted.select(key_hash.alias("pair"))
        .freqItems(["pair"], _HOT_KEY_SHARE)
        .first()[0]
    )
    is_hot_key = key_hash.isin(hot_key_hashes)
    aggregated = (
        weighted.filter(is_hot_key)
        .groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
    )
    return weighted.filter(~is_hot_key).unionByName(aggregated)


def reactions_per_note(reactions: DataFrame) -> DataFrame:
    """Return `(noteid, reactions)`, the distinct user count for each note that has reactions."""
    return (
        distinct_reactions(reactions)
        .groupBy("noteid")
        .agg(F.count("*").alias("reactions"))
    )


def with_reaction_counts(notes: DataFrame, reactions: DataFrame) -> DataFrame:
    """Add a `reactions` count, defaulting to 0. `notes` must be unique by `noteid`."""
    return notes.join(reactions_per_note(reactions), "noteid", "left").fillna(
        {"reactions": 0}
    )


def latest_timestamp_per_key(notes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest `timestamp` for each non-null key, or null if the key has none."""
    return (
        notes.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.max("timestamp").alias("timestamp"))
    )


def note_times(notes: DataFrame) -> DataFrame:
    """Return `(noteid, timestamp)` with the latest timestamp of each note that has one."""
    return latest_timestamp_per_key(notes.dropna(subset="timestamp"), "noteid")


def get_note_dates(notes: DataFrame, zone: str) -> DataFrame:
    """Return `(noteid, day)` with the local date of each note."""
    return note_times(notes).select(
        "noteid", local_date("timestamp", zone).alias("day")
    )


def get_note_owners(notes: DataFrame) -> DataFrame:
    """Return the distinct, non-null `(noteid, accountid)` pairs."""
    return notes.select("noteid", "accountid").dropna().distinct()


def count_notes_per_account(notes: DataFrame) -> DataFrame:
    """Return `(accountid, notes)`, the distinct note count for each account."""
    return get_note_owners(notes).groupBy("accountid").agg(F.count("*").alias("notes"))


def dated_reactions(notes: DataFrame, reactions: DataFrame, zone: str) -> DataFrame:
    """Return `(noteid, userid, day)` for distinct reactions to notes that have a timestamp."""
    return split_join(
        distinct_reactions(reactions), get_note_dates(notes, zone), "noteid"
    )


def count_daily_user_reactions(
    notes: DataFrame, reactions: DataFrame, zone: str
) -> DataFrame:
    """Return `(userid, day, reactions)`, the daily reaction count for each user.

    Each user has at most one row per calendar day, so a window partitioned by user is safe from
    skew.
    """
    dated = dated_reactions(notes, reactions, zone)
    return dated.groupBy("userid", "day").agg(F.count("*").alias("reactions"))


def build_account_audiences(notes: DataFrame, reactions: DataFrame) -> DataFrame:
    """Return `(accountid, userid, num)`, the number of an account's notes each user reacted to."""
    account_reactions = split_join(
        distinct_reactions(reactions), get_note_owners(notes), "noteid"
    )
    return account_reactions.groupBy("accountid", "userid").agg(
        F.count("*").alias("num")
    )


def build_reaction_edges(notes: DataFrame, reactions: DataFrame) -> DataFrame:
    """Return the social graph's edges: `build_account_audiences` without self-reactions."""
    return build_account_audiences(notes, reactions).filter(
        F.col("accountid") != F.col("userid")
    )
