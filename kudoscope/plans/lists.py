"""The list rule: add users to the regulars list if their share of all reactions meets a minimum.

Shares are computed per `(userid, username)`, so a username change splits a user's share.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope.operators.joins import split_join
from kudoscope.operators.ranking import with_share
from kudoscope.plans.facts import exclude_users, get_note_owners, with_duplicate_counts


def filter_by_min_share(shares: DataFrame, min_share: float) -> DataFrame:
    """Return the rows whose `percent` is at least `min_share`."""
    return shares.filter(F.col("percent") >= min_share)


def count_by_name(reactions: DataFrame) -> DataFrame:
    """Return `(userid, username, num)`, counting non-null `noteid`s, including duplicates."""
    return reactions.groupBy("userid", "username").agg(F.count("noteid").alias("num"))


def reaction_shares(name_counts: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop excluded users and add each row's share as `percent`, a fraction from 0 to 1."""
    return with_share(exclude_users(name_counts, excluded), "num", "percent")


def list_candidates(
    name_counts: DataFrame, excluded: DataFrame, min_share: float
) -> DataFrame:
    """Return the shares that meet `min_share`, one row per user and qualifying username."""
    return filter_by_min_share(reaction_shares(name_counts, excluded), min_share)


def select_list_members(
    name_counts: DataFrame, excluded: DataFrame, min_share: float
) -> DataFrame:
    """Return `(userid, num)` per qualifying user, with the count for their most used username."""
    candidates = list_candidates(name_counts, excluded, min_share)
    return candidates.groupBy("userid").agg(F.max("num").alias("num"))


def account_list_members(
    notes: DataFrame,
    reactions: DataFrame,
    accounts: DataFrame,
    excluded: DataFrame,
    min_share: float,
) -> DataFrame:
    """Apply the list rule to each account that has a target list.

    Returns `(accountid, userid, list_id, num, percent)`.
    """
    lists = accounts.select(
        "accountid", F.col("target_list_id").alias("list_id")
    ).dropna()
    owners = split_join(
        get_note_owners(notes), lists.select("accountid"), "accountid", "left_semi"
    )
    counts = (
        split_join(
            with_duplicate_counts(exclude_users(reactions, excluded), "username"),
            owners,
            "noteid",
        )
        .groupBy("accountid", "userid", "username")
        .agg(F.sum("copies").alias("num"))
    )
    totals = counts.groupBy("accountid").agg(F.sum("num").alias("total"))
    shares = split_join(counts, totals, "accountid").withColumn(
        "percent", F.col("num") / F.col("total")
    )
    return (
        filter_by_min_share(shares, min_share)
        .groupBy("accountid", "userid")
        .agg(F.max("num").alias("num"), F.max("percent").alias("percent"))
        .transform(split_join, lists, "accountid")
        .select("accountid", "userid", "list_id", "num", "percent")
    )
