"""All-time reaction counts, labeled by username."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope.operators.joins import split_join
from kudoscope.plans.facts import exclude_users
from kudoscope.plans.lists import count_by_name
from kudoscope.scratch import materialize


def count_by_user(reactions: DataFrame) -> DataFrame:
    """Return `(userid, num)`, counting rows with a non-null `noteid`, including duplicates."""
    return reactions.groupBy("userid").agg(F.count("noteid").alias("num"))


def reaction_leaderboard(reactions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return `(userid, username, num)`, repeating a user's total for each name they have used."""
    return with_user_totals(
        materialize(exclude_users(count_by_name(reactions), excluded))
    )


def with_user_totals(name_counts: DataFrame) -> DataFrame:
    """Replace the `num` of each distinct `(userid, username)` with the user's total."""
    totals = name_counts.groupBy("userid").agg(F.sum("num").alias("num"))
    return split_join(name_counts.drop("num"), totals, "userid")


def reaction_histogram(reactions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return `(username, num)`, summing leaderboard totals across users who share a username."""
    leaderboard = reaction_leaderboard(reactions, excluded).dropna(subset="username")
    return leaderboard.groupBy("username").agg(F.sum("num").alias("num"))
