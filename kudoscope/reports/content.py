"""Engagement by note, posting time and hashtag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kudoscope.functions.text import hashtags
from kudoscope.functions.times import local_date, to_local_timestamp, week_start
from kudoscope.operators.joins import split_join
from kudoscope.operators.ranking import top_per_group
from kudoscope.plans import facts


def notes_local_time(notes: DataFrame, zone: str) -> DataFrame:
    """Return every stored note with its local time and date in `zone`."""
    return notes.select(
        "noteid",
        "accountid",
        "text",
        to_local_timestamp("timestamp", zone).alias("local_time"),
        local_date("timestamp", zone).alias("local_date"),
    )


def top_notes_per_week(
    notes: DataFrame, reactions: DataFrame, zone: str, k: int = 3
) -> DataFrame:
    """Return the top `k` notes by reaction count per account and week. Weeks start on Monday."""
    week = week_start(local_date("latest.timestamp", zone)).alias("week")
    latest_notes = (
        notes.dropna(subset=["noteid", "timestamp"])
        .groupBy("accountid", "noteid")
        .agg(F.max(F.struct("timestamp", "text")).alias("latest"))
        .select("accountid", "noteid", week, "latest.text")
    )
    notes_with_counts = split_join(
        latest_notes, facts.reactions_per_note(reactions), "noteid"
    )
    top_notes = top_per_group(
        notes_with_counts, ["accountid", "week"], [F.desc("reactions"), "noteid"], k
    )
    return top_notes.select(
        "accountid", "week", "position", "noteid", "text", "reactions"
    )


def posting_hour_profile(
    notes: DataFrame, reactions: DataFrame, zone: str
) -> DataFrame:
    """Compute mean and exact median reactions per note, by local weekday (Monday is 1) and hour.

    The median is computed from a histogram of reaction counts, so no task has to hold all the
    notes for an hour.
    """
    local_time = to_local_timestamp("timestamp", zone)
    weekday = (F.weekday(local_time) + 1).alias("weekday")
    hour = F.hour(local_time).alias("hour")
    reaction_count = F.col("reactions")
    note_count = F.col("count")
    hour_window = Window.partitionBy("weekday", "hour")
    histogram = (
        facts.with_reaction_counts(facts.note_times(notes), reactions)
        .groupBy(weekday, hour, reaction_count)
        .count()
        .withColumn("half", F.sum(note_count).over(hour_window) / 2)
        .withColumn(
            "so_far", F.sum(note_count).over(hour_window.orderBy(reaction_count))
        )
    )

    def min_reactions_if(condition: Column) -> Column:
        return F.min(F.when(condition, reaction_count))

    cum_count = F.col("so_far")
    midpoint = F.col("half")
    return histogram.groupBy("weekday", "hour").agg(
        F.sum(note_count).alias("notes"),
        F.sum(F.when(reaction_count == 0, note_count).otherwise(0)).alias(
            "silent_notes"
        ),
        (F.sum(reaction_count * note_count) / F.sum(note_count)).alias(
            "mean_reactions"
        ),
        (
            (
                min_reactions_if(cum_count >= midpoint)
                + min_reactions_if(cum_count > midpoint)
            )
            / 2
        ).alias("median_reactions"),
    )


def hashtag_engagement(notes: DataFrame, reactions: DataFrame) -> DataFrame:
    """Count notes, reactions and distinct reacting users per hashtag."""
    note_tags = notes.select("noteid", F.explode(hashtags("text")).alias("tag"))
    note_tags = note_tags.filter(F.col("noteid").isNotNull()).distinct()
    reactions_by_tag = (
        split_join(facts.distinct_reactions(reactions), note_tags, "noteid")
        .groupBy("tag")
        .agg(
            F.count("*").alias("reactions"),
            F.count_distinct("userid").alias("reactors"),
        )
    )
    return (
        note_tags.groupBy("tag")
        .agg(F.count("*").alias("notes"))
        .join(reactions_by_tag, "tag", "left")
        .fillna(0)
        .withColumn("mean_reactions", F.col("reactions") / F.col("notes"))
    )
