"""Engagement over time, by local calendar day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kudoscope.functions.times import week_start
from kudoscope.plans import facts


def daily_engagement(notes: DataFrame, reactions: DataFrame, zone: str) -> DataFrame:
    """Count notes, reactions and reacting users for every day from the first note to the last.

    `reactors_7d` is the exact distinct user count over a trailing 7-day window. Each day a user is
    active is exploded into the days until their next active day (at most seven). A user therefore
    appears at most once per day, so no distinct aggregation is needed.
    """
    next_active_day = F.lead("day").over(Window.partitionBy("userid").orderBy("day"))
    covered_days = F.least(F.datediff(next_active_day, "day"), F.lit(7))
    is_active_day = F.col("offset") == 0
    daily_reactions = (
        facts.count_daily_user_reactions(notes, reactions, zone)
        .withColumn("vouched", covered_days)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("vouched") - 1)))
        .groupBy(F.date_add("day", "offset").alias("day"))
        .agg(
            F.sum(F.when(is_active_day, F.col("reactions"))).alias("reactions"),
            F.count_if(is_active_day).alias("reactors"),
            F.count("*").alias("reactors_7d"),
        )
    )
    daily_notes = (
        facts.get_note_dates(notes, zone)
        .groupBy("day")
        .agg(F.count("*").alias("notes"))
    )
    epoch_days = F.sequence(F.unix_date(F.min("day")), F.unix_date(F.max("day")))
    date_spine = daily_notes.select(F.explode(epoch_days).alias("number"))
    return (
        date_spine.select(F.date_from_unix_date("number").alias("day"))
        .join(daily_notes, "day", "left")
        .join(daily_reactions, "day", "left")
        .fillna(0)
        .withColumnRenamed("day", "note_date")
    )


def reactor_retention(notes: DataFrame, reactions: DataFrame, zone: str) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by their first reaction week."""
    active_weeks = (
        facts.dated_reactions(notes, reactions, zone)
        .select("userid", week_start("day").alias("week"))
        .distinct()
    )
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("userid"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def reactor_streaks(notes: DataFrame, reactions: DataFrame, zone: str) -> DataFrame:
    """Compute each user's active days and longest daily streak, using the earliest on ties."""
    # Gaps and islands: the date minus its row number is constant within a streak.
    streak_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("userid").orderBy("day"))
    )
    streaks = (
        facts.count_daily_user_reactions(notes, reactions, zone)
        .withColumn("run", streak_key)
        .groupBy("userid", "run")
        .agg(
            F.sum("reactions").alias("reactions"),
            F.count("*").alias("length"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    return streaks.groupBy("userid").agg(
        F.sum("reactions").alias("reactions"),
        F.sum("length").alias("active_days"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.max("length").alias("longest_streak"),
        F.min_by("first_day", F.struct(-F.col("length"), "first_day")).alias(
            "streak_start"
        ),
    )
