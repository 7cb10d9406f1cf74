"""Backtests and parameter sweeps for the follow-back rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kudoscope.functions.times import to_local_timestamp
from kudoscope.plans.follows import (
    filter_above_threshold,
    count_note_reaction_pairs,
    filter_notes_since,
)
from kudoscope.settings import Settings, lookback_start


def follow_backtest(
    notes: DataFrame,
    reactions: DataFrame,
    settings: Settings,
    run_day: str = "Saturday",
    run_hour: int = 13,
) -> DataFrame:
    """Return the users that each weekly run over the stored history would have selected.

    A run covers notes from the start of its lookback window to its local run time. `standing` is
    `new` on a user's first selection, `kept` if also selected the week before, else `returned`.
    """
    local_time = to_local_timestamp("timestamp", settings.zone)
    note_date = local_time.cast("date")
    first_run = F.next_day(
        F.date_sub(note_date, (F.hour(local_time) < run_hour).cast("int")), run_day
    )
    run_offsets = F.lit(list(range(0, settings.lookback_days + 1, 7)))
    notes_by_run = (
        notes.select("noteid", "timestamp", F.explode(run_offsets).alias("delay"))
        .withColumn("as_of", F.date_add(first_run, "delay"))
        .filter(F.datediff("as_of", note_date) <= settings.lookback_days)
    )
    counts = count_note_reaction_pairs(notes_by_run, reactions, "as_of")
    gap_days = F.datediff(
        "as_of", F.lag("as_of").over(Window.partitionBy("userid").orderBy("as_of"))
    )
    status = (
        F.when(gap_days.isNull(), "new")
        .when(gap_days == 7, "kept")
        .otherwise("returned")
    )
    return filter_above_threshold(counts, settings.follow_threshold).withColumn(
        "standing", status
    )


def follow_threshold_sweep(
    notes: DataFrame,
    reactions: DataFrame,
    settings: Settings,
    lookbacks: Sequence[int] = (1, 3, 7, 14, 28),
    max_threshold: int = 20,
) -> DataFrame:
    """Compute the number of selected users and their reaction share per lookback and threshold.

    Each note is tagged with the shortest lookback that includes it, so one join covers all
    lookbacks. One histogram of per-user counts for each lookback then covers all thresholds.
    """
    cutoffs = {
        days: lookback_start(settings.as_of, days, settings.zone)
        for days in sorted(lookbacks)
    }
    exploded_lookbacks = F.explode(F.lit(list(cutoffs))).alias("days")
    min_lookback = F.coalesce(
        *[
            F.when(F.col("timestamp") >= F.lit(cutoff), days)
            for days, cutoff in cutoffs.items()
        ]
    )
    tagged_notes = filter_notes_since(notes, min(cutoffs.values())).withColumn(
        "shortest", min_lookback
    )
    counts = (
        count_note_reaction_pairs(tagged_notes, reactions, "shortest")
        .select("*", exploded_lookbacks)
        .filter(F.col("days") >= F.col("shortest"))
        .groupBy("days", "userid")
        .agg(F.sum("num").alias("num"))
    )
    max_exceeded_threshold = F.least(F.col("num") - 1, F.lit(max_threshold)).cast("int")
    param_grid = notes.sparkSession.range(0, max_threshold + 1, numPartitions=1).select(
        exploded_lookbacks, F.col("id").cast("int").alias("threshold")
    )
    histogram = (
        counts.select("days", max_exceeded_threshold.alias("threshold"), "num")
        .unionByName(param_grid, allowMissingColumns=True)
        .groupBy("days", "threshold")
        .agg(
            F.count("num").alias("users"),
            F.coalesce(F.sum("num"), F.lit(0)).alias("pairs"),
        )
    )
    lookback_window = Window.partitionBy("days")
    cumulative_window = lookback_window.orderBy(F.desc("threshold"))
    selected_pairs = F.sum("pairs").over(cumulative_window)
    return histogram.select(
        "days",
        "threshold",
        F.sum("users").over(cumulative_window).alias("candidates"),
        selected_pairs.alias("reactions"),
        F.try_divide(selected_pairs, F.sum("pairs").over(lookback_window)).alias(
            "share"
        ),
    )
