"""Estimate distinct reacting users per period from small, pre-aggregated daily summaries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope import catalog
from kudoscope.functions.times import week_start
from kudoscope.operators.joins import prefilter
from kudoscope.plans.facts import dated_reactions
from kudoscope.plans.follows import filter_notes_since
from kudoscope.settings import local_midnight
from kudoscope.sources.warehouse import Warehouse

# HyperLogLog sketches with 2**15 registers: 32 KiB at most, and a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def write_daily_reach(
    warehouse: Warehouse, zone: str, first_day: date | None = None
) -> DataFrame:
    """Write the daily summaries and return the full table.

    With `first_day`, recompute and upsert only that day and later days, leaving the rest unchanged.
    """
    table = warehouse.keyed_table(catalog.DAILY_REACH)
    if first_day is None:
        return table.replace(
            _aggregate_daily_reach(warehouse.notes(), warehouse.reactions(), zone)
        )
    notes = filter_notes_since(warehouse.notes(), local_midnight(first_day, zone))
    table.upsert(
        _aggregate_daily_reach(
            notes, prefilter(warehouse.reactions(), notes, "noteid"), zone
        )
    )
    return table.read()


def _aggregate_daily_reach(
    notes: DataFrame, reactions: DataFrame, zone: str
) -> DataFrame:
    return (
        dated_reactions(notes, reactions, zone)
        .groupBy("day")
        .agg(
            F.count("*").alias("reactions"),
            # Hash the id first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("userid"), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """Return exact `reactions` and estimated `reactors` counts per day, per week and overall."""
    periods = F.map_from_arrays(
        F.lit(["day", "week", "all"]), F.array("day", week_start("day"), F.lit(None))
    )
    return (
        summaries.select("*", F.explode(periods).alias("level", "period"))
        .groupBy("level", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            F.sum("reactions").alias("reactions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reactors"),
        )
        .drop("period")
    )
