"""Publish the data for the reactions-per-username chart."""

from pyspark.sql import DataFrame

from kudoscope import catalog
from kudoscope.operators.ranking import sort_by_count_desc
from kudoscope.plans.leaderboard import reaction_histogram
from kudoscope.sources.warehouse import Warehouse


def write_histogram(warehouse: Warehouse) -> DataFrame:
    """Overwrite the histogram table and read it back, sorted by count descending."""
    histogram = reaction_histogram(warehouse.reactions(), warehouse.excluded())
    return sort_by_count_desc(
        warehouse.published_table(catalog.REACTION_HISTOGRAM).replace(histogram)
    )
