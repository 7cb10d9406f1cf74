"""Track the landed files each batch job has loaded, so that runs can load incrementally."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kudoscope import catalog
from kudoscope.catalog import NOTE_RESPONSES, REACTION_RESPONSES, TableSpec
from kudoscope.sources.landing import Landing
from kudoscope.sources.warehouse import Warehouse


@contextmanager
def new_arrivals(
    warehouse: Warehouse,
    landing: Landing,
    job: str,
    as_of: date,
    kinds: Sequence[TableSpec] = (NOTE_RESPONSES, REACTION_RESPONSES),
) -> Iterator[list[str]]:
    """Yield the arrivals `job` has not loaded, and mark them as loaded if the block succeeds.

    Arrivals are compared by name only, so a late file is picked up regardless of its records' age.
    After a failure the same arrivals are yielded again, so the block must be idempotent.
    """
    loaded_table = warehouse.table(catalog.LOADED_ARRIVALS)
    pending = [arrival for spec in kinds for arrival in landing.arrivals(spec)]
    if loaded_table.exists():
        loaded_df = loaded_table.read().filter(F.col("job") == job)
        new_df = _arrivals_to_df(warehouse.spark, pending).join(
            loaded_df, "arrival", "left_anti"
        )
        pending = [row.arrival for row in new_df.collect()]
    yield pending
    if pending:
        run_columns = {"job": F.lit(job), "as_of": F.lit(as_of)}
        loaded_table.append(
            _arrivals_to_df(warehouse.spark, pending).withColumns(run_columns)
        )


def get_loaded_arrivals(warehouse: Warehouse, job: str, as_of: date) -> list[str]:
    """Return the arrivals that `job` loaded for the run date `as_of`."""
    loaded_df = warehouse.table(catalog.LOADED_ARRIVALS).read()
    run_df = loaded_df.filter((F.col("job") == job) & (F.col("as_of") == as_of))
    return [row.arrival for row in run_df.collect()]


def _arrivals_to_df(spark: SparkSession, arrivals: list[str]) -> DataFrame:
    names = F.from_json(F.lit(json.dumps(arrivals)), "ARRAY<STRING>")
    return spark.tvf.explode(names).toDF("arrival")
