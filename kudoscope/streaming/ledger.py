"""Stream the sender's results into the action ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kudoscope import catalog
from kudoscope.reports.actions import action_ledger
from kudoscope.sources.warehouse import Warehouse
from kudoscope.streaming.runner import start


def stream_action_ledger(
    warehouse: Warehouse, results: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a ledger with one row per follow or list request.

    Spark's state store holds the running aggregates, one small entry per ledger row. Each batch
    upserts the full aggregates of the requests that changed, so a replay does not double-count.
    """
    ledger_table = warehouse.keyed_table(catalog.ACTION_LEDGER)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ledger_table.upsert(batch_df)

    updates_df = action_ledger(results)
    return start(
        warehouse.section("action_ledger_stream"),
        updates_df,
        process_batch,
        interval,
        "update",
    )
