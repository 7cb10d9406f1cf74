"""Start a streaming query that writes to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kudoscope.scratch import scratch_scope
from kudoscope.sources.warehouse import Warehouse


def start(
    section: Warehouse,
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `on_batch` with each micro-batch and its ID, resuming from the checkpoint in `section`.

    With an `interval` such as "10 minutes", the query keeps running on a processing-time trigger.
    With None, it processes all available data and then stops.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            on_batch(batch_df, batch_id)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream_df.writeStream.foreachBatch(run_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{section.root}/progress")
        .trigger(**trigger)
        .start()
    )
