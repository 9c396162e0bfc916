"""The alert monitor: follow the alerts topic and show every non-empty message.

Messages are shown as they are, unparsed: non-JSON text, blank text and alerts
with null fields all pass; only records without a value are dropped. The monitor
keeps its own checkpoint, separate from the readings consumer, so restarting it
moves no other consumer and resumes after the last message it showed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aqflow.operators.alerts import drop_null_messages
from aqflow.sinks.console import print_values
from aqflow.sinks.files import write_batch_parquet


def start_alert_monitor(
    records: DataFrame,
    checkpoint: str,
    shown: str | None = None,
    console: bool = True,
    available_now: bool = False,
    interval: str = "1 second",
    fault: Callable[[str, int], None] | None = None,
) -> StreamingQuery:
    """Start the monitor over a stream of alerts-topic records.

    Every shown message is printed on the console (untruncated) and, when `shown`
    names a folder, also kept there with its offset. `fault`, when set, is called with
    "shown" and the batch id after each batch (used to test recovery).
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        kept = drop_null_messages(batch).persist()
        try:
            if shown:
                write_batch_parquet(kept, shown, batch_id)
            if console:
                print_values(kept)
        finally:
            kept.unpersist()
        if fault is not None:
            fault("shown", batch_id)

    writer = records.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval
    )
    return writer.start()
