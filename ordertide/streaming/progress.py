"""Per-batch progress logging, for monitoring stream lag and dropped late orders."""

import logging

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

log = logging.getLogger(__name__)

# Name of the observed metric that counts orders held back from gold.
HELD_ORDERS = "held_orders"


def dropped_late_data(batch: StreamingQueryProgress) -> bool:
    """Return whether the batch dropped late data. Spark counts partial aggregates, so the amount is unknown."""
    return any(state.numRowsDroppedByWatermark for state in batch.stateOperators)


def format_progress(batch: StreamingQueryProgress) -> str:
    """Format a log line with the batch's row count and duration, plus its state size and watermark if present."""
    parts = [f"{batch.numInputRows} rows read in {batch.batchDuration / 1000:.1f} s"]
    if batch.stateOperators:
        parts.append(
            f"{sum(state.memoryUsedBytes for state in batch.stateOperators) / 2**20:.1f} MiB of state"
        )
    if "watermark" in batch.eventTime:
        parts.append(f"watermark {batch.eventTime['watermark']}")
    if HELD_ORDERS in batch.observedMetrics:
        parts.append(f"{batch.observedMetrics[HELD_ORDERS][0]} orders held back")
    if dropped_late_data(batch):
        parts.append("late orders were dropped")
    return f"{batch.name}, batch {batch.batchId}: {', '.join(parts)}"


class ProgressLogListener(StreamingQueryListener):
    """Logs the progress of every streaming query in a session. Register it with `spark.streams.addListener`."""

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("%s: started as stream %s", event.name, event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        log.log(
            logging.WARNING if dropped_late_data(event.progress) else logging.INFO,
            format_progress(event.progress),
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            log.error("stream %s failed", event.id)
