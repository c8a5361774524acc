"""Trigger, rate limit and checkpoint settings for starting and resuming streams."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazeline.lineage import Scratch


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger settings for a stream.

    Without an ``interval`` such as ``"5 minutes"``, the stream processes available data and stops.
    """

    checkpoint: str
    interval: str | None = None
    max_bytes_per_trigger: int | None = None

    def start(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start the stream, calling ``process_batch`` with each micro-batch and its batch ID.

        The micro-batch is first materialized to shared storage, so its files are parsed only once
        however many passes ``process_batch`` makes.
        """

        def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(stream.sparkSession, "micro-batch") as scratch:
                process_batch(scratch.keep(batch_df), batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        return writer.trigger(**trigger).foreachBatch(materialize_and_process).start()
