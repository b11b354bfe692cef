"""Run a streaming job, either once over the available input or indefinitely."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler, checkpoint location and result reader.

    The last batch can be replayed after a restart, so ``handle_batch`` must be idempotent. ``catch_up`` runs
    after every drain to handle work caused by changes to other tables, even when there is no new batch.
    """

    rows: DataFrame
    handle_batch: Callable[[DataFrame], object]
    checkpoint: str
    result: Callable[[], DataFrame]
    catch_up: Callable[[], None] = lambda: None

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with the given trigger interval."""
        return self._writer().trigger(processingTime=interval).start()

    def drain(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        self.catch_up()
        return self.result()

    def _writer(self) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self.handle_batch(batch_df)

        writer = self.rows.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        return writer.foreachBatch(process_batch)
