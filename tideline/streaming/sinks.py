"""Exactly-once commits for micro-batches.

Spark replays the last micro-batch after a crash. Each commit records its batch ID atomically with its
rows, so batches that were already committed can be detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tideline.warehouse.table import Table


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch of a streaming query."""

    rows: DataFrame
    query_id: str
    number: int

    @property
    def note(self) -> dict[str, int]:
        return {f"stream:{self.query_id}": self.number}

    def is_in(self, table: Table) -> bool:
        return table.notes.get(f"stream:{self.query_id}", -1) >= self.number

    def discard(self) -> None:
        """Write the batch to the no-op sink. A stateful query commits its state only if the batch is consumed."""
        self.rows.write.format("noop").mode("append").save()


def for_each_batch(
    stream_df: DataFrame, checkpoint: str, handler: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` on each micro-batch. The caller sets the trigger and starts it."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            MicroBatch(
                batch_df,
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            )
        )

    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
