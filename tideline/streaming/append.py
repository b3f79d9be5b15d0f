"""Streaming version of the incremental load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tideline.operators.extract import extract
from tideline.streaming.sinks import MicroBatch, for_each_batch
from tideline.warehouse.parquet import ParquetTarget


def append_stream(
    stream_df: DataFrame, target: ParquetTarget, checkpoint: str, run_at: datetime
) -> DataStreamWriter:
    """Return a writer that appends all rows after the cursor the target had when streaming first started.

    After that, progress is tracked by the checkpoint rather than the cursor, so rows that arrive out of
    marker order are still loaded. The cursor advances with each micro-batch so that a batch load can
    take over.
    """
    cursor = target.make_ready(run_at)
    if "streamed_after" not in target.table.notes:
        target.change(notes={"streamed_after": cursor.isoformat()})
    start_cursor = datetime.fromisoformat(target.table.notes["streamed_after"])

    def append_batch(batch: MicroBatch) -> None:
        current = ParquetTarget(target.table.refreshed(), target.spec, target.state)
        if not batch.is_in(current.table):
            part = current.table.stage(
                batch.rows.to(current.table.schema), target.spec.marker(batch.rows)
            )
            current.change(
                add=[part],
                state=current.raised_state(part.last_marker, run_at),
                notes=batch.note,
            )

    return for_each_batch(
        extract(stream_df, target.spec, run_at, start_cursor), checkpoint, append_batch
    )
