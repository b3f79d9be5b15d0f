"""Replay a stored table as a file stream to backfill or test a continuous load."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, when
from pyspark.sql.streaming import DataStreamWriter

from tideline.functions.columns import row_hash
from tideline.functions.times import to_micros
from tideline.session import get_shuffle_partitions, temporary_settings
from tideline.storage import FileSystem, new_folder
from tideline.streaming.sinks import run_available_now

NUM_DELIVERIES = 3
BYTES_PER_PARTITION = 16 * 1024 * 1024


class Replay:
    """Splits a table's rows, unchanged, into deliveries that are published to a watched folder one at a time.

    Deliveries are ordered by the timestamp column ``ascending`` if given, and assigned by row hash otherwise.
    """

    def __init__(
        self,
        rows: DataFrame,
        deliveries: int = NUM_DELIVERIES,
        ascending: str | None = None,
    ):
        spark = rows.sparkSession
        self._folder = new_folder(spark, "replay")
        self._files = FileSystem(spark, self._folder)
        self._waiting = list(range(deliveries))
        assigned_df = rows.withColumn(
            "delivery", _assign_delivery(rows, deliveries, ascending)
        )
        assigned_df.write.partitionBy("delivery").parquet(f"{self._folder}/waiting")
        self.size = self._files.size(self._folder)
        self.stream = spark.readStream.schema(rows.schema).parquet(
            f"{self._folder}/arrived/*"
        )

    def deliver(self) -> None:
        """Publish all files of the next delivery in a single rename."""
        delivery_id = self._waiting.pop(0)
        folder = f"{self._folder}/waiting/delivery={delivery_id}"
        if self._files.exists(folder):
            self._files.publish(folder, f"{self._folder}/arrived/{delivery_id}")

    def arrived(self) -> DataFrame:
        """Return the rows delivered so far."""
        folders = self._files.matching(f"{self._folder}/arrived/*")
        return self.stream.sparkSession.read.schema(self.stream.schema).parquet(
            *folders
        )

    def __iter__(self) -> Iterator[DataFrame]:
        """Publish the remaining deliveries in order, yielding the stream after each."""
        while self._waiting:
            self.deliver()
            yield self.stream


def run_replays(
    writer_factory: Callable[..., DataStreamWriter], *replays: Replay
) -> None:
    """Run replays through ``writer_factory(*streams, checkpoint)``, restarting the query for each delivery.

    Spark does not coalesce shuffle partitions in stateful queries, so small replays use fewer of them.
    No-data micro-batches are disabled because the next restart advances the watermark anyway.
    """
    spark = replays[0].stream.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        sum(replay.size for replay in replays) // BYTES_PER_PARTITION,
    )
    settings = {
        "spark.sql.shuffle.partitions": str(
            min(target_partitions, get_shuffle_partitions(spark))
        ),
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    checkpoint = new_folder(spark, "checkpoint")
    with temporary_settings(spark, settings):
        for streams in zip(*replays):
            run_available_now(writer_factory(*streams, checkpoint))


def _assign_delivery(rows: DataFrame, deliveries: int, ascending: str | None) -> Column:
    if ascending is None:
        return pmod(row_hash(rows.columns), lit(deliveries))
    event_time = to_micros(ascending)
    quantiles = rows.select(event_time.alias("time")).approxQuantile(
        "time", [i / deliveries for i in range(1, deliveries)], 0.01
    )
    return sum(
        (when(event_time > quantile, 1).otherwise(0) for quantile in quantiles), lit(0)
    )
