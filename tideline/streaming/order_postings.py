"""Stream-stream join of orders and ledger postings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tideline.errors import TidelineError
from tideline.functions.times import duration_micros, to_micros
from tideline.session import get_shuffle_partitions
from tideline.storage import cached
from tideline.streaming.sinks import MicroBatch, for_each_batch
from tideline.warehouse.table import Table

_ORDER_COLUMNS = ["order_id", "order_created_at"]
_POSTING_COLUMNS = ["posting_id", "posted_at", "amount_doc"]


class OrderPostings:
    """Joins each order to the postings created up to ``within`` after it. Unmatched orders get a null posting.

    This is a stream-stream left outer join. Each stream must arrive in ascending ``created_at`` order, with
    a tolerance of ``disorder``, but either may run ahead. Spark keeps state only for orders whose join
    window is still open, and emits an order as unmatched once the slower stream has passed that window.

    Rows that arrive later than this tolerance may have missed their matches and are written to the ``late``
    table. If none is configured, a late row fails the query before any of its batch is written.

    Postings for ``hot_orders`` are salted across all state partitions. That list is fixed on the first run.
    """

    def __init__(
        self,
        table: Table,
        within: timedelta = timedelta(days=7),
        disorder: timedelta = timedelta(hours=1),
        hot_orders: Sequence[int] = (),
        late: Table | None = None,
    ):
        self._table = table
        self._within = within
        self._disorder = disorder
        self._hot_orders = list(hot_orders)
        self._late = late

    def writer(
        self, orders_df: DataFrame, postings_df: DataFrame, checkpoint: str
    ) -> DataStreamWriter:
        table = self._table.refreshed()
        if table.notes.get("closed"):
            raise TidelineError(f"the streams into {table.path} have been closed")
        salt_config = table.notes.get(
            "spread",
            {
                "hot_orders": self._hot_orders,
                "salts": get_shuffle_partitions(table.spark),
            },
        )
        watermark_delay = f"{self._disorder.total_seconds():.0f} seconds"
        salted_orders_df = (
            _deduplicate_within_partitions(orders_df.select("order_id", "created_at"))
            .select(
                "order_id",
                col("created_at").alias("order_created_at"),
                _event_time().alias("ordered"),
            )
            .withWatermark("ordered", watermark_delay)
            .dropDuplicates(["order_id", "ordered"])
            .withColumn(
                "order_salt",
                explode(sequence(lit(0), _salt_count("order_id", salt_config) - 1)),
            )
        )
        salt = pmod(
            F.hash(*_POSTING_COLUMNS), _salt_count("order_ref", salt_config)
        ).alias("posting_salt")
        salted_postings_df = postings_df.select(
            "order_ref",
            "created_at",
            *_POSTING_COLUMNS,
            salt,
            _event_time().alias("booked"),
        )
        salted_postings_df = salted_postings_df.withWatermark("booked", watermark_delay)
        # Event-time arithmetic uses the session time zone, so it only bounds the state and has a one-day margin.
        join_window = f"INTERVAL {self._within.total_seconds():.0f} SECONDS"
        time_condition = (
            f"booked >= ordered AND booked <= ordered + {join_window} + INTERVAL 1 DAY "
            f"AND created_at <= order_created_at + {join_window}"
        )
        joined_df = salted_orders_df.join(
            salted_postings_df,
            expr(
                f"order_id = order_ref AND order_salt = posting_salt AND {time_condition}"
            ),
            "left",
        )
        output_df = joined_df.select(*_ORDER_COLUMNS, *_POSTING_COLUMNS)
        if not table.exists:
            table.commit(schema=output_df.schema, notes={"spread": salt_config})
        # The join silently drops late rows, so also send every input row to the sink for a lateness check.
        arrivals_df = orders_df.selectExpr(
            "'orders' AS stream", "order_id", "created_at"
        ).unionByName(
            postings_df.selectExpr(
                "'postings' AS stream",
                "order_ref AS order_id",
                "created_at",
                *_POSTING_COLUMNS,
            ),
            True,
        )
        return for_each_batch(
            output_df.unionByName(arrivals_df, allowMissingColumns=True),
            checkpoint,
            self._append,
        )

    def close(self, orders_df: DataFrame) -> None:
        """Flush pending orders as unmatched, excluding those with late rows. Call after both streams have ended."""
        table = self._table.refreshed()
        late_table = self._late and self._late.refreshed()
        flagged_df = orders_df.selectExpr(
            "order_id", "created_at AS order_created_at", "false AS written"
        )
        flagged_df = flagged_df.union(table.read().selectExpr(*_ORDER_COLUMNS, "true"))
        pending_df = (
            flagged_df.groupBy(*_ORDER_COLUMNS)
            .agg(expr("bool_or(written) AS written"))
            .filter("NOT written")
        )
        if late_table and late_table.exists:
            pending_df = pending_df.join(
                late_table.read().select("order_id").distinct(), "order_id", "left_anti"
            )
        table.append(pending_df.to(table.schema), notes={"closed": True})

    def read(self) -> DataFrame:
        return self._table.refreshed().read()

    def _append(self, batch: MicroBatch) -> None:
        table = self._table.refreshed()
        if batch.is_in(table):
            batch.discard()
            return
        with cached(batch.rows) as batch_df:
            max_event_times = self._check_arrivals(
                batch, table.notes.get("reached", {})
            )
            joined_df = batch_df.filter("stream IS NULL").to(table.schema)
            # All salted copies of an order expire in the same batch. The order is unmatched only if every copy is.
            unmatched_counts_df = (
                joined_df.filter("posting_id IS NULL").groupBy(*_ORDER_COLUMNS).count()
            )
            unmatched_df = unmatched_counts_df.filter(
                col("count") == _salt_count("order_id", table.notes["spread"])
            ).to(table.schema)
            table.append(
                joined_df.filter("posting_id IS NOT NULL").union(unmatched_df),
                {**batch.note, "reached": max_event_times},
            )

    def _check_arrivals(
        self, batch: MicroBatch, max_event_times: dict[str, int]
    ) -> dict[str, int]:
        """Record late rows, or raise if there is no late table. Return each stream's updated max event time."""
        arrivals_df = batch.rows.filter("stream IS NOT NULL").drop("order_created_at")
        event_time = to_micros("created_at")
        is_late = (
            event_time
            <= min(max_event_times.values()) - duration_micros(self._disorder)
            if len(max_event_times) == 2
            else lit(False)
        )
        stream_stats = (
            arrivals_df.filter(event_time.isNotNull())
            .groupBy("stream")
            .agg(F.max(event_time), count_if(is_late))
            .collect()
        )
        if late_count := sum(late_rows for _, _, late_rows in stream_stats):
            if self._late is None:
                raise TidelineError(
                    f"{late_count} rows came more than {self._disorder} late; name a table to keep them in"
                )
            if not batch.is_in(late_table := self._late.refreshed()):
                late_table.append(arrivals_df.filter(is_late), notes=batch.note)
        return max_event_times | {
            stream: max(batch_max, max_event_times.get(stream, batch_max))
            for stream, batch_max, _ in stream_stats
        }


def _salt_count(order_id_column: str, salt_config: dict) -> Column:
    return when(
        col(order_id_column).isin(salt_config["hot_orders"]), salt_config["salts"]
    ).otherwise(1)


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch locally. Streaming ``dropDuplicates`` would shuffle all copies to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def _event_time() -> Column:
    """Shift ``created_at`` so year 1 starts just after the epoch, because Spark drops pre-1970 events as late."""
    return timestamp_micros(to_micros("created_at", datetime.min) + 1_000_000)
