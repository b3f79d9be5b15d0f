"""Tables maintained incrementally from the stream of order status events.

Events can arrive weeks late and must not be dropped, so these streams set no watermark. Accumulated state
is kept in the output table rather than in Spark's state store.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from tideline.catalog import RUN_TIMESTAMP_COLUMN
from tideline.functions.times import period_start, to_micros
from tideline.operators.status_events import ARRIVAL_ORDER, EVENT_ID, feed, is_late, lag
from tideline.operators.versions import get_earliest_rows, get_latest_rows
from tideline.streaming.keyed import KeyedTable
from tideline.warehouse.table import Table


class DistinctEvents:
    """Deduplicates by ``source_event_id``, keeping the first delivery, delivery count and last arrival time."""

    def __init__(self, table: Table):
        self._events = KeyedTable(table, "source_event_id", self._combine)

    def writer(self, events_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        deliveries_df = events_df.drop(RUN_TIMESTAMP_COLUMN).selectExpr(
            "*", "1L AS deliveries", "recorded_at AS last_recorded_at"
        )
        return self._events.follow(deliveries_df, checkpoint)

    def read(self) -> DataFrame:
        return self._events.read()

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        aggregations = {
            "deliveries": F.sum("deliveries"),
            "last_recorded_at": F.max("last_recorded_at"),
        }
        return get_earliest_rows(df, ["source_event_id"], ARRIVAL_ORDER, **aggregations)


class OrderStatus:
    """Maintains each order's latest status by event time, regardless of arrival order, and a history summary."""

    def __init__(self, table: Table):
        self._orders = KeyedTable(table, "order_id", self._combine)

    def writer(self, events_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        changes_df = events_df.selectExpr(
            "order_id",
            "new_status AS status",
            "occurred_at AS status_since",
            f"{EVENT_ID} AS last_event_id",
            "occurred_at AS first_occurred_at",
            "1L AS event_rows",
            "sla_status = 'BREACHED' AS ever_breached",
        )
        return self._orders.follow(changes_df, checkpoint)

    def read(self) -> DataFrame:
        return self._orders.read()

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return get_latest_rows(
            df,
            ["order_id"],
            ["status_since", "last_event_id"],
            first_occurred_at=F.min("first_occurred_at"),
            event_rows=F.sum("event_rows"),
            ever_breached=bool_or("ever_breached"),
        )


class ArrivalWindows:
    """Maintains the row count, late row count and maximum lag per feed and event-time window."""

    def __init__(self, table: Table, window_duration: timedelta = timedelta(hours=1)):
        self._width = window_duration
        self._windows = KeyedTable(table, to_micros("window_start"), self._combine)

    def writer(self, events_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        arrivals_df = events_df.select(
            feed().alias("feed"),
            period_start("occurred_at", self._width).alias("window_start"),
            expr("1L AS row_count"),
            zeroifnull(is_late().cast("long")).alias("late_rows"),
            zeroifnull((lag() < 0).cast("long")).alias("negative_lag_rows"),
            lag().alias("max_lag_micros"),
        )
        return self._windows.follow(arrivals_df, checkpoint)

    def read(self) -> DataFrame:
        return self._windows.read()

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        totals = [
            F.sum(name).alias(name)
            for name in ("row_count", "late_rows", "negative_lag_rows")
        ]
        return df.groupBy("feed", "window_start").agg(
            *totals, F.max("max_lag_micros").alias("max_lag_micros")
        )
