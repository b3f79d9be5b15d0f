"""Jobs that replay a stored table through a streaming load.

The stream stops after each batch and restarts from its checkpoint, as it would under a scheduler.
To run a load continuously instead, give its writer a trigger and a live stream.
"""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tideline.jobs.dataset import (
    CUSTOMERS,
    OPPORTUNITIES,
    ORDERS,
    POSTINGS,
    RUN_AT,
    STATUS_EVENTS,
    Dataset,
)
from tideline.operators.skew import find_hot_keys
from tideline.streaming.append import append_stream
from tideline.streaming.dimension import VersionHistory
from tideline.streaming.exports import ExportIngest
from tideline.streaming.order_postings import OrderPostings
from tideline.streaming.replay import Replay, run_replays
from tideline.streaming.status_events import ArrivalWindows, DistinctEvents, OrderStatus


def stream_incremental_load(
    spark: SparkSession,
    data_dir: str,
    cursor: datetime = datetime(2025, 4, 1),
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Stream the status events after a cursor into the warehouse, with exactly-once semantics across restarts."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.plain_spec(STATUS_EVENTS)
    warehouse = dataset.warehouse()
    warehouse.target(spec).start_after(cursor)

    def build_writer(events: DataFrame, checkpoint: str) -> DataStreamWriter:
        return append_stream(events, warehouse.target(spec), checkpoint, run_at)

    run_replays(build_writer, Replay(dataset.source.scan(spec)))
    return warehouse.target(spec).read()


def stream_dedupe_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate status events to one row per source event, no matter how late the duplicates arrive."""
    dataset = Dataset(spark, data_dir)
    events = DistinctEvents(dataset.warehouse().table("ops", "distinct_status_events"))
    run_replays(events.writer, Replay(dataset.source_rows(STATUS_EVENTS)))
    return events.read()


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each order's current status, handling late and duplicate events."""
    dataset = Dataset(spark, data_dir)
    statuses = OrderStatus(dataset.warehouse().table("ops", "order_status"))
    run_replays(statuses.writer, Replay(dataset.source_rows(STATUS_EVENTS)))
    return statuses.read()


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each feed's row count, late arrivals and maximum lag in hourly event-time windows."""
    dataset = Dataset(spark, data_dir)
    windows = ArrivalWindows(dataset.warehouse().table("audit", "hourly_arrivals"))
    arrivals = dataset.source_rows(STATUS_EVENTS).select(
        "source_event_id", "occurred_at", "recorded_at"
    )
    run_replays(windows.writer, Replay(arrivals))
    return windows.read()


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a customer dimension from the warehouse and maintain validity intervals as versions arrive in any order."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.plain_spec(CUSTOMERS)
    history = VersionHistory(dataset.warehouse().table("ops", "customer_history"), spec)
    history.merge(dataset.loaded_rows(CUSTOMERS))
    run_replays(history.writer, Replay(dataset.source.scan(spec)))
    return history.read()


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CRM exports as they arrive, maintaining a current opportunities table and a quarantine table."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.spec(OPPORTUNITIES)
    warehouse = dataset.warehouse()
    ingest = ExportIngest(
        warehouse.table("crm", "current_opportunities"),
        warehouse.table("quarantine", spec.table_name),
        spec,
    )
    run_replays(ingest.writer, Replay(dataset.export_responses()))
    return ingest.read()


def stream_order_posting_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and ledger streams, and report orders with no matching posting within a week."""
    dataset = Dataset(spark, data_dir)
    orders = dataset.source_rows(ORDERS).select("order_id", "created_at")
    postings = dataset.source_rows(POSTINGS).select(
        "order_ref", "posting_id", "posted_at", "amount_doc", "created_at"
    )
    table = dataset.warehouse().table("erp", "order_postings")
    order_replay = Replay(orders, ascending="created_at")
    posting_replay = Replay(postings, ascending="created_at")

    @cache
    def get_stream_join() -> OrderPostings:
        return OrderPostings(
            table, hot_orders=find_hot_keys(posting_replay.arrived(), col("order_ref"))
        )

    run_replays(
        lambda *args: get_stream_join().writer(*args), order_replay, posting_replay
    )
    get_stream_join().close(orders)
    return get_stream_join().read()
