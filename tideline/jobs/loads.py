"""Single-table load jobs, each using a strategy suited to its source's change pattern."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline_outer, struct

from tideline.catalog import RUN_TIMESTAMP_COLUMN, TABLE_KEY, ColumnSpec, TableSpec
from tideline.functions.times import timestamp
from tideline.jobs.dataset import (
    CUSTOMERS,
    ORDERS,
    POSTINGS,
    RUN_AT,
    STATUS_EVENTS,
    Dataset,
)
from tideline.loads.append import (
    UNCHECKED_LOAD_OPTIONS,
    LoadOptions,
    LoadResult,
    load_table,
    prepare_rows,
    reload_table,
    build_results_df,
)
from tideline.loads.merge import merge_snapshot, init_current_state
from tideline.loads.replicate import load_tables

EVENT_SCHEDULE = (
    datetime(2025, 2, 1, 2),
    datetime(2025, 3, 1, 2),
    datetime(2025, 4, 8, 14),
    datetime(2025, 4, 9, 2),
    datetime(2025, 5, 1, 2),
)


def incremental_load(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT, runs: int = 2
) -> DataFrame:
    """Atomically append new orders and advance their cursor. Reruns are idempotent."""
    dataset = Dataset(spark, data_dir)
    target = dataset.target(dataset.spec(ORDERS), with_state=True)
    for _ in range(runs):
        load_table(target, dataset.source, run_at)
    return target.read()


def lookback_load(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    lookback: timedelta = timedelta(hours=72),
    runs: int = 2,
) -> DataFrame:
    """Load orders with a lookback window to capture late-arriving rows and cursor ties without duplicates."""
    dataset = Dataset(spark, data_dir)
    target = dataset.target(dataset.spec(ORDERS), with_state=True)
    for _ in range(runs):
        load_table(target, dataset.source, run_at, LoadOptions(lookback=lookback))
    return target.read()


def version_history_load(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Load customer versions when their state row is missing, rebuilding the cursor from the target."""
    dataset = Dataset(spark, data_dir)
    target = dataset.target(dataset.spec(CUSTOMERS))
    load_table(target, dataset.source, run_at)
    return target.read()


def bulk_load(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the initial load of status events into a new target in bulk mode."""
    dataset = Dataset(spark, data_dir)
    target = dataset.target(dataset.spec(STATUS_EVENTS))
    load_table(target, dataset.source, run_at, LoadOptions(bulk_threshold=0))
    return target.read()


def bulk_append(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Append all ledger postings in one commit without a cursor or validation: the fastest path for trusted data."""
    dataset = Dataset(spark, data_dir)
    target = dataset.target(dataset.spec(POSTINGS))
    target.make_ready(run_at)
    prepare_rows(
        target, dataset.source.scan(target.spec), run_at, UNCHECKED_LOAD_OPTIONS
    ).commit()
    return target.read()


def snapshot_reload(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Fully refresh the orders target to recover missed rows, update stale values and apply deletes."""
    dataset = Dataset(spark, data_dir)
    target = dataset.target(dataset.spec(ORDERS), with_state=True)
    reload_table(target, dataset.source, run_at)
    return target.read()


def load_with_added_column(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Evolve the customer target's schema to add ``internal_note``, then load without backfilling existing rows."""
    dataset = Dataset(spark, data_dir)
    old_spec = dataset.plain_spec(CUSTOMERS)
    target = dataset.warehouse([old_spec]).target(
        old_spec.with_column(ColumnSpec("internal_note", "TEXT"))
    )
    target.widen()
    load_table(target, dataset.source, run_at, UNCHECKED_LOAD_OPTIONS)
    return target.read()


def keyless_load(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    first_run_until: datetime = datetime(1998, 1, 1),
) -> DataFrame:
    """Load ``lineitem``, which has no key and many marker ties, in three nightly runs, preserving source duplicates."""
    dataset = Dataset(spark, data_dir)
    line_items = dataset.table("lineitem")
    spec = TableSpec.like(line_items, "sales.lineitem", "l_shipdate")
    warehouse = dataset.warehouse()
    initial_snapshot = line_items.filter(
        spec.marker(line_items) <= timestamp(first_run_until)
    )
    for day_offset, snapshot in enumerate([initial_snapshot, line_items, line_items]):
        load_table(
            warehouse.target(spec),
            snapshot,
            run_at + timedelta(days=day_offset),
            UNCHECKED_LOAD_OPTIONS,
        )
    return warehouse.target(spec).read()


def scheduled_event_loads(
    spark: SparkSession, data_dir: str, schedule: Sequence[datetime] = EVENT_SCHEDULE
) -> DataFrame:
    """Load the status events available at each scheduled time, and report metrics per run.

    The cursor tracks arrival time, so ``backdated_rows`` (event time at or before the cursor) are still loaded.
    """
    dataset = Dataset(spark, data_dir)
    spec = dataset.plain_spec(STATUS_EVENTS)
    warehouse = dataset.warehouse()
    events = dataset.source.scan(spec)
    results = [
        load_table(
            warehouse.target(spec),
            events.filter(spec.marker(events) <= timestamp(run_at)),
            run_at,
            UNCHECKED_LOAD_OPTIONS,
        )
        for run_at in schedule
    ]
    counts_expr = array(*map(_run_row_counts, results)).alias("runs")
    counts_df = (
        warehouse.target(spec).read().agg(counts_expr).select(inline_outer("runs"))
    )
    return (
        build_results_df(spark, results)
        .join(counts_df, "run_at")
        .selectExpr(
            "run_at",
            "cursor_before",
            "rows_written AS rows_loaded",
            "backdated_rows",
            "load_mode",
            "cursor_after",
            "target_rows",
        )
    )


def load_metrics(
    spark: SparkSession,
    data_dir: str,
    cursor: datetime = datetime(2025, 3, 1),
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load every table into an empty target from the same starting cursor, and report metrics per load.

    Duration and throughput vary between runs, so they are only recorded in the warehouse table ``audit.loads``.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    targets = warehouse.targets(dataset.specs())
    for target in targets:
        target.start_after(cursor)
    results_df = build_results_df(
        spark, load_tables(targets, dataset.source, run_at, UNCHECKED_LOAD_OPTIONS)
    )
    audit_df = warehouse.table("audit", "loads").append(results_df).read()
    return audit_df.select(
        *TABLE_KEY,
        "rows_written",
        "batch_count",
        "first_marker",
        "last_marker",
        "bytes_written",
    )


def merge_orders(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Build a current-state table from the append-only orders, then merge in upserts and deletes from the source."""
    dataset = Dataset(spark, data_dir)
    table = dataset.warehouse().table("ops", "orders_current")
    table = init_current_state(
        table, dataset.loaded_rows(ORDERS), ["order_id"], "updated_at"
    )
    return merge_snapshot(
        table, dataset.source_rows(ORDERS), ["order_id"], "updated_at", run_at
    ).read()


def _run_row_counts(run: LoadResult) -> Column:
    """Build an aggregate struct of a run's backdated row count and the cumulative row count as of that run."""
    loaded_at = col(RUN_TIMESTAMP_COLUMN)
    run_at = timestamp(run.run_at)
    is_backdated = (loaded_at == run_at) & (
        col("occurred_at") <= timestamp(run.cursor_before)
    )
    return struct(
        run_at.alias("run_at"),
        count_if(is_backdated).alias("backdated_rows"),
        count_if(loaded_at <= run_at).alias("target_rows"),
    )
