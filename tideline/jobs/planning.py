"""Jobs that estimate and partition upcoming loads. None of them modifies a target or a cursor."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank

from tideline.functions.columns import union_all
from tideline.functions.times import EPOCH
from tideline.jobs.dataset import CUSTOMERS, ORDERS, POSTINGS, STATUS_EVENTS, Dataset
from tideline.operators.sketches import estimate_pending, compute_marker_statistics
from tideline.operators.skew import find_frequent_values
from tideline.plans.backlog import (
    BULK_THRESHOLD,
    with_load_mode,
    count_pending,
    count_rows,
    summarize_modes,
)
from tideline.plans.catch_up import plan_catch_up
from tideline.plans.slices import plan_balanced_slices

SAMPLE_CURSORS = (EPOCH, *(datetime(2025, month, 1) for month in range(1, 6)))

# The partition key that a load or join of each table would use.
SPLIT_KEYS = {
    STATUS_EVENTS: "order_id",
    ORDERS: "customer_id",
    CUSTOMERS: "customer_id",
    POSTINGS: "order_ref",
}


def delta_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of rows after the cursor for each ``erp`` and ``ops`` table."""
    dataset = Dataset(spark, data_dir)
    catalog = dataset.specs()
    cursors = dataset.cursors(catalog)
    return count_pending((spec, dataset.source, cursors[spec.id]) for spec in catalog)


def classify_load(
    spark: SparkSession, data_dir: str, bulk_threshold: int = BULK_THRESHOLD
) -> DataFrame:
    """Assign each table a load mode (skip, incremental or bulk) based on its backlog."""
    return with_load_mode(delta_count(spark, data_dir), bulk_threshold)


def load_mode_summary(
    spark: SparkSession, data_dir: str, bulk_threshold: int = BULK_THRESHOLD
) -> DataFrame:
    """Summarize each source's next run: tables per load mode and pending rows."""
    return summarize_modes(classify_load(spark, data_dir, bulk_threshold))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact source and warehouse row counts for each table, ranked by descending source row count."""
    dataset = Dataset(spark, data_dir)
    row_counts = count_rows(
        dataset.specs(),
        source_rows=dataset.source.scan,
        target_rows=dataset.target_rows,
    )
    # The unpartitioned window is safe because there is only one row per declared table.
    return row_counts.withColumn(
        "size_rank", rank().over(Window.orderBy(desc("source_rows")))
    )


def estimate_backlog(
    spark: SparkSession, data_dir: str, cursors: Sequence[datetime] = SAMPLE_CURSORS
) -> DataFrame:
    """Store a few kilobytes of statistics per source table and use them to estimate the backlog at each cursor."""
    dataset = Dataset(spark, data_dir)
    statistics = union_all(
        compute_marker_statistics(dataset.source.scan(spec), spec)
        for spec in dataset.specs()
    )
    return estimate_pending(
        dataset.publish(statistics, "statistics", "markers"), cursors
    )


def catch_up_runs(
    spark: SparkSession, data_dir: str, budget_divisor: int = 20
) -> DataFrame:
    """Plan the initial load of three tables as size-limited runs that keep rows with the same marker together."""
    markers = Dataset(spark, data_dir).markers([CUSTOMERS, POSTINGS, STATUS_EVENTS])
    return plan_catch_up(markers, EPOCH, budget_divisor)


def balanced_slice_bounds(
    spark: SparkSession, data_dir: str, num_slices: int = 32
) -> DataFrame:
    """Compute marker ranges with roughly equal row counts for a parallel extract of the status events."""
    dataset = Dataset(spark, data_dir)
    return plan_balanced_slices(
        dataset.source_rows(STATUS_EVENTS),
        dataset.plain_spec(STATUS_EVENTS),
        EPOCH,
        num_slices,
    )


def hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Find key values frequent enough to cause skew when a table is partitioned by that key."""
    dataset = Dataset(spark, data_dir)
    key_values = union_all(
        dataset.source_rows(table).selectExpr(
            f"'{table.table_name}' AS table_name",
            f"'{key}' AS column_name",
            f"{key} AS key_value",
        )
        for table, key in SPLIT_KEYS.items()
    )
    return find_frequent_values(
        key_values, "key_value", min_share, by=["table_name", "column_name"]
    ).drop("total_rows")
