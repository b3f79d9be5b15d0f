"""Jobs that monitor replication health over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideline.jobs.dataset import CUSTOMERS, ORDERS, STATUS_EVENTS, Dataset
from tideline.operators import monitoring
from tideline.operators.sketches import (
    build_daily_key_sketches,
    estimate_key_cardinality,
)
from tideline.operators.status_events import (
    compute_lag_percentiles,
    summarize_sla,
    filter_known_arrivals,
)


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild run history from the warehouse's run timestamps, with row counts, marker ranges and gaps between runs."""
    return monitoring.build_run_history(
        Dataset(spark, data_dir).markers([ORDERS, CUSTOMERS], loaded=True)
    )


def replication_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure replication lag from source change to warehouse load, per table and day."""
    return monitoring.compute_freshness(
        Dataset(spark, data_dir).markers([ORDERS, CUSTOMERS], loaded=True)
    )


def status_sla_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time to reach each status and the SLA breaches, by week and status."""
    return summarize_sla(Dataset(spark, data_dir).source_rows(STATUS_EVENTS))


def arrival_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag percentiles per feed, to help size the lookback window."""
    return compute_lag_percentiles(Dataset(spark, data_dir).source_rows(STATUS_EVENTS))


def arrival_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose event volume is far above or below the baseline for that hour of the week."""
    return monitoring.detect_volume_outliers(
        filter_known_arrivals(Dataset(spark, data_dir).source_rows(STATUS_EVENTS)),
        "recorded_at",
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of order and event keys, and estimate cumulative distinct counts from the sketches alone."""
    dataset = Dataset(spark, data_dir)
    key_cols = {"orders": "order_id", "events": "source_event_id"}
    sketches = build_daily_key_sketches(
        dataset.source_rows(STATUS_EVENTS), col("recorded_at"), key_cols
    )
    return estimate_key_cardinality(
        dataset.publish(sketches, "statistics", "daily_keys"), list(key_cols)
    )
