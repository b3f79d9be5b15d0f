"""Data quality jobs that check source keys, values and markers before loading."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tideline.functions.columns import union_all
from tideline.functions.times import timestamp
from tideline.jobs.dataset import CUSTOMERS, ORDERS, POSTINGS, STATUS_EVENTS, Dataset
from tideline.operators import profiling
from tideline.operators.constraints import summarize_key_violations
from tideline.operators.extract import filter_after_cursor
from tideline.operators.records import ID, MODIFIED
from tideline.operators.sketches import KeyBloomFilter
from tideline.operators.status_events import EVENT_ID

ORDER_CATEGORIES = ("currency_code", "status", "sales_channel", "rep_id")


def check_primary_key(
    spark: SparkSession, data_dir: str, updated_after: datetime = datetime(2025, 3, 25)
) -> DataFrame:
    """Check four incoming batches for null keys, duplicate keys and keys that already exist in the warehouse."""
    dataset = Dataset(spark, data_dir)
    is_recent = col("updated_at") > timestamp(updated_after)
    checks = {
        "orders": (
            dataset.source_rows(ORDERS).filter(is_recent),
            ["order_id"],
            dataset.loaded_rows(ORDERS),
        ),
        "customers": (
            dataset.source_rows(CUSTOMERS).filter(is_recent),
            ["customer_id", "updated_at"],
            dataset.loaded_rows(CUSTOMERS),
        ),
        "postings": (dataset.source_rows(POSTINGS), ["posting_id"]),
        "accounts": (dataset.account_records([ID, MODIFIED]), [ID, MODIFIED]),
    }
    reports = [
        summarize_key_violations(*args).select(lit(name).alias("check_name"), "*")
        for name, args in checks.items()
    ]
    return union_all(reports).drop("offending_rows")


def key_presence_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each source order against a stored Bloom filter of loaded keys, so that few need an exact lookup."""
    dataset = Dataset(spark, data_dir)
    keys = ["order_id", "updated_at"]
    bloom_filter = KeyBloomFilter.of(dataset.loaded_rows(ORDERS), keys)
    filter_table = (
        dataset.warehouse()
        .table("statistics", "order_keys")
        .append(bloom_filter.blocks, notes={"blocks": bloom_filter.block_count})
    )
    return KeyBloomFilter(filter_table.read(), filter_table.notes["blocks"]).probe(
        dataset.source_rows(ORDERS).select(*keys), keys, "maybe_loaded"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and lengths of every declared source column to help size types and keys."""
    dataset = Dataset(spark, data_dir)
    return profiling.profile_columns(
        [(spec, dataset.source.scan(spec)) for spec in dataset.specs()]
    )


def marker_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate marker columns by ties and by how far out of order they are relative to the serial key."""
    dataset = Dataset(spark, data_dir)
    events = dataset.source_rows(STATUS_EVENTS)
    postings = dataset.source_rows(POSTINGS)
    candidates = [
        profiling.MarkerCandidates(
            STATUS_EVENTS.table_name, events, EVENT_ID, ["occurred_at", "recorded_at"]
        ),
        profiling.MarkerCandidates(
            POSTINGS.table_name, postings, "posting_id", ["posted_at", "created_at"]
        ),
    ]
    return profiling.evaluate_marker_candidates(candidates)


def event_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the status event ID sequence, which may indicate rows that were never committed or replicated."""
    gaps = profiling.find_serial_gaps(
        Dataset(spark, data_dir).source_rows(STATUS_EVENTS), EVENT_ID, "recorded_at"
    )
    return gaps.withColumnsRenamed(
        {"time_before": "recorded_before", "time_after": "recorded_after"}
    )


def delta_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare categorical columns of pending and loaded orders to detect new values and distribution drift."""
    dataset = Dataset(spark, data_dir)
    pending = filter_after_cursor(
        dataset.source_rows(ORDERS),
        dataset.plain_spec(ORDERS),
        dataset.stored_cursor(ORDERS),
    )
    return profiling.compute_value_drift(
        pending, dataset.loaded_rows(ORDERS), ORDER_CATEGORIES
    )
