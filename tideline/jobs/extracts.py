"""Jobs that extract source rows without loading them into a target."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tideline.catalog import TableSpec
from tideline.functions.times import EPOCH
from tideline.jobs.dataset import (
    CUSTOMERS,
    ORDERS,
    POSTINGS,
    RUN_AT,
    STATUS_EVENTS,
    Dataset,
)
from tideline.operators import extract as steps
from tideline.plans.slices import TimeSlices
from tideline.sinks.csv_files import ExportFolder
from tideline.sinks.slices import write_slices
from tideline.storage import new_folder


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the full customer source table, including rows and columns that are not replicated."""
    return Dataset(spark, data_dir).source_rows(CUSTOMERS)


def project_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the declared customer columns, as a load does, which excludes internal notes."""
    dataset = Dataset(spark, data_dir)
    return steps.select_declared_columns(
        dataset.source_rows(CUSTOMERS), dataset.spec(CUSTOMERS)
    )


def stamp_run(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Set the run timestamp on the ledger postings, overwriting the source's own value."""
    return steps.with_run_timestamp(
        Dataset(spark, data_dir).source_rows(POSTINGS), run_at
    )


def after_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next incremental load: orders strictly after the stored cursor."""
    dataset = Dataset(spark, data_dir)
    return dataset.source.read_after(
        dataset.spec(ORDERS), dataset.stored_cursor(ORDERS)
    )


def snapshot_extract(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Extract a full ``events`` snapshot with the run timestamp, including rows that any cursor filter would skip."""
    events = Dataset(spark, data_dir).table("events")
    spec = TableSpec.like(
        events.select("ts", "event_id", "event_type", "props", "value"),
        "web.events",
        "ts",
    )
    return steps.extract(events, spec, run_at)


def incremental_extract(
    spark: SparkSession,
    data_dir: str,
    cursor: datetime = datetime(2025, 2, 1),
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Extract status events after a cursor with the run timestamp, numbered and batched deterministically by marker."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.plain_spec(STATUS_EVENTS)
    return steps.with_batch_numbers(
        steps.extract(dataset.source_rows(STATUS_EVENTS), spec, run_at, cursor), spec
    )


def bulk_extract(
    spark: SparkSession,
    data_dir: str,
    cursor: datetime = EPOCH,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Extract status events after a cursor with the run timestamp, unsorted to avoid a shuffle at any volume."""
    dataset = Dataset(spark, data_dir)
    return steps.with_run_timestamp(
        dataset.source.read_after(dataset.spec(STATUS_EVENTS), cursor, bulk=True),
        run_at,
    )


def range_extract(
    spark: SparkSession,
    data_dir: str,
    cursor: datetime = datetime(2025, 4, 1),
    width: timedelta = timedelta(hours=6),
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Write pending status events to one folder per time slice, and return the validated manifest."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.plain_spec(STATUS_EVENTS)
    events = steps.extract(dataset.source_rows(STATUS_EVENTS), spec, run_at)
    return write_slices(
        events, spec, TimeSlices(cursor, width), new_folder(spark, "slices")
    )


def csv_export(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    job_id: str = "1",
    export_root: str | None = None,
) -> DataFrame:
    """Export pending orders as CSV files in a dated folder, and read them back."""
    dataset = Dataset(spark, data_dir)
    orders = steps.extract(
        dataset.source_rows(ORDERS),
        dataset.plain_spec(ORDERS),
        run_at,
        dataset.stored_cursor(ORDERS),
    )
    folder = ExportFolder(
        spark,
        export_root or new_folder(spark, "exports"),
        run_at.date(),
        ORDERS.table_name,
    )
    folder.export(orders, job_id)
    return folder.read_export(job_id, orders.schema)
