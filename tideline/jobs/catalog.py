"""Catalog-wide jobs: validation, target and cursor initialization, and replication."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tideline.catalog import TABLE_KEY, specs_from_frame
from tideline.functions.columns import union_all
from tideline.functions.times import timestamp
from tideline.jobs.dataset import RUN_AT, Dataset
from tideline.loads.replicate import bootstrap, replicate, sync_cursors
from tideline.operators import validation
from tideline.operators.cursors import lookup_cursors, derive_state_row
from tideline.plans.backlog import count_rows


def replicate_catalog(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Validate and load every ``erp`` and ``ops`` table, and report the persisted row counts and cursors."""
    dataset = Dataset(spark, data_dir)
    specs = dataset.specs()
    warehouse = dataset.warehouse(specs, with_state=True)
    report = replicate(
        specs, dataset.source, warehouse, run_at, live_columns=dataset.live_columns()
    )
    row_counts = count_rows(
        specs, target_rows=lambda spec: warehouse.table(*spec.id).read()
    )
    return report.join(
        lookup_cursors(row_counts, warehouse.state()), TABLE_KEY
    ).selectExpr(
        *TABLE_KEY,
        "target_created",
        "cursor_before",
        "pending_rows AS egress_volume",
        "load_mode",
        "target_rows",
        "highest_watermark AS cursor_after",
    )


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source, target and cursor of each declared table, and report any missing columns."""
    dataset = Dataset(spark, data_dir)
    return validation.validate_catalog(
        dataset.catalog(), dataset.live_columns(), dataset.state()
    )


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the declared columns missing from a source or target, to plan schema migrations."""
    dataset = Dataset(spark, data_dir)
    return validation.find_missing_columns(dataset.catalog(), dataset.live_columns())


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every live column with its type in catalog notation, for use in table declarations."""
    return validation.describe_columns(Dataset(spark, data_dir).live_columns())


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source-to-target drift in columns, types or nullability that name-based validation misses."""
    return validation.detect_schema_drift(Dataset(spark, data_dir).live_columns())


def check_catalog_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the declarations that would make a load fail or silently lose rows."""
    dataset = Dataset(spark, data_dir)
    return validation.find_declaration_errors(dataset.catalog(), dataset.state())


def bootstrap_targets(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Create missing targets, derive missing cursors, and report which actions were applied or rejected."""
    dataset = Dataset(spark, data_dir)
    specs = specs_from_frame(dataset.catalog())
    existing_ids = (
        dataset.live_columns()
        .filter("side = 'target'")
        .select("table_schema", "table_name")
        .distinct()
        .collect()
    )
    warehouse = dataset.warehouse(
        [spec for spec in specs if spec.id in existing_ids], with_state=True
    )
    validation_results = validation.validate_catalog(
        dataset.catalog(), dataset.live_columns(), warehouse.state()
    )
    return bootstrap(specs, warehouse, validation_results, run_at)


def watermark_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each declared table's stored cursor, including tables that have none."""
    dataset = Dataset(spark, data_dir)
    return lookup_cursors(
        dataset.catalog().select(*TABLE_KEY, "marking_column"), dataset.state()
    )


def watermark_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high watermark and latest run timestamp from the rows of each non-empty target."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        derive_state_row(dataset.target_rows(spec), spec) for spec in dataset.specs()
    )


def watermark_upsert(
    spark: SparkSession,
    data_dir: str,
    before: datetime = datetime(2025, 3, 20),
    run_at: datetime = datetime(2025, 4, 15, 2),
) -> DataFrame:
    """Upsert each source's max marker ``before`` a cutoff as its cursor, and return the state. Cursors only advance."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(with_state=True)
    sources = [(spec, dataset.source.scan(spec)) for spec in dataset.specs()]
    updates = [
        derive_state_row(df.filter(spec.marker(df) < timestamp(before)), spec, run_at)
        for spec, df in sources
    ]
    warehouse.upsert_state(union_all(updates))
    return warehouse.state()


def watermark_sync(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Sync each declared table's cursor with its target's rows, and return the full state table."""
    dataset = Dataset(spark, data_dir)
    specs = specs_from_frame(dataset.catalog())
    warehouse = dataset.warehouse(specs, with_state=True)
    sync_cursors(specs, warehouse, run_at)
    return warehouse.state()
