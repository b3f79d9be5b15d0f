"""Maintenance jobs that delete, reload, roll back or archive warehouse rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tideline.catalog import RUN_TIMESTAMP_COLUMN, TABLE_KEY
from tideline.functions.columns import local_frame
from tideline.jobs.dataset import CUSTOMERS, ORDERS, RUN_AT, Dataset
from tideline.loads import maintenance
from tideline.loads.repair import reload_days
from tideline.operators.reconcile import reconcile_days
from tideline.plans.backlog import count_rows


def propagate_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete customers that no longer exist in the source, cascade to their orders, and return the audit log."""
    dataset = Dataset(spark, data_dir)
    specs = [
        dataset.plain_spec(table, dataset.loaded_rows(table))
        for table in (CUSTOMERS, ORDERS)
    ]
    warehouse = dataset.warehouse(specs)
    targets = dict(
        zip(["versions_deleted", "order_rows_deleted"], warehouse.targets(specs))
    )
    audit_table = warehouse.table("audit", "erased_customers")
    return maintenance.propagate_deletes(
        dataset.source_rows(CUSTOMERS), "customer_id", targets, audit_table
    ).read()


def repair_days(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Reconcile loaded customer versions with the source, reload only the mismatched days, and return the target."""
    dataset = Dataset(spark, data_dir)
    target = dataset.target(dataset.spec(CUSTOMERS))
    reconciliation = reconcile_days(
        dataset.source.scan(target.spec), target.read(), target.spec, "credit_limit_usd"
    )
    mismatched_days = [
        row.marker_date
        for row in reconciliation.filter("NOT same_content")
        .select("marker_date")
        .collect()
    ]
    reload_days(target, dataset.source, mismatched_days, run_at)
    return target.read()


def undo_runs(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 3, 15)
) -> DataFrame:
    """Roll back orders and customers to before a bad run, and rewind their cursors so the rows are reloaded."""
    dataset = Dataset(spark, data_dir)
    specs = [
        dataset.plain_spec(table, dataset.loaded_rows(table))
        for table in (ORDERS, CUSTOMERS)
    ]
    warehouse = dataset.warehouse(specs, with_state=True)
    targets = warehouse.targets(specs)
    rollback_stats = [
        (*target.spec.id, *maintenance.rollback_runs(warehouse, target, since))
        for target in targets
    ]
    rollback_stats = local_frame(
        spark,
        rollback_stats,
        "schema_name string, table_name string, runs_undone bigint, rows_removed bigint",
    )
    remaining_counts = count_rows(
        specs, rows_kept=lambda spec: warehouse.table(*spec.id).read()
    )
    report = rollback_stats.join(remaining_counts, TABLE_KEY).join(
        warehouse.state(), TABLE_KEY
    )
    return report.select(
        "table_name",
        "runs_undone",
        "rows_removed",
        "rows_kept",
        "highest_watermark",
        RUN_TIMESTAMP_COLUMN,
    )


def archive_old_versions(
    spark: SparkSession, data_dir: str, retention_date: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Archive customer versions superseded by ``retention_date``, and return all versions tagged with ``stored_in``."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.plain_spec(CUSTOMERS, dataset.loaded_rows(CUSTOMERS))
    warehouse = dataset.warehouse([spec])
    target = warehouse.target(spec)
    archive = maintenance.archive_superseded(
        target, warehouse.table("archive", spec.table_name), retention_date
    )
    return (
        target.read()
        .withColumn("stored_in", lit("LIVE"))
        .unionByName(archive.read().withColumn("stored_in", lit("ARCHIVE")))
    )
