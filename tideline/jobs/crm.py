"""Jobs that process captured CRM responses: paginated JSON for accounts and CSV exports for opportunities."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, expr, lit

from tideline.catalog import TableId
from tideline.functions.columns import evaluate_once, union_all
from tideline.functions.times import parse_instant, timestamp
from tideline.jobs.dataset import ACCOUNTS, OPPORTUNITIES, RUN_AT, Dataset
from tideline.loads.records import (
    import_files,
    load_records,
    load_with_event_log,
    replay_quarantine,
)
from tideline.operators.constraints import summarize_column_violations
from tideline.operators.records import (
    CREATED,
    MODIFIED,
    get_active_objects,
    cast_records,
)
from tideline.plans.backlog import load_mode
from tideline.session import map_concurrently
from tideline.sinks.csv_files import ExportFolder
from tideline.sinks.event_log import read_events
from tideline.sources.crm_exports import (
    FILE_KEY,
    audit_jobs,
    export_files,
    get_complete_job_files,
)
from tideline.sources.crm_pages import (
    audit_pagination,
    get_complete_query_pages,
    explode_page_records,
)
from tideline.sources.crm_pulls import build_marker_range_filter, build_soql_query
from tideline.sources.crm_replay import replay_exports, replay_queries
from tideline.sources.csv_files import parse_csv_records
from tideline.storage import new_folder

log = logging.getLogger(__name__)


def crm_query_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed account records modified after the cursor, using only fully paginated queries."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.spec(ACCOUNTS)
    records = explode_page_records(
        get_complete_query_pages(dataset.query_responses(), spec.column_names),
        ["query_id", "page_number"],
    )
    changed_df = cast_records(records, spec, modified_at=MODIFIED).filter(
        col("modified_at") > timestamp(dataset.stored_cursor(ACCOUNTS))
    )
    return changed_df.select(
        "query_id",
        "page_number",
        "record_position",
        *spec.in_lower_case().column_names,
        "modified_at",
    )


def crm_account_load(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Load account versions from complete queries, quarantine invalid records, and return the target."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.spec(ACCOUNTS)
    warehouse = dataset.warehouse(with_state=True)
    records = explode_page_records(
        get_complete_query_pages(dataset.query_responses(), spec.column_names)
    )
    target = warehouse.target(spec.in_lower_case())
    load_records(
        target, warehouse.table("quarantine", spec.table_name), records, spec, run_at
    )
    return target.read()


def crm_bulk_extract(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    export_root: str | None = None,
) -> DataFrame:
    """Land files from complete export jobs in dated folders, and read them back as one DataFrame of strings."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.spec(OPPORTUNITIES)
    folder = ExportFolder(
        spark,
        export_root or new_folder(spark, "exports"),
        run_at.date(),
        spec.table_name,
    )
    folder.land(get_complete_job_files(dataset.export_responses()))
    records = parse_csv_records(folder.landed(), spec.column_names).drop(
        "record_position"
    )
    return records.toDF("export_dir", *spec.in_lower_case().column_names)


def crm_opportunity_load(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Load new opportunities from complete export jobs, quarantine invalid records, and return the target."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.spec(OPPORTUNITIES)
    warehouse = dataset.warehouse(with_state=True)
    records = parse_csv_records(
        get_complete_job_files(dataset.export_responses()).select(
            "response_id", "body"
        ),
        spec.column_names,
    )
    target = warehouse.target(spec.in_lower_case())
    load_records(
        target, warehouse.table("quarantine", spec.table_name), records, spec, run_at
    )
    return target.read()


def crm_live_extract(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    export_root: str | None = None,
) -> DataFrame:
    """Replay every captured pull through the live client, and return the typed records after each object's cursor.

    Files from successful exports are landed in dated folders. Failed pulls and their failure reasons are written
    as Parquet to ``failed_pulls/<run time>`` under the same root.
    """
    dataset = Dataset(spark, data_dir)
    root = export_root or new_folder(spark, "exports")
    replay_fns = {
        ACCOUNTS: partial(replay_queries, responses=dataset.query_responses()),
        OPPORTUNITIES: partial(replay_exports, responses=dataset.export_responses()),
    }

    def extract_table(table: TableId) -> tuple[DataFrame, DataFrame]:
        spec = dataset.spec(table)
        cursor = dataset.stored_cursor(table)
        table_col = lit(table.table_name).alias("table_name")
        pulls = replay_fns[table](
            dataset.control_calls(table),
            soql=build_soql_query(spec, build_marker_range_filter(spec, cursor)),
        )
        if pulls.bulk:
            ExportFolder(spark, root, run_at.date(), spec.table_name).land(
                pulls.files()
            )
        typed_df = cast_records(
            pulls.records(spec.column_names), spec, marker_at=spec.marking_column
        )
        metadata_cols = [
            table_col,
            "pull_id",
            "part_number",
            "record_position",
            "marker_at",
            "waited_seconds",
        ]
        pending_df = typed_df.filter(col("marker_at") > timestamp(cursor)).select(
            *metadata_cols, *spec.in_lower_case().column_names
        )
        return pending_df, pulls.outcomes().filter("failure IS NOT NULL").select(
            table_col, "*"
        )

    (accounts, opportunities), failures = zip(
        *map_concurrently(spark, extract_table, replay_fns)
    )
    report_path = f"{root}/failed_pulls/{run_at:%Y%m%dT%H%M%S}"
    union_all(failures).write.mode("ignore").parquet(report_path)
    log.info("failed pulls are listed in %s", report_path)
    common_cols = [name for name in accounts.columns if name in opportunities.columns]
    reordered_df = accounts.select(*dict.fromkeys([*common_cols, *accounts.columns]))
    return reordered_df.unionByName(opportunities, allowMissingColumns=True)


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    columns_to_widen: Sequence[str] = ("Name",),
) -> DataFrame:
    """Load all opportunities, remove the given columns' length limits, and replay quarantined records a day later."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.spec(OPPORTUNITIES)
    warehouse = dataset.warehouse()
    quarantine = warehouse.table("quarantine", spec.table_name)
    records = dataset.opportunity_records(spec.column_names)
    load_records(
        warehouse.target(spec.in_lower_case()), quarantine, records, spec, run_at
    )

    widened_spec = spec.with_unbounded_text(columns_to_widen)
    target = warehouse.target(widened_spec.in_lower_case())
    replay_quarantine(
        target, quarantine.refreshed(), widened_spec, run_at + timedelta(days=1)
    )
    return target.read()


def csv_import(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Import each export file atomically, mapping columns by header name, and report the totals written per file."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.spec(OPPORTUNITIES)
    table = dataset.warehouse().table(spec.schema_name, spec.table_name.lower())
    report = import_files(
        table, export_files(dataset.export_responses()), FILE_KEY, spec, run_at
    )
    file_totals = (
        table.refreshed()
        .read()
        .groupBy(*FILE_KEY)
        .agg(
            expr("count(*) AS records_written"),
            expr("sum(CAST(amount AS DECIMAL(38, 2))) AS amount_written"),
        )
    )
    return report.join(file_totals, FILE_KEY, "left").fillna(0)


def load_event_log(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Load valid opportunities, log one JSON line per export job, and return the persisted log."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.spec(OPPORTUNITIES)
    warehouse = dataset.warehouse()
    log_folder = f"{warehouse.root}/events"
    load_with_event_log(
        warehouse.table(*spec.id),
        log_folder,
        export_files(dataset.export_responses()),
        "job_id",
        spec,
        run_at,
    )
    return read_events(spark, log_folder)


def cast_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every opportunity record to its declared types, and flag invalid values."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.spec(OPPORTUNITIES)
    return cast_records(dataset.opportunity_records(spec.column_names), spec)


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nullability, length and type violations for every declared CRM column."""
    dataset = Dataset(spark, data_dir)
    sources = [
        (dataset.spec(ACCOUNTS), dataset.account_records),
        (dataset.spec(OPPORTUNITIES), dataset.opportunity_records),
    ]
    return union_all(
        summarize_column_violations(read_records(spec.column_names), spec).select(
            lit(spec.table_name).alias("table_name"), "*"
        )
        for spec, read_records in sources
    )


def crm_delta_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and pending records per CRM object, to choose between a paginated query and a bulk export."""
    dataset = Dataset(spark, data_dir)

    def count_records(table: TableId, records: DataFrame, marker_col: str) -> DataFrame:
        return evaluate_once(records, {"marked_at": parse_instant(marker_col)}).agg(
            *[lit(value).alias(name) for name, value in table._asdict().items()],
            expr("count(*) AS records_count"),
            count_if(col("marked_at") > timestamp(dataset.stored_cursor(table))).alias(
                "egress_volume"
            ),
            expr("count_if(marked_at IS NULL) AS without_instant"),
        )

    account_counts = count_records(
        ACCOUNTS, dataset.account_records([MODIFIED]), MODIFIED
    )
    opportunity_counts = count_records(
        OPPORTUNITIES, dataset.opportunity_records([CREATED]), CREATED
    )
    return account_counts.unionByName(opportunity_counts).select(
        "*", load_mode("egress_volume")
    )


def crm_current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate account versions into a table of active accounts, applying soft deletes."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.spec(ACCOUNTS)
    records = dataset.account_records(spec.column_names)
    active_df = get_active_objects(
        records,
        spec,
        spec.in_lower_case().column_names,
        versions=count_distinct("modified_at"),
    )
    return dataset.publish(active_df, "crm", "live_accounts")


def crm_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify export jobs that need a retry, and report throttling per job."""
    return audit_jobs(Dataset(spark, data_dir).export_responses())


def crm_page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each query's pagination from the first page to detect truncation, cycles and missing records."""
    return audit_pagination(Dataset(spark, data_dir).query_responses())
