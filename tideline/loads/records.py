"""Ingestion of text records. Unlike database rows, some are expected to be invalid and are quarantined or skipped."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, from_json, inline_outer, isnotnull

from tideline.catalog import RUN_TIMESTAMP_COLUMN, TableSpec
from tideline.functions.columns import quote_identifiers
from tideline.functions.times import timestamp
from tideline.loads.append import UNCHECKED_LOAD_OPTIONS, LoadResult, prepare_rows
from tideline.operators.constraints import INVALID_COLUMNS
from tideline.operators.extract import with_run_timestamp
from tideline.operators.records import (
    DELIVERY_ORDER,
    select_accepted,
    select_rejected,
    validate_records,
    cast_records,
    get_valid_records,
)
from tideline.operators.skew import SkewAwareLookup
from tideline.operators.versions import get_latest_rows
from tideline.sinks.event_log import append_events, build_load_events
from tideline.sources.csv_files import parse_csv_records
from tideline.storage import materialize
from tideline.warehouse.base import Target
from tideline.warehouse.table import Table


def load_records(
    target: Target,
    quarantine: Table,
    records_df: DataFrame,
    spec: TableSpec,
    run_at: datetime,
) -> LoadResult:
    """Load text records described by ``spec`` into a target that has the same columns with lowercase names.

    Records that fail validation or lack a valid marker timestamp are quarantined, unless already there. Valid
    records after the cursor are deduplicated by key, keeping the last delivered, and appended.
    """
    cursor = target.make_ready(run_at)
    validated_df = validate_records(records_df, spec, marked_at=spec.marking_column)
    validated_df = materialize(
        validated_df.filter(
            isnotnull("reason") | (col("marked_at") > timestamp(cursor))
        )
    )
    rejected_df = select_rejected(validated_df)
    quarantine.append(
        rejected_df.join(quarantine.read(), rejected_df.columns, "left_anti")
        if quarantine.parts
        else rejected_df
    )
    return _append_versions(target, select_accepted(validated_df), run_at, after=cursor)


def replay_quarantine(
    target: Target, quarantine: Table, spec: TableSpec, run_at: datetime
) -> LoadResult:
    """Load quarantined records that are valid under a relaxed ``spec``, even if the cursor has passed them.

    The records stay in quarantine for auditing. Versions already in the target are skipped, so replay is idempotent.
    """
    target.make_ready(run_at)
    string_schema = ", ".join(
        f"{name} string" for name in quote_identifiers(spec.column_names)
    )
    records_df = quarantine.read().select(
        *DELIVERY_ORDER, inline_outer(array(from_json("record", string_schema)))
    )
    return _append_versions(
        target,
        get_valid_records(records_df, spec, marked_at=spec.marking_column),
        run_at,
    )


def import_files(
    table: Table,
    files_df: DataFrame,
    file_key: Sequence[str],
    spec: TableSpec,
    run_at: datetime,
) -> DataFrame:
    """Atomically import each CSV file in the ``body`` column, matching columns by header, and return a per-file report.

    A file is FAILED if it contains an invalid record or a duplicate key. The ``file_key`` columns are stored
    after the run timestamp column, and files that already have rows in the table are skipped.
    """
    columns = spec.in_lower_case().column_names
    keys = spec.in_lower_case().primary_keys or ["record_position"]
    records_df = materialize(
        cast_records(
            parse_csv_records(files_df.select(*file_key, "body"), spec.column_names),
            spec,
        )
    )
    key_stats_df = records_df.groupBy(*file_key, *quote_identifiers(keys)).agg(
        expr("count(*) AS records_received"),
        expr(f"count(*) > 1 OR bool_or({INVALID_COLUMNS} != '') AS failed"),
    )
    default_stats_df = files_df.selectExpr(
        *file_key, "0L AS records_received", "false AS failed"
    )
    grouped_by_file = default_stats_df.unionByName(key_stats_df.drop(*keys)).groupBy(
        *file_key
    )
    report_df = materialize(
        grouped_by_file.agg(
            expr("sum(records_received) AS records_received"),
            expr("IF(bool_or(failed), 'FAILED', 'SUCCESS') AS status"),
        )
    )
    excluded_files_df = report_df.filter("status = 'FAILED'").select(*file_key)
    if table.parts:
        excluded_files_df = excluded_files_df.union(
            table.read().select(*file_key)
        ).distinct()
    accepted_df = with_run_timestamp(
        SkewAwareLookup.stored(excluded_files_df, file_key).join(
            records_df, "left_anti"
        ),
        run_at,
    )
    table.append(
        accepted_df.select(
            *quote_identifiers([*columns, RUN_TIMESTAMP_COLUMN, *file_key])
        )
    )
    return report_df


def load_with_event_log(
    table: Table,
    log_folder: str,
    files_df: DataFrame,
    group_column: str,
    spec: TableSpec,
    run_at: datetime,
) -> None:
    """Append valid records from the CSV files in the ``body`` column and log one event per ``group_column`` value."""
    records_df = materialize(
        cast_records(
            parse_csv_records(files_df.select(group_column, "body"), spec.column_names),
            spec,
        )
    )
    valid_df = records_df.filter(f"{INVALID_COLUMNS} = ''").select(
        *quote_identifiers(spec.in_lower_case().column_names)
    )
    table.append(with_run_timestamp(valid_df, run_at))
    append_events(
        build_load_events(
            records_df, files_df.select(group_column), group_column, run_at
        ),
        log_folder,
    )


def _append_versions(
    target: Target, valid_df: DataFrame, run_at: datetime, after: datetime | None = None
) -> LoadResult:
    """Append the last delivered record for each new key. Rows are valid and unique, so load checks are skipped."""
    keys = target.spec.primary_keys
    # If the marker is part of the primary key, only target rows with a marker later than `after` can conflict.
    conflicts_after = after if target.spec.marking_column in keys else None
    options = replace(
        UNCHECKED_LOAD_OPTIONS,
        skip_known_keys=bool(keys)
        and target.highest_marker(conflicts_after) is not None,
    )
    return prepare_rows(
        target,
        get_latest_rows(valid_df, keys, DELIVERY_ORDER) if keys else valid_df,
        run_at,
        options,
    ).commit()
