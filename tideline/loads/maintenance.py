"""Deletes, archiving, rollback and compaction for Parquet targets. Only the affected parts are rewritten."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    input_file_name,
    lit,
    trunc,
)

from tideline.catalog import RUN_TIMESTAMP_COLUMN
from tideline.errors import VerificationError
from tideline.functions.columns import quote_identifiers, row_hash, union_all
from tideline.functions.times import EPOCH, ceil_div, timestamp
from tideline.loads.append import LoadOutcome, ProgressCallback, log_progress
from tideline.operators.cursors import StateRow, max_timestamp
from tideline.operators.ordered import with_row_number
from tideline.operators.skew import SkewAwareLookup
from tideline.session import get_shuffle_partitions
from tideline.warehouse.parquet import ParquetTarget, ParquetWarehouse
from tideline.warehouse.table import PART_LABEL_COLUMN, Part, Table, part_path_column

MAX_FILE_ROWS = 1_000_000

_MONTH_COLUMN = "month"


class RollbackResult(NamedTuple):
    runs: int
    rows: int


def delete_keys(
    target: ParquetTarget, keys_to_delete: SkewAwareLookup, notes: dict | None = None
) -> None:
    """Delete the rows matching ``keys_to_delete`` in a single commit. The cursor is unchanged."""
    affected_parts = _find_matching_parts(target.table, keys_to_delete)
    rewritten_parts = (
        [
            _restage(
                target,
                keys_to_delete.join(target.table.read(affected_parts), "left_anti"),
            )
        ]
        if affected_parts
        else []
    )
    if affected_parts or notes:
        target.change(add=rewritten_parts, remove=affected_parts, notes=notes)


def propagate_deletes(
    source_df: DataFrame,
    key: str,
    targets: Mapping[str, ParquetTarget],
    record: Table,
    progress: ProgressCallback = log_progress,
) -> Table:
    """Delete from all targets every ``key`` that exists in the first target but no longer in its source.

    Returns the audit table ``record`` with one new row per deleted key, holding ``last_loaded_at`` and a
    deleted-row count for each name in ``targets``. Audit rows are committed before the deletes and
    marked as applied afterwards, so the next run can complete an interrupted one.
    """
    record = _apply_deletes(key, targets, record, progress)
    key_dfs = [
        source_df.select(
            key, lit("").alias("side"), timestamp(None).alias(RUN_TIMESTAMP_COLUMN)
        )
    ]
    key_dfs += [
        target.read().select(key, lit(name).alias("side"), RUN_TIMESTAMP_COLUMN)
        for name, target in targets.items()
    ]
    key_stats_df = (
        union_all(key_dfs)
        .filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            *[count_if(col("side") == name).alias(name) for name in targets],
            F.max(RUN_TIMESTAMP_COLUMN).alias("last_loaded_at"),
            expr("bool_or(side = '') AS _at_source"),
        )
    )
    deleted_keys_df = key_stats_df.filter(
        ~col("_at_source") & (col(next(iter(targets))) > 0)
    ).drop("_at_source")
    return _apply_deletes(key, targets, record.append(deleted_keys_df), progress)


def archive_superseded(
    target: ParquetTarget,
    archive: Table,
    retention_date: datetime,
    progress: ProgressCallback = log_progress,
) -> Table:
    """Move row versions superseded on or before ``retention_date`` to ``archive`` and return the archive.

    The version current at that date is retained regardless of age, so later point-in-time queries are unaffected.
    Rows are archived before they are deleted, and the target tracks how many archive parts it has processed.
    """
    spec = target.spec
    entity_keys = [name for name in spec.primary_keys if name != spec.marking_column]
    _drop_archived(target, archive)
    versions_df = target.read()
    marker = spec.marker(versions_df)
    candidates_df = versions_df.filter(marker <= timestamp(retention_date))
    version_stats_df = candidates_df.groupBy(*quote_identifiers(entity_keys)).agg(
        F.max(marker).alias("_in_force"), expr("count(*) AS _versions")
    )
    effective_versions = SkewAwareLookup.stored(
        version_stats_df.filter("_versions > 1"), entity_keys
    )
    archive = archive.append(
        effective_versions.join(candidates_df)
        .filter(marker < col("_in_force"))
        .select(*quote_identifiers(versions_df.columns))
    )
    progress(LoadOutcome.COMMITTED, "archive")
    _drop_archived(target, archive)
    return archive


def rollback_runs(
    warehouse: ParquetWarehouse, target: ParquetTarget, since: datetime
) -> RollbackResult:
    """Delete the rows loaded by runs at or after ``since`` and rewind the cursor so they are reloaded.

    Parts written entirely by those runs are dropped from the next commit. Only parts that mix earlier
    and later runs, such as compacted ones, are rewritten.
    """
    table = target.table
    in_rollback_range = col(RUN_TIMESTAMP_COLUMN) >= timestamp(since)
    affected_parts = [part for part in table.parts if part.last_run >= since]
    mixed_parts = [part for part in affected_parts if part.first_run < since]
    result = RollbackResult(
        *table.read(affected_parts)
        .filter(in_rollback_range)
        .agg(count_distinct(RUN_TIMESTAMP_COLUMN), count(RUN_TIMESTAMP_COLUMN))
        .collect()[0]
    )
    rewritten_parts = (
        [_restage(target, table.read(mixed_parts).filter(~in_rollback_range))]
        if mixed_parts
        else []
    )
    remaining_parts = [
        *rewritten_parts,
        *(part for part in table.parts if part not in affected_parts),
    ]
    state = (target.state or StateRow.of(target.spec, None, None))._replace(
        highest_watermark=max_timestamp(*(part.last_marker for part in remaining_parts))
        or EPOCH,
        dw_run_timestamp=max_timestamp(*(part.last_run for part in remaining_parts)),
    )
    if affected_parts or state != target.state:
        warehouse.rewind(target, state, add=rewritten_parts, remove=affected_parts)
    return result


def compact_by_month(target: ParquetTarget, max_file_rows: int = MAX_FILE_ROWS) -> None:
    """Compact small appends into one part per marker month, using as few files as ``max_file_rows`` allows.

    Months with no new rows since their last compaction are skipped. Rows are numbered within each month
    and repartitioned by output file, so a large month is written in parallel and sorted by marker.
    The new files are committed only if their checksum matches that of the files they replace.
    """
    table = target.table
    uncompacted_parts = [
        part for part in table.parts if not (part.label or "").startswith(_MONTH_COLUMN)
    ]
    if not uncompacted_parts:
        return
    marker = target.spec.marker(table.read())
    month_label = concat(
        lit(_MONTH_COLUMN),
        coalesce(trunc(marker.cast("date"), "month").cast("string"), lit("-none")),
    )
    affected_months = {
        row[0]
        for row in table.read(uncompacted_parts)
        .select(month_label)
        .distinct()
        .collect()
    }
    old_parts = [
        *uncompacted_parts,
        *(part for part in table.parts if part.label in affected_months),
    ]

    labelled_df = table.read(old_parts).withColumns(
        {
            PART_LABEL_COLUMN: month_label,
            "_marker": marker,
            "_tie": row_hash(table.schema.names),
        }
    )
    repartitioned_df = (
        with_row_number(
            labelled_df, "_number", ["_marker", "_tie"], keys=[PART_LABEL_COLUMN]
        )
        .repartition(
            get_shuffle_partitions(table.spark),
            PART_LABEL_COLUMN,
            ceil_div(col("_number"), max_file_rows),
        )
        .sortWithinPartitions(PART_LABEL_COLUMN, "_number")
        .drop("_marker", "_tie", "_number")
    )
    new_parts = table.stage_labelled(repartitioned_df, marker, max_file_rows)
    _verify_same_rows(table, old_parts, new_parts)
    target.change(add=new_parts, remove=old_parts)


def summarize_monthly_layout(target: ParquetTarget) -> DataFrame:
    """Return the row, run and file counts and the marker range for each calendar month of the marker."""
    target_df = target.read()
    marker = target.spec.marker(target_df)
    with_file_df = target_df.select(
        marker.alias("marker"), RUN_TIMESTAMP_COLUMN, input_file_name().alias("file")
    )
    run_file_stats_df = with_file_df.groupBy(
        expr("trunc(date(marker), 'month') AS marker_month"),
        RUN_TIMESTAMP_COLUMN,
        "file",
    ).agg(
        expr("count(*) AS rows"),
        expr("min(marker) AS first_marker"),
        expr("max(marker) AS last_marker"),
    )
    return run_file_stats_df.groupBy("marker_month").agg(
        expr("sum(rows) AS row_count"),
        count_distinct(RUN_TIMESTAMP_COLUMN).alias("run_count"),
        expr("min(first_marker) AS first_marker"),
        expr("max(last_marker) AS last_marker"),
        count_distinct("file").alias("file_count"),
    )


def _find_matching_parts(table: Table, lookup: SkewAwareLookup) -> list[Part]:
    if not (table.parts and lookup.rows):
        return []
    # Include the row index so the join can use it to salt hot keys.
    keys_df = table.read().select(
        *quote_identifiers(lookup.keys),
        part_path_column().alias("_part"),
        "_metadata.row_index",
    )
    matched_paths = {
        row[0]
        for row in lookup.join(keys_df, "left_semi")
        .select("_part")
        .distinct()
        .collect()
    }
    return [
        part
        for part in table.parts
        if (table.relative(part) if table.owns(part) else "") in matched_paths
    ]


def _restage(target: ParquetTarget, df: DataFrame) -> Part:
    return target.table.stage(
        df.select(*quote_identifiers(target.table.schema.names)), target.spec.marker(df)
    )


def _apply_deletes(
    key: str,
    targets: Mapping[str, ParquetTarget],
    record: Table,
    progress: ProgressCallback,
) -> Table:
    pending_parts = record.parts[record.notes.get("applied_parts", 0) :]
    if not pending_parts:
        return record
    keys_to_delete = SkewAwareLookup.stored(
        record.read(pending_parts).select(key), [key]
    )
    for target in targets.values():
        delete_keys(target, keys_to_delete)
        progress(LoadOutcome.COMMITTED, str(target.spec.id))
    return record.commit(notes={"applied_parts": len(record.parts)})


def _drop_archived(target: ParquetTarget, archive: Table) -> None:
    pending_parts = archive.parts[target.table.notes.get("archived_parts", 0) :]
    if pending_parts:
        keys = target.spec.primary_keys
        keys_to_delete = SkewAwareLookup.stored(
            archive.read(pending_parts).select(*quote_identifiers(keys)), keys
        )
        delete_keys(
            target, keys_to_delete, notes={"archived_parts": len(archive.parts)}
        )


def _verify_same_rows(
    table: Table, old_parts: Sequence[Part], new_parts: Sequence[Part]
) -> None:
    checksum = row_hash(table.schema.names).cast("decimal(20,0)").alias("checksum")
    checksum_dfs = [
        table.read(parts).select(checksum, lit(sign).alias("sign"))
        for parts, sign in ((old_parts, 1), (new_parts, -1))
    ]
    if any(
        union_all(checksum_dfs)
        .selectExpr("sum(sign)", "sum(sign * checksum)")
        .collect()[0]
    ):
        raise VerificationError(
            f"the rewritten files of {table.path} do not hold the same rows"
        )
