"""Incremental load of a single table: read new rows, stage and validate them, and commit them with the cursor."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import IntegralType, StringType, StructType

from tideline.catalog import TableSpec
from tideline.errors import LoadRejectedError
from tideline.functions.columns import quote_identifiers, as_column, local_frame
from tideline.operators.constraints import (
    INVALID_COLUMNS,
    cast_unchecked,
    conform_to_schema,
    summarize_key_violations,
)
from tideline.operators.extract import (
    BATCH_SIZE,
    select_declared_columns,
    with_run_timestamp,
)
from tideline.operators.skew import is_broadcastable
from tideline.plans.backlog import BULK_THRESHOLD, LoadMode
from tideline.sinks.event_log import build_table_event
from tideline.sources.base import Source, as_source
from tideline.storage import FileSystem, new_folder
from tideline.warehouse.base import Target
from tideline.warehouse.table import Part, write_part

log = logging.getLogger(__name__)

RESULT_SCHEMA = (
    "schema_name string, table_name string, run_at timestamp_ntz, load_mode string, outcome string, "
    "cursor_before timestamp_ntz, cursor_after timestamp_ntz, pending_rows bigint, unfit_rows bigint, "
    "offending_rows bigint, rows_written bigint, batch_count bigint, bytes_written bigint, "
    "first_marker timestamp_ntz, last_marker timestamp_ntz, elapsed_seconds double, rows_per_second double"
)


class LoadOutcome(StrEnum):
    SKIPPED = "SKIPPED"
    STAGED = "STAGED"
    COMMITTED = "COMMITTED"
    REFUSED = "REFUSED"


# Called with the name of each unit of work when it is STAGED and when it is COMMITTED. Raising aborts the job.
ProgressCallback = Callable[[LoadOutcome, str], None]


def log_progress(outcome: LoadOutcome, unit: str) -> None:
    log.debug("%s: %s", unit, outcome.lower())


@dataclass(frozen=True)
class LoadOptions:
    """Load settings. ``lookback`` re-reads a window before the cursor to pick up late-arriving rows. Like
    ``skip_known_keys``, it skips keys that already exist in the target instead of rejecting the load.
    """

    check_values: bool = True
    check_key: bool = True
    skip_known_keys: bool = False
    lookback: timedelta = timedelta(0)
    bulk_threshold: int = BULK_THRESHOLD


CHECKED_LOAD_OPTIONS = LoadOptions()
UNCHECKED_LOAD_OPTIONS = LoadOptions(check_values=False, check_key=False)


@dataclass(frozen=True)
class LoadResult:
    schema_name: str
    table_name: str
    run_at: datetime
    cursor_before: datetime
    cursor_after: datetime
    load_mode: LoadMode = LoadMode.SKIP
    outcome: LoadOutcome = LoadOutcome.SKIPPED
    pending_rows: int = 0
    unfit_rows: int = 0
    offending_rows: int = 0
    refusal: str | None = None
    rows_written: int = 0
    bytes_written: int = 0
    first_marker: datetime | None = None
    last_marker: datetime | None = None
    elapsed_seconds: float = 0.0

    @property
    def batch_count(self) -> int:
        return -(-self.rows_written // BATCH_SIZE)

    @property
    def rows_per_second(self) -> float:
        return self.rows_written / self.elapsed_seconds if self.elapsed_seconds else 0.0

    def as_event(self) -> tuple:
        qualified_name = f"{self.schema_name}.{self.table_name}"
        return build_table_event(
            qualified_name,
            self.run_at,
            self.pending_rows,
            self.rows_written,
            self.refusal,
        )

    def raise_if_refused(self) -> LoadResult:
        if self.outcome == LoadOutcome.REFUSED:
            raise LoadRejectedError(
                f"{self.schema_name}.{self.table_name}: {self.refusal}"
            )
        return self


@dataclass(frozen=True)
class PreparedLoad:
    """A load that has been staged and validated but is not yet visible to readers."""

    target: Target
    result: LoadResult
    batch: Part | None = None
    overlaps: bool = False

    def commit(self, **kwargs) -> LoadResult:
        """Atomically commit the staged rows and advance the cursor, forwarding ``kwargs`` to the target's commit.

        A rejected or empty load is a no-op, with one exception: an empty load with ``overlaps`` set
        advances a cursor that lags behind the rows already loaded.
        """
        if self.result.outcome == LoadOutcome.SKIPPED and self.overlaps:
            if max_marker := self.target.highest_marker(after=self.target.cursor):
                self.target.commit(
                    None, self.target.raised_state(max_marker, self.result.run_at)
                )
            return replace(self.result, cursor_after=self.target.cursor)
        if self.result.outcome != LoadOutcome.STAGED:
            return self.result
        start_time = time.monotonic()
        target = self.target
        batch = self.batch
        # Derive the cursor from the written rows, since the source may have received more since it was read.
        state = target.raised_state(
            target.highest_marker(batch.last_marker) or batch.last_marker,
            self.result.run_at,
        )
        target.commit(batch, state, **kwargs)
        return _finalize_result(
            self.result, target, batch, time.monotonic() - start_time
        )


def load_table(
    target: Target,
    source: Source | DataFrame,
    run_at: datetime,
    options: LoadOptions = CHECKED_LOAD_OPTIONS,
) -> LoadResult:
    """Atomically append the source rows after the target's cursor and advance the cursor."""
    return prepare_load(target, source, run_at, options).commit()


def prepare_load(
    target: Target,
    source: Source | DataFrame,
    run_at: datetime,
    options: LoadOptions = CHECKED_LOAD_OPTIONS,
) -> PreparedLoad:
    """Read, stage and validate new rows as in :func:`load_table`, without committing them.

    Nothing is written if no rows are pending. A bulk load writes directly from the read tasks with no
    shuffle. An incremental load is small, so it is rebalanced first to keep a scan with thousands of
    tasks from producing thousands of small files.
    """
    start_time = time.monotonic()
    spec = target.spec
    source = as_source(source, target.spec)
    since = target.make_ready(run_at) - options.lookback
    pending_count = source.pending_rows(spec, since)
    mode = LoadMode.for_rows(pending_count, options.bulk_threshold)
    prepared = PreparedLoad(target, empty_load_result(target, run_at))
    if mode != LoadMode.SKIP:
        source_df = source.read_after(spec, since, bulk=mode == LoadMode.BULK)
        if mode == LoadMode.INCREMENTAL and source.is_repeatable:
            source_df = source_df.hint("rebalance")
        prepared = prepare_rows(target, source_df, run_at, options)
    result = replace(
        prepared.result,
        load_mode=mode,
        pending_rows=pending_count,
        elapsed_seconds=time.monotonic() - start_time,
    )
    return replace(prepared, result=result, overlaps=bool(options.lookback))


def prepare_rows(
    target: Target,
    rows: DataFrame,
    run_at: datetime,
    options: LoadOptions = CHECKED_LOAD_OPTIONS,
) -> PreparedLoad:
    """Stage and validate caller-supplied rows. Call ``target.make_ready`` first."""
    if options.skip_known_keys or options.lookback:
        return stage_and_validate(
            target,
            _drop_existing_keys(target, rows),
            run_at,
            options,
            against_target=False,
        )
    return stage_and_validate(target, rows, run_at, options, against_target=True)


def reload_table(
    target: Target,
    source: Source | DataFrame,
    run_at: datetime,
    options: LoadOptions = CHECKED_LOAD_OPTIONS,
) -> LoadResult:
    """Overwrite the target with a full extract, picking up missed inserts, updates and deletes.

    The overwrite is atomic for readers. The cursor advances to the maximum marker and never moves backwards.
    """
    start_time = time.monotonic()
    target.create()
    source_df = as_source(source, target.spec).scan(target.spec)
    prepared = stage_and_validate(
        target, source_df, run_at, options, against_target=False
    )
    if prepared.result.outcome == LoadOutcome.REFUSED:
        return prepared.result
    target.commit(
        prepared.batch,
        target.raised_state(prepared.batch.last_marker, run_at),
        replace=True,
    )
    return _finalize_result(
        prepared.result, target, prepared.batch, time.monotonic() - start_time
    )


def build_results_df(spark: SparkSession, results: Iterable[LoadResult]) -> DataFrame:
    """Return volume and throughput metrics with one row per load."""
    schema = StructType.fromDDL(RESULT_SCHEMA)
    return local_frame(
        spark,
        [[getattr(result, name) for name in schema.names] for result in results],
        schema,
    )


def stage_and_validate(
    target: Target,
    rows: DataFrame,
    run_at: datetime,
    options: LoadOptions,
    against_target: bool,
) -> PreparedLoad:
    """Stage the batch in one pass, validating values during the write and keys from the staged files."""
    spec = target.spec
    declared_df = select_declared_columns(rows, target.spec)
    metric_exprs = _key_range_aggregates(spec)
    if options.check_values:
        typed_df = conform_to_schema(declared_df, spec)
        metric_exprs |= {
            "unfit_rows": expr(f"count_if({INVALID_COLUMNS} != '')"),
            "example": F.max(INVALID_COLUMNS),
        }
    else:
        typed_df = cast_unchecked(declared_df, spec)
    batch, metrics = write_part(
        with_run_timestamp(typed_df, run_at),
        target.new_folder(),
        spec.marker(typed_df),
        [INVALID_COLUMNS],
        **metric_exprs,
    )

    invalid_count = metrics.get("unfit_rows", 0)
    violation_count = 0
    rejection_reason = None
    if invalid_count:
        rejection_reason = f"{invalid_count} rows do not fit their declaration, for example in {metrics['example']}"
    elif batch.rows and options.check_key and spec.primary_keys:
        violation_count = count_key_violations(
            target,
            batch,
            _read_overlapping_keys(target, batch, metrics) if against_target else None,
        )
        rejection_reason = (
            f"{violation_count} rows break the key ({', '.join(spec.primary_keys)})"
            if violation_count
            else None
        )
    result = replace(
        empty_load_result(target, run_at),
        load_mode=LoadMode.for_rows(batch.rows, options.bulk_threshold),
        outcome=(
            LoadOutcome.REFUSED
            if rejection_reason
            else LoadOutcome.STAGED if batch.rows else LoadOutcome.SKIPPED
        ),
        pending_rows=batch.rows,
        unfit_rows=invalid_count,
        offending_rows=violation_count,
        refusal=rejection_reason,
    )
    if rejection_reason:
        log.warning("%s was refused: %s", spec.id, rejection_reason)
    return PreparedLoad(target, result, batch)


def count_key_violations(
    target: Target, batch: Part, existing_keys_df: DataFrame | None
) -> int:
    """Count the staged rows whose primary key is null, duplicated, or present in ``existing_keys_df``.

    If the staged batch is small enough, it is broadcast to prefilter the existing keys so only matches are shuffled.
    """
    keys = list(target.spec.primary_keys)
    staged_keys_df = (
        target.spark.read.schema(target.spec.target_schema)
        .parquet(batch.folder)
        .select(*quote_identifiers(keys))
    )
    if existing_keys_df is not None and is_broadcastable(
        target.spark, batch.folder, batch.rows
    ):
        existing_keys_df = existing_keys_df.join(
            broadcast(staged_keys_df), keys, "left_semi"
        )
    return (
        summarize_key_violations(staged_keys_df, keys, existing_keys_df)
        .select("offending_rows")
        .collect()[0][0]
    )


def _drop_existing_keys(target: Target, rows: DataFrame) -> DataFrame:
    spec = target.spec
    if not spec.primary_keys:
        raise LoadRejectedError(
            f"{spec.id} has no key by which to recognise rows that it already holds"
        )
    scratch_part, metrics = write_part(
        rows,
        new_folder(target.spark, "scratch"),
        spec.marker(rows),
        **_key_range_aggregates(spec),
    )
    incoming_df = target.spark.read.schema(rows.schema).parquet(scratch_part.folder)
    existing_keys_df = _read_overlapping_keys(target, scratch_part, metrics)
    return (
        incoming_df
        if existing_keys_df is None
        else incoming_df.join(existing_keys_df, list(spec.primary_keys), "left_anti")
    )


def _key_range_aggregates(spec: TableSpec) -> dict[str, Column]:
    """Return min/max aggregates for the leading key column if its type supports data skipping."""
    key_type = (
        spec.source_schema[spec.primary_keys[0]].dataType if spec.primary_keys else None
    )
    if not isinstance(key_type, (IntegralType, StringType)):
        return {}
    leading_key = as_column(spec.primary_keys[0]).try_cast(key_type)
    return {"lowest_key": F.min(leading_key), "highest_key": F.max(leading_key)}


def _read_overlapping_keys(
    target: Target, batch: Part, metrics: dict
) -> DataFrame | None:
    has_range = metrics.get("lowest_key") is not None
    return target.rivals(
        batch, (metrics["lowest_key"], metrics["highest_key"]) if has_range else None
    )


def empty_load_result(target: Target, run_at: datetime) -> LoadResult:
    cursor = target.starting_cursor()
    return LoadResult(*target.spec.id, run_at, cursor, cursor)


def _finalize_result(
    result: LoadResult, target: Target, batch: Part, seconds: float
) -> LoadResult:
    result = replace(
        result,
        outcome=LoadOutcome.COMMITTED,
        cursor_after=target.starting_cursor(),
        rows_written=batch.rows,
        bytes_written=(
            FileSystem(target.spark, batch.folder).size(batch.folder)
            if batch.rows
            else 0
        ),
        first_marker=batch.first_marker,
        last_marker=batch.last_marker,
        elapsed_seconds=result.elapsed_seconds + seconds,
    )
    log.info(
        "%s: %d rows in %.1f s, cursor at %s",
        target.spec.id,
        batch.rows,
        result.elapsed_seconds,
        target.cursor,
    )
    return result
