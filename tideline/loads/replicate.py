"""Catalog replication: validate the tables, create missing targets, then load every table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import closing
from datetime import datetime
from enum import StrEnum
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tideline.catalog import TABLE_KEY, TableId, TableSpec, specs_to_frame
from tideline.errors import CatalogMismatchError, ConfigurationError
from tideline.functions.columns import local_frame, union_all
from tideline.functions.times import EPOCH
from tideline.loads.append import (
    CHECKED_LOAD_OPTIONS,
    LoadOptions,
    LoadResult,
    LoadOutcome,
    PreparedLoad,
    ProgressCallback,
    log_progress,
    prepare_load,
    build_results_df,
)
from tideline.operators.cursors import StateRow, build_state_df
from tideline.operators.validation import validate_catalog
from tideline.plans.backlog import BULK_THRESHOLD, with_load_mode, count_pending
from tideline.session import map_concurrently
from tideline.sinks.event_log import EVENT_SCHEMA, append_events
from tideline.sources.base import Source
from tideline.warehouse.base import Target, Warehouse

# One source for all schemas, or one per schema name.
Sources = Source | Mapping[str, Source]

ACTION_SCHEMA = "schema_name string, table_name string, action string, column_count int, highest_watermark timestamp_ntz"


class ActionKind(StrEnum):
    SOURCE_MISSING = "SOURCE_MISSING"
    TABLE_CREATION = "TABLE_CREATION"
    WATERMARK_SYNC = "WATERMARK_SYNC"


class Action(NamedTuple):
    schema_name: str
    table_name: str
    action: ActionKind
    column_count: int | None = None
    highest_watermark: datetime | None = None


def replicate(
    catalog: Sequence[TableSpec],
    sources: Sources,
    warehouse: Warehouse,
    run_at: datetime,
    options: LoadOptions = CHECKED_LOAD_OPTIONS,
    live_columns: DataFrame | None = None,
    progress: ProgressCallback = log_progress,
    event_log: str | None = None,
) -> DataFrame:
    """Incrementally load every catalog table, schema by schema, and return one report row per table.

    A missing source table or column raises :class:`CatalogMismatchError` before any table in its schema is loaded.
    A rejected load raises :class:`LoadRejectedError`, and earlier tables stay committed. In both cases the next
    run resumes from the stored state. Pass ``live_columns`` to skip source and target schema introspection.
    """
    validations = _collect_by_table(
        validate_tables(catalog, sources, warehouse, live_columns)
    )
    valid_specs, errors = [], []
    for _, group in groupby(
        sorted(catalog, key=lambda spec: spec.id), key=lambda spec: spec.schema_name
    ):
        specs = list(group)
        if errors := [
            error
            for spec in specs
            for error in _list_validation_errors(spec, validations[spec.id])
        ]:
            break
        valid_specs += specs
    results = load_tables(
        warehouse.targets(valid_specs), sources, run_at, options, progress, event_log
    )
    if errors:
        raise CatalogMismatchError("; ".join(errors))
    created_flags = [
        (*table_id, not validation.target_exists)
        for table_id, validation in validations.items()
    ]
    created_flags = local_frame(
        warehouse.spark,
        created_flags,
        "schema_name string, table_name string, target_created boolean",
    )
    return created_flags.join(build_results_df(warehouse.spark, results), TABLE_KEY)


def load_tables(
    targets: Sequence[Target],
    sources: Sources,
    run_at: datetime,
    options: LoadOptions = CHECKED_LOAD_OPTIONS,
    progress: ProgressCallback = log_progress,
    event_log: str | None = None,
) -> list[LoadResult]:
    """Stage the tables concurrently and commit them sequentially in the given order.

    Each finished load, including a rejected one, is logged as a JSON line in the ``event_log`` folder.
    """

    def prepare(target: Target) -> PreparedLoad:
        return prepare_load(target, _get_source(sources, target.spec), run_at, options)

    if not targets:
        return []
    for target in targets:
        target.make_ready(run_at)
    spark, results = targets[0].spark, []
    try:
        with closing(map_concurrently(spark, prepare, targets)) as prepared_loads:
            for prepared in prepared_loads:
                progress(LoadOutcome.STAGED, str(prepared.target.spec.id))
                results.append(prepared.commit())
                results[-1].raise_if_refused()
                progress(LoadOutcome.COMMITTED, str(prepared.target.spec.id))
    finally:
        if event_log and results:
            append_events(
                local_frame(
                    spark, [result.as_event() for result in results], EVENT_SCHEMA
                ),
                event_log,
            )
    return results


def validate_tables(
    catalog: Sequence[TableSpec],
    sources: Sources,
    warehouse: Warehouse,
    live_columns: DataFrame | None = None,
) -> DataFrame:
    """Return the source, target and cursor validation results for each catalog table. Nothing is written."""
    if live_columns is None:
        specs_by_schema: dict[str, list[TableSpec]] = {}
        for spec in catalog:
            specs_by_schema.setdefault(spec.schema_name, []).append(spec)
        source_column_dfs = [
            _get_source(sources, specs[0]).live_columns(specs)
            for specs in specs_by_schema.values()
        ]
        live_columns = union_all([*source_column_dfs, warehouse.live_columns(catalog)])
    return validate_catalog(
        specs_to_frame(warehouse.spark, catalog), live_columns, warehouse.state()
    )


def plan_loads(
    catalog: Sequence[TableSpec],
    sources: Sources,
    warehouse: Warehouse,
    bulk_threshold: int = BULK_THRESHOLD,
) -> DataFrame:
    """Return each table's cursor, exact pending row count and load mode as a dry run. Nothing is written."""
    tables = [
        (t.spec, _get_source(sources, t.spec), t.starting_cursor())
        for t in warehouse.targets(catalog)
    ]
    return with_load_mode(count_pending(tables), bulk_threshold)


def bootstrap(
    catalog: Sequence[TableSpec],
    warehouse: Warehouse,
    validation_df: DataFrame,
    run_at: datetime,
) -> DataFrame:
    """Create missing targets, derive missing cursors from the loaded rows, and return the actions taken.

    A source that is missing a catalog table is probably the wrong database, so its entire schema is skipped.
    """
    validations = _collect_by_table(validation_df)
    actions = [
        Action(*spec.id, ActionKind.SOURCE_MISSING)
        for spec in catalog
        if not validations[spec.id].source_exists
    ]
    skipped_schemas = {action.schema_name for action in actions}
    state_rows = []
    for target in warehouse.targets(
        [spec for spec in catalog if spec.schema_name not in skipped_schemas]
    ):
        spec = target.spec
        if not validations[spec.id].target_exists and target.create():
            actions.append(
                Action(
                    *spec.id,
                    ActionKind.TABLE_CREATION,
                    column_count=len(spec.target_schema),
                )
            )
        if target.cursor is None:
            state_rows.append(StateRow.of(spec, target.starting_cursor(), run_at))
            actions.append(
                Action(
                    *spec.id,
                    ActionKind.WATERMARK_SYNC,
                    highest_watermark=state_rows[-1].highest_watermark,
                )
            )
    if state_rows:
        warehouse.upsert_state(build_state_df(warehouse.spark, state_rows))
    return local_frame(warehouse.spark, actions, ACTION_SCHEMA)


def sync_cursors(
    catalog: Sequence[TableSpec], warehouse: Warehouse, run_at: datetime
) -> None:
    """Advance each cursor to its target's maximum marker, which defaults to the epoch for an empty target."""
    state_rows = [
        StateRow.of(t.spec, t.highest_marker() or EPOCH, run_at)
        for t in warehouse.targets(catalog)
    ]
    warehouse.upsert_state(build_state_df(warehouse.spark, state_rows))


def _collect_by_table(validation_df: DataFrame) -> dict[TableId, Row]:
    return {
        TableId(row.schema_name, row.table_name): row for row in validation_df.collect()
    }


def _list_validation_errors(spec: TableSpec, validation: Row) -> list[str]:
    errors = []
    if not validation.source_exists:
        errors.append(f"the source has no table {spec.id}")
    elif not validation.source_passed:
        errors.append(f"the source of {spec.id} lacks {validation.source_missing}")
    if validation.target_exists and not validation.target_passed:
        errors.append(f"the target of {spec.id} lacks {validation.target_missing}")
    undeclared_columns = [
        name
        for name in (spec.marking_column, *spec.primary_keys)
        if name not in spec.column_names
    ]
    if undeclared_columns:
        errors.append(
            f"{spec.id} uses {','.join(undeclared_columns)} as marker or key without declaring it"
        )
    return errors


def _get_source(sources: Sources, spec: TableSpec) -> Source:
    if isinstance(sources, Source):
        return sources
    if spec.schema_name not in sources:
        raise ConfigurationError(
            f"no source is configured for the schema {spec.schema_name}"
        )
    return sources[spec.schema_name]
