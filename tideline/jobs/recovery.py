"""Fault-injection jobs that test recovery by interrupting or rejecting real loads at critical points."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, raise_error, when

from tideline.catalog import RUN_TIMESTAMP_COLUMN, TABLE_KEY, TableId, TableSpec
from tideline.functions.columns import as_column
from tideline.functions.times import EPOCH, timestamp
from tideline.jobs.dataset import (
    FX_RATES,
    ORDERS,
    POSTINGS,
    RUN_AT,
    STATUS_EVENTS,
    Dataset,
)
from tideline.loads.append import (
    UNCHECKED_LOAD_OPTIONS,
    LoadOptions,
    LoadResult,
    LoadOutcome,
    ProgressCallback,
    load_table,
    build_results_df,
)
from tideline.loads.backfill import backfill
from tideline.loads.replicate import load_tables
from tideline.operators.cursors import lookup_cursors
from tideline.plans.backlog import count_rows
from tideline.plans.slices import TimeSlices
from tideline.session import map_concurrently
from tideline.sources.base import FrameSource, Source
from tideline.warehouse.base import Target

RESTART_AFTER = timedelta(hours=1)


class SimulatedCrash(Exception):
    """Raised to simulate a crash by aborting a run before any further step executes."""


def crash_at(outcome: LoadOutcome, occurrence: int = 1) -> ProgressCallback:
    """Return a progress callback that raises ``SimulatedCrash`` when the n-th unit of work reaches ``outcome``."""
    counter = count(1)

    def on_progress(current_outcome: LoadOutcome, unit: str) -> None:
        if current_outcome == outcome and next(counter) == occurrence:
            raise SimulatedCrash(unit)

    return on_progress


class FailingSource(FrameSource):
    """A source that fails the task writing one table's latest row. Other tasks may already have written output."""

    CAUSE = "the drill stopped this write"

    # Avoid a shuffle between the read and the write, or the job would fail before the write starts.
    is_repeatable = False

    def __init__(
        self, source: Source, catalog: Sequence[TableSpec], failing_table: TableId
    ):
        super().__init__(source.spark, {spec.id: source.scan(spec) for spec in catalog})
        self._fatal = failing_table

    def read_after(
        self,
        spec: TableSpec,
        cursor: datetime,
        bulk: bool = False,
        until: datetime | None = None,
    ) -> DataFrame:
        df = super().read_after(spec, cursor, bulk, until)
        if spec.id != self._fatal:
            return df
        marker = spec.marker(df)
        col_name = spec.marking_column
        is_latest = marker == timestamp(df.agg(F.max(marker)).first()[0])
        return df.withColumn(
            col_name,
            when(is_latest, raise_error(self.CAUSE)).otherwise(as_column(col_name)),
        )

    def count_after(self, spec: TableSpec, cursor: datetime) -> DataFrame:
        return super().read_after(spec, cursor).selectExpr("count(*) AS egress_volume")


def load_crash_recovery(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Load the postings exactly once despite one crash just before the commit and another just after it."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.plain_spec(POSTINGS)
    warehouse = dataset.warehouse(with_state=True)
    for attempt, outcome in enumerate([LoadOutcome.STAGED, LoadOutcome.COMMITTED]):
        with suppress(SimulatedCrash):
            load_tables(
                warehouse.targets([spec]),
                dataset.source,
                run_at + attempt * RESTART_AFTER,
                UNCHECKED_LOAD_OPTIONS,
                crash_at(outcome),
            )
    target = warehouse.target(spec)
    load_table(
        target, dataset.source, run_at + 2 * RESTART_AFTER, UNCHECKED_LOAD_OPTIONS
    )
    return target.read()


def replicate_catalog_resume(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Fail a catalog run while it writes the status events, rerun it, and count the rows each run added."""
    dataset = Dataset(spark, data_dir)
    catalog = dataset.specs()
    warehouse = dataset.warehouse(catalog, with_state=True)
    initial_targets = warehouse.targets(catalog)
    before_load = _snapshot_targets(initial_targets)
    # Crash at the status events table even if it has no rows to write.
    on_progress = crash_at(
        LoadOutcome.STAGED, sum(spec.id <= STATUS_EVENTS for spec in catalog)
    )
    try:
        load_tables(
            initial_targets,
            FailingSource(dataset.source, catalog, STATUS_EVENTS),
            run_at,
            progress=on_progress,
        )
    except (SimulatedCrash, PySparkException, Py4JJavaError) as error:
        if not isinstance(error, SimulatedCrash) and FailingSource.CAUSE not in str(
            error
        ):
            raise

    retry_targets = warehouse.targets(catalog)
    after_crash = _snapshot_targets(retry_targets)
    load_tables(retry_targets, dataset.source, run_at + RESTART_AFTER)

    row_counts = count_rows(
        catalog,
        rows_before=before_load.get,
        after_crash=after_crash.get,
        at_end=_snapshot_targets(retry_targets).get,
    )
    return lookup_cursors(row_counts, warehouse.state()).selectExpr(
        *TABLE_KEY,
        "rows_before",
        "after_crash - rows_before AS rows_run_one",
        "at_end - after_crash AS rows_run_two",
        "highest_watermark AS cursor_after",
    )


def load_all_or_nothing(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run four initial loads with varying primary keys. A duplicate key rejects its entire load, but not the others."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    scenarios = {
        "orders_narrow": (ORDERS, ("order_id",)),
        "orders_wide": (ORDERS, ("order_id", "updated_at")),
        "orders_replay": (ORDERS, ("order_id", "updated_at")),
        "rates_narrow": (FX_RATES, ("from_currency", "to_currency", "updated_at")),
    }
    sources = {
        replace(
            dataset.plain_spec(table), table_name=name, primary_keys=keys
        ): dataset.source_rows(table)
        for name, (table, keys) in scenarios.items()
    }

    def run_load(spec: TableSpec) -> LoadResult:
        target = warehouse.target(spec)
        if spec.table_name == "orders_replay":
            target.adopt(dataset.loaded_rows(ORDERS)).start_after(EPOCH)
        return load_table(
            target, sources[spec], run_at, LoadOptions(check_values=False)
        )

    results = build_results_df(spark, list(map_concurrently(spark, run_load, sources)))
    row_counts = count_rows(
        list(sources), target_rows=lambda spec: warehouse.target(spec).read()
    )
    return results.join(
        lookup_cursors(row_counts, warehouse.state()), TABLE_KEY
    ).selectExpr(
        "table_name AS load_name",
        "pending_rows",
        "offending_rows",
        f"IF(outcome = '{LoadOutcome.REFUSED}', outcome, '{LoadOutcome.COMMITTED}') AS outcome",
        "target_rows",
        "highest_watermark AS cursor_after",
    )


def sliced_backfill(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    slices: TimeSlices = TimeSlices(datetime(2025, 1, 1), timedelta(days=7)),
    failing_slice: int = 4,
) -> DataFrame:
    """Backfill the truncated postings table by week, crash during one slice, resume, and report per-slice results."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.plain_spec(POSTINGS)
    warehouse = dataset.warehouse(with_state=True)
    manifest = warehouse.table("backfills", POSTINGS.table_name)
    with suppress(SimulatedCrash):
        backfill(
            warehouse.target(spec),
            manifest,
            dataset.source,
            slices,
            run_at,
            failing_slice,
            crash_at(LoadOutcome.STAGED, failing_slice),
        )
    target = warehouse.target(spec)
    manifest = backfill(
        target, manifest.refreshed(), dataset.source, slices, run_at + RESTART_AFTER
    )
    slice_totals = (
        target.read()
        .groupBy(slices.number(col(spec.marking_column)).alias("partition_id"))
        .agg(
            expr("count(*) AS records_written"),
            expr("sum(CAST(amount_company AS DECIMAL(38, 2))) AS amount_written"),
            F.max(RUN_TIMESTAMP_COLUMN).alias(RUN_TIMESTAMP_COLUMN),
        )
    )
    return (
        manifest.read().join(slice_totals, "partition_id", "left").drop("partition_id")
    )


def _snapshot_targets(targets: Sequence[Target]) -> dict[TableSpec, DataFrame]:
    """Return a snapshot of each target's currently visible rows, unaffected by later commits."""
    return {target.spec: target.read() for target in targets}
