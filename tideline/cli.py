"""Command-line interface. See ``python -m tideline --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tideline.catalog import TABLE_KEY
from tideline.config import Config
from tideline.errors import ConfigurationError, TidelineError
from tideline.functions.columns import local_frame, union_all
from tideline.jobs.registry import all_jobs
from tideline.loads import maintenance, replicate
from tideline.loads.append import LoadOptions, reload_table, build_results_df
from tideline.loads.imports import import_new_files
from tideline.loads.records import load_records
from tideline.operators.extract import extract
from tideline.operators.validation import describe_columns
from tideline.plans.backlog import LoadMode
from tideline.plans.inspection import inspect_source
from tideline.session import build_session
from tideline.sinks.csv_files import ExportFolder
from tideline.sources.base import LowerCaseSource, Source
from tideline.storage import path_segment, temporary_folders
from tideline.warehouse.parquet import ParquetWarehouse
from tideline.warehouse.table import Table


class Commands:
    """CLI subcommands, one per method. Each runs on the selected tables and returns its report, if any."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self._spark = spark
        self._arguments = args
        self._run_at = args.run_at or datetime.now(UTC).replace(tzinfo=None)
        self._config = Config.read(args.config)
        self._catalog = self._config.select(args.tables)
        self._warehouse = self._config.open_warehouse(spark)

    def validate(self) -> DataFrame:
        """Check that sources and targets have the declared tables and columns."""
        return replicate.validate_tables(self._catalog, self._sources, self._warehouse)

    def describe(self) -> DataFrame:
        """List the source columns in catalog format."""
        columns_df = union_all(
            self._sources[spec.schema_name].live_columns([spec])
            for spec in self._catalog
        )
        return (
            describe_columns(columns_df)
            .drop("side")
            .orderBy(*TABLE_KEY, "ordinal_position")
        )

    def counts(self) -> DataFrame:
        """Show the exact row count of each source table, largest first."""
        dfs = (
            self._sources[spec.schema_name].count_all(spec).select(*spec.labels(), "*")
            for spec in self._catalog
        )
        return union_all(dfs).orderBy("source_rows", ascending=False)

    def inspect(self) -> DataFrame:
        """Show each source table's columns, row count, backlog and maximum cursor value in one row."""
        cursors = {name: {} for name in self._sources}
        for target in self._warehouse.targets(self._catalog):
            cursors[target.spec.schema_name][target.spec] = target.starting_cursor()
        return union_all(
            inspect_source(source, cursors[name])
            for name, source in self._sources.items()
        )

    def plan(self) -> DataFrame:
        """Count pending rows and show the load modes, without loading."""
        return replicate.plan_loads(
            self._catalog, self._sources, self._warehouse, self._config.bulk_threshold
        )

    def replicate(self) -> DataFrame:
        """Validate schemas, create missing targets, and load new rows."""
        lookback = timedelta(hours=self._arguments.lookback_hours)
        options = LoadOptions(
            lookback=lookback, bulk_threshold=self._config.bulk_threshold
        )
        return replicate.replicate(
            self._catalog,
            self._sources,
            self._warehouse,
            self._run_at,
            options,
            event_log=self._arguments.event_log,
        )

    def reload(self) -> DataFrame:
        """Overwrite tables with a full extract from their source."""
        results = [
            reload_table(
                target, self._sources[target.spec.schema_name], self._run_at
            ).raise_if_refused()
            for target in self._warehouse.targets(self._catalog)
        ]
        return build_results_df(self._spark, results)

    def ingest(self) -> DataFrame:
        """Load CRM objects and quarantine invalid records."""
        results = []
        for target in self._warehouse.targets(self._catalog):
            source = self._sources[target.spec.schema_name]
            cursor = target.starting_cursor()
            if not isinstance(source, LowerCaseSource):
                raise ConfigurationError(
                    f"{target.spec.id} does not come from a crm source"
                )
            spec = source.spelled(target.spec)
            mode = LoadMode.for_rows(
                source.pending_rows(spec, cursor), self._config.bulk_threshold
            )
            records = source.original.fetch_after(
                spec, cursor, bulk=mode == LoadMode.BULK
            )
            quarantine = Table.open(
                self._spark,
                f"{self._arguments.quarantine}/{path_segment(str(spec.id))}",
            )
            results.append(
                load_records(target, quarantine, records, spec, self._run_at)
            )
        return build_results_df(self._spark, results)

    def export(self) -> None:
        """Export pending rows to CSV in dated folders without advancing cursors. CRM data is written as received."""
        for target in self._warehouse.targets(self._catalog):
            spec = target.spec
            source = self._sources[target.spec.schema_name]
            cursor = target.starting_cursor()
            folder = ExportFolder(
                self._spark, self._arguments.to, self._run_at.date(), spec.table_name
            )
            if isinstance(source, LowerCaseSource):
                folder.land(source.original.export_after(source.spelled(spec), cursor))
            else:
                pending_df = extract(
                    source.read_after(spec, cursor, bulk=True), spec, self._run_at
                )
                folder.export(
                    pending_df,
                    f"{spec.schema_name}-{self._run_at:%H%M%S}",
                    self._config.batch_size,
                )

    def import_(self) -> DataFrame:
        """Load CSV files from dated folders, skipping files already imported."""
        results = []
        for target in self._parquet_warehouse.targets(self._catalog):
            is_lowercased = target.spec not in self._config.catalog
            result = import_new_files(
                target, self._arguments.root, self._run_at, lower_case=is_lowercased
            )
            results.append(result.raise_if_refused())
        return build_results_df(self._spark, results)

    def state(self) -> DataFrame:
        """Show all stored cursors."""
        return self._warehouse.state()

    def sync(self) -> DataFrame:
        """Advance each cursor to the high-water mark of its target table."""
        replicate.sync_cursors(self._catalog, self._warehouse, self._run_at)
        return self.state()

    def compact(self) -> None:
        """Compact small files into a few large files per month."""
        for target in self._parquet_warehouse.targets(self._catalog):
            maintenance.compact_by_month(target)

    def undo(self) -> DataFrame:
        """Roll back recent runs by removing their rows and rewinding the cursors."""
        for target in self._parquet_warehouse.targets(self._catalog):
            if target.table.exists:
                maintenance.rollback_runs(
                    self._parquet_warehouse, target, self._arguments.since
                )
        return self.state()

    def expired(self) -> DataFrame:
        """List table folders that were not used within the retention period and are safe to delete."""
        cutoff = self._run_at - timedelta(days=self._arguments.retention_days)
        tables = {
            spec.id: self._parquet_warehouse.table(*spec.id) for spec in self._catalog
        }
        folders = [
            (*name, folder)
            for name, table in tables.items()
            for folder in table.expired_folders(cutoff)
        ]
        return local_frame(
            self._spark, folders, "schema_name string, table_name string, folder string"
        )

    @cached_property
    def _sources(self) -> dict[str, Source]:
        schema_names = {spec.schema_name for spec in self._catalog}
        return {
            name: self._config.open_source(self._spark, name, self._run_at)
            for name in schema_names
        }

    @property
    def _parquet_warehouse(self) -> ParquetWarehouse:
        if not isinstance(self._warehouse, ParquetWarehouse):
            raise ConfigurationError(
                f"{self._arguments.command} works on a Parquet warehouse only"
            )
        return self._warehouse


COMMANDS = {
    name.rstrip("_"): method
    for name, method in vars(Commands).items()
    if not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(all_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tideline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        if args.command == "job":
            _output_report(all_jobs()[args.name](spark, args.data_dir), args)
        else:
            with temporary_folders(spark):
                _output_report(COMMANDS[args.command](Commands(spark, args)), args)
    except TidelineError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _output_report(report_df: DataFrame | None, args: argparse.Namespace) -> None:
    if report_df is not None and args.output:
        report_df.write.parquet(args.output)
    elif report_df is not None:
        report_df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master, if it is not set by spark-submit"
    )
    common.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    common.add_argument(
        "--rows", type=int, default=100, help="rows to print when there is no --output"
    )

    parser = argparse.ArgumentParser(
        "tideline", description="Incremental replication on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    commands = {}
    for name, method in COMMANDS.items():
        commands[name] = command = subparsers.add_parser(
            name, parents=[common], help=method.__doc__
        )
        command.add_argument("config", help="the YAML configuration")
        command.add_argument(
            "tables",
            nargs="+" if name in ("reload", "undo") else "*",
            help="schema or schema.table",
        )
        command.add_argument(
            "--run-at", type=_parse_utc_time, help="the run's time; now by default"
        )
    commands["replicate"].add_argument(
        "--lookback-hours", type=float, default=0, help="reread behind the cursor"
    )
    commands["replicate"].add_argument(
        "--event-log", help="a folder for one JSON line per table"
    )
    commands["ingest"].add_argument(
        "--quarantine", required=True, help="the folder for bad records"
    )
    commands["export"].add_argument(
        "--to", required=True, help="the root of the dated folders"
    )
    commands["import"].add_argument(
        "--from", dest="root", required=True, help="the root of the dated folders"
    )
    commands["expired"].add_argument(
        "--retention-days", type=float, required=True, help="how long readers may run"
    )
    commands["undo"].add_argument(
        "--since",
        type=_parse_utc_time,
        required=True,
        help="the first run time to undo",
    )

    job = subparsers.add_parser(
        "job",
        parents=[common],
        help="Run a ready-made job on a folder of Parquet tables.",
    )
    job.add_argument("name", choices=sorted(all_jobs()), metavar="name")
    job.add_argument("data_dir")
    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed
