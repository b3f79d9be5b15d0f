"""Access to the jobs' input directory, which contains one ``<name>.parquet`` per table.

``<schema>_<table>`` holds the source rows of the ``ops`` and ``erp`` systems, and ``dw_<table>`` the rows loaded by
previous runs. ``crm_query_pages``, ``crm_export_files`` and ``crm_control_calls`` are captured CRM responses.
``catalog_tables``, ``live_columns`` and ``watermark_logs`` hold the table declarations, the actual database columns
and the cursors, respectively.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tideline.catalog import (
    CATALOG_SCHEMA,
    RUN_TIMESTAMP_COLUMN,
    TableId,
    TableSpec,
    specs_from_frame,
)
from tideline.errors import CatalogMismatchError
from tideline.functions.columns import local_frame, union_all
from tideline.functions.times import EPOCH
from tideline.operators.cursors import (
    STATE_SCHEMA,
    collect_state_rows,
    derive_state_row,
)
from tideline.operators.validation import LIVE_COLUMNS_SCHEMA
from tideline.session import map_concurrently
from tideline.sources import crm_exports, crm_pages
from tideline.sources.csv_files import parse_csv_records
from tideline.sources.parquet import ParquetSource
from tideline.storage import new_folder
from tideline.warehouse.parquet import ParquetTarget, ParquetWarehouse

RUN_AT = datetime(2025, 5, 1, 2)

RELATIONAL_SCHEMAS = ("erp", "ops")

ACCOUNTS = TableId("crm", "account")
OPPORTUNITIES = TableId("crm", "opportunity")
FX_RATES = TableId("erp", "fx_rates")
POSTINGS = TableId("erp", "revenue_postings")
CUSTOMERS = TableId("ops", "customers")
STATUS_EVENTS = TableId("ops", "order_status_history")
ORDERS = TableId("ops", "orders")

# Marker column and key columns of each relational table, for jobs that do not read the catalog.
_MARKERS_AND_KEYS = {
    FX_RATES: (
        "updated_at",
        ["from_currency", "to_currency", "rate_type", "rate_date", "updated_at"],
    ),
    POSTINGS: ("created_at", ["posting_id", "posted_at"]),
    CUSTOMERS: ("updated_at", ["customer_id", "updated_at"]),
    STATUS_EVENTS: ("recorded_at", ["order_status_event_id"]),
    ORDERS: ("created_at", ["order_id", "updated_at"]),
}
_NOT_REPLICATED = ["internal_note"]
_WAREHOUSE_TABLES = {ORDERS: "dw_orders", CUSTOMERS: "dw_customers"}


class Dataset:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.source = ParquetSource(spark, folder, layout="{schema}_{table}.parquet")
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table by name. Reads without a ``schema`` are memoized because schema inference runs a Spark job."""
        path = f"{self._folder}/{name}.parquet"
        if schema:
            return self.spark.read.schema(schema).parquet(path)
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(path)
        return self._opened[name]

    def catalog(self) -> DataFrame:
        return self.table("catalog_tables", CATALOG_SCHEMA)

    def live_columns(self) -> DataFrame:
        return self.table("live_columns", LIVE_COLUMNS_SCHEMA)

    def state(self) -> DataFrame:
        return self.table("watermark_logs", STATE_SCHEMA)

    def query_responses(self) -> DataFrame:
        return self.table("crm_query_pages", crm_pages.RESPONSE_SCHEMA)

    def export_responses(self) -> DataFrame:
        return self.table("crm_export_files", crm_exports.RESPONSE_SCHEMA)

    def control_calls(self, table: TableId) -> DataFrame:
        return self.table("crm_control_calls").filter(
            col("table_name") == table.table_name
        )

    def source_rows(self, table: TableId) -> DataFrame:
        """Read a source table, including its undeclared columns."""
        return self.table("_".join(table))

    def loaded_rows(self, table: TableId) -> DataFrame:
        return self.table(_WAREHOUSE_TABLES[table])

    def target_rows(self, spec: TableSpec) -> DataFrame:
        """Return the rows loaded by previous runs. The result is empty for most tables."""
        if spec.id not in _WAREHOUSE_TABLES:
            return local_frame(self.spark, [], spec.target_schema)
        return self.table(_WAREHOUSE_TABLES[spec.id], spec.target_schema)

    def markers(self, tables: Sequence[TableId], loaded: bool = False) -> DataFrame:
        """Return ``table_name``, ``marker`` and the run timestamp for each source row, or target row if ``loaded``."""
        read_rows = self.loaded_rows if loaded else self.source_rows
        return union_all(
            read_rows(table).selectExpr(
                f"'{table.table_name}' AS table_name",
                f"{_MARKERS_AND_KEYS[table][0]} AS marker",
                RUN_TIMESTAMP_COLUMN,
            )
            for table in tables
        )

    def account_records(self, fields: Sequence[str]) -> DataFrame:
        """Return account records from all pages, including those of incomplete queries."""
        return crm_pages.explode_page_records(
            crm_pages.read_pages(self.query_responses(), fields)
        )

    def opportunity_records(self, fields: Sequence[str]) -> DataFrame:
        """Return opportunity records from all export files, including those of incomplete jobs."""
        return parse_csv_records(
            crm_exports.export_files(self.export_responses()).select(
                "response_id", "body"
            ),
            fields,
        )

    def specs(self, schemas: Sequence[str] = RELATIONAL_SCHEMAS) -> list[TableSpec]:
        return specs_from_frame(
            self.catalog().filter(col("schema_name").isin(*schemas))
        )

    def spec(self, table: TableId) -> TableSpec:
        """Look up a table's spec in the catalog."""
        for spec in self.specs([table.schema_name]):
            if spec.id == table:
                return spec
        raise CatalogMismatchError(f"the catalog does not declare {table}")

    def plain_spec(
        self, table: TableId, reference_df: DataFrame | None = None
    ) -> TableSpec:
        """Infer a spec without value constraints from the schema of ``reference_df`` or the source table."""
        df = self.source_rows(table) if reference_df is None else reference_df
        return TableSpec.like(
            df.drop(*_NOT_REPLICATED), str(table), *_MARKERS_AND_KEYS[table]
        )

    def stored_cursor(self, table: TableId) -> datetime:
        """Return a table's stored cursor, defaulting to the epoch."""
        row = collect_state_rows(self.state(), [table]).get(table)
        return (row and row.highest_watermark) or EPOCH

    def cursors(self, specs: Sequence[TableSpec]) -> dict[TableId, datetime]:
        """Return each table's stored cursor, falling back to its max loaded marker and then to the epoch."""
        cursors = {
            table: row.highest_watermark
            for table, row in collect_state_rows(
                self.state(), [s.id for s in specs]
            ).items()
        }
        specs_without_cursor = [
            spec
            for spec in specs
            if not cursors.get(spec.id) and spec.id in _WAREHOUSE_TABLES
        ]
        if specs_without_cursor:
            derived_state = union_all(
                derive_state_row(self.target_rows(spec), spec)
                for spec in specs_without_cursor
            )
            cursors |= {
                table: row.highest_watermark
                for table, row in collect_state_rows(
                    derived_state, [s.id for s in specs_without_cursor]
                ).items()
            }
        return {spec.id: cursors.get(spec.id) or EPOCH for spec in specs}

    def warehouse(
        self, loaded: Sequence[TableSpec] = (), with_state: bool = False
    ) -> ParquetWarehouse:
        """Create a warehouse in the shared folder, attach ``loaded`` tables in place, and optionally copy the state."""
        warehouse = ParquetWarehouse(self.spark, new_folder(self.spark, "warehouse"))
        targets = warehouse.targets(
            [spec for spec in loaded if spec.id in _WAREHOUSE_TABLES]
        )
        setup_tasks = [
            partial(
                target.attach,
                f"{self._folder}/{_WAREHOUSE_TABLES[target.spec.id]}.parquet",
            )
            for target in targets
        ]
        if with_state:
            setup_tasks.append(partial(warehouse.adopt_state, self.state()))
        list(map_concurrently(self.spark, call, setup_tasks))
        return warehouse

    def target(self, spec: TableSpec, with_state: bool = False) -> ParquetTarget:
        """Return a table's target in a new warehouse, seeded with any previously loaded rows."""
        return self.warehouse([spec], with_state).target(spec)

    def publish(self, df: DataFrame, schema_name: str, table_name: str) -> DataFrame:
        """Commit a DataFrame as a table in a new warehouse, and read it back."""
        return self.warehouse().table(schema_name, table_name).replace_with(df).read()
