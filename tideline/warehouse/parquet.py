"""Parquet-backed warehouse, stored under ``<root>/tables/<schema>/<table>`` and ``<root>/state``.

Each load commits its cursor atomically with its rows. The state table holds cursors that are set
externally, in bulk. Both only increase, so the effective cursor is the maximum of the two, and a
crash cannot leave it behind the committed data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tideline.catalog import TableId, TableSpec
from tideline.errors import CatalogMismatchError, TidelineError
from tideline.functions.columns import as_column, local_frame
from tideline.operators.cursors import (
    STATE_COLUMNS,
    StateRow,
    max_timestamp,
    merge_state,
    build_state_df,
    collect_state_rows,
)
from tideline.operators.validation import schemas_to_live_columns
from tideline.storage import FileSystem, path_segment
from tideline.warehouse.base import KeyRange, Target, Warehouse
from tideline.warehouse.table import Part, Table, build_external_part


class ParquetTarget(Target):
    def __init__(self, table: Table, spec: TableSpec, external_state: StateRow | None):
        committed = table.state
        state = (
            external_state.raised(
                committed.highest_watermark, committed.dw_run_timestamp
            )
            if external_state and committed
            else external_state or committed
        )
        super().__init__(table.spark, spec, state)
        self.table = table

    def create(self) -> bool:
        if self.table.exists:
            return False
        self.table = self.table.commit(schema=self.spec.target_schema)
        return True

    def adopt(self, df: DataFrame) -> ParquetTarget:
        """Initialize the table with externally loaded rows, preserving their audit columns."""
        df = df.to(self.spec.target_schema)
        return self._start_with(self.table.stage(df, self.spec.marker(df)))

    def attach(self, path: str) -> ParquetTarget:
        """Like :meth:`adopt`, for Parquet files with the target's types. The files are never copied or modified."""
        df = self.spark.read.schema(self.spec.target_schema).parquet(path)
        return self._start_with(build_external_part(df, path, self.spec.marker(df)))

    def widen(self) -> None:
        """Add newly declared nullable columns without rewriting files. Existing rows read them as null."""
        declared_schema = self.spec.target_schema
        changed_columns = [
            field.name
            for field in self.table.schema
            if field not in declared_schema.fields
        ]
        missing_required = [
            c.name
            for c in self.spec.copied_columns
            if c.required and c.name not in self.table.schema.names
        ]
        if changed_columns or missing_required:
            raise CatalogMismatchError(
                f"{self.spec.id} can only gain nullable columns; see {', '.join(changed_columns + missing_required)}"
            )
        if declared_schema != self.table.schema:
            self.change(schema=declared_schema)

    def read(self) -> DataFrame:
        return (
            self.table.read()
            if self.table.exists
            else local_frame(self.spark, [], self.spec.target_schema)
        )

    def highest_marker(self, after: datetime | None = None) -> datetime | None:
        max_marker = max_timestamp(*(part.last_marker for part in self.table.parts))
        return (
            None if after and max_timestamp(max_marker, after) == after else max_marker
        )

    def new_folder(self) -> str:
        return self.table.new_folder()

    def rivals(
        self, batch: Part, key_range: KeyRange | None = None
    ) -> DataFrame | None:
        parts = self.table.parts
        if self.spec.marking_column in self.spec.primary_keys and batch.first_marker:
            parts = [
                part
                for part in parts
                if part.last_marker and part.last_marker >= batch.first_marker
            ]
        if not parts:
            return None
        df = self.table.read(parts)
        return (
            df.filter(as_column(self.spec.primary_keys[0]).between(*key_range))
            if key_range
            else df
        )

    def commit(
        self,
        batch: Part | None,
        state: StateRow,
        replace: bool = False,
        notes: dict | None = None,
    ) -> None:
        schema = self.spec.target_schema if replace else self.table.schema
        mismatched_columns = [
            field.name
            for field in self.spec.target_schema
            if field not in schema.fields
        ]
        if batch and mismatched_columns:
            raise CatalogMismatchError(
                f"the target of {self.spec.id} lacks, or has another type for, {', '.join(mismatched_columns)}"
            )
        added = [batch] if batch else []
        removed = self.table.parts if replace else []
        self.change(added, removed, state=state, schema=schema, notes=notes)

    def change(
        self, add: Iterable[Part] = (), remove: Iterable[Part] = (), **changes
    ) -> None:
        """Commit any change to the table; see :meth:`Table.commit`."""
        self.table = self.table.commit(add, remove, **changes)
        self.state = changes.get("state", self.state)

    def _start_with(self, part: Part) -> ParquetTarget:
        if self.table.parts:
            raise TidelineError(f"the target of {self.spec.id} already holds rows")
        self.change(add=[part], schema=self.spec.target_schema)
        return self


class ParquetWarehouse(Warehouse):
    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root.rstrip("/")

    def table(self, schema_name: str, table_name: str) -> Table:
        """Open any warehouse table, including quarantine, archive and derived tables."""
        return Table.open(self.spark, self._path(schema_name, table_name))

    def tables(self) -> list[Table]:
        fs = FileSystem(self.spark, self.root)
        tables_root = self._path()
        paths = [
            f"{tables_root}/{schema}/{name}"
            for schema in fs.names(tables_root)
            for name in fs.names(f"{tables_root}/{schema}")
        ]
        return [Table.open(self.spark, path) for path in paths]

    def target(self, spec: TableSpec) -> ParquetTarget:
        return self.targets([spec])[0]

    def targets(self, specs: Sequence[TableSpec]) -> list[ParquetTarget]:
        state_table = self._state_table()
        external_states = (
            collect_state_rows(state_table.read(), [spec.id for spec in specs])
            if state_table.exists
            else {}
        )
        return [
            ParquetTarget(table, spec, external_states.get(spec.id))
            for spec, table in zip(specs, self._open(specs))
        ]

    def live_columns(self, specs: Sequence[TableSpec]) -> DataFrame:
        schemas = {
            spec.id: table.schema
            for spec, table in zip(specs, self._open(specs))
            if table.exists
        }
        return schemas_to_live_columns(self.spark, "target", schemas)

    def state(self) -> DataFrame:
        external_state_df = self._listed_state(self._state_table())
        committed = [table.state for table in self.tables() if table.state]
        return (
            merge_state(external_state_df, build_state_df(self.spark, committed))
            if committed
            else external_state_df
        )

    def adopt_state(self, state_df: DataFrame) -> None:
        """Initialize the state table with cursors from external loads, one row per table."""
        state_table = self._state_table()
        if state_table.exists:
            raise TidelineError(
                f"the warehouse at {self.root} already has a state table"
            )
        state_table.replace_with(state_df.selectExpr(*STATE_COLUMNS))

    def upsert_state(self, candidates: DataFrame) -> None:
        state_table = self._state_table()
        state_table.replace_with(
            merge_state(self._listed_state(state_table), candidates)
        )

    def rewind(
        self,
        target: ParquetTarget,
        state: StateRow,
        add: Iterable[Part],
        remove: Iterable[Part],
    ) -> None:
        """Update a table's rows and overwrite its state, even if the cursor moves backward.

        The effective cursor is first saved in the table's own commit. Rewinding the state table then
        has no effect until the final commit, which updates the rows and cursor atomically.
        """
        state_table = self._state_table()
        if state_table.exists:
            if target.state != target.table.state:
                target.change(state=target.state)
            other_states_df = state_table.read().filter(~_matches_table(target.spec.id))
            rewound_state = (
                state if target.cursor else state._replace(highest_watermark=None)
            )
            state_table.replace_with(
                other_states_df.unionByName(build_state_df(self.spark, [rewound_state]))
            )
        target.change(add, remove, state=state)

    def _path(self, *names: str) -> str:
        return "/".join([self.root, "tables", *map(path_segment, names)])

    def _open(self, specs: Sequence[TableSpec]) -> list[Table]:
        """Open multiple tables, skipping per-table lookups for schemas that have no folder yet."""
        fs = FileSystem(self.spark, self.root)
        existing_schemas = {
            name
            for name in {spec.schema_name for spec in specs}
            if fs.exists(self._path(name))
        }
        return [
            (
                self.table(*s.id)
                if s.schema_name in existing_schemas
                else Table(self.spark, self._path(*s.id))
            )
            for s in specs
        ]

    def _state_table(self) -> Table:
        return Table.open(self.spark, f"{self.root}/state")

    def _listed_state(self, state_table: Table) -> DataFrame:
        return (
            state_table.read() if state_table.exists else build_state_df(self.spark, [])
        )


def _matches_table(table: TableId) -> Column:
    return (col("schema_name") == table.schema_name) & (
        col("table_name") == table.table_name
    )
