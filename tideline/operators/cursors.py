"""The state table, which stores one extraction cursor (high-water mark) per table."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tideline.catalog import RUN_TIMESTAMP_COLUMN, TABLE_KEY, TableId, TableSpec
from tideline.functions.columns import local_frame
from tideline.functions.times import timestamp

STATE_SCHEMA = (
    "source_system string, table_name string, schema_name string, marking_column string, "
    "highest_watermark timestamp_ntz, dw_run_timestamp timestamp_ntz"
)


class StateRow(NamedTuple):
    """One row of the state table."""

    source_system: str | None
    table_name: str
    schema_name: str
    marking_column: str | None
    highest_watermark: datetime | None
    dw_run_timestamp: datetime | None

    @classmethod
    def of(
        cls, spec: TableSpec, cursor: datetime | None, run_at: datetime | None
    ) -> StateRow:
        return cls(
            spec.schema_name,
            spec.table_name,
            spec.schema_name,
            spec.marking_column,
            cursor,
            run_at,
        )

    @property
    def id(self) -> TableId:
        return TableId(self.schema_name, self.table_name)

    def raised(self, cursor: datetime | None, run_at: datetime | None) -> StateRow:
        """Return a copy with the watermark and run timestamp advanced. Neither ever decreases."""
        return self._replace(
            highest_watermark=max_timestamp(self.highest_watermark, cursor),
            dw_run_timestamp=max_timestamp(self.dw_run_timestamp, run_at),
        )


STATE_COLUMNS = list(StateRow._fields)


def max_timestamp(*timestamps: datetime | None) -> datetime | None:
    """Return the latest non-null timestamp, or None if there is none."""
    return max((ts for ts in timestamps if ts is not None), default=None)


def build_state_df(spark: SparkSession, rows: Iterable[StateRow]) -> DataFrame:
    return local_frame(spark, rows, STATE_SCHEMA)


def collect_state_rows(
    state_df: DataFrame, table_ids: Iterable[TableId]
) -> dict[TableId, StateRow]:
    """Collect the given tables' state rows in one read, so cursors can be used as literals in query plans."""
    requested_ids = set(table_ids)
    schema_names = {table.schema_name for table in requested_ids}
    table_names = {table.table_name for table in requested_ids}
    filtered_df = state_df.filter(
        col("schema_name").isin(*schema_names) & col("table_name").isin(*table_names)
    )
    rows = [StateRow(*row) for row in filtered_df.selectExpr(*STATE_COLUMNS).collect()]
    return {row.id: row for row in rows if row.id in requested_ids}


def lookup_cursors(tables_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Add ``has_cursor`` and ``highest_watermark`` for each table."""
    joined_df = tables_df.join(
        state_df.select(*TABLE_KEY, "highest_watermark"), TABLE_KEY, "left"
    )
    return joined_df.selectExpr(
        *tables_df.columns,
        "isnotnull(highest_watermark) AS has_cursor",
        "highest_watermark",
    )


def derive_state_row(
    df: DataFrame, spec: TableSpec, run_at: datetime | None = None
) -> DataFrame:
    """Derive a state row from the maximum marker and run timestamp. If given, ``run_at`` overrides the latter.

    Empty input returns an empty DataFrame rather than a row of nulls.
    """
    last_run = F.max(RUN_TIMESTAMP_COLUMN) if run_at is None else timestamp(run_at)
    summary_df = df.agg(
        F.max(spec.marker(df)).alias("highest_watermark"),
        last_run.alias(RUN_TIMESTAMP_COLUMN),
        expr("count(*) AS rows"),
    )
    metadata = zip(STATE_COLUMNS[:4], StateRow.of(spec, None, None))
    return summary_df.filter("rows > 0").select(
        *[lit(v).alias(name) for name, v in metadata], *STATE_COLUMNS[4:]
    )


def merge_state(state_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert state updates without moving any cursor or run timestamp backwards.

    Existing rows keep their metadata columns, even when null. Each timestamp takes the maximum
    across both inputs, so the merge is idempotent and independent of update order.
    """
    combined_df = state_df.selectExpr(*STATE_COLUMNS, "0 AS rank").unionByName(
        updates_df.selectExpr(*STATE_COLUMNS, "1 AS rank")
    )
    merged_df = combined_df.groupBy(*TABLE_KEY).agg(
        expr("min(struct(rank, source_system, marking_column)) AS labels"),
        expr("max(highest_watermark) AS highest_watermark"),
        expr(f"max({RUN_TIMESTAMP_COLUMN}) AS {RUN_TIMESTAMP_COLUMN}"),
    )
    return merged_df.selectExpr("*", "labels.*").selectExpr(*STATE_COLUMNS)
