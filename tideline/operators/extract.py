"""The three steps of every extract: filter to new rows, select declared columns and add the run timestamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tideline.catalog import RUN_TIMESTAMP_COLUMN, TableSpec
from tideline.errors import CatalogMismatchError
from tideline.functions.columns import quote_identifiers
from tideline.functions.times import ceil_div, timestamp
from tideline.operators.ordered import with_row_number

# Rows per database fetch, database insert and export file.
BATCH_SIZE = 10_000


def filter_after_cursor(
    rows: DataFrame, spec: TableSpec, cursor: datetime, until: datetime | None = None
) -> DataFrame:
    """Keep rows with a marker strictly after ``cursor``, and at most ``until`` if given. Null markers are excluded."""
    incremental_df = rows.filter(spec.marker(rows) > timestamp(cursor))
    return (
        incremental_df.filter(spec.marker(rows) <= timestamp(until))
        if until
        else incremental_df
    )


def select_declared_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns by exact name, in declared order."""
    missing_cols = [name for name in spec.column_names if name not in rows.columns]
    if missing_cols:
        raise CatalogMismatchError(
            f"the source of {spec.id} lacks {', '.join(missing_cols)}"
        )
    return rows.selectExpr(*quote_identifiers(spec.column_names))


def with_run_timestamp(rows: DataFrame, run_at: datetime) -> DataFrame:
    """Add the run timestamp as the last column, replacing any existing one."""
    return rows.drop(RUN_TIMESTAMP_COLUMN).withColumn(
        RUN_TIMESTAMP_COLUMN, timestamp(run_at)
    )


def extract(
    rows: DataFrame, spec: TableSpec, run_at: datetime, cursor: datetime | None = None
) -> DataFrame:
    """Return the declared columns and run timestamp for rows after ``cursor``, or for all rows if it is None."""
    selected_df = select_declared_columns(rows, spec)
    return with_run_timestamp(
        (
            selected_df
            if cursor is None
            else filter_after_cursor(selected_df, spec, cursor)
        ),
        run_at,
    )


def with_batch_numbers(
    rows: DataFrame, spec: TableSpec, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add 1-based ``row_position`` and ``batch_number``, in ascending order of marker and then primary key.

    The order is stored in columns, so a consumer can fetch any batch without sorting the whole extract.
    Tables without a primary key use all their columns as tie-breakers.
    """
    order_cols = ["_marker", *(spec.primary_keys or spec.column_names)]
    numbered_df = with_row_number(
        rows.withColumn("_marker", spec.marker(rows)), "row_position", order_cols
    )
    return numbered_df.drop("_marker").withColumn(
        "batch_number", ceil_div(col("row_position"), batch_size)
    )
