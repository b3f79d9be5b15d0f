"""Shared table specs, test data builders and comparison helpers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tideline import ColumnSpec, TableSpec
from tideline.functions.columns import local_frame
from tideline.jobs.sql import with_shared_ctes

# Start of the one-hour daylight saving time gap in the test session's time zone.
START = datetime(2025, 3, 9, 2)
MICROSECOND = timedelta(microseconds=1)

ITEMS = TableSpec(
    "shop",
    "items",
    "changed_at",
    ("id",),
    (
        ColumnSpec("id", "BIGINT", "no"),
        ColumnSpec("label", "VARCHAR(5)", "no"),
        ColumnSpec("changed_at", "TIMESTAMP"),
    ),
)
VERSIONS = replace(ITEMS, table_name="versions", primary_keys=("id", "changed_at"))

CONTACTS = TableSpec(
    "crm",
    "contact",
    "LastModifiedDate",
    ("Id", "LastModifiedDate"),
    (
        ColumnSpec("Id", "VARCHAR(4)", "NO"),
        ColumnSpec("Score", "NUMERIC(5,2)"),
        ColumnSpec("LastModifiedDate", "VARCHAR(30)", "False"),
        ColumnSpec("IsDeleted", "BOOLEAN"),
    ),
)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def run_timestamp(run_number: int) -> datetime:
    return datetime(2026, 1, run_number, 2)


def items(spark: SparkSession, *rows: tuple) -> DataFrame:
    return local_frame(spark, rows, ITEMS.source_schema)


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison.

    Floats are rounded to 10 significant digits because floating-point sums depend on summation order.
    """
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in local_rows
    )


def column(df: DataFrame, name: str) -> list:
    return sorted(row[0] for row in df.select(name).collect())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def query_duckdb(data_dir: Path, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_ctes(query)).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: Path, query: str) -> None:
    with connect_duckdb(data_dir) as connection:
        sql_result = connection.sql(query)
        assert result.columns == sql_result.columns
        actual = row_multiset(result)
        expected = row_multiset(sql_result.fetchall())
    assert (
        actual == expected
    ), f"only in Spark: {list(actual - expected)[:3]}; only in SQL: {list(expected - actual)[:3]}"
