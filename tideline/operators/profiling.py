"""Source data profiling: column statistics, value drift, marker candidates and serial key gaps."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
)

from tideline.catalog import TABLE_KEY, TableSpec
from tideline.functions.columns import (
    local_frame,
    quote_identifier,
    row_hash,
    union_all,
)
from tideline.functions.times import EPOCH_SQL, MICROSECOND_SQL, to_micros
from tideline.operators.ordered import RangePartitioning, running_max, nearest_non_null


def profile_columns(tables: Sequence[tuple[TableSpec, DataFrame]]) -> DataFrame:
    """Compute row, null, exact distinct and top-value counts and the maximum text length per declared column.

    Each table is read once. Values are partially aggregated before the shuffle, so low-cardinality
    columns are very cheap, and the distinct values of all columns are distributed across all tasks.
    """
    column_metadata, unpivoted_dfs = [], []
    for spec, df in tables:
        entries = []
        for column in spec.copied_columns:
            entries.append(
                f"struct({len(column_metadata)} AS place, {_cell_sql(column.name, df.schema[column.name].dataType)})"
            )
            column_metadata.append(
                (
                    len(column_metadata),
                    *spec.id,
                    column.name,
                    column.declared_type.is_text,
                )
            )
        unpivoted_dfs.append(df.selectExpr(f"inline(array({', '.join(entries)}))"))
    value_counts = (
        union_all(unpivoted_dfs)
        .groupBy("place", "number", "text")
        .agg(expr("count(*) AS rows"))
    )
    profiles = (
        value_counts.selectExpr("*", "isnotnull(number) OR isnotnull(text) AS present")
        .groupBy("place")
        .agg(
            expr("sum(rows) AS row_count"),
            expr("sum(IF(present, 0, rows)) AS null_count"),
            expr("count_if(present) AS distinct_count"),
            expr("max(IF(present, rows, 0)) AS top_count"),
            expr("max(length(text)) AS max_length"),
        )
    )
    schema = "place int, schema_name string, table_name string, column_name string, is_text boolean"
    count_exprs = [
        f"coalesce({name}, 0) AS {name}"
        for name in ("row_count", "null_count", "distinct_count", "top_count")
    ]
    all_profiles = local_frame(profiles.sparkSession, column_metadata, schema).join(
        profiles, "place", "left"
    )
    return all_profiles.selectExpr(
        *TABLE_KEY,
        "column_name",
        *count_exprs,
        "IF(is_text, max_length, NULL) AS max_length",
    )


class MarkerCandidates(NamedTuple):
    """A table, its serial key, and the timestamp columns that could serve as its incremental load marker."""

    table_name: str
    rows: DataFrame
    serial: str
    columns: Sequence[str]

    def candidates(self) -> DataFrame:
        """Unpivot to one row per source row and candidate column."""
        entries = [
            struct(lit(name).alias("column_name"), to_micros(name).alias("at"))
            for name in self.columns
        ]
        return self.rows.select(
            lit(self.table_name).alias("table_name"),
            inline(array(*entries)),
            col(self.serial).alias("serial"),
            row_hash(self.columns).alias("tie"),
        )


def evaluate_marker_candidates(tables: Sequence[MarkerCandidates]) -> DataFrame:
    """Count the rows that an exclusive cursor would miss, or could miss, for each candidate marker column.

    ``never_loaded_rows`` are null or at or before the epoch. ``backward_rows`` have an earlier timestamp
    than some row with a lower serial key, so a load between the two would have moved the cursor past them.
    """
    group_keys = ["table_name", "column_name"]
    candidates = union_all(table.candidates() for table in tables)
    tie_stats = (
        candidates.groupBy(*group_keys, "at")
        .agg(expr("count(*) AS rows"))
        .groupBy(*group_keys)
        .agg(
            expr("sum(IF(at > 0, 0, rows)) AS never_loaded_rows"),
            expr("sum(IF(at > 0 AND rows > 1, rows, 0)) AS tied_rows"),
            expr("max(IF(at > 0, rows, 0)) AS largest_tie"),
        )
    )
    # Rows sharing a serial key are sorted by timestamp, so they are never out of order relative to each other.
    loadable_df = candidates.filter("at > 0")
    windowed_df = RangePartitioning.sampled(
        loadable_df, group_keys, ["serial", "at", "tie"]
    ).scan(loadable_df, before={"peak": running_max("at")})
    out_of_order_stats = (
        windowed_df.filter("at < peak")
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS backward_rows"),
            expr("max(peak - at) AS max_backward_micros"),
        )
    )
    column_ids = [
        (table.table_name, name) for table in tables for name in table.columns
    ]
    columns_df = local_frame(
        candidates.sparkSession, column_ids, "table_name string, column_name string"
    )
    return (
        columns_df.join(tie_stats, group_keys, "left")
        .join(out_of_order_stats, group_keys, "left")
        .fillna(0)
    )


def find_serial_gaps(df: DataFrame, serial_col: str, time_col: str) -> DataFrame:
    """Return one row per gap in a unique serial key, with ``time_before`` and ``time_after`` from adjacent rows."""
    ids = df.select(col(serial_col).alias("id"), col(time_col).alias("time_after"))
    windowed_df = RangePartitioning.sampled(ids, [], ["id"]).scan(
        ids,
        before={
            "below": nearest_non_null("id"),
            "time_before": nearest_non_null("time_after"),
        },
    )
    return windowed_df.filter("below + 1 < id").selectExpr(
        "below + 1 AS first_missing_id",
        "id - 1 AS last_missing_id",
        "id - 1 - below AS missing_ids",
        "time_before",
        "time_after",
    )


def compute_value_drift(
    batch: DataFrame, baseline: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count new and missing values and measure distribution drift from the baseline, per categorical column.

    ``distance`` is the total variation distance, from 0 for identical distributions to 1 for disjoint ones.
    """
    entries = [
        struct(lit(name).alias("column_name"), col(name).cast("string").alias("value"))
        for name in columns
    ]
    unpivoted_dfs = [
        df.select(inline(array(*entries)), lit(is_new).alias("is_new"))
        for df, is_new in ((batch, True), (baseline, False))
    ]
    value_counts = (
        union_all(unpivoted_dfs)
        .groupBy("column_name", "value")
        .agg(expr("count_if(is_new) AS new"), expr("count_if(NOT is_new) AS old"))
    )
    batch_count = batch.count()
    baseline_count = baseline.count()
    frequency_diff = f"abs(new / {batch_count} - old / {baseline_count})"
    distance = (
        f"least(sum({frequency_diff}) / 2, 1D)"
        if batch_count and baseline_count
        else "double(NULL)"
    )
    drift = value_counts.groupBy("column_name").agg(
        expr("count_if(old = 0) AS new_values"),
        expr("count_if(new = 0) AS vanished_values"),
        expr("sum(IF(old = 0, new, 0)) AS new_value_rows"),
        expr(f"{distance} AS distance"),
    )
    columns_df = local_frame(
        batch.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return columns_df.join(drift, "column_name", "left").fillna(
        0, ["new_values", "vanished_values", "new_value_rows"]
    )


def _cell_sql(name: str, data_type: DataType) -> str:
    """Build SQL that encodes a value as ``number`` where cheap and as ``text`` otherwise, preserving distinctness."""
    value = quote_identifier(name)
    match data_type:
        case IntegralType() | BooleanType():
            return f"bigint({value}) AS number, string(NULL) AS text"
        case DateType():
            return f"bigint(unix_date({value})) AS number, string(NULL) AS text"
        case TimestampNTZType():
            return f"({value} - {EPOCH_SQL}) div {MICROSECOND_SQL} AS number, string(NULL) AS text"
    return f"bigint(NULL) AS number, string({value}) AS text"
