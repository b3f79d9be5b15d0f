"""Database-style constraint checks on insert: data types, lengths, nullability and the primary key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from tideline.catalog import TableSpec
from tideline.functions.columns import (
    quote_identifiers,
    evaluate_once,
    quote_identifier,
    sql_string_literal,
)
from tideline.functions.times import to_utc_sql

INVALID_COLUMNS = "unfit_columns"


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast each declared column to its declared type. Other columns pass through and come first.

    Invalid values become null and never fail the job or drop the row.
    ``unfit_columns`` is a comma-separated list, in declared order, of the columns with an invalid
    value or a NOT NULL violation. It is empty for valid rows.
    """
    parsed_df, cast_exprs = _build_cast_expressions(df, spec)
    violation_exprs = []
    for column, expr in zip(spec.copied_columns, cast_exprs):
        is_invalid = (
            f"isnull({expr})"
            if column.required
            else f"isnull({expr}) AND isnotnull({quote_identifier(column.name)})"
        )
        violation_exprs.append(
            f"IF({is_invalid}, {sql_string_literal(column.name)}, NULL)"
        )
    return parsed_df.selectExpr(
        *quote_identifiers(
            name for name in df.columns if name not in spec.column_names
        ),
        *[
            f"{expr} AS {quote_identifier(name)}"
            for name, expr in zip(spec.column_names, cast_exprs)
        ],
        f"concat_ws(',', {', '.join(violation_exprs)}) AS {INVALID_COLUMNS}",
    )


def cast_unchecked(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the declared columns of trusted data to their Spark types without checking length or nullability."""
    cast_exprs = []
    for field in spec.source_schema:
        expr = quote_identifier(field.name)
        if isinstance(df.schema[field.name].dataType, TimestampType):
            expr = to_utc_sql(expr)
        cast_exprs.append(
            f"CAST({expr} AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        )
    return df.selectExpr(*cast_exprs)


def summarize_column_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count NOT NULL violations, length violations and cast failures per declared column in a single pass."""
    parsed_df, cast_exprs = _build_cast_expressions(df, spec)
    summary_exprs = []
    for column, expr in zip(spec.copied_columns, cast_exprs):
        non_null_count = f"count({quote_identifier(column.name)})"
        null_violations = f"count(*) - {non_null_count}" if column.required else "0L"
        invalid_count = f"{non_null_count} - count({expr})"
        length_violations, cast_failures = (
            (invalid_count, "0L")
            if column.declared_type.is_text
            else ("0L", invalid_count)
        )
        summary_exprs.append(
            f"struct({sql_string_literal(column.name)} AS column_name, count(*) AS records_checked, "
            f"{null_violations} AS null_violations, {length_violations} AS too_long, {cast_failures} AS bad_values)"
        )
    return parsed_df.selectExpr(
        f"array({', '.join(summary_exprs)}) AS entries"
    ).selectExpr("inline_outer(entries)")


def summarize_key_violations(
    batch_df: DataFrame, keys: Sequence[str], target_df: DataFrame | None = None
) -> DataFrame:
    """Return a one-row summary of the primary key violations that appending a batch would cause.

    ``null_key_rows`` have a null key column and are excluded from the duplicate and target checks. ``repeated_keys``
    are duplicated within the batch, and ``surplus_rows`` are their rows beyond the first. ``keys_in_target`` already
    exist in the target. ``offending_rows`` are all rows with a null, duplicate or existing key. Both sides share one
    aggregation instead of a join, so heavily skewed keys are partially aggregated before the shuffle.
    """
    key_cols = quote_identifiers(keys)
    combined_df = batch_df.selectExpr(*key_cols, "1L AS in_batch", "false AS in_target")
    if target_df is not None:
        combined_df = combined_df.unionByName(
            target_df.selectExpr(*key_cols, "0L AS in_batch", "true AS in_target")
        )
    key_counts_df = (
        combined_df.groupBy(*key_cols)
        .agg(F.expr("sum(in_batch) AS _rows"), F.expr("bool_or(in_target) AS _taken"))
        .filter("_rows > 0")
        .selectExpr(
            "_rows",
            "_taken",
            f"{' AND '.join(f'isnotnull({name})' for name in key_cols)} AS _whole",
        )
    )
    summary_df = key_counts_df.selectExpr(
        "coalesce(sum(_rows), 0) AS batch_rows",
        "coalesce(sum(_rows) FILTER (WHERE NOT _whole), 0) AS null_key_rows",
        "count_if(_whole AND _rows > 1) AS repeated_keys",
        "coalesce(sum(_rows - 1) FILTER (WHERE _whole), 0) AS surplus_rows",
        "count_if(_whole AND _taken) AS keys_in_target",
        "coalesce(sum(_rows) FILTER (WHERE NOT _whole OR _rows > 1 OR _taken), 0) AS offending_rows",
    )
    return summary_df.selectExpr("*", "offending_rows = 0 AS passed")


def _build_cast_expressions(
    df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame with strings parsed once, and the SQL that selects each declared column's typed value."""
    source_types = {field.name: field.dataType for field in df.schema}
    cast_exprs, parsed_cols = [], {}
    for index, column in enumerate(spec.copied_columns):
        expr = column.declared_type.read_sql(
            quote_identifier(column.name), source_types[column.name]
        )
        if (
            isinstance(source_types[column.name], StringType)
            and not column.declared_type.is_text
        ):
            parsed_cols[f"_parsed_{index}"] = F.expr(expr)
            expr = f"_parsed_{index}"
        cast_exprs.append(expr)
    return evaluate_once(df, parsed_cols), cast_exprs
