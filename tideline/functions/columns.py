"""Helpers for quoting column names, creating small DataFrames and unioning DataFrames."""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline_outer, struct, translate
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def sql_string_literal(value: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(column: Column | str) -> Column:
    return expr(quote_identifier(column)) if isinstance(column, str) else column


def struct_of(names: Iterable[str]) -> Column:
    """Combine the given columns into a struct, which compares and sorts field by field."""
    return expr(f"struct({', '.join(quote_identifiers(names))})")


def row_hash(names: Iterable[str]) -> Column:
    """Return a 64-bit hash of the given columns that is sensitive to the position of nulls."""
    return expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in quote_identifiers(names))})"
    )


def ascii_upper(column: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(column, string.ascii_lowercase, string.ascii_uppercase)


def evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines projected expressions into a filter once per reference. Spark cannot
    inline the output of a generator, so a single-row generator acts as an optimization barrier.
    """
    if not columns:
        return df
    struct_col = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline_outer(array(struct_col)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no tasks to read."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
