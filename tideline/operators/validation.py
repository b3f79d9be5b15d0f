"""Validate catalog declarations against the column metadata reported by the databases.

``live_df`` follows the layout of ``information_schema.columns``, plus a ``side`` column (source or
target). A table exists on a side if it has at least one column there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    lower,
    struct,
    upper,
    when,
)
from pyspark.sql.types import DecimalType, StructType

from tideline.catalog import REQUIRED_PATTERN, RUN_TIMESTAMP_COLUMN, TABLE_KEY, TableId
from tideline.functions.columns import ascii_upper, local_frame
from tideline.functions.declared_types import to_catalog_type
from tideline.operators.cursors import lookup_cursors

SIDES = ("source", "target")

LIVE_COLUMNS_SCHEMA = (
    "side string, table_schema string, table_name string, column_name string, ordinal_position int, "
    "data_type string, character_maximum_length int, numeric_precision int, numeric_scale int, is_nullable string"
)

# CRM field names are mixed case at the source but lowercase in the warehouse.
CASE_INSENSITIVE_SCHEMAS = ("crm",)

# Maps each catalog type name to its PostgreSQL aliases.
TYPE_ALIASES = {
    "VARCHAR": ["character varying", "varchar"],
    "CHAR": ["character", "char", "bpchar"],
    "NUMERIC": ["numeric", "decimal"],
    "SMALLINT": ["smallint", "int2"],
    "INTEGER": ["integer", "int", "int4"],
    "BIGINT": ["bigint", "int8"],
}


def schemas_to_live_columns(
    spark: SparkSession, side: str, schemas: dict[TableId, StructType]
) -> DataFrame:
    """Convert Spark schemas to live column metadata, so files can be validated like database tables."""
    rows = []
    for table_id, schema in schemas.items():
        for position, field in enumerate(schema, start=1):
            dtype = field.dataType
            precision_scale = (
                (dtype.precision, dtype.scale)
                if isinstance(dtype, DecimalType)
                else (None, None)
            )
            type_name = to_catalog_type(dtype).partition("(")[0].lower()
            rows.append(
                (
                    side,
                    *table_id,
                    field.name,
                    position,
                    type_name,
                    None,
                    *precision_scale,
                    "YES" if field.nullable else "NO",
                )
            )
    return local_frame(spark, rows, LIVE_COLUMNS_SCHEMA)


def describe_columns(live_df: DataFrame) -> DataFrame:
    """Return every live column with its type and nullability in catalog notation."""
    base_type = _canonical_type("data_type")
    char_type = concat(base_type, lit("("), "character_maximum_length", lit(")"))
    numeric_type = concat(
        lit("NUMERIC("), "numeric_precision", lit(","), "numeric_scale", lit(")")
    )
    catalog_type = (
        when(base_type.isin("VARCHAR", "CHAR"), char_type)
        .when((base_type == "NUMERIC") & numeric_type.isNotNull(), numeric_type)
        .when(base_type.startswith("timestamp"), "TIMESTAMP")
        .when(base_type.isin("INTEGER", "BIGINT"), base_type)
        .otherwise(upper("data_type"))
    )
    return live_df.select(
        "side",
        col("table_schema").alias("schema_name"),
        "table_name",
        col("column_name").alias("name"),
        "ordinal_position",
        catalog_type.alias("type"),
        lower("is_nullable").alias("nullability"),
    )


def find_missing_columns(catalog_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Return one row per declared column missing from a side, flagging whether the table exists there."""
    side_structs = [
        F.expr(
            f"struct('{side}' AS side, {side}_exists AS table_exists, {side}_missing AS names)"
        )
        for side in SIDES
    ]
    per_side_df = _compare_column_names(catalog_df, live_df).select(
        *TABLE_KEY, inline(array(*side_structs))
    )
    return per_side_df.select(
        *TABLE_KEY, "side", explode("names").alias("column_name"), "table_exists"
    )


def validate_catalog(
    catalog_df: DataFrame, live_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    """Return one result per declared table. A side passes if the table exists there with all declared columns."""
    result_exprs = [
        expr
        for side in SIDES
        for expr in (
            f"{side}_exists",
            f"array_join({side}_missing, ',') AS {side}_missing",
            f"{side}_exists AND size({side}_missing) = 0 AS {side}_passed",
        )
    ]
    return lookup_cursors(
        _compare_column_names(catalog_df, live_df).selectExpr(
            *TABLE_KEY, *result_exprs
        ),
        state_df,
    )


def detect_schema_drift(live_df: DataFrame) -> DataFrame:
    """For tables on both sides, return columns that are missing from one side or differ in type or nullability."""
    table_keys = ["table_schema", "table_name"]
    tables_df = live_df.groupBy(*table_keys).agg(
        F.expr("bool_or(side = 'source') AND bool_or(side = 'target') AS on_both")
    )
    full_type = struct(
        _canonical_type("data_type"),
        "character_maximum_length",
        "numeric_precision",
        "numeric_scale",
    )
    metadata = struct(
        "data_type", full_type.alias("shape"), lower("is_nullable").alias("nullable")
    )
    paired_df = (
        live_df.filter(col("column_name") != RUN_TIMESTAMP_COLUMN)
        .groupBy(*table_keys, "column_name")
        .agg(
            *[F.max(when(col("side") == side, metadata)).alias(side) for side in SIDES]
        )
        .join(tables_df.filter("on_both"), table_keys, "left_semi")
    )
    findings = _explode_findings(
        ONLY_SOURCE="source IS NOT NULL AND target IS NULL",
        ONLY_TARGET="target IS NOT NULL AND source IS NULL",
        TYPE="source.shape != target.shape",
        NULLABILITY="source.nullable != target.nullable",
    )
    type_columns = [col(f"{side}.data_type").alias(f"{side}_type") for side in SIDES]
    return paired_df.select(
        *table_keys, "column_name", findings.alias("finding"), *type_columns
    )


def find_declaration_errors(catalog_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return one row per table and declaration error that would cause a load failure or data loss."""
    tables_df = catalog_df.join(
        state_df.selectExpr(*TABLE_KEY, "marking_column AS stored_marker"),
        TABLE_KEY,
        "left",
    )
    is_nullable = rf"NOT coalesce(c.nullability, '') RLIKE r'\A{REQUIRED_PATTERN}\z'"
    errors = _explode_findings(
        MARKER_UNDECLARED="NOT array_contains(names, marking_column)",
        MARKER_NULLABLE=f"exists(column_specs, c -> c.name = marking_column AND {is_nullable})",
        NO_KEY="size(primary_keys) = 0",
        KEY_UNDECLARED="size(array_except(primary_keys, names)) > 0",
        REPEATED_COLUMN="size(array_distinct(names)) < size(names)",
        STAMP_DECLARED=f"array_contains(names, '{RUN_TIMESTAMP_COLUMN}')",
        MARKER_CHANGED="stored_marker != marking_column",
    )
    with_names_df = tables_df.selectExpr(
        "*", "array_compact(column_specs.name) AS names"
    )
    return with_names_df.select(*TABLE_KEY, errors.alias("problem"))


def _compare_column_names(catalog_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """For each declared table and side, report whether the table exists and list its missing columns, sorted."""

    def normalize_name(name: Column) -> Column:
        return when(
            col("schema_name").isin(*CASE_INSENSITIVE_SCHEMAS), ascii_upper(name)
        ).otherwise(name)

    def get_missing_names(side: str) -> Column:
        declared = F.expr(
            "sort_array(array_distinct(array_compact(column_specs.name)))"
        )
        return F.filter(
            declared,
            lambda name: ~coalesce(
                array_contains(side, normalize_name(name)), lit(False)
            ),
        )

    # collect_list is safe here: each list holds one table's column names, which databases cap at a few thousand.
    normalized_name = normalize_name(col("column_name"))
    live_names_df = (
        live_df.withColumnRenamed("table_schema", "schema_name")
        .groupBy(*TABLE_KEY)
        .agg(
            *[
                collect_list(when(col("side") == side, normalized_name)).alias(side)
                for side in SIDES
            ]
        )
    )
    return catalog_df.join(live_names_df, TABLE_KEY, "left").select(
        *TABLE_KEY,
        *[
            F.expr(f"coalesce(size({side}) > 0, false) AS {side}_exists")
            for side in SIDES
        ],
        *[get_missing_names(side).alias(f"{side}_missing") for side in SIDES],
    )


def _canonical_type(type_column: str) -> Column:
    """Map known type aliases to their catalog names, and lowercase any other type."""
    type_name = lower(type_column)
    return coalesce(
        *[
            when(type_name.isin(aliases), name)
            for name, aliases in TYPE_ALIASES.items()
        ],
        type_name,
    )


def _explode_findings(**conditions: str) -> Column:
    """Emit one row with the label of each SQL condition that evaluates to true."""
    labels_sql = ", ".join(
        f"IF({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return F.expr(f"explode(array_compact(array({labels_sql})))")
