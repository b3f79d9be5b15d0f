"""Source-to-target reconciliation and consistency checks across replicated tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, isnotnull, isnull, lit, when

from tideline.catalog import TableSpec
from tideline.functions.columns import (
    quote_identifiers,
    quote_identifier,
    struct_of,
    union_all,
)
from tideline.functions.names import account_key
from tideline.functions.times import timestamp
from tideline.operators.skew import SkewAwareLookup
from tideline.operators.versions import get_latest_rows


def find_missed_rows(
    source: DataFrame,
    target: DataFrame,
    spec: TableSpec,
    cursor: datetime,
    keys: Sequence[str],
) -> DataFrame:
    """Return source rows at or before the cursor whose ``keys`` are missing from the target.

    Adds ``marker`` and ``reason``: AT_CURSOR if the marker equals the cursor, else BELOW_CURSOR. The
    few missing keys are found in one aggregation over both sides, then joined back to the source rows.
    """
    expected_df = source.withColumn("marker", spec.marker(source)).filter(
        col("marker") <= timestamp(cursor)
    )
    key_cols = quote_identifiers(keys)
    combined_df = expected_df.selectExpr(*key_cols, "false AS copied").union(
        target.selectExpr(*key_cols, "true")
    )
    missing_keys = (
        combined_df.groupBy(*key_cols)
        .agg(expr("bool_or(copied) AS copied"))
        .filter("NOT copied")
        .drop("copied")
    )
    reason = when(col("marker") == timestamp(cursor), "AT_CURSOR").otherwise(
        "BELOW_CURSOR"
    )
    return (
        SkewAwareLookup.stored(missing_keys, keys)
        .join(expected_df, "left_semi")
        .withColumn("reason", reason)
    )


def reconcile_current_rows(
    source: DataFrame,
    target: DataFrame,
    spec: TableSpec,
    cursor: datetime,
    key: str,
    version_col: str,
) -> DataFrame:
    """Compare the latest row per ``key`` and classify mismatches as PENDING, MISSED, DELETED or DIFFERENT."""

    def get_current_rows(df: DataFrame, side: str) -> DataFrame:
        latest_df = get_latest_rows(
            df.select(*quote_identifiers(spec.column_names)), [key], [version_col]
        )
        return latest_df.select(
            key,
            struct_of(spec.column_names).alias(side),
            spec.marker(latest_df).alias(f"{side}_marker"),
        )

    changed_columns = [
        when(
            expr(
                f"NOT source.{quote_identifier(name)} <=> target.{quote_identifier(name)}"
            ),
            name,
        )
        for name in sorted(spec.column_names)
    ]
    verdict = (
        when(isnull("source"), "DELETED")
        .when(isnotnull("target"), "DIFFERENT")
        .when(col("source_marker") > timestamp(cursor), "PENDING")
        .otherwise("MISSED")
    )
    joined_df = get_current_rows(source, "source").join(
        get_current_rows(target, "target"), key, "full"
    )
    return joined_df.filter("NOT source <=> target").select(
        key,
        verdict.alias("verdict"),
        when(verdict == "DIFFERENT", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        col("source")[version_col].alias(f"source_{version_col}"),
        col("target")[version_col].alias(f"target_{version_col}"),
    )


def reconcile_days(
    source: DataFrame, target: DataFrame, spec: TableSpec, amount_col: str
) -> DataFrame:
    """Compare row counts, ``amount_col`` totals and content per marker date, up to the target's latest marker.

    ``same_content`` is exact and order-independent: each row must occur equally often on both sides.
    """
    high_watermark = target.agg(F.max(spec.marker(target))).collect()[0][0]
    columns = quote_identifiers(spec.column_names)
    expected_df = source.filter(spec.marker(source) <= timestamp(high_watermark))
    combined_df = expected_df.selectExpr(*columns, "true AS _is_source").union(
        target.selectExpr(*columns, "false")
    )
    row_counts = combined_df.groupBy(*columns).agg(
        expr("count_if(_is_source) AS _source"),
        expr("count_if(NOT _is_source) AS _target"),
    )
    return row_counts.groupBy(
        spec.marker(row_counts).cast("date").alias("marker_date")
    ).agg(
        expr("sum(_source) AS source_rows"),
        expr("sum(_target) AS target_rows"),
        expr(f"sum(_source * {quote_identifier(amount_col)}) AS source_amount"),
        expr(f"sum(_target * {quote_identifier(amount_col)}) AS target_amount"),
        expr("bool_and(_source = _target) AS same_content"),
    )


def find_orphan_keys(
    child_df: DataFrame,
    foreign_key: str,
    time_col: str,
    parent_df: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Return ``foreign_key`` values with no matching parent, with their row counts and first-seen times.

    Both tables are partially aggregated by key before the shuffle, so hot keys do not cause skew.
    """
    child_keys = child_df.filter(isnotnull(foreign_key)).selectExpr(
        f"{quote_identifier(foreign_key)} AS missing_id",
        "false AS is_parent",
        f"{quote_identifier(time_col)} AS seen_at",
    )
    parent_keys = parent_df.selectExpr(quote_identifier(parent_key), "true", "NULL")
    key_stats = (
        child_keys.union(parent_keys)
        .groupBy("missing_id")
        .agg(
            expr("count(*) AS child_rows"),
            expr("min(seen_at) AS first_seen"),
            expr("bool_or(is_parent) AS has_parent"),
        )
    )
    return key_stats.filter("NOT has_parent").drop("has_parent")


def reconcile_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Count CRM accounts and operational customers per account number, and report whether they match."""

    def normalize_accounts(
        df: DataFrame, account_number_col: str, country_col: str, in_crm: bool
    ) -> DataFrame:
        return df.select(
            account_key(account_number_col).alias("account_key"),
            col(country_col).alias("country"),
            lit(in_crm).alias("in_crm"),
        )

    normalized_dfs = [
        normalize_accounts(accounts, "accountnumber", "billingcountry", True),
        normalize_accounts(customers, "account_number", "country", False),
    ]
    account_stats = (
        union_all(normalized_dfs)
        .groupBy("account_key")
        .agg(
            expr("count_if(in_crm) AS crm_accounts"),
            expr("count_if(NOT in_crm) AS customers"),
            expr("min(country) != max(country) AS countries_differ"),
        )
    )
    return account_stats.selectExpr(
        "account_key",
        "crm_accounts",
        "customers",
        "CASE WHEN customers = 0 THEN 'ONLY_CRM' WHEN crm_accounts = 0 THEN 'ONLY_OPS' "
        "WHEN crm_accounts > 1 OR customers > 1 THEN 'SEVERAL' "
        "WHEN countries_differ THEN 'COUNTRY_DIFFERS' ELSE 'MATCHED' END AS verdict",
    )
