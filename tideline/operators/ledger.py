"""Reconcile replicated ledger postings against exchange rates, other postings and the originating sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tideline.operators.chains import resolve_roots
from tideline.operators.ordered import asof_join
from tideline.operators.skew import SkewAwareLookup
from tideline.operators.versions import get_latest_rows
from tideline.storage import materialize

# Maximum difference attributable to rounding.
AMOUNT_TOLERANCE = "0.01"


def get_current_postings(postings_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``posting_id`` and the given columns from the latest version of each posting."""
    selected_df = postings_df.select("posting_id", "posted_at", *columns)
    return get_latest_rows(selected_df, ["posting_id"], ["posted_at"]).drop("posted_at")


def find_conversion_errors(
    postings_df: DataFrame, rates_df: DataFrame, rate_type: str = "SPOT"
) -> DataFrame:
    """Return postings with no effective rate (NO_RATE) or a company amount inconsistent with it (MISMATCH).

    Rates are resolved once per currency pair and posting date. This avoids sorting the postings by
    currency pair, a skewed key: one or two pairs account for most of any ledger.
    """
    currency_keys = ["document_currency", "company_currency"]
    quotes_df = rates_df.filter(col("rate_type") == rate_type).selectExpr(
        "from_currency AS document_currency",
        "to_currency AS company_currency",
        "rate_date",
        "rate",
        "updated_at",
    )
    latest_quotes_df = get_latest_rows(
        quotes_df, [*currency_keys, "rate_date"], ["updated_at"]
    )
    rate_keys_df = materialize(
        postings_df.filter("document_currency != company_currency")
        .select(*currency_keys, "posting_date")
        .distinct()
    )
    effective_rates_df = asof_join(
        rate_keys_df, latest_quotes_df, currency_keys, "posting_date", "rate_date"
    )
    rate_lookup = SkewAwareLookup.stored(
        effective_rates_df.select(
            *rate_keys_df.columns, "in_force.rate_date", "in_force.rate"
        ),
        rate_keys_df.columns,
    )

    current_df = get_current_postings(
        postings_df, *rate_keys_df.columns, "amount_doc", "amount_company"
    )
    with_rates_df = rate_lookup.join(current_df, "left", like=postings_df).withColumn(
        "rate",
        expr(
            "IF(document_currency = company_currency, CAST(1 AS DECIMAL(18, 8)), rate)"
        ),
    )
    comparison_df = with_rates_df.selectExpr(
        "posting_id",
        "posting_date",
        "rate_date",
        "rate",
        "amount_company",
        "CAST(amount_doc * rate AS DECIMAL(38, 2)) AS expected_amount",
        "IF(rate IS NULL, 'NO_RATE', 'MISMATCH') AS verdict",
    )
    return comparison_df.filter(
        f"rate IS NULL OR abs(amount_company - expected_amount) > {AMOUNT_TOLERANCE}"
    )


def resolve_reversal_chains(postings_df: DataFrame) -> DataFrame:
    """Follow each posting's reversal chain and return the original posting and the depth."""
    nodes_df = get_current_postings(postings_df, "reverses_posting_id").toDF(
        "node", "parent"
    )
    return resolve_roots(nodes_df).selectExpr(
        "node AS posting_id",
        "outcome",
        "root AS root_posting_id",
        "int(depth) AS depth",
    )


def trace_opportunities(
    opportunities_df: DataFrame, orders_df: DataFrame, postings_df: DataFrame
) -> DataFrame:
    """Return the order count, posting count, and posted and unposted amounts for each opportunity.

    Each level is pre-aggregated before it is joined to the next, so every join input has at most
    one row per join key and currency.
    """
    posting_totals_df = (
        get_current_postings(
            postings_df, "order_ref", "document_currency", "amount_doc"
        )
        .filter("order_ref IS NOT NULL")
        .groupBy(col("order_ref").alias("order_id"), "document_currency")
        .agg(expr("count(*) AS postings"), expr("sum(amount_doc) AS posted"))
    )
    order_headers_df = orders_df.selectExpr(
        "order_id", "updated_at", "opportunity_ref AS id"
    )
    linked_orders_df = get_latest_rows(
        order_headers_df, ["order_id"], ["updated_at"]
    ).filter("id IS NOT NULL")
    currency_totals_df = (
        linked_orders_df.join(posting_totals_df, "order_id")
        .select("id", "document_currency", "postings", "posted")
        .unionByName(
            linked_orders_df.selectExpr("id", "1L AS orders"), allowMissingColumns=True
        )
        .groupBy("id", "document_currency")
        .agg(*[F.sum(name).alias(name) for name in ("orders", "postings", "posted")])
    )
    group_cols = ["id", "stagename", "currencyisocode", "amount"]
    summary_df = (
        opportunities_df.select(*group_cols)
        .join(currency_totals_df, "id", "left")
        .groupBy(*group_cols)
        .agg(
            expr("coalesce(sum(orders), 0) AS order_count"),
            expr("coalesce(sum(postings), 0) AS posting_count"),
            expr(
                "coalesce(sum(posted) FILTER (WHERE document_currency = currencyisocode), 0) AS posted_amount"
            ),
            expr(
                "sum(IF(document_currency <=> currencyisocode, 0, nvl(postings, 0))) AS other_currency_postings"
            ),
        )
    )
    return summary_df.selectExpr("*", "amount - posted_amount AS unposted_amount")
