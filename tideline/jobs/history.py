"""Jobs that build analytics tables from the append-only customer version history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tideline.catalog import RUN_TIMESTAMP_COLUMN
from tideline.jobs.dataset import CUSTOMERS, ORDERS, Dataset
from tideline.operators.ordered import asof_join
from tideline.operators.versions import (
    build_change_feed,
    get_versions_as_of,
    get_latest_rows,
    build_scd2_intervals,
)

CUSTOMER_KEY = ["customer_id"]
CUSTOMER_ATTRIBUTES = [
    "account_number",
    "customer_name",
    "segment",
    "industry",
    "region",
    "company_code",
    "country",
    "employee_count",
    "credit_limit_usd",
    "payment_terms_days",
    "is_active",
]
REPORT_TIMES = (datetime(2025, 2, 1), datetime(2025, 2, 24), datetime(2025, 4, 1))


def customer_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's latest version, with its version count and first load timestamp."""
    dataset = Dataset(spark, data_dir)
    aggregates = {
        "versions": expr("count(*)"),
        "first_loaded_at": F.min(RUN_TIMESTAMP_COLUMN),
    }
    return dataset.publish(
        get_latest_rows(
            dataset.loaded_rows(CUSTOMERS), CUSTOMER_KEY, ["updated_at"], **aggregates
        ),
        "ops",
        "customers_current",
    )


def customer_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 dimension with one row per validity interval of a customer's attributes."""
    dataset = Dataset(spark, data_dir)
    intervals = build_scd2_intervals(
        dataset.loaded_rows(CUSTOMERS), CUSTOMER_KEY, "updated_at", CUSTOMER_ATTRIBUTES
    )
    return dataset.publish(intervals, "ops", "customer_dimension")


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer attribute change with its timestamp and its old and new values."""
    return build_change_feed(
        Dataset(spark, data_dir).loaded_rows(CUSTOMERS),
        CUSTOMER_KEY,
        "updated_at",
        CUSTOMER_ATTRIBUTES,
    )


def warehouse_as_of_run(
    spark: SparkSession, data_dir: str, as_of_times: Sequence[datetime] = REPORT_TIMES
) -> DataFrame:
    """Reconstruct point-in-time snapshots of the loaded customers, to explain historical reports."""
    return get_versions_as_of(
        Dataset(spark, data_dir).loaded_rows(CUSTOMERS),
        CUSTOMER_KEY,
        "updated_at",
        as_of_times,
    )


def orders_with_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each order to the customer version in effect when the order was created."""
    dataset = Dataset(spark, data_dir)
    attributes = ["segment", "region", "credit_limit_usd", "is_active"]
    customer_versions = dataset.source_rows(CUSTOMERS).select(
        *CUSTOMER_KEY, "updated_at", *attributes
    )
    orders = dataset.source_rows(ORDERS).select(
        "order_id", *CUSTOMER_KEY, "created_at", "updated_at"
    )
    latest_orders = get_latest_rows(orders, ["order_id"], ["updated_at"])
    return asof_join(
        latest_orders,
        customer_versions,
        CUSTOMER_KEY,
        "created_at",
        "updated_at",
        like=orders,
    ).selectExpr(
        "order_id",
        *CUSTOMER_KEY,
        "created_at",
        "in_force.updated_at AS customer_updated_at",
        *[f"in_force.{name}" for name in attributes],
        "CASE WHEN in_force IS NOT NULL THEN 'MATCHED' WHEN upcoming IS NOT NULL THEN 'BEFORE_FIRST_VERSION' "
        "ELSE 'UNKNOWN_CUSTOMER' END AS match_status",
    )
