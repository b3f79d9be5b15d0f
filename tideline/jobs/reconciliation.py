"""Jobs that reconcile the warehouse with its sources, and the sources with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tideline.functions.columns import union_all
from tideline.jobs.dataset import (
    ACCOUNTS,
    CUSTOMERS,
    FX_RATES,
    OPPORTUNITIES,
    ORDERS,
    POSTINGS,
    STATUS_EVENTS,
    Dataset,
)
from tideline.operators import ledger, reconcile
from tideline.operators.records import get_active_objects
from tideline.operators.status_events import find_status_gaps, find_header_mismatches
from tideline.operators.versions import get_latest_rows


def missed_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and customer versions that were never loaded and that the strict cursor filter now skips."""
    dataset = Dataset(spark, data_dir)
    # An order counts as loaded if any version of it is present; customers are matched per version.
    keys_by_spec = {
        dataset.plain_spec(ORDERS): ["order_id"],
        dataset.plain_spec(CUSTOMERS): ["customer_id", "updated_at"],
    }
    cursors = dataset.cursors(list(keys_by_spec))
    reports = []
    for spec, keys in keys_by_spec.items():
        inputs = dataset.source_rows(spec.id), dataset.loaded_rows(spec.id)
        missed = reconcile.find_missed_rows(
            *inputs, spec, cursors[spec.id], keys
        ).withColumnRenamed(keys[0], "entity_id")
        table_name = lit(spec.table_name).alias("table_name")
        reports.append(
            missed.select(table_name, "entity_id", "updated_at", "marker", "reason")
        )
    return union_all(reports)


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and warehouse orders by key, flagging those that are pending, missed, deleted or different."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.plain_spec(ORDERS)
    inputs = dataset.source_rows(ORDERS), dataset.loaded_rows(ORDERS)
    return reconcile.reconcile_current_rows(
        *inputs, spec, dataset.cursors([spec])[ORDERS], "order_id", "updated_at"
    )


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and warehouse customer versions by daily totals and content to identify days to reload."""
    dataset = Dataset(spark, data_dir)
    inputs = dataset.source_rows(CUSTOMERS), dataset.loaded_rows(CUSTOMERS)
    daily_totals = reconcile.reconcile_days(
        *inputs, dataset.plain_spec(CUSTOMERS), "credit_limit_usd"
    )
    return daily_totals.withColumnsRenamed(
        {"source_amount": "source_credit", "target_amount": "target_credit"}
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys. Neither the sources nor the warehouse enforce referential integrity."""
    dataset = Dataset(spark, data_dir)
    orders = dataset.source_rows(ORDERS)
    postings = dataset.source_rows(POSTINGS)
    relations = {
        "order_customer": (
            orders,
            "customer_id",
            "created_at",
            dataset.source_rows(CUSTOMERS),
            "customer_id",
        ),
        "event_order": (
            dataset.source_rows(STATUS_EVENTS),
            "order_id",
            "recorded_at",
            orders,
            "order_id",
        ),
        "posting_order": (postings, "order_ref", "created_at", orders, "order_id"),
        "posting_reversal": (
            postings,
            "reverses_posting_id",
            "created_at",
            postings,
            "posting_id",
        ),
        "warehouse_order_customer": (
            dataset.loaded_rows(ORDERS),
            "customer_id",
            "created_at",
            dataset.loaded_rows(CUSTOMERS),
            "customer_id",
        ),
    }
    return union_all(
        reconcile.find_orphan_keys(*args).select(lit(name).alias("relation"), "*")
        for name, args in relations.items()
    )


def status_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing or out-of-order status events by comparing each previous status with the preceding event."""
    return find_status_gaps(Dataset(spark, data_dir).source_rows(STATUS_EVENTS))


def order_status_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose header does not match their latest status event."""
    dataset = Dataset(spark, data_dir)
    return find_header_mismatches(
        dataset.source_rows(ORDERS), dataset.source_rows(STATUS_EVENTS)
    )


def account_customer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match active CRM accounts to customers by account number, flagging gaps, duplicates and country mismatches."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.spec(ACCOUNTS)
    accounts = get_active_objects(
        dataset.account_records(spec.column_names),
        spec,
        ["accountnumber", "billingcountry"],
    )
    customers = dataset.source_rows(CUSTOMERS).select(
        "customer_id", "updated_at", "account_number", "country"
    )
    return reconcile.reconcile_accounts(
        accounts, get_latest_rows(customers, ["customer_id"], ["updated_at"])
    )


def opportunity_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each active CRM opportunity through its orders to the ledger, across all three sources."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.spec(OPPORTUNITIES)
    opportunities = get_active_objects(
        dataset.opportunity_records(spec.column_names),
        spec,
        ["stagename", "currencyisocode", "amount"],
    )
    return ledger.trace_opportunities(
        opportunities, dataset.source_rows(ORDERS), dataset.source_rows(POSTINGS)
    )


def posting_fx_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that were not converted at the effective FX rate, or that have no effective rate."""
    dataset = Dataset(spark, data_dir)
    return ledger.find_conversion_errors(
        dataset.source_rows(POSTINGS), dataset.source_rows(FX_RATES)
    )


def posting_reversal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each reversal chain to its original posting, flagging broken and circular chains."""
    return ledger.resolve_reversal_chains(
        Dataset(spark, data_dir).source_rows(POSTINGS)
    )
