"""Jobs that train models on historical rows and generate predictions for later ones."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tideline.functions.names import account_key
from tideline.functions.times import timestamp
from tideline.jobs.dataset import (
    ACCOUNTS,
    CUSTOMERS,
    ORDERS,
    POSTINGS,
    STATUS_EVENTS,
    Dataset,
)
from tideline.models.classifier import CategoryClassifier
from tideline.models.linking import (
    find_best_matches,
    generate_candidate_pairs,
    materialize_profiles,
    train_linker,
)
from tideline.models.status_events import (
    build_anomaly_classifier,
    build_late_arrival_classifier,
)
from tideline.models.volume import forecast_daily_rows
from tideline.operators.records import CREATED, get_current_objects
from tideline.operators.status_events import EVENT_ID, is_late, filter_known_arrivals
from tideline.operators.versions import get_latest_rows
from tideline.plans.backlog import load_mode
from tideline.storage import new_folder

EVENT_TRAINING_CUTOFF = datetime(2025, 4, 1)


def forecast_load_volume(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 4, 16),
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast the daily new row count and the resulting load mode for each growing table."""
    tables = [STATUS_EVENTS, ORDERS, POSTINGS]
    markers = Dataset(spark, data_dir).markers(tables)
    forecast = forecast_daily_rows(
        markers,
        [table.table_name for table in tables],
        first_day,
        last_day,
        horizon_days,
    )
    return forecast.withColumn("predicted_mode", load_mode("predicted_rows"))


def predict_late_arrival(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = EVENT_TRAINING_CUTOFF
) -> DataFrame:
    """Predict each recent status event's late-arrival probability to assess which data may still be incomplete."""
    events = filter_known_arrivals(
        Dataset(spark, data_dir).source_rows(STATUS_EVENTS)
    ).withColumn("is_late", is_late())
    scored = _train_and_score(
        build_late_arrival_classifier(),
        events,
        when(col("is_late"), "late"),
        train_cutoff,
    )
    return scored.selectExpr(EVENT_ID, "is_late", "probability AS late_probability")


def classify_status_anomaly(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = EVENT_TRAINING_CUTOFF
) -> DataFrame:
    """Train on staff labels and predict the anomaly probability and type of each recent status event."""
    events = Dataset(spark, data_dir).source_rows(STATUS_EVENTS)
    scored = _train_and_score(
        build_anomaly_classifier(), events, col("anomaly_type"), train_cutoff
    )
    return scored.selectExpr(
        EVENT_ID,
        "anomaly_type",
        "probability AS anomaly_probability",
        "likeliest AS predicted_type",
    )


def match_accounts_to_customers(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Link each recent CRM account to a customer by name and profile, as a fallback for incorrect account numbers.

    Account numbers provide the training labels for accounts created before the cutoff and are ignored for the rest.
    """
    dataset = Dataset(spark, data_dir)
    spec = dataset.spec(ACCOUNTS)
    fields = [
        "name",
        "industry",
        "billingcountry",
        "numberofemployees",
        "accountnumber",
    ]
    accounts = get_current_objects(
        dataset.account_records(spec.column_names),
        spec,
        fields,
        {"created_at": CREATED},
    )
    accounts = accounts.withColumnsRenamed(
        {"billingcountry": "country", "numberofemployees": "employees"}
    )
    accounts = materialize_profiles(
        accounts.withColumn("account_key", account_key("accountnumber"))
    )
    versions = (
        dataset.source_rows(CUSTOMERS)
        .withColumn("account_key", account_key("account_number"))
        .selectExpr(
            "customer_id",
            "updated_at",
            "customer_name AS name",
            "industry",
            "country",
            "employee_count AS employees",
            "account_key",
        )
    )
    pairs = generate_candidate_pairs(
        accounts,
        materialize_profiles(
            get_latest_rows(versions, ["customer_id"], ["updated_at"])
        ),
    )

    model_dir = new_folder(spark, "model")
    is_train = col("account.created_at") < timestamp(train_cutoff)
    train_linker(pairs.filter(is_train), model_dir)
    matches = find_best_matches(pairs.filter(~is_train), model_dir)
    return (
        accounts.filter(col("created_at") >= timestamp(train_cutoff))
        .select("id")
        .join(matches, "id", "left")
    )


def _train_and_score(
    classifier: CategoryClassifier,
    events: DataFrame,
    label: Column,
    train_cutoff: datetime,
) -> DataFrame:
    model_dir = new_folder(events.sparkSession, "model")
    is_train = col("occurred_at") < timestamp(train_cutoff)
    classifier.train(events.filter(is_train), label, model_dir)
    return classifier.score(events.filter(~is_train), model_dir)
