"""Analysis of order status events, which may be late, duplicated, out of order or missing."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tideline.functions.times import EPOCH, duration_micros, micros_between, timestamp
from tideline.operators.ordered import RangePartitioning, nearest_non_null
from tideline.operators.versions import get_earliest_rows, get_latest_rows

EVENT_ID = "order_status_event_id"
ARRIVAL_ORDER = ["recorded_at", EVENT_ID]
OCCURRENCE_ORDER = ["occurred_at", EVENT_ID]

LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)
LAG_ACCURACY = 5_000


def feed() -> Column:
    """Return the event's source feed: the part of ``source_event_id`` before the first hyphen."""
    return expr("substring_index(source_event_id, '-', 1)")


def lag() -> Column:
    """Return the microseconds from event time to arrival time. Producer clock skew can make this negative."""
    return micros_between("occurred_at", "recorded_at")


def is_late() -> Column:
    return lag() > duration_micros(LATE_ARRIVAL_THRESHOLD)


def filter_known_arrivals(events: DataFrame) -> DataFrame:
    """Keep events with a known arrival time. The source uses the epoch as a sentinel for unknown ones."""
    return events.filter(col("recorded_at") > timestamp(EPOCH))


def with_prior_event(
    events: DataFrame, columns: list[str], **prior_cols: str
) -> DataFrame:
    """Deduplicate events to their first delivery and add ``prior_cols`` from the previous event per ``order_id``."""
    projected_df = events.select(
        *dict.fromkeys(
            [
                "source_event_id",
                "order_id",
                *ARRIVAL_ORDER,
                "occurred_at",
                *columns,
                *prior_cols.values(),
            ]
        )
    )
    deduplicated_df = get_earliest_rows(
        projected_df, ["source_event_id"], ARRIVAL_ORDER
    ).drop("source_event_id", "recorded_at")
    partitioning = RangePartitioning.sampled(events, ["order_id"], OCCURRENCE_ORDER)
    return partitioning.scan(
        deduplicated_df,
        before={name: nearest_non_null(column) for name, column in prior_cols.items()},
    )


def find_status_gaps(events: DataFrame) -> DataFrame:
    """Find events whose ``previous_status`` disagrees with the prior event, indicating a missing or misordered event."""
    transitions = with_prior_event(
        events,
        ["previous_status"],
        expected_status="new_status",
        prior_event_id=EVENT_ID,
    )
    return transitions.filter("NOT previous_status <=> expected_status").select(
        EVENT_ID,
        "order_id",
        "occurred_at",
        "previous_status",
        "expected_status",
        "prior_event_id",
    )


def summarize_sla(events: DataFrame) -> DataFrame:
    """Summarize SLA deadlines, breaches and wait times since the prior event, per week and status."""
    transitions = with_prior_event(
        events, ["new_status", "sla_due_at"], prior_at="occurred_at"
    )
    wait_times = transitions.withColumn(
        "wait", micros_between("prior_at", "occurred_at")
    )
    return wait_times.groupBy(
        expr("date(occurred_at) - weekday(date(occurred_at)) AS week_start"),
        "new_status",
    ).agg(
        expr("count(*) AS event_count"),
        expr("count(sla_due_at) AS with_deadline"),
        expr("count_if(occurred_at > sla_due_at) AS missed_deadline"),
        expr(
            "double(sum(CAST(wait AS DECIMAL(20, 0)))) / nullif(count(wait), 0) / 1e6 AS mean_wait_seconds"
        ),
        expr("max(wait) / 1e6 AS max_wait_seconds"),
    )


def find_header_mismatches(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Find orders whose header status differs from their latest event, and report which side is stale."""
    headers = orders.selectExpr(
        "order_id", "status AS header_status", "updated_at AS header_updated_at"
    )
    event_statuses = events.selectExpr(
        "order_id",
        "new_status AS event_status",
        "occurred_at AS event_occurred_at",
        EVENT_ID,
    )
    joined_df = get_latest_rows(headers, ["order_id"], ["header_updated_at"]).join(
        get_latest_rows(
            event_statuses, ["order_id"], ["event_occurred_at", EVENT_ID]
        ).drop(EVENT_ID),
        "order_id",
        "left",
    )
    return joined_df.filter("NOT header_status <=> event_status").selectExpr(
        "*",
        "CASE WHEN event_status IS NULL THEN 'NO_EVENTS' "
        "WHEN event_occurred_at > header_updated_at THEN 'HEADER_BEHIND' ELSE 'EVENTS_BEHIND' END AS verdict",
    )


def compute_lag_percentiles(events: DataFrame) -> DataFrame:
    """Estimate arrival lag percentiles per feed from mergeable quantile sketches, to help size the lookback window."""
    lags = filter_known_arrivals(events).select(
        feed().alias("feed"), lag().alias("lag")
    )
    summary = lags.groupBy("feed").agg(
        expr("count(*) AS row_count"),
        expr(f"percentile_approx(lag, array(0.5, 0.95, 0.99), {LAG_ACCURACY}) AS lags"),
        expr("max(lag) AS max_lag_micros"),
    )
    percentile_exprs = [
        f"lags[{index}] AS p{percentile}_lag_micros"
        for index, percentile in enumerate((50, 95, 99))
    ]
    return summary.selectExpr("feed", "row_count", *percentile_exprs, "max_lag_micros")
