"""Classifiers that predict which status events will arrive late or be flagged as anomalies by staff."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, concat_ws, expr, log, signum

from tideline.functions.times import micros_between
from tideline.models.classifier import CategoryClassifier
from tideline.operators.status_events import feed, lag


def build_late_arrival_classifier() -> CategoryClassifier:
    """Build a classifier using only features known at event time: feed, status transition and timing."""
    hour = F.hour("occurred_at")
    weekday = expr("weekday(date(occurred_at))")
    return CategoryClassifier(
        {
            "feed": feed(),
            "transition": _cross_features("previous_status", "new_status"),
            "hour": hour,
            "feed_hour": _cross_features(feed(), hour),
            "feed_weekday": _cross_features(feed(), weekday),
            "overdue": expr("occurred_at > sla_due_at"),
        }
    )


def build_anomaly_classifier() -> CategoryClassifier:
    """Build a classifier using the full loaded row: status transition, SLA deadline, time of day and arrival delay."""
    hour = F.hour("occurred_at")
    delay_bucket = _bucketize_duration(lag())
    return CategoryClassifier(
        {
            "feed": feed(),
            "transition": _cross_features("previous_status", "new_status"),
            "status_sla": _cross_features("new_status", "sla_status"),
            "overdue": _bucketize_duration(micros_between("sla_due_at", "occurred_at")),
            "hour": hour,
            "feed_hour": _cross_features(feed(), hour),
            "weekday": expr("weekday(date(occurred_at))"),
            "delay": delay_bucket,
            "feed_delay": _cross_features(feed(), delay_bucket),
        }
    )


def _cross_features(*columns: Column | str) -> Column:
    return concat_ws("|", *columns)


def _bucketize_duration(micros: Column) -> Column:
    """Bucket a duration on a base-4 log scale of minutes, preserving its sign."""
    return (signum(micros) * ceil(log(4.0, F.abs(micros) / 60e6 + 1))).cast("int")
