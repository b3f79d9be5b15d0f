"""Load audit log in JSON Lines format, with one event per unit of work."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tideline.functions.times import timestamp
from tideline.operators.constraints import INVALID_COLUMNS

EVENT_SCHEMA = (
    "timestamp timestamp_ntz, partition_id string, status string, "
    "metrics struct<records_received: bigint, records_rejected: bigint, records_written: bigint>, "
    "error struct<type: string, message: string>"
)
VALIDATION_ERROR = "DataValidationError"

_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def build_load_events(
    records_df: DataFrame, units_df: DataFrame, unit_column: str, logged_at: datetime
) -> DataFrame:
    """Aggregate typed records into one event per ``unit_column`` value. Empty units succeed with zero counts."""
    # Placeholder rows from ``units_df`` have a null ``INVALID_COLUMNS`` value, so they are not counted as records.
    metrics_df = (
        records_df.select(unit_column, INVALID_COLUMNS)
        .unionByName(units_df, allowMissingColumns=True)
        .groupBy(unit_column)
        .agg(
            expr(f"count({INVALID_COLUMNS}) AS records_received"),
            expr(f"count_if({INVALID_COLUMNS} != '') AS records_rejected"),
            expr(f"count_if({INVALID_COLUMNS} = '') AS records_written"),
            expr(f"max({INVALID_COLUMNS}) AS example"),
        )
    )
    message = "records_rejected || ' of ' || records_received || ' records do not fit, for example in ' || example"
    return metrics_df.select(
        timestamp(logged_at).alias("timestamp"),
        col(unit_column).cast("string").alias("partition_id"),
        expr("IF(records_rejected > 0, 'FAILED', 'SUCCESS') AS status"),
        expr("struct(records_received, records_rejected, records_written) AS metrics"),
        expr(
            f"IF(records_rejected > 0, struct('{VALIDATION_ERROR}' AS type, {message} AS message), NULL) AS error"
        ),
    )


def build_table_event(
    table: str,
    logged_at: datetime,
    received: int,
    written: int,
    error_message: str | None,
) -> tuple:
    """Build an ``EVENT_SCHEMA`` row for one table load. On error, all received rows count as rejected."""
    metrics = {
        "records_received": received,
        "records_rejected": received if error_message else 0,
        "records_written": written,
    }
    error = (
        {"type": VALIDATION_ERROR, "message": error_message} if error_message else None
    )
    return logged_at, table, "FAILED" if error_message else "SUCCESS", metrics, error


def append_events(events_df: DataFrame, log_dir: str) -> None:
    """Append events to the log. Only failed events have an ``error`` object."""
    events_df.write.mode("append").options(ignoreNullFields=True, **_TIME_FORMAT).json(
        log_dir
    )


def read_events(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the event log as a flattened DataFrame."""
    return (
        spark.read.schema(EVENT_SCHEMA)
        .options(mode="FAILFAST", **_TIME_FORMAT)
        .json(log_dir)
        .selectExpr(
            "partition_id",
            "timestamp AS logged_at",
            "status",
            "metrics.*",
            "error.type AS error_type",
            "error.message AS error_message",
        )
    )
