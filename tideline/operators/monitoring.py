"""Replication monitoring: run history, data freshness and hourly volume outliers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from tideline.catalog import RUN_TIMESTAMP_COLUMN
from tideline.functions.times import (
    floor_div,
    from_micros,
    duration_micros,
    micros_between,
    to_micros,
)
from tideline.operators.ordered import (
    RangePartitioning,
    running_max,
    nearest_non_null,
    total,
)
from tideline.storage import materialize_with_metrics

MAX_RUN_GAP = timedelta(hours=36)
MAX_LOAD_DELAY = timedelta(hours=24)
OUTLIER_DEVIATIONS = 5

_MICROS_PER_HOUR = duration_micros(timedelta(hours=1))
_HOURS_PER_WEEK = 168


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    **aggregates: Column,
) -> DataFrame:
    """Compute exact percentiles of ``value_col`` per key using the nearest-rank method.

    Spark's exact percentile holds a group's values in one task. This instead counts rows per distinct value
    and ranks them across range partitions. ``aggregates`` run on those counts, using ``value_col`` and ``rows``.
    """
    value_counts_df = df.groupBy(*keys, value_col).agg(expr("count(*) AS rows"))
    ranked_df = RangePartitioning.sampled(df, keys, [value_col]).scan(
        value_counts_df, before={"below": total("rows")}, after={"above": total("rows")}
    )
    percentile_aggs = [
        expr(
            f"min({value_col}) FILTER (WHERE (below + rows) * 100 >= (below + rows + above) * {percentile}) AS {name}"
        )
        for name, percentile in percentiles.items()
    ]
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return ranked_df.groupBy(*keys).agg(
        expr("sum(rows) AS row_count"), *percentile_aggs, *extra_aggs
    )


def build_run_history(
    loaded_df: DataFrame, max_gap: timedelta = MAX_RUN_GAP
) -> DataFrame:
    """Rebuild each table's run history from the ``table_name``, ``marker`` and run timestamp of its warehouse rows."""
    runs_df = loaded_df.groupBy("table_name", RUN_TIMESTAMP_COLUMN).agg(
        expr("count(*) AS rows_loaded"),
        expr("min(marker) AS first_marker"),
        expr("max(marker) AS last_marker"),
    )
    prior_run_aggs = {
        "rows_before": total("rows_loaded"),
        "cursor_before": running_max("last_marker"),
        "previous_run": nearest_non_null(RUN_TIMESTAMP_COLUMN),
    }
    return (
        RangePartitioning.sampled(loaded_df, ["table_name"], [RUN_TIMESTAMP_COLUMN])
        .scan(runs_df, before=prior_run_aggs)
        .select(
            *runs_df.columns,
            expr("rows_before + rows_loaded AS total_rows"),
            expr("greatest(cursor_before, last_marker) AS cursor_after"),
            "previous_run",
            coalesce(
                micros_between("previous_run", RUN_TIMESTAMP_COLUMN)
                > duration_micros(max_gap),
                lit(False),
            ).alias("after_gap"),
        )
    )


def compute_freshness(
    loaded_df: DataFrame, max_delay: timedelta = MAX_LOAD_DELAY
) -> DataFrame:
    """Summarize the load delay from ``marker`` to run timestamp, per table and marker date."""
    delays_df = loaded_df.select(
        "table_name",
        expr("date(marker) AS marker_date"),
        micros_between("marker", RUN_TIMESTAMP_COLUMN).alias("delay"),
    )
    return compute_exact_percentiles(
        delays_df,
        ["table_name", "marker_date"],
        "delay",
        {"median_delay_micros": 50, "p95_delay_micros": 95},
        max_delay_micros=F.max("delay"),
        overdue_rows=expr(f"sum(IF(delay > {duration_micros(max_delay)}, rows, 0))"),
    )


def detect_volume_outliers(
    df: DataFrame, timestamp_col: str, max_deviations: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Count rows per hour, including empty hours, and flag outliers against the baseline for that hour of the week.

    Uses the median and median absolute deviation (MAD), so an outage does not shift the baseline.
    """
    hourly_df = df.groupBy(
        floor_div(to_micros(timestamp_col), _MICROS_PER_HOUR).alias("hour")
    ).agg(expr("count(*) AS row_count"))
    counts_df, metrics = materialize_with_metrics(
        hourly_df, first=F.min("hour"), last=F.max("hour")
    )
    calendar_df = df.sparkSession.range(
        *((metrics["first"], metrics["last"] + 1) if metrics["rows"] else (0,))
    ).toDF("hour")
    hours_df = calendar_df.join(counts_df, "hour", "left").selectExpr(
        "hour",
        "coalesce(row_count, 0) AS row_count",
        f"pmod(hour, {_HOURS_PER_WEEK}) AS hour_of_week",
    )
    for baseline_sql in (
        "median(row_count) AS usual_count",
        "median(abs(row_count - usual_count)) AS usual_deviation",
    ):
        # The baseline has only one row per hour of the week, so it is safe to broadcast.
        hours_df = hours_df.join(
            broadcast(hours_df.groupBy("hour_of_week").agg(expr(baseline_sql))),
            "hour_of_week",
        )
    margin_sql = f"{max_deviations} * greatest(usual_deviation, 1)"
    return hours_df.select(
        from_micros(col("hour") * _MICROS_PER_HOUR).alias("hour_start"),
        "row_count",
        "usual_count",
        "usual_deviation",
        expr(
            f"CASE WHEN row_count > usual_count + {margin_sql} THEN 'HIGH' "
            f"WHEN row_count < usual_count - {margin_sql} THEN 'LOW' ELSE 'NORMAL' END AS verdict"
        ),
    )
