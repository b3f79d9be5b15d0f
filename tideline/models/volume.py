"""Forecast the number of new rows per table and day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, median, regr_intercept, regr_slope

from tideline.functions.columns import local_frame

# When fitting the trend, clip each day's relative deviation from its weekday median to this limit.
OUTLIER_LIMIT = 0.5


def forecast_daily_rows(
    markers_df: DataFrame,
    table_names: Sequence[str],
    start_date: date,
    end_date: date,
    horizon_days: int,
) -> DataFrame:
    """Forecast daily row counts per ``table_name`` from its ``marker`` values in an inclusive training date range.

    Each prediction is the weekday's median count multiplied by a linear trend. The trend is fitted to
    each day's ratio to that median, clipped so that an outage or a bulk import cannot distort it. After a
    single aggregation, the model operates on one row per table and calendar day.
    """
    training_days = (end_date - start_date).days + 1
    observations_df = markers_df.selectExpr(
        "table_name", f"datediff(date(marker), DATE'{start_date}') AS day", "1L AS rows"
    )
    calendar_df = local_frame(
        markers_df.sparkSession, [(name,) for name in table_names], "table_name string"
    ).selectExpr(
        "table_name", f"explode(sequence(0, {training_days + horizon_days - 1})) AS day"
    )
    daily_counts_df = (
        observations_df.filter(f"day >= 0 AND day < {training_days}")
        .union(calendar_df.selectExpr("*", f"IF(day < {training_days}, 0L, NULL)"))
        .groupBy("table_name", "day")
        .agg(expr("sum(rows) AS rows"))
    )
    table_window = (
        Window.partitionBy("table_name")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    baseline_df = daily_counts_df.withColumn(
        "usual", median("rows").over(Window.partitionBy("table_name", col("day") % 7))
    )
    clipped_ratio = expr(
        f"IF(usual > 0 AND rows >= 0, least(greatest(rows / usual, 1 - {OUTLIER_LIMIT}), 1 + {OUTLIER_LIMIT}), NULL)"
    )
    intercept, slope = [
        regr_fn(clipped_ratio, "day").over(table_window)
        for regr_fn in (regr_intercept, regr_slope)
    ]
    trend = intercept + slope * col("day")
    return (
        baseline_df.withColumn("trend", trend)
        .filter(f"day >= {training_days}")
        .selectExpr(
            "table_name",
            f"DATE'{start_date}' + day AS marker_date",
            "greatest(bigint(round(coalesce(usual, 0) * coalesce(trend, 1))), 0) AS predicted_rows",
        )
    )
