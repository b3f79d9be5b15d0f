"""Split an extract into marker ranges. As with cursor ranges, a slice's start is exclusive and its end inclusive."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tideline.catalog import TableSpec
from tideline.functions.columns import local_frame
from tideline.functions.times import ceil_div, from_micros, duration_micros, to_micros
from tideline.operators.extract import filter_after_cursor

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_BOUNDS_SCHEMA = "partition_id int, partition_start timestamp_ntz, partition_end timestamp_ntz, expected_records bigint"


@dataclass(frozen=True)
class TimeSlices:
    """Fixed-width time slices. Slice 1 starts at ``origin``; earlier slices are numbered 0, -1 and so on."""

    origin: datetime
    width: timedelta

    def number(self, marker: Column) -> Column:
        return ceil_div(to_micros(marker, self.origin), duration_micros(self.width))

    def end(self, slice_number: int) -> datetime:
        return self.origin + self.width * slice_number

    def bounds(self, slice_number: Column) -> list[Column]:
        return [
            from_micros(
                (slice_number - 1) * duration_micros(self.width), self.origin
            ).alias("partition_start"),
            from_micros(slice_number * duration_micros(self.width), self.origin).alias(
                "partition_end"
            ),
        ]

    def counts(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Return ``partition_id`` and ``expected_records`` for each non-empty slice."""
        marker = spec.marker(df)
        grouped = df.filter(marker.isNotNull()).groupBy(
            self.number(marker).alias("partition_id")
        )
        return grouped.agg(expr("count(*) AS expected_records"))


def build_slice_manifest(
    df: DataFrame, spec: TableSpec, slices: TimeSlices
) -> DataFrame:
    """List every slice from the origin to the maximum marker with its row count, including empty slices."""
    pending_df = filter_after_cursor(df, spec, slices.origin)
    last_slice = (
        pending_df.agg(slices.number(F.max(spec.marker(pending_df)))).first()[0] or 0
    )
    slice_numbers_df = df.sparkSession.range(1, last_slice + 1).toDF("partition_id")
    return slice_numbers_df.join(
        slices.counts(pending_df, spec), "partition_id", "left"
    ).select(
        "partition_id",
        lit(spec.table_name).alias("object_name"),
        lit(spec.marking_column).alias("partition_field"),
        *slices.bounds(col("partition_id")),
        expr("coalesce(expected_records, 0) AS expected_records"),
    )


def plan_balanced_slices(
    df: DataFrame, spec: TableSpec, cursor: datetime, num_slices: int
) -> DataFrame:
    """Split the rows after the cursor into ``num_slices`` slices of roughly equal size, with exact row counts.

    One pass computes approximate quantiles and a second counts the rows between them, avoiding a sort.
    Each slice ends on a marker present in the data. Rows with the same marker stay in one slice, which
    may leave subsequent slices empty.
    """
    pending_df = filter_after_cursor(df, spec, cursor)
    markers_df = pending_df.select(spec.marker(pending_df).alias("marker")).withColumn(
        "at", to_micros("marker").cast("double")
    )
    boundaries = markers_df.approxQuantile(
        "at", [i / num_slices for i in range(1, num_slices + 1)], 1 / QUANTILE_ACCURACY
    )
    slices, start = [], cursor
    if boundaries:
        slice_number = expr(_slice_number_sql("at", boundaries[:-1], 1)).alias("number")
        stats = {
            row.number: row
            for row in markers_df.groupBy(slice_number)
            .agg(F.max("marker"), count("marker"))
            .collect()
        }
        for slice_number in range(1, num_slices + 1):
            _, end, row_count = stats.get(slice_number, (slice_number, start, 0))
            slices.append((slice_number, start, end, row_count))
            start = end
    return local_frame(df.sparkSession, slices, _BOUNDS_SCHEMA)


def _slice_number_sql(column: str, boundaries: list[float], first_slice: int) -> str:
    """Build a nested-IF binary search that returns ``first_slice`` plus the number of boundaries below ``column``."""
    if not boundaries:
        return str(first_slice)
    mid = len(boundaries) // 2
    lower_sql = _slice_number_sql(column, boundaries[:mid], first_slice)
    upper_sql = _slice_number_sql(column, boundaries[mid + 1 :], first_slice + mid + 1)
    return f"IF({column} <= {boundaries[mid]!r}D, {lower_sql}, {upper_sql})"
