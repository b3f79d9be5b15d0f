"""Query append-only version histories: latest rows, SCD2 intervals, change feeds and point-in-time snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    when,
)

from tideline.catalog import RUN_TIMESTAMP_COLUMN
from tideline.functions.columns import quote_identifiers, as_column, struct_of
from tideline.functions.times import timestamp
from tideline.operators.ordered import RangePartitioning, nearest_non_null, total


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, plus any extra aggregates over all rows for that key.

    An aggregate with the same name as a column replaces it. This uses an aggregation rather than a
    window, so each task shuffles one row per key regardless of how many versions the key has.
    """
    return _deduplicate_by_key(rows, keys, order_by, max_by, aggregates)


def get_earliest_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the earliest row per key. See :func:`get_latest_rows`."""
    return _deduplicate_by_key(rows, keys, order_by, min_by, aggregates)


def build_scd2_intervals(
    df: DataFrame, keys: Sequence[str], time_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 dimension, collapsing consecutive versions with identical attributes into one row."""
    partitioning = RangePartitioning.sampled(df, keys, [time_column])
    attribute_values = struct_of(attributes)
    with_previous_df = partitioning.scan(
        df.select(*quote_identifiers([*keys, *attributes, time_column])),
        before={"_previous": nearest_non_null(attribute_values)},
        after={"_later": total(lit(1))},
    )
    starts_df = with_previous_df.filter(
        ~attribute_values.eqNullSafe(col("_previous"))
    ).drop("_previous")
    # An interval's version count is the number of versions after its start minus the number after the next start.
    return partitioning.scan(
        starts_df,
        after={
            "valid_to": nearest_non_null(time_column),
            "_later_than_next": nearest_non_null("_later"),
        },
    ).select(
        *quote_identifiers([*keys, *attributes]),
        as_column(time_column).alias("valid_from"),
        "valid_to",
        expr("isnull(valid_to) AS is_current"),
        expr("_later - coalesce(_later_than_next, -1) AS versions"),
    )


def build_change_feed(
    df: DataFrame, keys: Sequence[str], time_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per attribute change between consecutive versions, with old and new values as strings."""
    string_values = expr(
        f"array({', '.join(f'CAST({name} AS STRING)' for name in quote_identifiers(attributes))})"
    )
    with_previous_df = RangePartitioning.sampled(df, keys, [time_column]).scan(
        df.select(
            *quote_identifiers([*keys, time_column]), string_values.alias("new_value")
        ),
        before={
            f"previous_{time_column}": nearest_non_null(time_column),
            "old_value": nearest_non_null("new_value"),
        },
    )
    return (
        with_previous_df.filter("old_value != new_value")
        .withColumn("column_name", lit(list(attributes)))
        .select(
            *quote_identifiers([*keys, time_column, f"previous_{time_column}"]),
            inline(arrays_zip("column_name", "old_value", "new_value")),
        )
        .filter("NOT old_value <=> new_value")
        .select(
            *quote_identifiers(
                [
                    *keys,
                    time_column,
                    "column_name",
                    f"previous_{time_column}",
                    "old_value",
                    "new_value",
                ]
            )
        )
    )


def get_versions_as_of(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    as_of_times: Sequence[datetime],
) -> DataFrame:
    """For each ``as_of`` timestamp, return the latest version of each key loaded at or before it.

    ``was_stale`` is true if the source already had a newer version that was only loaded by a later run.
    """
    was_loaded = col(RUN_TIMESTAMP_COLUMN) <= col("as_of")
    existed_in_source = as_column(time_column) <= col("as_of")
    return (
        df.withColumn(
            "as_of", explode(array(*[timestamp(as_of) for as_of in as_of_times]))
        )
        .filter(was_loaded | existed_in_source)
        .groupBy("as_of", *quote_identifiers(keys))
        .agg(
            max_by(
                struct_of(df.columns), when(was_loaded, as_column(time_column))
            ).alias("_known"),
            F.max(when(existed_in_source, as_column(time_column))).alias("_newest"),
        )
        .filter("_known IS NOT NULL")
        .select(
            "as_of",
            "_known.*",
            coalesce(col("_newest") > col("_known")[time_column], lit(False)).alias(
                "was_stale"
            ),
        )
    )


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func,
    aggregates: dict,
) -> DataFrame:
    value_columns = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    deduplicated_df = rows.groupBy(*quote_identifiers(keys)).agg(
        agg_func(struct_of(value_columns), struct_of(order_by)).alias("_row"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    flattened_df = deduplicated_df.selectExpr(
        *quote_identifiers(keys), "_row.*", *quote_identifiers(aggregates)
    )
    return flattened_df.selectExpr(
        *quote_identifiers(dict.fromkeys([*rows.columns, *aggregates]))
    )
