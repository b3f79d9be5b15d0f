"""Hot key detection and skew-aware joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tideline.functions.columns import as_column, row_hash
from tideline.session import get_shuffle_partitions
from tideline.storage import FileSystem, new_folder, write_with_metrics

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# With this many counters, the sketch's error is at most 0.022% of the input row count.
SKETCH_COUNTERS = 10_000
SKETCH_MERGE_GROUPS = 256
MIN_HOT_SHARE = 0.001


def find_frequent_values(
    values: DataFrame, column: str, min_share: float, by: Sequence[str]
) -> DataFrame:
    """Find the non-null values of ``column`` that make up at least ``min_share`` of each ``by`` group.

    A single pass builds a fixed-size frequent-items sketch per task, and the sketches are merged in
    two stages, so shuffle size and task memory do not grow with cardinality.
    Returns the group, the value, its ``estimated_rows`` and the group's exact ``total_rows``.
    """
    partial_sketches = (
        values.filter(col(column).isNotNull())
        .withColumn("_merge_group", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy(*by, "_merge_group")
        .agg(
            expr(f"approx_top_k_accumulate({column}, {SKETCH_COUNTERS}) AS sketch"),
            expr("count(*) AS rows"),
        )
    )
    merged_sketches = partial_sketches.groupBy(*by).agg(
        expr(f"approx_top_k_combine(sketch, {SKETCH_COUNTERS}) AS sketch"),
        expr("sum(rows) AS total_rows"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})) AS ({column}, estimated_rows)"
    return merged_sketches.selectExpr(*by, top_k_expr, "total_rows").filter(
        f"estimated_rows >= total_rows * {min_share}"
    )


def find_hot_keys(rows: DataFrame, key: Column) -> list:
    """Return the keys that would each fill at least half a shuffle partition. There are at most 1 / MIN_HOT_SHARE."""
    min_share = max(0.5 / get_shuffle_partitions(rows.sparkSession), MIN_HOT_SHARE)
    values = rows.select(lit("all").alias("scope"), key.alias("value"))
    return sorted(
        row.value
        for row in find_frequent_values(
            values, "value", min_share, by=["scope"]
        ).collect()
    )


def is_broadcastable(spark: SparkSession, folder: str, rows: int) -> bool:
    """Return whether the data in ``folder`` is within the broadcast limits on row count and size."""
    return (
        rows <= MAX_BROADCAST_ROWS
        and FileSystem(spark, folder).size(folder) <= MAX_BROADCAST_BYTES
    )


@dataclass(frozen=True)
class SkewAwareLookup:
    """A materialized lookup table with one or a few rows per key, for joins with skewed data."""

    table: DataFrame
    keys: tuple[str, ...]
    measured: dict
    fits_in_memory: bool

    @classmethod
    def stored(
        cls, rows: DataFrame, keys: Sequence[str], **metrics: Column
    ) -> SkewAwareLookup:
        """Materialize ``rows`` to shared storage, measuring their actual size and any additional ``metrics``."""
        spark = rows.sparkSession
        folder = new_folder(spark, "scratch")
        write_metrics = write_with_metrics(rows, folder, **metrics)
        can_broadcast = is_broadcastable(spark, folder, write_metrics["rows"])
        return cls(
            spark.read.schema(rows.schema).parquet(folder),
            tuple(keys),
            write_metrics,
            can_broadcast,
        )

    @property
    def rows(self) -> int:
        return self.measured["rows"]

    def join(
        self, facts: DataFrame, how: str = "inner", like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``facts`` to the lookup: inner, left, left_semi or left_anti.

        A small lookup is broadcast. Otherwise hot keys are salted across all shuffle partitions,
        and only the lookup rows for those keys are replicated. ``like`` is a materialized table
        to scan for hot keys when ``facts`` is expensive to compute.
        """
        if self.fits_in_memory:
            return facts.join(broadcast(self.table), list(self.keys), how)
        # Cast both sides' join keys to the fact table's types, since equal int and bigint values hash differently.
        key_hash = xxhash64(
            *[as_column(key).try_cast(facts.schema[key].dataType) for key in self.keys]
        )
        is_hot = key_hash.isin(find_hot_keys(facts if like is None else like, key_hash))
        num_salts = (
            when(is_hot, get_shuffle_partitions(facts.sparkSession))
            .otherwise(1)
            .cast("long")
        )
        salted_facts = facts.withColumn(
            "_salt", pmod(row_hash(facts.columns), num_salts)
        )
        salted_lookup = self.table.withColumn(
            "_salt", explode(sequence(lit(0).cast("long"), num_salts - 1))
        )
        return salted_facts.join(salted_lookup, [*self.keys, "_salt"], how).drop(
            "_salt"
        )
