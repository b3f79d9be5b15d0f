"""Compact sketches of large tables. Each is built in one pass and can be stored and queried without the source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from tideline.catalog import TABLE_KEY, TableSpec
from tideline.functions.columns import quote_identifiers, row_hash
from tideline.functions.times import timestamp, to_micros

MARKER_QUANTILES = 1_000
QUANTILE_ACCURACY = 2_000

# 2 ** 15 registers give a standard error of 0.6%.
HLL_PRECISION = 15

# Eight 64-bit words per 28 keys cost 2.6 bytes per key, with a false positive rate of about 0.06%.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 28


def compute_marker_statistics(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Summarize a table in one row of a few kilobytes: row counts, the maximum marker and 1,000 marker quantiles."""
    probabilities = f"array({', '.join(f'{(step + 0.5) / MARKER_QUANTILES}D' for step in range(MARKER_QUANTILES))})"
    marker = spec.marker(df)
    summary = df.agg(
        expr("count(*) AS rows"),
        count(marker).alias("marked_rows"),
        F.max(marker).alias("last_marker"),
        percentile_approx(
            to_micros(marker), expr(probabilities), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    return summary.select(*spec.labels(), "*")


def estimate_pending(statistics: DataFrame, cursors: Sequence[datetime]) -> DataFrame:
    """Estimate the number of rows after each cursor, per table. The estimate is 0 if and only if there are none."""
    cursor_stats = statistics.withColumn(
        "highest_watermark", explode(array(*map(timestamp, cursors)))
    )
    pending_fraction = (
        "size(filter(quantiles, quantile -> quantile > cursor)) / size(quantiles)"
    )
    pending_count = f"greatest(bigint(round(marked_rows * {pending_fraction})), 1)"
    return cursor_stats.withColumn("cursor", to_micros("highest_watermark")).selectExpr(
        *TABLE_KEY,
        "highest_watermark",
        "rows AS estimated_rows",
        f"IF(last_marker > highest_watermark, {pending_count}, 0) AS estimated_pending",
    )


def build_daily_key_sketches(
    df: DataFrame, marker: Column, keys: Mapping[str, str]
) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of each ``keys`` entry (label to column) per ``marker_date``."""
    # Hash values first because the sketch ignores empty strings.
    sketches = [
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_PRECISION).alias(
            label
        )
        for label, column in keys.items()
    ]
    return df.groupBy(marker.cast("date").alias("marker_date")).agg(
        expr("count(*) AS row_count"), *sketches
    )


def estimate_key_cardinality(sketches: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Estimate daily and cumulative distinct key counts, merging same-day sketches from different loads."""
    daily_sketches = sketches.groupBy("marker_date").agg(
        expr("sum(row_count) AS row_count"),
        *[hll_union_agg(label).alias(label) for label in labels],
    )
    # An unpartitioned window is safe here: it holds one row per calendar day regardless of table size.
    cumulative_window = Window.orderBy("marker_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        "marker_date",
        "row_count",
        *[hll_sketch_estimate(label).alias(f"day_{label}") for label in labels],
        *[
            hll_sketch_estimate(hll_union_agg(label).over(cumulative_window)).alias(
                f"total_{label}"
            )
            for label in labels
        ],
    )


@dataclass(frozen=True)
class KeyBloomFilter:
    """A split-block Bloom filter stored as a DataFrame of blocks, so it does not need to fit on one machine.

    A key's hash selects one block and one bit in each of the block's words.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> KeyBloomFilter:
        block_count = df.count() // KEYS_PER_BLOCK + 1
        words = [
            expr(f"bit_or({_bit_mask_sql(word)}) AS word_{word}")
            for word in range(WORDS_PER_BLOCK)
        ]
        return cls(
            _with_bloom_hashes(df, keys, block_count).groupBy("_block").agg(*words),
            block_count,
        )

    def probe(self, df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
        """Add ``output_col``, which is false if the key is definitely absent. Key types must match the filter's."""
        all_bits_set = " AND ".join(
            f"word_{word} & {_bit_mask_sql(word)} != 0"
            for word in range(WORDS_PER_BLOCK)
        )
        joined_df = _with_bloom_hashes(df, keys, self.block_count).join(
            self.blocks, "_block", "left"
        )
        return joined_df.selectExpr(
            *quote_identifiers(df.columns),
            f"coalesce({all_bits_set}, false) AS {output_col}",
        )


def _with_bloom_hashes(
    df: DataFrame, keys: Sequence[str], block_count: int
) -> DataFrame:
    key_hash = row_hash(keys)
    return df.withColumns(
        {"_block": pmod(key_hash, lit(block_count)), "_bits": xxhash64(key_hash)}
    )


def _bit_mask_sql(word: int) -> str:
    return f"shiftleft(1L, int(shiftrightunsigned(_bits, {6 * word}) & 63))"
