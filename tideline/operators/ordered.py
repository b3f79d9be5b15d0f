"""Skew-resistant window functions that avoid processing an entire key or table in one task.

``Window.partitionBy(key)`` sorts all rows of a key in one task, and an unpartitioned window does
the same for the whole table. :class:`RangePartitioning` instead splits hot keys into ranges at
sampled split points. A regular window runs within each range, and its result is merged with the
partial aggregates of the key's other ranges (one row per range). Sampling only affects load
balancing: results are always exact.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    nvl,
    shiftleft,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType

from tideline.functions.columns import quote_identifiers, as_column, row_hash, struct_of
from tideline.session import get_shuffle_partitions

RANGES_PER_TASK = 4
MAX_SPLIT_POINTS = 16_384
SAMPLED_ROWS_PER_RANGE = 16

_KEY = "_key_hash"
_PIECE = "_piece"
_CELL = "_cell"
_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` that can be computed per range and then merged.

    ``over_rows`` aggregates a window frame, and ``merge`` combines the result within a range with
    that of the preceding or following ranges. A ``positional`` aggregate depends on row order.
    """

    value: Column
    over_rows: Callable[[Column | str], Column]
    merge: Callable[[str, str], Column]
    positional: bool = False

    def over_piece(self, sort_key: Column, descending: bool) -> Column:
        if not self.positional:
            return self.over_rows(self.value)
        return (min_by if descending else max_by)(
            self.value, when(self.value.isNotNull(), sort_key)
        )


def nearest_non_null(value: Column | str) -> MergeableAggregate:
    """Build an aggregate that returns the nearest non-null value."""
    return MergeableAggregate(
        as_column(value), partial(last, ignorenulls=True), coalesce, positional=True
    )


def running_max(value: Column | str) -> MergeableAggregate:
    """Build a running maximum, which is null for an empty frame."""
    return MergeableAggregate(as_column(value), F.max, greatest)


def total(value: Column | str) -> MergeableAggregate:
    """Build a running sum, which is 0 for an empty frame."""
    return MergeableAggregate(
        as_column(value),
        F.sum,
        lambda local_sum, offset: zeroifnull(local_sum) + zeroifnull(offset),
    )


@dataclass(frozen=True)
class RangePartitioning:
    """A partitioning by ``keys``, sorted by ``order``, with split points that divide hot keys into ranges.

    Rows that tie on all these columns share a range, so ``order`` should end in a unique column.
    Each split point holds a key hash and a value for each ``order`` column, serialized as JSON.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    split_points: tuple[str, ...]
    point_type: DataType

    @classmethod
    def sampled(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> RangePartitioning:
        """Choose split points from a sample sized by the shuffle partition count, not the data volume.

        ``df`` is counted and sampled, so pass the materialized upstream table rather than an
        expensive derived DataFrame. The split points become literals in the query plan, which
        keeps range assignment deterministic across task retries.
        """
        stride = SAMPLED_ROWS_PER_RANGE
        num_ranges = min(
            RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SPLIT_POINTS
        )
        positions = df.select(
            struct(_key_hash(keys).alias(_KEY), *quote_identifiers(order_by)).alias(
                "position"
            )
        )
        sample = positions.sample(
            min(1.0, num_ranges * stride / max(df.count(), 1)), seed=1
        )
        # Split a key only where it spans a full stride of the sorted sample.
        is_split_point = f"(i + 1) % {stride} = 0 AND point.{_KEY} = get(sample, i + 1 - {stride}).{_KEY}"
        points = sample.selectExpr(
            "sort_array(collect_list(position)) AS sample"
        ).select(
            transform(
                expr(f"filter(sample, (point, i) -> {is_split_point})"),
                lambda p: to_json(p, _LOSSLESS_JSON_OPTIONS),
            )
        )
        return cls(
            tuple(keys),
            tuple(order_by),
            tuple(points.collect()[0][0]),
            positions.schema["position"].dataType,
        )

    def scan(
        self,
        df: DataFrame,
        before: dict[str, MergeableAggregate] | None = None,
        after: dict[str, MergeableAggregate] | None = None,
    ) -> DataFrame:
        """Add named aggregates over each row's preceding (``before``) or following (``after``) rows, per key."""
        directions = [
            (aggs, descending)
            for aggs, descending in ((before, False), (after, True))
            if aggs
        ]
        hashed_df = df.withColumn(_KEY, _key_hash(self.keys))
        is_split_key = self._is_cut()
        range_id = self._piece()
        local_aggs = {}
        for aggs, descending in directions:
            window = _build_window_spec([*self.keys, _PIECE], self.order, descending)
            local_aggs |= {
                name: agg.over_rows(agg.value).over(window)
                for name, agg in aggs.items()
            }
        ranged_df = hashed_df.withColumn(_PIECE, when(is_split_key, range_id))
        windowed_df = ranged_df.withColumns(
            {**local_aggs, _CELL: struct_of([*self.keys, _PIECE])}
        )
        # There are at most two ranges per split point, which bounds the broadcast size.
        cross_range_df = broadcast(
            self._beyond(
                hashed_df.filter(is_split_key).withColumn(_PIECE, range_id), directions
            )
        )
        merged_aggs = [
            agg.merge(name, f"_beyond_{name}").alias(name)
            for aggs, _ in directions
            for name, agg in aggs.items()
        ]
        return windowed_df.join(cross_range_df, _CELL, "left").select(
            *quote_identifiers(df.columns), *merged_aggs
        )

    def _beyond(
        self,
        ranged_df: DataFrame,
        directions: list[tuple[dict[str, MergeableAggregate], bool]],
    ) -> DataFrame:
        """For each range of a split key, aggregate over that key's preceding or following ranges."""
        sort_key = struct_of(self.order)
        partial_aggs = []
        cross_range_aggs = []
        for aggs, descending in directions:
            window = _build_window_spec(self.keys, [_PIECE], descending)
            for name, agg in aggs.items():
                partial_aggs.append(agg.over_piece(sort_key, descending).alias(name))
                cross_range_aggs.append(
                    agg.over_rows(name).over(window).alias(f"_beyond_{name}")
                )
        partials_df = ranged_df.groupBy(*quote_identifiers(self.keys), _PIECE).agg(
            *partial_aggs
        )
        return partials_df.select(
            struct_of([*self.keys, _PIECE]).alias(_CELL), *cross_range_aggs
        )

    def _piece(self) -> Column:
        """Return a row's range ID (the number of preceding split points) by binary search, one tree level per step.

        Fields are compared individually, which is many times faster than comparing them as a struct.
        """
        points = self.split_points
        levels = [
            points[2**height - 1 :: 2 ** (height + 1)]
            for height in reversed(range(len(points).bit_length()))
        ]
        tree_json = "[" + ",".join(f"[{','.join(level)}]" for level in levels) + "]"

        def descend(node_index: Column, level: Column) -> Column:
            point = get(level, node_index)
            is_before = lit(False)
            for name in reversed(self.order):
                value, bound = as_column(name), point[name]
                is_before = when(bound.eqNullSafe(value), is_before).otherwise(
                    nvl(bound < value, value.isNotNull())
                )
            is_before = when(point[_KEY] == col(_KEY), is_before).otherwise(
                point[_KEY] < col(_KEY)
            )
            return shiftleft(node_index, 1) + when(is_before, 1).otherwise(0)

        search_tree = from_json(
            lit(tree_json),
            ArrayType(ArrayType(self.point_type)),
            _LOSSLESS_JSON_OPTIONS,
        )
        return aggregate(search_tree, lit(0), descend)

    def _is_cut(self) -> Column:
        hashes = sorted({json.loads(point)[_KEY] for point in self.split_points})
        return expr(
            f"{_KEY} IN ({', '.join(f'{value}L' for value in hashes)})"
            if hashes
            else "false"
        )


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1, per key or across the whole table."""
    counted_df = RangePartitioning.sampled(df, keys, order_by).scan(
        df, before={output_col: total(lit(1))}
    )
    return counted_df.withColumn(output_col, as_column(output_col) + 1)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """As-of join each left row to the previous and next right rows with the same key.

    The struct ``in_force`` is the latest right row at or before the left row's time, and
    ``upcoming`` the earliest one after it; either may be null. Right rows must be unique by key and
    time. Both sides are unioned into one sorted timeline, which avoids a join explosion on hot
    keys. ``like`` is a materialized table to sample when ``left`` is expensive to compute.
    """

    def build_timeline(probe_df: DataFrame) -> DataFrame:
        # The hash is a tiebreaker that lets left rows with the same key and time fall into different ranges.
        left_rows = probe_df.withColumns(
            {
                "_at": as_column(left_time),
                "_asks": lit(True),
                "_tie": row_hash(left.columns),
            }
        )
        right_rows = right.dropna(subset=quote_identifiers([*keys, right_time])).select(
            *quote_identifiers(keys),
            as_column(right_time).alias("_at"),
            lit(False).alias("_asks"),
            struct_of(right.columns).alias("_version"),
        )
        return left_rows.unionByName(right_rows, allowMissingColumns=True)

    partitioning = RangePartitioning.sampled(
        build_timeline(left if like is None else like), keys, ["_at", "_asks", "_tie"]
    )
    nearest_version = nearest_non_null("_version")
    windowed_df = partitioning.scan(
        build_timeline(left),
        before={"in_force": nearest_version},
        after={"upcoming": nearest_version},
    )
    return windowed_df.filter("_asks").select(
        *quote_identifiers(left.columns), "in_force", "upcoming"
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return row_hash(keys) if keys else expr("0L")


def _build_window_spec(
    keys: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    """Build a window over all preceding rows. Lookahead sorts descending because a shrinking frame is quadratic."""
    direction = desc if descending else asc
    window = Window.partitionBy(*quote_identifiers(keys)).orderBy(
        *[direction(name) for name in quote_identifiers(order_by)]
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)
