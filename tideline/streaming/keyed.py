"""Tables with one row per key, where each upsert rewrites only the affected key ranges."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegralType

from tideline.functions.columns import as_column
from tideline.storage import cached
from tideline.streaming.sinks import MicroBatch, for_each_batch
from tideline.warehouse.table import PART_LABEL_COLUMN, Table

RANGE_ROWS = 500_000
SAMPLED_KEYS_PER_RANGE = 16

Bounds = Sequence[int] | Sequence[str]


@dataclass(frozen=True)
class KeyedTable:
    """A table with copy-on-write upserts. Stored rows are always fully merged, so readers can use them directly.

    ``combine`` reduces rows to one per key. Each folder holds one range of ``layout``, which must be equal
    for all rows that ``combine`` needs to process together. Ranges that exceed ``RANGE_ROWS`` are split. A
    batch rewrites at most one range per key, and far fewer if the changed keys are clustered in sort order.
    """

    table: Table
    layout: Column | str
    combine: Callable[[DataFrame], DataFrame]

    def upsert(self, changes: DataFrame, batch: MicroBatch | None = None) -> None:
        table = Table.open(changes.sparkSession, self.table.path)
        if batch and batch.is_in(table):
            return
        key = _sort_key(changes, as_column(self.layout))
        bounds = sorted({part.first_key for part in table.parts} - {None})
        index_by_bound = {bound: index for index, bound in enumerate([None, *bounds])}
        with cached(changes):
            row_counts = Counter(
                dict(changes.groupBy(_range_index(key, bounds)).count().collect())
            )
            affected_parts = [
                part
                for part in table.parts
                if index_by_bound[part.first_key] in row_counts
            ]
            for part in affected_parts:
                row_counts[index_by_bound[part.first_key]] += part.rows
            union_df = (
                changes.unionByName(table.read(affected_parts))
                if affected_parts
                else changes
            )
            if oversized_ranges := [
                index
                for index, row_count in row_counts.items()
                if row_count > RANGE_ROWS
            ]:
                bounds = sorted(
                    {
                        *bounds,
                        *_sample_split_points(union_df, key, bounds, oversized_ranges),
                    }
                )
            merged_df = self.combine(union_df)
            staged_parts = table.stage_labelled(
                merged_df.withColumn(PART_LABEL_COLUMN, _range_index(key, bounds)).hint(
                    "rebalance", PART_LABEL_COLUMN
                )
            )
        first_keys = [None, *bounds]
        new_parts = [
            replace(part, label=None, first_key=first_keys[int(part.label)])
            for part in staged_parts
        ]
        table.commit(
            add=new_parts,
            remove=affected_parts,
            schema=merged_df.schema,
            notes=batch and batch.note,
        )

    def read(self) -> DataFrame:
        return self.table.refreshed().read()

    def create(self, like: DataFrame) -> None:
        """Create the table with the schema of ``like`` if missing, so it is readable before the first batch."""
        table = self.table.refreshed()
        if not table.exists:
            table.commit(schema=like.schema)

    def follow(self, changes: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a writer that upserts a stateless stream with the same schema as the table."""
        self.create(changes)
        return for_each_batch(
            changes, checkpoint, lambda batch: self.upsert(batch.rows, batch)
        )


def _sort_key(rows: DataFrame, layout: Column) -> Column:
    """Cast ``layout`` to long or string so that its sort order is consistent across Spark, Python and JSON."""
    return layout.cast(
        "long"
        if isinstance(rows.select(layout).schema[0].dataType, IntegralType)
        else "string"
    )


def _range_index(key: Column, bounds: Bounds) -> Column:
    """Return the number of bounds at or below ``key``, using binary search. Null keys map to the first range."""
    if not bounds:
        return lit(0).alias("range")
    bounds_array = from_json(
        lit(json.dumps(bounds)),
        "array<long>" if isinstance(bounds[0], int) else "array<string>",
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(
        lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))]),
        lit(0),
        advance,
    )


def _sample_split_points(
    rows: DataFrame, key: Column, bounds: Bounds, oversized_ranges: list[int]
) -> list:
    """Return keys that split oversized ranges into half-full ones, sampling a few keys per new range."""
    keys_df = rows.select(key.alias("key")).sample(
        min(2 * SAMPLED_KEYS_PER_RANGE / RANGE_ROWS, 1.0), seed=1
    )
    index = _range_index(col("key"), bounds)
    samples = (
        keys_df.filter(index.isin(oversized_ranges))
        .groupBy(index)
        .agg(sort_array(collect_list("key")))
        .collect()
    )
    stride = SAMPLED_KEYS_PER_RANGE
    return [
        point
        for _, sample in samples
        for point in sample[stride : len(sample) - stride // 2 : stride]
    ]
