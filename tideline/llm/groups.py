"""Aggregations, salted joins and pairwise comparisons for skewed groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tideline.operators.skew import SkewAwareLookup
from tideline.session import register_pickle_by_value

NUM_SALTS = 1024

TileFunction = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def summarize(
    rows: DataFrame, keys: Sequence[str], member: str, *aggregates: Column
) -> DataFrame:
    """Aggregate each group and collect its distinct ``member`` salts into ``salts``, for :func:`join_summary`."""
    return rows.groupBy(*keys).agg(
        *aggregates, collect_set(_salt(member)).alias("salts")
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], member: str
) -> DataFrame:
    """Left-join each row to the summary of its group.

    The join is salted. A summary is replicated only for the salts present in its group, so single-row
    groups add no overhead and hot keys are spread over many tasks without a separate skew detection pass.
    """
    salted_summary = summary.withColumn("salt", explode("salts")).drop("salts")
    return (
        rows.withColumn("salt", _salt(member))
        .join(salted_summary, [*keys, "salt"], "left")
        .drop("salt")
    )


def plan_skewed_cells(rows: DataFrame, chunk_size: int) -> SkewAwareLookup:
    """Plan how to split each ``cell`` with more than ``chunk_size`` rows, for :func:`map_tiles`.

    Rows with the same non-null ``group`` are known to be linked. The largest such group is the cell's
    ``core`` if it exceeds ``chunk_size``. The core is split into ``core_chunks``, and the other rows into ``chunks``.
    """
    core = F.max(
        when(
            expr(f"group IS NOT NULL AND count > {chunk_size}"),
            struct("count", "group"),
        )
    ).alias("core")
    cell_sizes = (
        rows.groupBy("cell", "group")
        .count()
        .groupBy("cell")
        .agg(F.sum("count").alias("count"), core)
    )
    chunk_counts = cell_sizes.filter(col("count") > chunk_size).selectExpr(
        "cell",
        "core.group AS core",
        f"int(ceil(nvl(core.count, 0) / {chunk_size})) AS core_chunks",
        f"int(ceil((count - nvl(core.count, 0)) / {chunk_size})) AS chunks",
    )
    return SkewAwareLookup.stored(chunk_counts, ["cell"])


def map_tiles(
    rows: DataFrame,
    crowded: SkewAwareLookup,
    member: str,
    work: TileFunction,
    schema: str,
    across_chunks: bool = True,
) -> DataFrame:
    """Apply ``work`` to tiles covering each pair of rows in a ``cell`` exactly once, except pairs within its core.

    Skewed cells listed in ``crowded`` are hash-partitioned into chunks by ``member``, and each pair of chunks forms a
    tile of bounded size. If ``across_chunks`` is false, a chunk is paired only with itself. ``work(table, left, right)``
    receives a tile's rows and the row indices of its two sides. For a single-chunk tile, ``left is right``.
    """
    hash_expr = f"xxhash64({member}, cell)"
    chunk_expr = f"int(if(group = core, chunks + pmod({hash_expr}, core_chunks), pmod({hash_expr}, chunks)))"
    partner_expr = "explode(sequence(0, chunks - 1 + if(group = core, 0, core_chunks)))"
    tiles = (
        crowded.join(rows, "left")
        .fillna({"chunks": 1, "core_chunks": 0})
        .filter("chunks > 0")
        .withColumn("chunk", expr(chunk_expr))
        .withColumn("partner", expr(partner_expr if across_chunks else "chunk"))
        .selectExpr(
            *rows.columns,
            "chunk",
            "least(chunk, partner) AS low",
            "greatest(chunk, partner) AS high",
        )
    )

    def process_tile(key, table):
        _, low, high = (part.as_py() for part in key)
        is_left = table["chunk"].to_numpy() == low
        left = np.flatnonzero(is_left)
        return work(table, left, left if low == high else np.flatnonzero(~is_left))

    register_pickle_by_value()
    return tiles.groupBy("cell", "low", "high").applyInArrow(process_tile, schema)


def unpack_struct(
    rows: DataFrame, struct_column: str, *result_columns: str
) -> DataFrame:
    """Flatten ``struct_column`` and append ``result_columns``, which replace any fields with the same name."""
    field_names = [
        name
        for name in rows.schema[struct_column].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *[col(struct_column)[name].alias(name) for name in field_names], *result_columns
    )


def _salt(member: str) -> Column:
    return pmod(xxhash64(member), lit(NUM_SALTS)).cast("short")
