"""Shard documents by balanced label propagation (Ugander and Backstrom, 2013), using only DataFrame operations.

Linked documents start evenly distributed. In each round, joins count every document's neighbors by shard,
and a move is proposed if another shard has more of them than the current one. Moves are admitted in order
of gain, up to the target shard's quota. Isolated documents do not affect the edge cut, so they are assigned
last to balance the shards.

Quotas are computed from the total bytes in each hash bucket (lot) of documents. The number of buckets
depends on the number of shards, not on the data, and nothing else is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    nvl,
    pmod,
    struct,
    when,
    xxhash64,
)

from tideline.functions.columns import as_column
from tideline.llm import shard_quotas
from tideline.llm.constants import nested_literal
from tideline.llm.groups import join_summary, summarize, unpack_struct
from tideline.operators.ordered import with_row_number
from tideline.storage import materialize

MIN_LOTS, LOTS_PER_SHARD = 16_384, 64
GAIN_CLASSES, WISH_LOTS = 8, 16_384


def build_group_edges(
    df: DataFrame, group_column: str, id_column: str = "doc_id"
) -> DataFrame:
    """Build an edge from each document (``node``) to the smallest id in its group (``other``), skipping nulls."""
    members = df.select(
        as_column(id_column).alias("node"), as_column(group_column).alias("group")
    ).dropna()
    group_stats = summarize(
        members,
        ["group"],
        "node",
        F.min("node").alias("other"),
        count("*").alias("members"),
    )
    edges = join_summary(members, group_stats.filter("members > 1"), ["group"], "node")
    return edges.filter("node != other").select("node", "other")


def assign_shards(
    df: DataFrame,
    links: DataFrame,
    num_shards: int,
    id_column: str = "doc_id",
    size_column: str = "size",
    slack: float = 0.005,
    max_rounds: int = 12,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive ``slot`` within it, co-locating linked documents.

    ``links`` holds undirected edges between the ids ``node`` and ``other``. Moves never fill a shard beyond
    ``1 + slack`` times the mean shard size, so larger groups are split. Ties are broken by id.

    Rows with the same id get the same shard but separate slots. A null or negative size counts as zero,
    and a null id has no links. Duplicate links, self-loops and links to null or unknown ids are ignored.
    Existing ``shard`` and ``slot`` columns are replaced, and other columns are preserved. Empty input gives
    empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = greatest(as_column(size_column).cast("long"), lit(0)).alias("size")
    keyed_rows = df.select(
        struct("*").alias("row"), as_column(id_column).cast("long").alias("node"), size
    )
    nodes = materialize(keyed_rows.groupBy("node").agg(F.sum("size").alias("size")))
    capacity = math.ceil(
        nodes.selectExpr("nvl(sum(size), 0)").first()[0] / num_shards * (1 + slack)
    )

    symmetric_edges = links.selectExpr(
        "stack(2, bigint(node), bigint(other), bigint(other), bigint(node)) AS (node, other)"
    )
    edges = materialize(symmetric_edges.filter("node != other").distinct())
    linked_nodes = materialize(
        summarize(edges, ["node"], "other", count("*").alias("degree")).join(
            nodes, "node"
        )
    )
    initial_shard, loads = _assign_balanced_shards(linked_nodes, [0] * num_shards)
    assignments = linked_nodes.withColumn("shard", initial_shard)
    idle_rounds = 0
    for round_index in range(max_rounds):
        updated, loads = _propagate_labels(
            assignments, edges, loads, capacity, upwards=round_index % 2 == 0
        )
        assignments, idle_rounds = updated, (
            idle_rounds + 1 if updated is assignments else 0
        )
        if idle_rounds == 2:
            break

    isolated_node_shard, _ = _assign_balanced_shards(
        nodes.join(linked_nodes, "node", "left_anti"), loads
    )
    joined = keyed_rows.join(assignments.select("node", "shard"), "node", "left")
    # A materialized unique row id breaks ties among any number of rows with the same document id.
    row_id = monotonically_increasing_id().alias("serial")
    sharded = materialize(
        joined.select(
            "row", "node", nvl("shard", isolated_node_shard).alias("shard"), row_id
        )
    )
    numbered = with_row_number(sharded, "slot", ["node", "serial"], ["shard"])
    return unpack_struct(
        numbered.withColumn("slot", col("slot") - 1), "row", "shard", "slot"
    )


def write_shards(df: DataFrame, output_path: str, rows_per_file: int = 100_000) -> None:
    """Write Parquet partitioned by shard. Each file holds consecutive slots, and no task has to write a whole shard."""
    partitioned = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(output_path)


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    loads: list[int],
    capacity: int,
    upwards: bool,
) -> tuple[DataFrame, list[int]]:
    """Run one round of label propagation. If no node moves, the same ``assignments`` object is returned."""
    num_buckets = max(WISH_LOTS // len(loads) ** 2, 1)
    gain_class = least(floor(log2("gain")), lit(GAIN_CLASSES - 1))
    priority = (
        gain_class * num_buckets + pmod(xxhash64("node", "target"), lit(num_buckets))
    ).cast("int")
    proposals = materialize(
        _propose_moves(assignments, edges, upwards).withColumn("priority", priority)
    )
    requests = [
        shard_quotas.MoveRequest(*row)
        for row in proposals.groupBy("shard", "target", "priority")
        .sum("size")
        .collect()
    ]
    cutoffs, loads = shard_quotas.admit_moves(sorted(requests), loads, capacity)
    if all(request.priority <= cutoffs[request.target] for request in requests):
        return assignments, loads
    moves = proposals.filter(
        col("priority") > get(nested_literal(cutoffs, "array<int>"), "target")
    ).select("node", "target")
    updated = (
        assignments.join(moves, "node", "left")
        .withColumn("shard", nvl("target", "shard"))
        .drop("target")
    )
    return materialize(updated), loads


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, upwards: bool
) -> DataFrame:
    """Return nodes with more neighbors in a ``target`` shard than in their own, with the difference as ``gain``.

    To keep neighbors from oscillating between shards, nodes are ranked by degree, then by smaller id, and
    rounds alternate between moving only toward higher-ranked neighbors and only toward lower-ranked ones.
    """
    assignments = assignments.withColumn(
        "rank", struct("degree", bitwise_not("node").alias("seniority"))
    )
    neighbor_counts = (
        join_summary(
            edges,
            assignments.select("node", "shard", "rank", "salts"),
            ["node"],
            "other",
        )
        .filter("shard IS NOT NULL")
        .groupBy(col("other").alias("node"), col("shard").alias("target"))
        .agg(count("*").alias("votes"), F.max("rank").alias("host"))
    )
    can_move = (col("target") != col("shard")) & (
        (col("host") > col("rank")) == upwards
    )
    return (
        neighbor_counts.join(
            assignments.select("node", "size", "shard", "rank"), "node"
        )
        .groupBy("node", "size", "shard")
        .agg(
            F.max(when(can_move, struct("votes", "host", "target"))).alias("best"),
            expr("sum(if(target = shard, votes, 0)) AS at_home"),
        )
        .selectExpr(
            "node", "size", "shard", "best.target", "best.votes - at_home AS gain"
        )
        .filter("gain > 0")
    )


def _assign_balanced_shards(
    nodes: DataFrame, loads: Sequence[int]
) -> tuple[Column, list[int]]:
    """Return a column that assigns ``nodes`` to shards to balance ``loads``, along with the updated loads."""
    num_buckets = max(MIN_LOTS, LOTS_PER_SHARD * len(loads))
    bucket = pmod(xxhash64("node"), lit(num_buckets)).cast("int")
    bucket_to_shard, loads = shard_quotas.balance_loads(
        dict(nodes.groupBy(bucket).sum("size").collect()), num_buckets, loads
    )
    return get(nested_literal(bucket_to_shard, "array<int>"), bucket), loads
