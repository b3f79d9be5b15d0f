"""Near-duplicate detection for embeddings using cross-polytope LSH (Andoni et al., 2015).

Identical vectors are deduplicated first, keeping a count of their copies. Each distinct vector then probes
a few buckets in each of several hash tables, and candidate pairs that share a bucket are verified by exact
cosine similarity. A pair is counted only in its first shared bucket, so a task can return link counts and a
spanning forest instead of pairs, which keeps the output linear in the size of a duplicate cluster.

In a skewed bucket, vectors are first compared with the centroid. By the triangle inequality, those within
half the threshold angle of it form a clique, whose links are counted without pairwise comparisons.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exists,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tideline.functions.columns import as_column
from tideline.llm.batches import map_slices, padded_matrix
from tideline.llm.components import connected_components, find_component_roots
from tideline.llm.cross_polytope import HashTables
from tideline.llm.groups import plan_skewed_cells, join_summary, map_tiles, summarize
from tideline.llm.vectors import cosine_similarity, l2_normalize, is_finite
from tideline.operators.skew import SkewAwareLookup
from tideline.storage import materialize

SLICE_COMPONENTS = 1 << 17
TILE_ROWS = 1024
# Safety margin on the clique threshold, so that rounding errors cannot cause false positives.
COSINE_MARGIN = 1e-9

_PROBE_COLUMNS = "node", "copies", "vector", "buckets", "group"
_LINK_SCHEMA = "node long, other long, partners long"


def near_duplicate_vectors(
    rows: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = None,
    recall: float = 0.999,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``min_cosine``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept``
    for each row. There are no false positives. A pair at the threshold is found with probability ``recall`` at any
    table size, and closer pairs with higher probability. If ``within`` is set, rows must match on that column to link.

    A row has no links if its id or ``within`` value is null, or its vector is null, empty, zero or has a
    null or non-finite element. Vectors of different dimensions never link. Duplicate rows count as copies
    of each other, and different vectors with the same id have their links combined. Other columns are
    ignored, and empty input yields empty output.
    """
    if not 0 < min_cosine <= 1 or not 0 < recall < 1:
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    vec_id = as_column(id_column).cast("long")
    vector = as_column(vector_column)
    scope = as_column(within) if within else lit(0)
    is_valid = (
        vec_id.isNotNull()
        & scope.isNotNull()
        & is_finite(vector)
        & exists(vector, lambda x: x != 0)
    )
    digest = when(
        is_valid, struct(xxhash64(scope, vector), xxhash64(vector, scope, size(vector)))
    )
    keyed = rows.select(
        vec_id.alias("vec_id"),
        digest.alias("digest"),
        scope.alias("scope"),
        vector.alias("vector"),
    )
    aggregates = F.min("vec_id").alias("node"), count("*").alias("copies")
    valid_rows = keyed.filter("digest IS NOT NULL")
    deduped = materialize(
        summarize(valid_rows, ["digest", "scope", "vector"], "vec_id", *aggregates)
    )

    tables = _plan_hash_tables(deduped, min_cosine, recall)
    links = materialize(
        _find_verified_links(_hash_vectors(deduped, tables), min_cosine, tables.probes)
    )
    link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    summary = deduped.join(link_counts, "node", "left").join(
        connected_components(links), "node", "left"
    )
    summary = summary.selectExpr(
        "digest",
        "salts",
        "copies - 1 + nvl(partners, 0) AS links",
        "nvl(root, node) AS root",
    )
    return join_summary(
        keyed.select("vec_id", "digest"), summary, ["digest"], "vec_id"
    ).selectExpr(
        "vec_id",
        "nvl(links, 0) AS n_links",
        "nvl(root, vec_id) AS component_id",
        "nvl(root = vec_id, true) AS kept",
    )


def _find_verified_links(
    hashed: DataFrame, min_cosine: float, probes: int
) -> DataFrame:
    """Return each node's new link count (``partners``) and smallest reachable id (``other``) per tile or clique."""
    verify = partial(
        map_tiles,
        member="vector",
        work=partial(_link_tile, min_cosine, probes),
        schema=_LINK_SCHEMA,
    )
    probe_rows = _explode_buckets(
        hashed.withColumn("group", lit(None).cast("long")), *_PROBE_COLUMNS
    )
    skew_plan = plan_skewed_cells(probe_rows, TILE_ROWS)
    if not skew_plan.rows:
        return verify(probe_rows, skew_plan)
    members = _find_cliques(
        skew_plan.join(
            _explode_buckets(hashed, "digest", "node", "copies", "vector"), "left_semi"
        ),
        min_cosine,
    )
    probe_rows = _explode_buckets(
        hashed.join(members.select("digest", "group"), "digest", "left"),
        *_PROBE_COLUMNS,
    )
    totals = summarize(
        members,
        ["group"],
        "digest",
        F.min("node").alias("other"),
        F.sum("copies").alias("total"),
    )
    clique_links = join_summary(members, totals, ["group"], "digest").selectExpr(
        "node", "other", "total - copies"
    )
    return verify(probe_rows, plan_skewed_cells(probe_rows, TILE_ROWS)).union(
        clique_links
    )


def _find_cliques(skewed_rows: DataFrame, min_cosine: float) -> DataFrame:
    """Find vectors close to a skewed cell's centroid, and assign each to the ``group`` of the largest such cell."""
    skewed_rows = skewed_rows.withColumn("vector", l2_normalize("vector"))
    centroids = (
        skewed_rows.select("cell", posexplode("vector").alias("axis", "value"))
        .groupBy("cell", "axis")
        .agg(avg("value").alias("mean"), count("*").alias("count"))
        .groupBy("cell", "count")
        .agg(expr("sort_array(collect_list(struct(axis, mean))).mean AS centre"))
        .withColumn("group", monotonically_increasing_id())
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + COSINE_MARGIN
    members = (
        SkewAwareLookup.stored(centroids, ["cell"])
        .join(skewed_rows)
        .filter(cosine_similarity("vector", "centre") >= half_angle_cosine)
    )
    largest_cell_group = F.max(struct("count", "group"))["group"].alias("group")
    return materialize(
        members.groupBy("digest", "node", "copies").agg(largest_cell_group)
    )


def _plan_hash_tables(
    deduped: DataFrame, min_cosine: float, recall: float
) -> HashTables:
    group_sizes = deduped.groupBy("scope", size("vector").alias("dimensions")).count()
    largest = group_sizes.selectExpr(
        "nvl(max(count), 1)", "nvl(max(struct(count, dimensions)).dimensions, 1)"
    ).first()
    return HashTables.planned(*largest, min_cosine, recall)


def _hash_vectors(deduped: DataFrame, tables: HashTables) -> DataFrame:
    """Add each vector's ``dimensions`` and probed ``buckets``, and materialize the result."""

    def compute_buckets(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        buckets = np.empty((len(vectors), tables.visits), np.int64)
        for length in np.unique(lengths):
            buckets[lengths == length] = tables.buckets(
                _rescale_vectors(vectors.filter(lengths == length))
            )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * tables.visits, buckets.ravel()
        )

    buckets = map_slices(
        col("vector"), compute_buckets, "array<long>", SLICE_COMPONENTS
    )
    return materialize(
        deduped.drop("salts").withColumns(
            {"dimensions": size("vector"), "buckets": buckets}
        )
    )


def _explode_buckets(hashed: DataFrame, *columns: str) -> DataFrame:
    cell = struct("scope", "dimensions", "bucket").alias("cell")
    return hashed.withColumn("bucket", explode("buckets")).select(*columns, cell)


def _link_tile(
    min_cosine: float, probes: int, rows: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    vectors = _rescale_vectors(rows["vector"])
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    is_link = (
        vectors[left]
        @ vectors[right].T
        / np.sqrt(squared_norms[left, None] * squared_norms[right])
        >= min_cosine
    )
    if left is right:
        is_link = np.triu(is_link, 1)
    if is_link.any():
        buckets = padded_matrix(rows["buckets"], np.int64).reshape(
            len(rows), -1, probes
        )
        is_link &= ~_shares_earlier_bucket(
            buckets[left], buckets[right], rows["cell"][0]["bucket"].as_py()
        )
        clique_ids = rows["group"].fill_null(-1).to_numpy()
        is_link &= (clique_ids[left, None] != clique_ids[right]) | (
            clique_ids[right] < 0
        )

    src, dst = np.nonzero(is_link)
    src = left[src]
    dst = right[dst]
    link_counts = np.zeros(len(rows), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    links = pa.table(
        {
            "node": nodes,
            "other": find_component_roots(nodes, src, dst),
            "partners": link_counts,
        }
    )
    return links.filter(link_counts > 0)


def _shares_earlier_bucket(
    left_buckets: np.ndarray, right_buckets: np.ndarray, bucket: int
) -> np.ndarray:
    """Return a mask of pairs that share a bucket id below ``bucket``. Inputs are indexed by row, table and probe."""
    has_collision = np.zeros((len(left_buckets), len(right_buckets)), bool)
    for table, probe in np.argwhere((left_buckets < bucket).any(axis=0)):
        earlier_ids = np.where(
            left_buckets[:, table, probe] < bucket, left_buckets[:, table, probe], -1
        )
        for right_ids in right_buckets[:, table].T:
            has_collision |= earlier_ids[:, None] == right_ids
    return has_collision


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector to near unit magnitude so squaring cannot overflow. Using a power of two keeps it exact."""
    matrix = padded_matrix(vectors, np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
