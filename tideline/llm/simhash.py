"""Near-duplicate document detection using SimHash and pivot distance tables.

Each distinct fingerprint is mapped to a vector of Hamming distances to reference fingerprints (pivots).
By the triangle inequality, the largest coordinate difference between two vectors is a lower bound on the
fingerprints' distance, so pairs above the threshold are pruned. The remaining candidates are verified exactly.

The distances also provide blocking keys, which avoid a quadratic all-pairs comparison. The pivots consist of
random fingerprints, the zero fingerprint, and one pivot per two-bit field. The distance to a field's pivot
minus the distance to zero depends only on that field's bits. Matching fingerprints therefore agree on all
but at most ``max_distance`` of these coordinates and, by the pigeonhole principle, on entire bands of them.
Grouping rows into cells by these bands misses no matches.

Fingerprints are deduplicated before the search, skewed cells are tiled, and each task returns a spanning
forest of its edges, so duplicate groups are never expanded into pairs. Large near-duplicate clusters also
avoid all-pairs comparison: each chunk is searched first, and only rows still outside the cluster are then
compared with all other rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from tideline.functions.columns import as_column
from tideline.llm.batches import flatten_bytes, map_slices
from tideline.llm.components import connected_components, find_component_roots
from tideline.llm.groups import (
    plan_skewed_cells,
    join_summary,
    map_tiles,
    summarize,
    unpack_struct,
)
from tideline.operators.skew import SkewAwareLookup
from tideline.session import register_pickle_by_value
from tideline.storage import materialize, materialize_with_metrics

HASH_SEED = 42
SLICE_BYTES = 1 << 20

RANDOM_PIVOTS, FIELDS = 31, 32
PIVOTS = np.array(
    [xxh64_intdigest(b"pivot", seed) for seed in range(RANDOM_PIVOTS)]
    + [0]
    + [0b11 << 2 * field for field in range(FIELDS)],
    np.uint64,
)
# Probability that two random fingerprints have the same number of set bits in a field.
FIELD_AGREEMENT = 3 / 8
# The first SCREENING_PIVOTS pivots are checked for the whole tile; the rest only for the remaining pairs.
SCREENING_PIVOTS, PAIRS_AT_ONCE = 12, 1 << 15

CELL_ROWS = 512
TILE_ROWS = 1024
MAX_CELLS_PER_ROW = 128

_EDGE_SCHEMA = "node long, other long"
_WHITESPACE_PATTERN = re.compile(rb"\s|\Z")


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts with no words hash to zero.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        hashes = [
            _compute_simhash(data[start:end], shingle_words)
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(hashes, pa.int64())

    return map_slices(
        coalesce(as_column(text).cast("string"), lit("")),
        hash_batch,
        "long",
        SLICE_BYTES,
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null and empty
    texts are matched like any other. Duplicate input rows produce duplicate output rows. A row with a null
    id gets the component of other rows with the same fingerprint, or null if there are none. Other columns
    are ignored, and empty input produces empty output.
    """
    if not 0 <= max_distance < FIELDS:
        raise ValueError(f"max_distance must be from 0 to {FIELDS - 1}")
    doc_id = as_column(id_column).cast("long").alias("doc_id")
    fingerprints = materialize(
        docs.select(
            doc_id, fingerprint(text_column, shingle_words).alias("fingerprint")
        )
    )
    nodes = summarize(
        fingerprints, ["fingerprint"], "doc_id", F.min("doc_id").alias("node")
    ).filter("node IS NOT NULL")
    distinct_nodes, metrics = materialize_with_metrics(nodes)

    cells = explode(
        _cells("fingerprint", choose_blocking_fields(metrics["rows"], max_distance))
    )
    node_cells = distinct_nodes.select("node", "fingerprint", cells.alias("cell"))
    with_roots = distinct_nodes.join(
        _find_duplicate_components(node_cells, max_distance), "node", "left"
    )
    members = join_summary(fingerprints, with_roots, ["fingerprint"], "doc_id")
    return members.selectExpr(
        "doc_id", "fingerprint", "nvl(root, node) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, one is kept. Rows with a null id cannot be flagged as duplicates and are all kept.
    """
    groups = near_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    per_id = groups.groupBy("doc_id").agg(
        expr("every(component_id < doc_id) AS goes"), count("doc_id").alias("n")
    )
    flagged = SkewAwareLookup.stored(
        per_id.filter("goes OR n > 1"), ["doc_id"], repeated=count_if(~col("goes"))
    )
    packed = docs.select(
        as_column(id_column).cast("long").alias("doc_id"), struct("*").alias("row")
    )
    joined = packed.join(
        broadcast(flagged.table) if flagged.fits_in_memory else flagged.table,
        "doc_id",
        "left",
    )
    deduplicated = joined.filter("goes IS NULL")
    if flagged.measured["repeated"]:
        deduplicated = deduplicated.union(
            joined.filter("NOT goes").dropDuplicates(["doc_id"])
        )
    return unpack_struct(deduplicated, "row")


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Compute the Hamming distance from each fingerprint to each pivot, with one row per pivot."""
    return np.bitwise_count(PIVOTS[:, None] ^ fingerprints.view(np.uint64)).astype(
        np.int8
    )


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column index pairs of two pivot tables whose Chebyshev distance is at most ``max_distance``."""
    max_diffs = np.zeros((left.shape[1], right.shape[1]), np.int8)
    for left_distances, right_distances in zip(
        left[:SCREENING_PIVOTS], right[:SCREENING_PIVOTS]
    ):
        np.maximum(
            max_diffs, np.abs(left_distances[:, None] - right_distances), out=max_diffs
        )
    screened = np.flatnonzero(max_diffs <= max_distance)
    candidates = []
    for pairs in np.array_split(screened, len(screened) // PAIRS_AT_ONCE + 1):
        left_idx, right_idx = np.unravel_index(pairs, max_diffs.shape)
        diffs = left[SCREENING_PIVOTS:].take(left_idx, axis=1) - right[
            SCREENING_PIVOTS:
        ].take(right_idx, axis=1)
        candidates.append(pairs[np.abs(diffs).max(axis=0) <= max_distance])
    return np.unravel_index(np.concatenate(candidates), max_diffs.shape)


def choose_blocking_fields(
    num_fingerprints: int, max_distance: int
) -> list[np.ndarray]:
    """Choose field sets such that fingerprints within ``max_distance`` bits agree on at least one set.

    Larger inputs use more and larger sets to keep cells small. This does not change which matches are found.
    """
    selected = []
    for matching_bands in range(1, FIELDS - max_distance + 1):
        bands = np.array_split(np.arange(FIELDS), matching_bands + max_distance)
        field_sets = [
            np.concatenate(band_group)
            for band_group in combinations(bands, matching_bands)
        ]
        if selected and len(field_sets) > MAX_CELLS_PER_ROW:
            break
        selected = field_sets
        if (
            num_fingerprints
            * np.mean([FIELD_AGREEMENT ** len(fields) for fields in field_sets])
            <= CELL_ROWS
        ):
            break
    return selected


def _cells(column: str, field_sets: list[np.ndarray]) -> Column:
    """Build one blocking key per field set from the fingerprint's coordinates for those fields."""

    def compute_keys(fingerprints: pa.Array) -> pa.Array:
        distances = compute_pivot_distances(fingerprints.to_numpy())
        digits = (distances[-FIELDS:] - distances[RANDOM_PIVOTS]) // 2 + 1
        keys = [
            3 ** np.arange(len(fields)) @ digits[fields] * len(field_sets) + i
            for i, fields in enumerate(field_sets)
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(fingerprints) + 1) * len(field_sets),
            np.stack(keys, axis=1).ravel(),
        )

    register_pickle_by_value()
    return arrow_udf(compute_keys, "array<long>")(column)


def _find_duplicate_components(node_cells: DataFrame, max_distance: int) -> DataFrame:
    """Return the component ``root`` of each matched ``node``. Edges between already connected rows can be skipped."""
    find_edges = partial(
        map_tiles,
        member="fingerprint",
        work=partial(_link_tile, max_distance),
        schema=_EDGE_SCHEMA,
    )
    ungrouped = node_cells.withColumn("group", lit(None).cast("long"))
    skewed_cells = plan_skewed_cells(ungrouped, TILE_ROWS)
    roots = connected_components(
        find_edges(ungrouped, skewed_cells, across_chunks=False)
    )
    if not skewed_cells.rows:
        return roots
    # Replace each node with its root so that the second pass finds only edges between components.
    with_roots = skewed_cells.join(node_cells, "left_semi").join(roots, "node", "left")
    skewed_rows = materialize(
        with_roots.selectExpr("nvl(root, node) AS node", "fingerprint", "cell")
    )
    skewed_rows = skewed_rows.withColumn("group", col("node"))
    merged = connected_components(
        find_edges(skewed_rows, plan_skewed_cells(skewed_rows, TILE_ROWS))
    )
    remapped = SkewAwareLookup.stored(merged.toDF("root", "new_root"), ["root"]).join(
        roots, "left"
    )
    return remapped.selectExpr("node", "nvl(new_root, root) AS root").union(merged)


def _link_tile(
    max_distance: int, rows: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    nodes = rows["node"].to_numpy()
    fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
    roots = nodes
    if len(rows) > 1:
        dists = compute_pivot_distances(fingerprints)
        left_idx, right_idx = find_candidate_pairs(
            dists.take(left, axis=1), dists.take(right, axis=1), max_distance
        )
        left_idx = left[left_idx]
        right_idx = right[right_idx]
        is_match = (
            np.bitwise_count(fingerprints[left_idx] ^ fingerprints[right_idx])
            <= max_distance
        )
        roots = find_component_roots(nodes, left_idx[is_match], right_idx[is_match])
    return pa.table({"node": nodes[roots < nodes], "other": roots[roots < nodes]})


def _compute_simhash(text: np.ndarray, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _iter_shingle_batches(
    text: np.ndarray, shingle_words: int
) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in batches to avoid holding the full word list of a large text in memory."""
    start, words, is_short = 0, [], True
    while start < len(text):
        end = _WHITESPACE_PATTERN.search(text, start + SLICE_BYTES).start()
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:end].tobytes().lower().split()
        )
        start = end
        is_short = is_short and len(words) < shingle_words
        yield map(b" ".join, zip(*[words[offset:] for offset in range(shingle_words)]))
    if is_short and words:
        yield iter([b" ".join(words)])
