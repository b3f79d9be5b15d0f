"""Exact top-k search by distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is scored as a matrix product.
Scores are never stored or shuffled. Instead, each query tracks a range known to contain its k-th best score.
Each pass builds a histogram over that range, Spark sums the counts across blocks, and the bin containing the
k-th score becomes the next range. Once a range narrows to a single score with too many tied candidates, the
same procedure is applied to their ids. A final pass emits exactly the top k results for each query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    expr,
    least,
    lit,
    nvl,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from tideline.functions.columns import as_column
from tideline.llm.batches import padded_matrix
from tideline.session import register_pickle_by_value, get_shuffle_partitions
from tideline.storage import materialize_with_metrics

BINS = 1024
# Larger blocks reduce shuffling. Blocks shrink, down to a minimum size, only so that every task gets one.
BLOCK_COMPONENTS, MIN_BLOCK_ROWS = 1 << 21, 8192
SCORES_AT_ONCE = 1 << 19
MAX_SCORE = 1 << 61

_RANGE_COLUMNS = ["score_low", "score_high", "id_low", "id_high"]


class _SearchState(NamedTuple):
    """Per-query arrays holding the remaining score and id range and the number of results ``needed`` from it.

    Bins are ordered best first: by descending score, or by ascending id once a single score remains.
    Offsets from the best end of the range are unsigned, since ids may span all 64 bits.
    """

    id: np.ndarray
    needed: np.ndarray
    score_low: np.ndarray
    score_high: np.ndarray
    id_low: np.ndarray
    id_high: np.ndarray

    def take(self, indices) -> _SearchState:
        return _SearchState(*(values[indices] for values in self))

    def holds(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return (
            (scores >= self.score_low)
            & (scores <= self.score_high)
            & (ids >= self.id_low)
            & (ids <= self.id_high)
        )

    def bin_of(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return (self._distance(scores, ids) // self._bin_width()).view(np.int64)

    def narrowed_to(self, bins: np.ndarray) -> _SearchState:
        start = bins.view(np.uint64) * self._bin_width()
        by_id = self.score_low == self.score_high
        end = start + np.minimum(
            self._bin_width() - np.uint64(1),
            self._distance(self.score_low, self.id_high) - start,
        )
        start = start.view(np.int64)
        end = end.view(np.int64)
        bounds_by_id = [
            self.score_low,
            self.score_high,
            self.id_low + start,
            self.id_low + end,
        ]
        bounds_by_score = [
            self.score_high - end,
            self.score_high - start,
            self.id_low,
            self.id_high,
        ]
        return _SearchState(
            self.id, self.needed, *np.where(by_id, bounds_by_id, bounds_by_score)
        )

    def _distance(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return np.where(
            self.score_low == self.score_high,
            ids - self.id_low,
            self.score_high - scores,
        ).view(np.uint64)

    def _bin_width(self) -> np.ndarray:
        return self._distance(self.score_low, self.id_high) // np.uint64(
            BINS
        ) + np.uint64(1)


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's top ``k`` candidates by inner product of integer vectors, or all if there are fewer.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by ascending id. Rows
    with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the maximum vector.
    Shorter vectors are zero-padded. Scores are exact up to a magnitude of ``MAX_SCORE`` and clipped beyond
    it. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus, corpus_stats = _materialize_vectors(candidates, id_column, vector_column)
    query_vectors, query_stats = _materialize_vectors(queries, id_column, vector_column)
    max_dim = max(corpus_stats["widest"], query_stats["widest"], 1)
    block_rows = max(BLOCK_COMPONENTS // max_dim, 1)
    num_tasks = get_shuffle_partitions(corpus.sparkSession)

    def scan(
        rows: DataFrame, num_queries: int, work: Callable, columns: list[str]
    ) -> DataFrame:
        block_counts = _choose_block_counts(
            num_queries, corpus_stats["rows"], block_rows, num_tasks
        )
        return _scan_blocks(rows, corpus, *block_counts, exclude_own_id, work, columns)

    # Upper bound on the absolute score, from the Cauchy-Schwarz inequality.
    bound = ceil(
        least(col("length") * corpus_stats["longest"] * 1.000001, lit(float(MAX_SCORE)))
    )
    initial_range = [
        -bound,
        bound,
        lit(corpus_stats["first"]).cast("long"),
        lit(corpus_stats["last"]).cast("long"),
    ]
    state = query_vectors.withColumns(
        {
            **dict(zip(_RANGE_COLUMNS, initial_range)),
            "needed": lit(k).cast("long"),
            "open": lit(True),
        }
    )
    num_active = query_stats["rows"]
    while num_active:
        counts = scan(
            state.filter("open"),
            num_active,
            _compute_histograms,
            [*_SearchState._fields, "count"],
        )
        state, metrics = materialize_with_metrics(
            _narrow_search_ranges(state, counts), unsettled=count_if("open")
        )
        num_active = metrics["unsettled"]

    results = scan(
        state, query_stats["rows"], _select_top_k, ["query_id", "vec_id", "score"]
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score")


def _materialize_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, dict]:
    vectors = rows.select(
        as_column(id_column).cast("long").alias("id"),
        as_column(vector_column).alias("vector"),
    )
    deduplicated = (
        vectors.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("id")
        .agg(F.max("vector").cast("array<long>").alias("vector"))
        .withColumn(
            "length",
            expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"),
        )
    )
    stats = {
        "first": F.min("id"),
        "last": F.max("id"),
        "longest": F.max("length"),
        "widest": F.max(size("vector")),
    }
    return materialize_with_metrics(
        deduplicated, **{name: zeroifnull(stat) for name, stat in stats.items()}
    )


def _choose_block_counts(
    num_queries: int, num_candidates: int, block_rows: int, num_tasks: int
) -> tuple[int, int]:
    query_blocks = max(math.ceil(num_queries / block_rows), 1)
    min_corpus_blocks = math.ceil(
        min(num_tasks / query_blocks, num_candidates / MIN_BLOCK_ROWS)
    )
    return query_blocks, max(
        math.ceil(num_candidates / block_rows), min_corpus_blocks, 1
    )


def _narrow_search_ranges(state: DataFrame, counts: DataFrame) -> DataFrame:
    """Narrow each active query to the bin with its k-th result. It converges once the whole bin is in the top k."""
    best_first = Window.partitionBy("id").orderBy(desc("score_high"), "id_low")
    cutoff_bins = (
        counts.groupBy("id", "needed", *_RANGE_COLUMNS)
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "needed", col("needed") - F.sum("count").over(best_first) + col("count")
        )
        .filter("needed BETWEEN 1 AND count")
        .select(
            "id",
            struct(*_RANGE_COLUMNS, "needed", expr("needed < count AS open")).alias(
                "next"
            ),
        )
    )
    # A query with no cutoff bin has fewer than k candidates and keeps its current range, which covers them all.
    updates = [
        nvl(f"next.{name}", name).alias(name) for name in [*_RANGE_COLUMNS, "needed"]
    ]
    return state.join(cutoff_bins, "id", "left").select(
        "id", "vector", *updates, expr("nvl(next.open, false) AS open")
    )


def _scan_blocks(
    queries: DataFrame,
    corpus: DataFrame,
    query_blocks: int,
    corpus_blocks: int,
    exclude_own_id: bool,
    work: Callable,
    columns: list[str],
) -> DataFrame:
    """Score every query against every candidate and apply ``work`` to each batch of scores to produce ``columns``."""

    def group_by_tile(
        rows: DataFrame,
        block_column: str,
        num_blocks: int,
        other_column: str,
        other_blocks: int,
    ):
        tiles = rows.withColumn(
            block_column, pmod(xxhash64("id"), lit(num_blocks)).cast("int")
        )
        return tiles.withColumn(
            other_column, expr(f"explode(sequence(0, {other_blocks - 1}))")
        ).groupBy("asking", "asked")

    def process_tile(query_block, corpus_block):
        results = [[np.empty(0, np.int64)] * len(columns)]
        if len(query_block) and len(corpus_block):
            ids = corpus_block["id"].to_numpy()
            for search, scores in _iter_score_batches(query_block, corpus_block):
                results.append(
                    work(
                        search,
                        ids,
                        scores,
                        ids != search.id if exclude_own_id else True,
                    )
                )
        return pa.table([np.concatenate(parts) for parts in zip(*results)], columns)

    register_pickle_by_value()
    tiles = group_by_tile(
        queries, "asking", query_blocks, "asked", corpus_blocks
    ).cogroup(
        group_by_tile(
            corpus.select("id", "vector"),
            "asked",
            corpus_blocks,
            "asking",
            query_blocks,
        )
    )
    return tiles.applyInArrow(
        process_tile, ", ".join(f"{name} long" for name in columns)
    )


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[_SearchState, np.ndarray]]:
    """Yield the search state (as column vectors) and score matrix for each batch of queries."""
    left, right = padded_matrix(queries["vector"], np.int64), padded_matrix(
        candidates["vector"], np.int64
    )
    left, right = left[:, : right.shape[1]], right[:, : left.shape[1]].T
    # Doubles are fast and exact while all partial sums stay below 2 ** 53. Otherwise use exact Python integers.
    bound = math.prod(
        float(np.abs(matrix, dtype=np.float64).max(initial=0))
        for matrix in (left, right)
    ) * len(right)
    left, right = (
        matrix.astype(np.float64 if bound < 2**53 else object)
        for matrix in (left, right)
    )
    search = _SearchState(
        *(queries[name].to_numpy()[:, None] for name in _SearchState._fields)
    )
    batch_size = max(SCORES_AT_ONCE // max(len(candidates), BINS), 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(queries), batch_size)
    ):
        yield search.take(batch), (left[batch] @ right).clip(
            -MAX_SCORE, MAX_SCORE
        ).astype(np.int64)


def _compute_histograms(
    search: _SearchState,
    ids: np.ndarray,
    scores: np.ndarray,
    eligible: np.ndarray | bool,
) -> list[np.ndarray]:
    """Return the bounds and count of each non-empty bin in each query's range.

    Once this block alone supplies enough results, later bins cannot contain the k-th result and are omitted.
    """
    bins = search.bin_of(scores, ids) + BINS * np.arange(len(scores))[:, None]
    counts = np.bincount(
        bins[eligible & search.holds(scores, ids)], minlength=BINS * len(scores)
    ).reshape(-1, BINS)
    query_idx, bin_idx = np.nonzero(
        (counts > 0) & (counts.cumsum(axis=1) - counts < search.needed)
    )
    return [
        *search.take((query_idx, 0)).narrowed_to(bin_idx),
        counts[query_idx, bin_idx],
    ]


def _select_top_k(
    search: _SearchState,
    ids: np.ndarray,
    scores: np.ndarray,
    eligible: np.ndarray | bool,
) -> list[np.ndarray]:
    in_top_k = (scores > search.score_low) | (
        (scores == search.score_low) & (ids <= search.id_high)
    )
    query_idx, candidate_idx = np.nonzero(in_top_k & eligible)
    return [
        search.id[query_idx, 0],
        ids[candidate_idx],
        scores[query_idx, candidate_idx],
    ]
