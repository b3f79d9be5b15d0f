import math
import random

import pytest

from tests.llm.support import evaluate_column, with_conflicting_columns
from tests.support import row_multiset
from tideline.functions.columns import local_frame
from tideline.llm import top_k
from tideline.llm.top_k import MAX_SCORE, top_k_inner_product
from tideline.llm.vectors import quantize

SCHEMA = "vec_id long, embedding array<long>"


def reference_top_k(queries: list, candidates: list, k: int) -> list[tuple]:
    result = []
    for query_id, query in queries:
        products = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        ranked = sorted(
            (-max(min(score, MAX_SCORE), -MAX_SCORE), n)
            for score, n in products
            if n != query_id
        )
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return result


@pytest.mark.parametrize("spread", [1, 300], ids=["heavy ties", "few ties"])
def test_matches_brute_force_across_multiple_blocks_and_passes(
    spark, monkeypatch, spread
):
    monkeypatch.setattr(top_k, "BLOCK_COMPONENTS", 25 * 4)
    monkeypatch.setattr(top_k, "BINS", 128)
    monkeypatch.setattr(top_k, "SCORES_AT_ONCE", 1_000)
    rng = random.Random(spread)
    vectors = [[rng.randint(-spread, spread) for _ in range(4)] for _ in range(120)] + [
        [spread] * 4
    ] * 60
    rows = list(zip(rng.sample(range(-500, 500), 180), vectors))
    result = top_k_inner_product(
        local_frame(spark, rows[::4], SCHEMA), local_frame(spark, rows, SCHEMA), 5
    )
    assert row_multiset(result) == row_multiset(reference_top_k(rows[::4], rows, 5))


def test_preserves_precision_for_extreme_ids_and_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BINS", 1 << 17)
    big = 2**30 + 1
    rows = [
        (-(2**63), [big, 1]),
        (2**63 - 1, [big, 1]),
        (0, [big, 2]),
        (1, [big, 1]),
        (2, [-(2**62), 0]),
        (3, [0, 0]),
    ]
    df = local_frame(spark, rows, SCHEMA)
    assert row_multiset(top_k_inner_product(df, df, 2)) == row_multiset(
        reference_top_k(rows, rows, 2)
    )


def test_handles_invalid_rows_duplicates_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (2, [-3]), (3, []), (4, [1, 1, 9])]
    rows = [*valid_rows, valid_rows[0], (5, None), (6, [1, None]), (None, [9, 9])]
    df = with_conflicting_columns(
        local_frame(spark, rows, SCHEMA), "score", "rank", "id", "vector", "query_id"
    )
    assert row_multiset(top_k_inner_product(df, df, 5)) == row_multiset(
        reference_top_k(valid_rows, valid_rows, 5)
    )
    assert top_k_inner_product(df.limit(1), df, 1, exclude_own_id=False).collect() == [
        (1, 1, 1, 5)
    ]


@pytest.mark.parametrize(
    "queries, candidates",
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_no_matches_returns_empty_result_with_schema(spark, queries, candidates):
    result = top_k_inner_product(
        local_frame(spark, queries, SCHEMA), local_frame(spark, candidates, SCHEMA), 5
    )
    assert result.isEmpty()
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001, 0.003], [], None, [None], [math.nan], [-math.inf]]
    assert evaluate_column(spark, quantize("value", 256), vectors, "array<float>") == [
        [128, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]
