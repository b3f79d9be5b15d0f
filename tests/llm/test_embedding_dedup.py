import math

import numpy as np
import pytest

from tests.llm.support import (
    count_compared_pairs,
    reference_components,
    with_conflicting_columns,
)
from tests.support import row_multiset
from tideline.functions.columns import local_frame
from tideline.llm import embedding_dedup
from tideline.llm.cross_polytope import HashTables, rotate
from tideline.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit.shape)
    orthogonal -= unit * (unit * orthogonal).sum(axis=1, keepdims=True)
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def test_pairs_chains_and_clusters_match_brute_force(spark, monkeypatch, either_join):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 40)
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 24))
    chain = [base[:1]]
    for _ in range(12):
        chain.append(vectors_at_cosine(chain[-1], 0.95, rng))
    cluster = vectors_at_cosine(base[[1] * 130], 0.965, rng)
    borderline = [vectors_at_cosine(base, cosine, rng) for cosine in (0.931, 0.929)]
    vectors = np.vstack([base, *borderline, *chain, cluster, cluster[[0] * 50]])
    labels = np.arange(len(vectors)) % 20 // 19
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit @ unit.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit), dtype=bool)
    )
    roots = reference_components(range(len(unit)), np.argwhere(adjacency).tolist())

    df = local_frame(spark, zip(roots, vectors.tolist(), labels.tolist()), SCHEMA)
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    ]
    assert row_multiset(
        near_duplicate_vectors(df, within="label", recall=0.9999999)
    ) == row_multiset(expected)


def test_dense_cluster_is_counted_without_all_pairs_comparison(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 100)
    pair_count = count_compared_pairs(spark, monkeypatch, embedding_dedup)
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(1, 24))
    boundary_vectors = [
        vectors_at_cosine(centre[[0] * 5], cosine, rng) for cosine in (0.98, 0.94, 0.9)
    ]
    cluster = vectors_at_cosine(centre[[0] * 1_500], 0.99, rng)
    unit = np.vstack([*boundary_vectors, cluster, cluster[[0] * 30]])
    adjacency = (unit @ unit.T >= 0.93) & ~np.eye(len(unit), dtype=bool)
    roots = reference_components(
        range(len(unit)), np.argwhere(np.triu(adjacency)).tolist()
    )
    vectors = unit * 2.0 ** rng.choice([-1_000, 0, 1_000], (len(unit), 1))

    df = local_frame(
        spark,
        [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())],
        SCHEMA,
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    ]
    assert row_multiset(near_duplicate_vectors(df, recall=0.9999999)) == row_multiset(
        expected
    )
    assert 0 < pair_count.value < len(cluster) ** 2 / 8


@pytest.mark.parametrize("rows", [1_000, 10**6, 10**9])
def test_recall_at_threshold_holds_across_row_counts(rows):
    rng = np.random.default_rng(1)
    tables = HashTables.planned(rows, 64, 0.93, 0.99)
    vectors = rng.normal(size=(2_000, 64))
    base, near, far = map(
        tables.buckets,
        (
            vectors,
            vectors_at_cosine(vectors, 0.93, rng),
            vectors_at_cosine(vectors, 0, rng),
        ),
    )
    assert (base[:, :, None] == near[:, None]).any(axis=(1, 2)).mean() >= 0.98
    assert (base[:, :, None] == far[:, None]).any(axis=(1, 2)).mean() <= min(
        20_000 / rows, 0.3
    )


def test_rotation_preserves_norms_and_angles():
    rotation = rotate(np.eye(32), np.random.default_rng(0))
    assert (
        np.allclose(rotation @ rotation.T, np.eye(32)) and np.abs(rotation).max() < 0.9
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    rows += [(24, [-1.0, -1.0], 1), (None, [1.0, 1.0], 1)]
    duplicates = [
        (31, [1.0, 1.0], 1),
        (31, [1.0, 1.0], 1),
        (-30, [1e300, 1e300], 1),
        (32, [1e-300, 1e-300], 1),
    ]
    df = with_conflicting_columns(
        local_frame(spark, rows + duplicates, SCHEMA),
        "node",
        "kept",
        "vector",
        "salt",
        "cell",
    )
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, -30, row[0] == -30) for row in duplicates
    ]
    assert row_multiset(near_duplicate_vectors(df, within="label")) == row_multiset(
        expected
    )
    assert near_duplicate_vectors(local_frame(spark, [], SCHEMA)).isEmpty()
