import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    evaluate_column,
    count_compared_pairs,
    documents,
    reference_simhash,
    generate_text,
    reference_components,
    with_conflicting_columns,
)
from tests.support import row_multiset
from tideline.functions.columns import local_frame
from tideline.llm import simhash
from tideline.llm.components import connected_components


def flip_random_bits(value: int, num_bits: int, rng: random.Random) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


@pytest.mark.parametrize("shingle_words", [1, 4])
def test_fingerprints_match_reference(spark, monkeypatch, shingle_words):
    monkeypatch.setattr(simhash, "SLICE_BYTES", 50)
    texts = [
        None,
        "",
        " \t\x0b\x0c\r\n",
        "One",
        "a b",
        "A  b\nc d",
        "a b c d e",
        "É\xa0x\x1cy \x85z",
    ]
    texts += [
        "a a a a " * 9 + "b",
        "x" * 200 + " y" + " " * 200 + "z",
        generate_text(random.Random(0), 5_000, "south"),
    ]
    result = evaluate_column(spark, simhash.fingerprint("value", shingle_words), texts)
    assert [value % 2**64 for value in result] == [
        reference_simhash(text, shingle_words) for text in texts
    ]


@pytest.mark.parametrize("cell_rows", [512, 0.02], ids=["one band", "several bands"])
def test_groups_match_brute_force_for_pairs_chains_and_dense_clusters(
    spark, monkeypatch, cell_rows
):
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: col(text).cast("long"))
    monkeypatch.setattr(simhash, "TILE_ROWS", 30)
    monkeypatch.setattr(simhash, "CELL_ROWS", cell_rows)
    rng = random.Random(0)
    hashes = [rng.getrandbits(64) for _ in range(30)]
    hashes += [
        flip_random_bits(value, num_bits, rng)
        for value in hashes
        for num_bits in (4, 5)
    ]
    hashes += [flip_random_bits(hashes[0], 4, rng) for _ in range(150)] + hashes[
        :1
    ] * 100
    for _ in range(20):
        hashes.append(flip_random_bits(hashes[-1], 4, rng))
    rng.shuffle(hashes)
    near_pairs = [
        (a, b)
        for a, b in combinations(range(len(hashes)), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    docs = documents(
        spark, enumerate(map(str, np.array(hashes, np.uint64).view(np.int64)))
    )
    result = simhash.near_duplicate_groups(docs).select("doc_id", "component_id")
    assert row_multiset(result) == row_multiset(
        reference_components(range(len(hashes)), near_pairs).items()
    )


def test_dense_cluster_avoids_all_pairs_comparison_and_keeps_leaf_nodes(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: col(text).cast("long"))
    monkeypatch.setattr(simhash, "TILE_ROWS", 64)
    comparison_count = count_compared_pairs(spark, monkeypatch, simhash)
    cluster = list(range(4_096))
    leaf_nodes = [
        member | 0b1111 << shift
        for member, shift in [(77, 16), (2_000, 28), (4_095, 40)]
    ]
    hashes = [*cluster, *leaf_nodes, 0b11111 << 54]
    result = simhash.near_duplicate_groups(
        documents(spark, enumerate(map(str, hashes)))
    )
    assert row_multiset(result.groupBy("component_id").count()) == row_multiset(
        [(0, 4_099), (4_099, 1)]
    )
    assert 0 < comparison_count.value < len(cluster) ** 2 / 8


def test_pivot_filter_prunes_most_distant_pairs_without_false_negatives():
    rng = random.Random(1)
    left = [rng.getrandbits(64) for _ in range(500)]
    right = [flip_random_bits(value, 4, rng) for value in left]
    left_idx, right_idx = simhash.find_candidate_pairs(
        *(
            simhash.compute_pivot_distances(np.array(hashes, np.uint64))
            for hashes in (left, right)
        ),
        4,
    )
    assert (left_idx == right_idx).sum() == 500 and len(left_idx) < 510


@pytest.mark.parametrize("fingerprints", [1, 10**6, 10**11])
def test_changing_any_four_fields_preserves_a_blocking_key(fingerprints):
    blocking_masks = np.array(
        [
            (1 << fields).sum()
            for fields in simhash.choose_blocking_fields(fingerprints, 4)
        ]
    )
    changed_masks = (1 << np.array(list(combinations(range(simhash.FIELDS), 4)))).sum(
        axis=1
    )
    assert (changed_masks[:, None] & blocking_masks == 0).any(axis=1).all()


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(
    spark, either_join
):
    rng = random.Random(2)
    long_text = generate_text(rng, 50_000)
    other_text = generate_text(rng, 300)
    expected = [
        (-5, long_text),
        (1, None),
        (4, other_text),
        (None, other_text),
        (7, "short"),
    ]
    duplicates = [
        (2, ""),
        (3, f"{long_text.upper()} more"),
        (4, other_text),
        (6, other_text),
        (6, other_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, expected + duplicates), "fingerprint", "row", "goes"
    )
    result = simhash.drop_near_duplicates(
        docs.selectExpr("*", "map('a', 1) AS `a.map`")
    )
    assert result.columns[-1] == "a.map"
    assert row_multiset(result.select(docs.columns)) == row_multiset(
        (*row, "clash", "clash", "clash") for row in expected
    )


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(100, 400)),
        *((-1, n) for n in range(400, 700)),
    ]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    dirty_edges = [*edges, *edges[:5], (5000, 5000), (1, None)]
    result = connected_components(
        local_frame(spark, dirty_edges, "node long, other long")
    )
    assert row_multiset(result) == row_multiset(
        (node, root) for node, root in roots.items() if node != root
    )
