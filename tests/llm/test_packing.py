import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    assert_contiguous_sequences,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import row_multiset
from tideline.functions.columns import local_frame
from tideline.llm import jobs, packing
from tideline.llm.bin_completion import (
    ItemPool,
    best_fit_decreasing,
    lower_bound,
    pack_lengths,
)

PIECE_SCHEMA = "doc_id long, piece int, length long"


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Compute the minimum number of bins by dynamic programming over all subsets of the items."""
    best = {0: (1, 0)}
    for mask in range(1, 1 << len(lengths)):
        previous = [
            (*best[mask ^ 1 << item], length)
            for item, length in enumerate(lengths)
            if mask >> item & 1
        ]
        best[mask] = min(
            (bins, fill + n) if fill + n <= capacity else (bins + 1, n)
            for bins, fill, n in previous
        )
    return best[(1 << len(lengths)) - 1][0]


def test_search_finds_optimum_when_best_fit_does_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(250):
        low, high = rng.choice([(1, 40), (8, 20), (5, 26)])
        lengths = [rng.randint(low, high) for _ in range(rng.randint(1, 11))]
        bins = pack_lengths(lengths, 40, search_nodes=10**6)
        assert sorted(sum(bins, ())) == sorted(lengths) and max(map(sum, bins)) <= 40
        assert lower_bound(lengths, 40) <= len(bins) == optimal_bin_count(lengths, 40)
        num_improved += len(bins) < len(best_fit_decreasing(lengths, 40))
    assert num_improved >= 5


@pytest.mark.parametrize(
    "low, high",
    [(1, 4096), (700, 1500), (1025, 2047), (2000, 2100), (1, 9), (150, 190)],
)
def test_limited_search_packs_all_items_no_worse_than_best_fit(low, high):
    lengths = np.random.default_rng(0).integers(low, high + 1, 2_000).tolist()
    bins = pack_lengths(lengths, 4096, search_nodes=50)
    assert (
        sorted(length for items in bins for length in items) == sorted(lengths)
        and max(map(sum, bins)) <= 4096
    )
    assert len(bins) <= len(best_fit_decreasing(lengths, 4096))


def test_only_undominated_completions_are_tried():
    assert list(ItemPool([60, 40, 25, 15]).completions(100, 100)) == [(60, 40)]
    completions = list(ItemPool([60, 35, 22, 18, 16, 12, 3]).completions(100, 100))
    assert list(map(sum, completions)) == sorted(map(sum, completions), reverse=True)
    assert {(60, 22, 18), (60, 35, 3)} <= set(completions) and (
        60,
        22,
        16,
    ) not in completions
    assert not any(
        set(first) <= set(second)
        for first, second in combinations(completions[::-1], 2)
    )


def test_packed_sequences_preserve_document_tokens(spark, library):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "a " * 31,
        "a " * 32,
        "a " * 63,
        *(generate_text(rng, num_words) for num_words in (3, 9, 5, 2_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "piece", "ids", "length"
    )
    packed_df = packing.pack_sequences(
        packing.tokenize_and_chunk(docs, jobs.load_vocabulary(), capacity=32, end_id=1),
        capacity=32,
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert assert_contiguous_sequences(packed_rows, 32) == len(sequences)
    for doc_id, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        chunks = sorted(row for row in packed_rows if row.doc_id == doc_id)
        actual = [
            (
                c.piece,
                c.start,
                sequences[c.sequence_id][c.offset :][: c.length].tolist(),
            )
            for c in chunks
        ]
        assert actual == [
            (start // 32, start, ids[start : start + 32])
            for start in range(0, len(ids), 32)
        ]


def test_multi_group_packing_is_efficient_with_duplicate_rows(spark):
    rng = random.Random(2)
    rows = [(doc_id, 0, rng.randint(1, 300)) for doc_id in range(4_000)] + [
        (7, 0, 100)
    ] * 2_000
    packed_rows = packing.pack_sequences(
        local_frame(spark, rows, PIECE_SCHEMA), capacity=512, group_size=300
    ).collect()
    assert row_multiset(row[:3] for row in packed_rows) == row_multiset(rows)
    assert (
        assert_contiguous_sequences(packed_rows, 512)
        <= sum(row[2] for row in rows) / 512 * 1.01
    )


def test_handles_edge_case_chunks(spark):
    rows = [(None, None, 3), (1, 0, None), (2, 0, 0), (3, 0, 4), (3, 0, 4)]
    chunks_df = with_conflicting_columns(
        local_frame(spark, rows, PIECE_SCHEMA), "item", "row", "Offset", "sequence_id"
    )
    packed_df = packing.pack_sequences(chunks_df, capacity=4)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "item",
        "row",
        "sequence_id",
        "offset",
    ]
    assert (
        packed_df.count() == 5
        and assert_contiguous_sequences(packed_df.collect(), 4) == 3
    )
    assert jobs.build_packing_report(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_sequences(chunks_df, capacity=3)
