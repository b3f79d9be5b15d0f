import random
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.support import with_conflicting_columns
from tests.support import row_multiset, get_physical_plan
from tideline.functions.columns import local_frame
from tideline.llm.shard_quotas import MoveRequest, admit_moves
from tideline.llm.sharding import assign_shards, build_group_edges, write_shards

SCHEMA = "doc_id long, size long, topic string"
LINKS = "node long, other long"


def validated_shard_sizes(assigned_rows: list) -> Counter:
    """Assert that each shard's slots are contiguous from zero and return the total size per shard."""
    slots, shard_sizes = defaultdict(list), Counter()
    for row in assigned_rows:
        slots[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size or 0
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return shard_sizes


def test_colocates_groups_and_balances_shard_sizes(spark):
    rng = random.Random(0)
    topics = [f"t{topic}" for topic in range(60) for _ in range(rng.randint(2, 9))] + [
        None
    ] * 700
    docs = local_frame(
        spark,
        [(doc_id, rng.randint(1, 900), topic) for doc_id, topic in enumerate(topics)],
        SCHEMA,
    )
    assigned_df = assign_shards(docs, build_group_edges(docs, "topic"), 8)
    assigned_rows = assigned_df.collect()
    sizes = validated_shard_sizes(assigned_rows)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.002 * min(
        sizes.values()
    )
    assert len({(row.topic, row.shard) for row in assigned_rows if row.topic}) == 60
    assert "Python" not in get_physical_plan(
        assigned_df
    ) and "Arrow" not in get_physical_plan(assigned_df)


def test_splits_group_larger_than_shard(spark):
    docs = local_frame(
        spark,
        [(doc_id, 10, "hot" if doc_id % 3 == 0 else None) for doc_id in range(3_000)],
        SCHEMA,
    )
    assigned_rows = assign_shards(docs, build_group_edges(docs, "topic"), 6).collect()
    assert max(validated_shard_sizes(assigned_rows).values()) <= 5_000 * 1.005
    assert max(Counter(row.shard for row in assigned_rows if row.topic).values()) > 480


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    ids = random.Random(1).sample(range(10**6), 600)
    edges = [
        pair
        for start in range(0, 600, 6)
        for pair in combinations(ids[start : start + 6], 2)
    ]
    docs = local_frame(spark, [(doc_id, 1, None) for doc_id in ids], SCHEMA)
    assigned_rows = assign_shards(
        docs, local_frame(spark, edges, LINKS), 4, slack=0.04, max_rounds=5
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in assigned_rows}
    assert max(validated_shard_sizes(assigned_rows).values()) <= 156
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.15 * len(edges)


def test_rejected_moves_revert_and_can_displace_other_moves():
    assert admit_moves(
        [MoveRequest(0, 1, 0, 5), MoveRequest(1, 0, 0, 5)], [10, 10], 10
    ) == ([-1, -1], [10, 10])
    assert admit_moves(
        [MoveRequest(0, 1, 7, 5), MoveRequest(1, 2, 3, 5), MoveRequest(1, 2, 4, 2)],
        [10, 10, 8],
        10,
    ) == ([-1, 7, 3], [10, 8, 10])


def test_assigns_and_writes_duplicate_null_and_invalid_rows(spark, tmp_path):
    rows = [
        (1, 5, "a"),
        (1, 5, "a"),
        (2, None, "a"),
        (None, 4, "a"),
        (None, 4, None),
        (3, -1, None),
        (4, 90, None),
    ]
    docs = with_conflicting_columns(
        local_frame(spark, rows, SCHEMA), "node", "row", "shard", "SLOT"
    )
    edges = local_frame(spark, [(1, 2), (2, 1), (1, 1), (1, None), (3, 77)], LINKS)
    assigned_df = assign_shards(docs, edges, 3)
    assigned_rows = assigned_df.collect()
    assert row_multiset(row[:5] for row in assigned_rows) == row_multiset(
        (*row, "clash", "clash") for row in rows
    ) and validated_shard_sizes(assigned_rows)
    assert len({row.shard for row in assigned_rows if row.doc_id in (1, 2)}) == 1
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(assigned_df.columns)
    ) == row_multiset(assigned_rows)
    assert assign_shards(local_frame(spark, [], SCHEMA), edges, 3).isEmpty()
