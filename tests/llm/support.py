"""Test data generators and naive reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from types import ModuleType

from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from xxhash import xxh64_intdigest

from tideline.functions.columns import local_frame
from tideline.session import register_pickle_by_value

SYLLABLES = {
    "north": "ka ko ki ta to ti na no ni ra".split(),
    "south": "ber sch ung ein ach lich pf zu ö ei".split(),
    "east": "да но ка ли ст во ре по ми ть".split(),
}
TOXIC_WORDS = ["grubnik", "snarfle", "wumpus"]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def insert_toxic_words(rng: random.Random, text: str) -> str:
    words = text.split()
    for _ in range(3):
        words.insert(
            rng.randint(0, len(words)),
            rng.choice(TOXIC_WORDS) + rng.choice(["", "s", "ish"]),
        )
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return local_frame(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.selectExpr("*", *[f"'clash' AS {name}" for name in names])


def evaluate_column(
    spark: SparkSession, expr: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate an expression on a ``value`` column holding ``values`` and return the results in input order."""
    df = local_frame(
        spark, enumerate(values), f"place int, value {data_type}"
    ).coalesce(2)
    return [row[1] for row in sorted(df.select("place", expr).collect())]


def count_compared_pairs(
    spark: SparkSession, monkeypatch, operator: ModuleType
) -> Accumulator:
    """Patch the operator's ``_link_tile`` to count the row pairs in each tile, and return the accumulator."""
    pair_count = spark.sparkContext.accumulator(0)
    link_tile = operator._link_tile

    def counting_link_tile(*args):
        pair_count.add(len(args[-2]) * len(args[-1]))
        return link_tile(*args)

    register_pickle_by_value(__name__)
    monkeypatch.setattr(operator, "_link_tile", counting_link_tile)
    return pair_count


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    roots, edges = {node: node for node in nodes}, list(edges)
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def reference_simhash(text: str | None, shingle_words: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_words]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def assert_contiguous_sequences(packed_rows: list, capacity: int) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    sequence_lengths = {}
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + (row.length or 0)
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)
