"""Test fuzzy matching against a brute-force pairwise comparison, using synthetic names and typos."""

import random
from itertools import combinations

import pytest

from tests.support import row_multiset
from tideline.functions.columns import local_frame
from tideline.operators import typos

SPELLING_SCHEMA = "spelling string, is_core boolean"
LETTERS = "abcdeø語"


def add_typos(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(min(len(text), rng.choice([13, 99])) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(LETTERS)])
            + text[pos + rng.randrange(2) :]
        )
    return text


def deletion_variants(text, max_deletions):
    deletions = [
        positions
        for count in range(max_deletions + 1)
        for positions in combinations(range(len(text)), count)
    ]
    return {
        "".join(char for pos, char in enumerate(text) if pos not in positions)
        for positions in deletions
    }


def with_deletion_variants(rows):
    return [
        (
            text,
            deletion_variants(text, 1)
            | (
                deletion_variants(text[:48], 2) if is_core and len(text) >= 6 else set()
            ),
        )
        for text, is_core in rows
    ]


@pytest.mark.parametrize(
    "most", [0, 12, 10_000], ids=["only crowds", "some crowds", "no crowds"]
)
def test_finds_spellings_that_share_a_deletion_variant(spark, monkeypatch, most):
    monkeypatch.setattr(typos, "MAX_COMPARED_SPELLINGS", most)
    rng = random.Random(1)
    names = [
        "".join(rng.choices(LETTERS, k=length))
        for length in [*range(1, 17), 25, 47, 48, 49, 50, 60]
    ]
    names += ["international" + name for name in names[:8]]
    left, right = (
        [(add_typos(rng, name), rng.random() < 0.6) for name in names * 8]
        for _ in range(2)
    )
    right_variants = with_deletion_variants(right)
    expected = {
        (a, b)
        for a, a_keys in with_deletion_variants(left)
        for b, b_keys in right_variants
        if a_keys & b_keys
    }
    matches_df = typos.find_similar_spellings(
        *(
            local_frame(spark, [*rows, (None, None)], SPELLING_SCHEMA)
            for rows in (left, right)
        )
    )
    assert len(expected) > 500
    assert row_multiset(matches_df) == row_multiset(list(expected))
