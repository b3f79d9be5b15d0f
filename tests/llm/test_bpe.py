import json
import random
import string
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from tests.llm.support import (
    evaluate_column,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tideline.errors import ConfigurationError
from tideline.llm import bpe
from tideline.llm.bpe_vocabulary import Vocabulary

# Synthetic edge cases for the normaliser and the pre-tokenizer regex.
EDGE_CASE_FRAGMENTS = [
    *"' 's 'LL 're t ve a B . ! 1 ½ é é ́ İ ΟΔΟΣ ß ſ 日本 😀 Я ǅ </w>".split(),
    *[" ", "  ", "\n", "\t", "\xa0", "\x85", "\x1c", " ", "　", "​", "\0"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>"],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, tokenizer_dir) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary.from_file(tokenizer_dir / request.param), Tokenizer.from_file(
        str(tokenizer_dir / request.param)
    )


def assert_same_ids(tokenizer_pair, texts):
    ids, offsets = bpe.encode_texts(tokenizer_pair[0], pa.array(texts, pa.string()))
    expected = tokenizer_pair[1].encode_batch(texts, add_special_tokens=False)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encoding.ids for encoding in expected
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_ids_match_reference_for_arbitrary_text(both, texts):
    assert_same_ids(both, texts)


def test_ids_match_reference_across_unicode_ranges(both):
    characters = map(
        chr, [*range(0x500), *range(0x500, 0xD800, 97), *range(0xE000, 0x20000, 97)]
    )
    assert_same_ids(both, [f"a{c}b {c}{c} 1{c} '{c} {c}  ." for c in characters])


def test_ids_match_reference_across_fragment_lengths(both):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aeinrst", k=length)) for length in [*range(1, 70), 20_000]
    ]
    assert_same_ids(
        both, [*texts, "a" * 5_001, "".join(rng.choices(string.printable, k=5_000))]
    )


def test_splits_exactly_at_byte_boundaries_no_token_spans(both):
    fragments, offsets = bpe.split_into_fragments(
        both[0], pa.array(["there", "ab\x01cd"])
    )
    assert [fragment[::2] for fragment in fragments.to_pylist()] == [
        b"there",
        b"ab",
        b"\x01",
        b"cd",
    ]
    assert offsets.tolist() == [0, 1, 4]


def test_round_trip_handles_edge_case_rows(spark, both, monkeypatch):
    monkeypatch.setattr(bpe, "SLICE_BYTES", 100)
    vocabulary, tokenizer = both
    texts = [
        None,
        "",
        " ",
        "Same",
        "Same",
        "".join(EDGE_CASE_FRAGMENTS),
        generate_text(random.Random(0), 100_000, "south"),
    ]
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    decoded = tokenizer.decode_batch(expected, skip_special_tokens=False)
    assert evaluate_column(
        spark, bpe.encode_and_decode("value", vocabulary), texts
    ) == list(zip(expected, decoded))
    assert (
        evaluate_column(
            spark, bpe.decode(bpe.encode("value", vocabulary), vocabulary), texts
        )
        == decoded
    )
    assert evaluate_column(spark, bpe.encode("value", vocabulary), []) == []


def test_decode_skips_or_replaces_invalid_ids(spark, both):
    vocabulary, tokenizer = both
    actual = evaluate_column(
        spark,
        bpe.decode("value", vocabulary),
        [None, [], [300, None, -1, 10**7, 160]],
        "array<int>",
    )
    assert actual == ["", "", tokenizer.decode([300, 160])]


def test_encode_replaces_invalid_utf8_and_preserves_other_columns(spark, both):
    vocabulary, tokenizer = both
    docs = with_conflicting_columns(documents(spark, [(None, "a")]), "ids").withColumn(
        "text", expr("string(X'61FF')")
    )
    actual = docs.select("ids", bpe.encode("text", vocabulary)).collect()
    assert actual == [("clash", tokenizer.encode("a�", add_special_tokens=False).ids)]


def test_rejects_unsupported_tokenizer_config(tokenizer_dir, tmp_path):
    spec = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_text(encoding="utf-8"))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ConfigurationError, match="pre_tokenizer"):
        Vocabulary.from_file(tmp_path / "other.json")
