"""Vectorized byte-pair encoding (BPE) and decoding.

A merge can only join two bytes that are adjacent in some token. Any other byte pair is a guaranteed
token boundary, so the fragments between boundaries are encoded independently and their ids are
concatenated. This also allows runs, words and fragments to be deduplicated within each slice of
rows, and all fragments to be merged together with vectorized operations.

The ids match those of the ``tokenizers`` library without special tokens added. These are column
functions: they need no shuffle, preserve duplicate rows and leave other columns untouched.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tideline.functions.columns import as_column
from tideline.llm.batches import (
    binary_array,
    flatten_bytes,
    map_slices,
    lengths_to_offsets,
    sanitize_utf8,
)
from tideline.llm.bpe_vocabulary import WORD_END, Vocabulary

SLICE_BYTES = 4 << 20
SLICE_TOKENS = 1 << 20
TOKEN_TYPE = np.dtype("<i4")

# UTF-8 lead byte of U+0300. Characters from there on may compose or depend on the Unicode version.
_FIRST_BYTE_BEYOND_LATIN = 0xCC
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(c.encode()[-2:])
    for c in map(chr, range(0x80, 0x3001))
    if c.isspace()
]
# Two-byte UTF-8 encodings of the Latin-1, Latin Extended-A and basic Cyrillic letters.
_TWO_BYTE_LETTERS = [
    int.from_bytes(c.encode())
    for c in map(chr, [*range(0xC0, 0x180), *range(0x400, 0x460)])
    if c.isalpha()
]
_DROPPED, _FIRST, _LATER = b"d", b"f", b"l"

Parts = tuple[pa.Array, np.ndarray]


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids, without truncation. Null or empty text yields an empty array."""
    return map_slices(
        sanitize_utf8(text),
        partial(_encode_to_id_lists, vocabulary),
        "array<int>",
        SLICE_BYTES,
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens. If the tokenizer has no decoder, join tokens with spaces.

    Null and unknown ids are skipped, a null array yields an empty string, and a truncated UTF-8
    sequence becomes U+FFFD.
    """
    return map_slices(
        as_column(ids).cast("array<long>"),
        partial(_decode, vocabulary),
        "string",
        SLICE_TOKENS,
    )


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` text, in a single round trip to Python."""

    def encode_and_decode_batch(texts: pa.Array) -> pa.Array:
        ids = _encode_to_id_lists(vocabulary, texts)
        return pa.StructArray.from_arrays(
            [ids, _decode(vocabulary, ids)], ["ids", "decoded"]
        )

    return map_slices(
        sanitize_utf8(text),
        encode_and_decode_batch,
        "struct<ids: array<int>, decoded: string>",
        SLICE_BYTES,
    )


def encode_texts(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a batch of texts, returning the flattened token ids and per-text offsets."""

    def encode_fragments(fragments: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(fragments)
        ids, offsets = vocabulary.merges.apply(
            vocabulary.symbol_ids[data.view(np.uint16)], offsets // 2
        )
        return binary_array(ids.astype(TOKEN_TYPE, copy=False), offsets)

    def encode_words(words: pa.Array) -> pa.Array:
        return _encode_and_concat(
            split_into_fragments(vocabulary, words), encode_fragments
        )

    def encode_runs(runs: pa.Array) -> pa.Array:
        added_tokens = vocabulary.added_tokens
        added_ids = binary_array(
            np.array(list(added_tokens.values()), TOKEN_TYPE),
            np.arange(len(added_tokens) + 1),
        )
        matched_ids = added_ids.take(
            pc.index_in(runs, pa.array(list(added_tokens), pa.large_binary()))
        )
        return pc.coalesce(
            matched_ids,
            _encode_and_concat(_split_into_words(vocabulary, runs), encode_words),
        )

    data, offsets = flatten_bytes(
        _encode_and_concat(_split_into_runs(vocabulary, texts), encode_runs)
    )
    return data.view(TOKEN_TYPE), offsets // TOKEN_TYPE.itemsize


def split_into_fragments(vocabulary: Vocabulary, words: pa.Array) -> Parts:
    """Split words at every byte pair that does not occur in any token.

    Returns the fragments, as 16-bit symbols that flag a word's last byte, and the index of each word's first fragment.
    """
    data, offsets = flatten_bytes(words)
    symbols = data.astype(np.uint16)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable[symbols[:-1] << 8 | symbols[1:]]
    symbols[offsets[1:] - 1] += WORD_END
    return _split_at_boundaries(symbols, offsets, is_boundary)


def _split_into_runs(vocabulary: Vocabulary, texts: pa.Array) -> Parts:
    """Split texts at guaranteed word boundaries: where whitespace starts, and around added tokens."""
    data, offsets = flatten_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[starts] = ~np.isin(
        data[starts - 2].astype(np.uint16) << 8 | data[starts - 1], _WIDE_SPACE_ENDINGS
    )
    added_token_pattern = re.compile(
        b"|".join(
            map(re.escape, sorted(vocabulary.added_tokens, key=len, reverse=True))
        )
    )
    if vocabulary.added_tokens and added_token_pattern.search(data):
        for start, end in zip(offsets, offsets[1:]):
            for match in added_token_pattern.finditer(data, start, end):
                is_boundary[match.start()] = is_boundary[match.end()] = True
    return _split_at_boundaries(data, offsets, is_boundary)


def _split_into_words(vocabulary: Vocabulary, runs: pa.Array) -> Parts:
    """Normalize runs and pre-tokenize them into words.

    Word boundaries do not depend on the specific letters, except just after an apostrophe. Masking
    the letters leaves few distinct word shapes, and only those are passed to the pre-tokenizer.
    """
    data, offsets = flatten_bytes(
        _normalize_runs(vocabulary, runs.cast(pa.large_string()))
    )
    letter_mask = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    for distance in (1, 2):
        letter_mask[distance:] &= data[:-distance] != ord("'")
    lead_idx = np.flatnonzero(data >= 0xC3)
    letter_idx = lead_idx[
        np.isin(
            data[lead_idx].astype(np.uint16) << 8 | data[lead_idx + 1],
            _TWO_BYTE_LETTERS,
        )
    ]
    letter_mask[letter_idx] = letter_mask[letter_idx + 1] = True

    shapes = binary_array(
        np.where(letter_mask, ord("x"), data), offsets
    ).dictionary_encode()
    roles_by_shape = [
        _classify_bytes(vocabulary, shape.decode())
        for shape in shapes.dictionary.to_pylist()
    ]
    roles, _ = flatten_bytes(
        pa.array(roles_by_shape, pa.large_binary()).take(shapes.indices)
    )
    drop_idx = np.flatnonzero(roles == _DROPPED[0])
    keep_mask = roles != _DROPPED[0]
    return _split_at_boundaries(
        data[keep_mask],
        offsets - np.searchsorted(drop_idx, offsets),
        np.append(roles[keep_mask] == _FIRST[0], True),
    )


def _normalize_runs(vocabulary: Vocabulary, runs: pa.Array) -> pa.Array:
    """Normalize runs, delegating non-Latin ones to the tokenizer because the result depends on the Unicode version."""
    if not vocabulary.normalizer:
        return runs
    data, offsets = flatten_bytes(runs)
    is_non_latin = pa.array(
        np.maximum.reduceat(data, offsets[:-1]) >= _FIRST_BYTE_BEYOND_LATIN
    )
    non_latin = pa.array(
        map(vocabulary.normalizer.normalize_str, runs.filter(is_non_latin).to_pylist()),
        runs.type,
    )
    latin = (
        pc.utf8_lower(pc.replace_substring(runs, "İ", "İ".lower()))
        if vocabulary.lowercases
        else runs
    )
    return pc.replace_with_mask(latin, is_non_latin, non_latin)


def _classify_bytes(vocabulary: Vocabulary, run: str) -> bytes:
    """Label each byte of a run as dropped, the start of a word, or the continuation of a word."""
    roles, prev_end = [], 0
    for word, (start, end) in vocabulary.pre_tokenizer.pre_tokenize_str(run):
        roles += [
            _DROPPED * len(run[prev_end:start].encode()),
            _FIRST,
            _LATER * (len(word) - 1),
        ]
        prev_end = end
    return b"".join([*roles, _DROPPED * len(run[prev_end:].encode())])


def _split_at_boundaries(
    items: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> Parts:
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(items, boundaries), np.searchsorted(boundaries, offsets)


def _encode_and_concat(
    split_result: Parts, encode_parts: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct part once, then concatenate the ids for each original value."""
    parts, part_offsets = split_result
    distinct = parts.dictionary_encode()
    data, offsets = flatten_bytes(
        encode_parts(distinct.dictionary).take(distinct.indices)
    )
    return binary_array(data, offsets[part_offsets])


def _encode_to_id_lists(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    ids, offsets = encode_texts(vocabulary, texts)
    return pa.ListArray.from_arrays(offsets, ids)


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.spellings.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    if tokens.null_count:
        tokens, offsets = (
            tokens.drop_null(),
            lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                offsets
            ],
        )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens), pa.scalar(vocabulary.separator)
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )
