"""Split texts into overlapping word windows and words into character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tideline.llm.batches import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

WINDOW_WORDS, WINDOW_STRIDE = 128, 112
NGRAM_BYTES = (4, 7)
MAX_WORD_BYTES = 32

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True, eq=False)
class WordWindows:
    """Sliding windows over a batch of texts, with words encoded as indices into the ``distinct`` vocabulary.

    Window i contains ``words[starts[i]:ends[i]]``. Text j has the windows from ``offsets[j]`` up to
    ``offsets[j + 1]``. A text with no words has no windows; otherwise its last window ends at its last word.
    """

    distinct: pa.Array
    words: np.ndarray
    word_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordWindows:
        words, word_offsets = _split_words(texts)
        encoded = words.dictionary_encode()
        lengths = np.diff(word_offsets)
        counts = (lengths > 0) - np.minimum(WINDOW_WORDS - lengths, 0) // WINDOW_STRIDE
        text_starts = np.repeat(word_offsets[:-1], counts)
        text_ends = np.repeat(word_offsets[1:], counts)
        ends = np.minimum(
            text_starts + WINDOW_WORDS + WINDOW_STRIDE * concat_ranges(0, counts),
            text_ends,
        )
        starts = np.maximum(ends - WINDOW_WORDS, text_starts)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_offsets,
            starts,
            ends,
            lengths_to_offsets(counts),
        )

    def only(self, indices: np.ndarray) -> WordWindows:
        """Select the windows at ``indices``, treating each as a separate text."""
        lengths = self.ends[indices] - self.starts[indices]
        words, vocab = pd.factorize(
            self.words[concat_ranges(self.starts[indices], lengths)]
        )
        bounds = lengths_to_offsets(lengths)
        return WordWindows(
            self.distinct.take(vocab),
            words,
            bounds,
            bounds[:-1],
            bounds[1:],
            np.arange(len(bounds)),
        )

    def steps(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids at each time step, one column per selected window, and a mask of non-padding steps."""
        positions = self.starts[indices] + np.arange(WINDOW_WORDS)[:, None]
        ends = self.ends[indices]
        return self.words[np.minimum(positions, ends - 1)], positions < ends


def extract_character_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-encoded n-grams of each space-padded word, along with per-word offsets.

    One n-gram of each length starts at the leading space and at every byte of the word except the last.
    N-grams that extend past the end of the word are padded with spaces.
    """
    data, offsets = flatten_bytes(words)
    starts = concat_ranges(offsets[:-1] + 8 * np.arange(len(words)), np.diff(offsets))
    padded = np.full(len(data) + 8 * len(words) + 8, ord(" "), np.uint8)
    padded[starts + 1] = data
    packed = np.ndarray(len(padded) - 7, "<i8", padded, strides=1)[starts]
    return (packed[:, None] & (256 ** np.array(NGRAM_BYTES) - 1)).ravel(), len(
        NGRAM_BYTES
    ) * offsets


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into lowercase runs of ASCII alphanumeric or non-ASCII bytes, split every ``MAX_WORD_BYTES``."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    run_offsets = lengths_to_offsets(lengths)
    words_per_run = -(-lengths // MAX_WORD_BYTES)
    word_starts = np.repeat(
        run_offsets[:-1], words_per_run
    ) + MAX_WORD_BYTES * concat_ranges(0, words_per_run)
    words = binary_array(data[in_word], np.append(word_starts, run_offsets[-1]))
    return words, lengths_to_offsets(words_per_run)[np.searchsorted(starts, offsets)]
