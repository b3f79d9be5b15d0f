"""Toxicity classifier: a recurrent network over word and character embeddings.

Each word is represented by its own embedding concatenated with the sum of its character n-gram embeddings,
so the model can recognise out-of-vocabulary variants of known toxic words.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tideline.llm import recurrent
from tideline.llm.batches import lengths_to_offsets, concat_ranges, slices
from tideline.llm.word_windows import WordWindows, extract_character_ngrams

SPELLED_BYTES, SCORED_WINDOWS = 1 << 17, 256


class WordFeatures(NamedTuple):
    """Features for a batch of words: one entry per word, one per n-gram, and each word's offsets into ``ngrams``."""

    words: np.ndarray
    ngrams: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> WordFeatures:
        """Compute 64-bit keys for the words and their n-grams."""
        ngrams, offsets = extract_character_ngrams(words)
        return cls(
            np.add.reduceat(pd.util.hash_array(ngrams), offsets[:-1]).view(np.int64),
            ngrams,
            offsets,
        )

    def take(self, indices: np.ndarray) -> WordFeatures:
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return WordFeatures(
            self.words[indices],
            self.ngrams[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        )

    @property
    def ngram_weight(self) -> np.ndarray:
        return np.diff(self.offsets).astype(np.float32) ** -0.5


@dataclass(frozen=True, eq=False)
class Embedding:
    """Embedding table with one column per known key and a final zero column for out-of-vocabulary keys."""

    keys: pd.Index
    features: np.ndarray


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    words: Embedding
    characters: Embedding
    network: recurrent.Weights

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the maximum toxicity probability over each text's windows, or 0 if it has no windows."""
        windows = WordWindows.of(texts)
        scores = np.zeros(len(texts))
        has_words = np.diff(windows.offsets) > 0
        if has_words.any():
            max_logits = np.maximum.reduceat(
                self.window_logits(windows), windows.offsets[:-1][has_words]
            )
            scores[has_words] = recurrent.sigmoid(max_logits.astype(np.float64))
        return pa.array(scores)

    def window_logits(self, windows: WordWindows) -> np.ndarray:
        column_batches = (
            self.columns(WordFeatures.of(chunk))
            for chunk in slices(windows.distinct, SPELLED_BYTES)
        )
        vectors = np.concatenate([self.vectors(columns) for columns in column_batches])
        batches = (
            slice(start, start + SCORED_WINDOWS)
            for start in range(0, len(windows.starts), SCORED_WINDOWS)
        )
        return np.concatenate(
            [self.logits(vectors, *windows.steps(batch)) for batch in batches]
        )

    def logits(
        self,
        vectors: np.ndarray,
        word_ids: np.ndarray,
        mask: np.ndarray,
        tape: dict | None = None,
    ) -> np.ndarray:
        """Compute one logit per window, where ``word_ids`` holds row indices into ``vectors``."""
        inputs = vectors.take(word_ids, axis=0)
        inputs[~mask] = 0
        return recurrent.forward(self.network, inputs.transpose(0, 2, 1), mask, tape)

    def columns(self, keys: WordFeatures) -> WordFeatures:
        words = self.words.keys.get_indexer(keys.words)
        ngrams = self.characters.keys.get_indexer(keys.ngrams)
        return WordFeatures(words, ngrams, keys.offsets)

    def vectors(self, columns: WordFeatures) -> np.ndarray:
        """Build the network's input vectors, with one row per word."""
        pooled = np.add.reduceat(
            self.characters.features.take(columns.ngrams, axis=1),
            columns.offsets[:-1],
            axis=1,
        )
        return np.vstack(
            [
                self.words.features.take(columns.words, axis=1),
                pooled * columns.ngram_weight,
            ]
        ).T.copy()
