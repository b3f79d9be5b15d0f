"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Spark counts document frequencies over all training texts. The weights are fitted on a bounded sample by
follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., 2013), which leaves most of them
exactly zero. Scores are then calibrated by temperature scaling on a holdout set. Prediction needs no shuffle.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tideline.functions.columns import as_column
from tideline.llm.batches import map_slices, slices, sanitize_utf8
from tideline.llm.calibration import fit_temperature, softmax
from tideline.llm.sampling import (
    SampleSize,
    collect_sample,
    sample_texts,
    text_metadata_columns,
)
from tideline.session import register_pickle_by_value

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS
SLICE_SIZE = 1 << 18

TRAINING_SAMPLE = SampleSize(rows=20_000, bytes=4_000_000)
HOLDOUT_INTERVAL = 5
# Sampled texts are also split into passages with these word counts, since short texts are harder to classify.
PASSAGE_WORD_COUNTS = (1, 2, 4, 8, 16, 64, 256)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: the learning rate schedule and the elastic-net penalties."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2

    def weights(
        self, linear_accum: np.ndarray, squared_accum: np.ndarray
    ) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the penalties."""
        return (linear_accum.clip(-self.l1, self.l1) - linear_accum) / (
            (self.beta + np.sqrt(squared_accum)) / self.alpha + self.l2
        )


class SparseRows(NamedTuple):
    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the row-wise sums of ``terms``, which has one entry per stored value."""
        non_empty = np.diff(self.offsets) > 0
        totals = np.zeros(len(non_empty), terms.dtype)
        totals[non_empty] = np.add.reduceat(terms, self.offsets[:-1][non_empty])
        return totals


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Sparse classifier indexed as ``weights[language, columns[bucket]]``. Inactive buckets map to all-zero column 0."""

    languages: tuple[str, ...]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``lang`` and its probability as ``score``, without truncating the text.

        A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no languages.
        Ties are broken by language sort order.
        """
        return map_slices(
            sanitize_utf8(text),
            self._predict,
            "struct<lang: string, score: double>",
            SLICE_SIZE,
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        features = compute_tf_idf(texts, self.idf)
        columns = self.columns[features.buckets]
        return np.stack(
            [
                features.sums(features.values * row.take(columns))
                for row in self.weights
            ],
            axis=1,
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = np.array(
                [any(map(str.isalpha, text)) for text in texts.to_pylist()]
            )
            probabilities = softmax(
                self.logits(texts).astype(np.float64) / self.temperature
            )[has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letters] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def train_language_model(
    docs_df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_size: SampleSize = TRAINING_SAMPLE,
    ftrl: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Train a language classifier on rows that have a label and text. With no such rows, the model has no languages.

    ``sample_size`` limits the deduplicated sample of texts used to fit the weights.
    """
    labelled_df = docs_df.select(
        as_column(label_column).cast("string").alias("label"),
        as_column(text_column).alias("text"),
    )
    labelled_df = labelled_df.filter("label IS NOT NULL")
    idf = compute_idf(labelled_df.select(sanitize_utf8("text")))
    metadata_df = labelled_df.select("label", *text_metadata_columns("text"))
    labels, texts = collect_sample(
        sample_texts(labelled_df, "text", metadata_df, sample_size)
    )
    languages = sorted(set(labels))
    random = np.random.default_rng(0)

    train_examples, holdout_examples = [], []
    for class_index, language in enumerate(languages):
        for position, text in enumerate(
            (text for text, label in zip(texts, labels) if label == language), start=1
        ):
            examples = [
                (class_index, passage)
                for passage in dict.fromkeys([text, *_split_passages(text, random)])
            ]
            (
                train_examples if position % HOLDOUT_INTERVAL else holdout_examples
            ).extend(examples)

    model = LanguageModel(
        tuple(languages),
        idf,
        *_fit_ftrl(train_examples, len(languages), idf, ftrl, random),
    )
    if not holdout_examples:
        return model
    holdout_labels, passages = zip(*holdout_examples)
    logits = np.concatenate(
        [
            model.logits(text_slice)
            for text_slice in slices(pa.array(passages), SLICE_SIZE)
        ]
    )
    return replace(model, temperature=fit_temperature(logits, np.array(holdout_labels)))


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF per n-gram bucket from a one-column text DataFrame, pre-aggregating per partition."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(NUM_BUCKETS + 1, np.int64)
        for batch in batches:
            doc_counts[NUM_BUCKETS] += len(batch)
            for text_slice in slices(batch.column(0), SLICE_SIZE):
                np.add.at(doc_counts, count_ngrams(text_slice).buckets, 1)
        nonzero_buckets = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "documents": doc_counts[nonzero_buckets]}
        )

    register_pickle_by_value()
    totals = (
        texts.mapInArrow(count_doc_frequencies, "bucket long, documents long")
        .groupBy("bucket")
        .sum("documents")
        .toArrow()
    )
    doc_counts = np.zeros(NUM_BUCKETS + 1)
    doc_counts[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    return (
        np.log((1 + doc_counts[NUM_BUCKETS]) / (1 + doc_counts[:NUM_BUCKETS])) + 1
    ).astype(np.float32)


def compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF rows with sublinear (logarithmic) term frequencies."""
    counts = count_ngrams(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf.take(counts.buckets)
    return counts._replace(
        values=values
        / np.repeat(np.sqrt(counts.sums(values * values)), np.diff(counts.offsets))
    )


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count hashed character n-grams in each lowercased text, treating each run of non-letters as one space."""
    code_points, rows = _encode_code_points(texts)
    keys = np.empty(0, np.uint32)
    counts = np.empty(0, np.int64)
    for start in range(0, len(code_points), 2 * SLICE_SIZE):
        chunk = slice(start, start + 2 * SLICE_SIZE + MAX_NGRAM_LENGTH - 1)
        new_keys, new_counts = np.unique(
            _compute_ngram_keys(code_points[chunk], rows[chunk], 2 * SLICE_SIZE),
            return_counts=True,
        )
        if start:
            new_keys, inverse = np.unique(
                np.concatenate([keys, new_keys]), return_inverse=True
            )
            new_counts = np.bincount(
                inverse, np.concatenate([counts, new_counts])
            ).astype(np.int64)
        keys, counts = new_keys, new_counts
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << BUCKET_BITS
    )
    return SparseRows(offsets, (keys & (NUM_BUCKETS - 1)).astype(np.intp), counts)


def _compute_ngram_keys(
    code_points: np.ndarray, rows: np.ndarray, start_limit: int
) -> np.ndarray:
    """Return a bit-packed (row, bucket) key for each n-gram that starts before index ``start_limit``."""
    hashes = np.ones(len(code_points), np.uint32)
    keys = []
    for offset in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        count = min(len(code_points) - offset, start_limit)
        hashes = (
            (hashes[:count] >> 15)
            ^ hashes[:count]
            ^ code_points[offset : offset + count]
        ) * np.uint32(0x9E3779B1)
        is_ngram = (
            rows[:count] == rows[offset : offset + count]
            if offset
            else code_points[:count] > 0
        )
        keys.append((rows[:count] | hashes >> (32 - BUCKET_BITS))[is_ngram])
    return np.concatenate(keys)


def _encode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the space-padded texts as lowercase code points (0 for spaces), and their row indices in the high bits."""
    padded_texts = [f" {text} " for text in texts.to_pylist()]
    raw_code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
    lowercase_map = np.zeros(raw_code_points.max() + 1, np.uint32)
    lowercase_map[raw_code_points] = 1
    for code_point in np.flatnonzero(lowercase_map).tolist():
        lowercase_map[code_point] = (
            ord(chr(code_point).lower()[0])
            if unicodedata.category(chr(code_point))[0] in "LM"
            else 0
        )
    code_points = lowercase_map[raw_code_points]
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << BUCKET_BITS,
        list(map(len, padded_texts)),
    )
    keep_mask = np.append(
        True, ((code_points[1:] | code_points[:-1]) > 0) | (rows[1:] != rows[:-1])
    )
    return code_points[keep_mask], rows[keep_mask]


def _split_passages(text: str, random: np.random.Generator) -> Iterator[str]:
    words, start = text.split(), 0
    while start < len(words):
        end = start + PASSAGE_WORD_COUNTS[random.integers(len(PASSAGE_WORD_COUNTS))]
        yield " ".join(words[start:end])
        start = end


def _fit_ftrl(
    examples: list[tuple[int, str]],
    num_classes: int,
    idf: np.ndarray,
    ftrl: FtrlParams,
    random: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Run FTRL-Proximal one example at a time and return the model's ``columns`` and ``weights``."""
    linear_accum, squared_accum = np.zeros((2, NUM_BUCKETS, num_classes), np.float32)
    for _ in range(ftrl.epochs):
        shuffled = [examples[index] for index in random.permutation(len(examples))]
        labels = (label for label, _ in shuffled)
        for text_slice in slices(
            pa.array([text for _, text in shuffled], pa.string()), SLICE_SIZE
        ):
            offsets, all_buckets, all_values = compute_tf_idf(text_slice, idf)
            for start, end, label in zip(offsets, offsets[1:], labels):
                buckets = all_buckets[start:end]
                values = all_values[start:end]
                old_linear = linear_accum.take(buckets, axis=0)
                old_squared = squared_accum.take(buckets, axis=0)
                weights = ftrl.weights(old_linear, old_squared)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                squared_accum[buckets] = new_squared = old_squared + gradient * gradient
                linear_accum[buckets] = (
                    old_linear
                    + gradient
                    - (np.sqrt(new_squared) - np.sqrt(old_squared))
                    / ftrl.alpha
                    * weights
                )

    active = np.flatnonzero(
        ((linear_accum > ftrl.l1) | (linear_accum < -ftrl.l1)).any(axis=1)
    )
    columns = np.zeros(NUM_BUCKETS, np.int32)
    weights = np.zeros((num_classes, len(active) + 1), np.float32)
    columns[active], weights[:, 1:] = (
        np.arange(1, len(active) + 1),
        ftrl.weights(linear_accum[active], squared_accum[active]).T,
    )
    return columns, weights
