"""Train the toxicity classifier on a bounded sample using backpropagation through time.

Labels apply to whole texts, so training alternates between selecting each text's highest-scoring window and
running gradient descent on those windows. There are often too few toxic texts to learn the predictive words
from a random initialization. The first feature of every embedding is therefore computed from counts rather
than learned: the *evidence* that a key is specific to toxic texts. Training always uses out-of-fold evidence,
which avoids target leakage and matches how unseen texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tideline.llm import recurrent
from tideline.llm.recurrent import sigmoid
from tideline.llm.toxicity_model import Embedding, WordFeatures, ToxicityModel
from tideline.llm.word_windows import WordWindows

WORD_FEATURES = 8
CHARACTER_FEATURES = 8
HIDDEN = 12
ATTENTION = 8
NUM_FOLDS = 5
EVIDENCE_DEVIATIONS, EVIDENCE_SCALE = 2, 6

# Probability that a text with no toxic window is labelled toxic. Prevents the model from memorizing such texts.
LABEL_NOISE = 0.15
# Clean texts are sampled in proportion to their score plus this weight, so hard negatives are drawn more often.
EASY_TEXT_WEIGHT = 0.05


@dataclass(frozen=True)
class TrainingSchedule:
    """Settings for ``rounds`` window selections, each followed by ``steps`` updates on ``batch`` windows per class."""

    rounds: int = 3
    steps: int = 40
    batch: int = 32
    network_rate: float = 0.02
    embedding_rate: float = 0.01
    word_dropout: float = 0.5
    seed: int = 0


def fit(
    texts: pa.Array, is_toxic: np.ndarray, toxic_rate: float, schedule: TrainingSchedule
) -> ToxicityModel:
    """Fit a model to in-memory texts and calibrate its bias to ``toxic_rate``, the toxic fraction of the corpus."""
    has_words = np.diff(WordWindows.of(texts).offsets) > 0
    texts = texts.filter(has_words)
    is_toxic = is_toxic[has_words]
    trainer = _Trainer(WordWindows.of(texts), is_toxic, schedule)
    bias = trainer.model.network["output_bias"]
    if is_toxic.all() or not is_toxic.any():
        bias[:] = -np.inf
        return trainer.model
    for _ in range(schedule.rounds):
        trainer.descend(*trainer.worst_windows())
    _, logits = trainer.worst_windows()
    bias += _fit_logit_shift(logits[~is_toxic], logits[is_toxic], toxic_rate)
    trainer.show_evidence(without_fold=NUM_FOLDS)
    return trainer.model


class _Trainer:
    """Holds the model being trained and its training texts. Every text must contain at least one word."""

    def __init__(
        self, windows: WordWindows, is_toxic: np.ndarray, schedule: TrainingSchedule
    ):
        self._windows = windows
        self._is_toxic = is_toxic
        self._schedule = schedule
        self._random = np.random.default_rng(schedule.seed)
        self._optimizer = recurrent.Adam()
        keys = WordFeatures.of(windows.distinct)
        clusters = _cluster_near_duplicates(windows, is_toxic)
        word_counts = _count_clusters_per_word(windows, clusters, is_toxic)
        ngram_counts = (counts.repeat(np.diff(keys.offsets)) for counts in word_counts)
        words, self._word_evidence = _init_embedding(
            keys.words, word_counts, WORD_FEATURES, self._random
        )
        characters, self._ngram_evidence = _init_embedding(
            keys.ngrams, ngram_counts, CHARACTER_FEATURES, self._random
        )
        self.model = ToxicityModel(words, characters, _init_network(self._random))
        self._columns = self.model.columns(keys)
        self._folds = clusters % NUM_FOLDS

    def show_evidence(self, without_fold: int) -> None:
        self.model.words.features[0, :-1] = self._word_evidence[without_fold]
        self.model.characters.features[0, :-1] = self._ngram_evidence[without_fold]

    def worst_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and logit of each text's highest-scoring window."""
        text_ids = np.repeat(
            np.arange(len(self._folds)), np.diff(self._windows.offsets)
        )
        logits = np.zeros(len(text_ids))
        for fold in np.unique(self._folds):
            self.show_evidence(fold)
            fold_windows = np.flatnonzero(self._folds[text_ids] == fold)
            logits[fold_windows] = self.model.window_logits(
                self._windows.only(fold_windows)
            )
        top_windows = np.lexsort((logits, text_ids))[self._windows.offsets[1:] - 1]
        return top_windows, logits[top_windows]

    def descend(self, top_windows: np.ndarray, logits: np.ndarray) -> None:
        """Run one round of gradient updates, sampling each batch from a single fold."""
        weights = np.where(self._is_toxic, 1, EASY_TEXT_WEIGHT + sigmoid(logits))
        mixed_folds = np.intersect1d(
            self._folds[self._is_toxic], self._folds[~self._is_toxic]
        )
        for fold in self._random.choice(
            mixed_folds, self._schedule.steps if len(mixed_folds) else 0
        ):
            by_class = [
                weights * ((self._folds == fold) & (self._is_toxic == label))
                for label in (False, True)
            ]
            batch = np.hstack(
                [
                    self._random.choice(len(p), self._schedule.batch, p=p / p.sum())
                    for p in by_class
                ]
            )
            self.show_evidence(fold)
            self._update(
                *self._windows.steps(top_windows[batch]), self._is_toxic[batch]
            )

    def _update(
        self, word_ids: np.ndarray, mask: np.ndarray, is_toxic: np.ndarray
    ) -> None:
        """Apply one cross-entropy gradient step to the network and both embeddings, with learning rate decay."""
        model = self.model
        schedule = self._schedule
        tape = {}
        vocab, inverse = np.unique(word_ids, return_inverse=True)
        columns = self._columns.take(vocab)
        columns.words[self._random.random(len(vocab)) < schedule.word_dropout] = -1

        probs = sigmoid(model.logits(model.vectors(columns), inverse, mask, tape))
        soft_targets = is_toxic * probs / (probs + LABEL_NOISE * (1 - probs))
        gradients, d_inputs = recurrent.backward(
            model.network, tape, (probs - soft_targets) / len(probs)
        )

        decay = 1 - self._optimizer.steps / (schedule.rounds * schedule.steps)
        self._optimizer.update(model.network, gradients, decay * schedule.network_rate)
        d_words = [
            np.bincount(inverse[mask], values[mask], len(vocab))
            for values in d_inputs.transpose(1, 0, 2)
        ]
        updates = decay * schedule.embedding_rate * np.array(d_words, np.float32)
        ngram_updates = (updates[WORD_FEATURES:] * columns.ngram_weight).repeat(
            np.diff(columns.offsets), axis=1
        )
        _update_embedding(model.words, columns.words, updates[:WORD_FEATURES])
        _update_embedding(model.characters, columns.ngrams, ngram_updates)


def _update_embedding(
    embedding: Embedding, columns: np.ndarray, updates: np.ndarray
) -> None:
    for feature, update in zip(embedding.features[1:], updates[1:]):
        np.subtract.at(feature, columns, update)
    embedding.features[:, -1] = 0


def _cluster_near_duplicates(windows: WordWindows, is_toxic: np.ndarray) -> np.ndarray:
    """Assign cluster ids by class, then by MinHash signature, so that near-duplicates usually share a cluster."""
    words = windows.words.astype(np.int64)
    signatures = [is_toxic]
    for seed in range(2):
        trigrams = pd.util.hash_array(
            words[:-2] << 42 ^ words[1:-1] << 21 ^ words[2:] ^ seed << 62
        ).view(np.int64)
        bounds = pairwise(windows.word_offsets)
        signatures.append(
            [
                trigrams[start : end - 2].min() if end - start > 2 else start
                for start, end in bounds
            ]
        )
    return np.unique(np.array(signatures, np.int64), axis=1, return_inverse=True)[
        1
    ].ravel()


def _count_clusters_per_word(
    windows: WordWindows, clusters: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Count the clusters containing each distinct word, with one clean row and one toxic row per fold."""
    vocab_size = len(windows.distinct)
    word_clusters = np.repeat(clusters, np.diff(windows.word_offsets))
    cluster, word = np.divmod(
        pd.unique(word_clusters * vocab_size + windows.words), max(vocab_size, 1)
    )
    row = 2 * (cluster % NUM_FOLDS) + np.isin(cluster, clusters[is_toxic])
    return np.bincount(
        row * vocab_size + word, minlength=2 * NUM_FOLDS * vocab_size
    ).reshape(2 * NUM_FOLDS, vocab_size)


def _init_embedding(
    keys: np.ndarray, counts: Iterable[np.ndarray], dim: int, rng: np.random.Generator
) -> tuple[Embedding, np.ndarray]:
    """Return small random embeddings for keys seen more than once, plus their out-of-fold and full-sample evidence."""
    codes, unique_keys = pd.factorize(keys)
    totals = np.array(
        [np.bincount(codes, row, len(unique_keys)).astype(np.float32) for row in counts]
    )
    vocab = np.flatnonzero(totals.sum(axis=0) > 1)
    totals = totals[:, vocab].reshape(NUM_FOLDS, 2, len(vocab))
    features = np.zeros((dim, len(vocab) + 1), np.float32)
    features[:, :-1] = rng.normal(0, 0.001, (dim, len(vocab)))
    evidence = np.array(
        [
            _compute_toxicity_evidence(*(totals.sum(axis=0) - held_out))
            for held_out in (*totals, 0)
        ]
    )
    return Embedding(pd.Index(unique_keys[vocab]), features), evidence


def _compute_toxicity_evidence(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Score each key by the squared excess of its toxic rate's Wilson lower bound over the base rate."""
    totals = np.maximum(clean + toxic, 1)
    base_rate = (toxic.sum() + 1) / (totals.sum() + 2)
    rate = toxic / totals
    z2_over_n = EVIDENCE_DEVIATIONS**2 / totals
    lower_bound = (
        rate + z2_over_n / 2 - np.sqrt(z2_over_n * (rate * (1 - rate) + z2_over_n / 4))
    ) / (1 + z2_over_n)
    return EVIDENCE_SCALE * ((lower_bound - base_rate) / (1 - base_rate)).clip(0) ** 2


def _init_network(rng: np.random.Generator) -> recurrent.Weights:
    """Initialize random weights, with one unit per direction preset to pass the evidence to attention and output."""
    network = recurrent.init_weights(
        WORD_FEATURES + CHARACTER_FEATURES, HIDDEN, ATTENTION, rng
    )
    evidence_inputs = [0, WORD_FEATURES]
    units = [0, HIDDEN]
    for direction in recurrent.DIRECTIONS:
        network[f"{direction}_input"][-HIDDEN, evidence_inputs] = 0.5
    network["attention"][0, units], network["query"][0, 0] = 1, 3
    network["output"][0, units], network["output_bias"][0] = 12, -2
    return network


def _fit_logit_shift(
    clean_logits: np.ndarray, toxic_logits: np.ndarray, toxic_rate: float
) -> float:
    """Find the logit shift that minimizes squared error, weighting each class by its frequency in the corpus."""

    def compute_error(shift: float) -> float:
        clean_errors = sigmoid(clean_logits + shift)
        toxic_errors = sigmoid(-toxic_logits - shift)
        return (1 - toxic_rate) * np.mean(clean_errors**2) + toxic_rate * np.mean(
            toxic_errors**2
        )

    return min(np.linspace(-4, 4, 81), key=compute_error)
