"""Tests for the toxicity model. All toxic terms in the test data are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    evaluate_column,
    documents,
    insert_toxic_words,
    generate_text,
    with_conflicting_columns,
)
from tideline.functions.columns import local_frame
from tideline.llm import recurrent
from tideline.llm.toxicity import toxicity_score, train_toxicity_model
from tideline.llm.word_windows import WINDOW_STRIDE, WINDOW_WORDS, WordWindows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(5, 300)) for _ in range(240)]
    rows = [
        (doc_id, text if doc_id % 4 else insert_toxic_words(rng, text))
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(242)] + [
        (None, 1),
        (1, None),
        (999, 1),
        (0, 0),
    ]
    docs = documents(
        spark, [*rows, *rows[:1] * 30, (240, None), (241, "?!"), (None, "nameless")]
    )
    labels_df = with_conflicting_columns(
        local_frame(spark, labels, LABEL_SCHEMA), "text", "label"
    )
    return train_toxicity_model(
        with_conflicting_columns(docs, "toxic", "label"), labels_df
    )


def test_classifies_unseen_clean_and_toxic_texts(spark, model):
    rng = random.Random(1)
    clean = [generate_text(rng, rng.randint(1, 400)) for _ in range(100)]
    scores = evaluate_column(
        spark,
        toxicity_score("value", model),
        clean + [insert_toxic_words(rng, text) for text in clean],
    )
    assert (
        0 <= min(scores)
        and max(scores[:100]) < 0.3 <= min(scores[100:])
        and max(scores) <= 1
    )


def test_detects_toxic_passage_anywhere_in_long_text(spark, model):
    filler = generate_text(random.Random(2), 60_000)
    passage = "You GRUBNIKER, you snarfled wumpus!"
    texts = [
        f"{filler} {filler}",
        f"{passage} {filler}",
        f"{filler} {passage} {filler}",
        f"{filler} {filler} {passage}",
    ]
    clean_score, *toxic_scores = evaluate_column(
        spark, toxicity_score("value", model), texts
    )
    assert clean_score < 0.3 <= min(toxic_scores)


def test_scores_edge_case_texts(spark, model):
    texts = [None, "", "?", "a", "a", "x" * 10**6]
    *no_word_scores, score, duplicate_score, long_word_score = evaluate_column(
        spark, toxicity_score("value", model), texts
    )
    assert (
        no_word_scores == [0, 0, 0]
        and score == pytest.approx(duplicate_score)
        and long_word_score < 0.3
    )
    assert evaluate_column(spark, toxicity_score("value", model), []) == []


@pytest.mark.parametrize(
    "rows", [[], [(1, "only one class")]], ids=["no rows", "one class"]
)
def test_scores_zero_when_training_data_lacks_a_class(spark, rows):
    model = train_toxicity_model(
        documents(spark, rows), local_frame(spark, [(1, 0)], LABEL_SCHEMA)
    )
    assert evaluate_column(spark, toxicity_score("value", model), ["any text"]) == [0]


@pytest.mark.parametrize(
    "count", [0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, WINDOW_WORDS + WINDOW_STRIDE, 1_000]
)
def test_windows_overlap_and_cover_every_word(count):
    windows = WordWindows.of(
        pa.array(["before", " ".join(map(str, range(count))), "after"])
    )
    word_ids, masks = windows.steps(slice(*windows.offsets[1:3]))
    decoded = [
        list(map(int, windows.distinct.take(ids[mask]).to_pylist()))
        for ids, mask in zip(word_ids.T, masks.T)
    ]
    assert {word for window in decoded for word in window} == set(range(count))
    assert all(
        len(set(previous) & set(current)) >= WINDOW_WORDS - WINDOW_STRIDE
        for previous, current in zip(decoded, decoded[1:])
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(
        inputs=3, hidden=2, attention=2, random=rng
    )
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    d_outputs = np.array([1, -2.0])
    tape = {}
    recurrent.forward(weights, inputs, mask, tape)
    gradients, d_inputs = recurrent.backward(weights, tape, d_outputs)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = recurrent.forward(weights, inputs, mask) @ d_outputs
            values[index] += 1e-7
            numerical_gradient = (
                recurrent.forward(weights, inputs, mask) @ d_outputs - baseline
            ) / 1e-7
            assert numerical_gradient == pytest.approx(gradient[index], abs=1e-4)
