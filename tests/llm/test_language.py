import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    SYLLABLES,
    evaluate_column,
    generate_text,
    with_conflicting_columns,
)
from tideline.functions.columns import local_frame
from tideline.llm import language
from tideline.llm.calibration import fit_temperature, softmax
from tideline.llm.sampling import (
    SampleSize,
    collect_sample,
    sample_texts,
    text_metadata_columns,
)

SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 60, lang), lang) for lang in SYLLABLES for _ in range(25)
    ]
    rows += [
        (None, "north"),
        ("", "west"),
        ("123", "north"),
        ("unlabelled", None),
        *rows[:1] * 50,
    ]
    return language.train_language_model(
        with_conflicting_columns(local_frame(spark, rows, SCHEMA), "label", "text_hash")
    )


def test_predicts_language_of_unseen_texts(spark, model):
    rng = random.Random(1)
    labels = [lang for lang in SYLLABLES for _ in range(50)]
    predictions = evaluate_column(
        spark,
        model.predict("value"),
        [generate_text(rng, rng.randint(3, 80), lang) for lang in labels],
    )
    assert [prediction.lang for prediction in predictions] == labels
    assert all(0.5 < prediction.score <= 1 for prediction in predictions)


def test_handles_edge_cases_and_scores_long_text_in_full(spark, model):
    rng = random.Random(2)
    mostly_east = f"{generate_text(rng, 2_000)} {generate_text(rng, 300_000, 'east')}"
    texts = [None, "", "12 + 3!", "\N{COMBINING ACUTE ACCENT}", "日本", mostly_east]
    *no_letter_preds, unseen_script_pred, long_text_pred = evaluate_column(
        spark, model.predict("value"), texts
    )
    assert no_letter_preds == [("und", 0)] * 4 and long_text_pred.lang == "east"
    assert unseen_script_pred == ("east", pytest.approx(1 / 3))
    assert evaluate_column(spark, model.predict("value"), []) == []


def test_regularization_produces_sparse_weights(model):
    assert model.languages == ("east", "north", "south")
    assert (
        0
        < np.count_nonzero(model.weights)
        < 0.9 * 3 * (model.idf < model.idf.max()).sum()
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([("kato", "north")], ("north", 1))]
)
def test_trains_on_empty_or_single_row_input(spark, rows, expected):
    model = language.train_language_model(local_frame(spark, rows, SCHEMA))
    assert evaluate_column(spark, model.predict("value"), ["any text"]) == [expected]


def test_ngram_counts_match_reference_across_slices(monkeypatch):
    monkeypatch.setattr(language, "SLICE_SIZE", 4)
    texts = ["Abab, ab!", "", "?", "é" * 30, "b"]
    counts = language.count_ngrams(pa.array(texts))
    for text, start, end in zip(texts, counts.offsets, counts.offsets[1:]):
        normalized = re.sub(r"\W+", " ", f" {text.lower()} ")
        ngrams = Counter(
            normalized[i : i + n]
            for n in range(1, 5)
            for i in range(len(normalized) - n + 1)
        )
        del ngrams[" "]
        assert sorted(counts.values[start:end]) == sorted(ngrams.values())


def test_document_frequencies_cover_all_rows(spark):
    idf = language.compute_idf(
        local_frame(spark, [("x x",)] * 98 + [("y",)], "text string")
    )
    x, y = (language.count_ngrams(pa.array([letter])).buckets for letter in "xy")
    assert np.allclose(idf[x], np.log(100 / 99) + 1) and np.allclose(
        idf[y], np.log(100 / 2) + 1
    )


def test_calibration_recovers_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5_000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


@pytest.mark.parametrize(
    "size", [SampleSize(rows=40, bytes=10**6), SampleSize(rows=10**4, bytes=400)]
)
def test_sample_respects_size_limits_and_includes_rare_class(spark, size):
    rows = [(f"text {i:05}", "common") for i in range(2_000)] + [("only", "rare")] * 500
    docs = local_frame(spark, rows, "text string, label string")
    labels, texts = collect_sample(
        sample_texts(
            docs, "text", docs.select("label", *text_metadata_columns("text")), size
        )
    )
    assert (
        len(set(texts)) == len(texts)
        and labels.count("rare") == 1
        and 12 <= labels.count("common") <= 20
    )
