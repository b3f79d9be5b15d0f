"""Detect license notices with a trained paragraph classifier, using only DataFrame operations.

A sparse multinomial logistic regression over word unigrams and bigrams assigns each paragraph a license
family or ``unknown``, which covers ordinary prose and unrecognized licenses. A prediction is confirmed if
the paragraph contains most of one of that family's templates, or is mostly contained in one.

The weights and templates are literals in the query plan, bounded by the size of the templates. Paragraphs
are scored within their document's row, so a scan needs no shuffle and no Python UDF.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    coalesce,
    concat,
    crc32,
    exp,
    flatten,
    get,
    least,
    lit,
    lower,
    replace,
    size,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from tideline.functions.columns import as_column, evaluate_once
from tideline.llm.constants import nested_literal
from tideline.llm.license_templates import UNKNOWN

WEIGHT_BUCKETS = 2048

# A paragraph ends at a blank line or a newline after sentence-ending punctuation; other newlines are line wraps.
_PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)\s*+|[ \t\r#*/]*+\n\s*+)"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
_ARTICLES = ["a", "an", "the"]


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated weights and template bigrams for each license family, with ``unknown`` at index 0."""

    families: list[str]
    biases: list[float]
    weights: dict[str, list[float]]
    templates: list[list[list[str]]]


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_similarity: float = 0.75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan each row's full text and return ``doc_id``, ``license``, sorted confirmed ``families`` and ``notices``.

    A notice is a paragraph classified into a license family. It has a zero-based ``paragraph`` index,
    ``family``, ``probability``, ``similarity`` to the nearest template, a ``confirmed`` flag based on that
    similarity, and ``text``. ``license`` is the family of the confirmed notice with the highest similarity,
    with ties going to the earliest. It is ``unknown`` if none is confirmed, including for null or empty text.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        as_column(id_column).alias("doc_id"), as_column(text_column).alias("text")
    )
    predictions = transform(
        split_paragraphs("text"),
        lambda text, i: _classify_paragraph(model, text, i, min_similarity),
    )
    confirmed_expr = "filter(notices, notice -> notice.confirmed)"
    ranking_expr = f"transform({confirmed_expr}, notice -> struct(notice.similarity, -notice.paragraph, notice.family AS family))"
    return evaluate_once(texts, {"notices": array_compact(predictions)}).selectExpr(
        "doc_id",
        f"nvl(array_max({ranking_expr}).family, '{UNKNOWN}') AS license",
        f"array_sort(array_distinct({confirmed_expr}.family)) AS families",
        "notices",
    )


def split_paragraphs(text: Column | str) -> Column:
    return split(
        coalesce(as_column(text).cast("string"), lit("")), _PARAGRAPH_END_PATTERN
    )


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, normalizing "licence" to "license"."""
    return array_remove(
        split(replace(lower(text), lit("licenc"), lit("licens")), _NON_WORD_PATTERN), ""
    )


def bigrams(of_words: Column) -> Column:
    return array_compact(
        transform(
            of_words, lambda word, i: concat(word, lit(" "), get(of_words, i + 1))
        )
    )


def wording(text: Column | str) -> Column:
    """Return the distinct word bigrams after removing articles, for comparing paragraphs with templates."""
    return array_distinct(
        _bind_once(F.filter(words(text), lambda word: ~word.isin(_ARTICLES)), bigrams)
    )


def _classify_paragraph(
    model: LicenseModel, text: Column, paragraph_index: Column, min_similarity: float
) -> Column:
    """Return a notice struct for the paragraph, or null if its predicted class is ``unknown``."""

    def build_notice(logits: Column, label: Column) -> Column:
        exp_sum = aggregate(
            logits, lit(0.0), lambda acc, logit: acc + exp(logit - get(logits, label))
        )
        templates = get(
            nested_literal(model.templates, "array<array<array<string>>>"), label
        )
        return _bind_once(
            _max_template_similarity(text, templates),
            lambda similarity: struct(
                paragraph_index.alias("paragraph"),
                get(nested_literal(model.families, "array<string>"), label).alias(
                    "family"
                ),
                (1 / exp_sum).alias("probability"),
                similarity.alias("similarity"),
                (similarity >= min_similarity).alias("confirmed"),
                text.alias("text"),
            ),
        )

    def predict_notice(logits: Column) -> Column:
        argmax = (array_position(logits, array_max(logits)) - 1).cast("int")
        return _bind_once(
            argmax, lambda label: when(label > 0, build_notice(logits, label))
        )

    return _bind_once(
        _bind_once(words(text), lambda tokens: _compute_logits(model, tokens)),
        predict_notice,
    )


def _compute_logits(model: LicenseModel, of_words: Column) -> Column:
    """Add the distinct n-grams' weights to the biases. Most words start no known n-gram and cost only one lookup."""
    weights = nested_literal(list(model.weights.values()), "array<array<double>>")
    buckets = nested_literal(
        _build_ngram_index(model), "array<map<string, map<string, int>>>"
    )

    def lookup_ngram_indices(word: Column, position: Column) -> Column:
        suffix_map = try_element_at(
            get(buckets, (crc32(word) % WEIGHT_BUCKETS).cast("int")), word
        )
        indices = [
            try_element_at(suffix_map, suffix)
            for suffix in (lit(""), get(of_words, position + 1))
        ]
        return when(suffix_map.isNotNull(), array(*indices))

    def add_weights(logits: Column, index: Column) -> Column:
        return zip_with(
            logits, get(weights, index), lambda logit, weight: logit + weight
        )

    ngram_indices = array_compact(
        flatten(array_compact(transform(of_words, lookup_ngram_indices)))
    )
    return aggregate(
        array_distinct(ngram_indices),
        nested_literal(model.biases, "array<double>"),
        add_weights,
    )


def _build_ngram_index(model: LicenseModel) -> list[dict[str, dict[str, int]]]:
    """Map each n-gram to its weight index, keyed by first word and then second word ('' for unigrams).

    Spark map lookups are linear scans, so the first words are hashed into many small maps.
    """
    buckets = [{} for _ in range(WEIGHT_BUCKETS)]
    for index, ngram in enumerate(model.weights):
        first, _, second = ngram.partition(" ")
        buckets[zlib.crc32(first.encode()) % WEIGHT_BUCKETS].setdefault(first, {})[
            second
        ] = index
    return buckets


def _max_template_similarity(text: Column, templates: Column) -> Column:
    """Return the highest bigram overlap coefficient (intersection over the smaller set) with any template."""

    def max_overlap(text_bigrams: Column) -> Column:
        def overlap(template: Column) -> Column:
            return try_divide(
                size(array_intersect(text_bigrams, template)),
                least(size(text_bigrams), size(template)),
            )

        return coalesce(array_max(transform(templates, overlap)), lit(0.0))

    return _bind_once(wording(text), max_overlap)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark does not eliminate common subexpressions in lambdas."""
    return get(transform(array(value), func), 0)
