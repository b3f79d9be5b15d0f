"""Train the license classifier with Spark ML on notice templates combined with prose from the corpus."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat,
    contains,
    exists,
    explode,
    expr,
    get,
    inline,
    lit,
    pmod,
    transform,
    xxhash64,
)

from tideline.functions.columns import evaluate_once
from tideline.llm.constants import nested_literal
from tideline.llm.license_templates import TEMPLATES, TITLES, UNKNOWN
from tideline.llm.licenses import (
    LicenseModel,
    bigrams,
    split_paragraphs,
    wording,
    words,
)
from tideline.llm.sampling import SampleSize, sample_texts, text_metadata_columns
from tideline.storage import materialize

PROSE_SAMPLE = SampleSize(rows=500, bytes=1_000_000)
EXAMPLES_PER_FAMILY = 240
MIN_EXAMPLES_PER_TEMPLATE = 8
SALADS_PER_WORD, LONGEST_SALAD = 8, 16
HOLDOUT_INTERVAL = 4
WORD_DROPOUT_RATE = 0.04
PENALTY, L1_SHARE = 0.0005, 0.5

# Calibration search grid for the temperature and the logit shift of the unknown class.
TEMPERATURES = [0.5, 0.63, 0.8, 1.0, 1.25, 1.6, 2.0]
UNKNOWN_LOGIT_SHIFTS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]


def train_license_model(
    docs: DataFrame,
    text_column: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    sample_size: SampleSize = PROSE_SAMPLE,
) -> LicenseModel:
    """Train a license classifier on ``templates``, (family, notice) pairs with at least two words per notice.

    Training examples are the templates and their families' known titles, augmented with word dropout and
    used either alone or appended to a paragraph from ``docs``. Paragraphs that contain no template are
    labeled ``unknown``, as are random sequences of template words. ``sample_size`` limits the documents
    used, and ``docs`` may be empty. A quarter of the examples is held out to calibrate the probabilities
    and the prior of ``unknown``.
    """
    families = [UNKNOWN, *sorted({family for family, _ in templates} - {UNKNOWN})]
    notices = _build_notices_df(
        docs.sparkSession,
        [*templates, *(title for title in TITLES if title[0] in families)],
        families,
    )
    notice_rows = notices.select(
        "*", bigrams(col("words")).alias("bigrams"), wording("notice").alias("wording")
    ).collect()
    vocabulary = sorted(
        {ngram for row in notice_rows for ngram in row.words + row.bigrams}
    )

    prose = _sample_prose(
        docs,
        text_column,
        sample_size,
        sorted({" ".join(row.words) for row in notice_rows if row.label}),
    )
    examples = _build_examples(
        notices, prose, [ngram for ngram in vocabulary if " " not in ngram]
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    # The training set is bounded, so use a single sorted partition to make the summation order deterministic.
    vectorized = vectorizer.transform(
        materialize(examples.repartition(1).sortWithinPartitions("draw")).coalesce(1)
    )
    is_holdout = pmod("draw", lit(HOLDOUT_INTERVAL)) == 0
    estimator = LogisticRegression(
        family="multinomial",
        regParam=PENALTY,
        elasticNetParam=L1_SHARE,
        standardization=False,
        maxIter=40,
    )
    model = estimator.fit(vectorized.filter(~is_holdout))
    temperature, shift = _fit_calibration(
        model.transform(vectorized.filter(is_holdout))
    )

    biases = [bias / temperature for bias in model.interceptVector.toArray().tolist()]
    biases[0] += shift
    ngram_weights = zip(vocabulary, model.coefficientMatrix.toArray().T.tolist())
    template_rows = [row for row in notice_rows[: len(templates)] if row.wording]
    return LicenseModel(
        families,
        biases,
        {
            ngram: [round(weight / temperature, 3) for weight in row]
            for ngram, row in ngram_weights
            if any(row)
        },
        [
            [row.wording for row in template_rows if row.label == label]
            for label in range(len(families))
        ],
    )


def _build_notices_df(
    spark: SparkSession, notices: list[tuple[str, str]], families: list[str]
) -> DataFrame:
    """Return one row per ``notice``, in order, with its ``label``, ``words`` and number of training ``variants``."""
    family_counts = Counter(family for family, _ in notices)
    records = [
        {
            "label": families.index(family),
            "notice": notice,
            "variants": max(
                math.ceil(EXAMPLES_PER_FAMILY / family_counts[family]),
                MIN_EXAMPLES_PER_TEMPLATE,
            ),
        }
        for family, notice in notices
    ]
    records_literal = nested_literal(
        records, "array<struct<label: int, notice: string, variants: int>>"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(inline(records_literal))
        .withColumn("words", words("notice"))
    )


def _sample_prose(
    docs: DataFrame, text_column: str, sample_size: SampleSize, notices: list[str]
) -> DataFrame:
    """Sample documents and return the ``words`` of each distinct paragraph that contains none of the notices."""
    sampled = sample_texts(
        docs,
        text_column,
        docs.select(lit(0).alias("label"), *text_metadata_columns(text_column)),
        sample_size,
    )
    paragraphs = (
        sampled.select(explode(split_paragraphs("text")).alias("text"))
        .select(words("text").alias("words"))
        .distinct()
    )
    has_notice = exists(
        nested_literal(notices, "array<string>"),
        lambda notice: contains("line", notice),
    )
    return materialize(
        evaluate_once(paragraphs, {"line": array_join("words", " ")})
        .filter(~has_notice)
        .select("words")
    )


def _build_examples(
    notices: DataFrame, prose: DataFrame, unigrams: list[str]
) -> DataFrame:
    """Build training examples, each with a ``label``, its ``ngrams`` and a pseudorandom key, ``draw``."""
    variants = notices.withColumn("variant", expr("explode(sequence(1, variants))"))
    variants = variants.withColumn("draw", xxhash64("notice", "variant"))
    # Up to about half of the variants are prefixed with one of at most 1,024 context paragraphs.
    contexts = prose.groupBy(expr("pmod(xxhash64(words), 1024) AS slot")).agg(
        F.max("words").alias("around")
    )
    dropout_expr = f"filter(words, (word, i) -> pmod(xxhash64(draw, i), 1000) >= {1000 * WORD_DROPOUT_RATE})"
    augmented = (
        variants.withColumn("slot", expr("pmod(xxhash64(draw), 2048)"))
        .join(broadcast(contexts), "slot", "left")
        .selectExpr(
            "label", "draw", f"concat(nvl(around, array()), {dropout_expr}) AS words"
        )
    )
    random_words = transform(
        expr(f"array_repeat(0, int(id % {LONGEST_SALAD}))"),
        lambda _, i: get(
            nested_literal(unigrams, "array<string>"),
            pmod(F.hash("id", i), lit(len(unigrams))),
        ),
    )
    negatives = notices.sparkSession.range(SALADS_PER_WORD * len(unigrams)).select(
        lit(0), xxhash64("id"), random_words
    )
    examples = augmented.union(negatives).union(
        prose.selectExpr("0 AS label", "xxhash64(words) AS draw", "words")
    )
    return evaluate_once(
        examples, {"ngrams": concat("words", bigrams(col("words")))}
    ).drop("words")


def _fit_calibration(predictions: DataFrame) -> tuple[float, float]:
    """Return the temperature and ``unknown`` logit shift that minimize log loss on the holdout set."""
    calibrated_expr = "transform(logits, (logit, place) -> logit / temperature + if(place = 0, shift, 0)) AS logits"
    losses = (
        predictions.select("label", vector_to_array("rawPrediction").alias("logits"))
        .withColumn("temperature", explode(lit(TEMPERATURES)))
        .withColumn("shift", explode(lit(UNKNOWN_LOGIT_SHIFTS)))
        .selectExpr("label", "temperature", "shift", calibrated_expr)
        .groupBy("temperature", "shift")
        .agg(
            expr(
                "avg(ln(aggregate(logits, 0D, (total, logit) -> total + exp(logit))) - logits[label]) AS loss"
            )
        )
    )
    best = losses.orderBy("loss", "temperature", "shift").first()
    return best.temperature, best.shift
