"""Turn raw documents into packed training sequences: language ID, toxicity filtering, deduplication and packing.

Each stage consumes the output of the previous one. Both classifiers are trained on the labelled
tables in the data directory and then applied only to the stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.llm import jobs
from tideline.llm.simhash import drop_near_duplicates
from tideline.llm.toxicity import toxicity_score
from tideline.storage import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a language score below ``MIN_LANGUAGE_SCORE``, such as those without letters."""
    return docs.filter(
        jobs.language_model(spark, sf_dir).predict("text")["score"]
        >= MIN_LANGUAGE_SCORE
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a toxic passage. Null and empty texts are kept."""
    return docs.filter(
        toxicity_score("text", jobs.toxicity_model(spark, sf_dir))
        < jobs.TOXICITY_THRESHOLD
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the smallest ID in each group. Texts without words form a single group."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_DIFFERING_BITS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. Null text is treated as empty."""
    return jobs.build_packing_report(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_copy),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
