"""Jobs that run each operator over a full table in a data directory, using production settings.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id,
embedding, label) and ``pages`` (page_id, url, html), each as ``<name>.parquet``. When an operator's
output is large, the job returns digests of it instead.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from tideline.errors import ConfigurationError
from tideline.llm import bpe, packing, sharding
from tideline.llm.bpe_vocabulary import Vocabulary
from tideline.llm.embedding_dedup import near_duplicate_vectors
from tideline.llm.html_text import extract_visible_text
from tideline.llm.language import LanguageModel, train_language_model
from tideline.llm.license_training import train_license_model
from tideline.llm.licenses import scan_licenses
from tideline.llm.simhash import near_duplicate_groups
from tideline.llm.top_k import top_k_inner_product
from tideline.llm.toxicity import toxicity_score, train_toxicity_model
from tideline.llm.toxicity_model import ToxicityModel
from tideline.llm.vectors import quantize
from tideline.storage import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 4096, 1
MIN_COSINE = 0.93
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_DIFFERING_BITS = 4, 4
NEIGHBOURS = 5
QUERY_EVERY = 50
QUANTIZATION_SCALE = 256
NUM_SHARDS = 16

NEAREST_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page, preserving its layout."""
    return table(spark, data_dir, "pages").select(
        "page_id", "url", extract_visible_text("html").alias("text")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in every document."""
    docs_df = table(spark, data_dir, "documents")
    return scan_licenses(docs_df, train_license_model(docs_df))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning the token count and digests of the token IDs and decoded text."""
    round_trip = bpe.encode_and_decode("text", load_vocabulary(tokenizer_dir)).alias(
        "coded"
    )
    return (
        table(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .selectExpr(
            "doc_id",
            "bigint(size(coded.ids)) AS n_tokens",
            "sha2(array_join(CAST(coded.ids AS array<string>), ' '), 256) AS ids_sha256",
            "sha2(coded.decoded, 256) AS decoded_sha256",
        )
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity."""
    return near_duplicate_vectors(
        table(spark, data_dir, "embeddings"), MIN_COSINE, within="label"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the training split."""
    prediction = language_model(spark, data_dir).predict("text").alias("guess")
    predictions_df = table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), prediction
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model fitted on the training split."""
    score = toxicity_score("text", toxicity_model(spark, data_dir)).alias("score")
    scored_df = table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""
    groups_df = near_duplicate_groups(
        table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each chunk."""
    return build_packing_report(table(spark, data_dir, "documents"), tokenizer_dir)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query vector's top-k neighbours among all embeddings by inner product."""
    vectors_df = table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", QUANTIZATION_SCALE)
    )
    return top_k_inner_product(
        vectors_df.filter(col("vec_id") % QUERY_EVERY == 0), vectors_df, NEIGHBOURS
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to shards balanced by byte size, keeping duplicate texts in the same shard."""
    text_expr = "binary(nvl(text, ''))"
    metadata_exprs = (
        f"length({text_expr}) + 1L AS size",
        f"crc32({text_expr}) AS text_crc32",
        f"unhex(md5({text_expr})) AS digest",
    )
    docs_df = materialize(
        table(spark, data_dir, "documents").selectExpr("doc_id", *metadata_exprs)
    )
    return sharding.assign_shards(
        docs_df.drop("digest"),
        sharding.build_group_edges(docs_df, "digest"),
        NUM_SHARDS,
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return Vocabulary.from_file(Path(directory, TOKENIZER_FILE))


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    return train_language_model(
        table(spark, data_dir, "documents").filter(~_is_held_out())
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels_df = table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity_model(table(spark, data_dir, "documents"), labels_df)


def build_packing_report(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    chunks_df = packing.tokenize_and_chunk(
        docs_df, load_vocabulary(tokenizer_dir), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack_sequences(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout split, which is excluded from classifier training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2
