"""Size-limited stratified sampling of labeled texts for classifier training."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tideline.llm.batches import sanitize_utf8
from tideline.storage import materialize

MAX_CLASSES = 256
# Sample at this multiple of the rate that would exactly fill a class's quota.
_OVERSAMPLING_FACTOR = 1.25


@dataclass(frozen=True)
class SampleSize:
    """Maximum rows and UTF-8 bytes in a training sample. Both limits are split evenly across classes."""

    rows: int
    bytes: int


def text_metadata_columns(text: Column | str) -> list[Column]:
    """Return the hash and size columns for :func:`sample_texts`, so labels can be joined without shuffling the text."""
    return [
        xxhash64(sanitize_utf8(text)).alias("text_hash"),
        octet_length(sanitize_utf8(text)).alias("text_bytes"),
    ]


def sample_texts(
    docs: DataFrame, text: Column | str, labeled_metadata: DataFrame, size: SampleSize
) -> DataFrame:
    """Sample whole texts from ``docs`` for each ``label`` in ``labeled_metadata``.

    ``labeled_metadata`` must also include the :func:`text_metadata_columns`. Sampling is by text hash, so it
    is independent of partitioning and duplicates count once. Null labels, empty texts and texts larger than
    half their class's byte quota are excluded. Returns ``label``, ``text`` and ``text_hash``.
    """
    eligible = labeled_metadata.filter("label IS NOT NULL AND text_bytes > 0").select(
        "label", "text_hash", "text_bytes"
    )
    candidates = materialize(eligible.distinct())
    num_classes = len(candidates.select("label").distinct().take(MAX_CLASSES + 1))
    if num_classes > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    max_rows = size.rows // max(num_classes, 1)
    max_bytes = size.bytes // max(num_classes, 1)

    candidates = candidates.filter(col("text_bytes") <= max_bytes // 2)
    sampling_rate = least(max_rows / count("*"), max_bytes / F.sum("text_bytes")).alias(
        "rate"
    )
    sampled_rows = (
        candidates.join(
            broadcast(candidates.groupBy("label").agg(sampling_rate)), "label"
        )
        .withColumn("turn", pmod("text_hash", lit(1 << 52)) / (1 << 52) / col("rate"))
        .filter(col("turn") < _OVERSAMPLING_FACTOR)
        .orderBy("turn", "label")
        .take(2 * size.rows)
    )
    row_counts = Counter()
    byte_counts = Counter()
    selected_hashes = []
    for row in sampled_rows:
        if (
            row_counts[row.label] < max_rows
            and byte_counts[row.label] + row.text_bytes <= max_bytes
        ):
            row_counts[row.label] += 1
            byte_counts[row.label] += row.text_bytes
            selected_hashes.append(f"{row.text_hash}L")

    is_selected = (
        f"text_hash IN ({', '.join(selected_hashes)})" if selected_hashes else "false"
    )
    texts = (
        docs.select(sanitize_utf8(text).alias("text"), text_metadata_columns(text)[0])
        .filter(is_selected)
        .distinct()
    )
    # If a text has multiple labels, keep only one.
    labels = (
        candidates.filter(is_selected)
        .groupBy("text_hash")
        .agg(F.max("label").alias("label"))
    )
    return texts.join(broadcast(labels), "text_hash").select(
        "label", "text", "text_hash"
    )


def collect_sample(sample: DataFrame) -> tuple[list, list[str]]:
    """Collect the labels and texts of a bounded sample to the driver in a deterministic order."""
    rows = sorted(sample.collect(), key=lambda row: (row.text_hash, row.text))
    return [row.label for row in rows], [row.text for row in rows]
