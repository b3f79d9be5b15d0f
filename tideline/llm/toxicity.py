"""Toxicity scoring with a bidirectional gated recurrent network and attention pooling.

The network scores overlapping windows of a text and takes the maximum, so a toxic passage is not diluted
by a long, otherwise clean document. The model is trained on a bounded sample. Scoring runs on the
executors and requires no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import as_column
from tideline.llm.batches import map_slices, sanitize_utf8
from tideline.llm.sampling import (
    SampleSize,
    collect_sample,
    sample_texts,
    text_metadata_columns,
)
from tideline.llm.toxicity_model import ToxicityModel
from tideline.llm.toxicity_training import TrainingSchedule, fit

SLICE_BYTES = 2 << 20
TRAINING_SAMPLE = SampleSize(rows=4_000, bytes=6_000_000)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample: SampleSize = TRAINING_SAMPLE,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as toxic (nonzero) or clean (zero).

    ``sample`` limits the size of the training set, in which duplicate texts count once. Null ids, labels
    and texts are ignored, and conflicting labels resolve to toxic. If either class is missing, the model
    scores every text as 0. Other columns are ignored.
    """
    doc_id = as_column(id_column).alias("doc_id")
    label = (as_column(label_column).cast("int") != 0).alias("label")
    doc_labels = (
        labels.select(doc_id, label)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labelled = (
        docs.select(doc_id, *text_metadata_columns(text_column))
        .distinct()
        .join(doc_labels, "doc_id")
    )
    is_toxic, texts = collect_sample(sample_texts(docs, text_column, labelled, sample))
    toxic_rate = doc_labels.selectExpr("nvl(avg(int(label)), 0)").first()[0]
    return fit(
        pa.array(texts, pa.string()), np.array(is_toxic, bool), toxic_rate, schedule
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a full text of any length is toxic, or 0 if it is null or has no words."""
    return map_slices(sanitize_utf8(text), model.scores, "double", SLICE_BYTES)
