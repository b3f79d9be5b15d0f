"""Logistic regression on categorical features, for a label that is null in most rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    expr,
    lit,
    struct,
)

from tideline.functions.columns import evaluate_once, local_frame
from tideline.storage import materialize

NUM_HASHED_FEATURES = 2**13
REGULARIZATION = 1e-4
MAX_ITERATIONS = 25

# Class names for unlabelled rows and for labels unseen in training, and the prefix for real labels.
_UNLABELLED, _UNSEEN, _LABELLED = "-", "?", "="
_NEGLIGIBLE_WEIGHT = 1e-3


@dataclass(frozen=True)
class CategoryClassifier:
    """Classifier on categorical ``features``. They are hashed, so null and unseen values need no special handling."""

    features: Mapping[str, Column]

    def train(self, df: DataFrame, label: Column, model_path: str) -> None:
        """Fit a model that predicts ``label`` (null for unlabelled rows) and save it to a new directory.

        Rows are pre-aggregated into counts per combination of features and label. The optimiser then
        iterates over those weighted combinations, which gives the same model as training on the raw rows.
        """
        class_col = coalesce(concat(lit(_LABELLED), label), lit(_UNLABELLED)).alias(
            "_class"
        )
        weighted_df = df.groupBy(
            *[column.alias(name) for name, column in self._columns().items()], class_col
        ).agg(expr("double(count(*)) AS _weight"))
        # Placeholder rows guarantee at least two classes, even if the data has one or none.
        placeholders = [
            (_UNLABELLED, _NEGLIGIBLE_WEIGHT),
            (_UNSEEN, _NEGLIGIBLE_WEIGHT),
        ]
        placeholders = local_frame(
            df.sparkSession, placeholders, "_class string, _weight double"
        )
        stages = [
            FeatureHasher(
                inputCols=list(self._columns()),
                outputCol="_vector",
                numFeatures=NUM_HASHED_FEATURES,
            ),
            StringIndexer(
                inputCol="_class", outputCol="_label", stringOrderType="alphabetAsc"
            ),
            LogisticRegression(
                featuresCol="_vector",
                labelCol="_label",
                weightCol="_weight",
                probabilityCol="_chances",
                rawPredictionCol="",
                predictionCol="",
                regParam=REGULARIZATION,
                maxIter=MAX_ITERATIONS,
                tol=1e-4,
            ),
        ]
        training_df = materialize(
            weighted_df.unionByName(placeholders, allowMissingColumns=True).hint(
                "rebalance"
            )
        )
        Pipeline(stages=stages).fit(training_df).save(model_path)

    def score(self, df: DataFrame, model_path: str) -> DataFrame:
        """Score rows with a saved model, adding the ``probability`` of having a label and the ``likeliest`` label."""
        model = PipelineModel.load(model_path)
        classes = list(model.stages[1].labelsArray[0])
        scored_df = model.transform(df.withColumns(self._columns()))
        scored_df = evaluate_once(
            scored_df, {"_chance": vector_to_array(col("_chances"))}
        )
        label_scores = [
            struct(
                col("_chance")[index].alias("chance"),
                lit(name.removeprefix(_LABELLED)).alias("label"),
            )
            for index, name in enumerate(classes)
            if name.startswith(_LABELLED)
        ]
        top_label = (
            array_max(array(*label_scores))["label"]
            if label_scores
            else lit(None).cast("string")
        )
        probability = 1 - col("_chance")[classes.index(_UNLABELLED)]
        return scored_df.select(
            *df.columns, probability.alias("probability"), top_label.alias("likeliest")
        )

    def _columns(self) -> dict[str, Column]:
        return {
            f"_{name}": coalesce(column.cast("string"), lit(""))
            for name, column in self.features.items()
        }
