"""Multinomial logistic regression of the pickup service zone.

Features are distance, passengers and hour (numbers) and the dropoff borough
(indicators). Training uses rows with a known service zone; scoring covers
every row, including rows whose zone or borough is NULL or unseen, and returns
each label's probability next to the most likely label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.models.encoding import category_levels, indicator_stage

ZONE_LABEL = "pickup_service_zone"
ZONE_NUMERIC = ("trip_distance", "passenger_count", "pickup_hour")
ZONE_CATEGORIES = ("dropoff_borough",)
ZONE_INPUTS = (*ZONE_NUMERIC, *ZONE_CATEGORIES)
PREDICTED = f"predicted_{ZONE_LABEL}"
PROBS = f"{PREDICTED}_probs"
# Trips that a training row stands for.
TRIPS = "_trips"


class WeakClassifier(ValueError):
    """The features tell so little about the zone that always answering the most frequent one does better."""


def zone_training_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col(ZONE_LABEL).isNotNull())


def _classifier_pipeline(coder, indicator_cols: list[str], labels: list[str], bounds=None, max_iter: int = 100):
    """The scoring pipeline; ``bounds`` pins every feature weight (for the baseline)."""
    extra = {}
    if bounds is not None:
        extra = {"lowerBoundsOnCoefficients": bounds, "upperBoundsOnCoefficients": bounds}
    return Pipeline(
        stages=[
            coder,
            VectorAssembler(inputCols=[*ZONE_NUMERIC, *indicator_cols], outputCol="features", handleInvalid="keep"),
            LogisticRegression(
                featuresCol="features",
                labelCol="_label",
                weightCol=TRIPS,
                family="multinomial",
                regParam=0.0,
                maxIter=max_iter,
                fitIntercept=True,
                **extra,
            ),
            IndexToString(inputCol="prediction", outputCol=PREDICTED, labels=labels),
        ]
    )


def training_accuracy(model: PipelineModel, indexed: DataFrame) -> tuple[float, float]:
    """(accuracy of ``model``, share of the most frequent label) on indexed training rows."""
    scored = model.transform(indexed)
    hits = scored.agg(F.sum(F.when(F.col("prediction") == F.col("_label"), F.col(TRIPS)).otherwise(0))).first()[0]
    counts = indexed.groupBy("_label").agg(F.sum(TRIPS).alias("n")).agg(F.max("n"), F.sum("n")).first()
    return hits / counts[1], counts[0] / counts[1]


def fit_zone_classifier(features: DataFrame, max_iter: int = 100, baseline: bool = False) -> PipelineModel:
    """Fit the classifier on feature rows with a non-NULL service zone.

    Equal rows are counted and train as one row with that weight, so the
    optimizer's passes read far fewer rows than there are trips; they are
    persisted for it and released afterwards. A fit that scores below always answering the most frequent zone
    raises an error with both accuracies. ``baseline=True`` fits that rule
    instead: feature weights are zero, and every row gets the label frequencies
    as probabilities.
    """
    rows = zone_training_rows(features).groupBy(*ZONE_INPUTS, ZONE_LABEL)
    training = rows.agg(F.count(F.lit(1)).cast("double").alias(TRIPS)).persist()
    try:
        coder, indicator_cols = indicator_stage(category_levels(training, ZONE_CATEGORIES))
        frequent_first = training.groupBy(ZONE_LABEL).agg(F.sum(TRIPS).alias("n")).orderBy(F.desc("n"), ZONE_LABEL)
        labels = [r[ZONE_LABEL] for r in frequent_first.collect()]
        indexed = StringIndexerModel.from_labels(labels, inputCol=ZONE_LABEL, outputCol="_label").transform(training)
        if not baseline:
            model = _classifier_pipeline(coder, indicator_cols, labels, max_iter=max_iter).fit(indexed)
            accuracy, majority = training_accuracy(model, indexed)
            if accuracy < majority:
                raise WeakClassifier(f"the classifier's accuracy is {accuracy:.6f}, below the majority share {majority:.6f}")
            return model
        width = len(ZONE_NUMERIC) + len(indicator_cols)
        zeros = Matrices.dense(len(labels), width, [0.0] * (len(labels) * width))
        return _classifier_pipeline(coder, indicator_cols, labels, bounds=zeros, max_iter=max_iter).fit(indexed)
    finally:
        training.unpersist()


def zone_labels(model: PipelineModel) -> list[str]:
    """Training labels in the order of the model's probability vector."""
    stage = next(s for s in model.stages if isinstance(s, IndexToString))
    return list(stage.getLabels())


def predict_zone(model: PipelineModel, features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Most likely label, every label's probability, then the four inputs.

    Columns named in ``keep`` (such as the true label) follow the inputs.
    """
    labels = zone_labels(model)
    scored = model.transform(features.select(*ZONE_INPUTS, *keep))
    probs = vector_to_array(F.col("probability"))
    label_array = F.array(*[F.lit(label) for label in labels])
    pairs = F.transform(
        label_array, lambda label, i: F.struct(label.alias("label"), probs[i].alias("prob"))
    )
    return scored.select(F.col(PREDICTED), pairs.alias(PROBS), *ZONE_INPUTS, *keep)
