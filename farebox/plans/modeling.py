"""Model jobs: train, store, score as views, and evaluate.

Models are stored under the data folder's stable lake folder and replaced by
each training run. Scoring jobs load the stored model (training it first only
if none is stored yet) and publish the scores as temporary views.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.rules import DEFAULT_YEAR
from farebox.models import classifier, demand, evaluate, linear, scoring
from farebox.operators.curate import curate_trips_basic as curate_basic
from farebox.operators.ordering import small_sorted
from farebox.plans.tables import curated_trips, fresh_dir, lake_dir, trip_feed
from farebox.plans.zones import build_ml_ready
from farebox.plans.zones import ml_ready_features as features_of
from farebox.sources.lake import is_complete
from farebox.sources.raw_zone import scan_raw_all_years

FARE_MODEL = "fare_prediction_model"
DURATION_MODEL = "duration_prediction_model"
ZONE_MODEL = "pickup_zone_classifier"
BASIC_FARE_MODEL = "fare_prediction_model_basic"
DEMAND_MODEL = "zone_demand_model"

FARE_VIEW = scoring.FARE_VIEW
DURATION_VIEW = scoring.DURATION_VIEW
ZONE_VIEW = scoring.ZONE_VIEW


def model_path(spark: SparkSession, data_dir: str, name: str, year: int | None = None) -> str:
    """Folder of a stored model; those trained on one year's trips have one for each year."""
    return f"{lake_dir(spark, data_dir)}/models/{name}" + (f"-{year}" if year else "")


def _store(model: PipelineModel, path: str) -> PipelineModel:
    model.write().overwrite().save(path)
    return model


def _stored(spark: SparkSession, data_dir: str, name: str, train, year: int) -> PipelineModel:
    """Load a stored model, training and storing it first if none exists."""
    path = model_path(spark, data_dir, name, year)
    if not is_complete(spark, f"{path}/metadata"):
        train(spark, data_dir, year)
    return PipelineModel.load(path)


# ---------------------------------------------------------------- training


def train_fare_model(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Fit the total-amount model on the feature table, store it, return its coefficients."""
    model = linear.fit_linear_model(features_of(spark, data_dir, year), linear.FARE_LABEL)
    _store(model, model_path(spark, data_dir, FARE_MODEL, year))
    return linear.coefficient_table(spark, model)


def train_duration_model(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Fit the duration model on the feature table, store it, return its coefficients."""
    model = linear.fit_linear_model(features_of(spark, data_dir, year), linear.DURATION_LABEL)
    _store(model, model_path(spark, data_dir, DURATION_MODEL, year))
    return linear.coefficient_table(spark, model)


def train_pickup_zone_classifier(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Fit the service-zone classifier, store it, return each training label's row count."""
    feats = features_of(spark, data_dir, year)
    _store(classifier.fit_zone_classifier(feats), model_path(spark, data_dir, ZONE_MODEL, year))
    labelled = classifier.zone_training_rows(feats)
    return (
        labelled.groupBy(classifier.ZONE_LABEL)
        .agg(F.count(F.lit(1)).alias("training_rows"))
        .transform(small_sorted, classifier.ZONE_LABEL)
    )


def train_fare_model_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the simpler total-amount model on loosely curated trips of all years."""
    trips = curate_basic(scan_raw_all_years(trip_feed(spark, data_dir), view=None))
    model = linear.fit_basic_fare_model(trips)
    _store(model, model_path(spark, data_dir, BASIC_FARE_MODEL))
    return linear.coefficient_table(spark, model)


# ---------------------------------------------------------------- scoring


def stored_fare_model(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> PipelineModel:
    """The stored fare model, trained first if there is none."""
    return _stored(spark, data_dir, FARE_MODEL, train_fare_model, year)


def predict_fare(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Score every feature row with the stored fare model; publish ``predicted_fare_view``."""
    model = stored_fare_model(spark, data_dir, year)
    return scoring.predict_fare(model, features_of(spark, data_dir, year))


def predict_duration(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Score every feature row with the stored duration model; publish ``predicted_duration_view``."""
    model = _stored(spark, data_dir, DURATION_MODEL, train_duration_model, year)
    return scoring.predict_duration(model, features_of(spark, data_dir, year))


def predict_pickup_zone(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Score every feature row with the stored classifier; publish ``predicted_pickup_zone_view``."""
    model = _stored(spark, data_dir, ZONE_MODEL, train_pickup_zone_classifier, year)
    return scoring.predict_pickup_zone(model, features_of(spark, data_dir, year))


# ---------------------------------------------------------------- evaluation


def evaluate_fare_model(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """MAE, RMSE and R² of the stored fare model over the feature table."""
    model = stored_fare_model(spark, data_dir, year)
    scored = model.transform(features_of(spark, data_dir, year))
    return evaluate.regression_metrics(scored, linear.FARE_LABEL, f"predicted_{linear.FARE_LABEL}")


def evaluate_duration_model(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """MAE, RMSE and R² of the stored duration model over the feature table."""
    model = _stored(spark, data_dir, DURATION_MODEL, train_duration_model, year)
    scored = model.transform(features_of(spark, data_dir, year))
    return evaluate.regression_metrics(scored, linear.DURATION_LABEL, f"predicted_{linear.DURATION_LABEL}")


def evaluate_pickup_zone_classifier(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Accuracy, weighted F1 and log loss of the stored classifier on labelled rows."""
    model = _stored(spark, data_dir, ZONE_MODEL, train_pickup_zone_classifier, year)
    scored = classifier.predict_zone(model, features_of(spark, data_dir, year), keep=(classifier.ZONE_LABEL,))
    return _zone_metrics(scored)


def _zone_metrics(scored: DataFrame) -> DataFrame:
    return evaluate.classification_metrics(scored, classifier.ZONE_LABEL, classifier.PREDICTED, classifier.PROBS)


def zone_classifier_or_frequencies(feats: DataFrame) -> PipelineModel:
    """The service-zone classifier, or the zones' frequencies where the features tell too little for one."""
    try:
        return classifier.fit_zone_classifier(feats)
    except classifier.WeakClassifier:
        return classifier.fit_zone_classifier(feats, baseline=True)


def fit_and_publish(
    feats: DataFrame, path_of: Callable[[str], str], fit_zones: Callable[[DataFrame], PipelineModel] = classifier.fit_zone_classifier
) -> list[PipelineModel]:
    """Fit the three models on stored features, store each at its path and publish its view.

    The features are read once: the columns that the models train on are
    persisted until all three are fitted.
    """
    training = feats.select(*scoring.LINEAR_INPUTS, linear.FARE_LABEL, linear.DURATION_LABEL, classifier.ZONE_LABEL).persist()
    fits = {
        FARE_MODEL: lambda: linear.fit_linear_model(training, linear.FARE_LABEL),
        DURATION_MODEL: lambda: linear.fit_linear_model(training, linear.DURATION_LABEL),
        ZONE_MODEL: lambda: fit_zones(training),
    }
    try:
        with ThreadPoolExecutor(max_workers=len(fits)) as pool:
            futures = {name: pool.submit(fit) for name, fit in fits.items()}
            models = {name: _store(f.result(), path_of(name)) for name, f in futures.items()}
    finally:
        training.unpersist()
    fare, duration, zone = models[FARE_MODEL], models[DURATION_MODEL], models[ZONE_MODEL]
    scoring.predict_fare(fare, feats)
    scoring.predict_duration(duration, feats)
    scoring.predict_pickup_zone(zone, feats)
    return [fare, duration, zone]


def train_and_score_models(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rebuild the feature table, train all three models on it, publish their views.

    Training and scoring read the stored feature table, not the raw files. The
    three fits are independent, so they run as concurrent Spark jobs. Returns
    the in-sample metrics of each model, one row per (model, metric).
    """
    feats = build_ml_ready(spark, data_dir, f"{fresh_dir(spark, 'features')}/trips_ml_ready", year)
    fare, duration, zone = fit_and_publish(feats, lambda name: model_path(spark, data_dir, name, year))
    parts = [
        evaluate.regression_metrics(fare.transform(feats), linear.FARE_LABEL, f"predicted_{linear.FARE_LABEL}")
        .select(F.lit(FARE_MODEL).alias("model"), F.lit(FARE_VIEW).alias("view"), "metric", "value"),
        evaluate.regression_metrics(
            duration.transform(feats), linear.DURATION_LABEL, f"predicted_{linear.DURATION_LABEL}"
        ).select(F.lit(DURATION_MODEL).alias("model"), F.lit(DURATION_VIEW).alias("view"), "metric", "value"),
        _zone_metrics(classifier.predict_zone(zone, feats, keep=(classifier.ZONE_LABEL,))).select(
            F.lit(ZONE_MODEL).alias("model"), F.lit(ZONE_VIEW).alias("view"), "metric", "value"
        ),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def forecast_zone_demand(spark: SparkSession, data_dir: str, month: int = 12, year: int = DEFAULT_YEAR) -> DataFrame:
    """Pickups of each location, date and hour of ``month`` beside those forecast from the months before.

    The fitted model, one row for each location, weekday and hour, is stored and replaces an earlier one.
    """
    if not 2 <= month <= 12:
        raise ValueError("month must be 2 to 12, since the model needs earlier trips of the year")
    first = dt.date(year, month, 1)
    trips = curated_trips(spark, data_dir, year)
    path = model_path(spark, data_dir, DEMAND_MODEL, year)
    demand.fit_demand(trips, dt.date(year, 1, 1), first).write.mode("overwrite").parquet(path)
    last = (first + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    return demand.forecast(spark.read.parquet(path), trips, first, last)
