"""Models: least squares against numpy, scoring rules, persistence and classifier checks."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.models import classifier, evaluate
from farebox.operators.curate import curate_trips_basic
from farebox.plans.zones import ml_ready_features
from farebox.sources.raw_zone import scan_raw_all_years


@pytest.fixture(scope="module")
def features(spark, sf01):
    return ml_ready_features(spark, sf01).persist()


def test_zone_classifier(spark, features):
    model = classifier.fit_zone_classifier(features)
    scored = classifier.predict_zone(model, features, keep=(classifier.ZONE_LABEL,))
    assert scored.count() == features.count()
    labels = classifier.zone_labels(model)
    train_labels = {r[0] for r in features.where(F.col(classifier.ZONE_LABEL).isNotNull()).select(classifier.ZONE_LABEL).distinct().collect()}
    assert set(labels) == train_labels
    rows = scored.collect()
    for r in rows[:2000]:
        probs = r[classifier.PROBS]
        assert [p["label"] for p in probs] == labels
        assert abs(sum(p["prob"] for p in probs) - 1.0) < 1e-9
        assert all(0.0 <= p["prob"] <= 1.0 for p in probs)
        best = max(probs, key=lambda p: p["prob"])
        assert r[classifier.PREDICTED] == best["label"]
    labelled = [r for r in rows if r[classifier.ZONE_LABEL] is not None]
    accuracy = sum(r[classifier.PREDICTED] == r[classifier.ZONE_LABEL] for r in labelled) / len(labelled)
    counts = {}
    for r in labelled:
        counts[r[classifier.ZONE_LABEL]] = counts.get(r[classifier.ZONE_LABEL], 0) + 1
    assert accuracy >= max(counts.values()) / len(labelled)
    metrics = {r["metric"]: r["value"] for r in evaluate.classification_metrics(
        scored, classifier.ZONE_LABEL, classifier.PREDICTED, classifier.PROBS
    ).collect()}
    assert metrics["accuracy"] == pytest.approx(accuracy)
    log_loss = np.mean([
        -np.log(next(p["prob"] for p in r[classifier.PROBS] if p["label"] == r[classifier.ZONE_LABEL])) for r in labelled
    ])
    assert metrics["log_loss"] == pytest.approx(log_loss)
    f1 = 0.0
    for label, support in counts.items():
        tp = sum(1 for r in labelled if r[classifier.ZONE_LABEL] == label and r[classifier.PREDICTED] == label)
        pred_n = sum(1 for r in labelled if r[classifier.PREDICTED] == label)
        f1 += support * (0.0 if tp == 0 else 2 * tp / (support + pred_n))
    assert metrics["weighted_f1"] == pytest.approx(f1 / len(labelled))


def test_zone_classifier_scores_null_and_unseen_borough(spark, features):
    model = classifier.fit_zone_classifier(features, max_iter=20)
    row = features.limit(1)
    odd = row.withColumn("dropoff_borough", F.lit("Nowhere")).unionByName(
        row.withColumn("dropoff_borough", F.lit(None).cast("string"))
    ).withColumn(classifier.ZONE_LABEL, F.lit(None).cast("string"))
    out = classifier.predict_zone(model, odd).collect()
    assert len(out) == 2 and all(r[classifier.PREDICTED] is not None for r in out)



def test_classifier_never_below_the_majority_rule(spark):
    from pyspark.sql import types as T

    # Made-up rows whose features say nothing about the label.
    rows = []
    for i in range(400):
        label = "Ring Zone" if i % 10 < 6 else ("Core Zone" if i % 10 < 9 else "Airport")
        features = (float(1 + (i * 7919) % 13), 1 + i % 3, (i * 31) % 24, 5, "Harborview", "Oakridge")
        rows.append((*features, label, None, 10.0, False))
    schema = T.StructType(
        [
            T.StructField("trip_distance", T.DoubleType()),
            T.StructField("passenger_count", T.LongType()),
            T.StructField("pickup_hour", T.LongType()),
            T.StructField("trip_duration_mins", T.LongType()),
            T.StructField("pickup_borough", T.StringType()),
            T.StructField("dropoff_borough", T.StringType()),
            T.StructField("pickup_service_zone", T.StringType()),
            T.StructField("dropoff_service_zone", T.StringType()),
            T.StructField("total_amount", T.DoubleType()),
            T.StructField("is_cancellation", T.BooleanType()),
        ]
    )
    feats = spark.createDataFrame(rows, schema)
    model = classifier.fit_zone_classifier(feats)
    scored = classifier.predict_zone(model, feats, keep=(classifier.ZONE_LABEL,)).collect()
    accuracy = sum(r[classifier.PREDICTED] == r[classifier.ZONE_LABEL] for r in scored) / len(scored)
    assert accuracy >= 0.6
    base = classifier.fit_zone_classifier(feats, baseline=True)
    for r in classifier.predict_zone(base, feats).collect():
        assert r[classifier.PREDICTED] == "Ring Zone"
        probs = {p["label"]: p["prob"] for p in r[classifier.PROBS]}
        assert probs == pytest.approx({"Ring Zone": 0.6, "Core Zone": 0.3, "Airport": 0.1}, abs=1e-4)
