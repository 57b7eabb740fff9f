"""Model quality metrics, each computed in one aggregation over scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """``metric, value`` rows: ``mae``, ``rmse`` and ``r2`` over all scored rows.

    The label's spread comes from ``var_pop``, a numerically stable merge of
    partial moments, so the metrics need a single pass.
    """
    err = F.col(prediction) - F.col(label)
    stats = scored.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * F.count(label)).alias("_sst"),
    )
    r2 = F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))
    return stats.select(
        F.explode(
            F.array(
                F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value")),
                F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
                F.struct(F.lit("r2").alias("metric"), r2.alias("value")),
            )
        ).alias("m")
    ).select("m.metric", "m.value")


def regression_metrics_by(scored: DataFrame, by: str, label: str, prediction: str) -> DataFrame:
    """Per value of ``by``: its rows, ``mae``, ``rmse`` and ``r2``.

    ``r2`` compares with the group's own mean and is NULL where all labels are equal.
    """
    err = F.col(prediction) - F.col(label)
    varies = F.min(label) < F.max(label)
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("feature_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.when(varies, 1 - F.avg(err * err) / F.nullif(F.var_pop(label), F.lit(0.0))).alias("r2"),
    )


def classification_metrics(scored: DataFrame, label: str, prediction: str, probs: str) -> DataFrame:
    """``accuracy``, ``weighted_f1`` and ``log_loss`` over rows with a known label.

    One aggregation builds the confusion matrix (labels x labels rows) with the
    summed log loss of each cell; sums per label and all metrics follow from it
    in the same branch, so the trips are scored once. A label that the model
    gives no probability makes the log loss infinite.
    """
    labelled = scored.where(F.col(label).isNotNull())
    true_prob = F.get(F.filter(F.col(probs), lambda p: p["label"] == F.col(label)), F.lit(0))["prob"]
    loss = F.when(true_prob > 0, -F.ln(true_prob)).otherwise(F.lit(float("inf")))
    cells = labelled.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("k"), F.sum(loss).alias("loss")
    )
    hit, none = F.when(F.col("actual") == F.col("predicted"), F.col("k")).otherwise(F.lit(0)), F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("actual").alias("label"), F.col("k").alias("n"), hit.alias("tp"), none.alias("called"), "loss"),
        F.struct(
            F.col("predicted").alias("label"), none.alias("n"), none.alias("tp"), F.col("k").alias("called"), F.lit(0.0).alias("loss")
        ),
    )
    per_label = cells.select(F.inline(sides)).groupBy("label").agg(*[F.sum(c).alias(c) for c in ("n", "tp", "called", "loss")])
    f1 = F.coalesce(F.try_divide(2.0 * F.col("tp"), F.col("n") + F.col("called")), F.lit(0.0))
    totals = per_label.agg(
        (F.sum("tp") / F.nullif(F.sum("n"), none)).alias("accuracy"),
        (F.sum(f1 * F.col("n")) / F.nullif(F.sum("n"), none)).alias("weighted_f1"),
        (F.sum("loss") / F.nullif(F.sum("n"), none)).alias("log_loss"),
    )
    return totals.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("accuracy", "weighted_f1", "log_loss")]
            )
        )
    )
