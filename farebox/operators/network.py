"""Trips as a network: which locations most cabs pass through."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import run_dir

# A cab takes its next fare where it is with this chance, otherwise anywhere.
DAMPING = 0.85
# Steps between two looks at how much the scores still change.
STEPS = 4


def _written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that steps don't pile up in one plan."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def flow_rank(trips: DataFrame, damping: float = DAMPING, tolerance: float = 1e-6) -> DataFrame:
    """Rank locations by how often a cab comes by that takes one fare after the other.

    From each location it goes on as trips from there do; with a chance of
    1 - ``damping``, and where no trip starts, it goes anywhere. ``score`` is the
    share of its stops at a location (PageRank, weighted by trips); scores sum to
    1, and change by less than ``tolerance`` in all when the search ends. Trips
    with an unknown end are left out. Returns LocationID, pickups, dropoffs,
    score and rank, from 1; equal scores go by LocationID.

    Trips are counted by pair of locations first, so the steps run over those counts.
    """
    known = trips.where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
    pairs = known.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("PULocationID"))
    links = _written(pairs.withColumn("share", share), "location-pairs")
    ends = "stack(2, PULocationID, trips, 0L, DOLocationID, 0L, trips) AS (LocationID, pickups, dropoffs)"
    places = _written(
        links.select(F.expr(ends)).groupBy("LocationID").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")),
        "locations",
    )
    n = places.count()
    everywhere = Window.partitionBy()  # one row for each location

    def step(scores: DataFrame) -> DataFrame:
        moved = links.join(scores.withColumnRenamed("LocationID", "PULocationID"), "PULocationID")
        moved = moved.select(F.col("DOLocationID").alias("LocationID"), (F.col("share") * F.col("score")).alias("score"))
        arrived = moved.union(places.select("LocationID", F.lit(0.0))).groupBy("LocationID").agg((damping * F.sum("score")).alias("own"))
        return arrived.select("LocationID", (F.col("own") + (1 - F.sum("own").over(everywhere)) / n).alias("score"))

    scores, change = places.select("LocationID", F.lit(1 / max(n, 1)).alias("score")), 1.0
    while n and change >= tolerance:
        before = scores
        for _ in range(STEPS - 1):
            before = step(before)
        latest = step(before).join(before.withColumnRenamed("score", "previous"), "LocationID")
        scores = _written(latest, "location-scores")
        change = scores.agg(F.sum(F.abs(F.col("score") - F.col("previous")))).first()[0]
        scores = scores.drop("previous")
    best_first = Window.orderBy(F.desc("score"), "LocationID")
    return places.join(scores, "LocationID").withColumn("rank", F.row_number().over(best_first).cast("long"))
