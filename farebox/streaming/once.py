"""A stored table that holds each trip once, though monthly files repeat trips.

Trips already stored are found in the table itself, not in a state store, so a
copy is recognised however late it comes, and nothing has to be remembered
beyond the table. It also makes a retried batch harmless: what an interrupted
attempt has stored is recognised like any other copy, and only the rest is added.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.rules import DEFAULT_YEAR, passes_curation
from farebox.functions.time import date_of
from farebox.schema import TRIP_COLUMNS, TRIP_SCHEMA
from farebox.sources.raw_zone import FILE_NAME_PATTERN
from farebox.streaming.ingest import raw_month_stream

ONCE_SCHEMA = T.StructType(
    [*TRIP_SCHEMA.fields, T.StructField("first_file", T.StringType()), T.StructField("pickup_date", T.DateType())]
)


def read_trips_once(spark: SparkSession, path: str) -> DataFrame:
    """The stored trips with the file that first brought each."""
    return spark.read.schema(ONCE_SCHEMA).parquet(path).select(*TRIP_COLUMNS, "pickup_date", "first_file")


def append_new_trips(trips: DataFrame, path: str) -> None:
    """Add the trips (with ``first_file``) that the table at ``path`` doesn't hold yet, each once.

    Trips are the same if all trip columns are equal, NULL being equal to NULL.
    Only the dates on which new trips lie are read. Their stored trips are
    grouped together with the new ones, so one shuffle finds copies among both.
    """
    spark = trips.sparkSession
    rows = trips.select(*TRIP_COLUMNS, "first_file", F.lit(False).alias("stored"))
    try:
        table = read_trips_once(spark, path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        dates = [r["pickup_date"] for r in trips.select(date_of().alias("pickup_date")).distinct().collect()]
        known = table.where(F.col("pickup_date").isin(dates))
        rows = rows.union(known.select(*TRIP_COLUMNS, F.lit(None).cast("string"), F.lit(True)))
    once = rows.groupBy(*TRIP_COLUMNS).agg(F.min("first_file").alias("first_file"), F.bool_or("stored").alias("stored"))
    new = once.where(~F.col("stored")).drop("stored").withColumn("pickup_date", date_of())
    new.hint("rebalance", "pickup_date").write.mode("append").partitionBy("pickup_date").parquet(path)


def stream_trips_once(
    spark: SparkSession, raw: str, out: str, checkpoint: str, year: int = DEFAULT_YEAR, files_per_batch: int | None = None
) -> DataFrame:
    """Curate the monthly files that have arrived and add their new trips to ``out``; return ``out``."""
    file_name = F.regexp_extract(F.col("_metadata.file_path"), FILE_NAME_PATTERN, 0).alias("first_file")
    curated = raw_month_stream(spark, raw, year, files_per_batch).select("*", file_name).where(passes_curation(year))
    writer = curated.writeStream.foreachBatch(lambda batch, _: append_new_trips(batch, out))
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return read_trips_once(spark, out)
