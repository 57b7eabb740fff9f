"""Incremental curation of monthly files as they arrive in the raw zone.

The file source records every file it has read in the checkpoint, and the
Parquet sink records every committed batch in its own log, so a restart on the
same checkpoint reads only files not yet committed and no file is appended
twice. Each run processes what has arrived and stops (``availableNow``), which
suits a job started once a month; the same query runs continuously with a
processing-time trigger.

The source tracks files, not months: landing a month again writes new part
files, which the stream would read as new data. Corrections to a month that
was already ingested therefore go through a batch rebuild of the curated
table (``farebox.plans.landing.refresh_month``), and the stream gets a fresh
output and checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.rules import DEFAULT_YEAR
from farebox.operators.curate import curate_trips
from farebox.schema import TRIP_SCHEMA
from farebox.sources.lake import read_curated, spread_by_date, with_pickup_date
from farebox.sources.raw_zone import FILE_PREFIX


def raw_month_stream(
    spark: SparkSession, raw: str, year: int = DEFAULT_YEAR, files_per_batch: int | None = None
) -> DataFrame:
    """Stream of raw trip rows from the monthly files of ``year``, with a declared schema."""
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{raw.rstrip('/')}/{FILE_PREFIX}{int(year):04d}-*.parquet")


def start_ingest(
    spark: SparkSession,
    raw: str,
    out: str,
    checkpoint: str,
    year: int = DEFAULT_YEAR,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the incremental curation query and return its handle.

    With ``every`` (such as ``"1 hour"``) the query keeps running and checks
    for new files at that interval; without it, it processes what has arrived
    and stops.
    """
    curated = spread_by_date(with_pickup_date(curate_trips(raw_month_stream(spark, raw, year, files_per_batch), year)))
    writer = (
        curated.writeStream.format("parquet")
        .partitionBy("pickup_date")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start(out)


def ingest_new_months(
    spark: SparkSession,
    raw: str,
    out: str,
    checkpoint: str,
    year: int = DEFAULT_YEAR,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Curate every monthly file not yet ingested and append it to ``out``; return ``out``.

    ``out`` is partitioned by ``pickup_date``; a late row lands under its own
    pickup date, whichever month's file brought it.
    """
    start_ingest(spark, raw, out, checkpoint, year, files_per_batch=files_per_batch).awaitTermination()
    return read_curated(spark, out)
