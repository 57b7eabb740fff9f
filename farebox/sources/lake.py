"""Stored lake tables: the curated table, the quarantine and the feature table.

The curated table is partitioned by pickup date and, within each date, sorted
by pickup and dropoff location so readers of a date range touch only those
folders and location filters skip row groups. Each build replaces the whole
table: a monthly file can hold late rows for any earlier date, so overwriting
only some dates would drop rows.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.time import date_of
from farebox.schema import CURATED_SCHEMA, DELIVERED_SCHEMA, FEATURE_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from farebox.sources.layout import SOURCE_FILE

CLUSTER_COLUMNS = ("PULocationID", "DOLocationID")
# Inside a table: what corrections write before they replace dates. Spark's readers skip such names.
CORRECTIONS = "_corrections"
CORRECTION_STEPS = "aside string, applied boolean"
VERSIONS = "completed_at timestamp, path string"
# Trips take about eight times as much memory while a task sorts them as in compressed files.
BYTES_PER_WRITE_TASK = 32 * 1024 * 1024


def write_tasks(spark: SparkSession, *inputs: str) -> int:
    """How many tasks should write a table made from the files under ``inputs``.

    One for every 32 MB of input, and at least ``spark.sql.shuffle.partitions``.
    Files are listed, not read.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(inputs))
    size = listing.agg(F.sum("length")).first()[0] or 0
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / BYTES_PER_WRITE_TASK))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end, by the marker that Spark leaves last."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def with_pickup_date(trips: DataFrame) -> DataFrame:
    """The trip columns plus ``pickup_date``, the date of the wall-clock pickup."""
    return trips.select(*TRIP_COLUMNS, date_of().alias("pickup_date"))


def write_curated(
    curated: DataFrame, path: str, partitions: int | None = None, only_dates_given: bool = False
) -> None:
    """Replace the curated table at ``path``, partitioned by date, clustered by location pair.

    Rows are range-partitioned on (date, pickup zone, dropoff zone, pickup
    time), so a busy date, a busy zone, or even one location pair holding a
    large share of a day is split over several tasks by time instead of landing
    in one. Rows are then sorted within each task, so every file is clustered by
    location pair, and each task writes a few large files for its dates.
    ``partitions`` sets the number of write tasks and defaults to the session's
    ``spark.sql.shuffle.partitions``; :func:`write_tasks` gives a number that
    grows with the input. The count is fixed rather than left to adaptive coalescing,
    which would merge a small table into one task that then writes every date
    folder alone. With ``only_dates_given``, dates that ``curated`` lacks stay as they are.
    """
    rows = with_pickup_date(curated) if "pickup_date" not in curated.columns else curated
    keys = ("pickup_date", *CLUSTER_COLUMNS, "tpep_pickup_datetime")
    count = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(count, *keys)
    (
        ranged.sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if only_dates_given else "static")
        .partitionBy("pickup_date")
        .parquet(path)
    )


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The curated table with its declared schema (no inference)."""
    return spark.read.schema(CURATED_SCHEMA).parquet(path).select(*CURATED_SCHEMA.fieldNames())


def read_curated_dates(
    spark: SparkSession, path: str, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Curated rows with ``start <= pickup_date <= end``; only those folders are listed and read."""
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    return read_curated(spark, path).where(F.col("pickup_date").between(F.lit(start_d), F.lit(end_d)))


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """A curated table that also names the monthly file of each trip."""
    return spark.read.schema(DELIVERED_SCHEMA).parquet(path).select(*DELIVERED_SCHEMA.fieldNames())


def add_note(spark: SparkSession, log: str, schema: str, *values: object) -> None:
    """Add a row to the small table at ``log``, which says what has been completed."""
    spark.createDataFrame([values], schema).coalesce(1).write.mode("append").parquet(log)


def read_notes(spark: SparkSession, log: str, schema: str) -> list[Row]:
    """All rows of :func:`add_note`; none if nothing has been noted yet."""
    try:
        return spark.read.schema(schema).parquet(log).collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _apply_correction(spark: SparkSession, path: str, aside: str, partitions: int | None) -> None:
    """Put the dates written to ``aside`` in place; doing so again changes nothing."""
    rows = read_deliveries(spark, f"{aside}/rows")
    write_curated(rows, path, partitions, only_dates_given=True)
    # A date without rows isn't among those written, so its folder is emptied by itself.
    nothing = rows.drop("pickup_date").limit(0)
    for r in spark.read.schema("emptied date").parquet(f"{aside}/dates").collect():
        nothing.write.mode("overwrite").parquet(f"{path}/pickup_date={r['emptied']}")
    add_note(spark, f"{path}/{CORRECTIONS}/log", CORRECTION_STEPS, aside, True)


def finish_corrections(spark: SparkSession, path: str, partitions: int | None = None) -> None:
    """Complete the corrections of the table at ``path`` that were interrupted while dates were being replaced."""
    steps = read_notes(spark, f"{path}/{CORRECTIONS}/log", CORRECTION_STEPS)
    for aside in sorted({r["aside"] for r in steps} - {r["aside"] for r in steps if r["applied"]}):
        _apply_correction(spark, path, aside, partitions)


def replace_delivery(
    spark: SparkSession, path: str, file_name: str, corrected: DataFrame, partitions: int | None = None
) -> None:
    """Put ``corrected`` (curated trips) in the place of all trips that ``file_name`` brought to the table at ``path``.

    Only dates on which the old or the new trips lie are rewritten; trips of
    other files on those dates are kept. Doing it again gives the same table.

    What the dates will hold is first written whole to a folder inside the table
    that readers don't see. If a run is cut off while it replaces dates, the
    next one, or :func:`finish_corrections`, completes it from there.
    """
    finish_corrections(spark, path, partitions)
    table = read_deliveries(spark, path)
    old = F.col(SOURCE_FILE) == file_name
    new = with_pickup_date(corrected).withColumn(SOURCE_FILE, F.lit(file_name))

    def dates(rows: DataFrame) -> set[dt.date]:
        return {r["pickup_date"] for r in rows.select("pickup_date").distinct().collect()}

    before, after = dates(table.where(old)), dates(new)
    kept = table.where(F.col("pickup_date").isin(sorted(before | after)) & ~old)
    emptied = [(date,) for date in sorted(before - after - dates(kept))]
    aside = f"{path}/{CORRECTIONS}/{uuid.uuid4().hex}"
    spark.createDataFrame(emptied, "emptied date").write.parquet(f"{aside}/dates")
    kept.unionByName(new).write.parquet(f"{aside}/rows")
    add_note(spark, f"{path}/{CORRECTIONS}/log", CORRECTION_STEPS, aside, False)
    _apply_correction(spark, path, aside, partitions)


def replace_whole(curated: DataFrame, table: str, partitions: int | None = None) -> None:
    """Replace a curated table whole: its readers see the old version until the new one is complete."""
    spark = curated.sparkSession
    version = f"{table}/version-{uuid.uuid4().hex}"
    write_curated(curated, version, partitions)
    add_note(spark, f"{table}/versions", VERSIONS, dt.datetime.now(), version)


def read_whole(spark: SparkSession, table: str) -> DataFrame | None:
    """The current version of a table of :func:`replace_whole`, or None if it has none yet."""
    versions = read_notes(spark, f"{table}/versions", VERSIONS)
    return read_curated(spark, max(versions)["path"]) if versions else None


def write_quarantine(rejected: DataFrame, path: str, partitions: int | None = None) -> None:
    """Replace the quarantine table, partitioned by the rule each row broke.

    Rows are range-partitioned on (reason, file, pickup time) first, so each
    write task holds one or two reasons and writes a few large files, instead of
    every input task writing a small file into every reason folder; a reason
    that holds most rejects is split across tasks by file and time.
    """
    count = partitions or int(rejected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ("reject_reason", "source_file", "tpep_pickup_datetime")
    keys = tuple(k for k in keys if k in rejected.columns)
    (
        rejected.repartitionByRange(count, *keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .partitionBy("reject_reason")
        .parquet(path)
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine with its declared schema; an empty quarantine reads as no rows."""
    schema = T.StructType(
        TRIP_SCHEMA.fields
        + [T.StructField("source_file", T.StringType(), True), T.StructField("reject_reason", T.StringType(), True)]
    )
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def spread_by_date(rows: DataFrame) -> DataFrame:
    """Group rows by ``pickup_date`` for writing, each date in as many tasks as its size needs.

    Adaptive execution measures the dates as they are shuffled: it splits those
    beyond ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` and lets small
    ones share a task. Streams without state are measured in each batch.
    """
    return rows.hint("rebalance", "pickup_date")


def write_ml_ready(features: DataFrame, path: str) -> None:
    """Replace the unpartitioned feature table."""
    features.write.mode("overwrite").parquet(path)


def read_ml_ready(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEATURE_SCHEMA).parquet(path)
