"""The raw zone: one Parquet file (or Spark output folder) per month.

Each month lives at ``<raw>/yellow_tripdata_YYYY-MM.parquet``. Landing copies a
month from the trip feed (any Spark-readable source whose rows carry the name
of the monthly file they arrived in, ``source_file``) into that path, replacing
an earlier copy. Scans expose the monthly files as one raw table with ``year``
and ``month`` taken from each file's name, never from the trip times.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schema import RAW_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from farebox.session import run_dir
from farebox.sources.layout import SOURCE_FILE, conform_trips

FILE_PREFIX = "yellow_tripdata_"
FILE_NAME_PATTERN = r"yellow_tripdata_(\d{4})-(\d{2})\.parquet"
RAW_VIEW = "trips_raw"
RAW_ALL_YEARS_VIEW = "trips_raw_all"


class MonthNotAvailable(FileNotFoundError):
    """The trip feed holds no file for the requested month."""


def validate_month(year: int, month: int) -> tuple[int, int]:
    """Check a requested year and month before anything is read or written."""
    if isinstance(year, bool) or isinstance(month, bool):
        raise ValueError("year and month must be integers")
    year, month = int(year), int(month)
    if not 1000 <= year <= 9999:
        raise ValueError(f"year must have four digits, got {year}")
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1 to 12, got {month}")
    return year, month


def month_file_name(year: int, month: int) -> str:
    """Standard name of a monthly file, month zero-padded."""
    year, month = validate_month(year, month)
    return f"{FILE_PREFIX}{year:04d}-{month:02d}.parquet"


def month_path(raw: str, year: int, month: int) -> str:
    """Where a landed month lives in the raw zone."""
    return f"{raw.rstrip('/')}/{month_file_name(year, month)}"


def with_file_year_month(df: DataFrame, file_col: str = SOURCE_FILE) -> DataFrame:
    """Add ``year`` and ``month`` (int) parsed from the monthly file name.

    A name that is not a monthly file name gives NULL year and month.
    """
    name = F.col(file_col)
    return df.withColumn("year", F.regexp_extract(name, FILE_NAME_PATTERN, 1).try_cast("int")).withColumn(
        "month", F.regexp_extract(name, FILE_NAME_PATTERN, 2).try_cast("int")
    )


def feed_month(feed: DataFrame, year: int, month: int) -> DataFrame:
    """Rows of one monthly file in a trip feed; the name test reaches the Parquet scan."""
    return feed.where(F.col(SOURCE_FILE) == F.lit(month_file_name(year, month)))


def feed_year(feed: DataFrame, year: int) -> DataFrame:
    """Rows of a feed whose monthly file belongs to ``year``."""
    return feed.where(F.col(SOURCE_FILE).startswith(f"{FILE_PREFIX}{int(year):04d}-"))


def raw_from_feed(feed: DataFrame, year: int | None = 2025) -> DataFrame:
    """The raw table over a trip feed: trip columns plus file ``year`` and ``month``.

    ``year=None`` keeps every year. Nothing is filtered beyond the file's year
    and repeated rows stay.
    """
    rows = conform_trips(feed)
    if year is not None:
        rows = feed_year(rows, year)
    rows = with_file_year_month(rows)
    return rows.select(*TRIP_COLUMNS, "year", "month")


def scan_raw(feed: DataFrame, year: int = 2025, view: str | None = RAW_VIEW) -> DataFrame:
    """Expose one year's monthly files as the raw table, replacing the view."""
    raw = raw_from_feed(feed, year)
    if view:
        raw.createOrReplaceTempView(view)
    return raw


def scan_raw_all_years(*feeds: DataFrame, view: str | None = RAW_ALL_YEARS_VIEW) -> DataFrame:
    """Expose the monthly files of every year in one canonical layout.

    Each feed is conformed on its own (layouts drift between years) and the
    feeds are stacked. An existing view of the same name is kept, not replaced.
    """
    frames = [raw_from_feed(f, year=None) for f in feeds]
    raw = frames[0]
    for f in frames[1:]:
        raw = raw.unionByName(f)
    if view:
        spark = raw.sparkSession
        if not spark.catalog.tableExists(view):
            raw.createTempView(view)
    return raw


def preview_raw(raw: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the raw table, all columns."""
    return raw.limit(n)


def read_raw_zone(spark: SparkSession, raw: str, year: int | None = 2025) -> DataFrame:
    """Read landed months from the raw zone as the raw table.

    The file name, and so ``year`` and ``month``, comes from each row's file
    path; files of other years are not listed.
    """
    pattern = f"{FILE_PREFIX}{int(year):04d}-*.parquet" if year is not None else f"{FILE_PREFIX}*.parquet"
    df = spark.read.schema(TRIP_SCHEMA).parquet(f"{raw.rstrip('/')}/{pattern}")
    df = df.withColumn(SOURCE_FILE, F.regexp_extract(F.col("_metadata.file_path"), f"({FILE_NAME_PATTERN})", 1))
    return with_file_year_month(df).select(*RAW_SCHEMA.fieldNames(), SOURCE_FILE)


def month_available(feed: DataFrame, year: int, month: int) -> bool:
    """Whether the feed holds any row of that month's file (reads at most one row)."""
    return len(feed_month(feed, year, month).select(SOURCE_FILE).head(1)) > 0


def feed_file_counts(feed: DataFrame, names: list[str]) -> dict[str, int]:
    """Rows per monthly file for the named files that the feed holds (one aggregation)."""
    if not names:
        return {}
    rows = feed.where(F.col(SOURCE_FILE).isin(names)).groupBy(SOURCE_FILE).count().collect()
    return {r[SOURCE_FILE]: r["count"] for r in rows}


def months_in_feed(feed: DataFrame, year: int) -> set[int]:
    """Months of ``year`` for which the feed holds a file (reads only the file-name column)."""
    files = with_file_year_month(feed_year(feed.select(SOURCE_FILE), year)).select("month").distinct().collect()
    return {r["month"] for r in files if r["month"] is not None}


def land_month(
    spark: SparkSession, feed: DataFrame, raw: str, year: int = 2025, month: int = 1, check: bool = True
) -> DataFrame:
    """Copy one month from the feed into the raw zone, conformed; return it read back.

    The month is validated and its presence checked before anything is written,
    so a missing month raises :class:`MonthNotAvailable` and leaves the zone as
    it was. Landing the same month again replaces the earlier copy. Callers
    that already know the month is present may pass ``check=False``.
    """
    year, month = validate_month(year, month)
    if check and not month_available(feed, year, month):
        raise MonthNotAvailable(f"no source file {month_file_name(year, month)}")
    path = month_path(raw, year, month)
    rows = conform_trips(feed_month(feed, year, month), keep=()).select(*TRIP_COLUMNS)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(TRIP_SCHEMA).parquet(path)


def store_by_file(spark: SparkSession, feed: DataFrame, months: list[tuple[int, int]]) -> str:
    """Store what the feed holds of ``months``, one folder for each monthly file, in one reading of it; return where."""
    by_file = run_dir(spark, "feed-by-file")
    names = [month_file_name(year, month) for year, month in months]
    feed.where(F.col(SOURCE_FILE).isin(names)).write.partitionBy(SOURCE_FILE).parquet(by_file)
    return by_file


def stored_file_names(spark: SparkSession, by_file: str) -> DataFrame:
    """The monthly files that :func:`store_by_file` found, as ``source_file``; folders are listed, no trip is read."""
    paths = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(by_file)
    return paths.select(F.regexp_extract("path", f"{SOURCE_FILE}=({FILE_NAME_PATTERN})", 1).alias(SOURCE_FILE))


def land_months(
    spark: SparkSession,
    feed: DataFrame,
    raw: str,
    months: list[tuple[int, int]],
    parallel: int = 4,
    by_file: str | None = None,
) -> None:
    """Land several months known to be in the feed, a few at a time.

    Each month is its own distributed copy into its own folder, so the copies
    run as concurrent Spark jobs. The feed is read once, to sort its rows by
    file; each copy then reads only its own month. ``by_file`` is where
    :func:`store_by_file` has put the months, if it has already been called.
    """
    if by_file is None and len(months) > 1:
        by_file = store_by_file(spark, feed, months)
    if by_file is not None:
        feed = spark.read.schema(feed.schema).parquet(by_file)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(lambda ym: land_month(spark, feed, raw, ym[0], ym[1], check=False), months))


def landed_months(spark: SparkSession, raw: str, year: int) -> set[int]:
    """Months of ``year`` present in the raw zone.

    Lists file paths with the ``binaryFile`` source and never reads their
    contents, so the cost is a listing, not a scan.
    """
    pattern = f"{raw.rstrip('/')}/{FILE_PREFIX}{int(year):04d}-*.parquet"
    try:
        paths = spark.read.format("binaryFile").load(pattern).select("path")
        month = F.regexp_extract("path", FILE_NAME_PATTERN, 2).try_cast("int").alias("m")
        months = paths.select(month).distinct().collect()
    except Exception as exc:  # an empty zone has nothing to list
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise
    return {r["m"] for r in months if r["m"] is not None}


def read_raw_months(spark: SparkSession, raw: str, year: int, months: list[int]) -> DataFrame:
    """Read only the named months of ``year`` from the raw zone (other folders are not listed)."""
    paths = [month_path(raw, year, m) for m in months]
    df = spark.read.schema(TRIP_SCHEMA).parquet(*paths)
    df = df.withColumn(SOURCE_FILE, F.regexp_extract(F.col("_metadata.file_path"), f"({FILE_NAME_PATTERN})", 1))
    return with_file_year_month(df).select(*RAW_SCHEMA.fieldNames(), SOURCE_FILE)


def month_inventory(spark: SparkSession, raw: str) -> DataFrame:
    """Per landed month: its name, number of data files, their bytes and rows.

    Sizes come from a listing and rows from the files' footers; no column is read.
    """
    months = f"{raw.rstrip('/')}/{FILE_PREFIX}*.parquet"
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(months)
    files = listing.groupBy(F.regexp_extract("path", f"({FILE_NAME_PATTERN})", 1).alias(SOURCE_FILE)).agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("length").alias("total_bytes")
    )
    path = F.col("_metadata.file_path")
    rows = (
        spark.read.schema(TRIP_SCHEMA)
        .parquet(months)
        .groupBy(F.regexp_extract(path, f"({FILE_NAME_PATTERN})", 1).alias(SOURCE_FILE))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    found = with_file_year_month(files.join(rows, SOURCE_FILE, "left"))
    return found.select(
        "year",
        "month",
        F.col(SOURCE_FILE).alias("file_name"),
        "file_count",
        "total_bytes",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
    )
