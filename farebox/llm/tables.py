"""Intermediate tables that outlive a lost executor, and ranks within groups of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import run_dir

# One task numbers at most about this many rows.
ROWS_PER_RANKED_GROUP = 200_000


_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


@contextmanager
def noted_tables() -> Iterator[list[str]]:
    """Note the folders that :func:`stored` writes inside the block, so that they can be deleted after use."""
    paths: list[str] = []
    token = _noted.set(paths)
    try:
        yield paths
    finally:
        _noted.reset(token)


def delete_tables(spark: SparkSession, noted: list[str], keep: int = 0) -> None:
    """Delete all noted tables but the last ``keep``, which stay noted."""
    while len(noted) > keep:
        folder = spark._jvm.org.apache.hadoop.fs.Path(noted.pop(0))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so later steps start from files."""
    path = run_dir(df.sparkSession, job)
    if (noted := _noted.get()) is not None:
        noted.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rank_within(df: DataFrame, by: str, tie: str, n_rows: int) -> DataFrame:
    """Add ``rank``: gapless numbers from 0 within each value of ``by``.

    A group may hold most of the table, so it is first split by a hash of
    ``tie`` (a column that differs between its rows); pieces are numbered in
    their own tasks and shifted by the sizes of the pieces before them. ``df``
    is read twice and must give the same rows each time.
    """
    pieces = max(1, math.ceil(n_rows / ROWS_PER_RANKED_GROUP))
    split = df.withColumn("_piece", F.pmod(F.xxhash64(tie), F.lit(pieces)).cast("int"))
    before = Window.partitionBy(by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        split.groupBy(by, "_piece")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(by, "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    )
    numbered = split.withColumn("_own", F.row_number().over(Window.partitionBy(by, "_piece").orderBy(tie)) - 1)
    return (
        numbered.join(shifts, [by, "_piece"])
        .withColumn("rank", (F.col("_own") + F.col("_shift")).cast("long"))
        .drop("_own", "_shift", "_piece")
    )


def ranked_by(df: DataFrame, order: list[Column], job: str) -> DataFrame:
    """Add ``rank``: numbers from 1 over the whole table in the given order.

    Rows are dealt to ranges, numbered in each and shifted by the sizes of the
    ranges before it, so that no task sees the whole table.
    """
    dealt = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), job)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    own = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    # One row for each range.
    return dealt.withColumn("_own", own).join(F.broadcast(shifts), "_range").select(
        *df.columns, (F.col("_own") + F.col("_shift")).cast("long").alias("rank")
    )
