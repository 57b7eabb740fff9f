"""What the columns of received files hold, for the data catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.layout import SOURCE_FILE
from farebox.sources.raw_zone import with_file_year_month

# Sketches of two to this power registers estimate the numbers of distinct values, with a standard error of 1.1 %.
SKETCH_BITS = 13


def _profile(feed: DataFrame) -> DataFrame:
    """One row for each file and column of a feed, from a single pass over its rows."""
    columns = [f for f in feed.schema.fields if f.name != SOURCE_FILE]
    figures = [F.count(F.lit(1)).alias("row_count")]
    entries = []
    for i, field in enumerate(columns):
        column, numeric = F.col(f"`{field.name}`"), isinstance(field.dataType, T.NumericType)
        sketch = F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), F.lit(SKETCH_BITS))
        figures += [F.count(column).alias(f"n{i}"), F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias(f"d{i}")]
        figures += [f(column.cast("double") if numeric else F.lit(None).cast("double")).alias(f"{k}{i}") for f, k in ((F.min, "a"), (F.max, "b"))]
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                (F.col("row_count") - F.col(f"n{i}")).alias("null_count"),
                F.col(f"d{i}").alias("distinct_count"),
                F.col(f"a{i}").alias("min_value"),
                F.col(f"b{i}").alias("max_value"),
            )
        )
    return feed.groupBy(SOURCE_FILE).agg(*figures).select(SOURCE_FILE, "row_count", F.inline(F.array(*entries)))


def profile_columns(*feeds: DataFrame) -> DataFrame:
    """Profile every column of every monthly file as received; each feed has the layout of its own files.

    ``previous_type`` is the type that the column of that name, whatever its
    case, had in the file of the month before, or NULL without such a column.
    """
    found = _profile(feeds[0])
    for feed in feeds[1:]:
        found = found.union(_profile(feed))
    month = F.col("year") * 12 + F.col("month")
    dated = with_file_year_month(found).withColumn("at", month)
    by_month = Window.partitionBy(F.lower("column_name")).orderBy("at")
    before = F.lag(F.struct("at", "data_type")).over(by_month)
    return dated.withColumn("before", before).select(
        SOURCE_FILE,
        "column_name",
        "data_type",
        F.when(F.col("before.at") == F.col("at") - 1, F.col("before.data_type")).alias("previous_type"),
        "row_count",
        "null_count",
        "distinct_count",
        "min_value",
        "max_value",
    )
