"""Ordering of small, bounded results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def small_sorted(df: DataFrame, *order: str | Column) -> DataFrame:
    """Sort a small result whose size is bounded by its keys, in one task.

    Reports have one row per hour, date, month, vendor, zone or minute, so a
    global ``orderBy`` (which samples the rows, then range-shuffles them) costs
    more than the sort. The rows are moved to one task only after the last
    aggregation, which keeps its parallelism.
    """
    return df.repartition(1).sortWithinPartitions(*order)
