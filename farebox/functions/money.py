"""Exact money arithmetic.

Money carries at most two decimals. Summing it as whole cents in
64-bit integers gives exact totals that do not depend on partitioning or file
order (a double sum does); rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column) -> Column:
    """A two-decimal amount as whole cents (bigint); NULL stays NULL.

    An amount with no cent value (NaN, infinite, or beyond 64-bit cents) is
    treated as missing rather than failing the aggregation it feeds.
    """
    return F.round(_col(c) * 100).try_cast("long")


def sum_cents(c: str | Column) -> Column:
    """Exact sum of a two-decimal column in cents; NULL when every value is NULL."""
    return F.sum(cents(c))


def dollars(cents_col: str | Column) -> Column:
    """Whole cents back to a double amount, the nearest double to the exact value."""
    return _col(cents_col) / F.lit(100)


def millionths(c: str | Column) -> Column:
    """A measured amount as whole millionths (bigint); NULL if it has none (NaN, infinite or too large)."""
    return F.round(_col(c) * 1_000_000).try_cast("long")


def mean_parts(c: str | Column, name: str) -> tuple[Column, Column]:
    """Aggregates ``<name>_sum`` and ``<name>_n`` whose :func:`rounded_mean` is the mean of a measured column.

    The sum is in millionths, so the count is scaled to give a mean in hundredths.
    """
    return F.sum(millionths(c)).alias(f"{name}_sum"), (F.count(millionths(c)) * 10_000).alias(f"{name}_n")


def rounded_mean(sum_cents_name: str, count_name: str) -> Column:
    """``sum / count`` rounded half away from zero to cents, as a double amount.

    Both arguments name columns of an aggregated frame; the division is done on
    integers (``div``) so it is exact at any sum size. NULL when the sum is NULL
    or the count is zero.
    """
    s, n = f"`{sum_cents_name}`", f"`{count_name}`"
    return F.expr(
        f"CASE WHEN {n} = 0 THEN CAST(NULL AS DOUBLE) "
        f"WHEN {s} < 0 THEN -((-2 * {s} + {n}) div (2 * {n})) / 100 "
        f"ELSE ((2 * {s} + {n}) div (2 * {n})) / 100 END"
    )


def round2(c: str | Column) -> Column:
    """Round a double to 2 decimals half away from zero, as ``round(x * 100) / 100``.

    The double product ``x * 100`` is rounded, not the shortest decimal text of
    ``x``: 1.005 (stored as 1.00499...) gives 1.0, while 2.675 gives 2.68
    because ``2.675 * 100`` is exactly 267.5. This is the arithmetic of common
    SQL engines' ``round(x, 2)`` on doubles, so results agree across engines.
    """
    return F.round(_col(c) * 100) / F.lit(100)
