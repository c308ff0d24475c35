"""Exact, order-independent sums of decimal measures.

Summing doubles depends on the order rows arrive in, which changes with partitioning and can flip a
ranking.  Values are therefore summed as wide decimals.  A value that a wide decimal can't hold
exactly fails the job with a message that names it; nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 26 digits before the decimal point and 12 after it.
EXACT_TYPE = "decimal(38,12)"


def exact(c: Column | str) -> Column:
    """A numeric value as a wide decimal; fails on one that doesn't fit or has more decimals."""
    v = F.col(c) if isinstance(c, str) else c
    wide = v.try_cast(EXACT_TYPE)
    message = F.concat(F.lit("value can't be summed exactly: "), v.cast("string"))
    return F.when(v.isNull() | (wide.cast("double") == v.cast("double")), wide).otherwise(
        F.raise_error(message).cast(EXACT_TYPE))


def exact_total(c: Column | str) -> Column:
    """Exact sum as a decimal.  Partial totals combine with ``F.sum`` and end with a cast to
    double, which lets a total be aggregated in stages (for example on keys first)."""
    return F.sum(exact(c))


def exact_sum(c: Column | str) -> Column:
    """Exact sum as a double; null if all values are null."""
    return exact_total(c).cast("double")
