"""Means that don't depend on the order of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leaves the sum ten more digits, enough for 10 billion rows.
_EXACT = "decimal(28,18)"


def exact_mean(value: Column) -> Column:
    """Mean of the non-null values, summed as decimals and thus exact.

    A group with a value of 10 billion or more, far outside any real reading,
    gets the plain mean of doubles.
    """
    exact = value.try_cast(_EXACT)
    too_large = F.count_if(value.isNotNull() & exact.isNull())
    return F.when(too_large == 0, F.avg(exact).cast("double")).otherwise(F.avg(value))
