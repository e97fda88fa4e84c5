"""Campaign return measures as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def net_of_cost(revenue: Column, cost: Column) -> Column:
    """Revenue less cost, with a NULL cost taken as 0."""
    return revenue - F.coalesce(cost, F.lit(0).cast("decimal(18,2)"))


def roi_percent(value: Column, cost: Column) -> Column:
    """Percent return of ``value`` on ``cost``; NULL unless cost is above 0.  Not rounded.

    The difference is taken in the inputs' own type (exact for decimals) before dividing
    in double.
    """
    return F.when(cost > 0, (value - cost).cast("double") / cost.cast("double") * F.lit(100.0))
