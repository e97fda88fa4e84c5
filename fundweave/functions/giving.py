"""Donor measures and segment rules as Column expressions.

All rules are built from ``pyspark.sql.functions`` so they stay inside whole-stage
generated code; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Giving tiers by lifetime amount, first match wins: (upper bound exclusive, label).
# Exactly 0 is 'Non-Donor'; anything not matched (10,000 and up, or NULL) is '$10,000+'.
GIVING_TIER_BANDS = [
    (100, "Under $100"),
    (500, "$100 - $499"),
    (1000, "$500 - $999"),
    (5000, "$1,000 - $4,999"),
    (10000, "$5,000 - $9,999"),
]
NON_DONOR_TIER = "Non-Donor"
TOP_TIER = "$10,000+"

# Frequency bands by gift count: (low, high inclusive, label); 0 is 'Never Donated' and
# anything else, NULL included, is 'Major Donor'.
FREQUENCY_BANDS = [
    (1, 1, "One-Time Donor"),
    (2, 5, "Occasional Donor"),
    (6, 12, "Regular Donor"),
]
NEVER_DONATED = "Never Donated"
TOP_FREQUENCY = "Major Donor"

DAYS_PER_YEAR = 365.25


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The run date as a DATE column; today when not given."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def is_donor(gift_count: Column) -> Column:
    """True when the gift count is above 0; never NULL."""
    return F.coalesce(gift_count > 0, F.lit(False))


def donor_tenure_years(first_gift: Column, as_of: Column) -> Column:
    """Days from the first gift to ``as_of`` over 365.25, rounded half-up to one decimal."""
    return F.round(F.datediff(as_of, first_gift) / F.lit(DAYS_PER_YEAR), 1)


def days_since(last_gift: Column, as_of: Column) -> Column:
    """Whole days from the last gift to ``as_of``; negative for future gifts."""
    return F.datediff(as_of, last_gift).cast("bigint")


def giving_tier(amount: Column) -> Column:
    expr = F.when(amount == 0, F.lit(NON_DONOR_TIER))
    for bound, label in GIVING_TIER_BANDS:
        expr = expr.when(amount < bound, F.lit(label))
    return expr.otherwise(F.lit(TOP_TIER))


def frequency_category(gift_count: Column) -> Column:
    expr = F.when(gift_count == 0, F.lit(NEVER_DONATED))
    for low, high, label in FREQUENCY_BANDS:
        expr = expr.when(gift_count.between(low, high), F.lit(label))
    return expr.otherwise(F.lit(TOP_FREQUENCY))


def decimal_mean(total: Column, count: Column) -> Column:
    """Exact decimal sum over a count, as a double; NULL when the count is 0."""
    return F.try_divide(total.cast("double"), count.cast("double"))
