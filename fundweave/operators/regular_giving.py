"""Donors who give at regular intervals, found in the dates of their gifts."""

from __future__ import annotations

import calendar
import datetime as dt
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES = pa.struct([("interval_months", pa.int32()), ("gift_dates", pa.int64()), ("last_gift_date", pa.date32())])


def add_months(day: dt.date, months: int) -> dt.date:
    """The same day of a later month, or that month's last day if it is shorter."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def longest_series(days: list[dt.date], months: int, slack_days: int) -> tuple[int, dt.date]:
    """The length and the latest end of the longest series within sorted distinct ``days``.

    Each date of a series lies at most ``slack_days`` from the previous one plus one interval, or
    plus two, so that one gift may be missed.  ``reached`` holds the longest series up to each
    date, which is final once all earlier dates have been extended.
    """
    slack, reached = dt.timedelta(slack_days), [1] * len(days)
    for at, day in enumerate(days):
        for steps in (1, 2):
            due = add_months(day, steps * months)
            for later in range(max(bisect_left(days, due - slack), at + 1), bisect_right(days, due + slack)):
                reached[later] = max(reached[later], reached[at] + 1)
    length = max(reached)
    return length, days[len(days) - 1 - reached[::-1].index(length)]


def best_series(intervals: tuple[int, ...], slack_days: int) -> callable:
    """An Arrow function from sorted dates to their longest series; the first interval wins ties."""
    @F.arrow_udf("struct<interval_months:int,gift_dates:long,last_gift_date:date>")
    def best(dates: pa.Array) -> pa.Array:
        rows = []
        for days in dates.to_pylist():
            found = [(*longest_series(days, months, slack_days), months) for months in intervals]
            length, last, months = max(found, key=lambda f: f[0])
            rows.append({"interval_months": months, "gift_dates": length, "last_gift_date": last})
        return pa.array(rows, SERIES)

    return best


def regular_series(gifts: DataFrame, intervals: tuple[int, ...] = (1, 3, 12), least_dates: int = 4,
                   slack_days: int = 7) -> DataFrame:
    """(contact_id, interval_months, gift_dates, last_gift_date, next_due_date) per regular donor.

    ``gifts`` are raw gifts in their newest version; won ones of a known contact count, several on
    one day once.  A donor's dates are at most as many as there are days, whatever the number of
    gifts.
    """
    dates = (gifts.where("IsWon AND ContactId IS NOT NULL AND CloseDate IS NOT NULL")
             .groupBy(F.col("ContactId").alias("contact_id"))
             .agg(F.array_sort(F.collect_set("CloseDate")).alias("dates")).where(F.size("dates") >= least_dates))
    series = dates.select("contact_id", best_series(intervals, slack_days)(F.col("dates")).alias("series"))
    due: Column = F.add_months("series.last_gift_date", F.col("series.interval_months"))
    return (series.where(F.col("series.gift_dates") >= least_dates)
            .select("contact_id", "series.*", due.alias("next_due_date")))
