"""Distinct donors of any period, from small stored summaries of each day.

A day's summary is a mergeable sketch of its donors.  New gifts add sketches for their own days,
and a period's donors are estimated by merging the sketches of its days; no gift is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundweave.session import run_dir
from fundweave.sinks.batches import BatchTable
from fundweave.sources.tables import read_table

#: 2^14 registers of a sketch: a standard error of 0.8%, and 16 KB at most.
REGISTER_BITS = 14


def add_gifts(sketches: BatchTable, gifts: DataFrame, batch_id: int | None = None) -> None:
    """Store one sketch of the donors of each day that has won gifts among the new ones.

    A donor counts once however often a gift is repeated, so gifts may be added twice.
    """
    sketches.write(gifts.where("IsWon AND ContactId IS NOT NULL AND CloseDate IS NOT NULL")
                   .groupBy(F.col("CloseDate").alias("day"))
                   .agg(F.hll_sketch_agg("ContactId", REGISTER_BITS).alias("donors")), batch_id)


def donors_by_month(sketches: DataFrame, months: int = 12) -> DataFrame:
    """(month, month_donors, year_donors): estimated donors of each month that has any, and of the
    ``months`` that end with it."""
    monthly = sketches.groupBy(F.trunc("day", "month").alias("month")).agg(F.hll_union_agg("donors").alias("donors"))
    periods = monthly.select("donors", F.explode(F.sequence(
        "month", F.add_months("month", months - 1), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    years = periods.groupBy("month").agg(F.hll_sketch_estimate(F.hll_union_agg("donors")).alias("year_donors"))
    return monthly.select("month", F.hll_sketch_estimate("donors").alias("month_donors")).join(years, "month")


def donor_sketch_report(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Estimated distinct donors per month and per twelve months, from stored daily sketches."""
    sketches = BatchTable(spark, f"{root or run_dir(spark, 'donor_sketches')}/days")
    add_gifts(sketches, read_table(spark, base_dir, "crm_opportunity"))
    return donors_by_month(sketches.read())
