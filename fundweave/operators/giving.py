"""Donor giving: won gifts, per-contact totals and the donor mart.

Scale notes
-----------
* Gifts are filtered to won rows and to non-NULL contacts *before* aggregating, so the
  filters reach the Parquet scan and the aggregate is computed map-side (partial
  aggregation) before the shuffle.  A catch-all contact holding a tenth of all gifts
  therefore shuffles one partial row per map task, not a tenth of the table.
* The donor mart joins contacts to at most one row per contact id holding both the gift
  metrics and the number of contact rows with that id (k).  k is a map-side-combined count,
  so even an id (or NULL) on a third of the contact rows is never buffered in one task;
  the contact rows only stream through the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundweave.functions import giving as rules

CONTACT_COLUMNS = [
    "contact_id", "first_name", "last_name", "email", "phone", "mailing_city",
    "mailing_state", "mailing_postal_code", "mailing_country", "created_date",
]

GIVING_COLUMNS = CONTACT_COLUMNS + [
    "lifetime_giving_amount", "lifetime_gift_count", "first_gift_date", "last_gift_date",
    "avg_gift_amount", "campaigns_supported", "is_donor", "donor_tenure_years",
    "giving_tier", "days_since_last_gift", "donor_frequency_category",
]

AMOUNT_TOTAL = "decimal(28,2)"


def won_gifts(gifts: DataFrame) -> DataFrame:
    """Staged gifts whose ``is_won`` is true; false and NULL both drop."""
    return gifts.where(F.col("is_won"))


def donor_totals(gifts: DataFrame) -> DataFrame:
    """Won total and row count per contact id; won gifts with no contact form one NULL group."""
    return (won_gifts(gifts)
            .groupBy("contact_id")
            .agg(F.sum("amount").cast(AMOUNT_TOTAL).alias("donor_total"),
                 F.count(F.lit(1)).alias("gift_rows")))


def historical_ltv(totals: DataFrame) -> DataFrame:
    """Exactly one row: the mean of the non-NULL donor totals, as a double.

    ``totals`` is the output of :func:`donor_totals`; the NULL-contact group is one donor.
    """
    return totals.agg(rules.decimal_mean(F.sum("donor_total"), F.count("donor_total"))
                      .alias("avg_lifetime_value"))


def pair_totals(gifts: DataFrame) -> DataFrame:
    """Won gifts summed up per (contact, campaign); both keys may be NULL.

    Both marts are derived from these rows, so a build that stores them reads the gifts once.
    """
    return (won_gifts(gifts).groupBy("contact_id", "campaign_id")
            .agg(F.sum("amount").alias("pair_total"),
                 F.count("opportunity_id").alias("pair_gifts"),
                 F.count("amount").alias("pair_amounts"),
                 F.min("close_date").alias("first_gift_date"),
                 F.max("close_date").alias("last_gift_date")))


def contact_metrics(pairs: DataFrame) -> DataFrame:
    """Per non-NULL contact id, the won-gift aggregates before any multiplicity."""
    return (pairs.where(F.col("contact_id").isNotNull()).groupBy("contact_id")
            .agg(F.sum("pair_total").cast(AMOUNT_TOTAL).alias("m_sum"),
                 F.sum("pair_gifts").alias("m_count"),
                 F.min("first_gift_date").alias("first_gift_date"),
                 F.max("last_gift_date").alias("last_gift_date"),
                 F.sum("pair_amounts").alias("m_amounts"),
                 F.count("campaign_id").alias("campaigns_supported")))


def contact_giving(contacts: DataFrame, gifts: DataFrame, as_of: dt.date | str | None = None,
                   pairs: DataFrame | None = None) -> DataFrame:
    """Every staged contact row with lifetime giving, dates, average, segments and recency.

    One output row per contact row: repeats and NULL ids included, nothing deduplicated.
    A contact id on k rows has its sum and count multiplied by k, because each of those
    rows meets every gift of the id.  NULL-id rows meet no gift and get NULL metrics.
    ``pairs`` is :func:`pair_totals` of ``gifts``, if it is already at hand.
    """
    as_of_col = rules.as_of_column(as_of)
    people = contacts.select(*CONTACT_COLUMNS)
    per_id = (people.where(F.col("contact_id").isNotNull())
              .groupBy("contact_id").agg(F.count(F.lit(1)).alias("k"))
              .join(contact_metrics(pair_totals(gifts) if pairs is None else pairs), "contact_id", "left"))
    joined = people.join(per_id, "contact_id", "left")

    known = F.col("contact_id").isNotNull()
    k = F.col("k")
    amount = F.when(known, F.coalesce(F.col("m_sum") * k, F.lit(0))).cast(AMOUNT_TOTAL)
    count = F.when(known, F.coalesce(F.col("m_count") * k, F.lit(0))).cast("bigint")
    average = rules.decimal_mean(F.col("m_sum"), F.col("m_amounts"))
    campaigns = F.when(known, F.coalesce(F.col("campaigns_supported"), F.lit(0))).cast("bigint")

    return (joined
            .withColumn("lifetime_giving_amount", amount)
            .withColumn("lifetime_gift_count", count)
            .withColumn("avg_gift_amount", average)
            .withColumn("campaigns_supported", campaigns)
            .withColumn("is_donor", rules.is_donor(F.col("lifetime_gift_count")))
            .withColumn("donor_tenure_years",
                        rules.donor_tenure_years(F.col("first_gift_date"), as_of_col))
            .withColumn("giving_tier", rules.giving_tier(F.col("lifetime_giving_amount")))
            .withColumn("days_since_last_gift",
                        rules.days_since(F.col("last_gift_date"), as_of_col))
            .withColumn("donor_frequency_category",
                        rules.frequency_category(F.col("lifetime_gift_count")))
            .select(*GIVING_COLUMNS))


def contacts_by_giving(donors: DataFrame) -> DataFrame:
    """Largest lifetime amount first, NULLs last; contact id breaks ties.

    The tie-break also keeps the range partitioner from putting every zero-giving contact
    (about half of them) into one sort partition.
    """
    return donors.orderBy(F.desc_nulls_last("lifetime_giving_amount"),
                          F.asc_nulls_last("contact_id"))


def giving_tier_summary(donors: DataFrame) -> DataFrame:
    """Contacts, donors and total giving per giving tier of the donor mart."""
    return (donors.groupBy("giving_tier")
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.count(F.when(F.col("is_donor"), 1)).alias("donors"),
                 F.sum("lifetime_giving_amount").cast("decimal(38,2)").alias("total_giving")))


def frequency_band_summary(donors: DataFrame) -> DataFrame:
    """Contacts and gift counts per donor frequency band of the donor mart."""
    return (donors.groupBy("donor_frequency_category")
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.coalesce(F.sum("lifetime_gift_count"), F.lit(0)).cast("bigint").alias("gifts")))


def donor_retention_by_year(gifts: DataFrame) -> DataFrame:
    """Per close year: donors with a won gift, how many gave again the next year, the rate.

    Won gifts are first reduced to distinct (contact, year) pairs -- at most one row per
    donor and year, combined map-side -- and the pairs are joined to themselves shifted by
    one year, so no donor's gifts are ever paired with each other.
    """
    years = (won_gifts(gifts).where(F.col("contact_id").isNotNull())
             .select("contact_id", F.year("close_date").alias("gift_year"))
             .where(F.col("gift_year").isNotNull()).distinct())
    following = years.select("contact_id", (F.col("gift_year") - 1).alias("gift_year"),
                             F.lit(True).alias("gave_next_year"))
    return (years.join(following, ["contact_id", "gift_year"], "left")
            .groupBy("gift_year")
            .agg(F.count(F.lit(1)).alias("donors"),
                 F.count(F.when(F.col("gave_next_year"), 1)).alias("retained_next_year"))
            .withColumn("retention_rate",
                        F.col("retained_next_year").cast("double") / F.col("donors")))


LAPSED_COLUMNS = ["contact_id", "first_name", "last_name", "email", "lifetime_giving_amount",
                  "lifetime_gift_count", "last_gift_date", "days_since_last_gift", "giving_tier"]


def lapsed_donors(donors: DataFrame, min_days: int = 365) -> DataFrame:
    """Donor-mart rows of donors whose last won gift is more than ``min_days`` days before
    the reporting date, for reactivation appeals."""
    return (donors.where(F.col("is_donor") & (F.col("days_since_last_gift") > min_days))
            .select(*LAPSED_COLUMNS))


def giving_change(gifts: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Each donor's won giving in the last full year before ``as_of`` against the year
    before it: new, upgraded, same, downgraded or lapsed.

    Gifts are totalled per (contact, year) for the two years only -- one row per donor and
    year, combined map-side -- and the two years are then set side by side per contact.
    """
    current_year = F.year(rules.as_of_column(as_of)) - 1
    year = F.year("close_date")
    won = (won_gifts(gifts)
           .where(F.col("contact_id").isNotNull()
                  & year.between(current_year - 1, current_year)))
    totals = (won.groupBy("contact_id")
              .agg(F.count(F.when(year == current_year - 1, 1)).alias("prev_gifts"),
                   F.count(F.when(year == current_year, 1)).alias("cur_gifts"),
                   F.coalesce(F.sum(F.when(year == current_year - 1, F.col("amount"))), F.lit(0))
                   .cast(AMOUNT_TOTAL).alias("previous_year_total"),
                   F.coalesce(F.sum(F.when(year == current_year, F.col("amount"))), F.lit(0))
                   .cast(AMOUNT_TOTAL).alias("current_year_total")))
    prev, cur = F.col("previous_year_total"), F.col("current_year_total")
    band = (F.when(F.col("prev_gifts") == 0, "new")
            .when(F.col("cur_gifts") == 0, "lapsed")
            .when(cur > prev, "upgraded")
            .when(cur == prev, "same")
            .otherwise("downgraded"))
    return totals.select("contact_id", "previous_year_total", "current_year_total",
                         band.alias("change_band"))


def contact_gifts(contacts: DataFrame, gifts: DataFrame) -> DataFrame:
    """Each staged contact row with every gift (won or not) of its id; contacts without
    gifts keep one row with NULL gift columns.  A one-to-many join for drill-down; the
    donor mart aggregates gifts first and never builds these rows."""
    gift_columns = [F.col(c).alias(f"gift_{c}") if c in CONTACT_COLUMNS and c != "contact_id"
                    else F.col(c) for c in gifts.columns]
    return contacts.select(*CONTACT_COLUMNS).join(gifts.select(*gift_columns), "contact_id", "left")


def donor_cohort_giving(gifts: DataFrame) -> DataFrame:
    """Won giving per first-gift-year cohort and years since that first gift.

    Gifts are first totalled per (contact, year), so a donor is at most one row per year;
    the first year of each donor is a window over those few rows, and no raw gift row is
    joined or regrouped by contact.
    """
    per_year = (won_gifts(gifts).where(F.col("contact_id").isNotNull())
                .groupBy("contact_id", F.year("close_date").alias("gift_year"))
                .agg(F.count(F.lit(1)).alias("gifts"), F.sum("amount").alias("amount")))
    first = F.min("gift_year").over(Window.partitionBy("contact_id"))
    return (per_year.withColumn("cohort_year", first)
            .groupBy("cohort_year",
                     (F.col("gift_year") - F.col("cohort_year")).alias("years_since_first"))
            .agg(F.count(F.lit(1)).alias("donors"), F.sum("gifts").alias("gifts"),
                 F.sum("amount").cast("decimal(38,2)").alias("total_giving")))


def second_gift_conversion(gifts: DataFrame, within_days: int = 365) -> DataFrame:
    """Per month of a donor's first won gift: donors, how many gave another won gift within
    ``within_days`` days of the first, and that share.

    Gifts are first counted per (contact, close date), so the per-contact window that finds
    the first gift holds at most one row per gift date of the donor.
    """
    per_day = (won_gifts(gifts).where(F.col("contact_id").isNotNull()
                                      & F.col("close_date").isNotNull())
               .groupBy("contact_id", "close_date").agg(F.count(F.lit(1)).alias("n")))
    first = F.min("close_date").over(Window.partitionBy("contact_id"))
    within = F.datediff(F.col("close_date"), F.col("first_gift")) <= within_days
    donors = (per_day.withColumn("first_gift", first)
              .groupBy("contact_id", "first_gift")
              .agg(F.sum(F.when(within, F.col("n"))).alias("gifts_in_window")))
    return (donors.groupBy(F.date_format("first_gift", "yyyy-MM").alias("first_gift_month"))
            .agg(F.count(F.lit(1)).alias("donors"),
                 F.count(F.when(F.col("gifts_in_window") >= 2, 1)).alias("converted"))
            .withColumn("conversion_rate", F.col("converted").cast("double") / F.col("donors")))


def open_pledges(gifts: DataFrame) -> DataFrame:
    """Gifts that are not closed, per first day of their close month and stage label as written:
    how many, and the sum of their known amounts."""
    return (gifts.where(~F.col("is_closed"))
            .groupBy(F.trunc("close_date", "month").alias("close_month"), "stage_name")
            .agg(F.count(F.lit(1)).alias("gift_count"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT_TOTAL).alias("total_amount")))
