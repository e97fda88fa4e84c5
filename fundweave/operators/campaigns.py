"""Campaign performance, response rates and approximate dashboard measures.

The campaign mart is defined on the pairs (campaign row x responding member row x won
gift of the member's contact).  Materialising those pairs would emit, for the standing
appeal, every gift of every responder; instead the revenue sums are rewritten over
pre-aggregated keys, which gives the same numbers:

* ``n(c, p)``   responding member rows of campaign ``c`` for contact ``p``
* ``T(p)``      won total of contact ``p``;  ``D(p, c)`` its part tagged with campaign ``c``
* ``w(g)``      campaign rows in output group ``g`` (rows equal in all seven group columns)

revenue(g) = w(g) * sum_p n(c, p) * T(p), direct(g) = w(g) * sum_p n(c, p) * D(p, c), and
donors(g) = number of non-NULL p with n(c, p) > 0.  Every shuffle is of an aggregate whose
rows are at most one per (contact, campaign), so hot contacts or the standing appeal do
not skew a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundweave.functions import campaigns as rules
from fundweave.functions.giving import decimal_mean
from fundweave.operators.giving import pair_totals

GROUP_COLUMNS = ["campaign_id", "campaign_name", "campaign_type", "campaign_status",
                 "start_date", "end_date", "actual_cost"]

PERFORMANCE_COLUMNS = [
    "campaign_id", "campaign_name", "campaign_type", "campaign_status", "start_date",
    "end_date", "donors_acquired", "total_revenue_to_date", "avg_revenue_per_donor",
    "direct_campaign_revenue", "estimated_total_lifetime_value", "campaign_cost",
    "net_revenue_to_date", "roi_percent", "projected_roi_percent",
]

REVENUE = "decimal(28,2)"


def campaign_performance(campaigns: DataFrame, members: DataFrame, gifts: DataFrame,
                         pairs: DataFrame | None = None) -> DataFrame:
    """Per campaign group with at least one responder: donors, revenue, value and returns.

    ``pairs`` is :func:`pair_totals` of ``gifts``.  It feeds three branches, and Catalyst
    adds a different NOT NULL filter to each, so pass a stored copy to read the gift
    table once (the mart builder does); without it the gifts are read three times.
    """
    pairs = pair_totals(gifts) if pairs is None else pairs
    # Per contact id (NULL contact as one group): its won total.  The mean of these is the
    # historical lifetime value; the same aggregate, minus the NULL group, gives T(p).
    contact_totals = pairs.groupBy("contact_id").agg(F.sum("pair_total").alias("contact_total"))
    ltv = contact_totals.agg(decimal_mean(F.sum("contact_total"), F.count("contact_total"))
                             .alias("avg_lifetime_value"))

    responders = (members.where(F.col("has_responded"))
                  .groupBy("campaign_id", "contact_id")
                  .agg(F.count(F.lit(1)).alias("n")))
    # NULL keys never match in these joins, so the NULL-contact group needs no filter.
    weighted = (responders
                .join(contact_totals, "contact_id", "left")
                .join(pairs, ["contact_id", "campaign_id"], "left")
                .groupBy("campaign_id")
                .agg(F.count("contact_id").alias("donors_acquired"),
                     F.sum(F.col("n") * F.col("contact_total")).alias("revenue_once"),
                     F.sum(F.col("n") * F.col("pair_total")).alias("direct_once")))

    groups = campaigns.groupBy(*GROUP_COLUMNS).agg(F.count(F.lit(1)).alias("w"))
    ltv_value = F.coalesce(F.col("avg_lifetime_value"), F.lit(0.0))
    revenue = F.coalesce(F.col("w") * F.col("revenue_once"), F.lit(0)).cast(REVENUE)
    direct = F.coalesce(F.col("w") * F.col("direct_once"), F.lit(0)).cast(REVENUE)
    # ``ltv`` is a global aggregate: exactly one row, so broadcasting it is bounded.
    return (groups.join(weighted, "campaign_id", "inner")
            .crossJoin(F.broadcast(ltv))
            .withColumn("total_revenue_to_date", revenue)
            .withColumn("direct_campaign_revenue", direct)
            .withColumn("avg_revenue_per_donor",
                        rules.ratio(F.col("total_revenue_to_date"), F.col("donors_acquired")))
            .withColumn("estimated_total_lifetime_value",
                        F.col("donors_acquired").cast("double") * ltv_value)
            .withColumn("campaign_cost", F.col("actual_cost"))
            .withColumn("net_revenue_to_date",
                        rules.net_of_cost(F.col("total_revenue_to_date"), F.col("campaign_cost")))
            .withColumn("roi_percent",
                        rules.roi_percent(F.col("total_revenue_to_date"), F.col("campaign_cost")))
            .withColumn("projected_roi_percent",
                        rules.roi_percent(F.col("estimated_total_lifetime_value"),
                                          F.col("campaign_cost")))
            .select(*PERFORMANCE_COLUMNS))


def campaigns_by_ltv(performance: DataFrame) -> DataFrame:
    """Largest estimated lifetime value first; campaign id breaks ties."""
    return performance.orderBy(F.desc("estimated_total_lifetime_value"),
                               F.asc_nulls_last("campaign_id"))


def campaign_response_rate(members: DataFrame) -> DataFrame:
    """Member rows, responding rows, distinct responding contacts and the rate per campaign."""
    responded = F.col("has_responded")
    return (members.groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("member_rows"),
                 F.count(F.when(responded, 1)).alias("responding_rows"),
                 F.count_distinct(F.when(responded, F.col("contact_id"))).alias("responding_contacts"))
            .withColumn("response_rate",
                        rules.ratio(F.col("responding_rows"), F.col("member_rows"))))


def approx_donors_per_campaign(raw_members: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct responding contacts per campaign.

    Sketches merge map-side, so a campaign holding a large share of rows never gathers its
    contact ids in one task.  ``relative_sd`` of 0.01 keeps estimates well inside 5%.
    """
    return (raw_members.where(F.col("HasResponded"))
            .groupBy(F.col("CampaignId").alias("campaign_id"))
            .agg(F.approx_count_distinct("ContactId", rsd=relative_sd).alias("approx_donors"),
                 F.count(F.lit(1)).alias("responding_rows")))


def gift_amount_quantiles(raw_gifts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 of won gift amounts per gift type (NULL type included).

    ``percentile_approx`` keeps a mergeable quantile summary per group with rank error
    at most n / accuracy, and merges summaries map-side.  The default keeps ranks within
    0.1% of n, ten times inside a 1% allowance, with summaries a tenth the size of 10000's.
    """
    amount = F.col("Amount").cast("double")
    quantiles = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return (raw_gifts.where(F.col("IsWon") & F.col("Amount").isNotNull())
            .groupBy(F.col("Type").alias("gift_type"))
            .agg(F.count(F.lit(1)).alias("gifts"), quantiles.alias("q"))
            .select("gift_type", "gifts",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def response_by_status(members: DataFrame) -> DataFrame:
    """Member rows per campaign and member status label, with how many of them the CRM
    marks as responded, to check the status labels against the responded flag."""
    return (members.groupBy("campaign_id", "member_status")
            .agg(F.count(F.lit(1)).alias("member_rows"),
                 F.count(F.when(F.col("has_responded"), 1)).alias("responding_rows")))


def campaign_responders(campaigns: DataFrame, members: DataFrame) -> DataFrame:
    """Each staged campaign row with each of its member rows that responded (inner join on
    campaign id); campaigns without a responder are absent."""
    responded = members.where(F.col("has_responded")).select(
        "campaign_id", "campaign_member_id", "contact_id", "member_status", "first_responded_date")
    return campaigns.select(*GROUP_COLUMNS).join(responded, "campaign_id", "inner")


def campaign_cost_per_donor(performance: DataFrame, members: DataFrame) -> DataFrame:
    """For campaign groups with a positive cost: cost per acquired donor and per responding
    member row, beside their return.  ``performance`` is the campaign mart; responding rows
    are counted per campaign id (combined map-side) and joined on that id."""
    responses = (members.where(F.col("has_responded")).groupBy("campaign_id")
                 .agg(F.count(F.lit(1)).alias("responding_rows")))
    cost = F.col("campaign_cost")
    return (performance.where(cost > 0)
            .join(responses, "campaign_id", "left")
            .select("campaign_id", "campaign_name", "campaign_cost", "donors_acquired",
                    F.coalesce(F.col("responding_rows"), F.lit(0)).alias("responding_rows"),
                    rules.ratio(cost, F.col("donors_acquired")).alias("cost_per_donor"),
                    rules.ratio(cost, F.col("responding_rows")).alias("cost_per_response"),
                    "roi_percent"))
