"""Which campaign a gift is credited to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def credited_gifts(gifts: DataFrame, members: DataFrame) -> DataFrame:
    """(gift_id, campaign_id, credit, amount) of every won gift.

    A gift with a campaign is credited to it ('direct'), any other to the campaign its donor
    last responded to by the gift's close date ('response'; the least id of that day), or to
    none.  Responses and gifts are first reduced to one row per donor and day, so the search
    for the last response runs over a donor's days, however many gifts it has.
    """
    won = gifts.where("IsWon").select(F.col("Id").alias("gift_id"), F.col("ContactId").alias("contact"),
                                      F.col("CloseDate").alias("day"), "CampaignId", F.col("Amount").alias("amount"))
    responses = members.where("HasResponded").select(
        F.col("ContactId").alias("contact"), F.col("FirstRespondedDate").alias("day"), "CampaignId")
    asked = won.where("CampaignId IS NULL").select("contact", "day", "CampaignId")
    days = (responses.unionByName(asked).where("contact IS NOT NULL AND day IS NOT NULL")
            .groupBy("contact", "day").agg(F.min("CampaignId").alias("answered")))
    so_far = Window.partitionBy("contact").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    last = days.withColumn("answered", F.last("answered", ignorenulls=True).over(so_far))
    credit = (F.when(F.col("CampaignId").isNotNull(), "direct")
              .when(F.col("answered").isNotNull(), "response").otherwise("none"))
    return won.join(last, ["contact", "day"], "left").select(
        "gift_id", F.coalesce("CampaignId", "answered").alias("campaign_id"), credit.alias("credit"), "amount")


def credit_totals(credited: DataFrame) -> DataFrame:
    """Number and total amount of the gifts credited to each campaign, by kind of credit."""
    return credited.groupBy("campaign_id", "credit").agg(
        F.count(F.lit(1)).alias("gift_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"))
