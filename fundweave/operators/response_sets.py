"""Campaigns that the same people respond to."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def response_sets(members: DataFrame, min_contacts: int = 3) -> DataFrame:
    """(campaign_ids, campaigns, contacts) of every set of two or more campaigns, of any size, to
    all of which at least ``min_contacts`` contacts responded.

    ``members`` are raw memberships in their newest version.  The sets are mined by frequent
    pattern growth, which works on shared prefixes instead of trying out combinations.
    """
    answered = (members.where("HasResponded AND ContactId IS NOT NULL").groupBy("ContactId")
                .agg(F.collect_set("CampaignId").alias("items")))
    contacts = answered.count()
    if contacts < min_contacts:
        found = answered.select("items", F.lit(0).cast("long").alias("freq")).limit(0)
    else:
        # Half a contact less, so that rounding never asks for one more.
        found = FPGrowth(minSupport=(min_contacts - 0.5) / contacts).fit(answered).freqItemsets
    return found.where(F.size("items") > 1).select(
        F.array_join(F.array_sort("items"), ",").alias("campaign_ids"), F.size("items").alias("campaigns"),
        F.col("freq").alias("contacts"))
