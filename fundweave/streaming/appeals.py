"""Gifts that follow a campaign response, joined while both stream in.

New responses are joined with all gifts so far and new gifts with the earlier responses, so
every pair is found once, whichever side arrives first and however late.  Pairs carry the
versions of both records; when they are read, only pairs of the newest versions count.

Responses and gifts are stored in parts by contact, and a batch reads only the parts that it
touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundweave.session import run_dir, shared_dir
from fundweave.sinks.batches import BatchTable
from fundweave.streaming.giving import held_rows, part_of
from fundweave.streaming.sources import run_available, start_batches, tagged_stream

PAIR = ["campaign_member_id", "opportunity_id", "campaign_id", "contact_id", "amount", "days_to_gift"]
VERSIONS = ["response_version", "gift_version"]


def gifts_after_responses(responses: DataFrame, gifts: DataFrame, days: int) -> DataFrame:
    """Each response with the same contact's gifts of that day and the ``days`` after it.

    Both sides are also matched by period, so a contact with very many responses and gifts
    only meets those close in time.
    """
    period = F.floor(F.unix_date("day") / (days + 1))
    asked = responses.select("*", F.explode(F.array(period, period + 1)).alias("period"))
    given = gifts.withColumn("period", period).withColumnRenamed("day", "gift_day")
    after = F.datediff("gift_day", "day")
    return (asked.join(given.drop("part"), ["contact_id", "period"]).withColumn("days_to_gift", after)
            .where(after.between(0, days)).select(*PAIR, *VERSIONS))


class ResponseGifts:
    def __init__(self, spark: SparkSession, root: str, days: int = 30):
        shared_dir(spark)
        self.days = days
        self.versions = BatchTable(spark, f"{root}/versions")
        self.responses = BatchTable(spark, f"{root}/responses", "part")
        self.gifts = BatchTable(spark, f"{root}/gifts", "part")
        self.pairs = BatchTable(spark, f"{root}/pairs")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.checkpoint()
        members = rows.where("kind = 'crm_campaign_member'").select("crm_campaign_member.*")
        gifts = rows.where("kind = 'crm_opportunity'").select("crm_opportunity.*")
        responses = members.where("HasResponded AND ContactId IS NOT NULL AND FirstRespondedDate IS NOT NULL").select(
            F.col("Id").alias("campaign_member_id"), F.col("CampaignId").alias("campaign_id"),
            F.col("ContactId").alias("contact_id"), F.col("FirstRespondedDate").alias("day"),
            F.col("LastModifiedDate").alias("response_version"), part_of("ContactId")).distinct()
        given = gifts.where("IsWon AND ContactId IS NOT NULL").select(
            F.col("Id").alias("opportunity_id"), F.col("ContactId").alias("contact_id"), F.col("Amount").alias("amount"),
            F.col("CloseDate").alias("day"), F.col("LastModifiedDate").alias("gift_version"),
            part_of("ContactId")).distinct()

        pairs = gifts_after_responses(responses, given, self.days)
        earlier = held_rows(self.gifts, responses, "contact_id", batch_id)
        if earlier is not None:
            pairs = pairs.unionByName(gifts_after_responses(responses, earlier, self.days))
        earlier = held_rows(self.responses, given, "contact_id", batch_id)
        if earlier is not None:
            pairs = pairs.unionByName(gifts_after_responses(earlier, given, self.days))
        self.pairs.write(pairs, batch_id)
        self.versions.write(members.select("Id", "LastModifiedDate").union(gifts.select("Id", "LastModifiedDate"))
                            .groupBy("Id").agg(F.max("LastModifiedDate").alias("version")), batch_id)
        self.responses.write(responses, batch_id)
        self.gifts.write(given, batch_id)

    def read(self) -> DataFrame:
        """One row per response and gift, as their newest versions have it."""
        newest = self.versions.read().groupBy("Id").agg(F.max("version").alias("version"))
        pairs = self.pairs.read().drop("batch").distinct()
        for record, version in zip(PAIR, VERSIONS):
            pairs = pairs.join(newest.select(F.col("Id").alias(record), F.col("version").alias(version)),
                               [record, version], "left_semi")
        return pairs.select(*PAIR)


def stream_response_gifts(spark: SparkSession, base_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Won gifts within 30 days after a campaign response of the same contact; returns the pairs."""
    root = root or run_dir(spark, "response_gifts")
    joined = ResponseGifts(spark, f"{root}/tables")
    stream = tagged_stream(spark, base_dir, ["crm_campaign_member", "crm_opportunity"], max_files_per_trigger)
    run_available(start_batches(stream, joined.apply, f"{root}/checkpoint"))
    return joined.read()
