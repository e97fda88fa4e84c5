"""Campaign member and responder counts over a stream of membership rows.

The exact distinct count of responding contacts cannot be a streaming aggregate, so the
stream is aggregated per (campaign, contact) instead: Spark's state store keeps member and
responding row counts for every pair and, in update mode, emits the pairs a batch changed
with their new absolute counts.  Each batch upserts those pairs into a stored table
(the newest batch wins per pair), which is idempotent, and the per-campaign result is a
plain aggregate over that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundweave.plans.current_state import CurrentStateTable
from fundweave.session import run_dir
from fundweave.streaming.sources import run_available, start_batches, table_stream


def pair_counts(members: DataFrame) -> DataFrame:
    return (members.groupBy(F.col("CampaignId").alias("campaign_id"),
                            F.col("ContactId").alias("contact_id"))
            .agg(F.count(F.lit(1)).alias("member_rows"),
                 F.count(F.when(F.col("HasResponded"), 1)).alias("responding_rows")))


def campaign_counts(pairs: DataFrame) -> DataFrame:
    return (pairs.groupBy("campaign_id")
            .agg(F.sum("member_rows").cast("bigint").alias("member_rows"),
                 F.sum("responding_rows").cast("bigint").alias("responding_rows"),
                 F.count(F.when((F.col("responding_rows") > 0) & F.col("contact_id").isNotNull(), 1))
                 .alias("responding_contacts")))


def stream_campaign_responses(spark: SparkSession, base_dir: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Count members and responders per campaign as membership rows stream in."""
    root = root or run_dir(spark, "campaign_responses")
    # The pair key may hold a NULL contact, so it is wrapped in a struct that is never NULL.
    state = CurrentStateTable(spark, f"{root}/pairs", keys=("pair",), version="counted_in")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        state.merge(batch.withColumn("pair", F.struct("campaign_id", "contact_id"))
                    .withColumn("counted_in", F.lit(batch_id).cast("bigint")), batch_id)

    stream = table_stream(spark, base_dir, "crm_campaign_member", max_files_per_trigger)
    query = start_batches(pair_counts(stream), upsert, f"{root}/checkpoint", output_mode="update")
    run_available(query)
    return campaign_counts(state.read())
