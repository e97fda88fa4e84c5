"""Campaign JSON rebuild: one JSON document per staged campaign row, members nested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundweave.operators.documents import nested_fragments, write_documents
from fundweave.plans.crm import staged
from fundweave.session import run_dir


class RefreshFailed(RuntimeError):
    """A source could not be refreshed, so the documents were not rebuilt."""


def refresh(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    """Re-read one staged source; any failure is reported as a failed refresh."""
    try:
        df = staged(spark, base_dir, model)
        df.schema  # resolves the source now, so a missing or broken table fails here
        return df
    except Exception as exc:
        raise RefreshFailed(f"refresh of {model} failed: {exc}") from exc


def rebuild_campaign_documents(spark: SparkSession, base_dir: str,
                               path: str | None = None) -> DataFrame:
    """Refresh campaigns and members, then write one document per campaign row as JSON
    lines under a new folder; returns (campaign_id, json) read back from the files.
    """
    campaigns = refresh(spark, base_dir, "stg_campaigns")
    members = refresh(spark, base_dir, "stg_campaign_members")
    path = path or f"{run_dir(spark, 'documents')}/campaigns"
    write_documents(nested_fragments(campaigns, members, "campaign_id", "campaign_member_id",
                                     "members"), path)
    lines = spark.read.text(path).where(F.trim(F.col("value")) != "")
    return lines.select(F.get_json_object("value", "$.campaign_id").alias("campaign_id"),
                        F.col("value").alias("json"))
