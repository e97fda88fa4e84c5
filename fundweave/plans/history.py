"""Version history of the CRM objects: which version of a record was valid when.

New versions are appended to the held ones, so copies and rows taken in again change nothing
and a late older version takes its place in time.  Rows without an id are set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundweave.plans.current_state import CurrentStateTable
from fundweave.session import run_dir
from fundweave.sinks.tables import replace_table
from fundweave.sources.tables import read_table

RAW_TABLES = {"contact": "crm_contact", "opportunity": "crm_opportunity", "campaign": "crm_campaign",
              "campaign_member": "crm_campaign_member"}


def add_versions(raw: DataFrame, object_name: str, root: str) -> DataFrame:
    """Add the versions in ``raw`` to the history kept under ``root`` and store table
    ``<object_name>_history``: all raw columns, valid_from, and valid_to (NULL for the newest).
    """
    versions = CurrentStateTable(raw.sparkSession, f"{root}/{object_name}_versions",
                                 keys=("Id", "LastModifiedDate"))
    versions.merge(raw)
    following = F.lead("LastModifiedDate").over(Window.partitionBy("Id").orderBy("LastModifiedDate"))
    history = versions.read().withColumns({"valid_from": F.col("LastModifiedDate"), "valid_to": following})
    return replace_table(history, f"{object_name}_history", root)


def history_report(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Every version of every contact, gift, campaign and membership with its validity period."""
    root = root or run_dir(spark, "history")
    periods = [add_versions(read_table(spark, base_dir, table), name, root)
               .select(F.lit(name).alias("object_name"), F.col("Id").alias("record_id"), "valid_from", "valid_to")
               for name, table in RAW_TABLES.items()]
    return reduce(DataFrame.unionByName, periods)


VERSION_PERIODS_SQL = """
WITH versions AS (
  SELECT 'contact' AS object_name, Id, LastModifiedDate FROM crm_contact
  UNION SELECT 'opportunity', Id, LastModifiedDate FROM crm_opportunity
  UNION SELECT 'campaign', Id, LastModifiedDate FROM crm_campaign
  UNION SELECT 'campaign_member', Id, LastModifiedDate FROM crm_campaign_member)
SELECT a.object_name, a.Id AS record_id, a.LastModifiedDate AS valid_from, MIN(b.LastModifiedDate) AS valid_to
FROM versions a LEFT JOIN versions b
  ON a.object_name = b.object_name AND a.Id = b.Id AND b.LastModifiedDate > a.LastModifiedDate
WHERE a.Id IS NOT NULL GROUP BY ALL
"""
