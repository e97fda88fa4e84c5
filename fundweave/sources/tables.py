"""Read a named raw table stored as Parquet under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRM_TABLES = ("crm_contact", "crm_opportunity", "crm_campaign", "crm_campaign_member")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table; column pruning and filters reach this scan through Catalyst."""
    return spark.read.parquet(table_path(base_dir, name))
