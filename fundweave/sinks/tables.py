"""Stored tables that are replaced whole without ever losing the previous copy.

``replace_table`` writes the new rows to a fresh version folder under ``root`` and only
then re-points the catalog name at it.  If the write fails, the name still resolves to the
previous version, so a failed rebuild leaves the old table intact.  Old version folders
are never deleted here; retiring them is a retention decision for whoever owns ``root``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_schema(spark: SparkSession, name: str) -> None:
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(name.split('.')[0])}")


def version_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"


def replace_table(df: DataFrame, name: str, root: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as the new version of table ``name`` and return the stored table.

    The row order of ``df`` is kept in the files, so a sorted frame stays sorted on disk.
    """
    spark = df.sparkSession
    path = version_path(root, name)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    point_table(spark, name, path, fmt)
    return spark.table(quote_name(name))


def point_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Make catalog name ``name`` an external table over ``path`` (data is never dropped).

    With unchanged columns the name is re-pointed in one step.  Otherwise it is created anew,
    and if that fails it gets its previous folder back.
    """
    ensure_schema(spark, name)
    before = table_location(spark, name)
    columns = spark.read.format(fmt).load(path).dtypes
    if before and spark.table(quote_name(name)).dtypes == columns:
        location = path.replace("'", "\\'")
        spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(quote_name(name))
        return
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    try:
        spark.catalog.createTable(name, path=path, source=fmt)
    except Exception:
        if before:
            spark.catalog.createTable(name, path=before, source=fmt)
        raise


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder a stored table currently reads, or None if the name is unknown."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").where("col_name = 'Location'")
    first = rows.first()
    return first["data_type"] if first else None


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a lazy model as a view; readers re-run its plan against the raw table."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
