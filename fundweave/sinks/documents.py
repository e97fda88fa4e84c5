"""Exports to outside databases."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                num_partitions: int | None = None, batch_size: int = 10000) -> None:
    """Replace ``table`` in an outside database with the rows of ``df``.

    Each Spark partition writes over its own connection, in batches of ``batch_size``.
    ``num_partitions`` caps the concurrent connections the warehouse must accept.
    """
    out = df if num_partitions is None else df.coalesce(num_partitions)
    opts = dict(properties or {})
    opts.setdefault("batchsize", str(batch_size))
    out.write.mode("overwrite").jdbc(url, table, properties=opts)


def read_jdbc(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
