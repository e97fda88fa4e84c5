"""Parquet tables that grow by batches, one partition ``batch=<number>`` each.

A batch writes its own rows and leaves all others alone.  A stream hands a batch out again
after a failure, under the same number: if the batch is already stored, nothing changes.
``replace_table`` turns what such a table says into a table without outdated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The partition of rows that belong to no numbered batch.
UNNUMBERED = -1


class BatchTable:
    """Rows under ``path``; ``part_by`` names columns that split each batch into folders, so
    that a reader who filters on them opens only those."""

    def __init__(self, spark: SparkSession, path: str, *part_by: str):
        self.spark, self.path, self.part_by = spark, path.rstrip("/"), part_by

    def _files(self, name: str = ""):
        """The file system of a folder of this table, and the folder in it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self, name: str = "") -> bool:
        files, path = self._files(name)
        return files.exists(path)

    def numbers(self) -> list[int]:
        """The numbers of the stored batches, ``UNNUMBERED`` included."""
        files, path = self._files()
        names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
        return sorted(int(name.removeprefix("batch=")) for name in names if name.startswith("batch="))

    def write(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Store a batch; without a number its rows are added to those without one."""
        folder = f"batch={UNNUMBERED if batch_id is None else batch_id}"
        if batch_id is not None and self.exists(f"{folder}/_SUCCESS") or self.part_by and rows.isEmpty():
            return
        # What a lost job left of this very batch is replaced.
        (rows.write.mode("append" if batch_id is None else "overwrite").partitionBy(*self.part_by)
         .option("partitionOverwriteMode", "static").parquet(f"{self.path}/{folder}"))

    def read(self) -> DataFrame | None:
        """All rows with their ``batch``; None before the first batch."""
        return self.spark.read.parquet(self.path) if self.exists() else None
