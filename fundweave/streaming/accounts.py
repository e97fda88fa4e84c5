"""Continuous account-file loading from the delivery feed.

Each row of the feed is one delivery of a file: its path, transfer, landing time and
text.  A micro-batch:

1. keeps deliveries whose file name is ``account_CODE_...`` and parses each one alone;
   a record whose field count differs from its header quarantines that delivery, and so
   does a code that differs only in case from that of another account, because table names
   ignore case;
2. upserts the newest delivery of every path into a delivery-state table keyed by path
   (a late, older delivery never replaces a newer one);
3. logs the parsed records of loaded deliveries by (account, batch) and the quarantined
   deliveries with their reason by batch -- both overwrite their own batch on a re-run;
4. rebuilds the table of every account the batch touched from the records of each path's
   current delivery, columns matched by header name (missing ones NULL), several accounts
   at a time.

Progress is kept in the stream checkpoint; every write above is keyed by batch, path or
account, so a re-run batch reproduces the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundweave.plans.accounts import RECORD_NO, SOURCE_PATH, stored_names, table_name_for, union_columns
from fundweave.plans.current_state import CurrentStateTable
from fundweave.sinks.batches import BatchTable
from fundweave.sinks.tables import replace_table
from fundweave.session import run_dir, shared_dir
from fundweave.sources import csv_records
from fundweave.sources.landed_files import LEADING_CODE
from fundweave.streaming.sources import run_available, start_batches, table_stream

LOGGED_RECORDS = ("delivery string, record_no bigint, header array<string>, fields array<string>, "
                  "account_code string, batch bigint")
STATUS_COLUMNS = ["account_code", "path", "landed_at", "status", "row_count"]


class AccountFileLoader:
    def __init__(self, spark: SparkSession, root: str, parallelism: int = 4):
        shared_dir(spark)
        self.parallelism = parallelism
        self.spark, self.root = spark, root.rstrip("/")
        self.state = CurrentStateTable(spark, f"{self.root}/deliveries", keys=("path",),
                                       version="landed_at")
        self.records_path = f"{self.root}/records"
        self.quarantine_path = f"{self.root}/quarantine"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
        deliveries = (batch.select("path", "landed_at", "body",
                                   F.regexp_extract(name, LEADING_CODE, 1).alias("account_code"))
                      .where(F.col("account_code") != "")
                      .withColumn("delivery", F.concat_ws("@", "path",
                                                          F.col("landed_at").cast("string"))))
        parsed = csv_records.parse_files(deliveries, "delivery", "body").checkpoint()
        owners = self.table_owners(deliveries).checkpoint()
        error = (F.when(F.col("bad_records") > 0, F.col("error"))
                 .when(F.col("account_code") != F.col("owner"), "another account code differs only in case"))
        judged = (csv_records.file_summary(parsed).withColumnRenamed("path", "delivery")
                  .join(deliveries.drop("body"), "delivery", "inner")
                  .join(owners, F.lower("account_code") == F.col("lower_code"))
                  .withColumn("error", error)
                  .select("account_code", "path", "landed_at", "delivery", "header", "error",
                          F.when(F.col("error").isNotNull(), "quarantined").otherwise("loaded")
                          .alias("status"),
                          F.when(F.col("error").isNull(), F.col("row_count"))
                          .cast("bigint").alias("row_count"))
                  .checkpoint())
        (judged.where(F.col("status") == "quarantined")
         .select("account_code", "path", "landed_at", F.col("error").alias("reason"))
         .write.mode("overwrite").parquet(f"{self.quarantine_path}/batch={batch_id}"))
        (loaded_records(parsed, judged).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("account_code", "batch").parquet(self.records_path))
        self.state.merge(judged, batch_id)
        touched = judged.join(owners, F.col("account_code") == F.col("owner"), "left_semi")
        codes = touched.select("account_code").distinct()
        # Settled once for all accounts; the driver gets their names and different headers.
        current = (self.state.read().where(F.col("status") == "loaded")
                   .select("account_code", "path", "delivery", "header")
                   .join(codes, "account_code", "left_semi").checkpoint())
        headers = {r["account_code"]: [] for r in codes.collect()}
        for r in current.select("account_code", "header").distinct().collect():
            headers[r["account_code"]].append(list(r["header"]))
        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            list(pool.map(lambda code: self.rebuild(code, current, headers[code]), sorted(headers)))

    def table_owners(self, deliveries: DataFrame) -> DataFrame:
        """(lower_code, owner): which spelling of a code owns the table of that name.

        A spelling with loaded files keeps it; otherwise the one that landed first gets it.
        """
        codes = deliveries.select("account_code", F.lit(True).alias("new"), "landed_at")
        held = self.state.read()
        if held is not None:
            codes = codes.unionByName(held.select(
                "account_code", (F.col("status") != "loaded").alias("new"), "landed_at"))
        return codes.groupBy(F.lower("account_code").alias("lower_code")).agg(
            F.min_by("account_code", F.struct("new", "landed_at", "account_code")).alias("owner"))

    def logged_records(self, code: str) -> DataFrame:
        """All logged records of one account; no other account's folder is listed or read."""
        folder = f"account_code={code}"
        if not BatchTable(self.spark, self.records_path).exists(folder):
            return self.spark.createDataFrame([], LOGGED_RECORDS)
        return (self.spark.read.schema(LOGGED_RECORDS).option("basePath", self.records_path)
                .parquet(f"{self.records_path}/{folder}"))

    def rebuild(self, code: str, current: DataFrame, headers: list[list[str]]) -> None:
        """Replace one account's table with the records of each path's ``current`` delivery."""
        columns = union_columns(headers)
        files = current.where(F.col("account_code") == code).select("delivery", "path")
        # One row per file of the account is broadcast, never its records.
        records = self.logged_records(code).join(F.broadcast(files), "delivery", "inner")
        cells = F.map_from_arrays(F.col("header"), F.col("fields"))
        names = stored_names(columns, (SOURCE_PATH, RECORD_NO))
        rows = records.select(F.col("path").alias(SOURCE_PATH), F.col("record_no").alias(RECORD_NO),
                              *[cells.getItem(c).alias(name) for c, name in zip(columns, names)])
        replace_table(rows, table_name_for(code), f"{self.root}/tables")

    def read(self) -> DataFrame:
        return self.state.read().select(*STATUS_COLUMNS)

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path)


def loaded_records(parsed: DataFrame, judged: DataFrame) -> DataFrame:
    """The parsed records of the deliveries that were judged as loaded, with their header."""
    loaded = judged.where(F.col("status") == "loaded").select("delivery", "account_code", "header")
    # The hint keeps the records, whose size Spark can't foresee, from being broadcast.
    return (parsed.where(F.col("record_no") > 0).hint("merge")
            .join(loaded, F.col("path") == F.col("delivery"), "inner")
            .select("account_code", "delivery", "record_no", "header", "fields"))


def stream_account_files(spark: SparkSession, base_dir: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Load account files from the delivery feed as they land; returns each path's status."""
    root = root or run_dir(spark, "account_stream")
    loader = AccountFileLoader(spark, f"{root}/tables")
    query = start_batches(table_stream(spark, base_dir, "landed_file", max_files_per_trigger),
                          loader.apply, f"{root}/checkpoint")
    run_available(query)
    return loader.read()
