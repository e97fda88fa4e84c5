"""Landed account files: list them, derive account codes and match files to codes.

A file belongs to account CODE when its name contains ``account_`` + CODE followed by a
character that is not a letter or digit, or by the end of the name; so code ``AB`` does
not take ``account_ABB_...`` files.  Because codes are letter/digit runs, that rule is the
same as "the maximal letter/digit run after some ``account_`` equals CODE", which turns
matching into an equi-join on the extracted run instead of a files x codes regex join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CODE_IN_NAME = r"account_([A-Za-z0-9]+)"
LEADING_CODE = r"^account_([A-Za-z0-9]+)_"


class UnmatchedCodeError(ValueError):
    """Raised when an account code matches no landed file."""


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder as Spark writes it in file listings, with its scheme and host."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder.rstrip("/"))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def list_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every account file under ``landing_dir``: (path relative to it, file_name, bytes, body).

    ``body`` is the file's content; a caller that leaves the column out reads nothing but
    file metadata.  A listed file outside the folder is an error, never skipped.
    """
    root = qualified(spark, landing_dir)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*account_*").load(landing_dir))
    relative = F.when(F.startswith("path", F.lit(root + "/")), F.substring("path", len(root) + 2, 1 << 30)) \
        .otherwise(F.raise_error(F.concat(F.lit(f"not under {root}: "), F.col("path"))))
    return files.select(relative.alias("path"),
                        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
                        F.col("length").alias("bytes"), F.col("content").alias("body"))


def account_freshness(deliveries: DataFrame, as_of: str) -> DataFrame:
    """(account_code, last_landed_at, days_since_landed) per account of a delivery log with the
    columns path and landed_at; every delivery of a file counts, whatever it holds."""
    files = deliveries.select("path", "landed_at", F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"))
    runs = files.select("landed_at", F.explode(F.array_distinct(F.regexp_extract_all(
        "file_name", F.lit(CODE_IN_NAME), 1))).alias("account_code"))
    latest = runs.groupBy("account_code").agg(F.max("landed_at").alias("last_landed_at"))
    return (latest.join(account_codes(files), "account_code", "left_semi")
            .withColumn("days_since_landed", F.datediff(
                F.lit(as_of).cast("date"), F.col("last_landed_at").cast("date")).cast("long")))


def account_codes(files: DataFrame) -> DataFrame:
    """Every CODE of file names shaped ``account_CODE_...``."""
    code = F.regexp_extract(F.col("file_name"), LEADING_CODE, 1)
    return files.select(code.alias("account_code")).where(F.col("account_code") != "").distinct()


def files_for_codes(files: DataFrame, codes: DataFrame) -> DataFrame:
    """(account_code, path, bytes) for every file that belongs to a code."""
    runs = files.select("*", F.explode(F.regexp_extract_all(F.col("file_name"),
                                                            F.lit(CODE_IN_NAME), 1))
                        .alias("account_code")).dropDuplicates(["account_code", "path"])
    return runs.join(codes, "account_code", "inner").select("account_code", "path", "bytes")


def codes_frame(spark: SparkSession, codes) -> DataFrame:
    return spark.createDataFrame([(c,) for c in codes], "account_code string")


def require_matches(codes: DataFrame, matched: DataFrame) -> None:
    """Raise naming every code that matched no file (codes are a short parameter list)."""
    missing = [r["account_code"] for r in
               codes.join(matched.select("account_code").distinct(), "account_code", "left_anti")
               .collect()]
    if missing:
        raise UnmatchedCodeError(f"no landed file matches account code(s): {', '.join(sorted(missing))}")


def account_files(spark: SparkSession, landing_dir: str, codes=None) -> DataFrame:
    """The files of each account code; codes default to those found in the file names."""
    files = list_files(spark, landing_dir).drop("body")
    wanted = account_codes(files) if codes is None else codes_frame(spark, codes)
    matched = files_for_codes(files, wanted)
    if codes is not None:
        require_matches(wanted, matched)
    return matched
