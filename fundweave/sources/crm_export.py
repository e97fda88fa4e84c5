"""Read CRM object exports: comma-separated files with a header of raw field names.

Columns are matched by header name in any order and typed by name; a header missing a
required column is an error naming it, and a cell that cannot take its type fails the
read (casts run in ANSI mode).  Quoted cells may hold commas, doubled quotes and line
breaks, so files are read whole (``multiLine``); exports written as many part files keep
the read parallel.  An empty cell reads as NULL.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Raw field types shared by the CRM objects; every other field is text.
FIELD_TYPES = {
    "Amount": "decimal(18,2)", "ActualCost": "decimal(18,2)",
    "CloseDate": "date", "StartDate": "date", "EndDate": "date", "FirstRespondedDate": "date",
    "IsClosed": "boolean", "IsWon": "boolean", "IsActive": "boolean", "IsDeleted": "boolean",
    "HasResponded": "boolean",
    "CreatedDate": "timestamp", "LastModifiedDate": "timestamp",
}

# The raw fields of each CRM object, in their stored order.
OBJECT_FIELDS = {
    "crm_contact": ["Id", "FirstName", "LastName", "Email", "Phone", "MailingCity",
                    "MailingState", "MailingPostalCode", "MailingCountry", "CreatedDate",
                    "LastModifiedDate", "IsDeleted"],
    "crm_opportunity": ["Id", "ContactId", "CampaignId", "Name", "Amount", "CloseDate",
                        "StageName", "IsClosed", "IsWon", "Type", "CreatedDate",
                        "LastModifiedDate"],
    "crm_campaign": ["Id", "Name", "Type", "Status", "StartDate", "EndDate", "ActualCost",
                     "Description", "IsActive", "CreatedDate", "LastModifiedDate"],
    "crm_campaign_member": ["Id", "CampaignId", "ContactId", "Status", "HasResponded",
                            "FirstRespondedDate", "CreatedDate", "LastModifiedDate"],
}

CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "escape": '"', "quote": '"', "mode": "FAILFAST",
    "inferSchema": "false", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Options for writing an export the reader takes back exactly (microsecond timestamps,
# doubled quotes, untrimmed text).
EXPORT_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


class MissingColumnError(ValueError):
    """Raised when an export's header lacks a required field."""


def field_type(name: str) -> str:
    return FIELD_TYPES.get(name, "string")


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """(file, header) with the first line of every export file that has one."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), "value",
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    return lines.groupBy("file").agg(F.regexp_replace(F.min_by("value", "place"), "^\ufeff|\r$", "")
                                     .alias("header"))


def literal_path(file: str) -> str:
    """A listed file's address as a path that names this file alone, whatever signs it holds."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(file))


def read_export(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read one object's export and type it; columns come out in the object's order.

    Files of one export may order their columns differently or have more of them.  The files of
    each header are read together, by that header, and no others with them; columns that the
    object doesn't have are left out.
    """
    files = {}
    for row in file_headers(spark, path).orderBy("header", "file").collect():
        files.setdefault(row["header"], []).append(literal_path(row["file"]))
    parts = []
    for order, own in files.items():
        names = next(csv.reader([order]))
        missing = [f for f in OBJECT_FIELDS[entity] if f not in names]
        if missing:
            raise MissingColumnError(f"{entity} export at {path} lacks column(s): {', '.join(missing)}")
        columns = StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])
        text = spark.read.options(**CSV_OPTIONS).schema(columns).csv(own)
        parts.append(text.select(*[F.col(f"c{names.index(f)}").cast(field_type(f)).alias(f)
                                   for f in OBJECT_FIELDS[entity]]))
    if not parts:
        raise MissingColumnError(f"{entity} export at {path} has no header")
    return reduce(DataFrame.unionByName, parts)


def write_export(df: DataFrame, path: str) -> None:
    """Write a raw object as an export that ``read_export`` reads back unchanged."""
    df.write.options(**EXPORT_OPTIONS).mode("errorifexists").csv(path)
