"""Account imports: load each account's landed CSV files into its own all-text table.

Flow of ``ingest_accounts``:

1. list the landed files and match them to account codes (an equi-join, see
   ``fundweave.sources.landed_files``);
2. parse every matched file once, in parallel, and store the parsed records partitioned
   by account, so the checks and each account's write below read only that account's
   records instead of re-reading the files or scanning every account;
3. decide per account, with one aggregate: it loads only if every record has as many
   fields as its header and all of its files have the same header (names and order);
4. write each loading account's records to ``account_<CODE>_raw_stg``, replacing the old
   table only once the new version is fully written (a failed account keeps its table);
5. append one audit row per file of each loaded account, after its table is replaced.

The per-account writes are independent Spark jobs submitted from a small thread pool, so
many small accounts share the cluster instead of running one after another.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundweave.plans.crm import report_date
from fundweave.sinks.tables import replace_table
from fundweave.sources import csv_records, landed_files
from fundweave.session import run_dir, shared_dir
from fundweave.sources.tables import read_table

LOG = logging.getLogger(__name__)

AUDIT_COLUMNS = ["load_id", "account_code", "table_name", "file_name", "row_count"]
SOURCE_PATH = "_source_path"
RECORD_NO = "_record_no"


def table_name_for(code: str, schema: str | None = None) -> str:
    """``account_<CODE>_raw_stg``, in ``schema`` when one is given."""
    name = f"account_{code}_raw_stg"
    return f"{schema}.{name}" if schema else name


@dataclass
class ParsedAccounts:
    """Parsed records of every matched file, with per-file and per-account verdicts."""

    files: DataFrame      # account_code, path, bytes
    records: DataFrame    # path, record_no, fields, well_formed, error (+ account_code)
    summary: DataFrame    # per file: account_code, path, header, row_count, bad_records, error
    verdicts: DataFrame   # per account: account_code, loads, reason, header


class AccountLoadError(RuntimeError):
    """Raised when tables of accepted accounts could not be written; names each with its reason."""


def parse_accounts(spark: SparkSession, landing_dir: str, codes=None,
                   work: str | None = None) -> ParsedAccounts:
    work = work or run_dir(spark, "parsed")
    shared_dir(spark)
    files = landed_files.account_files(spark, landing_dir, codes).checkpoint()
    bodies = landed_files.list_files(spark, landing_dir).join(files.select("path"), "path", "left_semi")
    (csv_records.parse_files(bodies, "path", "body")
     .join(files.select("account_code", "path"), "path", "inner")
     .write.mode("errorifexists").partitionBy("account_code").parquet(f"{work}/records"))
    # The schema keeps account codes such as '007' as text instead of inferring numbers.
    records = spark.read.schema(f"{csv_records.RECORD_SCHEMA}, account_code string") \
        .parquet(f"{work}/records")
    summary = csv_records.file_summary(records, ("account_code", "path"))
    verdicts = (summary.groupBy("account_code")
                .agg(F.count_distinct("header").alias("headers"),
                     F.sum("bad_records").alias("bad_records"),
                     F.first("header").alias("header"),
                     F.first("error", ignorenulls=True).alias("error"))
                .join(_codes_by_spelling(files), F.lower("account_code") == F.col("lower_code")))
    reason = (F.when(F.col("bad_records") > 0, F.col("error"))
              .when(F.col("headers") > 1, F.lit("files have different headers"))
              .when(F.col("spellings") > 1, F.lit("another account code differs only in case")))
    verdicts = verdicts.select("account_code", "header", reason.isNull().alias("loads"),
                               reason.alias("reason"))
    return ParsedAccounts(files, records, summary, verdicts)


def _codes_by_spelling(files: DataFrame) -> DataFrame:
    """How many codes share one table name, which ignores case."""
    return (files.groupBy(F.lower("account_code").alias("lower_code"))
            .agg(F.count_distinct("account_code").alias("spellings")))


def stored_names(headers: list[str], taken: tuple[str, ...] = ()) -> list[str]:
    """Names under which header cells are stored side by side, in the same order.

    Stored columns are told apart without regard to case.  A header that equals an earlier one,
    or a ``taken`` name, but for case gets a number: ``Email, email`` become ``Email, email_2``.
    """
    wanted, used, names = {h.lower() for h in headers}, {t.lower() for t in taken}, []
    for header in headers:
        name, number = header or "unnamed", 2
        while name.lower() in used or (name != header and name.lower() in wanted):
            name, number = f"{header or 'unnamed'}_{number}", number + 1
        used.add(name.lower())
        names.append(name)
    return names


def account_rows(parsed: ParsedAccounts, code: str, header: list[str]) -> DataFrame:
    """The records of one account as a wide all-text frame, with their source file.

    Columns are named by ``stored_names``."""
    rows = parsed.records.where((F.col("account_code") == code) & (F.col("record_no") > 0))
    return rows.select(F.col("path").alias(SOURCE_PATH), F.col("record_no").alias(RECORD_NO),
                       *[F.col("fields")[i].alias(name)
                         for i, name in enumerate(stored_names(header, (SOURCE_PATH, RECORD_NO)))])


def load_account(parsed: ParsedAccounts, code: str, header: list[str], root: str,
                 schema: str | None = None) -> str:
    """Replace one account's table with its records; returns the table name."""
    table = table_name_for(code, schema)
    replace_table(account_rows(parsed, code, header), table, root)
    return table


def audit_rows(spark: SparkSession, parsed: ParsedAccounts, loaded: list[str],
               schema: str | None = None) -> DataFrame:
    """One audit row per file of each loaded account; one load id per account."""
    ids = spark.createDataFrame([(code, uuid.uuid4().hex, table_name_for(code, schema))
                                 for code in loaded],
                                "account_code string, load_id string, table_name string")
    return (parsed.summary.join(ids, "account_code", "inner")
            .select("load_id", "account_code", "table_name", F.col("path").alias("file_name"),
                    F.col("row_count").cast("bigint").alias("row_count")))


def loaded_accounts(parsed: ParsedAccounts) -> list[tuple[str, list[str]]]:
    """(code, header) of each account that passes its checks; one row per account."""
    return [(r["account_code"], list(r["header"]))
            for r in parsed.verdicts.where("loads").orderBy("account_code").collect()]


def ingest_accounts(spark: SparkSession, landing_dir: str, codes=None, root: str | None = None,
                    audit_path: str | None = None, parallelism: int = 4,
                    schema: str | None = None) -> DataFrame:
    """Load every account's files into its own table and return this run's audit rows.

    An account whose checks fail keeps its previous table and gets no audit rows; its code and
    the reason are appended to ``<root>/rejected_accounts`` and logged.  The other accounts
    still load, and their audit rows are appended in one write once their tables are replaced.
    If a table could not be written, the call then fails and names the accounts.
    """
    return _load_accounts(spark, landing_dir, codes, root or run_dir(spark, "accounts"),
                          audit_path, parallelism, schema)[1]


def _load_accounts(spark: SparkSession, landing_dir: str, codes, root: str, audit_path: str | None = None,
                   parallelism: int = 4, schema: str | None = None) -> tuple[ParsedAccounts, DataFrame]:
    parsed = parse_accounts(spark, landing_dir, codes, f"{root}/parsed-{uuid.uuid4().hex}")
    rejected = parsed.verdicts.where(~F.col("loads")).select("account_code", "reason")
    rejected.write.mode("append").parquet(f"{root}/rejected_accounts")
    for row in rejected.orderBy("account_code").collect():
        LOG.warning("account %s not loaded: %s", row["account_code"], row["reason"])

    def attempt(item):
        code, header = item
        try:
            load_account(parsed, code, header, root, schema)
            return code, None
        except Exception as error:
            return code, error

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        outcomes = list(pool.map(attempt, loaded_accounts(parsed)))
    audit = audit_rows(spark, parsed, [code for code, error in outcomes if error is None], schema).checkpoint()
    audit.write.mode("append").parquet(audit_path or f"{root}/load_audit")
    failed = [(code, error) for code, error in outcomes if error is not None]
    if failed:
        raise AccountLoadError("; ".join(f"account {code}: {error}" for code, error in failed)) from failed[0][1]
    return parsed, audit


def strict_cells(spark: SparkSession, landing_dir: str, codes=None) -> DataFrame:
    """One row per file, record and header column of every account that would load:
    (path, record_no, column_name, value).  Accounts that fail their checks give no rows,
    and a file that belongs to several accounts is listed once.
    """
    parsed = parse_accounts(spark, landing_dir, codes)
    good = parsed.verdicts.where("loads").select("account_code", "header")
    once = (parsed.files.join(good, "account_code", "left_semi").groupBy("path")
            .agg(F.min("account_code").alias("account_code")))
    rows = (parsed.records.where(F.col("record_no") > 0).join(once, ["path", "account_code"], "left_semi")
            .join(good, "account_code", "inner"))
    cell = F.explode(F.arrays_zip(F.col("header").alias("column_name"),
                                  F.col("fields").alias("value"))).alias("cell")
    return rows.select("path", "record_no", cell).select(
        "path", "record_no", F.col("cell.column_name").alias("column_name"),
        F.col("cell.value").alias("value"))


def client_of(path_col):
    """The folder directly above a file, e.g. ``client_02``."""
    return F.regexp_extract(path_col, r"([^/]+)/[^/]*$", 1)


def union_columns(headers: list[list[str]]) -> list[str]:
    """Every header name once, keeping the relative order each header gives its names.

    Headers that are subsets of one full column list give back that list's order; where
    headers disagree, the name seen first wins.
    """
    first_seen: dict[str, int] = {}
    after: dict[str, set[str]] = {}
    for header in headers:
        for i, name in enumerate(header):
            first_seen.setdefault(name, len(first_seen))
            after.setdefault(name, set())
            if i:
                after[name].add(header[i - 1])
    out: list[str] = []
    remaining = dict(first_seen)
    while remaining:
        ready = [n for n in remaining if not (after[n] & set(remaining))]
        pick = min(ready or remaining, key=remaining.get)
        out.append(pick)
        del remaining[pick]
    return out


def client_staging(spark: SparkSession, landing_dir: str, codes=None,
                   root: str | None = None) -> DataFrame:
    """One staging layer from every loaded account, stored as table ``client_staging``.

    Runs after every account import has finished.  The layer comes from the same parsed
    records as the account tables, in one pass whatever the number of accounts: each record
    is tagged with its client (the folder above its file) and account, columns are matched by
    exact header name and missing ones are NULL.

    The table stores its columns under ``stored_names``.  The returned frame gives each its own
    spelling back, so it may have both ``Email`` and ``email``; only headers that equal a tag
    (``client``, ``account_code``) keep their number.
    """
    root = root or run_dir(spark, "staging")
    parsed, _ = _load_accounts(spark, landing_dir, codes, root)
    loaded = parsed.verdicts.where("loads").select("account_code", "header")
    headers = [list(row["header"]) for row in loaded.orderBy("account_code").collect()]
    if not headers:
        raise ValueError("no account loaded, so there is no staging layer to build")
    cells = F.map_from_arrays("header", "fields")
    rows = parsed.records.where(F.col("record_no") > 0).join(loaded, "account_code")
    tags, names = ("client", "account_code"), union_columns(headers)
    stored = stored_names(names, tags)
    table = replace_table(
        rows.select(client_of(F.col("path")).alias("client"), "account_code",
                    *[cells.getItem(name).alias(column) for name, column in zip(names, stored)]),
        "client_staging", root)
    return table.toDF(*tags, *[column if name in tags else name for name, column in zip(names, stored)])


def freshness_report(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """When each account's latest file landed, and how many days before ``as_of`` (today)."""
    return landed_files.account_freshness(read_table(spark, base_dir, "landed_file"),
                                          report_date(spark, as_of))


# Reporting date 2026-07-01.
ACCOUNT_FILE_FRESHNESS_SQL = r"""
WITH named AS (SELECT landed_at, regexp_extract(path, '([^/]*)$', 1) AS name FROM landed_file),
     codes AS (SELECT DISTINCT regexp_extract(name, '^account_([A-Za-z0-9]+)_', 1) AS account_code
               FROM named WHERE regexp_matches(name, '^account_[A-Za-z0-9]+_'))
SELECT account_code, MAX(landed_at) AS last_landed_at,
       CAST(DATE '2026-07-01' - CAST(MAX(landed_at) AS DATE) AS BIGINT) AS days_since_landed
FROM codes JOIN named ON regexp_matches(name, 'account_' || account_code || '([^A-Za-z0-9]|$)')
GROUP BY account_code
"""
