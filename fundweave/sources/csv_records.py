"""Strict parsing of comma-separated files into text records.

Rules: the first record is the header; double-quote quoting with doubled quotes; quoted
cells may span lines and keep their line breaks exactly (LF or CRLF); records end with LF
or CRLF; a leading byte-order mark is dropped; no footer; blank lines are not records;
cells stay text and empty cells become NULL.  A header that repeats a name, or a record
whose field count differs from its header's, is flagged, not dropped, so callers decide whether the file or account fails.

Spark's CSV source was probed for this and falls short in one place that matters here:
with line-ending detection on it rewrites a quoted CRLF to LF, and with an explicit
separator it leaves a stray CR on CRLF headers and last cells, so files of one account
with different line endings cannot be checked against one header.  Parsing therefore
runs per file inside ``mapInPandas`` with the standard ``csv`` module; Spark still lists,
distributes and shuffles the files, and every later step is DataFrame code.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's parse functions with the task, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = ("path string, record_no bigint, fields array<string>, "
                 "well_formed boolean, error string")
#: Parsed records of a file that a task holds before it hands them on.
RECORDS_AT_ONCE = 10_000


def decode_body(body) -> str:
    if isinstance(body, (bytes, bytearray, memoryview)):
        return bytes(body).decode("utf-8-sig")
    text = str(body)
    return text[1:] if text.startswith("﻿") else text


def parse_body(path: str, body) -> Iterator[tuple]:
    """Rows of (path, record_no, fields, well_formed, error); record 0 is the header.

    A file that can't be read to its end gives its records up to there, then one with the error.
    """
    header, number = [], 0
    try:
        for row in filter(None, csv.reader(io.StringIO(decode_body(body), newline=""), delimiter=",",
                                           quotechar='"', doublequote=True, strict=True)):
            if number == 0:
                header = row
                if len(set(header)) != len(header):
                    yield path, 0, header, False, "header repeats a column name"
                    return
                yield path, 0, header, True, None
            else:
                ok = len(row) == len(header)
                yield (path, number, [c if c != "" else None for c in row], ok,
                       None if ok else f"record {number} has {len(row)} fields, header has {len(header)}")
            number += 1
        if number == 0:
            yield path, 0, [], True, None
    except (UnicodeDecodeError, csv.Error) as exc:
        yield path, number, [], False, f"unreadable: {exc}"


def parse_batches(batches, path_column: str, body_column: str):
    csv.field_size_limit(sys.maxsize)
    for pdf in batches:
        for path, body in zip(pdf[path_column], pdf[body_column]):
            rows = parse_body(path, body)
            while part := list(islice(rows, RECORDS_AT_ONCE)):
                yield pd.DataFrame(part, columns=["path", "record_no", "fields", "well_formed", "error"])


def parse_files(files: DataFrame, path_column: str = "path", body_column: str = "body") -> DataFrame:
    """Parse one file body per input row into header and record rows (see RECORD_SCHEMA)."""
    inputs = files.select(F.col(path_column).alias("path"), F.col(body_column).alias("body"))
    return inputs.mapInPandas(lambda it: parse_batches(it, "path", "body"), RECORD_SCHEMA)


def file_summary(records: DataFrame, keys: tuple[str, ...] = ("path",)) -> DataFrame:
    """Per file: header, record count and malformed record count."""
    return (records.groupBy(*keys)
            .agg(F.max(F.when(F.col("record_no") == 0, F.col("fields"))).alias("header"),
                 F.count(F.when(F.col("record_no") > 0, 1)).alias("row_count"),
                 F.count(F.when(~F.col("well_formed"), 1)).alias("bad_records"),
                 F.first(F.col("error"), ignorenulls=True).alias("error")))
