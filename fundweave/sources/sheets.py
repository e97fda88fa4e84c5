"""Read a wide skill sheet exported as CSV: a ``Skill`` column, then one column per person.

The people are whatever columns the header holds, so a new person needs no code change.
Cells are read as text and cast to integers by name; a cell that is not an integer fails
the read (ANSI casts), and a blank cell is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHEET_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "mode": "FAILFAST",
                 "inferSchema": "false", "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false"}


def read_sheet(spark: SparkSession, path: str, skill_column: str = "Skill") -> DataFrame:
    text = spark.read.options(**SHEET_OPTIONS).csv(path)
    if skill_column not in text.columns:
        raise ValueError(f"sheet at {path} has no {skill_column} column")
    return text.select(F.col(f"`{skill_column}`").alias(skill_column),
                       *[F.col(f"`{c}`").cast("int").alias(c)
                         for c in text.columns if c != skill_column])


def write_sheet(sheet: DataFrame, path: str) -> None:
    """Write a sheet as CSV that :func:`read_sheet` reads back unchanged."""
    (sheet.write.options(header="true", escape='"', ignoreLeadingWhiteSpace="false",
                         ignoreTrailingWhiteSpace="false")
     .mode("errorifexists").csv(path))
