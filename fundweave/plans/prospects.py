"""One typed prospect table from the all-text records of every client's account files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundweave.session import run_dir
from fundweave.sinks.tables import replace_table

TEXT_COLUMNS = ["prospect_id", "first_name", "last_name", "email", "phone", "street", "city", "state", "zip",
                "country", "giving_capacity", "notes"]
#: Typed columns with the only way their cells may be written.
TYPED_COLUMNS = {
    "wealth_score": ("int", r"^-?[0-9]+\z"),
    "last_gift_amount": ("decimal(18,2)", r"^-?[0-9]+(\.[0-9]{1,2})?\z"),
    "last_gift_date": ("date", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
}
COLUMNS = ["client", "account_code", *TEXT_COLUMNS[:-1], *TYPED_COLUMNS, "notes"]


def cell(column: str | None, trimmed: bool = False) -> Column:
    """A text cell; NULL if it is empty or 'NA', or if no file has the column."""
    if column is None:
        return F.lit(None).cast("string")
    value = F.trim(column) if trimmed else F.col(column)
    return F.when(~value.isin("", "NA"), value)


def typed_prospects(staged: DataFrame) -> DataFrame:
    """Each staged record with its cells typed, and ``reason``: the columns that don't fit.

    Whole scores, amounts with at most two decimals and real dates are taken in plain digits,
    with or without spaces around them.  All other columns stay text as written.  Columns are
    taken by their exact name, so ``Email`` is not ``email``.
    """
    places = {name: f"c{i}" for i, name in enumerate(staged.columns)}
    staged = staged.toDF(*[f"c{i}" for i in range(len(staged.columns))])
    texts = {name: cell(places.get(name), trimmed=name in TYPED_COLUMNS)
             for name in TEXT_COLUMNS + list(TYPED_COLUMNS)}
    values, faults = dict(texts), []
    for name, (kind, pattern) in TYPED_COLUMNS.items():
        values[name] = F.when(texts[name].rlike(pattern), texts[name].try_cast(kind))
        faults.append(F.when(texts[name].isNotNull() & values[name].isNull(), F.lit(name)))
    return staged.select(
        *[F.col(places[name]).alias(name) for name in COLUMNS[:2]], *[values[name].alias(name) for name in COLUMNS[2:]],
        F.nullif(F.concat_ws(", ", *faults), F.lit("")).alias("reason"),
        F.struct(*[texts[name].alias(name) for name in TYPED_COLUMNS]).alias("as_written"))


def build_prospects(staged: DataFrame, root: str | None = None) -> DataFrame:
    """Replace table ``prospect`` with the records that fit, and return it.

    The others go to table ``prospect_set_aside`` with the reason and the cells as written.
    """
    root = root or run_dir(staged.sparkSession, "prospects")
    typed = typed_prospects(staged)
    replace_table(typed.where("reason IS NOT NULL"), "prospect_set_aside", root)
    return replace_table(typed.where("reason IS NULL").select(*COLUMNS), "prospect", root)
