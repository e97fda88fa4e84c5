"""How likely donors are to give again, learned from their own past."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundweave.session import store_step

YEAR = 365
FEATURES = ["gifts", "recent_gifts", "years_since_last", "years_since_first"]


def giving_before(day: dt.date) -> list[Column]:
    """What is known of a donor on ``day``, and whether it gave in the year from then on."""
    date, age = F.lit(day), F.datediff(F.lit(day), "CloseDate")
    known = age > 0
    return [F.log1p(F.count_if(known)).alias("gifts"),
            F.log1p(F.count_if(known & (age <= YEAR))).alias("recent_gifts"),
            (F.datediff(date, F.max(F.when(known, F.col("CloseDate")))) / YEAR).alias("years_since_last"),
            (F.datediff(date, F.min(F.when(known, F.col("CloseDate")))) / YEAR).alias("years_since_first"),
            F.coalesce(F.bool_or((age <= 0) & (age > -YEAR)), F.lit(False)).alias("gave_again")]


def repeat_scores(gifts: DataFrame, cutoff: dt.date) -> DataFrame:
    """(contact_id, score, gave_again) per donor with a won gift before ``cutoff``.

    A logistic regression learns from the donors as they were a year before the cutoff who of
    them gave in the year that followed, and is then applied to the donors at the cutoff.
    Gifts from the cutoff on only decide ``gave_again``.  If no gift is older than a year,
    there is nothing to learn from and every score is 0.5.
    """
    won = gifts.where("IsWon AND ContactId IS NOT NULL").select(F.col("ContactId").alias("contact_id"), "CloseDate")

    def donors(day: dt.date) -> DataFrame:
        return won.groupBy("contact_id").agg(*giving_before(day)).where("gifts > 0")

    past = store_step(donors(cutoff - dt.timedelta(days=YEAR)), "past_donors")
    score = F.lit(0.5)
    if not past.isEmpty():
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            past.withColumn("label", F.col("gave_again").cast("double")))
        model = LogisticRegression(regParam=0.01).fit(vectors)
        # The model is applied as a plain expression.
        weighed = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)),
                      F.lit(float(model.intercept)))
        score = 1 / (1 + F.exp(-weighed))
    return donors(cutoff).select("contact_id", score.alias("score"), "gave_again")
