"""Team skills: reshape the wide sheets and answer the dashboard panels.

A sheet has a ``Skill`` column and then one integer column per person.  The proficiency
sheet becomes a *ladder*: a person at level p > 1 holds every rung 1..p, so counting held
ladder rows per skill gives the sum of levels and a roster at level n lists everyone at n
or above.  The ladder is a single ``explode`` -- a narrow transformation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKILL = "Skill"


def person_columns(wide: DataFrame, skill_column: str = SKILL) -> list[str]:
    """Every column after the skill column is a person."""
    return [c for c in wide.columns if c != skill_column]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unpivot_sheet(wide: DataFrame, value_name: str, skill_column: str = SKILL) -> DataFrame:
    """Wide to long: one row per sheet row and person column, NULL cells kept.

    Person columns that are not already integers are cast in one projection; the casts
    are sent as SQL expressions so a sheet with many people is planned in one call.
    """
    people = person_columns(wide, skill_column)
    types = dict(wide.dtypes)
    if skill_column != SKILL or any(types[p] != "int" for p in people):
        wide = wide.selectExpr(f"{quoted(skill_column)} AS {SKILL}",
                               *[f"CAST({quoted(p)} AS INT) AS {quoted(p)}" for p in people])
    return wide.unpivot([SKILL], [quoted(p) for p in people], "User", value_name)


def unpivot_proficiency(wide: DataFrame) -> DataFrame:
    return unpivot_sheet(wide, "Proficiency")


def unpivot_interest(wide: DataFrame) -> DataFrame:
    return unpivot_sheet(wide, "Flag")


def level_ladder(long: DataFrame) -> DataFrame:
    """A row at level p > 1 becomes rows at levels 1..p; every other row stays as it is.

    Level 0, negatives and NULL stay as one row (``sequence(1, 0)`` would count down, so
    only p > 1 is expanded).  Expanded rows are not expanded again.
    """
    level = F.col("Proficiency")
    rungs = F.when(level > 1, F.sequence(F.lit(1), level)).otherwise(F.array(level))
    return long.select(SKILL, "User", F.explode(rungs).alias("Proficiency"))


def held_skills(ladder: DataFrame) -> DataFrame:
    return ladder.where(F.col("Proficiency") >= 1)


def wanted_skills(interest: DataFrame) -> DataFrame:
    return interest.where(F.col("Flag") == 1)


def user_profile(ladder: DataFrame, user: str) -> DataFrame:
    """One person's held ladder rows; the name is matched exactly."""
    return held_skills(ladder.where(F.col("User") == F.lit(user)))


def skill_roster(ladder: DataFrame, skill: str, level: int) -> DataFrame:
    """People on one rung of one skill, each with weight 1."""
    return (ladder.where((F.col(SKILL) == F.lit(skill)) & (F.col("Proficiency") == F.lit(level)))
            .withColumn("Value", F.lit(1)))


def skill_rosters(ladder: DataFrame, skill: str, levels=(1, 2, 3, 4)) -> DataFrame:
    """The rosters of several rungs together, computed in one scan of the ladder."""
    return (ladder.where((F.col(SKILL) == F.lit(skill)) & F.col("Proficiency").isin(list(levels)))
            .withColumn("Value", F.lit(1)))


def list_users(spark, wide: DataFrame, skill_column: str = SKILL) -> DataFrame:
    """The people in a sheet, from its header, with their position among person columns."""
    people = person_columns(wide, skill_column)
    return spark.createDataFrame([(p, i) for i, p in enumerate(people, start=1)],
                                 "User string, ordinal int")


def list_skills(wide: DataFrame, skill_column: str = SKILL) -> DataFrame:
    """The skill column as written: not deduplicated, trimmed or recased."""
    return wide.select(F.col(skill_column).alias(SKILL))


def skill_supply(ladder: DataFrame) -> DataFrame:
    """Held ladder rows per skill, which equals the sum of its positive levels."""
    return held_skills(ladder).groupBy(SKILL).agg(F.count(F.lit(1)).alias("Value"))


def skill_supply_from_sheet(long: DataFrame) -> DataFrame:
    """The same numbers as :func:`skill_supply`, without materialising the ladder."""
    level = F.col("Proficiency")
    return (long.where(level >= 1).groupBy(SKILL)
            .agg(F.sum(level).cast("bigint").alias("Value")))


def skill_demand(interest: DataFrame) -> DataFrame:
    """Cells flagged exactly 1 per skill; repeated sheet rows count again."""
    return wanted_skills(interest).groupBy(SKILL).agg(F.count(F.lit(1)).alias("Value"))


def skill_supply_demand(supply: DataFrame, demand: DataFrame) -> DataFrame:
    """Supply beside demand for every skill held or wanted; a missing side is 0."""
    return (supply.withColumnRenamed("Value", "supply")
            .join(demand.withColumnRenamed("Value", "demand"), SKILL, "full")
            .select(SKILL,
                    F.coalesce(F.col("supply"), F.lit(0)).cast("bigint").alias("supply"),
                    F.coalesce(F.col("demand"), F.lit(0)).cast("bigint").alias("demand")))


def mentor_matches(proficiency: DataFrame, interest: DataFrame) -> DataFrame:
    """One row per skill, learner and mentor whose level is above the learner's.

    Both inputs are long rows (Skill, User, Proficiency or Flag).  Rows of the same skill
    count together; a missing, blank or negative level is 0.
    """
    levels = (proficiency.where(F.col("Proficiency") >= 1).groupBy("Skill", "User")
              .agg(F.max("Proficiency").alias("level")))
    learners = (interest.where(F.col("Flag") == 1).select("Skill", F.col("User").alias("learner")).distinct()
                .join(levels.select("Skill", F.col("User").alias("learner"), F.col("level").alias("own")),
                      ["Skill", "learner"], "left")
                .select("Skill", "learner", F.coalesce("own", F.lit(0)).alias("learner_level")))
    mentors = levels.select("Skill", F.col("User").alias("mentor"), F.col("level").alias("mentor_level"))
    return learners.join(mentors, "Skill").where("mentor_level > learner_level").select(
        "Skill", "learner", "mentor", "learner_level", "mentor_level")
