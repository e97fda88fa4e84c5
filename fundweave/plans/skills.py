"""Skills dashboard jobs over the proficiency and interest sheets.

``SkillBoard`` describes both sheets and the ladder that every panel starts from.  Nothing is
cached: a panel reads only the sheet columns it needs, and always the sheet as it is now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundweave.operators import skills as ops
from fundweave.sources.tables import read_table, table_path

ROSTER_LEVELS = (1, 2, 3, 4)


class SkillBoard:
    """Both sheets and the shared ladder of one dashboard session."""

    def __init__(self, spark: SparkSession, base_dir: str,
                 proficiency_table: str = "skill_level", interest_table: str = "skill_interest"):
        self.spark = spark
        for table in (proficiency_table, interest_table):
            spark.catalog.refreshByPath(table_path(base_dir, table))
        self.proficiency_sheet = read_table(spark, base_dir, proficiency_table)
        self.interest_sheet = read_table(spark, base_dir, interest_table)
        self.proficiency = ops.unpivot_proficiency(self.proficiency_sheet)
        self.interest = ops.unpivot_interest(self.interest_sheet)
        self.ladder = ops.level_ladder(self.proficiency)

    def profile(self, user: str) -> DataFrame:
        return ops.user_profile(self.ladder, user)

    def rosters(self, skill: str, levels=ROSTER_LEVELS) -> DataFrame:
        return ops.skill_rosters(self.ladder, skill, levels)

    def supply(self) -> DataFrame:
        return ops.skill_supply(self.ladder)

    def demand(self) -> DataFrame:
        return ops.skill_demand(self.interest)

    def supply_demand(self) -> DataFrame:
        return ops.skill_supply_demand(self.supply(), self.demand())

    def users(self) -> DataFrame:
        return ops.list_users(self.spark, self.proficiency_sheet)

    def skills(self) -> DataFrame:
        return ops.list_skills(self.proficiency_sheet)


def proficiency_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The proficiency sheet as (Skill, User, Proficiency) rows."""
    return ops.unpivot_proficiency(read_table(spark, base_dir, "skill_level"))


def interest_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wish-to-learn sheet as (Skill, User, Flag) rows."""
    return ops.unpivot_interest(read_table(spark, base_dir, "skill_interest"))


def ladder_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The level ladder: every rung up to each person's level."""
    return SkillBoard(spark, base_dir).ladder


def profile_panel(spark: SparkSession, base_dir: str, user: str) -> DataFrame:
    """One person's held ladder rows."""
    return SkillBoard(spark, base_dir).profile(user)


def roster_panels(spark: SparkSession, base_dir: str, skill: str) -> DataFrame:
    """The people on rungs 1 to 4 of one skill, each with weight 1."""
    return SkillBoard(spark, base_dir).rosters(skill)


def user_selector(spark: SparkSession, base_dir: str) -> DataFrame:
    """The people in the proficiency sheet, with their column position."""
    return SkillBoard(spark, base_dir).users()


def skill_selector(spark: SparkSession, base_dir: str) -> DataFrame:
    """The skill column of the proficiency sheet, as written."""
    return SkillBoard(spark, base_dir).skills()


def supply_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held ladder rows per skill (the sum of levels)."""
    return SkillBoard(spark, base_dir).supply()


def demand_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wishes to learn per skill (cells flagged exactly 1)."""
    return SkillBoard(spark, base_dir).demand()


def supply_demand_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supply beside demand for every skill held or wanted."""
    return SkillBoard(spark, base_dir).supply_demand()


def supply_from_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skill supply as the sum of positive levels, without expanding the ladder."""
    return ops.skill_supply_from_sheet(proficiency_rows(spark, base_dir))


def mentor_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everyone who wants to learn a skill, with each colleague who knows it better."""
    return ops.mentor_matches(proficiency_rows(spark, base_dir), interest_rows(spark, base_dir))
