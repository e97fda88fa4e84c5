"""Plain-SQL statements of the skills jobs over the raw sheets ``skill_level`` and
``skill_interest``, used by the tests as an independent statement of each result.
The panel selection is user 'e_veviova' and skill 'SQL'.
"""

PROFICIENCY_LONG = """
SELECT Skill, "User", Proficiency
FROM skill_level UNPIVOT INCLUDE NULLS (Proficiency FOR "User" IN (COLUMNS(* EXCLUDE (Skill))))
"""

INTEREST_LONG = """
SELECT Skill, "User", Flag
FROM skill_interest UNPIVOT INCLUDE NULLS (Flag FOR "User" IN (COLUMNS(* EXCLUDE (Skill))))
"""

LEVEL_LADDER = f"""
SELECT Skill, "User",
       CAST(unnest(CASE WHEN Proficiency > 1 THEN range(1, Proficiency + 1)
                        ELSE [Proficiency] END) AS INTEGER) AS Proficiency
FROM ({PROFICIENCY_LONG})
"""

USER_PROFILE = f"""
SELECT * FROM ({LEVEL_LADDER}) WHERE "User" = 'e_veviova' AND Proficiency >= 1
"""

SKILL_ROSTER = f"""
SELECT *, 1 AS Value FROM ({LEVEL_LADDER})
WHERE Skill = 'SQL' AND Proficiency IN (1, 2, 3, 4)
"""

LIST_USERS = """
SELECT column_name AS "User", CAST(ordinal_position - 1 AS INTEGER) AS ordinal
FROM information_schema.columns
WHERE table_name = 'skill_level' AND ordinal_position > 1
"""

LIST_SKILLS = "SELECT Skill FROM skill_level"

SKILL_SUPPLY = f"""
SELECT Skill, COUNT(*) AS Value FROM ({LEVEL_LADDER}) WHERE Proficiency >= 1 GROUP BY Skill
"""

SKILL_DEMAND = f"""
SELECT Skill, COUNT(*) AS Value FROM ({INTEREST_LONG}) WHERE Flag = 1 GROUP BY Skill
"""

SKILL_SUPPLY_DEMAND = f"""
SELECT COALESCE(s.Skill, d.Skill) AS Skill, COALESCE(s.Value, 0) AS supply,
       COALESCE(d.Value, 0) AS demand
FROM ({SKILL_SUPPLY}) s FULL OUTER JOIN ({SKILL_DEMAND}) d ON s.Skill = d.Skill
"""

SKILL_SUPPLY_FROM_SHEET = f"""
SELECT Skill, CAST(SUM(Proficiency) AS BIGINT) AS Value FROM ({PROFICIENCY_LONG})
WHERE Proficiency >= 1 GROUP BY Skill
"""

MENTOR_MATCHES = f"""
WITH levels AS (SELECT Skill, "User" AS person, MAX(Proficiency) AS level
                FROM ({PROFICIENCY_LONG}) GROUP BY ALL),
     wishes AS (SELECT DISTINCT Skill, "User" AS learner FROM ({INTEREST_LONG}) WHERE Flag = 1)
SELECT w.Skill, w.learner, m.person AS mentor,
       GREATEST(COALESCE(own.level, 0), 0) AS learner_level, m.level AS mentor_level
FROM wishes w LEFT JOIN levels own ON own.Skill = w.Skill AND own.person = w.learner
JOIN levels m ON m.Skill = w.Skill AND m.level > GREATEST(COALESCE(own.level, 0), 0)
"""
