"""Student skills sheet jobs: the cleaning job, its inspection preview and level counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmine.operators import students
from docmine.sinks.database import database_for
from docmine.sources.tables import read_table

CLEAN_TABLE = "students_clean"


def _students(spark, d):
    return read_table(spark, d, "student_records")


def clean_student_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned student rows, replacing database table ``students_clean``."""
    clean = students.clean_table(_students(spark, tables_dir))
    db = database_for(spark)
    db.write(clean, CLEAN_TABLE, mode="overwrite")
    return db.read(CLEAN_TABLE)


def skill_level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned students per level of each skill."""
    return students.level_distribution(students.clean_table(_students(spark, tables_dir)))


def preview_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five student rows by id, as stored."""
    return students.preview(_students(spark, tables_dir), "student_id", 5)


_LEVEL = ("CASE lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) WHEN 'weak' THEN 1 "
          "WHEN 'average' THEN 2 WHEN 'strong' THEN 3 END")

CLEAN_STUDENT_TABLE_SQL = f"""
WITH t AS (
  SELECT DISTINCT student_id, full_name, age, year_of_study, major, preferred_domain, gpa,
         {_LEVEL.format(c='python')} AS python_level,
         {_LEVEL.format(c='sql')} AS sql_level,
         {_LEVEL.format(c='java')} AS java_level
  FROM student_records
)
SELECT * FROM t
WHERE student_id IS NOT NULL AND full_name IS NOT NULL AND age IS NOT NULL
  AND year_of_study IS NOT NULL AND major IS NOT NULL AND preferred_domain IS NOT NULL
  AND gpa IS NOT NULL AND NOT isnan(gpa)
  AND python_level IS NOT NULL AND sql_level IS NOT NULL AND java_level IS NOT NULL
"""

SKILL_LEVEL_DISTRIBUTION_SQL = f"""
WITH c AS ({CLEAN_STUDENT_TABLE_SQL})
SELECT 'Python' AS skill, python_level AS level, COUNT(*) AS n FROM c GROUP BY 2
UNION ALL SELECT 'SQL', sql_level, COUNT(*) FROM c GROUP BY 2
UNION ALL SELECT 'Java', java_level, COUNT(*) FROM c GROUP BY 2
"""

PREVIEW_STUDENTS_SQL = """
SELECT * FROM student_records
ORDER BY student_id ASC NULLS FIRST, full_name ASC NULLS FIRST, age ASC NULLS FIRST,
         year_of_study ASC NULLS FIRST, major ASC NULLS FIRST, python ASC NULLS FIRST,
         sql ASC NULLS FIRST, java ASC NULLS FIRST, preferred_domain ASC NULLS FIRST,
         gpa ASC NULLS FIRST
LIMIT 5
"""
