"""Student results: grading by percentage bands, top students and stored-table edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators.joins import band_join
from tessera.session import job_dir
from tessera.sources import sheets, store
from tessera.sources.tables import read_table

STUDENT_COLUMNS = ["student_id", "name", "percentage"]
BAND_COLUMNS = ["grade", "percentage_from", "percentage_to"]
ROSTER_TYPES = {"student_id": "bigint", "name": "string", "percentage": "double"}


def grade(students: DataFrame, bands: DataFrame) -> DataFrame:
    """Each student with every band containing its percentage, both ends inclusive."""
    return band_join(students, bands, "percentage", "percentage_from", "percentage_to")


def grade_students(spark: SparkSession, root: str) -> DataFrame:
    """Every (student, grade) whose band contains the student's percentage."""
    graded = grade(read_table(spark, root, "students"), read_table(spark, root, "grade_bands"))
    return graded.select(*STUDENT_COLUMNS, *BAND_COLUMNS)


def top_students(spark: SparkSession, root: str, threshold: float = 90.0) -> DataFrame:
    """Students strictly above ``threshold``; null percentages drop out."""
    return read_table(spark, root, "students").where(F.col("percentage") > threshold)


def student_select_where(spark: SparkSession, root: str, criteria: dict | None = None) -> DataFrame:
    """Stored student records matching every criterion (default: percentage = 90.0)."""
    criteria = {"percentage": 90.0} if criteria is None else criteria
    return store.select_where(read_table(spark, root, "students"), criteria)


def student_update_where(spark: SparkSession, root: str, criteria: dict | None = None,
                         values: dict | None = None) -> DataFrame:
    """The student table with matching records edited, written as a new version and read back."""
    criteria = {"percentage": 100.5} if criteria is None else criteria
    values = {"percentage": 100.0} if values is None else values
    edited = store.update_where(read_table(spark, root, "students"), criteria, values)
    version = job_dir(spark, "students-v")
    store.write_version(edited, version)
    return spark.read.parquet(version)


def student_delete_where(spark: SparkSession, root: str, criteria: dict | None = None) -> DataFrame:
    """The student table without matching records, written as a new version and read back."""
    criteria = {"percentage": -1.0} if criteria is None else criteria
    kept = store.delete_where(read_table(spark, root, "students"), criteria)
    version = job_dir(spark, "students-v")
    store.write_version(kept, version)
    return spark.read.parquet(version)


def roster_rows(cells: DataFrame) -> DataFrame:
    """Data rows of every roster sheet: book, sheet, row and the three student columns."""
    return sheets.sheet_rows(cells, "roster", ROSTER_TYPES)


def roster_grading_job(spark: SparkSession, root: str) -> DataFrame:
    """Grade every roster row of every workbook, write the graded rows and return them."""
    rows = roster_rows(read_table(spark, root, "sheet_cells"))
    graded = grade(rows, read_table(spark, root, "grade_bands")).select(
        "book", "sheet", "row_no", *STUDENT_COLUMNS, *BAND_COLUMNS)
    out = job_dir(spark, "graded-rosters")
    graded.write.parquet(out)
    return spark.read.parquet(out)


GRADE_STUDENTS_SQL = """
SELECT s.student_id, s.name, s.percentage, g.grade, g.percentage_from, g.percentage_to
FROM students s JOIN grade_bands g ON s.percentage >= g.percentage_from AND s.percentage <= g.percentage_to
"""

TOP_STUDENTS_SQL = "SELECT * FROM students WHERE percentage > 90"

STUDENT_SELECT_WHERE_SQL = "SELECT * FROM students WHERE percentage = 90.0"

STUDENT_UPDATE_WHERE_SQL = """
SELECT student_id, name, CASE WHEN percentage = 100.5 THEN 100.0 ELSE percentage END AS percentage FROM students
"""

STUDENT_DELETE_WHERE_SQL = "SELECT * FROM students WHERE percentage IS NULL OR percentage <> -1.0"

# Roster data rows typed from the cell table, then graded.
ROSTER_ROWS_SQL = r"""
WITH c AS (SELECT * FROM sheet_cells WHERE lower(sheet) = 'roster'),
names AS (SELECT book, sheet, col_no, trim(text) AS column_name FROM c WHERE row_no = 1),
types AS (SELECT book, sheet, col_no, text AS type_text FROM c WHERE row_no = 2),
d AS (SELECT c.*, t.type_text FROM c LEFT JOIN types t USING (book, sheet, col_no) WHERE c.row_no >= 3),
per_row AS (SELECT book, sheet, row_no, count(*) AS n,
                   count(*) FILTER (WHERE type_text IS NOT NULL AND text IS NOT DISTINCT FROM type_text) AS same
            FROM d GROUP BY ALL),
width AS (SELECT book, sheet, count(*) AS w FROM types GROUP BY ALL),
copies AS (SELECT book, sheet, row_no FROM per_row JOIN width USING (book, sheet) WHERE n = w AND same = n),
cells AS (SELECT d.*, n.column_name,
                 CASE WHEN d.kind IN ('blank', 'formula', 'error') THEN NULL ELSE d.text END AS v
          FROM d LEFT JOIN names n USING (book, sheet, col_no)
          WHERE NOT EXISTS (SELECT 1 FROM copies k WHERE k.book = d.book AND k.sheet = d.sheet
                                                     AND k.row_no = d.row_no)),
picked AS (SELECT book, sheet, row_no,
   arg_min(v, col_no) FILTER (WHERE column_name = 'student_id') AS sid,
   arg_min(v, col_no) FILTER (WHERE column_name = 'name') AS name,
   arg_min(v, col_no) FILTER (WHERE column_name = 'percentage') AS pct
   FROM cells GROUP BY ALL)
SELECT book, sheet, row_no,
  CASE WHEN regexp_full_match(trim(sid, E' \t\n\r\x0B\x0C'), '[+-]?[0-9]+(\.0*)?')
       THEN TRY_CAST(regexp_replace(trim(sid, E' \t\n\r\x0B\x0C'), '\.0*$', '') AS BIGINT) END AS student_id,
  name, TRY_CAST(pct AS DOUBLE) AS percentage
FROM picked
"""

ROSTER_GRADING_JOB_SQL = f"""
WITH r AS ({ROSTER_ROWS_SQL})
SELECT r.book, r.sheet, r.row_no, r.student_id, r.name, r.percentage, g.grade, g.percentage_from, g.percentage_to
FROM r JOIN grade_bands g ON r.percentage >= g.percentage_from AND r.percentage <= g.percentage_to
"""
