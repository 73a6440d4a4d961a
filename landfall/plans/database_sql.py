"""DuckDB reference queries for the plans in `database`."""

from landfall.college import SOURCE_TABLES
from landfall.plans.shared_sql import ATTRIBUTES, cells, trimmed

JDBC_TABLE_LOAD = " UNION ALL ".join(
    cells(
        t.name,
        f"'{t.name.lower()}' AS table_name, {t.key} AS row_id",
        tuple(t.attributes),
    )
    for t in SOURCE_TABLES
)

JDBC_SCAN = "SELECT * FROM student_intake"

JDBC_EXPRESSION_SCAN = """
SELECT professorid, concat_ws(' ', firstname, lastname) AS full_name, coalesce(experience, 0) AS experience_years
FROM professor
"""

FOLD_COLUMN_NAMES = "SELECT professorid, firstname, lastname, experience FROM professor"

JDBC_TABLE_APPEND = "SELECT DISTINCT * FROM student_intake"

SNAPSHOT_DATABASE_ROUND_TRIP = f"""
SELECT studentid, {", ".join(f"{trimmed(name)} AS {name}" for name in ATTRIBUTES[:-1])}, courseid,
    '2024/01/01/14' AS snapshot_hour
FROM student
"""
