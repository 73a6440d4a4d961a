"""DuckDB reference queries for the plans in `extracts`."""

from landfall.college import PROFESSOR
from landfall.plans.shared_sql import (
    ACTIVE_CONTRACT_CTES,
    cells,
    ascii_lower_sql,
    hour_bucket_sql,
    parse_integer_sql,
)

COLUMN_LIST_PROJECTION = "SELECT city, studentid, courseid FROM student_history"

LATEST_CONTRACT_PROJECTION = f"""
WITH {ACTIVE_CONTRACT_CTES},
listed AS (
    SELECT table_name, unnest(names) AS column_name, unnest(range(1, len(names) + 1)) AS column_no FROM in_force
    WHERE {ascii_lower_sql("table_name")} = 'professor' AND list_has_all({PROFESSOR.columns}, names)
        AND list_unique(names) = len(names)
)
SELECT table_name, professorid, CAST(column_no AS INTEGER) AS column_no, column_name, value_text
FROM listed JOIN ({cells("professor", "professorid", tuple(PROFESSOR.columns))}) USING (column_name)
"""

CONFORM_TO_SCHEMA = f"""
SELECT intake_id, studentid AS "studentID", firstname, lastname, address, city, state,
    {parse_integer_sql("i.courseid")} AS "courseID", i.courseid IS NOT NULL AND {parse_integer_sql("i.courseid")} IS NULL AS cast_failed
FROM student_intake i
"""

EXTRACT_AUDIT = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
        (SELECT string_agg(lower(column_name), ',') FROM (DESCRIBE {name})) AS column_names FROM {name}"""
    for name in (
        "student",
        "professor",
        "course",
        "dummy",
        "student_intake",
        "student_history",
    )
)

PREVIEW_ROWS = "SELECT * FROM student ORDER BY studentid LIMIT 5"

HOUR_BUCKET_AND_STAMP = f"""
SELECT intake_id, {hour_bucket_sql("submitted_at")} AS hour_bucket, strftime(submitted_at, '%Y%m%d%H%M%S') AS compact_stamp
FROM student_intake
"""

EVENT_HOUR_BUCKETS = (
    f"SELECT event_id, {hour_bucket_sql('ts')} AS hour_bucket FROM events"
)

EVENT_STAMPS = "SELECT event_id, strftime(ts, '%Y%m%d%H%M%S') AS stamp FROM events"
