"""DuckDB reference queries for the plans in `loads`."""

from landfall.plans.shared_sql import (
    ATTRIBUTE_LIST,
    ATTRIBUTES,
    HAS_NULL,
    VALIDATED_INTAKE_CTES,
    STUDENT_COLUMN_LIST,
    EXCEEDS_MAX_LENGTH,
)

_REQUIRED_COLUMNS = ("studentid", "firstname", "address", "city", "courseid")
_MAX_LENGTHS = {
    "firstname": 25,
    "lastname": 25,
    "address": 500,
    "city": 50,
    "state": 50,
}

CHECK_NOT_NULL = f"""
SELECT DISTINCT intake_id, studentid,
    concat_ws(',', {", ".join(f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in _REQUIRED_COLUMNS)}) AS null_columns
FROM student_intake WHERE {HAS_NULL}
"""

CHECK_MAX_LENGTH = " UNION ".join(
    f"""SELECT intake_id, '{name}' AS column_name, length({name}) AS n_chars, CAST({max_length} AS BIGINT) AS max_chars
        FROM student_intake WHERE length({name}) > {max_length}"""
    for name, max_length in _MAX_LENGTHS.items()
)

CHECK_PRIMARY_KEY = f"""
SELECT studentid, CASE WHEN studentid IS NULL THEN 'null_key' ELSE 'repeated' END AS violation, count(*) AS n_rows,
    count(DISTINCT intake_id) AS n_submissions, count(DISTINCT [{ATTRIBUTE_LIST}]) AS n_variants
FROM student_intake GROUP BY studentid HAVING studentid IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEY = """
SELECT DISTINCT studentid, landed_at, courseid FROM student_history
WHERE courseid IS NOT NULL AND courseid NOT IN (SELECT courseid FROM course)
"""

SNAPSHOT_QUALITY_GATE = f"""
SELECT landed_at, count(*) AS n_rows, count(*) FILTER {HAS_NULL} AS n_null, count(*) FILTER ({EXCEEDS_MAX_LENGTH}) AS n_too_long,
    count(courseid) FILTER (courseid NOT IN (SELECT courseid FROM course)) AS n_orphans,
    count(DISTINCT studentid) FILTER (copies > 1) AS n_repeated_keys,
    count(*) FILTER ({HAS_NULL} OR {EXCEEDS_MAX_LENGTH} OR copies > 1 OR courseid NOT IN (SELECT courseid FROM course)) = 0
        AS published
FROM (SELECT *, count(*) OVER (PARTITION BY landed_at, studentid) AS copies FROM student_history) GROUP BY landed_at
"""

INTAKE_VALIDATED_LOAD = f"""
WITH {VALIDATED_INTAKE_CTES}
SELECT intake_id, studentid, CASE WHEN reasons IS NULL THEN 'accepted' ELSE 'quarantined' END AS status, reasons
FROM judged
"""

INTAKE_BATCH_LOAD = f"""
WITH {VALIDATED_INTAKE_CTES}
SELECT batch_id, count(*) AS n_rows, count(reasons) AS n_invalid,
    count(DISTINCT studentid) FILTER (copies > 1) AS n_repeated_keys, n_invalid + n_repeated_keys = 0 AS accepted,
    CASE WHEN accepted THEN n_rows ELSE 0 END AS n_stored
FROM (SELECT *, count(*) OVER (PARTITION BY batch_id, studentid) AS copies FROM judged) GROUP BY batch_id
"""

INTAKE_UPSERT = f"""
WITH {VALIDATED_INTAKE_CTES}
SELECT {STUDENT_COLUMN_LIST}, 'unchanged' AS action FROM student ANTI JOIN winners USING (studentid)
UNION ALL
SELECT w.* EXCLUDE (intake_id, submitted_at), CASE WHEN s.studentid IS NULL THEN 'inserted'
    WHEN {" OR ".join(f"w.{name} IS DISTINCT FROM s.{name}" for name in ATTRIBUTES)} THEN 'updated' ELSE 'unchanged' END
FROM winners w LEFT JOIN student s ON s.studentid = w.studentid
"""
