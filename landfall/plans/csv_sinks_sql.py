"""DuckDB reference queries for the plans in `csv_sinks`."""

from landfall.plans.shared_sql import hour_bucket_sql, trimmed

CSV_APPEND_SINK = " UNION ALL ".join(
    f"""SELECT 'landing/postgres/Professor/2024/01/01/{hour}/' AS path_key, professorid,
        {trimmed("firstname")} AS firstname, {trimmed("lastname")} AS lastname, experience,
        CAST({copies} AS BIGINT) AS copies FROM professor"""
    for hour, copies in ((14, 2), (15, 1))
)

SINGLE_FILE_SINK = """
SELECT 'landing/postgres/Student/2024/01/01/14/' AS path_key, CAST(1 AS BIGINT) AS n_files,
    'studentid,firstname,lastname,address,city,state,courseid' AS header_line,
    count(*) AS n_records, count(DISTINCT studentid) AS n_ids
FROM student
"""

# Expected counts for each backfilled partition, excluding file-level stats.
BACKFILL_FOLDER_COUNTS = f"""
SELECT 'landing/postgres/Student/' || {hour_bucket_sql("landed_at")} || '/' AS path_key, count(*) AS n_records,
    count(DISTINCT studentid) AS n_students
FROM student_history GROUP BY path_key
"""

CSV_LOSSLESS_ROUND_TRIP = "SELECT * FROM student_intake"

CSV_TYPED_ROUND_TRIP = "SELECT * FROM events"
