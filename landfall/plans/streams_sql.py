"""DuckDB reference queries for the output of the plans in `streams` after all input is processed."""

from landfall.plans.shared_sql import (
    VALIDATED_INTAKE_CTES,
    LANDING_CTES,
    hour_bucket_sql,
)

STREAM_INTAKE_UPSERT = f"WITH {VALIDATED_INTAKE_CTES} SELECT * FROM winners"

STREAM_CONSTRAINT_MONITOR = f"""
WITH {VALIDATED_INTAKE_CTES}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_rows,
    count(*) FILTER (contains(reasons, 'not_null')) AS n_null,
    count(*) FILTER (contains(reasons, 'max_length')) AS n_too_long,
    count(*) FILTER (contains(reasons, 'type') OR contains(reasons, 'foreign_key')) AS n_bad_course,
    count(*) FILTER (received_at > submitted_at + INTERVAL 1 HOUR) AS n_late
FROM judged GROUP BY hour_start
"""

STREAM_HOURLY_LANDING = f"""
SELECT 'landing/postgres/StudentIntake/' || {hour_bucket_sql("received_at")} || '/' AS path_key,
    count(DISTINCT intake_id) AS n_records, min(intake_id) AS min_intake_id, max(intake_id) AS max_intake_id,
    count(DISTINCT studentid) AS n_students
FROM student_intake GROUP BY path_key
"""

STREAM_LANDING_INGEST = f"""
WITH {LANDING_CTES}
SELECT object_key, f.site, f.snapshot_hour, count(record_no) - count(fault) AS n_loaded, count(fault) AS n_quarantined,
    count(DISTINCT studentid) FILTER (fault IS NULL) AS n_students
FROM files f LEFT JOIN records USING (object_key) WHERE f.table_name = 'Student' GROUP BY ALL
"""

STREAM_LATEST_SNAPSHOT = f"""
WITH {LANDING_CTES}
SELECT site, snapshot_hour, record_no, professorid, firstname, lastname, experience
FROM newest_good WHERE table_name = 'Professor'
"""

STREAM_EXTRACT_FILE_MATCH = f"""
WITH {LANDING_CTES}
SELECT log_id, path_key, count(object_key) AS n_matches,
    first(object_key ORDER BY abs(epoch_us(last_modified) - epoch_us(finished_at)), object_key) AS object_key
FROM (SELECT DISTINCT * FROM extract_log WHERE path_key IS NOT NULL AND finished_at IS NOT NULL)
LEFT JOIN files ON folder = path_key
    AND last_modified BETWEEN finished_at - INTERVAL 5 MINUTE AND finished_at + INTERVAL 5 MINUTE
GROUP BY log_id, path_key
"""

STREAM_OVERDUE_ALERTS = f"""
WITH {LANDING_CTES},
arrivals AS (
    SELECT site, table_name, hour_start, min(last_modified) AS arrived_at FROM files
    WHERE table_name IN ('Student', 'Professor') GROUP BY ALL
),
feeds AS (
    SELECT site, table_name,
        greatest(first(hour_start ORDER BY arrived_at, hour_start), TIMESTAMP '2023-12-31 19:00:00') AS first_hour, (
            SELECT date_trunc('millisecond', max(least(last_modified, hour_start + INTERVAL 2 HOUR))) FROM files
            WHERE table_name IN ('Student', 'Professor') AND last_modified <= TIMESTAMP '2024-01-01 14:00:00'
        ) AS clock
    FROM arrivals GROUP BY site, table_name
),
expected AS (SELECT *, unnest(generate_series(first_hour, clock, INTERVAL 1 HOUR)) AS hour_start FROM feeds)
SELECT site, table_name, {hour_bucket_sql("hour_start")} AS snapshot_hour, hour_start + INTERVAL 75 MINUTE AS due_at,
    arrived_at AS cleared_at, arrived_at IS NULL AS is_open
FROM expected LEFT JOIN arrivals USING (site, table_name, hour_start)
WHERE due_at < clock AND (arrived_at IS NULL OR arrived_at > due_at)
"""
