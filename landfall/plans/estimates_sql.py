"""DuckDB reference queries for the plans in `estimates`, with exact baselines for the approximate plans."""

from itertools import combinations

from landfall.college import COURSE, PROFESSOR, STUDENT
from landfall.plans.shared_sql import ATTRIBUTES, LANDING_CTES, SNAPSHOT_CTES, cells

_KEYED_TABLES = {
    "student": STUDENT.columns,
    "professor": PROFESSOR.columns,
    "course": COURSE.columns,
    "student_history": [*STUDENT.columns, "landed_at"],
}
_DISTINCT_ROWS_CTES = ", ".join(
    f"distinct_{t} AS MATERIALIZED (SELECT DISTINCT * FROM {t})" for t in _KEYED_TABLES
)
_UNIQUE_SETS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {list(names)} AS names
        WHERE NOT EXISTS (SELECT 1 FROM distinct_{table} GROUP BY {", ".join(names)} HAVING count(*) > 1)"""
    for table, columns in _KEYED_TABLES.items()
    for size in (1, 2, 3)
    for names in combinations(columns, size)
)

DISCOVER_UNIQUE_KEYS = f"""
WITH {_DISTINCT_ROWS_CTES}, unique_sets AS MATERIALIZED ({_UNIQUE_SETS})
SELECT table_name, array_to_string(names, ',') AS key_columns, CAST(len(names) AS INTEGER) AS n_columns
FROM unique_sets u WHERE NOT EXISTS (
    SELECT 1 FROM unique_sets smaller
    WHERE smaller.table_name = u.table_name AND smaller.names <> u.names AND list_has_all(u.names, smaller.names)
)
"""

SNAPSHOT_GROWTH_FORECAST = f"""
WITH {LANDING_CTES}
SELECT site, table_name, count(*) AS n_points, regr_slope(n_records, x) AS rows_per_hour,
    regr_intercept(n_records, x) AS forecast_rows
FROM (SELECT *, date_diff('hour', TIMESTAMP '2024-01-02 00:00:00', hour_start) AS x FROM files WHERE n_records > 0)
GROUP BY site, table_name HAVING count(DISTINCT x) >= 3
"""

EXTRACT_DURATION_MODEL = """
WITH timed AS (
    SELECT DISTINCT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS actual_seconds,
        started_at < TIMESTAMP '2024-01-01 00:00:00' AS is_training
    FROM extract_log WHERE path_key IS NOT NULL AND source_count IS NOT NULL AND finished_at >= started_at
),
lines AS (
    SELECT table_name, avg(source_count) AS mean_count, avg(actual_seconds) AS mean_seconds,
        CASE WHEN min(source_count) < max(source_count) THEN regr_slope(actual_seconds, source_count)
            ELSE 0 END AS slope
    FROM timed WHERE is_training GROUP BY table_name
)
SELECT log_id, actual_seconds, greatest(CAST(printf('%.9e', mean_seconds - slope * mean_count) AS DOUBLE)
        + CAST(printf('%.9e', slope) AS DOUBLE) * source_count, 0) AS predicted_seconds,
    actual_seconds > 2 * predicted_seconds AS is_slow
FROM timed JOIN lines USING (table_name) WHERE NOT is_training
"""

STUDENT_STATE_IMPUTATION = """
WITH training AS (SELECT * FROM student WHERE state <> '' AND studentid % 5 <> 0),
by_city AS (
    SELECT city, state AS commonest FROM training GROUP BY city, state
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, state) = 1
)
SELECT studentid, CASE WHEN state <> '' THEN 'held_out' ELSE 'missing' END AS row_kind,
    coalesce(commonest, (SELECT t.state FROM training t GROUP BY t.state ORDER BY count(*) DESC, t.state LIMIT 1))
        AS predicted_state
FROM (SELECT * FROM student ANTI JOIN training USING (studentid)) LEFT JOIN by_city USING (city)
"""

EXACT_CARDINALITIES = f"""
SELECT period, column_name, count(DISTINCT value_text) AS n_distinct FROM (
    SELECT *, unnest([strftime(landed_at, '%Y/%m/%d'), 'all']) AS period
    FROM ({cells("student_history", "landed_at", ("studentid", *ATTRIBUTES))})
) GROUP BY period, column_name
"""

EXACT_VALUE_COUNTS = f"""
SELECT column_name, value_text, count(*) AS n_rows FROM ({cells("student_history", "landed_at", ATTRIBUTES[1:])})
WHERE value_text IS NOT NULL GROUP BY column_name, value_text
"""

EXACT_SIMILARITIES = f"""
WITH {SNAPSHOT_CTES},
sizes AS (SELECT landed_at, count(*) AS size FROM snapshots GROUP BY landed_at),
shared AS (
    SELECT a.landed_at AS earlier_at, b.landed_at AS later_at, count(*) AS in_both
    FROM snapshots a JOIN snapshots b ON a.studentid = b.studentid
        AND {" AND ".join(f"a.{name} IS NOT DISTINCT FROM b.{name}" for name in ATTRIBUTES)}
    GROUP BY ALL
)
SELECT a.landed_at AS earlier_at, b.landed_at AS later_at,
    coalesce(in_both / (a.size + b.size - in_both), 0) AS similarity
FROM sizes a JOIN sizes b ON a.landed_at < b.landed_at
LEFT JOIN shared s ON s.earlier_at = a.landed_at AND s.later_at = b.landed_at
"""
