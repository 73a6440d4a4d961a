"""DuckDB SQL equivalents of the plans in `zone`."""

from landfall.college import SOURCE_TABLES
from landfall.plans.shared_sql import (
    ATTRIBUTES,
    FILE_ORDER,
    HAS_NULL,
    ACTIVE_CONTRACT_CTES,
    LANDING_CTES,
    NEWEST_FIRST,
    STUDENT_COLUMN_LIST,
    EXCEEDS_MAX_LENGTH,
    ascii_lower_sql,
    hour_bucket_sql,
    parse_integer_sql,
    trimmed,
)

CSV_SCHEMA_SCAN = f"""
WITH {LANDING_CTES}
SELECT object_key, record_no, {parse_integer_sql("fields[1]")} AS studentid, fields[2] AS firstname, fields[3] AS lastname,
    fields[4] AS address, fields[5] AS city, fields[6] AS state, {parse_integer_sql("fields[7]")} AS courseid,
    header IS NOT DISTINCT FROM {["studentid", *ATTRIBUTES]} AS header_matches
FROM split WHERE table_name = 'Student'
"""

LANDING_HISTORY_SCAN = f"""
WITH {LANDING_CTES}
SELECT object_key, record_no, site, snapshot_hour, {STUDENT_COLUMN_LIST} FROM records
WHERE table_name = 'Student' AND fault IS NULL
"""

LANDING_PERIOD_SCAN = f"""
WITH {LANDING_CTES}
SELECT period, f.site, count(DISTINCT f.snapshot_hour) AS n_hours, count(DISTINCT f.object_key) AS n_files,
    count(record_no) AS n_records, count(DISTINCT professorid) FILTER (fault IS NULL) AS n_professors
FROM files f LEFT JOIN records USING (object_key)
JOIN (SELECT unnest(['2023', '2023/12', '2024/01/01', '2023/12/31/20']) AS period)
    ON starts_with(f.snapshot_hour, period)
WHERE f.table_name = 'Professor' GROUP BY period, f.site
"""

LANDING_MALFORMED_RECORDS = f"""
WITH {LANDING_CTES} SELECT object_key, record_no, fault AS reason, record_text FROM records WHERE fault IS NOT NULL
"""

LANDING_HEADER_DRIFT = f"""
WITH {LANDING_CTES}, {ACTIVE_CONTRACT_CTES},
lists AS (
    SELECT table_name, list(list_filter(coalesce(names, []), lambda n: n <> '') ORDER BY entry_id DESC) AS listed
    FROM entries GROUP BY table_name
),
compared AS (
    SELECT object_key, listed, listed[1] AS wanted,
        list_filter(list_transform(header, lambda n: trim(n, ' ')), lambda n: n <> '') AS found
    FROM files LEFT JOIN lists USING (table_name)
)
SELECT object_key,
    CASE WHEN found IS NULL THEN 'no_header' WHEN listed IS NULL THEN 'no_contract' WHEN found = wanted THEN 'current'
        WHEN list_contains(listed, found) THEN 'other_entry' ELSE 'unknown' END AS status,
    CASE WHEN status NOT LIKE 'no_%' THEN coalesce(array_to_string(list_sort(list_distinct(
        list_filter(wanted, lambda n: NOT list_contains(found, n)))), ','), '') END AS missing_columns,
    CASE WHEN status NOT LIKE 'no_%' THEN coalesce(array_to_string(list_sort(list_distinct(
        list_filter(found, lambda n: NOT list_contains(wanted, n)))), ','), '') END AS extra_columns
FROM compared
"""

LANDING_CONTRACT_CHECK = f"""
WITH {LANDING_CTES}, {ACTIVE_CONTRACT_CTES},
declared AS (
    SELECT table_name, unnest(schema_fields) AS field, unnest(range(1, len(schema_fields) + 1)) AS field_no
    FROM in_force
),
checked AS (
    SELECT object_key, field_no, field, fields[list_position(header, {ascii_lower_sql("field.field_name")})] AS text
    FROM split JOIN declared USING (table_name) WHERE len(fields) = len(header) AND field.field_name <> ''
)
SELECT object_key, CAST(field_no AS INTEGER) AS field_no, field.field_name AS field_name,
    count(*) FILTER (text IS NULL AND NOT field.is_nullable) AS n_null,
    count(text) FILTER ((field.field_type = 'bigint' AND {parse_integer_sql("text")} IS NULL)
        OR (field.field_type = 'int' AND {parse_integer_sql("text", "INTEGER")} IS NULL)) AS n_mistyped
FROM checked GROUP BY ALL HAVING n_null + n_mistyped > 0
"""

LANDING_INFER_CONTRACT = f"""
WITH {LANDING_CTES},
named AS (SELECT object_key, table_name, unnest(list_distinct(header)) AS column_name FROM files),
seen AS (
    SELECT n.*, record_no, fields[list_position(header, column_name)] AS text
    FROM named n LEFT JOIN (SELECT * FROM split WHERE len(fields) = len(header)) USING (object_key)
    WHERE column_name <> ''
)
SELECT table_name, column_name, count(DISTINCT object_key) AS n_files, count(text) AS n_values,
    count(record_no) > n_values AS is_nullable, max(length(text)) AS max_length,
    CASE WHEN n_values > 0 AND count({parse_integer_sql("text")}) >= 0.95 * n_values THEN 'bigint' ELSE 'string' END
        AS inferred_type
FROM seen GROUP BY table_name, column_name
"""

LANDING_FOREIGN_KEY_CHECK = f"""
WITH {LANDING_CTES},
paired AS (
    SELECT s.object_key, (
        SELECT object_key FROM files c
        WHERE c.table_name = 'Course' AND c.site = s.site AND c.snapshot_hour <= s.snapshot_hour
        ORDER BY {NEWEST_FIRST} LIMIT 1
    ) AS course_key
    FROM files s WHERE table_name = 'Student'
),
ids AS (SELECT object_key, courseid FROM records WHERE fault IS NULL)
SELECT p.object_key, course_key, count(s.courseid) AS n_checked,
    count(s.courseid) FILTER (c.courseid IS NULL) AS n_orphans,
    count(DISTINCT s.courseid) FILTER (c.courseid IS NULL) AS n_missing_courses
FROM paired p LEFT JOIN ids s ON s.object_key = p.object_key
LEFT JOIN (SELECT DISTINCT * FROM ids) c ON c.object_key = course_key AND c.courseid = s.courseid
GROUP BY p.object_key, course_key
"""

LANDING_INVENTORY = f"""
WITH {LANDING_CTES}
SELECT site, table_name, snapshot_hour, count(*) AS n_files, count(*) FILTER (n_records = 0) AS n_empty_files,
    CAST(sum(n_bytes) AS BIGINT) AS n_bytes, CAST(sum(n_records) AS BIGINT) AS n_records,
    max(last_modified) AS last_modified
FROM files GROUP BY site, table_name, snapshot_hour
"""

LANDING_MISSING_HOURS = f"""
WITH {LANDING_CTES},
expected AS (
    SELECT site, table_name,
        unnest(generate_series(min(hour_start), TIMESTAMP '2024-01-01 04:00:00', INTERVAL 1 HOUR)) AS hour_start
    FROM files GROUP BY site, table_name
),
missing AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY site, table_name ORDER BY hour_start)) AS island
    FROM expected ANTI JOIN files USING (site, table_name, hour_start)
)
SELECT site, table_name, {hour_bucket_sql("min(hour_start)")} AS first_hour, {hour_bucket_sql("max(hour_start)")} AS last_hour,
    count(*) AS n_hours, last_hour = '2024/01/01/04' AS is_open
FROM missing GROUP BY site, table_name, island
"""

LANDING_UNCHANGED_SNAPSHOTS = f"""
WITH {LANDING_CTES},
compared AS (
    SELECT *, lag(object_key) OVER feed AS previous_key,
        content IS NOT DISTINCT FROM lag(content) OVER feed AS is_unchanged
    FROM (SELECT *, list_prepend(header_line, list_sort(texts)) AS content FROM files)
    WINDOW feed AS (PARTITION BY site, table_name ORDER BY {FILE_ORDER})
)
SELECT object_key, previous_key, is_unchanged, last_value(CASE WHEN NOT is_unchanged THEN object_key END IGNORE NULLS)
    OVER (PARTITION BY site, table_name ORDER BY {FILE_ORDER}) AS same_since_key
FROM compared
"""

LANDING_VOLUME_ALERTS = f"""
WITH {LANDING_CTES}
SELECT object_key, n_records, baseline, CASE WHEN baseline IS NULL THEN 'no_baseline'
    WHEN n_records < 0.75 * baseline THEN 'low' WHEN n_records > 1.25 * baseline THEN 'high' ELSE 'normal' END AS status
FROM (
    SELECT *, CASE WHEN count(*) OVER recent >= 3 THEN median(n_records) OVER recent END AS baseline FROM files
    WINDOW recent AS (PARTITION BY site, table_name ORDER BY {FILE_ORDER} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
"""

_ATTRIBUTES_MATCH = " AND ".join(
    f"r.{name} IS NOT DISTINCT FROM {trimmed(f's.{name}')}" for name in ATTRIBUTES[:-1]
)

LANDING_SOURCE_RECONCILIATION = f"""
WITH {LANDING_CTES},
pooled AS (SELECT * FROM newest_good WHERE table_name = 'Student' AND studentid IS NOT NULL)
SELECT coalesce(s.studentid, r.studentid) AS studentid, count(r.studentid) AS n_landed,
    count(*) FILTER (r.courseid = s.courseid AND {_ATTRIBUTES_MATCH}) AS n_agreeing,
    CASE WHEN n_landed = 0 THEN 'not_landed' WHEN count(s.studentid) = 0 THEN 'not_in_source'
        WHEN n_landed > 1 THEN 'repeated' WHEN n_agreeing = 1 THEN 'equal' ELSE 'different' END AS status
FROM student s FULL JOIN pooled r ON r.studentid = s.studentid GROUP BY 1
"""

EXTRACT_COUNT_RECONCILIATION = f"""
WITH {LANDING_CTES},
logged AS (
    SELECT path_key, count(*) AS writes, sum(source_count) AS reported
    FROM (SELECT DISTINCT * FROM extract_log) WHERE path_key IS NOT NULL GROUP BY path_key
),
found AS (SELECT folder AS path_key, count(*) AS stored, sum(n_records) AS held FROM files GROUP BY folder)
SELECT path_key, coalesce(writes, 0) AS n_writes, CAST(coalesce(reported, 0) AS BIGINT) AS logged_rows,
    coalesce(stored, 0) AS n_files, CAST(coalesce(held, 0) AS BIGINT) AS landed_rows,
    CASE WHEN n_writes > n_files THEN 'missing_file' WHEN n_files > n_writes THEN 'unlogged_file'
        WHEN logged_rows <> landed_rows THEN 'count_mismatch' ELSE 'ok' END AS status
FROM logged FULL JOIN found USING (path_key)
"""

EXTRACT_FAILURE_STREAKS = """
WITH attempts AS (
    SELECT *, count(path_key) OVER feed AS successes, lead(started_at) OVER feed AS next_at
    FROM (SELECT DISTINCT * FROM extract_log) WINDOW feed AS (PARTITION BY site, table_name ORDER BY started_at, log_id)
)
SELECT site, table_name, first(log_id ORDER BY started_at, log_id) AS first_log_id, count(*) AS n_failures,
    min(started_at) AS first_failed_at, max(started_at) AS last_failed_at,
    last(error_text ORDER BY started_at, log_id) AS last_error,
    last(next_at ORDER BY started_at, log_id) AS recovered_at
FROM attempts WHERE path_key IS NULL GROUP BY site, table_name, successes
"""

LANDING_EXPORT = """
SELECT object_key[9:] AS relative_path, strlen(coalesce(body, '')) AS n_bytes, sha256(coalesce(body, '')) AS sha256
FROM landing_objects
WHERE starts_with(object_key, 'landing/') AND NOT list_has_any(string_split(object_key, '/'), ['', '.', '..'])
"""

LANDING_RETENTION = f"""
WITH {LANDING_CTES},
aged AS (
    SELECT object_key, hour_start,
        row_number() OVER (PARTITION BY site, table_name, CAST(hour_start AS DATE) ORDER BY {NEWEST_FIRST}) AS age
    FROM files
),
decided AS (
    SELECT object_key, CASE WHEN hour_start >= TIMESTAMP '2024-01-01 02:00:00' THEN 'recent'
        WHEN age = 1 THEN 'daily' WHEN age > 1 THEN 'expired'
        WHEN contains(object_key, '/_temporary/') AND last_modified < TIMESTAMP '2024-01-01 02:00:00' THEN 'leftover'
        ELSE 'other' END AS reason
    FROM landing_objects LEFT JOIN aged USING (object_key)
)
SELECT object_key, CASE WHEN reason IN ('expired', 'leftover') THEN 'delete' ELSE 'keep' END AS action, reason
FROM decided
"""

LANDING_COMPACTION = f"WITH {LANDING_CTES}\n" + " UNION ALL ".join(
    f"""SELECT table_name, snapshot_hour[:10] AS snapshot_day, count(*) AS n_rows,
        count(DISTINCT object_key) AS n_source_files, count(DISTINCT {t.key}) AS n_ids,
        {" + ".join(f"count(*) - count({name})" for name in t.columns)} AS n_null_values
        FROM records WHERE table_name = '{t.name}' AND fault IS NULL GROUP BY table_name, snapshot_day"""
    for t in SOURCE_TABLES
)

LANDING_RESTORE_TABLE = f"""
WITH {LANDING_CTES}
SELECT {STUDENT_COLUMN_LIST}, site, snapshot_hour FROM newest_good
WHERE table_name = 'Student' AND NOT {HAS_NULL} AND NOT {EXCEEDS_MAX_LENGTH} AND courseid IN (SELECT courseid FROM course)
QUALIFY row_number() OVER (PARTITION BY studentid ORDER BY {NEWEST_FIRST}, record_no DESC) = 1
"""

LANDING_ROW_CONSTRAINT_CHECK = f"""
WITH {LANDING_CTES},
good AS (
    SELECT *, count(studentid) OVER (PARTITION BY object_key, studentid) AS copies FROM records WHERE fault IS NULL
)
SELECT object_key, count(record_no) AS n_records, count(record_no) FILTER ({HAS_NULL}) AS n_null,
    count(record_no) FILTER ({EXCEEDS_MAX_LENGTH}) AS n_too_long, count(DISTINCT studentid) FILTER (copies > 1) AS n_repeated_keys
FROM files f LEFT JOIN good USING (object_key) WHERE f.table_name = 'Student' GROUP BY object_key
"""

LANDING_HEADER_TIMELINE = f"""
WITH {LANDING_CTES},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY site, table_name ORDER BY {FILE_ORDER})
        - row_number() OVER (PARTITION BY site, table_name, header_line ORDER BY {FILE_ORDER}) AS island
    FROM (SELECT * REPLACE ({ascii_lower_sql("header_line")} AS header_line) FROM files WHERE header_line IS NOT NULL)
)
SELECT site, table_name, first(object_key ORDER BY {FILE_ORDER}) AS first_key, header_line,
    min(snapshot_hour) AS first_hour, max(snapshot_hour) AS last_hour, count(*) AS n_files
FROM islands GROUP BY site, table_name, header_line, island
"""

LANDING_DELIVERY_LAG = f"""
WITH {LANDING_CTES},
hours AS (
    SELECT site, table_name, (epoch_us(min(last_modified)) - epoch_us(hour_start)) / 1e6 AS seconds
    FROM files GROUP BY site, table_name, hour_start
)
SELECT site, table_name, count(*) AS n_hours, count(*) FILTER (seconds >= 3600) AS n_late_hours,
    avg(seconds) AS mean_lag_seconds, max(seconds) AS max_lag_seconds
FROM hours GROUP BY site, table_name
"""

LANDING_SITE_CONFLICTS = f"""
WITH {LANDING_CTES}
SELECT studentid, count(DISTINCT site) AS n_sites, min(site) AS first_site, max(site) AS last_site,
    count(DISTINCT row({STUDENT_COLUMN_LIST})) AS n_variants
FROM newest_good WHERE table_name = 'Student' AND studentid IS NOT NULL GROUP BY studentid HAVING n_sites > 1
"""
