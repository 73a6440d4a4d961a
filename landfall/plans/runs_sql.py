"""DuckDB reference queries for the plans in `runs`."""

from landfall.college import SOURCE_TABLES
from landfall.plans.shared_sql import (
    ACTIVE_CONTRACT_CTES,
    cells,
    ascii_lower_sql,
    hour_bucket_sql,
    trimmed,
)

_SOURCES = " UNION ALL ".join(
    f"SELECT '{spec.name.lower()}' AS source, {spec.columns} AS available, count(*) AS n_rows FROM {spec.name}"
    for spec in SOURCE_TABLES
)
_SOURCE_CELLS = " UNION ALL ".join(
    cells(
        spec.name,
        f"'{spec.name.lower()}' AS source, {spec.key} AS row_id",
        tuple(spec.columns),
    )
    for spec in SOURCE_TABLES
)
_OUTCOMES_CTES = f"""{ACTIVE_CONTRACT_CTES},
sources AS ({_SOURCES}),
outcomes AS (
    SELECT l.entry_id, config_name, l.table_name, source, names, n_rows,
        'landing/postgres/' || l.table_name || '/2024/01/01/14/' AS path_key,
        CASE WHEN active_flag <> 'T' THEN 'skipped'
            WHEN active_flag = 'T' AND list_has_all(available, names) AND list_unique(names) = len(names) THEN 'landed'
            ELSE 'failed' END AS status
    FROM table_list l LEFT JOIN in_force USING (table_name) LEFT JOIN sources ON source = {ascii_lower_sql("l.table_name")}
)"""

SNAPSHOT_ACTIVE_TABLES = rf"""
WITH {_OUTCOMES_CTES},
written AS (
    SELECT source, row_id, column_name, {trimmed("value_text")} AS kept,
        CASE WHEN kept = '' OR regexp_matches(kept, '[,"\r\n]')
            THEN '"' || replace(replace(kept, '\', '\\'), '"', '\"') || '"' ELSE coalesce(kept, '') END AS field
    FROM ({_SOURCE_CELLS})
)
SELECT table_name, path_key, array_to_string(names, ',') AS header_line,
    string_agg(field, ',' ORDER BY list_position(names, column_name)) AS record_text
FROM outcomes JOIN written USING (source)
WHERE config_name = 'hourly' AND status = 'landed' AND list_contains(names, column_name)
GROUP BY entry_id, table_name, path_key, names, row_id
"""

SNAPSHOT_RUN_REPORT = f"""
WITH {_OUTCOMES_CTES}
SELECT config_name, count(*) AS configured, count(*) FILTER (status = 'landed') AS landed,
    count(*) FILTER (status = 'skipped') AS skipped, count(*) FILTER (status = 'failed') AS failed,
    landed + skipped AS executed, CAST(coalesce(sum(n_rows) FILTER (status = 'landed'), 0) AS BIGINT) AS rows_landed
FROM outcomes GROUP BY config_name
"""

# Expected report for the `faulty` config, with a `has_error` flag in place of the error message.
FAULTY_OUTCOMES = f"""
WITH {_OUTCOMES_CTES}
SELECT table_name, status, CASE WHEN status = 'landed' THEN n_rows END AS row_count,
    CASE WHEN status = 'landed' THEN array_to_string(names, ',') END AS column_names,
    CASE WHEN status = 'landed' THEN path_key END AS path_key, status = 'failed' AS has_error
FROM outcomes WHERE config_name = 'faulty'
"""

SNAPSHOT_RESUME_AFTER_STOP = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, 'landing/postgres/{spec.name}/2024/01/01/14/' AS path_key, count(*) AS n_records,
        count(DISTINCT {spec.key}) AS n_ids, {1 if spec.name == "Professor" else 2} AS landed_by_attempt FROM {spec.name}"""
    for spec in SOURCE_TABLES
)

SNAPSHOT_VERIFY_LANDING = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name, count(*) AS n_source, count(*) AS n_landed,
        CASE WHEN bool_or({name}::VARCHAR <> {trimmed(f"{name}::VARCHAR")})
            THEN 'trimmed' ELSE 'identical' END AS verdict
    FROM {spec.name}"""
    for spec in SOURCE_TABLES
    for name in spec.columns
)

SNAPSHOT_INCREMENTAL_EXTRACT = f"""
SELECT 'increments/postgres/StudentIntake/' || {hour_bucket_sql("run_at")} || '/' AS path_key, count(*) AS n_records,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (
    SELECT *, greatest(date_trunc('day', received_at) + INTERVAL 1 DAY, TIMESTAMP '2023-12-30 00:00:00') AS next_night,
        CASE WHEN next_night <= TIMESTAMP '2024-01-02 00:00:00' THEN next_night
            ELSE date_trunc('day', max(received_at) OVER ()) + INTERVAL 1 DAY END AS run_at
    FROM student_intake
)
GROUP BY path_key
"""
