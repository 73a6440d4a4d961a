"""DuckDB reference queries for the plans in `history`."""

from landfall.plans.shared_sql import (
    ATTRIBUTES,
    SNAPSHOT_CTES,
    STUDENT_COLUMN_LIST,
    cells,
    ascii_lower_sql,
    hour_bucket_sql,
)

# Expressions over a full outer join of `new` and `old`: the latest values and the names of the changed columns.
_LATEST_VALUES = ", ".join(
    f"CASE WHEN new.studentid IS NULL THEN old.{name} ELSE new.{name} END AS {name}"
    for name in ("studentid", *ATTRIBUTES)
)
_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN new.{name} IS DISTINCT FROM old.{name} THEN '{name}' END"
    for name in ATTRIBUTES
)
_CHANGE_TYPE = f"""CASE WHEN old.studentid IS NULL THEN 'insert' WHEN new.studentid IS NULL THEN 'delete'
    WHEN concat_ws(',', {_CHANGED_COLUMNS}) <> '' THEN 'update' END"""
_MATCH_KEY = ", ".join(
    ascii_lower_sql(f"trim({name}, ' ')")
    for name in ("firstname", "lastname", "address")
)

SNAPSHOT_AS_OF = f"""
WITH {SNAPSHOT_CTES},
asked AS (
    SELECT unnest([TIMESTAMP '2023-12-19 00:00:00', TIMESTAMP '2023-12-23 02:30:00', TIMESTAMP '2023-12-29 02:00:00',
        TIMESTAMP '2024-01-01 14:00:00']) AS as_of
)
SELECT as_of, landed_at, {STUDENT_COLUMN_LIST}
FROM (SELECT as_of, (SELECT max(landed_at) FROM calendar WHERE landed_at <= as_of) AS landed_at FROM asked)
JOIN snapshots USING (landed_at)
"""

SNAPSHOT_DROP_RERUNS = f"""
SELECT DISTINCT snapshot_hour, {STUDENT_COLUMN_LIST}, count(*) OVER (PARTITION BY snapshot_hour, studentid) AS n_copies
FROM (SELECT *, {hour_bucket_sql("landed_at")} AS snapshot_hour FROM student_history)
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY snapshot_hour)
"""

SNAPSHOT_CHANGE_FEED = f"""
WITH {SNAPSHOT_CTES},
old AS (SELECT * FROM snapshots JOIN calendar USING (landed_at) WHERE next_at IS NOT NULL)
SELECT coalesce(new.landed_at, old.next_at) AS landed_at, {_LATEST_VALUES}, {_CHANGE_TYPE} AS change_type,
    CASE WHEN change_type = 'update' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
FROM snapshots new FULL JOIN old ON new.studentid = old.studentid AND new.landed_at = old.next_at
WHERE change_type IS NOT NULL
"""

STUDENT_VERSION_HISTORY = f"""
WITH {SNAPSHOT_CTES},
islands AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY {STUDENT_COLUMN_LIST} ORDER BY landed_at) AS island
    FROM snapshots JOIN calendar USING (landed_at)
),
runs AS (
    SELECT {STUDENT_COLUMN_LIST}, min(landed_at) AS valid_from, max(landed_at) AS landed_at
    FROM islands GROUP BY {STUDENT_COLUMN_LIST}, island
)
SELECT {STUDENT_COLUMN_LIST}, CAST(row_number() OVER (PARTITION BY studentid ORDER BY valid_from) AS INTEGER) AS version_no,
    valid_from, next_at AS valid_to, next_at IS NULL AS is_current
FROM runs JOIN calendar USING (landed_at)
"""

SNAPSHOT_REBUILD_FROM_CHANGES = f"""
SELECT {STUDENT_COLUMN_LIST}, valid_from AS changed_at FROM ({STUDENT_VERSION_HISTORY})
WHERE valid_from <= TIMESTAMP '2023-12-29 02:00:00' AND (is_current OR valid_to > TIMESTAMP '2023-12-29 02:00:00')
"""

SNAPSHOT_MERGE_MIRROR = f"""
WITH {SNAPSHOT_CTES}
SELECT {STUDENT_COLUMN_LIST}, min(landed_at) OVER own AS first_seen_at, landed_at AS last_seen_at,
    count(*) OVER own AS n_snapshots, landed_at < max(landed_at) OVER () AS is_deleted
FROM snapshots WINDOW own AS (PARTITION BY studentid) QUALIFY landed_at = max(landed_at) OVER own
"""

SNAPSHOT_DELTA_LANDING = f"""
WITH old AS (SELECT DISTINCT * FROM student_history WHERE landed_at = (SELECT max(landed_at) FROM student_history))
SELECT {_LATEST_VALUES}, {_CHANGE_TYPE} AS change_type
FROM student new FULL JOIN old ON new.studentid = old.studentid WHERE change_type IS NOT NULL
"""

INTAKE_POINT_IN_TIME_LOOKUP = f"""
WITH {SNAPSHOT_CTES},
asked AS (
    SELECT DISTINCT intake_id, studentid,
        (SELECT max(landed_at) FROM calendar WHERE landed_at <= submitted_at) AS landed_at
    FROM student_intake
)
SELECT intake_id, a.studentid, a.landed_at,
    CASE WHEN a.landed_at IS NULL THEN 'no_snapshot' WHEN s.studentid IS NULL THEN 'absent' ELSE 'found' END AS status,
    address AS known_address, city AS known_city, courseid AS known_courseid
FROM asked a LEFT JOIN snapshots s ON s.studentid = a.studentid AND s.landed_at = a.landed_at
"""

COURSE_ENROLMENT_HISTORY = f"""
WITH {SNAPSHOT_CTES},
new AS (SELECT landed_at, studentid, courseid, true AS is_in FROM snapshots),
old AS (SELECT next_at AS landed_at, studentid, courseid, true AS was_in FROM snapshots JOIN calendar USING (landed_at))
SELECT landed_at, courseid, coursename, count(is_in) AS n_students, count(*) FILTER (was_in IS NULL) AS n_joined,
    count(*) FILTER (is_in IS NULL) AS n_left
FROM (SELECT * FROM new FULL JOIN old USING (landed_at, studentid, courseid)) LEFT JOIN course USING (courseid)
WHERE courseid IS NOT NULL AND landed_at IS NOT NULL GROUP BY landed_at, courseid, coursename
"""

SNAPSHOT_ERASE_DEPARTED = """
SELECT landed_at, count(s.studentid) AS n_kept, count(*) - n_kept AS n_erased,
    count(DISTINCT h.studentid) FILTER (s.studentid IS NULL) AS n_students_erased
FROM student_history h LEFT JOIN student s ON s.studentid = h.studentid GROUP BY landed_at
"""

SNAPSHOT_COLUMN_PROFILE = f"""
WITH {SNAPSHOT_CTES},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY landed_at, column_name, value_text) AS holders
    FROM ({cells("snapshots", "landed_at", ("studentid", *ATTRIBUTES))})
)
SELECT landed_at, column_name, count(*) AS n_rows, count(*) - count(value_text) AS n_null,
    count(*) FILTER (value_text = '') AS n_empty, count(DISTINCT value_text) AS n_distinct,
    min(length(value_text)) AS min_length, max(length(value_text)) AS max_length,
    first(value_text ORDER BY holders DESC, value_text) FILTER (value_text IS NOT NULL) AS top_value,
    max(holders) FILTER (value_text IS NOT NULL) AS top_count
FROM counted GROUP BY landed_at, column_name
"""

SNAPSHOT_DISTRIBUTION_DRIFT = f"""
WITH {SNAPSHOT_CTES},
shares AS (
    SELECT landed_at, column_name, value_text, count(*) / sum(count(*)) OVER (PARTITION BY landed_at, column_name) AS p
    FROM ({cells("snapshots", "landed_at", ATTRIBUTES)}) GROUP BY landed_at, column_name, value_text
),
paired AS (
    SELECT landed_at, column_name, sum(p_now) AS p_now, sum(p_before) AS p_before FROM (
        SELECT landed_at, column_name, value_text, p AS p_now, 0 AS p_before FROM shares
        UNION ALL SELECT next_at, column_name, value_text, 0, p FROM shares JOIN calendar USING (landed_at)
    ) GROUP BY landed_at, column_name, value_text
)
SELECT landed_at, column_name, previous_at AS previous_landed_at, sum(abs(p_now - p_before)) / 2 AS distance,
    count(*) FILTER (p_before = 0) AS n_new_values, count(*) FILTER (p_now = 0) AS n_lost_values
FROM paired JOIN calendar USING (landed_at) WHERE previous_at IS NOT NULL GROUP BY landed_at, column_name, previous_at
"""

DUPLICATE_STUDENT_GROUPS = f"""
WITH RECURSIVE holders AS (
    SELECT DISTINCT studentid, [{_MATCH_KEY}] AS who FROM student_history
    WHERE trim(firstname, ' ') <> '' AND trim(lastname, ' ') <> '' AND trim(address, ' ') <> ''
),
stars AS (SELECT studentid AS a, min(studentid) OVER (PARTITION BY who) AS b FROM holders QUALIFY a <> b),
links AS (SELECT DISTINCT unnest([a, b]) AS a, unnest([b, a]) AS b FROM stars),
reached AS (
    SELECT a AS origin, a AS studentid FROM links GROUP BY a HAVING a < min(b)
    UNION SELECT origin, b FROM reached JOIN links ON a = studentid WHERE b > origin
)
SELECT studentid, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY studentid
"""
