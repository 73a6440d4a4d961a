"""DuckDB SQL fragments shared by the plans' reference queries."""

ATTRIBUTES = ("firstname", "lastname", "address", "city", "state", "courseid")
ATTRIBUTE_LIST = ", ".join(ATTRIBUTES)
STUDENT_COLUMN_LIST = f"studentid, {ATTRIBUTE_LIST}"
FILE_ORDER = "snapshot_hour, last_modified, object_key"
NEWEST_FIRST = "snapshot_hour DESC, last_modified DESC, object_key DESC"
HAS_NULL = "(studentid IS NULL OR firstname IS NULL OR address IS NULL OR city IS NULL OR courseid IS NULL)"
EXCEEDS_MAX_LENGTH = """coalesce(length(firstname) > 25 OR length(lastname) > 25 OR length(address) > 500
    OR length(city) > 50 OR length(state) > 50, false)"""


def ascii_lower_sql(expr: str) -> str:
    """Return SQL that lowercases only the ASCII letters in `expr`."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses `expr` as an integer, yielding null for invalid input."""
    return f"(CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({expr}) AS {sql_type}) END)"


def trimmed(expr: str) -> str:
    """Return SQL that strips leading and trailing characters in the range U+0000 to U+0020 from `expr`."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def hour_bucket_sql(timestamp: str) -> str:
    """Return SQL that formats a timestamp as a `yyyy/MM/dd/HH` hour bucket."""
    return f"strftime({timestamp}, '%Y/%m/%d/%H')"


def cells(table: str, id_columns_sql: str, value_columns: tuple[str, ...]) -> str:
    """Return SQL that unpivots `value_columns` into `column_name` and `value_text`, keeping `id_columns_sql` on each row."""
    return " UNION ALL ".join(
        f"SELECT {id_columns_sql}, '{name}' AS column_name, CAST({name} AS VARCHAR) AS value_text FROM {table}"
        for name in value_columns
    )


def _field_by_name_sql(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def _parse_csv_row_sql(row: str) -> str:
    return rf"""list_transform(regexp_extract_all({row} || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1), lambda f:
        CASE WHEN regexp_full_match(f, '(?s)".*"') THEN regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g')
        ELSE nullif(f, '') END)"""


_TEXT_COLUMNS = (
    "firstname",
    "lastname",
    "address",
    "city",
    "state",
    "coursename",
    "dummyname",
)
_INTEGER_COLUMNS = (
    "studentid",
    "professorid",
    "courseid",
    "dummyid",
    "duration",
    "experience",
)

# `files` lists the data files; `records` parses every known column by header name and reports parse errors in `fault`.
LANDING_CTES = rf"""
keyed AS (
    SELECT *, string_split(object_key, '/') AS parts, array_to_string(parts[4:7], '/') AS snapshot_hour,
        regexp_extract_all(coalesce(body, ''), '(?s)(?:"(?:[^"\\]|\\.)*"|[^\n])+') AS lines
    FROM landing_objects
    WHERE regexp_full_match(object_key, 'landing/[^/]+/[^/]+/\d{{4}}/\d\d/\d\d/\d\d/[^/_.][^/]*\.csv')
),
files AS MATERIALIZED (
    SELECT object_key, last_modified, parts[2] AS site, parts[3] AS table_name, snapshot_hour,
        try_strptime(snapshot_hour, '%Y/%m/%d/%H') AS hour_start, array_to_string(parts[1:7], '/') || '/' AS folder,
        coalesce(strlen(body), 0) AS n_bytes, lines[1] AS header_line, lines[2:] AS texts, len(texts) AS n_records,
        list_transform({_parse_csv_row_sql("lines[1]")}, lambda name: {ascii_lower_sql("name")}) AS header
    FROM keyed WHERE year(try_strptime(snapshot_hour, '%Y/%m/%d/%H')) > 0
),
numbered AS (
    SELECT object_key, last_modified, site, table_name, snapshot_hour, header,
        unnest(texts) AS record_text, unnest(range(1, n_records + 1)) AS record_no
    FROM files
),
split AS MATERIALIZED (SELECT *, {_parse_csv_row_sql("record_text")} AS fields FROM numbered),
records AS (
    SELECT *, {", ".join(f"{_field_by_name_sql(name)} AS {name}" for name in _TEXT_COLUMNS)},
        {", ".join(f"{parse_integer_sql(_field_by_name_sql(name))} AS {name}" for name in _INTEGER_COLUMNS)},
        CASE WHEN len(fields) < len(header) THEN 'too_few_fields'
            WHEN len(fields) > len(header) THEN 'too_many_fields'
            WHEN {" OR ".join(f"({_field_by_name_sql(name)} IS NOT NULL AND {name} IS NULL)" for name in _INTEGER_COLUMNS)}
            THEN 'not_integer' END AS fault
    FROM split
),
newest_good AS (
    SELECT * FROM records WHERE fault IS NULL AND object_key IN (
        SELECT object_key FROM files
        QUALIFY row_number() OVER (PARTITION BY site, table_name ORDER BY {NEWEST_FIRST}) = 1
    )
)"""

# `judged` holds deduplicated submissions with the parsed course ID and rejection reasons.
# `winners` holds the latest valid submission per student.
VALIDATED_INTAKE_CTES = f"""
judged AS (
    SELECT *, {parse_integer_sql("courseid")} AS course_no, nullif(concat_ws(',',
        CASE WHEN {HAS_NULL} THEN 'not_null' END,
        CASE WHEN {EXCEEDS_MAX_LENGTH} THEN 'max_length' END,
        CASE WHEN courseid IS NOT NULL AND course_no IS NULL THEN 'type' END,
        CASE WHEN course_no IS NOT NULL AND course_no NOT IN (SELECT c.courseid FROM course c) THEN 'foreign_key' END
    ), '') AS reasons
    FROM (SELECT DISTINCT * FROM student_intake)
),
winners AS (
    SELECT studentid, firstname, lastname, address, city, state, course_no AS courseid, intake_id, submitted_at
    FROM judged WHERE reasons IS NULL
    QUALIFY row_number() OVER (PARTITION BY studentid ORDER BY submitted_at DESC NULLS LAST, intake_id DESC) = 1
)"""

# `snapshots` holds the deduplicated history; `calendar` lists each snapshot time with the previous and next ones.
SNAPSHOT_CTES = """
snapshots AS (SELECT DISTINCT * FROM student_history),
calendar AS (
    SELECT landed_at, row_number() OVER in_order AS snapshot_no,
        lag(landed_at) OVER in_order AS previous_at, lead(landed_at) OVER in_order AS next_at
    FROM (SELECT DISTINCT landed_at FROM student_history) WINDOW in_order AS (ORDER BY landed_at)
)"""

# `in_force` holds the latest contract entry per table, with its lowercased column names in `names`.
ACTIVE_CONTRACT_CTES = f"""
entries AS (
    SELECT *, list_transform(string_split({ascii_lower_sql("src_column_list")}, ','), lambda name: trim(name, ' ')) AS names
    FROM table_contracts
),
in_force AS (SELECT * FROM entries QUALIFY entry_id = max(entry_id) OVER (PARTITION BY table_name))"""
