"""Generate small random test tables with ties, nulls, extreme IDs and malformed files. All values are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from landfall.college import INTEGER_COLUMNS, SOURCE_TABLES

IDS = [-(2**63), -5, 0, *range(1, 30), 2**53 + 1, 2**63 - 1]
COURSE_IDS = [-1, 1, 2, 7]
TEXTS = [
    "",
    " ",
    "Ada",
    "ADA ",
    "Bo",
    "Cy",
    "a,b",
    'q"\\',
    "x\ny",
    "x\r\n\ny",
    "\\N",
    "Ａ",
    "\U00020bb7" * 25,
    "z" * 26,
]
NUMBER_TEXTS = [
    "1",
    "1",
    "2",
    "2",
    "-1",
    " +07 ",
    "9",
    "3000000000",
    None,
    "",
    "7.0",
    "9" * 20,
]
# More snapshots than fit in one bitmap, including several in the same hour and one in a daylight saving time gap.
SNAPSHOT_TIMES = [
    *(
        datetime(2023, 12, 20) + timedelta(minutes=3.5 * n * n, microseconds=n % 3)
        for n in range(69)
    ),
    datetime(2024, 3, 10, 2, 30),
]
HOURS = [
    datetime(2023, 12, 31, 19) + timedelta(hours=n)
    for n in (-30, 0, 1, 2, 4, 5, 7, 8, 11)
]
SITES = ["north", "north", "North", "süd 1"]
NON_DATA_KEYS = [
    "landing/",
    "landing/north/Student/2024/01/01/00/_SUCCESS",
    "landing/north/Student/2024/01/01/00/.hidden.csv",
    "landing/north/Student/2024/01/01/00/_temporary/0/a.csv",
    "landing/north/Student/2023/02/29/00/a.csv",
    "landing/north/Student/2024/01/01/24/a.csv",
    "landing//Student/2024/01/01/00/a.csv",
    "landing/../a.csv",
    "other/north/Student/2024/01/01/00/a.csv",
]


def write_edge_case_tables(reference_dir: str, output_dir: Path, seed: int) -> str:
    """Write edge-case tables using the schemas in `reference_dir` and return the output directory."""
    rng = Random(seed)
    objects = _random_storage_objects(rng)
    tables = {
        "student": [
            (key, *_random_student_fields(rng, required=True))
            for key in rng.sample(IDS, 25)
        ],
        "professor": [
            (
                key,
                *_random_student_fields(rng, required=True)[:2],
                rng.choice([None, -1, 5]),
            )
            for key in IDS
        ],
        "course": [(key, rng.choice(TEXTS), 3) for key in COURSE_IDS],
        "dummy": [],
        "student_history": _random_history_rows(rng),
        "student_intake": _with_duplicates(
            rng, [_random_submission(rng, n) for n in range(300)]
        ),
        "landing_objects": objects,
        "extract_log": _with_duplicates(
            rng, [_random_log_entry(rng, n, rng.choice(objects)) for n in range(300)]
        ),
    }
    for name in ("table_list", "table_contracts", "events", *tables):
        table = pq.read_table(f"{reference_dir}/{name}.parquet")
        if name in tables:
            rows = rng.sample(tables[name], len(tables[name]))
            table = pa.Table.from_pylist(
                [dict(zip(table.column_names, row)) for row in rows], table.schema
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_student_fields(rng: Random, required: bool) -> tuple:
    nullable_texts = [None, *TEXTS]
    texts, course_ids = (
        (TEXTS, [*COURSE_IDS, 9])
        if required
        else (nullable_texts, [*COURSE_IDS, 9, None])
    )
    return tuple(
        map(
            rng.choice,
            (texts, nullable_texts, texts, texts, nullable_texts, course_ids),
        )
    )


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=30) + rows[:1] * 50


def _random_history_rows(rng: Random) -> list[tuple]:
    rows = []
    for student_id in IDS:
        base_state = _random_student_fields(rng, required=rng.random() < 0.9)
        states = [
            None,
            base_state,
            (*base_state[:4], None, 2),
            _random_student_fields(rng, False),
        ]
        change_rate = rng.choice([0, 0.05, 0.6])
        state = rng.choice(states)
        for landed_at in SNAPSHOT_TIMES:
            state = rng.choice(states) if rng.random() < change_rate else state
            rows += [(student_id, *state, landed_at)] if state else []
    return _with_duplicates(rng, rows)


def _random_submission(rng: Random, intake_id: int) -> tuple:
    received_at = rng.choice(SNAPSHOT_TIMES[-9:])
    an_hour_before = received_at - timedelta(hours=1, microseconds=rng.randrange(2))
    submitted_at = rng.choice(
        [
            None,
            datetime(1969, 1, 1),
            an_hour_before,
            received_at,
            rng.choice(SNAPSHOT_TIMES),
        ]
    )
    student = (
        rng.choice([None, *IDS]),
        *_random_student_fields(rng, required=False)[:-1],
        rng.choice(NUMBER_TEXTS),
    )
    return intake_id, rng.randrange(150), submitted_at, received_at, *student


def _random_storage_objects(rng: Random) -> list[tuple]:
    objects = [
        (key, rng.choice(HOURS), rng.choice([None, "studentid\n1\n"]))
        for key in NON_DATA_KEYS
    ]
    for spec in SOURCE_TABLES:
        contents = [_random_csv_lines(rng, spec.columns) for _ in range(7)]
        for n in range(60):
            hour = rng.choice(HOURS)
            header, *records = rng.choice(contents)
            body = rng.choice(["\n", "\n\n"]).join(
                [header, *rng.sample(records, len(records))]
            )
            key = f"landing/{rng.choice(SITES)}/{spec.name}/{hour:%Y/%m/%d/%H}/{n}.csv"
            last_modified = hour + timedelta(minutes=rng.choice([1, 1, 6, 11, 75, 200]))
            objects.append(
                (
                    key,
                    last_modified,
                    rng.choice(
                        [body, f"{body}\n", f"\n{body}\n"] * 3 + [header, "", None]
                    ),
                )
            )
    return objects


def _random_csv_lines(rng: Random, columns: list[str]) -> list[str]:
    header_variants = [
        columns[::-1],
        columns[:-1],
        [*columns, "Extra", columns[0]],
        [name.upper() for name in columns],
    ]
    header = rng.choice([columns] * 4 + header_variants)
    lines = [",".join(header)] * rng.choice([1, 1, 2])
    for _ in range(rng.randrange(25)):
        values = [
            rng.choice(
                NUMBER_TEXTS if name.lower() in INTEGER_COLUMNS else [None, *TEXTS]
            )
            for name in header
        ]
        lines.append(
            ",".join(
                map(
                    _format_csv_field,
                    rng.choice([values] * 8 + [values[:-1], [*values, "more"]]),
                )
            )
        )
    return lines


def _format_csv_field(value: str | None) -> str:
    if value is None or (value and not set(value) & set(',"\r\n')):
        return value or ""
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'


def _random_log_entry(rng: Random, log_id: int, storage_object: tuple) -> tuple:
    key, last_modified, _ = storage_object
    finished_at = last_modified + timedelta(
        seconds=rng.choice([-300, -150, 0, 150, 300, 300.000001])
    )
    started_at = finished_at - timedelta(seconds=rng.choice([-1, 0, 3.1, 7.3]))
    path_key = key.rpartition("/")[0] + "/"
    outcome = [finished_at, rng.randrange(25), path_key, "made-up failure"]
    return (
        log_id,
        rng.choice(SITES),
        rng.choice("AB"),
        started_at,
        *(rng.choice([v, v, None]) for v in outcome),
    )
