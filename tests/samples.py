"""Sample data and test helpers. All people, places and malformed strings here are fictional."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from landfall.college import COURSE, INTAKE, STUDENT, SUBMISSION_ORDER
from landfall.jobs.intake import Intake
from landfall.sources.objects import OBJECT_SCHEMA
from landfall.spec import TableSpec
from landfall.workspace import create_control_df

RUN_TIME = datetime(2024, 1, 1, 14)
STUDENT_HEADER = "studentid,firstname,lastname,address,city,state,courseid"
STUDENTS = [
    (1, "Ada", "Q", "12, Mill Lane", "Northby", "Upper Vale", 1),
    (2, "Bo", "R", "", "", "Lowmark", 2),
    (3, "Cy", None, "7 Quay", "Eastwick", None, 2),
]
COURSES = [(1, "Logic", 3), (2, "Botany", 4)]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "  padded\t",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "\\",
    "back\\slash\\",
    "end,\\",
    '\\"',
    "\\\\,",
    "\\N",
    "NULL",
    "#first",
    "line\nfeed",
    "carriage\rreturn",
    "both\r\n\nkinds",
    "\n",
    "e\u0301 \U00020bb7 \u2028",
    "long " * 8000,
]


def make_table_df(
    spark: SparkSession, spec: TableSpec, rows: list[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with the columns of `spec`, all nullable."""
    ddl = ", ".join(
        f"{column.name} {column.dataType.simpleString()}" for column in spec.schema
    )
    return create_control_df(spark, rows, ddl + extra_columns_ddl)


def at(minutes: float) -> datetime:
    """Return `RUN_TIME` offset by the given number of minutes."""
    return RUN_TIME + timedelta(minutes=minutes)


def make_submission(intake_id: int, studentid: int | None, **overrides) -> tuple:
    """Build an intake row from valid defaults and the given column overrides."""
    defaults = (
        intake_id,
        1,
        at(0),
        at(1),
        studentid,
        "Di",
        None,
        "1 Row",
        "Northby",
        None,
        "1",
    )
    return tuple((dict(zip(INTAKE.columns, defaults)) | overrides).values())


def make_intake_rules(spark: SparkSession) -> Intake:
    """Build the intake rules for student submissions, using the sample courses as reference data."""
    return Intake(
        STUDENT,
        {COURSE.name: make_table_df(spark, COURSE, COURSES)},
        INTAKE.key,
        SUBMISSION_ORDER,
    )


def file_key(
    hour: int,
    name: str = "a",
    site: str = "north",
    table: str = "Student",
    day: str = "2024/01/01",
) -> str:
    """Return the object key of a data file in the landing zone."""
    return f"landing/{site}/{table}/{day}/{hour:02d}/{name}.csv"


def make_objects_df(spark: SparkSession, bodies: Mapping[str, str | None]) -> DataFrame:
    """Create a DataFrame of objects with modification times one minute apart, in the given order."""
    return create_control_df(
        spark,
        [(key, at(n), body) for n, (key, body) in enumerate(bodies.items())],
        OBJECT_SCHEMA,
    )


def write_files(root: Path, bodies: Mapping[str, str]) -> str:
    """Write each body to a file under `root` and return the root path."""
    for key, body in bodies.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(body.encode())
    return str(root)


def read_csv_files(root: str, folder: str = "landing") -> dict[str, str]:
    """Return the contents of each CSV file under `folder`, keyed by path relative to `root`."""
    return {
        str(path.relative_to(root)): path.read_bytes().decode()
        for path in Path(root, folder).rglob("*.csv")
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set Spark configs that the test session otherwise leaves unset."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends `BaseException` so that jobs do not catch it."""


@contextmanager
def stopping_at(owner: object, function: str, call_no: int = 1) -> Iterator[None]:
    """Inject a `SimulatedCrash` just before call `call_no` to `owner`'s `function` and expect the block to raise it."""
    original, calls = getattr(owner, function), []

    def crash_or_delegate(*args, **kwargs):
        calls.append(args)
        if len(calls) >= call_no:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with mock.patch.object(owner, function, crash_or_delegate), pytest.raises(
        SimulatedCrash
    ):
        yield
