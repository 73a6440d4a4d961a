"""Table specs for the college group dataset used by the built-in plans."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from landfall.spec import ForeignKey, TableSpec

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _schema(optional: tuple[str, ...] = (), **columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name in optional)
            for name, data_type in columns.items()
        ]
    )


COURSE = TableSpec(
    "Course",
    _schema(courseid=_ID, coursename=_TEXT, duration=_INT),
    key="courseid",
    max_lengths={"coursename": 25},
)

PROFESSOR = TableSpec(
    "Professor",
    _schema(
        professorid=_ID,
        firstname=_TEXT,
        lastname=_TEXT,
        experience=_INT,
        optional=("lastname", "experience"),
    ),
    key="professorid",
    max_lengths={"firstname": 25, "lastname": 25},
)

STUDENT = TableSpec(
    "Student",
    _schema(
        studentid=_ID,
        firstname=_TEXT,
        lastname=_TEXT,
        address=_TEXT,
        city=_TEXT,
        state=_TEXT,
        courseid=_ID,
        optional=("lastname", "state"),
    ),
    key="studentid",
    max_lengths={
        "firstname": 25,
        "lastname": 25,
        "address": 500,
        "city": 50,
        "state": 50,
    },
    foreign_keys=(ForeignKey("courseid", COURSE),),
)

DUMMY = TableSpec(
    "Dummy",
    _schema(dummyid=_ID, dummyname=_TEXT),
    key="dummyid",
    max_lengths={"dummyname": 25},
)

SOURCE_TABLES = (PROFESSOR, STUDENT, COURSE, DUMMY)

# A landed record is malformed if any of these columns holds a non-integer value, regardless of its table.
INTEGER_COLUMNS = tuple(
    dict.fromkeys(name for table in SOURCE_TABLES for name in table.integer_columns)
)

# Unvalidated student rows waiting to be loaded. A redelivered row is an exact duplicate, including its `intake_id`.
INTAKE = TableSpec(
    "StudentIntake",
    _schema(
        intake_id=_ID,
        batch_id=_ID,
        submitted_at=_TIME,
        received_at=_TIME,
        studentid=_ID,
        firstname=_TEXT,
        lastname=_TEXT,
        address=_TEXT,
        city=_TEXT,
        state=_TEXT,
        courseid=_TEXT,
        optional=("submitted_at", *STUDENT.columns),
    ),
    key="intake_id",
)

# Sort columns for a student's submissions; the latest submission takes precedence.
SUBMISSION_ORDER = ("submitted_at", "intake_id")

# One row per extract attempt for a site and table. Only successful attempts have a `path_key`.
EXTRACT_LOG = TableSpec(
    "ExtractLog",
    _schema(
        log_id=_ID,
        site=_TEXT,
        table_name=_TEXT,
        started_at=_TIME,
        finished_at=_TIME,
        source_count=_ID,
        path_key=_TEXT,
        error_text=_TEXT,
        optional=("finished_at", "source_count", "path_key", "error_text"),
    ),
    key="log_id",
)
