"""Tests for JDBC database reads and writes."""

from datetime import datetime

import pytest
from pyspark.sql.types import StructType
from landfall.sources.database import Database
from landfall.spec import TableSpec
from tests.samples import make_table_df

NOTES_SCHEMA = (
    StructType()
    .add("id", "long", nullable=False)
    .add("note", "string")
    .add("seen", "timestamp_ntz")
)
NOTES = TableSpec("Notes", NOTES_SCHEMA, key="id")
PAIRS = TableSpec("Pairs", StructType().add("major", "long").add("minor", "long"))
SEEN_AT = datetime(2024, 3, 10, 2, 30, 0, 123456)


def test_credentials_are_redacted_from_errors_and_repr(spark):
    # These are dummy credentials for the test.
    secret = {
        "src_url": "jdbc:nosuch://db.example/x?password=in-url",
        "schema": "dbo",
        "password": "in-file",
    }
    unreachable_db = Database.from_secret(spark, secret)
    with pytest.raises(ConnectionError, match="No suitable") as exc_info:
        unreachable_db.tables()
    output = f"{exc_info.value} {unreachable_db!r} {unreachable_db.redact('in-url or in-file was refused')}"
    assert "in-url" not in output and "in-file" not in output
