"""Tests for timestamp, text and CSV column expressions."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit, transform

from landfall.functions import clock, csv_text, text
from landfall.workspace import create_control_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_control_df(spark, [[value] for value in values], f"value {data_type}")
    return dict(
        zip(values, (row[0] for row in df.select(column_fn(col("value"))).collect()))
    )


def test_hour_bucket_and_compact_stamp_truncate_and_ignore_session_timezone(spark):
    year_end = datetime(2023, 12, 31, 23, 59, 59, 900_000)
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    times = [year_end, dst_gap_time, datetime(987, 1, 2, 3), None]
    buckets = evaluate(spark, clock.hour_bucket, times, "timestamp_ntz")
    stamps = evaluate(spark, clock.compact_stamp, times, "timestamp_ntz")
    assert list(buckets.values()) == [
        "2023/12/31/23",
        "2024/03/10/02",
        "0987/01/02/03",
        None,
    ]
    assert list(stamps.values()) == [
        "20231231235959",
        "20240310023000",
        "09870102030000",
        None,
    ]


def test_timezone_aware_timestamps_are_bucketed_in_utc(spark):
    aware_timestamp = lit("2023-12-31 21:30:00-05:00").cast("timestamp")
    assert (
        spark.range(1).select(clock.hour_bucket(aware_timestamp)).first()[0]
        == "2024/01/01/02"
    )
    assert (
        clock.format_hour_folder(
            datetime(2023, 12, 31, 21, 30, tzinfo=timezone(timedelta(hours=-5)))
        )
        == "2024/01/01/02"
    )


def test_epoch_conversions_round_down_before_1970(spark):
    times = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    ]
    for epoch_fn, unit in (
        (clock.epoch_hours, timedelta(hours=1)),
        (clock.epoch_micros, timedelta(microseconds=1)),
    ):
        assert evaluate(spark, epoch_fn, times, "timestamp_ntz") == {
            t: (t - clock.EPOCH) // unit for t in times
        }


def test_bucket_start_is_null_for_invalid_date_or_hour(spark):
    expected = {
        "2024/02/29/23": datetime(2024, 2, 29, 23),
        "2023/02/29/00": None,
        "2024/01/01/24": None,
    }
    assert evaluate(spark, clock.bucket_start, list(expected)) == expected


def test_to_integer_parses_only_valid_integers(spark):
    valid = {" 007 ": 7, "+5": 5, "-0": 0, str(-(2**63)): -(2**63), "0" * 30 + "1": 1}
    invalid = [
        None,
        "",
        " ",
        "+",
        "7.0",
        "1e3",
        "7\n",
        "\t7",
        "1 2",
        "\u0667",
        "7L",
        str(2**63),
    ]
    assert evaluate(
        spark, text.to_integer, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_case_folding_and_trimming_are_ascii_only(spark):
    assert (
        evaluate(spark, text.fold_case, ["ÉCOLE"])
        == {"ÉCOLE": text.fold_name("ÉCOLE")}
        == {"ÉCOLE": "École"}
    )
    assert evaluate(spark, text.as_landed, ["\t a b\u00a0\r\n"]) == {
        "\t a b\u00a0\r\n": "a b\u00a0"
    }


# The malformed quoting below is synthetic test data.
@pytest.mark.parametrize(
    ("body", "rows"),
    [
        (None, []),
        ("\n\nh\n\na\nb", ["h", "a", "b"]),
        ('h\n"x\n\ny",1\n', ["h", '"x\n\ny",1']),
        ('h\n"x\\"\n",1\n"y\\\\"\n2\n', ["h", '"x\\"\n",1', '"y\\\\"', "2"]),
        ('h\n5" disk,1\n"ok",2\n', ["h", '5" disk,1', '"ok",2']),
        ('h\n1,"cut\n2,"whole"\n', ["h", '1,"cut', '2,"whole"']),
    ],
)
def test_rows_are_split_on_unquoted_line_feeds(spark, body, rows):
    assert evaluate(spark, csv_text.rows_of, [body]) == {body: rows}


def test_field_parsing_distinguishes_null_from_empty_string(spark):
    expected = {
        ',"",': [None, "", None],
        '"","",a\\\\b': ["", "", "a\\\\b"],
        '"\\",\\"","\\\\", x ': ['","', "\\", " x "],
        '"' + '\\"' * 50_000 + '",1': ['"' * 50_000, "1"],
    }
    assert (
        evaluate(
            spark,
            lambda row: transform(csv_text.split_fields(row), csv_text.value_of),
            [*expected],
        )
        == expected
    )
