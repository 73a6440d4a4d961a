"""Approximate statistics, sampling, key discovery and models for planning and monitoring extracts."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, signum, when

from landfall.college import COURSE, INTAKE, STUDENT
from landfall.functions.clock import timestamp_ntz_literal
from landfall.models import trends
from landfall.models.anomalies import (
    AnomalyModel,
    Feature,
    length_bucket,
    with_anomaly_rank,
    text_shape,
)
from landfall.models.imputation import CommonestValueModel, accuracy
from landfall.operators import sketches
from landfall.operators.sampling import stratified_sample
from landfall.operators.unique_keys import minimal_unique_keys
from landfall.plans.inputs import (
    read_files_for_parsing,
    create_scratch_table,
    student_history,
    build_student_intake_rules,
)
from landfall.sources.tables import read_parquet_table
from landfall.workspace import run_concurrently, create_control_df

log = logging.getLogger(__name__)

EXTRACT_RANGES = 16
SKEW_PRONE_COLUMNS = ("lastname", "address", "city", "state", "courseid")
KEYED_TABLES = ("student", "professor", "course", "student_history")
FORECAST_TARGET = datetime(2024, 1, 2)
DURATION_TRAINING_END = datetime(2024, 1, 1)
HOLDOUT_MODULUS = 5


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per day and student column, then estimate daily and overall cardinality from the sketches."""
    sketch_table = create_scratch_table(spark, "sketches")
    sketch_table.replace(
        sketches.build_daily_distinct_sketches(student_history(spark, data_dir))
    )
    return sketches.estimate_distinct_counts(sketch_table.read())


def approx_scan_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partition bounds that split the student IDs into 16 ranges of roughly equal size."""
    return sketches.compute_scan_bounds(
        read_parquet_table(spark, data_dir, "student"), STUDENT.key, EXTRACT_RANGES
    )


def approx_heavy_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: values that occur in at least 1% of the student history rows."""
    return sketches.find_heavy_hitters(
        read_parquet_table(spark, data_dir, "student_history"), SKEW_PRONE_COLUMNS
    )


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap between each pair of student snapshots."""
    return sketches.estimate_snapshot_overlap(student_history(spark, data_dir))


def sample_source_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% student sample stratified by course, plus the courses it references, and return their join."""
    courses_df = read_parquet_table(spark, data_dir, "course")
    enrolled_df = (
        read_parquet_table(spark, data_dir, "student")
        .join(courses_df, COURSE.key, "left_semi")
        .select(STUDENT.columns)
    )
    student_sample = create_scratch_table(spark, "student")
    course_sample = create_scratch_table(spark, "course")
    student_sample.replace(
        stratified_sample(enrolled_df, COURSE.key, STUDENT.key, one_in=10)
    )
    course_sample.replace(
        courses_df.join(
            student_sample.read().select(COURSE.key).distinct(), COURSE.key, "left_semi"
        )
    )
    return (
        student_sample.read()
        .join(course_sample.read(), COURSE.key)
        .select(*STUDENT.columns, *COURSE.attributes)
    )


def discover_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal unique keys of up to three columns for each table in `KEYED_TABLES`."""
    tasks = [
        partial(minimal_unique_keys, read_parquet_table(spark, data_dir, name))
        for name in KEYED_TABLES
    ]
    table_keys = zip(KEYED_TABLES, run_concurrently(spark, tasks))
    rows = [
        (table, ",".join(key), len(key)) for table, keys in table_keys for key in keys
    ]
    return create_control_df(
        spark, rows, "table_name string, key_columns string, n_columns int"
    )


def snapshot_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the growth rate per site and table, and forecast the snapshot size at the start of the next day."""
    return trends.growth_forecast(
        read_files_for_parsing(spark, data_dir), FORECAST_TARGET
    )


def extract_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a duration model on extracts started before the training cutoff, then flag later slow extracts."""
    durations_df = trends.get_extract_durations(
        read_parquet_table(spark, data_dir, "extract_log")
    )
    is_training = col("started_at") < timestamp_ntz_literal(DURATION_TRAINING_END)
    model_table = create_scratch_table(spark, "duration-model")
    model_table.replace(trends.fit_durations(durations_df.filter(is_training)))
    return trends.flag_slow(durations_df.filter(~is_training), model_table.read())


def student_state_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict state from city for students with no state and for a 20% holdout set, and log the holdout accuracy."""
    students_df = read_parquet_table(spark, data_dir, "student")
    is_labelled = coalesce(col("state") != "", lit(False))
    is_training = is_labelled & (col(STUDENT.key) % HOLDOUT_MODULUS != 0)
    model = CommonestValueModel.fit(students_df.filter(is_training), ["city"], "state")
    predictions_df = model.predict(students_df.filter(~is_training), "predicted_state")
    metrics_table = create_scratch_table(spark, "held-out-accuracy")
    metrics_table.replace(
        accuracy(predictions_df.filter(is_labelled), "predicted_state", "state")
    )
    log.info(
        "%d held-out students, accuracy %s; report in %s",
        *metrics_table.read().first(),
        metrics_table.path,
    )
    row_kind = when(is_labelled, "held_out").otherwise("missing")
    return predictions_df.select(
        STUDENT.key, row_kind.alias("row_kind"), "predicted_state"
    )


def intake_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank the valid submissions using an anomaly model fitted on the student table."""
    model = AnomalyModel.fit(
        read_parquet_table(spark, data_dir, "student"), _build_student_features()
    )
    valid_df, _ = build_student_intake_rules(spark, data_dir).split(
        read_parquet_table(spark, data_dir, "student_intake")
    )
    return with_anomaly_rank(
        model.score(
            valid_df.select(INTAKE.key, *STUDENT.columns).distinct(),
            [INTAKE.key, STUDENT.key],
        )
    )


def _build_student_features() -> dict[str, Feature]:
    text_columns = STUDENT.max_lengths
    return {
        # New student IDs exceed all existing ones, so only a zero or negative ID is anomalous.
        "studentid_sign": Feature(STUDENT.key, signum(STUDENT.key)),
        **{
            f"{name}_shape": Feature(name, text_shape(col(name)))
            for name in text_columns
        },
        **{
            f"{name}_length": Feature(name, length_bucket(col(name)))
            for name in text_columns
        },
        "city": Feature("city", col("city")),
        "state_for_city": Feature("state", col("state"), given=col("city")),
        "same_names": Feature("lastname", col("firstname").eqNullSafe(col("lastname"))),
    }
