"""Plans that write tables to the landing zone as CSV and report on the output."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from landfall.college import INTAKE, PROFESSOR, STUDENT
from landfall.operators.data_files import read_by_name
from landfall.plans.inputs import RUN_TIME, create_scratch_zone
from landfall.sources import files
from landfall.sources.dialects import LOSSLESS_DIALECT
from landfall.sources.pieces import read_pieces_at_offsets
from landfall.sources.tables import read_parquet_table

BACKFILL_FILE_RECORDS = 20_000


def csv_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the professor table twice in one hour and once in the next, then count record copies per partition."""
    zone = create_scratch_zone(spark)
    professors_df = read_parquet_table(spark, data_dir, "professor")
    for delay in (timedelta(0), timedelta(minutes=59, seconds=59), timedelta(hours=1)):
        zone.land(professors_df, PROFESSOR.name, RUN_TIME + delay)
    landed_df = zone.read(PROFESSOR.name, PROFESSOR.schema)
    return landed_df.groupBy("path_key", *PROFESSOR.columns).agg(
        count(lit(1)).alias("copies")
    )


def single_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the student table as a single file and report the header and the file, record and distinct ID counts.

    The file is read in parallel, split at the offsets where its part files were concatenated.
    """
    zone = create_scratch_zone(spark, single_file=True)
    write_result = zone.land(
        read_parquet_table(spark, data_dir, "student"), STUDENT.name, RUN_TIME
    )
    file_sizes = files.list_visible_file_sizes(
        spark, files.join(zone.root, write_result.path_key)
    )
    file_name, size = min(file_sizes.items())
    path = files.join(zone.root, write_result.path_key, file_name)
    return read_by_name(
        read_pieces_at_offsets(spark, path, [*write_result.cuts, size]),
        [STUDENT.key],
        [STUDENT.key],
    ).agg(
        lit(write_result.path_key).alias("path_key"),
        lit(len(file_sizes)).cast("bigint").alias("n_files"),
        lit(files.read_first_line(spark, path)).alias("header_line"),
        count(lit(1)).alias("n_records"),
        count_distinct(STUDENT.key).alias("n_ids"),
    )


def hourly_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the student history into hourly partitions, capping records per file, and report partition stats."""
    zone = create_scratch_zone(spark, max_file_records=BACKFILL_FILE_RECORDS)
    history_df = read_parquet_table(spark, data_dir, "student_history")
    zone.land_by_hour(history_df, STUDENT.name, col("landed_at"), STUDENT.columns)
    by_file_or_student = zone.read(STUDENT.name, STUDENT.schema).groupingSets(
        [["path_key", "file_name"], ["path_key", STUDENT.key]],
        "path_key",
        "file_name",
        STUDENT.key,
    )
    file_record_count = when(col("file_name").isNotNull(), col("count"))
    return (
        by_file_or_student.count()
        .groupBy("path_key")
        .agg(
            F.sum(file_record_count).alias("n_records"),
            count(STUDENT.key).alias("n_students"),
            count(file_record_count).alias("n_files"),
            F.max(file_record_count).alias("max_file_records"),
        )
    )


def csv_lossless_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the intake table, including its edge-case strings, through the lossless CSV dialect."""
    return _round_trip_csv(
        read_parquet_table(spark, data_dir, "student_intake"), INTAKE.name
    )


def csv_typed_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the events table, including doubles, timestamps and JSON strings, through the lossless CSV dialect."""
    return _round_trip_csv(read_parquet_table(spark, data_dir, "events"), "events")


def _round_trip_csv(rows: DataFrame, table: str) -> DataFrame:
    zone = create_scratch_zone(rows.sparkSession, dialect=LOSSLESS_DIALECT)
    zone.land(rows, table, RUN_TIME)
    return zone.read(table, rows.schema).select(rows.columns)
