"""Discover snapshot files in an object store and parse their records.

Each file is processed within the scan, so file contents and records are never shuffled.
"""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    split_part,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from landfall.functions.clock import HOUR_PATTERN, bucket_start, check_period
from landfall.functions.csv_text import (
    split_fields,
    extract_header,
    record_count,
    drop_header,
    rows_of,
    value_of,
)
from landfall.functions.text import fold_case, fold_name, to_integer
from landfall.operators.constraints import any_of
from landfall.operators.groups import latest_per_key
from landfall.operators.projection import try_convert
from landfall.sources.objects import SITES_PREFIX
from landfall.sources.parts import part_no, snapshot_key, find_incomplete_snapshots
from landfall.sources.pieces import PIECE_COLUMNS, pieces
from landfall.workspace import collect_bounded, materialize

# A feed is the series of snapshots for one site and table. Its latest file sorts last by FILE_ORDER.
FEED_KEYS = ("site", "table_name")
FILE_ORDER = ("snapshot_hour", "last_modified", "object_key")


def parse_object_keys(objects: DataFrame, prefix: str = SITES_PREFIX) -> DataFrame:
    """Add `is_data_file` and the key's `site`, `table_name` and `snapshot_hour`, which are only valid for data files.

    Data file keys match `<prefix>TABLE/YYYY/MM/DD/HH/NAME.csv`, where the site is the table folder's parent. This
    excludes marker files, hidden files, leftovers from failed writes and invalid dates or hours. Parts of incomplete
    snapshots are also excluded, except when streaming, where the remaining parts may still arrive.
    """
    key, slash = col("object_key"), lit("/")
    key_pattern = rf"\A{'[^/]+'.join(map(re.escape, prefix.split('*')))}[^/]+/{HOUR_PATTERN}/[^/_.][^/]*\.csv\z"
    hour = substring_index(substring_index(key, "/", -5), "/", 4)
    is_data_file = (
        key.startswith(prefix.partition("*")[0])
        & key.rlike(key_pattern)
        & bucket_start(hour).isNotNull()
    )
    if not objects.isStreaming and (
        incomplete := collect_bounded(
            find_incomplete_snapshots(objects), "unfinished writes"
        )
    ):
        is_data_file &= ~snapshot_key().isin([row.snapshot_key for row in incomplete])
    return objects.withColumns(
        {
            "site": split_part(key, slash, lit(-7)),
            "table_name": substr(
                split_part(key, slash, lit(-6)), lit(len(prefix.rpartition("/")[2]) + 1)
            ),
            "snapshot_hour": hour,
            "is_data_file": is_data_file,
        }
    )


def filter_data_files(
    objects: DataFrame, *tables: str, prefix: str = SITES_PREFIX
) -> DataFrame:
    """Return the data files for `tables` (all by default), with their `site`, `table_name` and `snapshot_hour`."""
    files = (
        parse_object_keys(objects, prefix).filter("is_data_file").drop("is_data_file")
    )
    return files.filter(col("table_name").isin(*tables)) if tables else files


def aggregate_by_snapshot(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate files or their records by snapshot, using the first part's key and the latest `last_modified`."""
    by_snapshot = df.groupBy(
        *FEED_KEYS, "snapshot_hour", snapshot_key().alias("object_key")
    )
    return by_snapshot.agg(F.max("last_modified").alias("last_modified"), *agg_exprs)


def snapshot_sizes(files: DataFrame) -> DataFrame:
    """Compute `n_records` and `n_bytes` for each snapshot."""
    n_bytes = F.sum(when(col("records_before") == 0, col("n_bytes")))
    return aggregate_by_snapshot(
        pieces(files),
        F.sum(record_count(col("body"))).alias("n_records"),
        n_bytes.alias("n_bytes"),
    )


def in_period(period: str) -> Column:
    """Check from its key whether a data file falls in a year, month, day or hour. File contents are not read."""
    return col("snapshot_hour").startswith(check_period(period))


def folder_key() -> Column:
    """Return a data file's key up to and including the last slash."""
    return regexp_extract("object_key", "(?s).*/", 0)


def get_latest_snapshot_files(files: DataFrame) -> DataFrame:
    """Return all parts of each feed's latest snapshot, with that snapshot's `last_modified`.

    Selection uses only keys and timestamps, so the contents of other files are never parsed or shuffled.
    """
    parts = files.select(*FEED_KEYS, *FILE_ORDER).withColumn(
        "object_key", snapshot_key()
    )
    latest_keys = latest_per_key(parts, FEED_KEYS, FILE_ORDER).select(
        col("object_key").alias("newest_key"), "last_modified"
    )
    latest_files = files.drop("last_modified").join(
        materialize(latest_keys, "newest"), snapshot_key() == col("newest_key")
    )
    return latest_files.select(files.columns)


def with_header(files: DataFrame) -> DataFrame:
    """Return file pieces with `header`, an array of lowercase column names, or null if the file has no header."""
    line = col("header")
    names = transform(split_fields(line), lambda field: fold_case(value_of(field)))
    return (
        pieces(files)
        .withColumn("header", extract_header(col("body")))
        .withColumn("header", when(line != "", names))
    )


def record_texts(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode files into one row per record, with file metadata, a 1-based `record_no` and the raw `record_text`.

    With `keep_empty`, a file without records produces one row with null `record_no` and `record_text`.
    """
    explode = posexplode_outer if keep_empty else posexplode
    records = pieces(files).select(
        "*",
        explode(drop_header(rows_of(col("body")))).alias("record_no", "record_text"),
    )
    record_no = col("record_no").cast("bigint") + col("records_before") + 1
    return records.withColumn("record_no", record_no).drop(*PIECE_COLUMNS)


def split_records(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return the output of `record_texts` with each record's array of raw `fields`."""
    return _with_columns_evaluated_once(
        record_texts(files, keep_empty), {"fields": split_fields(col("record_text"))}
    )


def fits_header() -> Column:
    """Check whether a record's field count matches its file's header."""
    return array_size("fields") == array_size("header")


def place_of(name: Column | str) -> Column:
    """Return the first 0-based index of a lowercase column name in the header, or -1 if it is absent."""
    return (array_position("header", name) - 1).cast("int")


def with_field_values(
    records: DataFrame, indices: Mapping[str, Column | int]
) -> DataFrame:
    """Add a column per entry in `indices` with the field value at that index, or null if it is out of bounds."""
    fields = _with_columns_evaluated_once(
        records, {name: get("fields", index) for name, index in indices.items()}
    )
    return _with_columns_evaluated_once(
        fields, {name: value_of(col(name)) for name in indices}
    )


def read_by_name(
    files: DataFrame,
    columns: Sequence[str],
    integer_columns: Collection[str],
    keep_empty: bool = False,
) -> DataFrame:
    """Parse records, resolving `columns` by header name so files with different contracts produce the same schema.

    Columns missing from a header are null, and `integer_columns` are 64-bit. `fault` is null for well-formed records,
    and otherwise `too_few_fields`, `too_many_fields` or `not_integer` (a value in `integer_columns` failed to parse).
    """
    names = list(dict.fromkeys([*columns, *integer_columns]))
    files = pieces(files)
    passthrough_cols = [*files.drop(*PIECE_COLUMNS).columns, "record_no", "record_text"]
    records = split_records(
        with_header(files).withColumn("places", array(*map(place_of, names))),
        keep_empty,
    )
    size_diff = array_size("fields") - array_size("header")
    text_cols = {name: f"text_{i}" for i, name in enumerate(names)}
    int_cols = {name: f"integer_{i}" for i, name in enumerate(integer_columns)}
    records = with_field_values(
        records, {alias: get("places", i) for i, alias in enumerate(text_cols.values())}
    )
    records = _with_columns_evaluated_once(
        records,
        {alias: to_integer(col(text_cols[name])) for name, alias in int_cols.items()},
    )
    cast_failed = any_of(
        col(text_cols[name]).isNotNull() & col(alias).isNull()
        for name, alias in int_cols.items()
    )
    error = (
        when(size_diff < 0, "too_few_fields")
        .when(size_diff > 0, "too_many_fields")
        .when(cast_failed, "not_integer")
    )
    values = (col(int_cols.get(name, text_cols[name])).alias(name) for name in columns)
    return records.select(*passthrough_cols, *values, error.alias("fault"))


def is_good() -> Column:
    """Check whether a row from `read_by_name` is a well-formed record."""
    return col("record_no").isNotNull() & col("fault").isNull()


def is_first_of_snapshot() -> Column:
    """Flag exactly one row per snapshot read with `keep_empty`, so snapshots can be counted without a distinct."""
    return (coalesce("record_no", lit(1)) == 1) & (part_no() == 1)


def well_formed_records(
    files: DataFrame, columns: Sequence[str], integer_columns: Collection[str]
) -> DataFrame:
    """Return well-formed records with `object_key`, `record_no`, `site`, `snapshot_hour` and `columns` read by name."""
    records = read_by_name(files, columns, integer_columns).filter(is_good())
    return records.select("object_key", "record_no", "site", "snapshot_hour", *columns)


def malformed_records(files: DataFrame, integer_columns: Collection[str]) -> DataFrame:
    """Return malformed records with their file metadata, `record_no`, `record_text` and `reason`."""
    records = read_by_name(files, [], integer_columns)
    return records.filter(col("fault").isNotNull()).withColumnRenamed("fault", "reason")


def read_by_position(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse records by applying `schema` positionally. `header_matches` indicates whether the header matches it.

    Missing fields and values that fail to cast become null, and extra fields are dropped. No record fails the read.
    """
    expected_header = lit([fold_name(name) for name in schema.names])
    checked = with_header(files).withColumn(
        "header_matches", col("header").eqNullSafe(expected_header)
    )
    records = with_field_values(
        split_records(checked), {f"text_{i}": i for i in range(len(schema))}
    )
    values = [
        try_convert(col(f"text_{i}"), StringType(), c.dataType).alias(c.name)
        for i, c in enumerate(schema)
    ]
    return records.select("object_key", "record_no", *values, "header_matches")


def _with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace columns through a single-row generator so each expression is evaluated once.

    With a plain projection, the optimizer would inline each parsing expression into every downstream reference. That
    duplicates work and pushes the generated code past the JVM's compilation size limit.
    """
    if not columns:
        return df
    computed = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), inline(array(computed))
    )
