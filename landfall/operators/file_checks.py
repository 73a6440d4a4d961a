"""Validate landed files against their table contracts and against each other.

`files` is the output of `filter_data_files`. `contracts` has one row per contract entry: `entry_id`, `table_name`,
`schema_fields` and `src_column_list`.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from landfall.functions.text import fold_case, to_integer
from landfall.operators.constraints import any_of, any_too_long
from landfall.operators.data_files import (
    FILE_ORDER,
    fits_header,
    is_first_of_snapshot,
    is_good,
    aggregate_by_snapshot,
    place_of,
    read_by_name,
    split_records,
    with_header,
    with_field_values,
)
from landfall.operators.groups import latest_per_key
from landfall.sources.parts import snapshot_key
from landfall.sources.pieces import read_first_pieces
from landfall.spec import ForeignKey, TableSpec
from landfall.workspace import broadcast_bounded, materialize


def get_current_contracts(contracts: DataFrame) -> DataFrame:
    """Return each table's latest contract entry by `entry_id`, regardless of its version label."""
    return latest_per_key(contracts, ["table_name"], ["entry_id"])


def header_drift(files: DataFrame, contracts: DataFrame) -> DataFrame:
    """Detect schema drift by comparing each file's header with the column lists in its table's contract entries.

    `status` is `no_header`, `no_contract`, `current`, `other_entry` or `unknown`. `missing_columns` and
    `extra_columns` are relative to the current contract.
    """
    contract_cols = _clean_names(
        split(fold_case(coalesce("src_column_list", lit(""))), ",")
    )
    entries = contracts.select("table_name", "entry_id", contract_cols.alias("names"))
    current_contracts = get_current_contracts(entries).select(
        "table_name", col("names").alias("in_force")
    )
    known_headers = entries.select(
        "table_name", "names", lit(True).alias("was_listed")
    ).distinct()
    headers = with_header(read_first_pieces(files)).select(
        "object_key", "table_name", _clean_names(col("header")).alias("names")
    )
    actual = col("names")
    expected = col("in_force")
    status = (
        when(actual.isNull(), "no_header")
        .when(expected.isNull(), "no_contract")
        .when(actual == expected, "current")
        .when(col("was_listed"), "other_entry")
        .otherwise("unknown")
    )
    joined = headers.join(current_contracts, "table_name", "left").join(
        known_headers, ["table_name", "names"], "left"
    )
    return joined.select(
        "object_key",
        status.alias("status"),
        array_join(sort_array(array_except(expected, actual)), ",").alias(
            "missing_columns"
        ),
        array_join(sort_array(array_except(actual, expected)), ",").alias(
            "extra_columns"
        ),
    )


def contract_violations(files: DataFrame, contracts: DataFrame) -> DataFrame:
    """Count nullability and integer type violations per file and declared field, omitting fields with none."""
    current_contracts = get_current_contracts(contracts).select(
        "table_name", "schema_fields"
    )
    with_schema = files.join(
        broadcast_bounded(current_contracts, "contracts"), "table_name"
    )
    checks = transform(
        "schema_fields",
        lambda field, i: field.withField("field_no", i + 1).withField(
            "place", place_of(fold_case(field.field_name))
        ),
    )
    checks = F.filter(
        checks,
        lambda c: (c.field_name != "")
        & (~c.is_nullable | c.field_type.isin("bigint", "int")),
    )
    with_checks = with_header(with_schema).withColumn("checks", checks)
    exploded = (
        split_records(with_checks)
        .filter(fits_header())
        .select("object_key", "fields", inline("checks"))
    )
    values = with_field_values(exploded, {"value": col("place")})
    value = col("value")
    field_type = col("field_type")
    cast_failed = when(field_type == "bigint", to_integer(value).isNull()).when(
        field_type == "int", to_integer(value, "int").isNull()
    )
    violations = values.filter(
        when(value.isNull(), ~col("is_nullable")).otherwise(cast_failed)
    )
    return violations.groupBy("object_key", "field_no", "field_name").agg(
        count_if(value.isNull()).alias("n_null"), count(value).alias("n_mistyped")
    )


def infer_contracts(files: DataFrame, min_integer_percent: int = 95) -> DataFrame:
    """Infer each table's schema from its files: nullability, maximum length and type (`bigint` or `string`)."""
    column_indices = transform(
        array_distinct(F.filter("header", lambda name: name != "")),
        lambda name: struct(name.alias("column_name"), place_of(name).alias("place")),
    )
    with_indices = with_header(files).withColumn("columns", column_indices)
    field_count_matches = col("fits")
    value = col("value")
    exploded = (
        split_records(with_indices, keep_empty=True)
        .withColumns({"fits": fits_header(), "is_first": is_first_of_snapshot()})
        .select("table_name", "fields", "fits", "is_first", inline("columns"))
    )
    values = with_field_values(
        exploded, {"value": when(field_count_matches, col("place"))}
    )
    n_values = count(value)
    is_integer_column = (n_values > 0) & (
        count(to_integer(value)) * 100 >= n_values * min_integer_percent
    )
    return values.groupBy("table_name", "column_name").agg(
        count_if("is_first").alias("n_files"),
        n_values.alias("n_values"),
        (count_if(field_count_matches) > n_values).alias("is_nullable"),
        F.max(length(value)).cast("bigint").alias("max_length"),
        when(is_integer_column, "bigint").otherwise("string").alias("inferred_type"),
    )


def violations_per_file(
    files: DataFrame, spec: TableSpec, integer_columns: Collection[str]
) -> DataFrame:
    """Count each snapshot's well-formed records and the null, length and duplicate key violations that block a load."""
    records = _rekey_by_snapshot(
        read_by_name(files, spec.columns, integer_columns, keep_empty=True)
    )
    key_counts = records.groupBy(
        "object_key", when(is_good(), col(spec.key)).alias("key")
    ).agg(
        count_if(is_good()).alias("n_records"),
        count_if(
            is_good() & any_of(col(name).isNull() for name in spec.required)
        ).alias("n_null"),
        count_if(is_good() & any_too_long(spec.max_lengths)).alias("n_too_long"),
    )
    return key_counts.groupBy("object_key").agg(
        *(F.sum(name).alias(name) for name in ("n_records", "n_null", "n_too_long")),
        count_if(col("key").isNotNull() & (col("n_records") > 1)).alias(
            "n_repeated_keys"
        ),
    )


def orphans_per_file(
    child_files: DataFrame,
    parent_files: DataFrame,
    fk: ForeignKey,
    integer_columns: Collection[str],
) -> DataFrame:
    """Check each child snapshot's foreign key against its site's latest parent (`parent_key`) as of the same hour.

    `n_checked` and `n_orphans` count records; `n_missing` counts distinct values. Records are pre-aggregated by file
    and value before the join to avoid skew from frequent values. Object keys are much larger than these counts, so the
    shuffle uses compact IDs and the keys are joined back only onto the totals.
    """
    flagged = child_files.withColumn("is_parent", lit(False))
    flagged = flagged.unionByName(
        parent_files.withColumn("is_parent", lit(True)), allowMissingColumns=True
    )
    snapshots = materialize(
        aggregate_by_snapshot(flagged, F.max("is_parent").alias("is_parent")),
        "snapshots",
    )
    id_columns = {"snapshot_id": _snapshot_id(snapshots)}
    snapshots = snapshots.withColumns(id_columns)

    children = read_by_name(
        child_files.withColumns(id_columns),
        [fk.column],
        integer_columns,
        keep_empty=True,
    )
    fk_value = when(is_good(), col(fk.column)).alias("value")
    fk_counts = children.groupBy("snapshot_id", fk_value).agg(
        count(fk_value).alias("records")
    )
    parents = read_by_name(
        parent_files.withColumns(id_columns), [fk.parent.key], integer_columns
    ).filter(is_good())
    parent_values = (
        parents.select("snapshot_id", fk.parent.key)
        .toDF("parent_id", "value")
        .distinct()
    )
    snapshot_pairs = snapshots.join(
        _latest_parent_per_hour(snapshots), ["site", "snapshot_hour"], "left"
    )
    # Force sort-merge joins to avoid broadcasting records, since Spark estimates their size from the compressed files.
    joined = fk_counts.join(
        snapshot_pairs.select("snapshot_id", "parent_id").hint("merge"),
        "snapshot_id",
        "left",
    )
    is_missing = col("value").isNotNull() & col("is_known").isNull()
    totals = (
        joined.join(
            parent_values.withColumn("is_known", lit(True)).hint("merge"),
            ["parent_id", "value"],
            "left",
        )
        .groupBy("snapshot_id", "parent_id")
        .agg(
            F.sum("records").alias("n_checked"),
            F.sum(when(is_missing, col("records")).otherwise(0)).alias("n_orphans"),
            count_if(is_missing).alias("n_missing"),
        )
    )
    keys = snapshots.select("snapshot_id", "object_key").hint("merge")
    with_keys = totals.join(keys, "snapshot_id", "left").join(
        keys.toDF("parent_id", "parent_key"), "parent_id", "left"
    )
    return with_keys.select(
        "object_key", "parent_key", "n_checked", "n_orphans", "n_missing"
    )


def _snapshot_id(snapshots: DataFrame) -> Column:
    """Return an ID that is unique within `snapshots`: the snapshot key's hash, or the key if any hashes collide."""
    key_hash = xxhash64(snapshot_key())
    collisions = snapshots.groupBy(key_hash).count().filter(col("count") > 1)
    return key_hash if collisions.isEmpty() else snapshot_key()


def _latest_parent_per_hour(snapshots: DataFrame) -> DataFrame:
    """Return each site's latest parent snapshot ID as of every hour that has a parent or child snapshot."""
    parent = when(col("is_parent"), struct(*FILE_ORDER, "snapshot_id"))
    latest_parent = F.max(F.max(parent)).over(
        Window.partitionBy("site").orderBy("snapshot_hour")
    )
    return snapshots.groupBy("site", "snapshot_hour").agg(
        latest_parent["snapshot_id"].alias("parent_id")
    )


def _rekey_by_snapshot(df: DataFrame) -> DataFrame:
    """Replace each part's `object_key` with the key of its snapshot's first part."""
    return df.withColumn("object_key", snapshot_key())


def _clean_names(names: Column) -> Column:
    """Trim spaces from column names and drop empty names."""
    return F.filter(transform(names, lambda name: trim(name)), lambda name: name != "")
