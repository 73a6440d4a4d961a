"""Database constraint checks for rows that have been extracted or are about to be loaded.

Parent tables below Spark's broadcast threshold are broadcast. Otherwise, the join is salted to handle foreign key skew.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    length,
    lit,
    struct,
    when,
)

from landfall.functions.text import concat_matching_labels
from landfall.operators.groups import with_lookup
from landfall.operators.projection import conform, try_convert
from landfall.spec import TableSpec

# Maps each rejection reason to the flag column added by `flag_violations`. Reasons are reported in this order.
VIOLATION_FLAGS = {
    "not_null": "has_null",
    "max_length": "is_too_long",
    "type": "is_mistyped",
    "foreign_key": "is_orphan",
}


def null_violations(
    df: DataFrame, required_columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Return distinct NOT NULL violations: the row's `id_columns` and the affected column names in `null_columns`."""
    null_checks = {name: col(name).isNull() for name in required_columns}
    violations = df.filter(any_of(null_checks.values()))
    return violations.select(
        *id_columns, concat_matching_labels(null_checks).alias("null_columns")
    ).distinct()


def length_violations(
    df: DataFrame, max_lengths: Mapping[str, int], id_columns: Sequence[str]
) -> DataFrame:
    """Return distinct violations by `id_columns` and `column_name` where `n_chars` code points exceed `max_chars`."""
    lengths = [
        struct(
            lit(name).alias("column_name"),
            length(name).cast("bigint").alias("n_chars"),
            lit(limit).cast("bigint").alias("max_chars"),
        )
        for name, limit in max_lengths.items()
    ]
    candidates = df.filter(any_too_long(max_lengths)).select(
        *id_columns, inline(array(*lengths))
    )
    return candidates.filter(col("n_chars") > col("max_chars")).distinct()


def key_violations(
    df: DataFrame, keys: Sequence[str], submission_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Return duplicate and null keys, with the `violation` type and counts to distinguish redeliveries from conflicts.

    Per key, `n_rows` counts rows, `n_submissions` distinct `submission_col` values and `n_variants` distinct
    `attributes`. Both distinct counts shuffle by key and value, which avoids skew from placeholder keys.
    """
    key_counts = df.groupBy(*keys).agg(
        count(lit(1)).alias("n_rows"),
        count_distinct(submission_col).alias("n_submissions"),
        count_distinct(struct(*attributes)).alias("n_variants"),
    )
    has_null = any_of(col(key).isNull() for key in keys)
    violation_type = when(has_null, "null_key").otherwise("repeated").alias("violation")
    violations = key_counts.filter(has_null | (col("n_rows") > 1))
    return violations.select(
        *keys, violation_type, "n_rows", "n_submissions", "n_variants"
    )


def find_orphans(
    df: DataFrame, parent: DataFrame, key_mapping: Mapping[str, str]
) -> DataFrame:
    """Return rows with a fully non-null foreign key and no parent. `key_mapping` maps child to parent columns."""
    parent_keys = parent.select(
        [
            col(parent_col).alias(child_col)
            for child_col, parent_col in key_mapping.items()
        ]
    )
    non_null_rows = df.filter(~any_of(col(name).isNull() for name in key_mapping))
    parent_lookup = parent_keys.distinct().withColumn("has_parent", lit(True))
    joined = with_lookup(
        non_null_rows, parent_lookup, list(key_mapping), struct(*df.columns)
    )
    return joined.filter(col("has_parent").isNull()).select(df.columns)


def flag_violations(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the `VIOLATION_FLAGS` columns and `reasons`, which lists violated constraints and is null for valid rows.

    Input columns may still be strings. `parents` maps each table name referenced by `spec` to a DataFrame whose keys
    must be unique.
    """
    typed_values = {
        c.name: try_convert(col(c.name), df.schema[c.name].dataType, c.dataType)
        for c in spec.schema
    }
    columns_to_cast = [
        c.name for c in spec.schema if df.schema[c.name].dataType != c.dataType
    ]
    joined, orphan_checks = df, []
    for fk in spec.foreign_keys:
        join_key = f"parent_of_{fk.column}"
        match_col = f"has_parent_{fk.column}"
        parent_keys = parents[fk.parent.name].select(
            col(fk.parent.key).alias(join_key), lit(True).alias(match_col)
        )
        with_join_key = joined.withColumn(join_key, typed_values[fk.column])
        joined = with_lookup(
            with_join_key, parent_keys, [join_key], struct(*spec.columns)
        )
        orphan_checks.append(col(match_col).isNull() & col(join_key).isNotNull())
    checks = {
        "not_null": any_of(col(name).isNull() for name in spec.required),
        "max_length": any_too_long(spec.max_lengths),
        "type": any_of(
            col(name).isNotNull() & typed_values[name].isNull()
            for name in columns_to_cast
        ),
        "foreign_key": any_of(orphan_checks),
    }
    flagged = joined.select(
        *df.columns,
        *(checks[reason].alias(flag) for reason, flag in VIOLATION_FLAGS.items()),
    )
    flags = {reason: col(flag) for reason, flag in VIOLATION_FLAGS.items()}
    return flagged.withColumn(
        "reasons", when(any_of(flags.values()), concat_matching_labels(flags))
    )


def is_invalid() -> Column:
    """Check whether a row from `flag_violations` violates any constraint."""
    return any_of(map(col, VIOLATION_FLAGS.values()))


def split_valid(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows cast to their declared types and unmodified invalid rows with their `reasons`."""
    flagged = flag_violations(df, spec, parents)
    valid = with_declared_types(flagged.filter(~is_invalid()).select(df.columns), spec)
    return valid, flagged.filter(is_invalid()).select(*df.columns, "reasons")


def with_declared_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the columns in `spec` to their declared types, preserving extra columns and column order."""
    extra_columns = [name for name in df.columns if name not in spec.columns]
    return conform(df, spec.columns, spec.schema, extra_columns).select(df.columns)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(or_, conditions, lit(False))


def any_too_long(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any column exceeds its maximum length in code points."""
    return coalesce(
        any_of(length(name) > limit for name, limit in max_lengths.items()), lit(False)
    )
