"""Checksum reconciliation of a snapshot against its source, with one scan of each and no row-level shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when, xxhash64
from pyspark.sql.types import StringType

from landfall.functions.text import as_landed, named


def verify_copy(source: DataFrame, landed: DataFrame, key: str) -> DataFrame:
    """Return row counts (`n_source`, `n_landed`) and a checksum `verdict` for each `column_name` in `source`.

    The verdict is `identical`, `trimmed` (landing only removed leading or trailing whitespace) or `different`. A
    column's checksum is the sum of its value hashes. Each value is hashed with its row's integer `key`, so the checksum
    is independent of row order but detects values swapped between rows.
    """

    def checksum(value: Column) -> Column:
        return F.sum(xxhash64(named(key), value).cast("decimal(20,0)"))

    expected, actual = [], []
    for field in source.schema:
        name, value = lit(field.name).alias("column_name"), named(field.name)
        trimmed = as_landed(value) if isinstance(field.dataType, StringType) else value
        expected.append(
            struct(
                name, checksum(value).alias("exact"), checksum(trimmed).alias("trimmed")
            )
        )
        actual.append(struct(name, checksum(value).alias("found")))

    def matches(checksum_col: str) -> Column:
        return (col("n_source") == col("n_landed")) & col("found").eqNullSafe(
            col(checksum_col)
        )

    verdict = (
        when(matches("exact"), "identical")
        .when(matches("trimmed"), "trimmed")
        .otherwise("different")
    )
    joined = _summarize_columns(source, expected, "n_source").join(
        _summarize_columns(landed, actual, "n_landed"), "column_name"
    )
    return joined.select(
        "column_name", "n_source", "n_landed", verdict.alias("verdict")
    )


def _summarize_columns(
    df: DataFrame, agg_exprs: list[Column], count_col: str
) -> DataFrame:
    totals = df.agg(
        count(lit(1)).alias(count_col), array(*agg_exprs).alias("summaries")
    )
    return totals.select(count_col, inline("summaries"))
