"""Column projection, name normalization, schema enforcement, audits and previews for extracts."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import DataType, FloatType, IntegralType, StringType, StructType

from landfall.functions.text import fold_name, named, to_integer


def parse_column_list(column_list: str | None) -> list[str]:
    """Parse a comma-separated list into lowercase column names, rejecting empty or duplicate names."""
    if column_list is None:
        raise ValueError("the column list is missing")
    names = [fold_name(name.strip(" ")) for name in column_list.split(",")]
    if "" in names:
        raise ValueError(f"the column list {column_list!r} has an empty name")
    _validate_unique_names(names)
    return names


def resolve_columns(
    available_cols: Sequence[str], column_list: str | None
) -> dict[str, str]:
    """Map each listed name, lowercased and in list order, to its case-insensitive match in `available_cols`."""
    names = parse_column_list(column_list)
    _validate_unique_names(
        [
            normalized
            for normalized in map(fold_name, available_cols)
            if normalized in names
        ]
    )
    source_names = {fold_name(name): name for name in available_cols}
    if unknown := [name for name in names if name not in source_names]:
        raise ValueError(f"unknown columns: {', '.join(unknown)}")
    return {name: source_names[name] for name in names}


def project(df: DataFrame, column_list: str | None) -> DataFrame:
    """Select the listed columns in order, with lowercase names. Other columns are pruned from the scan."""
    return df.select(
        [
            named(source_name).alias(name)
            for name, source_name in resolve_columns(df.columns, column_list).items()
        ]
    )


def project_as_cells(
    df: DataFrame, key: str, column_lists: Mapping[str, str | None]
) -> DataFrame:
    """Apply several named column lists in one scan, unpivoting to one row per list, source row and listed column.

    Returns `table_name` (the list's name), `key`, `column_no`, `column_name` and `value_text`. Invalid column lists
    are skipped.
    """
    cell_structs = []
    for table, column_list in column_lists.items():
        try:
            resolved = resolve_columns(df.columns, column_list)
        except ValueError:
            continue
        for position, (name, source_name) in enumerate(resolved.items(), 1):
            cell_structs.append(
                struct(
                    lit(table),
                    lit(position),
                    lit(name),
                    named(source_name).cast("string").alias("text"),
                )
            )
    cells_type = "array<struct<table_name: string, column_no: int, column_name: string, value_text: string>>"
    exploded = df.select(key, inline(array(*cell_structs).cast(cells_type)))
    return exploded.select("table_name", key, "column_no", "column_name", "value_text")


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising `ValueError` if any would collide."""
    names = [fold_name(name) for name in df.columns]
    _validate_unique_names(names)
    return df.toDF(*names)


def try_convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast `value` to `target_type`, or null on failure. A string must hold an integer to be cast to one."""
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        return to_integer(value, target_type)
    return value if source_type == target_type else value.try_cast(target_type)


def conform(
    df: DataFrame, columns: Sequence[str], schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast `columns` to match `schema` by position, placing them after the `keep` columns.

    A value that cannot be cast becomes null and sets the row's `cast_failed` flag.
    """
    if len(columns) != len(schema):
        raise ValueError(
            f"{len(columns)} columns cannot be paired with {len(schema)} declared fields"
        )
    converted, cast_failed = [], lit(False)
    for name, field in zip(columns, schema):
        source_type = df.schema[name].dataType
        value = try_convert(named(name), source_type, field.dataType)
        converted.append(value.alias(field.name))
        if source_type != field.dataType:
            cast_failed |= named(name).isNotNull() & value.isNull()
    return df.select(*keep, *converted, cast_failed.alias("cast_failed"))


def from_tuples(tuples: DataFrame, names: Sequence[str]) -> DataFrame:
    """Flatten a single struct column of unnamed tuples, naming the fields by position.

    Types match those of Python values: integers and floats are widened to 64 bits, and strings remain strings.
    """
    if len(tuples.columns) != 1 or not isinstance(
        members := tuples.schema[0].dataType, StructType
    ):
        raise ValueError("tuples must come as a single struct column")
    if len(members) != len(names):
        raise ValueError(
            f"{len(names)} names cannot label tuples of {len(members)} values"
        )

    def widen_type(data_type: DataType) -> DataType | str:
        if isinstance(data_type, IntegralType):
            return "bigint"
        return "double" if isinstance(data_type, FloatType) else data_type

    flattened = tuples.toDF("members").select("members.*").toDF(*names)
    return flattened.select(
        [
            named(field.name).cast(widen_type(field.dataType))
            for field in flattened.schema
        ]
    )


def audit(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each extract's `table_name`, exact `row_count` and lowercase `column_names`. No column data is read."""
    counts = (
        df.agg(
            lit(table).alias("table_name"),
            F.count(lit(1)).alias("row_count"),
            lit(",".join(map(fold_name, df.columns))).alias("column_names"),
        )
        for table, df in extracts.items()
    )
    return reduce(DataFrame.unionByName, counts)


def preview(df: DataFrame, order_by: Sequence[str] = (), size: int = 5) -> DataFrame:
    """Return up to `size` rows. Ordering by a unique key makes the result deterministic without a full sort."""
    return (df.orderBy(*order_by) if order_by else df).limit(size)


def _validate_unique_names(names: Sequence[str]) -> None:
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(
            f"columns named more than once, ignoring case: {', '.join(duplicates)}"
        )
