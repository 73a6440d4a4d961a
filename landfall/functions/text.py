"""String helpers shared by all jobs: case folding, trimming and integer parsing."""

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    translate,
    when,
)
from pyspark.sql.types import DataType

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_INTEGER_TEXT = r"\A *+[+-]?[0-9]++ *+\z"
_CONTROL_AND_SPACE_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def fold_name(name: str) -> str:
    """Lowercase the ASCII letters in a name, as a database does with unquoted identifiers."""
    return name.translate(_ASCII_LOWERCASE_TABLE)


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def as_landed(text: Column) -> Column:
    """Trim leading and trailing characters up to U+0020, matching the landing CSV writer."""
    return btrim(text, lit(_CONTROL_AND_SPACE_CHARS))


def to_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces. Return null on invalid input or overflow."""
    # Spaces, signs and digits all sort before the colon, so the comparison skips the regex for most other text.
    return when((text < ":") & text.rlike(_INTEGER_TEXT), text.try_cast(data_type))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, comma-separated and in order, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def cells(columns: Iterable[str]) -> Column:
    """Build a generator expression that unpivots `columns` into `(column_name, value_text)` rows."""
    pairs = (
        struct(lit(c).alias("column_name"), named(c).cast("string").alias("value_text"))
        for c in columns
    )
    return inline(array(*pairs))
