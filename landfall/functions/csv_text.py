"""Column expressions for parsing text in the landing CSV dialect.

Spark's CSV reader hides details needed to audit landed files: each file's header and each record's field count, record
number and raw text. These expressions expose them and run entirely in the JVM.

Quotes are only special when a matching pair opens and closes a field. Any other quote is literal text, so a malformed
record does not consume the rest of its file. Groups use possessive quantifiers to avoid recursion when matching long
values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    when,
)

_QUOTED_FIELD_PREFIX = r'"(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_CLOSING_QUOTE = r'"(?![^,\n])'
_QUOTED_FIELD = _QUOTED_FIELD_PREFIX + _CLOSING_QUOTE
ROW_PATTERN = rf'(?s)(?:[^"\n]+|(?<![^,\n]){_QUOTED_FIELD}|")++'
# Matches a row that may be truncated inside a quoted value.
TRUNCATED_ROW_PATTERN = ROW_PATTERN.replace(_CLOSING_QUOTE, rf"(?:{_CLOSING_QUOTE}|\Z)")
_FIELD_AND_COMMA = rf"(?s)({_QUOTED_FIELD}|[^,]*),"

# Upper bound on the rows in a string, since a row and its line feed take at least two bytes.
_ALL_ROWS = 2**30


def rows_of(body: Column) -> Column:
    """Split a file into raw rows, header included, dropping empty lines and trailing line feeds."""
    return regexp_extract_all(coalesce(body, lit("")), lit(ROW_PATTERN), 0)


def extract_header(body: Column) -> Column:
    """Extract a file's raw header without splitting the remaining rows. Return an empty string if there is none."""
    return regexp_extract(coalesce(body, lit("")), ROW_PATTERN, 0)


def drop_header(rows: Column) -> Column:
    """Return the rows after the header."""
    return F.slice(rows, 2, _ALL_ROWS)


def record_count(body: Column) -> Column:
    """Count the records in a file, excluding the header."""
    return greatest(size(rows_of(body)) - 1, lit(0)).cast("bigint")


def split_fields(row: Column) -> Column:
    """Split a row into raw fields, preserving quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(row, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    may_have_quoted_comma = replace(row, lit('""')).contains('"')
    return when(may_have_quoted_comma, quote_aware_fields).otherwise(split(row, ","))


def value_of(field: Column) -> Column:
    """Parse a raw field: null if empty, unquoted and unescaped if quoted, otherwise unchanged."""
    unquoted = substring(field, 2, length(field) - 2)
    # Every inner quote is backslash-escaped. After unescaping those, the remaining backslashes come in pairs.
    unescaped = replace(replace(unquoted, lit('\\"'), lit('"')), lit("\\\\"), lit("\\"))
    return when(
        field.startswith('"') & field.endswith('"') & (field != '"'), unescaped
    ).when(field != "", field)
