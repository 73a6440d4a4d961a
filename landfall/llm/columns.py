"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit, transform

from landfall.functions.text import named


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(named(name).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only `doc_id` (bigint) and non-null `text`, so other input columns cannot collide with output columns."""
    return docs.select(
        named(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )


def columns_except(df: DataFrame, excluded: Collection[str]) -> list[Column]:
    """Return the columns of `df` not in `excluded` (lowercase names). As in Spark, column name case is ignored."""
    return [named(name) for name in df.columns if name.lower() not in excluded]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once per row even if `body` uses it repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]
