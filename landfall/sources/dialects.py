"""CSV dialects shared by readers and writers.

In both dialects, files start with a header, records end in LF, null is an empty field and the empty string is `""`.
Values containing a comma, quote or line break are quoted, with embedded quotes and backslashes escaped by a backslash.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import StructType

from landfall.functions.text import named


@dataclass(frozen=True)
class Dialect:
    """Options for Spark's CSV source. A `lossless` dialect raises an error on rows that would not round-trip."""

    options: Mapping[str, str]
    lossless: bool = False

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a CSV writer for `df`."""
        if self.lossless and len(df.columns) == 1:
            (column_name,) = df.columns
            null_error = raise_error(
                "a null in a one-column table would be written as an empty line and lost"
            )
            df = df.select(coalesce(named(column_name), null_error).alias(column_name))
        # Override the comment character; otherwise the writer quotes a first field that starts with '#'.
        return df.write.format("csv").options(
            header=True, lineSep="\n", comment="\0", **self.options
        )

    def reader(self, spark: SparkSession, schema: StructType) -> DataFrameReader:
        """Return a CSV reader that fails if a header or record does not match `schema`."""
        # The parser substitutes `nullValue` only for unquoted empty fields. A random sentinel therefore
        # distinguishes null from the empty string and from strings that merely look like null markers.
        return (
            spark.read.format("csv")
            .schema(schema)
            .options(
                header=True,
                lineSep="\n",
                multiLine=True,
                enforceSchema=False,
                mode="FAILFAST",
            )
            .options(nullValue=uuid4().hex, **self.options)
        )


# The format landing zone consumers expect. Writes trim surrounding whitespace and truncate timestamps to milliseconds.
LANDING_DIALECT = Dialect({})

LOSSLESS_DIALECT = Dialect(
    {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    lossless=True,
)
