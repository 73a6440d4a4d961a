"""Source database table schemas and constraints, which CSV snapshots do not preserve."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import IntegralType, StructType


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: `column` must be null or match a primary key in `parent`."""

    column: str
    parent: "TableSpec"


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and constraints. Non-nullable fields in `schema` are required."""

    name: str
    schema: StructType
    key: str | None = None
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        """All column names, in table order."""
        return self.schema.fieldNames()

    @property
    def attributes(self) -> list[str]:
        """The columns other than the primary key."""
        return [name for name in self.columns if name != self.key]

    @property
    def required(self) -> list[str]:
        """The columns that must not be null."""
        return [column.name for column in self.schema if not column.nullable]

    @property
    def integer_columns(self) -> list[str]:
        """The columns with an integer type."""
        return [
            column.name
            for column in self.schema
            if isinstance(column.dataType, IntegralType)
        ]
