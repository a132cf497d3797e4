"""Declarative table specifications: columns, types, constraints, keys and computed columns."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    `domain` is a predicate that non-null values must satisfy. `normalize` is applied to values
    before uniqueness checks. A column with `computed` set is derived on read and not stored.
    """

    name: str
    type: DataType
    required: bool = False
    unique: bool = False
    domain: Callable[[Column], Column] | None = None
    normalize: Callable[[Column], Column] | None = None
    computed: Callable[[], Column] | None = None

    def value(self) -> Column:
        """Return the expression for this field in terms of the stored columns."""
        return self.computed() if self.computed else F.col(self.name)

    def comparable(self) -> Column:
        """Return the normalized expression used to detect duplicate values."""
        return self.normalize(self.value()) if self.normalize else self.value()


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values should reference a key in the parent table."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A table definition. `identity` is the single column that uniquely identifies a row."""

    name: str
    identity: str
    fields: tuple[Field, ...]
    composite_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def primary_key(self) -> tuple[str, ...]:
        return self.composite_key or (self.identity,)

    @property
    def stored(self) -> list[Field]:
        return [field for field in self.fields if not field.computed]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.stored]

    @property
    def schema(self) -> StructType:
        """Schema of the stored columns. Nullability is enforced by constraint checks, not Parquet."""
        return StructType(
            [StructField(field.name, field.type) for field in self.stored]
        )

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the stored columns in declared order, cast to their types. Fails on overflow."""
        return df.select(
            *[F.col(f.name).cast(f.type).alias(f.name) for f in self.stored]
        )

    def with_computed(self, df: DataFrame) -> DataFrame:
        """Add the computed columns to `df` and return all columns in declared order."""
        return df.select(*[field.value().alias(field.name) for field in self.fields])


def between(lower_bound: int, upper_bound: int) -> Callable[[Column], Column]:
    """Return a predicate that checks whether a number is within an inclusive range."""
    return lambda value: value.between(lower_bound, upper_bound)


def max_length(limit: int) -> Callable[[Column], Column]:
    """Return a predicate that checks whether a string has at most `limit` code points."""
    return lambda value: F.length(value) <= limit
