"""Classes for defining table schemas and dimensions."""

from __future__ import annotations

from dataclasses import dataclass, replace
from dataclasses import field as dataclass_field
from enum import Enum

from pyspark.sql.types import StructType

ID = "bigint"
MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
GROSS = "decimal(22,2)"
GROSS_TOTAL = "decimal(32,2)"
TIME = "timestamp_ntz"

ARCHIVE_SUFFIX = "_archive"


class ComputedDefault(Enum):
    """Column defaults that are evaluated at write time."""

    RUN_CLOCK = "localtimestamp()"


@dataclass(frozen=True)
class Field:
    """A column definition. `parent` makes it a foreign key to the named table's first column."""

    name: str
    type: str
    required: bool = False
    default: object = None
    max_length: int | None = None
    parent: str | None = None

    @property
    def default_sql(self) -> str:
        if isinstance(self.default, ComputedDefault):
            return self.default.value
        return "NULL" if self.default is None else repr(self.default)

    @property
    def declaration(self) -> str:
        not_null_clause = " NOT NULL" if self.required else ""
        default_clause = "" if self.default is None else f" DEFAULT {self.default_sql}"
        return f"{self.name} {self.type}{not_null_clause}{default_clause}"


def text(name: str, max_length: int | None = None, **options) -> Field:
    return Field(name, "string", max_length=max_length, **options)


@dataclass(frozen=True)
class Table:
    """A table's schema, constraints and storage layout.

    Attributes:
        key: the primary key columns.
        generated_key: the surrogate key column, whose high-water mark the warehouse tracks.
        partition: the partition column; each value is stored in its own directory.
        partition_from: SQL expression that computes the partition value on every write.
        dated_by: the date or timestamp column that a `year_month` partition is derived from.
        clustered_by: columns used to cluster rows within a partition.
        looked_up_by: Z-order columns, each of which supports data skipping after compaction.
        dense: whether to use compression suited to large tables of mostly IDs and amounts.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    generated_key: str | None = None
    partition: str | None = None
    partition_from: str | None = None
    dated_by: str | None = None
    clustered_by: tuple[str, ...] = ()
    looked_up_by: tuple[str, ...] = ()
    dense: bool = False

    @classmethod
    def like(cls, name: str, schema: StructType) -> Table:
        """Create a table definition without constraints from a DataFrame schema."""
        return cls(
            name, tuple(Field(f.name, f.dataType.simpleString()) for f in schema)
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def parents(self) -> dict[str, str]:
        """Mapping of foreign key column name to parent table name."""
        return {field.name: field.parent for field in self.fields if field.parent}

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def archive(self) -> Table:
        """The corresponding archive table."""
        return replace(self, name=self.name + ARCHIVE_SUFFIX)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def optional(self, *names: str) -> tuple[Field, ...]:
        """Return nullable copies of the named fields, without constraints or defaults."""
        return tuple(Field(name, self.field(name).type) for name in names)

    def derive(self, name: str, *extra_fields: Field, **overrides) -> Table:
        """Return a copy of this table with a new name, extra fields and attribute overrides."""
        return replace(
            self, name=name, fields=(*self.fields, *extra_fields), **overrides
        )


@dataclass(frozen=True)
class EmployeeLink:
    """The columns through which a dimension version references an employee version."""

    employee_id: str
    key: str
    version: str


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension, with one row per version of an entity.

    Attributes:
        role: the entity's role in a fact. Its natural key is `<role>_id` and its surrogate key is
            `<role>_key`.
        source: the name of the source extract.
        tracked: attributes whose changes create a new version. Other attributes are captured when
            a version is created.
        origin: the source system, if several systems with unrelated IDs share the table.
        shown: the attributes that a report joins to its facts, or None for all.
    """

    role: str
    table: Table
    source: str
    tracked: tuple[str, ...]
    origin: str | None = None
    link: EmployeeLink | None = None
    shown: tuple[str, ...] | None = dataclass_field(default=None, compare=False)

    def showing(self, *attributes: str) -> Dimension:
        return replace(self, shown=attributes)

    @property
    def id(self) -> str:
        return f"{self.role}_id"

    @property
    def key(self) -> str:
        return f"{self.role}_key"

    @property
    def history_columns(self) -> list[str]:
        """The key, tracked attribute, employee link and validity columns, in schema order."""
        selected = {
            self.key,
            self.id,
            "version",
            "effective_date",
            "expiry_date",
            "is_current",
        }
        selected.update(
            self.tracked, (self.link.key, self.link.version) if self.link else ()
        )
        return [column for column in self.table.columns if column in selected]
