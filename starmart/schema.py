"""Table and star schema declarations, as plain dataclasses that convert to and from JSON."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from graphlib import CycleError, TopologicalSorter
from typing import Any, Self

_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_TYPE = re.compile(r"[a-z_]+(\(\d+(, ?\d+)?\))?")


class DeclarationError(ValueError):
    """Raised when a table or star schema declaration is invalid."""


def validate_identifier(name: str) -> None:
    """Names end up in folder paths and SQL statements, so only plain identifiers are allowed."""
    if not _NAME.fullmatch(name):
        raise DeclarationError(f"{name!r} is not a plain identifier")


@dataclass(frozen=True)
class Table:
    """Declaration of a warehouse table.

    Attributes:
        name: Table name in the warehouse.
        columns: Ordered mapping of column names to lowercase, non-nested Spark SQL types.
        key: Primary key column.
        foreign_keys: Mapping of foreign key columns to the tables they reference.
        source: Name of the raw export that the table is built from.
        labels: String columns that are trimmed and title-cased on read.
        defaults: Values used to fill nulls during preparation.
        computed: Columns absent from the raw export and added during preparation.
        enriched: Columns absent from prepared files and added at load time.
        header_aliases: Mapping of column names to alternative headers that files may use.
        month_of: Date column used to partition the table by month.
        bucket_of: Column used to hash-partition the table into ``buckets`` buckets, as an
            alternative to ``month_of``.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    source: str | None = None
    labels: Sequence[str] = ()
    defaults: Mapping[str, Any] = field(default_factory=dict)
    computed: Sequence[str] = ()
    enriched: Sequence[str] = ()
    header_aliases: Mapping[str, str] = field(default_factory=dict)
    month_of: str | None = None
    bucket_of: str | None = None
    buckets: int = 16

    def __post_init__(self) -> None:
        for name in (self.name, *self.columns):
            validate_identifier(name)
        for data_type in self.columns.values():
            if not _TYPE.fullmatch(data_type):
                raise DeclarationError(
                    f"{self.name} uses the unsupported type {data_type!r}"
                )
        referenced_columns = {
            self.key,
            self.month_of,
            self.bucket_of,
            *self.foreign_keys,
            *self.labels,
        }
        referenced_columns.update(
            self.defaults, self.computed, self.enriched, self.header_aliases
        )
        if unknown_columns := sorted(referenced_columns - {None, *self.columns}):
            raise DeclarationError(
                f"{self.name} has no column {', '.join(unknown_columns)}"
            )

    @property
    def prepared_columns(self) -> list[str]:
        """The columns in the table's prepared file."""
        return [name for name in self.columns if name not in self.enriched]

    @property
    def source_columns(self) -> list[str]:
        """The columns in the raw export."""
        return [name for name in self.prepared_columns if name not in self.computed]

    @property
    def source_name(self) -> str:
        """The name of the raw export, defaulting to the table name."""
        return self.source or self.name

    @property
    def ddl(self) -> str:
        """The table schema as a Spark DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def enriched_with(self, **columns: str) -> Self:
        """Return a copy of this table with the given load-time derived columns appended."""
        return replace(
            self,
            columns={**self.columns, **columns},
            enriched=(*self.enriched, *columns),
        )


def sort_by_dependency(tables: Sequence[Table]) -> tuple[Table, ...]:
    """Sort tables topologically so that each follows the tables it references."""
    tables_by_name = {table.name: table for table in tables}
    graph = {table.name: list(table.foreign_keys.values()) for table in tables}
    try:
        load_order = list(TopologicalSorter(graph).static_order())
    except CycleError as error:
        raise DeclarationError(
            f"circular foreign keys: {' -> '.join(error.args[1])}"
        ) from None
    return tuple(tables_by_name[name] for name in load_order if name in tables_by_name)


@dataclass(frozen=True)
class StarSchema:
    """Tables with primary keys, loaded together. ``tables`` is in load order, parents first."""

    name: str
    tables: Sequence[Table]

    def __post_init__(self) -> None:
        validate_identifier(self.name)
        names = {table.name for table in self.tables}
        if not names or len(names) < len(self.tables):
            raise DeclarationError(
                f"{self.name} needs tables, each with a name of its own"
            )
        for table in self.tables:
            if table.key is None:
                raise DeclarationError(f"{table.name} has no primary key")
            if unknown_tables := sorted(set(table.foreign_keys.values()) - names):
                raise DeclarationError(
                    f"{table.name} refers to unknown {', '.join(unknown_tables)}"
                )
        object.__setattr__(self, "tables", sort_by_dependency(self.tables))

    @classmethod
    def from_declaration(cls, declaration: Mapping[str, Any]) -> Self:
        """Build a schema from ``{"name": ..., "tables": [...]}``, with `Table` fields as keys."""
        try:
            return cls(
                declaration["name"], [Table(**table) for table in declaration["tables"]]
            )
        except (KeyError, TypeError) as error:
            raise DeclarationError(f"malformed declaration: {error}") from error

    @property
    def table_names(self) -> list[str]:
        """The table names in load order."""
        return [table.name for table in self.tables]

    def table(self, name: str) -> Table:
        """Look up a table by name."""
        return {table.name: table for table in self.tables}[name]
