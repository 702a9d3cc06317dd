"""A database of Parquet tables in a folder.

Tables are replaced with a blue/green swap: each table has two slots, new data is written to the
inactive one, and a commit marker written last makes that slot live. A job that fails midway thus
leaves the old table intact, on any file system and without a metastore. The marker also stores the
table definition, so later sessions can load the schema and keys along with the data::

    <location>/<database>/<table>/<blue or green>/_table.json
    <location>/<database>/<table>/<blue or green>/part=<month, bucket or batch>/*.parquet

Individual partitions are replaced in the same way. Each has an alternate folder, ``part=<name>.b``,
and the marker records which of the two is live, so any number of partitions can change atomically.

Only one job at a time may write to a table.
"""

import datetime
import hashlib
import json
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, concat, pmod, when, xxhash64

from starmart.functions.columns import quoted, sql_string
from starmart.functions.dates import month_label
from starmart.operators.cleaning import conform_to_schema
from starmart.operators.keys import ParentKeys
from starmart.runtime import literal_rows
from starmart.schema import Table, validate_identifier
from starmart.sources.storage import Storage

# Partition column names for partitioned tables in the catalog.
STORED_MONTH = "stored_month"
STORED_PART = "stored_part"

_SLOTS = ("blue", "green")
# A slot's revisions alternate between two markers, so the previous stays readable during a write.
_MARKER_FILES = ("_table.json", "_table.b.json")
_PART, _TWIN = "part", ".b"


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the database."""


class RowCountError(RuntimeError):
    """Raised when a write is not committed because it would have lost or duplicated rows."""


def short_digest(text: str) -> str:
    """Return a 12-character hex digest that identifies a path in a database or partition name."""
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def partition_expr(table: Table) -> Column | None:
    """Return the table's month or hash partition expression, or None if it has neither."""
    if table.month_of:
        return month_label(table.month_of)
    if table.bucket_of:
        bucket_key = col(table.bucket_of).cast(table.columns[table.bucket_of])
        return pmod(xxhash64(bucket_key), table.buckets).cast("string")
    return None


def get_affected_partitions(table: Table, rows: DataFrame) -> list[str]:
    """Collect the partitions that the rows belong to. The month or bucket count bounds the size."""
    return sorted(
        partition
        for (partition,) in rows.select(partition_expr(table)).distinct().collect()
    )


@dataclass(frozen=True)
class _Version:
    table: Table
    generation: int
    properties: Mapping[str, Any]
    revision: int = 0
    in_twin: Sequence[str] = ()

    @property
    def slot(self) -> str:
        return f"{self.table.name}/{_SLOTS[self.generation % 2]}"

    def successor(self, table: Table, properties: Mapping[str, Any]) -> "_Version":
        return _Version(table, self.generation + 1, {**self.properties, **properties})

    def revised(
        self, partitions: Collection[str], properties: Mapping[str, Any]
    ) -> "_Version":
        """Return this slot's next revision, switching the partitions to their inactive folders."""
        return replace(
            self,
            properties={**self.properties, **properties},
            revision=self.revision + 1,
            in_twin=sorted(set(self.in_twin) ^ set(partitions)),
        )

    def label(self, partition: str) -> str:
        return partition + _TWIN * (partition in self.in_twin)

    def folder(self, partition: str) -> str:
        if not re.fullmatch(r"[\w+-]+", partition):
            raise ValueError(f"{partition!r} cannot name a part of {self.table.name}")
        return f"{self.slot}/{_PART}={self.label(partition)}"


class Warehouse:
    """The database ``name`` under ``location``. Databases that share a location are independent."""

    def __init__(self, spark: SparkSession, location: str, name: str):
        validate_identifier(name)
        self.spark = spark
        self.location = location
        self._storage = Storage(spark, f"{location}/{name}")
        self.database = f"{name}_{short_digest(self._storage.folder)}"

    def table_names(self) -> list[str]:
        """List the existing tables in alphabetical order."""
        return [name for name in self._storage.names() if self.has(name)]

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return bool(self._versions(name))

    def declaration(self, name: str) -> Table:
        """Return the stored table definition, including its columns and keys."""
        return self._live(name).table

    def properties(self, name: str) -> Mapping[str, Any]:
        """Return the properties committed with the table's live version."""
        return self._live(name).properties

    def fingerprint(self, name: str) -> str:
        """Return a value that changes with every write to the table, without opening data files."""
        live = self._live(name)
        return f"{live.generation}.{live.revision}.{self._storage.size(live.slot)}"

    def parts(self, name: str) -> list[str]:
        """List the table's partitions (months, buckets or batches) in sorted order."""
        return self._parts(self._live(name)) or []

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table's live version, scanning only ``partitions`` if given."""
        return self._scan(self._live(name), partitions)

    def read_days(
        self, name: str, start_date: datetime.date, end_date: datetime.date
    ) -> DataFrame:
        """Read an inclusive date range from a month-partitioned table, pruning all other months."""
        date_column = self.declaration(name).month_of
        if date_column is None:
            raise ValueError(f"{name} is not divided by month")
        months = [
            m
            for m in self.parts(name)
            if start_date.isoformat()[:7] <= m <= end_date.isoformat()[:7]
        ]
        return self.read(name, months).filter(
            col(date_column).between(start_date, end_date)
        )

    def read_without(self, name: str, partition: str) -> DataFrame:
        """Read the table excluding one partition, usually the one the caller is about to write."""
        return self.read(name, set(self.parts(name)) - {partition})

    def parent_keys(self, table: Table) -> ParentKeys:
        """Return the parent table's primary key values for each foreign key of a table."""
        return {
            name: self.read(parent).select(self.declaration(parent).key).toDF(name)
            for name, parent in table.foreign_keys.items()
        }

    def create(self, table: Table, **properties: Any) -> None:
        """Create an empty table if it does not exist."""
        if self.has(table.name):
            return
        version = _Version(table, 0, properties)
        self._truncate(table, version.slot)
        self._publish(version)

    def record(self, name: str, **properties: Any) -> None:
        """Merge ``properties`` into the table's existing properties without changing its data."""
        self._publish(self._live(name).revised([], properties))

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows, matching columns by name. The caller is responsible for validating keys."""
        live = self._live(name)
        self._writer(live, rows).mode("append").parquet(self._storage.path(live.slot))
        self._update_catalog(live)

    def write_part(
        self, table: Table, partition: str, rows: DataFrame, mode: str = "overwrite"
    ) -> None:
        """Overwrite a single partition, or append to it if ``mode`` is ``"append"``."""
        self.create(table)
        live = self._live(table.name)
        conform_to_schema(rows, table).write.mode(mode).parquet(
            self._storage.path(live.folder(partition))
        )
        self._update_catalog(live)

    def replace_parts(
        self,
        name: str,
        partitions: Collection[str],
        rows: DataFrame,
        expected_rows: int | None = None,
        **properties: Any,
    ) -> None:
        """Like `replace`, but for the given month or bucket partitions; others stay untouched."""
        live = self._live(name)
        observation = Observation()
        version = live.revised(partitions, properties)
        partition_value = partition_expr(live.table)
        labeled_df = _with_partition_label(
            live.table, rows, ~partition_value.isin(*live.in_twin)
        )
        observed_df = labeled_df.observe(
            observation, collect_set(partition_value).alias("parts")
        )
        writer = observed_df.write.partitionBy(_PART).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self._storage.path(live.slot))
        written_partitions = set(observation.get["parts"])
        if unexpected := sorted(written_partitions - set(partitions)):
            raise ValueError(
                f"rows for {name} lie outside the parts to replace: {unexpected}"
            )
        for empty_partition in set(partitions) - written_partitions:
            self._truncate(live.table, version.folder(empty_partition))
        self._check_count(version, partitions, expected_rows)
        self._publish(version)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        expected_rows: int | None = None,
        **properties: Any,
    ) -> None:
        """Atomically replace the table's data. The new rows may be derived from the table itself.

        If the written row count differs from ``expected_rows``, the table is left unchanged.
        ``properties`` are merged into the existing properties in the same commit.
        """
        version = _Version(table, 0, properties)
        if versions := self._versions(table.name):
            version = versions[-1].successor(table, properties)
        writer = self._writer(version, rows).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(self._storage.path(version.slot))
        self._check_count(version, None, expected_rows)
        self._publish(version)

    def drop(self, name: str) -> None:
        """Drop the table and its data. A folder without a commit marker is left untouched."""
        if not self.has(name):
            return
        live = self._live(name)
        # Truncate the inactive slot first: if only it remained, it would be treated as live.
        self._truncate(live.table, live.successor(live.table, {}).slot)
        self._truncate(live.table, live.slot)
        if self._is_attached():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{name}")

    def attach(self) -> str:
        """Register the tables in the Spark SQL catalog and return the database name.

        The database is created if it does not exist, and is kept in sync with later changes.
        Month-partitioned tables get the partition column `STORED_MONTH` (e.g. ``2025-09``), which
        supports partition pruning. Other partitioned tables get `STORED_PART`.
        """
        location = sql_string(self._storage.folder)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )
        for name in self.table_names():
            self._register(self._live(name))
        return self.database

    def _versions(self, name: str) -> list[_Version]:
        """Return a table's committed versions in order, with the live version last."""
        marker_paths = [
            f"{name}/{slot}/{marker}" for slot in _SLOTS for marker in _MARKER_FILES
        ]
        markers = [
            json.loads(self._storage.read_text(p))
            for p in marker_paths
            if self._storage.exists(p)
        ]
        versions = [
            _Version(**marker | {"table": Table(**marker["table"])})
            for marker in markers
        ]
        return sorted(
            versions, key=lambda version: (version.generation, version.revision)
        )

    def _live(self, name: str) -> _Version:
        if versions := self._versions(name):
            return versions[-1]
        raise MissingTableError(f"there is no table {name} in {self._storage.folder}")

    def _parts(self, version: _Version) -> list[str] | None:
        """Return the partitions with a live folder, or None if the slot is unpartitioned."""
        entries = (entry.partition("=") for entry in self._storage.names(version.slot))
        labels = {label for column, _, label in entries if column == _PART}
        partitions = {label.removesuffix(_TWIN) for label in labels}
        return (
            sorted(p for p in partitions if version.label(p) in labels)
            if labels
            else None
        )

    def _scan(self, version: _Version, requested: Collection[str] | None) -> DataFrame:
        ddl = version.table.ddl
        root = self._storage.path(version.slot)
        stored_partitions = self._parts(version)
        if stored_partitions is None and requested is None:
            return self.spark.read.schema(ddl).parquet(root)
        partitions = [
            p for p in stored_partitions or [] if requested is None or p in requested
        ]
        if not partitions:
            return literal_rows(self.spark, [], ddl)
        reader = self.spark.read.schema(f"{ddl}, {_PART} string").option(
            "basePath", root
        )
        df = reader.parquet(
            *(self._storage.path(version.folder(p)) for p in partitions)
        )
        labels = ", ".join(sql_string(version.label(p)) for p in partitions)
        return df.filter(f"{_PART} IN ({labels})").drop(_PART)

    def _check_count(
        self,
        version: _Version,
        partitions: Collection[str] | None,
        expected: int | None,
    ) -> None:
        if (
            expected is not None
            and (actual := self._scan(version, partitions).count()) != expected
        ):
            raise RowCountError(
                f"{version.table.name}: wrote {actual} rows, not {expected}"
            )

    def _writer(self, version: _Version, rows: DataFrame) -> DataFrameWriter:
        partition_value = partition_expr(version.table)
        if partition_value is None:
            return conform_to_schema(rows, version.table).write
        return _with_partition_label(
            version.table, rows, partition_value.isin(*version.in_twin)
        ).write.partitionBy(_PART)

    def _truncate(self, table: Table, folder: str) -> None:
        if self._storage.exists(folder):
            empty_df = literal_rows(self.spark, [], table.ddl)
            empty_df.write.mode("overwrite").parquet(self._storage.path(folder))

    def _publish(self, version: _Version) -> None:
        marker_path = f"{version.slot}/{_MARKER_FILES[version.revision % 2]}"
        self._storage.write_text(marker_path, json.dumps(asdict(version)))
        self._update_catalog(version)

    def _is_attached(self) -> bool:
        return self.spark.catalog.databaseExists(self.database)

    def _update_catalog(self, version: _Version) -> None:
        if self._is_attached():
            self._register(version)

    def _register(self, version: _Version) -> None:
        table = version.table
        partitions = self._parts(version)
        qualified_name = f"{self.database}.{quoted(table.name)}"
        partition_column = STORED_MONTH if table.month_of else STORED_PART
        is_partitioned = partitions is not None or partition_expr(table) is not None
        keys = {
            f"foreign_key.{name}": parent for name, parent in table.foreign_keys.items()
        }
        keys["primary_key"] = table.key or ""
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({table.ddl}) USING parquet "
            + (f"PARTITIONED BY ({partition_column} string) " if is_partitioned else "")
            + f"LOCATION {sql_string(self._storage.path(version.slot))} TBLPROPERTIES ("
            + ", ".join(
                f"{sql_string(name)} = {sql_string(value)}"
                for name, value in keys.items()
            )
            + ")"
        )
        if partitions:
            partition_specs = " ".join(
                f"PARTITION ({partition_column} = {sql_string(partition)}) "
                f"LOCATION {sql_string(self._storage.path(version.folder(partition)))}"
                for partition in partitions
            )
            self.spark.sql(f"ALTER TABLE {qualified_name} ADD {partition_specs}")


def _with_partition_label(
    table: Table, rows: DataFrame, use_alternate: Column
) -> DataFrame:
    """Conform rows to the table's schema and add the label of their target partition folder."""
    label = concat(partition_expr(table), when(use_alternate, _TWIN).otherwise(""))
    # Rebalancing writes a small partition as one file and splits a large one across many tasks.
    return (
        conform_to_schema(rows, table).withColumn(_PART, label).hint("rebalance", _PART)
    )
