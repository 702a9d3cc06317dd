"""Load a star schema with key constraints enforced and row counts reconciled."""

import datetime
import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from starmart.jobs.quarantine import quarantine
from starmart.jobs.rebuild import create_star, row_counts
from starmart.operators import keys
from starmart.operators.cleaning import conform_to_schema, typed
from starmart.operators.joins import scan_keys_in_batch_ranges, lookup_join
from starmart.runtime import (
    literal_rows,
    pin_and_observe,
    run_concurrently,
    spool,
    union_all,
)
from starmart.schema import StarSchema, Table
from starmart.sources.csv_files import read_prepared
from starmart.sources.warehouse import Warehouse
from starmart.stars import add_derived_columns

log = logging.getLogger(__name__)

ROW_COUNT_CHECKS = Table(
    "row_count_checks",
    {
        "table_name": "string",
        "source_rows": "bigint",
        "refused_rows": "bigint",
        "rows_before": "bigint",
        "expected_rows": "bigint",
        "actual_rows": "bigint",
        "status": "string",
    },
)

# Incoming DataFrames, keyed by target table name.
Batches = Mapping[str, DataFrame]


class BatchCheck(NamedTuple):
    """Input row count and key violation counts for one table's batch."""

    table_name: str
    offered_rows: int
    null_key_rows: int
    repeated_rows: int
    stored_key_rows: int
    orphan_rows: int

    @property
    def violations(self) -> list[str]:
        """One message per type of key violation found. Empty if the batch is valid."""
        counts = {
            "have no key": self.null_key_rows,
            "repeat a key": self.repeated_rows,
            "have a key that is already stored": self.stored_key_rows,
            "are orphans": self.orphan_rows,
        }
        return [
            f"{n} rows of {self.table_name} {reason}"
            for reason, n in counts.items()
            if n
        ]


class LoadCounts(NamedTuple):
    """The counts needed to reconcile a table's row count after a load."""

    table_name: str
    source_rows: int
    refused_rows: int = 0
    rows_before: int = 0


class KeyViolationError(ValueError):
    """Key validation failed before any write. ``checks`` holds the counts for every table."""

    def __init__(self, checks: Sequence[BatchCheck]):
        violations = [violation for check in checks for violation in check.violations]
        super().__init__("load refused: " + "; ".join(violations))
        self.checks = checks


def _get_parent_keys(
    warehouse: Warehouse, star: StarSchema, table: Table, batches: Batches
) -> keys.ParentKeys:
    """Return the parent keys the table may reference, both existing and incoming."""
    parent_dfs = {}
    for parent in map(star.table, table.foreign_keys.values()):
        existing_dfs = (
            [warehouse.read(parent.name)] if warehouse.has(parent.name) else []
        )
        parent_dfs[parent.name] = union_all([batches[parent.name], *existing_dfs])
    return keys.parent_keys(star, table, parent_dfs)


def _check_batch(
    warehouse: Warehouse,
    table: Table,
    batch_df: DataFrame,
    parent_keys: keys.ParentKeys,
) -> BatchCheck:
    existing_df = batch_df.limit(0)
    if warehouse.has(table.name):
        if warehouse.declaration(table.name).columns != table.columns:
            raise ValueError(
                f"{table.name} is stored with other columns; migrate it first"
            )
        existing_df = scan_keys_in_batch_ranges(
            warehouse.read(table.name), batch_df, table.key
        )
    counts = keys.count_violations(
        batch_df, table.key, existing_df, parent_keys
    ).first()
    log.info("%s: %d source rows", table.name, counts.offered_rows)
    return BatchCheck(table.name, **counts.asDict())


def enforce_keys(
    warehouse: Warehouse, star: StarSchema, batches: Batches, foreign_keys: bool = True
) -> list[BatchCheck]:
    """Validate the batches against each other and the warehouse; raise on any key violation."""

    def check_table(table: Table) -> BatchCheck:
        parent_keys = (
            _get_parent_keys(warehouse, star, table, batches) if foreign_keys else {}
        )
        return _check_batch(warehouse, table, batches[table.name], parent_keys)

    checks = run_concurrently(
        warehouse.spark, [partial(check_table, table) for table in star.tables]
    )
    if any(check.violations for check in checks):
        raise KeyViolationError(checks)
    return checks


def resolve_stored_table(warehouse: Warehouse, table: Table) -> Table:
    """Prefer the stored table definition if it only adds derived columns, as a migration does."""
    stored = warehouse.declaration(table.name) if warehouse.has(table.name) else table
    is_extension = table.columns.items() <= stored.columns.items()
    return (
        stored
        if is_extension and stored.prepared_columns == table.prepared_columns
        else table
    )


def append_checked(
    warehouse: Warehouse,
    star: StarSchema,
    batches: Batches,
    as_of: datetime.date | None = None,
) -> list[BatchCheck]:
    """Append a batch to each table, dimensions first. Nothing is written on a key violation.

    Each table's enriched columns are derived during the load, with tenure computed at ``as_of``.
    Batches must be deterministic: validation reads the key columns, then the write reads them all.
    """
    star = StarSchema(
        star.name, [resolve_stored_table(warehouse, table) for table in star.tables]
    )
    batches = {
        t.name: conform_to_schema(
            add_derived_columns(batches[t.name], t.enriched, as_of), t
        )
        for t in star.tables
    }
    checks = enforce_keys(warehouse, star, batches)
    create_star(warehouse, star)
    for table in star.tables:
        warehouse.append(table.name, batches[table.name])
    return checks


def load_table(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    as_of: datetime.date | None = None,
) -> BatchCheck:
    """Cast, enrich, validate and append rows to a table whose parents are already loaded."""
    table = resolve_stored_table(warehouse, table)
    batch_df = spool(
        conform_to_schema(
            add_derived_columns(typed(df, table), table.enriched, as_of), table
        )
    )
    check = _check_batch(warehouse, table, batch_df, warehouse.parent_keys(table))
    if check.violations:
        raise KeyViolationError([check])
    warehouse.create(table)
    warehouse.append(table.name, batch_df)
    return check


def compare_row_counts(
    warehouse: Warehouse, load_counts: Sequence[LoadCounts]
) -> DataFrame:
    """Reconcile row counts and mark each table PASS or FAIL. Failures are logged, not raised."""
    actual_counts = row_counts(warehouse, [counts.table_name for counts in load_counts])
    results = []
    for counts in load_counts:
        expected = counts.rows_before + counts.source_rows - counts.refused_rows
        actual = actual_counts[counts.table_name]
        status, level = (
            ("PASS", logging.INFO) if actual == expected else ("FAIL", logging.WARNING)
        )
        log.log(
            level,
            "%s: %s has %d of %d rows",
            status,
            counts.table_name,
            actual,
            expected,
        )
        results.append((*counts, expected, actual, status))
    return literal_rows(warehouse.spark, results, ROW_COUNT_CHECKS.ddl)


def record_row_counts(
    warehouse: Warehouse, load_counts: Sequence[LoadCounts]
) -> DataFrame:
    """Run `compare_row_counts` and overwrite ``row_count_checks`` with the results."""
    results_df = compare_row_counts(warehouse, load_counts)
    warehouse.replace(ROW_COUNT_CHECKS, results_df)
    return results_df


def read_batches(
    spark: SparkSession,
    star: StarSchema,
    prepared_folder: str,
    as_of: datetime.date | None = None,
) -> Batches:
    """Read a star schema's prepared CSV files as typed DataFrames and add the enriched columns."""

    def read_batch(table: Table) -> tuple[str, DataFrame]:
        df = read_prepared(spark, prepared_folder, table)
        return table.name, add_derived_columns(df, table.enriched, as_of)

    return dict(
        run_concurrently(spark, [partial(read_batch, table) for table in star.tables])
    )


def load_star(
    spark: SparkSession,
    star: StarSchema,
    prepared_folder: str,
    location: str,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Load a star schema's prepared CSV files into its database at ``location``.

    Enriched columns, including any added by a migration, are derived during the load, with tenure
    computed at ``as_of``. Raises `MalformedFileError` or `KeyViolationError` before any write.
    Returns PASS or FAIL per table, as saved in ``row_count_checks``.
    """
    warehouse = Warehouse(spark, location, star.name)
    batches = read_batches(spark, star, prepared_folder, as_of)
    counts_before = row_counts(warehouse, star.table_names)
    checks = append_checked(warehouse, star, batches, as_of)
    load_counts = [
        LoadCounts(c.table_name, c.offered_rows, 0, counts_before[c.table_name])
        for c in checks
    ]
    return record_row_counts(warehouse, load_counts)


def load_declaration(
    spark: SparkSession,
    declaration: Mapping[str, Any],
    sources: Batches,
    location: str,
    batch: str = "all",
) -> DataFrame:
    """Create and load user-defined tables from a mapping (see `StarSchema.from_declaration`).

    A primary key violation fails the whole load. A row whose parent is missing or was itself
    rejected is quarantined under the name ``batch``, and the load continues. Returns PASS or FAIL
    per table, depending on whether loaded and rejected rows add up to the source row count.
    """
    star = StarSchema.from_declaration(declaration)
    warehouse = Warehouse(spark, location, star.name)
    batches = {
        table.name: conform_to_schema(sources[table.name], table)
        for table in star.tables
    }
    checks = enforce_keys(warehouse, star, batches, foreign_keys=False)
    counts_before = row_counts(warehouse, star.table_names)
    create_star(warehouse, star)
    load_counts = []
    for table, check in zip(star.tables, checks):
        rejected_count = _append_or_quarantine(
            warehouse, table, batches[table.name], batch
        )
        load_counts.append(
            LoadCounts(
                table.name,
                check.offered_rows,
                rejected_count,
                counts_before[table.name],
            )
        )
    return record_row_counts(warehouse, load_counts)


def _append_or_quarantine(
    warehouse: Warehouse, table: Table, df: DataFrame, batch: str
) -> int:
    """Append rows with valid foreign keys, quarantine the orphans and return the orphan count."""
    if not table.foreign_keys:
        warehouse.append(table.name, df)
        return 0
    is_orphan = col(keys.IS_ORPHAN)
    flagged_df, metrics = pin_and_observe(
        keys.flag_orphans(df, warehouse.parent_keys(table)), refused=count_if(is_orphan)
    )
    orphans_df = flagged_df.filter(is_orphan).select(
        *table.columns, lit(keys.ORPHAN).alias(keys.REASON)
    )
    quarantine(warehouse, table.name, batch, orphans_df)
    warehouse.append(table.name, flagged_df.filter(~is_orphan))
    return metrics["refused"]


def audit_row_counts(warehouse: Warehouse, star: StarSchema, raw: Batches) -> DataFrame:
    """Compare each table's row count with the number of distinct keys in its raw export."""

    def count_source_rows(table: Table) -> LoadCounts:
        row_count, distinct_count = (
            raw[table.name].agg(count("*"), count_distinct(table.key)).first()
        )
        return LoadCounts(
            table.name, row_count, refused_rows=row_count - distinct_count
        )

    load_counts = run_concurrently(
        warehouse.spark, [partial(count_source_rows, table) for table in star.tables]
    )
    results_df = compare_row_counts(warehouse, load_counts).drop(
        "refused_rows", "rows_before"
    )
    return results_df.select(lit(star.name).alias("star"), "*")


def read_denormalized(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read a table and recursively join in the attributes of its parent tables.

    Attributes are null where the foreign key is null. Conflicting column names are prefixed with
    the name of the foreign key.
    """
    df = warehouse.read(table_name)
    for foreign_key, parent in warehouse.declaration(table_name).foreign_keys.items():
        parent_df = read_denormalized(warehouse, parent)
        parent_key = warehouse.declaration(parent).key
        aliases = {
            column: f"{foreign_key}_{column}" if column in df.columns else column
            for column in parent_df.columns
            if column != parent_key
        }
        lookup_df = parent_df.select(parent_key, *aliases).toDF(
            foreign_key, *aliases.values()
        )
        df = lookup_join(df, lookup_df, foreign_key).select(
            *df.columns, *aliases.values()
        )
    return df
