"""Load each delivered sales file atomically."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from starmart.functions.cells import is_missing, to_id
from starmart.functions.measures import total
from starmart.jobs.load import LoadCounts, record_row_counts
from starmart.jobs.quarantine import quarantine
from starmart.operators import keys
from starmart.operators.cleaning import typed
from starmart.operators.joins import scan_keys_in_batch_ranges, lookup_join
from starmart.runtime import spool, union_all
from starmart.sources.till_files import MALFORMED, bind_lines, parse_header, read_files
from starmart.sources.warehouse import Warehouse
from starmart.stars import SALES, add_derived_columns

LOADED = "loaded"


def load_files_atomically(
    warehouse: Warehouse, files: DataFrame | str, batch: str = "all"
) -> DataFrame:
    """Append sales from valid files, as if the files were loaded sequentially in arrival order.

    ``files`` is a directory or a DataFrame of ``file_name``, ``received_at`` and ``csv_text``.
    Returns ``stored_rows``, ``revenue`` and ``status`` per file, using the first matching status:

    - ``bad_header``: the header is missing, has invalid quoting or lacks a column;
    - ``bad_line``: a line has invalid quoting or too many fields;
    - ``bad_id``: an id cannot be parsed;
    - ``bad_key``: a transaction id is missing, duplicated within the file or already stored;
    - ``orphan``: a customer or product is unknown;
    - ``loaded``.

    Rejected files are recorded in ``quarantine_sales_files``. Reloading files appends no sales.
    """
    if isinstance(files, str):
        files = read_files(warehouse.spark, files)
    warehouse.create(SALES)
    fact = warehouse.declaration(SALES.name)
    key = SALES.key
    sales = _flag_invalid_sales(warehouse, files)
    validation_results = spool(_validate_files(files, sales))

    # A file that fails validation must not block later files from using its transaction ids.
    valid_files = validation_results.filter("fault IS NULL")
    candidate_keys = lookup_join(
        sales.select("file_name", key), valid_files, "file_name", "inner"
    )
    accepted_keys = _resolve_key_conflicts(
        candidate_keys.filter("NOT has_orphan").select("turn", key)
    )
    conflicts = lookup_join(
        candidate_keys, accepted_keys.toDF("taken_in", key), key, "inner"
    ).filter("taken_in < turn")
    conflicting_files = conflicts.select(
        "file_name", lit("bad_key").alias("clash")
    ).distinct()
    status = coalesce(
        "fault", "clash", when(col("has_orphan"), keys.ORPHAN), lit(LOADED)
    )
    results = spool(
        validation_results.join(conflicting_files, "file_name", "left").select(
            "file_name",
            status.alias("status"),
            when(status == LOADED, col("lines")).otherwise(0).alias("stored_rows"),
            when(status == LOADED, col("revenue")).otherwise(0).alias("revenue"),
        )
    )

    is_loaded = col("status") == LOADED
    rows_before = warehouse.read(fact.name).count()
    accepted_sales = sales.join(results.filter(is_loaded), "file_name", "left_semi")
    warehouse.append(fact.name, add_derived_columns(accepted_sales, fact.enriched))
    rejected_files = results.filter(~is_loaded).select(
        "file_name", col("status").alias(keys.REASON)
    )
    quarantine(warehouse, "sales_files", batch, rejected_files)
    loaded_row_count = results.agg(zeroifnull(F.sum("stored_rows"))).first()[0]
    record_row_counts(
        warehouse, [LoadCounts(fact.name, loaded_row_count, 0, rows_before)]
    )
    return results


def _flag_invalid_sales(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Parse all files into typed rows and add validation flags."""
    id_columns = [
        name for name, data_type in SALES.columns.items() if data_type == "bigint"
    ]
    has_bad_id = reduce(
        or_, (~is_missing(name) & to_id(name).isNull() for name in id_columns)
    )
    lines = spool(
        typed(bind_lines(files, SALES).withColumn("has_bad_id", has_bad_id), SALES)
    )
    existing_keys = scan_keys_in_batch_ranges(
        warehouse.read(SALES.name), lines, SALES.key
    )
    flagged = lookup_join(
        lines, existing_keys.withColumn("is_stored", lit(True)), SALES.key
    )
    return spool(keys.flag_orphans(flagged, warehouse.parent_keys(SALES)))


def _validate_files(files: DataFrame, sales: DataFrame) -> DataFrame:
    """Validate each file in isolation.

    Returns its arrival order (``turn``), its metrics and its first validation error (``fault``).
    """
    file_stats = sales.groupBy("file_name").agg(
        count("*").alias("lines"),
        total("sale_amount").alias("revenue"),
        bool_or(col("status") == MALFORMED).alias("has_bad_line"),
        bool_or("has_bad_id").alias("has_bad_id"),
        count_distinct(when(isnull("is_stored"), col(SALES.key))).alias("new_keys"),
        bool_or(keys.IS_ORPHAN).alias("has_orphan"),
    )
    missing_column_count = array_size(
        array_except(lit(SALES.source_columns), parse_header())
    )
    arrival_order = struct("received_at", "file_name").alias("turn")
    error = (
        when(~col("has_columns"), "bad_header")
        .when(col("has_bad_line"), "bad_line")
        .when(col("has_bad_id"), "bad_id")
        .when(col("new_keys") < col("lines"), "bad_key")
    )
    return (
        files.select(
            "file_name",
            arrival_order,
            missing_column_count.eqNullSafe(0).alias("has_columns"),
        )
        .join(file_stats, "file_name", "left")
        .select(
            "file_name", "turn", "lines", "revenue", "has_orphan", error.alias("fault")
        )
        .fillna({"lines": 0, "revenue": 0.0, "has_orphan": False})
    )


def _resolve_key_conflicts(candidate_keys: DataFrame) -> DataFrame:
    """Return the (``turn``, key) rows of files that share no key with an earlier accepted file.

    Each iteration accepts the files that are earliest for all their keys and drops the files that
    conflict with them. Only a chain of overlapping files needs more than a few iterations.
    """
    key, pending = SALES.key, spool(candidate_keys)
    accepted = [pending.limit(0)]
    while not pending.isEmpty():
        earliest_per_key = pending.groupBy(key).agg(F.min("turn").alias("first"))
        blocked = (
            lookup_join(pending, earliest_per_key, key)
            .filter("first < turn")
            .select("turn")
        )
        accepted.append(spool(pending.join(blocked, "turn", "left_anti")))
        resolved = (
            pending.join(accepted[-1], key, "left_semi").select("turn").distinct()
        )
        pending = spool(pending.join(resolved, "turn", "left_anti"))
    return union_all(accepted)
