"""Read and write CSV files with headers. Any text written here round-trips unchanged."""

import logging
import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    when,
)

from starmart.functions.cells import is_missing, read_as
from starmart.functions.columns import quoted
from starmart.operators.cleaning import ROW_NO, typed
from starmart.operators.joins import lookup_join
from starmart.operators.ordered import running_sum, sliced_window
from starmart.runtime import spool, spool_and_observe
from starmart.schema import Table
from starmart.sources.storage import Storage

log = logging.getLogger(__name__)

# Columns holding the error reason and the text of an invalid line.
FAULT, LINE_TEXT = "fault", "line_text"
MALFORMED_LINE = "malformed line"
UNREADABLE_ID = "unreadable id"

_CORRUPT_RECORD_COLUMN = "_ragged_line"
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default Spark reads both an empty field and "" as null. Using a Unicode noncharacter as the
# null value preserves the quoted empty string.
_NULL_VALUE = "\uffff"
# Cap the file size, because a file with multiline fields is read by a single task.
_MAX_ROWS_PER_FILE = 2_000_000


class MalformedFileError(ValueError):
    """Raised when a file has lines that do not match its header, or ids that cannot be parsed."""


def read_csv(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read a CSV file, or a folder of files with identical headers, with all columns as strings.

    A file is read in parallel unless a field contains a line break. By default this is detected by
    a parallel scan for unclosed quotes; pass ``multi_line`` to skip the scan. The read fails if a
    line has more or fewer fields than the header, or if headers differ between files.
    """
    return spark.read.options(
        **_reader_options(spark, path, multi_line), mode="FAILFAST"
    ).csv(path)


def _reader_options(spark: SparkSession, path: str, multi_line: bool | None) -> dict:
    if multi_line is None:
        quote_count = length("value") - length(replace("value", lit('"')))
        unclosed_df = spark.read.text(path).filter(
            col("value").contains('"') & (quote_count % 2 == 1)
        )
        if multi_line := unclosed_df.count() > 0:
            log.info(
                "%s has fields that span lines; each of its files is read by one task",
                path,
            )
    # With column pruning enabled, the parser would not detect a line that has too many fields.
    strict_options = {"enforceSchema": False, "columnPruning": False}
    return {
        "multiLine": multi_line,
        "nullValue": _NULL_VALUE,
        **strict_options,
        **_DIALECT,
    }


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a folder of CSV files with headers, preserving any sort order."""
    rows.write.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE).csv(
        path, mode="overwrite", **_DIALECT
    )


def prepared_name(table: Table) -> str:
    """Return the name of a table's prepared file."""
    return "prepared_" + table.source_name.removeprefix("raw_")


def find_file(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of the file or subfolder ``name`` or ``name.csv`` in a folder.

    Falls back to the single entry whose name contains the last token of ``name`` as a whole token,
    so ``raw_sales`` also matches ``sales_2025.csv``.
    """
    storage = Storage(spark, folder)
    entries = storage.names()
    last_token = name.lower().rsplit("_", 1)[-1]
    matches = [entry for entry in entries if entry.removesuffix(".csv") == name] or [
        entry for entry in entries if last_token in re.split(r"[\W_]+", entry.lower())
    ]
    if len(matches) != 1:
        raise FileNotFoundError(
            f"expected one input for {name} in {folder}, found {matches}"
        )
    return storage.path(matches[0])


def bind_columns(df: DataFrame, table: Table, columns: Sequence[str]) -> DataFrame:
    """Select the given table columns by matching CSV header names, plus ``row_no`` if present.

    Case and punctuation are ignored, so ``CustomerID`` matches ``customer_id``.
    """

    def normalize(name: str) -> str:
        return re.sub(r"[\W_]", "", name).lower()

    headers = {normalize(header): header for header in reversed(df.columns)}
    column_mapping = {
        name: name for name in (ROW_NO, _CORRUPT_RECORD_COLUMN) if name in df.columns
    }
    for name in columns:
        alias = table.header_aliases.get(name, name)
        column_mapping[name] = headers.get(normalize(name)) or headers.get(
            normalize(alias)
        )
    if missing_columns := [
        name for name, header in column_mapping.items() if header is None
    ]:
        raise ValueError(
            f"the input for {table.name} lacks {', '.join(missing_columns)}"
        )
    return df.select(
        *(col(quoted(header)).alias(name) for name, header in column_mapping.items())
    )


def with_file_order(df: DataFrame) -> DataFrame:
    """Ensure a file scan has a ``row_no``: cast the existing one, or number rows in file order."""
    if ROW_NO in df.columns:
        return df.withColumn(ROW_NO, col(ROW_NO).try_cast("bigint"))
    # Directly after the scan, monotonically_increasing_id is consecutive within each file block,
    # so only the blocks need sorting, not the rows.
    block = struct("_metadata.file_path", "_metadata.file_block_start").alias("block")
    monotonic_id = monotonically_increasing_id().alias("rising")
    indexed_df = spool(df.select(struct("*").alias("cells"), block, monotonic_id))
    blocks_df = indexed_df.groupBy("block").agg(
        count("*").alias("size"), F.max("rising").alias("last")
    )
    block_ends_df = sliced_window(blocks_df, [], ["block"], end=running_sum("size"))
    offsets_df = spool(
        block_ends_df.select("block", (col("end") - col("last")).alias("shift"))
    )
    row_no = (col("rising") + col("shift")).alias(ROW_NO)
    return lookup_join(indexed_df, offsets_df, "block").select(row_no, "cells.*")


def read_raw(
    spark: SparkSession, folder: str, table: Table, ordered: bool = True
) -> DataFrame:
    """Read a table's raw file, casting only the key columns and flagging errors in `FAULT`.

    ``ordered`` ensures that the result has a ``row_no`` column.
    """
    path = find_file(spark, folder, table.source_name)
    raw_df = _read_checked(spark, path, table, table.source_columns, ordered)
    key_columns = (table.key, *table.foreign_keys)
    return raw_df.withColumns(
        {name: read_as(name, table.columns[name]) for name in key_columns}
    )


def read_prepared(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Parse a table's prepared file once into the declared types; see `spool_and_validate`."""
    path = find_file(spark, folder, prepared_name(table))
    df = _read_checked(spark, path, table, table.prepared_columns, ordered=False)
    return spool_and_validate(typed(df.drop(ROW_NO), table), prepared_name(table))


def spool_and_validate(rows: DataFrame, file_name: str) -> DataFrame:
    """Materialize a file's rows as Parquet, and raise `MalformedFileError` if any has a `FAULT`."""
    error_sample = concat(FAULT, lit(": "), left(LINE_TEXT, lit(200)))
    spooled_df, errors = spool_and_observe(
        rows, count=count(FAULT), example=F.min(error_sample)
    )
    if errors["count"]:
        raise MalformedFileError(
            f"{file_name} has {errors['count']} broken lines ({errors['example']})"
        )
    return spooled_df.drop(FAULT, LINE_TEXT)


def _read_checked(
    spark: SparkSession, path: str, table: Table, columns: Sequence[str], ordered: bool
) -> DataFrame:
    """Read the given columns, populating `FAULT` and `LINE_TEXT` for invalid lines."""
    options = _reader_options(spark, path, None)
    header_schema = spark.read.options(**options).csv(path).schema
    reader = spark.read.schema(header_schema.add(_CORRUPT_RECORD_COLUMN, "string"))
    df = reader.options(
        **options, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    ).csv(path)
    df = bind_columns(with_file_order(df) if ordered else df, table, columns)
    id_columns = [name for name in columns if table.columns[name] == "bigint"]
    invalid_id_conditions = (
        ~is_missing(name) & read_as(name, "bigint").isNull() for name in id_columns
    )
    error_reason = when(isnotnull(_CORRUPT_RECORD_COLUMN), MALFORMED_LINE).when(
        reduce(or_, invalid_id_conditions, lit(False)), UNREADABLE_ID
    )
    line_text = coalesce(_CORRUPT_RECORD_COLUMN, array_join(array(*columns), ",", ""))
    flagged_df = df.withColumn(FAULT, error_reason)
    return flagged_df.withColumn(LINE_TEXT, when(isnotnull(FAULT), line_text)).drop(
        _CORRUPT_RECORD_COLUMN
    )
