"""Parse, normalize and deduplicate raw exports."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, desc, lit, nanvl

from starmart.functions.cells import read_as, to_integer, to_label, to_number, to_text
from starmart.functions.columns import ColumnOrName, quoted
from starmart.schema import Table

ROW_NO = "row_no"
CHANGE_ORDER = ("changed_at", "change_id")

_FLOATING_TYPES = ("float", "double")
_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")


def typed(df: DataFrame, table: Table) -> DataFrame:
    """Leniently parse string columns to the table's declared types and normalize label columns.

    Undeclared and non-string columns pass through unchanged.
    """
    return df.withColumns(
        {
            name: (
                to_label(name)
                if name in table.labels
                else read_as(name, table.columns[name])
            )
            for name, data_type in df.dtypes
            if name in table.columns and data_type == "string"
        }
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Infer and apply types for string columns with no declared schema, scanning all rows.

    A column becomes bigint or double if every non-missing value parses as that type. Spark's
    built-in schema inference falls back to string at the first ``NA``.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    if not string_cols:
        return df
    parsers = (to_text, to_integer, to_number)
    counts_df = df.agg(
        *(array(*(count(parse(name)) for parse in parsers)) for name in string_cols)
    )

    def infer_column_type(
        non_null_count: int, integer_count: int, numeric_count: int
    ) -> str:
        if not non_null_count or numeric_count < non_null_count:
            return "string"
        return "bigint" if integer_count == non_null_count else "double"

    types = {
        name: infer_column_type(*counts)
        for name, counts in zip(string_cols, counts_df.first())
    }
    return df.withColumns({name: read_as(name, types[name]) for name in string_cols})


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns by name and cast them strictly to their declared types.

    Invalid casts raise an error under ANSI mode. Floating-point values cast to an integer type
    are rounded half to even; a plain cast would truncate them.
    """
    source_types = dict(df.dtypes)

    def build_cast_expr(name: str, data_type: str) -> str:
        expr = quoted(name)
        if source_types.get(name) in _FLOATING_TYPES and data_type in _INTEGRAL_TYPES:
            expr = f"rint({expr})"
        return f"cast({expr} AS {data_type}) AS {quoted(name)}"

    return df.selectExpr(
        *(build_cast_expr(name, data_type) for name, data_type in table.columns.items())
    )


def missing_as_null(df: DataFrame) -> DataFrame:
    """Replace missing-value markers and NaN with null, leaving all other values unchanged."""
    column_exprs = {}
    for name, data_type in df.dtypes:
        if data_type == "string":
            column_exprs[name] = to_text(name)
        elif data_type in _FLOATING_TYPES:
            column_exprs[name] = nanvl(quoted(name), lit(None))
    return df.withColumns(column_exprs)


def normalize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip and title-case the given columns."""
    return df.withColumns({name: to_label(name) for name in columns})


def fill_missing(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls in the given columns with their default values."""
    return df.fillna(dict(defaults)) if defaults else df


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = (ROW_NO,)
) -> DataFrame:
    """Deduplicate by key, keeping the first row (``dropDuplicates`` keeps an arbitrary one).

    Rows with a null in any key column are dropped. Spark plans this filter as a window group limit
    on both sides of the shuffle, so each input partition shuffles at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        drop_null_rows(df, *keys)
        .withColumn("_place", row_number)
        .filter("_place = 1")
        .drop("_place")
    )


def latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change per non-null key, ordered by ``changed_at``, then ``change_id``."""
    return first_per_key(changes, keys, [desc(name) for name in CHANGE_ORDER])


def prepared(raw_df: DataFrame, table: Table) -> DataFrame:
    """Parse a raw export, normalize its labels and keep the first row per non-null primary key."""
    return first_per_key(typed(raw_df, table), [table.key]).select(
        *table.source_columns
    )


def dedupe_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns``, with each group's first ``row_no`` and row count (``copies``).

    Missing values compare as equal and are returned as nulls.
    """
    return (
        missing_as_null(df)
        .groupBy(*map(quoted, columns))
        .agg(F.min(ROW_NO).alias(ROW_NO), count("*").alias("copies"))
        .select(ROW_NO, *map(quoted, columns), "copies")
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, supports predicate pushdown."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))
