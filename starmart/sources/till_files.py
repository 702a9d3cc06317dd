"""Parse raw point-of-sale files, which have varying headers and may contain malformed lines.

Spark's CSV reader applies one schema to all files, cannot number lines, and handles invalid quoting
heuristically. These files are therefore parsed with string functions. Fields are comma-separated,
may be enclosed in double quotes with inner quotes doubled, and never span lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    col,
    concat,
    count,
    count_if,
    floor,
    get,
    isnull,
    length,
    lit,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from starmart.functions.cells import is_missing, to_integer, to_number
from starmart.operators.cleaning import typed
from starmart.schema import Table

MALFORMED = "malformed"

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINES_PER_CHUNK = 4096


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as a row of ``file_name``, ``received_at`` and ``csv_text``."""
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select(
            substring_index("path", "/", -1).alias("file_name"),
            col("modificationTime").alias("received_at"),
            make_valid_utf8(col("content").cast("string")).alias("csv_text"),
        )
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields without unquoting them. Return null if the quoting is invalid."""
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")),
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _explode_lines(files_df: DataFrame) -> DataFrame:
    """Return each non-empty line with its file's ``header`` and its ``fields`` (null if malformed).

    Lines are repartitioned in chunks before parsing, so a large file is processed in parallel.
    """
    text = regexp_replace("csv_text", r"\A\x{FEFF}", "")
    header, fields = col("header"), col("fields")
    return (
        files_df.select("file_name", split(text, r"\r?\n").alias("lines"))
        .withColumn("header_text", get(array_remove("lines", ""), 0))
        .select(
            "file_name",
            "lines",
            array_position("lines", col("header_text")).alias("header_no"),
            transform(_split_fields(col("header_text")), _unquote).alias("header"),
        )
        .select(
            "file_name",
            "header_no",
            "header",
            posexplode("lines").alias("place", "line"),
        )
        .filter(col("line") != "")
        .repartition("file_name", floor(col("place") / _LINES_PER_CHUNK))
        .withColumns(
            {"line_no": col("place") + 1, "fields": _split_fields(col("line"))}
        )
        .select(
            "file_name",
            "line_no",
            "line",
            (col("line_no") > col("header_no")).alias("is_data"),
            header,
            when(array_size(fields) <= array_size(header), fields).alias("fields"),
        )
    )


def parse_header(text_column: str = "csv_text") -> Column:
    """Parse column names from the first non-empty line; null if it is missing or badly quoted."""
    text = regexp_replace(text_column, r"\A\x{FEFF}?(?:\r?\n)*+", "")
    return transform(
        _split_fields(nullif(split(text, r"\r?\n", 2)[0], lit(""))), _unquote
    )


def parse_lines(files_df: DataFrame, table: Table) -> DataFrame:
    """Parse files with `bind_lines` and cast the columns to the table's types."""
    return typed(bind_lines(files_df, table), table)


def bind_lines(files_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per data line, mapping fields to the table's columns by header name.

    ``status`` is ``ok``, ``short`` if the line has too few fields, or ``malformed`` if it has too
    many fields or it or its header is badly quoted. A malformed line has null values, and its raw
    text is preserved in ``line_text``.
    """

    def get_field(name: str) -> Column:
        position = array_position("header", name).cast("int")
        return _unquote(get("fields", position - 1))

    is_malformed = isnull("fields")
    status = (
        when(is_malformed, MALFORMED)
        .when(array_size("fields") < array_size("header"), "short")
        .otherwise("ok")
    )
    return (
        _explode_lines(files_df)
        .filter("is_data")
        .select(
            "file_name",
            "line_no",
            status.alias("status"),
            *(get_field(name).alias(name) for name in table.source_columns),
            when(is_malformed, col("line")).alias("line_text"),
        )
    )


def infer_schemas(files_df: DataFrame) -> DataFrame:
    """Return the row count, missing value count and inferred type of each column in each file."""
    cells_df = (
        _explode_lines(files_df)
        .filter(col("fields").isNotNull())
        .select(
            "file_name",
            "is_data",
            "fields",
            posexplode("header").alias("place", "name"),
        )
        .withColumn("cell", when(col("is_data"), _unquote(get("fields", "place"))))
    )
    counts_df = cells_df.groupBy(
        "file_name",
        (col("place") + 1).alias("column_no"),
        col("name").alias("column_name"),
    ).agg(
        count_if("is_data").alias("row_count"),
        count_if(~is_missing("cell")).alias("filled"),
        count(to_integer("cell")).alias("integers"),
        count(to_number("cell")).alias("numbers"),
    )
    non_missing_count = col("filled")
    inferred_type = (
        when(non_missing_count == 0, "empty")
        .when(non_missing_count == col("integers"), "bigint")
        .when(non_missing_count == col("numbers"), "double")
        .otherwise("string")
    )
    return counts_df.select(
        "file_name",
        "column_no",
        "column_name",
        "row_count",
        (col("row_count") - non_missing_count).alias("missing_cells"),
        inferred_type.alias("inferred_type"),
    )
