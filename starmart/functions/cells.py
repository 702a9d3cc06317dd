"""Lenient parsers for raw string columns. Values that cannot be parsed become null.

Casts are guarded by a regex because Spark's own casts are too permissive: Java parses ``7d`` and
``0x1p3`` as doubles, and ``2024`` casts to a date.

The parsers take a column name. Nearly every query starts with a dozen of them, so they are built
as SQL strings, which need one JVM call instead of hundreds.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starmart.functions.columns import quoted, sql_string
from starmart.functions.text import strip_sql, title_sql

# Null markers written by spreadsheets and DataFrame libraries. Case- and whitespace-sensitive.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_MISSING_MARKERS_SQL = ", ".join(map(sql_string, MISSING_MARKERS))
_NUMBER = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INTEGER = r"[+-]?\d++"
_ISO_DATE = r"(?!0000)\d{4}-\d\d?-\d\d?"
_NORMALIZED_ASCII_LABEL = r"\A[A-Z][a-z]*+(?:[ -][A-Z][a-z]*+)*+\z"


def _full_match_sql(name: str, pattern: str) -> str:
    """Build SQL for the stripped value if it fully matches, else null. Strips only when needed."""
    col_sql = quoted(name)
    return rf"""CASE WHEN {col_sql} RLIKE r'\A{pattern}\z' THEN {col_sql}
        WHEN {col_sql} RLIKE r'\A(?U:\s)*+{pattern}(?U:\s)*+\z' THEN {strip_sql(col_sql)}
    END"""


def is_missing(name: str) -> Column:
    """Check whether the value is null, empty or a missing-value marker. Never returns null."""
    return expr(f"{quoted(name)} IS NULL OR {quoted(name)} IN ({_MISSING_MARKERS_SQL})")


def to_text(name: str) -> Column:
    """Return the value unchanged, or null if it is missing."""
    return expr(
        f"CASE WHEN {quoted(name)} NOT IN ({_MISSING_MARKERS_SQL}) THEN {quoted(name)} END"
    )


def to_label(name: str) -> Column:
    """Strip and title-case the value. Return null if it is missing before or after normalizing."""
    col_sql = quoted(name)
    # Most labels are already normalized, and checking that is far cheaper than converting case. For
    # the rest, the one-element array lets the result be tested without computing it twice.
    return expr(f"""CASE WHEN {col_sql} IN ({_MISSING_MARKERS_SQL}) THEN NULL
            WHEN {col_sql} RLIKE r'{_NORMALIZED_ASCII_LABEL}' THEN {col_sql}
            ELSE get(filter(array({title_sql(strip_sql(col_sql))}), t -> t NOT IN ({_MISSING_MARKERS_SQL})), 0)
        END""")


def to_number(name: str) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    double_sql = f"try_cast({_full_match_sql(name, _NUMBER)} AS double)"
    return expr(f"nullif(nullif({double_sql}, double('inf')), double('-inf'))")


def to_count(name: str) -> Column:
    """Parse a number and round it half to even to a 32-bit integer."""
    return expr(
        f"try_cast(rint(try_cast({_full_match_sql(name, _NUMBER)} AS double)) AS int)"
    )


def to_integer(name: str) -> Column:
    """Parse optionally signed digits as a 64-bit integer."""
    return expr(f"try_cast({_full_match_sql(name, _INTEGER)} AS bigint)")


def to_id(name: str) -> Column:
    """Parse a 64-bit ID, also accepting values such as ``17.0`` exported from a float column.

    The value is never cast to double, which would lose precision above 2**53.
    """
    id_sql = _full_match_sql(name, _INTEGER + r"(?:\.0)?")
    return expr(f"try_cast(substring_index({id_sql}, '.', 1) AS bigint)")


def to_date(name: str, other_formats: Sequence[str] = ()) -> Column:
    """Parse a valid year-month-day date, falling back to each of ``other_formats`` in order."""
    exprs = [f"try_cast({_full_match_sql(name, _ISO_DATE)} AS date)"]
    exprs += [
        f"try_to_date({strip_sql(quoted(name))}, {sql_string(f)})"
        for f in other_formats
    ]
    return expr(f"coalesce({', '.join(exprs)})")


_PARSERS = {
    "bigint": to_id,
    "int": to_count,
    "double": to_number,
    "date": to_date,
    "string": to_text,
}


def read_as(name: str, data_type: str) -> Column:
    """Parse a string column as the given Spark SQL type."""
    return (
        _PARSERS[data_type](name)
        if data_type in _PARSERS
        else to_text(name).try_cast(data_type)
    )
