"""Unicode-aware text cleaning. The ``_sql`` variants take and return Spark SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, translate

from starmart.functions.columns import ColumnOrName, quoted, sql_string

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_sql(expr: str) -> str:
    """Build the SQL expression for `strip_whitespace`."""
    return f"btrim({expr}, {sql_string(WHITE_SPACE)})"


def title_sql(expr: str) -> str:
    """Build the SQL expression for `title_case`.

    ``initcap`` only treats spaces as word boundaries and would give ``South-west``, so a temporary
    space is inserted before each run of letters and removed afterwards.
    """
    spaced_sql = rf"regexp_replace({expr}, r'\pL+', ' $0')"
    # A dotted capital I would become "i" plus a combining dot, which ends the run of letters.
    spaced_sql = f"regexp_replace({spaced_sql}, '(?<! )İ', 'i')"
    return rf"regexp_replace(initcap({spaced_sql}), r' (?=\pL)', '')"


def strip_whitespace(col_name: str) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` misses tabs and no-break spaces."""
    return F.expr(strip_sql(quoted(col_name)))


def title_case(col_name: str) -> Column:
    """Uppercase the first letter in each run of letters and lowercase the rest."""
    return F.expr(title_sql(quoted(col_name)))


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase each code point independently of its context, preserving the string length."""
    return lower(translate(text, "İΣ", "iσ"))
