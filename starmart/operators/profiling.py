"""Data profiling for source tables before they are loaded.

Each operator takes DataFrames keyed by table name and returns their results as one DataFrame.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    row_number,
    sqrt,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from starmart.functions.cells import is_missing, read_as, to_label, to_number
from starmart.functions.columns import quoted
from starmart.functions.measures import ratio, round_half_even
from starmart.operators.cleaning import ROW_NO, missing_as_null
from starmart.operators.ordered import group_sum
from starmart.operators.quantiles import quantile, sorted_values
from starmart.runtime import literal_rows, union_all

Tables = Mapping[str, DataFrame]

_MISSING, _UNREADABLE, _ROUNDED, _READABLE = range(4)
# A single task merges the sketches from all partitions, so cap the partition count.
_MAX_SKETCHES = 4096


def for_each_table(
    tables: Tables, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``profile_fn`` to each table and union the results, prepending ``table_name``."""
    return union_all(
        profile_fn(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _explode_per_column(exprs: Mapping[str, Column], alias: str) -> Column:
    """Build a generator that unpivots ``exprs`` into ``column_name`` and value rows."""
    pairs = [
        struct(lit(key).alias("column_name"), v.alias(alias))
        for key, v in exprs.items()
    ]
    return inline(array(*pairs))


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def shapes(tables: Tables) -> DataFrame:
    """Return the ``row_count`` and ``column_count`` of each table."""

    def get_shape(rows: DataFrame) -> DataFrame:
        column_count = lit(len(rows.columns))
        return rows.agg(
            F.count("*").alias("row_count"), column_count.alias("column_count")
        )

    return for_each_table(tables, get_shape)


def preview(tables: Tables, size: int = 5, order_by: str = ROW_NO) -> DataFrame:
    """Return each table's shape and first rows, unpivoted so that all tables share one schema.

    ``order_by`` is the sort column and is excluded from the output.
    """

    def preview_table(rows: DataFrame) -> DataFrame:
        names = [name for name in rows.columns if name != order_by]
        cells = array(*(col(quoted(name)).cast("string") for name in names))
        return (
            rows.orderBy(order_by)
            .limit(size)
            .withColumn("preview_no", row_number().over(Window.orderBy(order_by)))
            .select("preview_no", posexplode(cells).alias("place", "cell"))
            .select(
                "preview_no",
                (col("place") + 1).alias("column_no"),
                lit(names)[col("place")].alias("column_name"),
                "cell",
                rows.agg(F.count("*")).scalar().alias("row_count"),
                lit(len(names)).alias("column_count"),
            )
        )

    return for_each_table(tables, preview_table)


def missing_values(tables: Tables) -> DataFrame:
    """Count missing values for each column that has any, along with the table's total."""

    def count_missing(rows: DataFrame) -> DataFrame:
        null_counts = [count_if(isnull(quoted(name))) for name in rows.columns]
        return (
            missing_as_null(rows)
            .agg(array(*null_counts).alias("counts"), F.count("*").alias("row_count"))
            .select("*", posexplode("counts").alias("place", "missing_cells"))
            .filter(col("missing_cells") > 0)
            .select(
                lit(rows.columns)[col("place")].alias("column_name"),
                "missing_cells",
                F.expr("aggregate(counts, 0L, (a, b) -> a + b)").alias(
                    "table_missing_cells"
                ),
                "row_count",
            )
        )

    return for_each_table(tables, count_missing)


def duplicate_rows(tables: Tables) -> DataFrame:
    """Count exact duplicate rows (excluding first occurrences) and duplicate groups per table."""

    def count_duplicates(rows: DataFrame) -> DataFrame:
        frequency = col("_copies")
        return (
            missing_as_null(rows)
            .groupBy(*map(quoted, rows.columns))
            .agg(F.count("*").alias("_copies"))
            .agg(
                zeroifnull(F.sum(frequency)).alias("row_count"),
                zeroifnull(F.sum(frequency - 1)).alias("duplicate_count"),
                count_if(frequency > 1).alias("duplicate_groups"),
            )
        )

    return for_each_table(tables, count_duplicates)


def numeric_summary(tables: Tables) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles per numeric column."""
    spark = next(iter(tables.values())).sparkSession
    columns, value_dfs = [], []
    for table_name, df in tables.items():
        names = numeric_columns(df)
        values = array(*(col(quoted(name)).cast("double") for name in names))
        value_dfs.append(
            df.select(posexplode(values.cast("array<double>")).alias("place", "cell"))
            .filter("NOT isnan(cell)")
            .select((col("place") + len(columns)).alias("column_id"), "cell")
        )
        columns += [
            (len(columns) + index, table_name, name) for index, name in enumerate(names)
        ]

    value = col("value")
    frequency = col("copies")
    count = col("value_count")
    mean = col("value_sum") / count
    deviation = value - mean
    statistics = {
        # Summing large IDs loses precision. Adding the mean deviation corrects the error.
        "mean_value": F.max(mean) + F.sum(frequency * deviation) / count,
        "std_value": sqrt(ratio(F.sum(frequency * deviation * deviation), count - 1)),
        "min_value": F.min(value),
        "q25": quantile(0.25),
        "q50": quantile(0.5),
        "q75": quantile(0.75),
        "max_value": F.max(value),
    }
    summary = (
        sorted_values(
            union_all(value_dfs),
            ["column_id"],
            "cell",
            value_sum=group_sum(value * frequency),
        )
        .groupBy("column_id", "value_count")
        .agg(*(round_half_even(expr).alias(name) for name, expr in statistics.items()))
    )
    return (
        literal_rows(
            spark, columns, "column_id int, table_name string, column_name string"
        )
        .join(summary, "column_id", "left")
        .select(
            "table_name",
            "column_name",
            zeroifnull(count).alias("value_count"),
            *statistics,
        )
    )


def coercion_failures(raw_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Count the outcomes of casting string columns to the given types.

    Unreadable cells are non-missing values that a permissive load converts to null. The most
    frequent one usually points to the upstream problem.
    """

    def classify_cast(name: str, data_type: str) -> Column:
        status = when(is_missing(name), _MISSING)
        status = status.when(read_as(name, data_type).isNull(), _UNREADABLE)
        if data_type == "int":
            status = status.when(to_number(name) % 1 != 0, _ROUNDED)
        return struct(
            status.otherwise(_READABLE).alias("kind"), col(quoted(name)).alias("text")
        )

    unreadable_text = when(col("cell.kind") == _UNREADABLE, col("cell.text"))
    counts = (
        raw_df.select(
            _explode_per_column(
                {name: classify_cast(name, types[name]) for name in types}, "cell"
            )
        )
        .groupBy("column_name", "cell.kind", unreadable_text.alias("text"))
        .count()
    )
    # Placeholder rows keep an empty table's columns in the result without affecting the counts.
    placeholders = literal_rows(raw_df.sparkSession, zip(types), "column_name string")

    def count_cells(*statuses: int) -> Column:
        return F.sum(when(col("kind").isin(*statuses), col("count")).otherwise(0))

    return (
        union_all([counts, placeholders])
        .groupBy("column_name")
        .agg(
            count_cells(_MISSING).alias("missing_cells"),
            count_cells(_READABLE, _ROUNDED).alias("readable_cells"),
            count_cells(_UNREADABLE).alias("unreadable_cells"),
            count_cells(_ROUNDED).alias("rounded_cells"),
            min_by("text", struct(isnull("text"), -col("count"), "text")).alias(
                "commonest_unreadable"
            ),
        )
    )


def label_variants(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List each raw label with its normalized form and the number of variants of that form."""
    label_window = Window.partitionBy("column_name", "tidy_label")
    return (
        raw_df.select(
            _explode_per_column(
                {name: col(quoted(name)) for name in columns}, "raw_label"
            )
        )
        .filter(col("raw_label").isNotNull())
        .groupBy("column_name", "raw_label")
        .agg(to_label("raw_label").alias("tidy_label"), F.count("*").alias("row_count"))
        .withColumn("spellings", F.count("*").over(label_window))
    )


def approx_percentiles(
    rows: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99), accuracy: int = 4000
) -> DataFrame:
    """Estimate percentiles per numeric column in one pass, within ``1 / accuracy`` rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    sketches = {
        name: struct(
            F.count(quoted(name)).alias("value_count"),
            percentile_approx(
                col(quoted(name)).cast("double"), fractions, accuracy
            ).alias("values"),
        )
        for name in numeric_columns(rows)
    }
    return (
        rows.coalesce(_MAX_SKETCHES)
        .agg(_explode_per_column(sketches, "sketch"))
        .select("*", posexplode("sketch.values").alias("place", "approx_value"))
        .select(
            "column_name",
            lit(list(percentiles))[col("place")].alias("percentile_no"),
            "sketch.value_count",
            "approx_value",
        )
    )


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find the non-null values per column with a relative frequency of at least ``min_support``.

    The first pass keeps ``2 / min_support`` counters per column and has no false negatives. The
    second pass counts only those candidates. Neither pass shuffles the full set of keys.
    """
    sketch = rows.coalesce(_MAX_SKETCHES).freqItems(list(columns), min_support / 2)
    candidates = sketch.select(
        _explode_per_column(
            {name: col(f"{name}_freqItems") for name in columns}, "values"
        )
    ).select("column_name", explode("values").alias("key_value"))
    return (
        rows.select(
            _explode_per_column({name: col(name) for name in columns}, "key_value")
        )
        .join(broadcast(candidates), ["column_name", "key_value"], "left_semi")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("table_rows", rows.agg(F.count("*")).scalar())
        .filter(col("approx_rows") / col("table_rows") >= min_support)
    )
