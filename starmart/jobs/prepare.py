"""Clean raw exports into files that load without key violations, accounting for every row."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
)

from starmart.functions.cells import to_label
from starmart.operators import keys
from starmart.operators.cleaning import fill_missing, prepared, typed
from starmart.runtime import literal_rows, run_concurrently, spool, spool_and_observe
from starmart.schema import StarSchema, Table
from starmart.sources.csv_files import (
    FAULT,
    find_file,
    prepared_name,
    read_csv,
    read_raw,
    write_csv,
)
from starmart.sources.storage import Storage
from starmart.stars import add_derived_columns

_DROP_REASONS = {
    "null_id_rows": keys.NULL_ID,
    "repeated_rows": keys.REPEATED,
    "orphan_rows": keys.ORPHAN,
}
_METRICS = (
    "rows_in",
    *_DROP_REASONS,
    "kept_rows",
    "labels_changed",
    "null_cells",
    "broken_rows",
)
_LINE = "_line"


def apply_defaults_and_computed_columns(df: DataFrame, table: Table) -> DataFrame:
    """Fill missing values in a typed DataFrame with defaults and add the computed columns."""
    filled_df = fill_missing(df, table.defaults)
    return add_derived_columns(filled_df, table.computed).select(
        *table.prepared_columns
    )


def build_loadable_tables(
    star: StarSchema, raw: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the rows that `prepare_files` keeps as lazy DataFrames, without collecting metrics.

    Both ``raw`` and the result are keyed by table name.
    """

    def clean_table(table: Table) -> DataFrame:
        parent_keys = keys.parent_keys(star, table, raw)
        return apply_defaults_and_computed_columns(
            keys.drop_orphans(prepared(raw[table.name], table), parent_keys), table
        )

    return {table.name: clean_table(table) for table in star.tables}


def prepare_files(
    spark: SparkSession, star: StarSchema, raw_folder: str, prepared_folder: str
) -> DataFrame:
    """Write a prepared CSV for each raw CSV in the star schema, overwriting previous output.

    A row is dropped if it is malformed (it does not match the header, or its key cannot be parsed),
    has a null key, duplicates an earlier row's key, or is an orphan. Dropped rows are written
    unchanged to ``<prepared_folder>/quarantine``, with the reason. Returns one row of metrics per
    input file.
    """
    output = Storage(spark, prepared_folder)
    for table in star.tables:
        if find_file(spark, raw_folder, table.source_name) == output.path(
            prepared_name(table)
        ):
            raise ValueError(
                f"preparing {table.source_name} would overwrite its own input"
            )

    def read_source(table: Table) -> tuple[str, DataFrame]:
        df = read_raw(spark, raw_folder, table)
        return table.name, spool(df.withColumn(_LINE, monotonically_increasing_id()))

    raw = dict(
        run_concurrently(spark, [partial(read_source, table) for table in star.tables])
    )
    metric_rows = run_concurrently(
        spark,
        [partial(_prepare_table, star, table, raw, output) for table in star.tables],
    )
    schema = ", ".join(["table_name string", *(f"{name} bigint" for name in _METRICS)])
    return literal_rows(spark, metric_rows, schema)


def _prepare_table(
    star: StarSchema, table: Table, raw: Mapping[str, DataFrame], output: Storage
) -> tuple:
    reason = col(keys.REASON)
    raw_df = raw[table.name]
    well_formed = {
        name: df.filter(isnull(FAULT)).drop(FAULT) for name, df in raw.items()
    }
    parent_keys = keys.parent_keys(star, table, well_formed)
    flagged_df = keys.with_drop_reason(well_formed[table.name], table.key, parent_keys)
    dropped_df, metrics = spool_and_observe(
        flagged_df.unionByName(raw_df.withColumnRenamed(FAULT, keys.REASON)).filter(
            reason.isNotNull()
        ),
        broken_rows=count_if(~reason.isin(*_DROP_REASONS.values())),
        **{name: count_if(reason == value) for name, value in _DROP_REASONS.items()},
    )
    write_csv(dropped_df.drop(_LINE), output.path(f"quarantine/{table.source_name}"))

    path = output.path(prepared_name(table))
    observation = Observation()
    label_changes = (~to_label(name).eqNullSafe(col(name)) for name in table.labels)
    valid_df = raw_df.join(dropped_df.select(_LINE), _LINE, "left_anti").observe(
        observation,
        count_if(reduce(or_, label_changes, lit(False))).alias("labels_changed"),
    )
    write_csv(apply_defaults_and_computed_columns(typed(valid_df, table), table), path)

    written_df = read_csv(raw_df.sparkSession, path)
    written_count, *non_null_counts = written_df.agg(
        count("*"), *map(count, table.source_columns)
    ).first()
    metrics |= observation.get | {"rows_in": raw_df.count(), "kept_rows": written_count}
    metrics["null_cells"] = written_count * len(non_null_counts) - sum(non_null_counts)
    return (table.source_name, *(metrics[name] for name in _METRICS))
