"""Distributed checks for primary and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, zeroifnull

from starmart.functions.columns import quoted
from starmart.operators.cleaning import ROW_NO, missing_as_null, drop_null_rows
from starmart.operators.joins import lookup_join, materialize_keys
from starmart.runtime import spool, union_all
from starmart.schema import StarSchema, Table

IS_ORPHAN = "is_orphan"
REASON = "reason"
NULL_ID = "null id"
REPEATED = "repeated"
ORPHAN = "orphan"

# Maps each foreign key column to its distinct valid ids, held in a single column of the same name.
ParentKeys = Mapping[str, DataFrame]


def parent_keys(
    schema: StarSchema, table: Table, table_dfs: Mapping[str, DataFrame]
) -> ParentKeys:
    """Return the valid ids for each foreign key, given parent DataFrames keyed by table name."""
    return {
        name: table_dfs[parent]
        .select(col(schema.table(parent).key).alias(name))
        .distinct()
        for name, parent in table.foreign_keys.items()
    }


def flag_orphans(rows: DataFrame, parents: ParentKeys) -> DataFrame:
    """Add ``is_orphan``, which is true if any non-null foreign key has no matching parent."""
    joined_df = rows
    for name, parent_ids in parents.items():
        joined_df = lookup_join(
            joined_df, parent_ids.selectExpr("*", f"true AS _known_{name}"), name
        )
    orphan_expr = " OR ".join(
        f"(`{name}` IS NOT NULL AND _known_{name} IS NULL)" for name in parents
    )
    return joined_df.selectExpr(
        *map(quoted, rows.columns), f"{orphan_expr or 'false'} AS {IS_ORPHAN}"
    )


def flag_unknown_ids(rows: DataFrame, parents: ParentKeys) -> DataFrame:
    """Add an ``_unknown_<name>`` flag per foreign key, true if it is non-null and has no parent.

    Only distinct ids are shuffled for the join with the parents. As long as few are unknown,
    ``rows`` is not shuffled, regardless of parent size. ``rows`` is rescanned once per foreign
    key, so it must be deterministic.
    """
    if not parents:
        return rows
    unknown_keys = materialize_keys(
        union_all(
            drop_null_rows(rows, name)
            .select(quoted(name))
            .distinct()
            .join(ids, name, "left_anti")
            for name, ids in parents.items()
        )
    )
    joined_df = rows
    flag_cols = {name: quoted(f"_unknown_{name}") for name in parents}
    for name, flag_col in flag_cols.items():
        ids = drop_null_rows(unknown_keys, name).selectExpr(
            quoted(name), f"true AS {flag_col}"
        )
        joined_df = lookup_join(joined_df, ids, name)
    flag_exprs = (
        f"{flag_col} IS NOT NULL AS {flag_col}" for flag_col in flag_cols.values()
    )
    return joined_df.selectExpr(*map(quoted, rows.columns), *flag_exprs)


def flag_orphans_in_place(rows: DataFrame, parents: ParentKeys) -> DataFrame:
    """Flag orphans like `flag_orphans`, using `flag_unknown_ids` for cheap-to-rescan inputs."""
    orphan_expr = " OR ".join(quoted(f"_unknown_{name}") for name in parents) or "false"
    flagged_df = flag_unknown_ids(rows, parents)
    return flagged_df.selectExpr(
        *map(quoted, rows.columns), f"{orphan_expr} AS {IS_ORPHAN}"
    )


def drop_orphans(
    rows: DataFrame, parents: ParentKeys, in_place: bool = False
) -> DataFrame:
    """Drop rows with a non-null foreign key that has no matching parent.

    Use ``in_place`` when the input is cheap to rescan; see `flag_orphans_in_place`.
    """
    if not parents:
        return rows
    flag_fn = flag_orphans_in_place if in_place else flag_orphans
    return flag_fn(rows, parents).filter(f"NOT {IS_ORPHAN}").drop(IS_ORPHAN)


def with_drop_reason(raw_df: DataFrame, key: str, parents: ParentKeys) -> DataFrame:
    """Add ``reason``: the first failed check (null id, repeated, orphan), or null if valid."""
    # Materialize duplicate keys so Spark knows their size and can avoid shuffling the input rows.
    duplicate_keys = spool(
        drop_null_rows(raw_df, key)
        .groupBy(key)
        .agg(F.min(ROW_NO).alias("_first"), count("*").alias("_copies"))
        .filter(col("_copies") > 1)
    )
    reason = (
        when(col(key).isNull(), NULL_ID)
        .when(col(ROW_NO) > col("_first"), REPEATED)
        .when(col(IS_ORPHAN), ORPHAN)
    )
    flagged_df = flag_orphans(lookup_join(raw_df, duplicate_keys, key), parents)
    return flagged_df.select(*raw_df.columns, reason.alias(REASON))


def count_violations(
    batch_df: DataFrame, key: str, stored_keys: DataFrame, parents: ParentKeys
) -> DataFrame:
    """Return one row with the batch's total row count and its row count per key violation type."""
    key_stats = (
        flag_orphans_in_place(batch_df, parents)
        .groupBy(key)
        .agg(count("*").alias("_copies"), count_if(IS_ORPHAN).alias("_orphans"))
        .join(stored_keys.select(key, lit(True).alias("_stored")), key, "left")
    )
    row_count = col("_copies")
    count_exprs = {
        "offered_rows": row_count,
        "null_key_rows": when(col(key).isNull(), row_count),
        "repeated_rows": when(col(key).isNotNull(), row_count - 1),
        "stored_key_rows": when(col("_stored"), row_count),
        "orphan_rows": col("_orphans"),
    }
    return key_stats.agg(
        *(zeroifnull(F.sum(expr)).alias(name) for name, expr in count_exprs.items())
    )


def primary_key_violations(
    raw_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per duplicate key, plus one for the null key if present.

    ``variants`` counts the key's distinct rows over ``columns``: 1 means exact duplicates, and
    more means conflicting records that need manual resolution.
    """
    # Shuffle only keys to find the few duplicates; their rows can then be selected with no shuffle.
    duplicate_keys = spool(
        drop_null_rows(raw_df, key).groupBy(key).count().filter("count > 1").select(key)
    )
    violations_df = raw_df.join(duplicate_keys, key, "left_semi").unionByName(
        raw_df.filter(isnull(key))
    )
    variants = (
        missing_as_null(violations_df)
        .groupBy(*dict.fromkeys([key, *columns]))
        .agg(
            count("*").alias("_copies"),
            F.min(ROW_NO).alias("_first"),
            F.max(ROW_NO).alias("_last"),
        )
    )
    is_null = col("key_value").isNull()
    return (
        variants.groupBy(col(key).alias("key_value"))
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("variants"),
            F.min("_first").alias("first_row_no"),
            F.max("_last").alias("last_row_no"),
        )
        .filter(is_null | (col("row_count") > 1))
        .select(
            "key_value",
            when(is_null, "null_key").otherwise("repeated").alias("violation"),
            "row_count",
            "variants",
            "first_row_no",
            "last_row_no",
        )
    )


def foreign_key_violations(
    raw_df: DataFrame, foreign_key: str, parent_ids: DataFrame
) -> DataFrame:
    """Return each orphaned ``foreign_key`` value with its row count and first row number."""
    return (
        drop_null_rows(raw_df, foreign_key)
        .groupBy(foreign_key)
        .agg(count("*").alias("row_count"), F.min(ROW_NO).alias("first_row_no"))
        .join(parent_ids, foreign_key, "left_anti")
        .withColumnRenamed(foreign_key, "key_value")
    )
