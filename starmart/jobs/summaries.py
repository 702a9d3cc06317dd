"""Materialized summary tables that answer common queries without scanning the sales table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    stack,
    trunc,
    xxhash64,
    zeroifnull,
)

from starmart.functions.dates import month_start
from starmart.functions.measures import sum_hundredths, total
from starmart.jobs.corrections import apply_corrections
from starmart.operators.cleaning import ROW_NO, latest_changes, typed, drop_null_rows
from starmart.operators.joins import scan_keys_in_batch_ranges, lookup_join
from starmart.operators.reports import totals_by_attribute
from starmart.runtime import pin, spool, union_all
from starmart.schema import Table
from starmart.sources.warehouse import Warehouse, get_affected_partitions
from starmart.stars import SALES

MONTHLY_REVENUE = Table(
    "store_month_revenue",
    {
        "store_id": "bigint",
        "sale_month": "date",
        "sales": "bigint",
        "revenue": "double",
    },
    month_of="sale_month",
)
BUYER_SKETCHES = Table(
    "category_month_buyers",
    {
        "category": "string",
        "sale_month": "date",
        "sale_count": "bigint",
        "buyers": "binary",
    },
)
SALES_SAMPLE = Table("sales_sample", {ROW_NO: "bigint", **SALES.columns})

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_SKETCH_BITS = 14
_SAMPLE_BUCKETS = 1_000_000


def _aggregate_monthly_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy("store_id", month_start("sale_date").alias("sale_month")).agg(
        count("*").alias("sales"), total("sale_amount").alias("revenue")
    )


def store_monthly_revenue(warehouse: Warehouse) -> None:
    """Aggregate all stored sales by store and month, and overwrite the summary table."""
    warehouse.replace(
        MONTHLY_REVENUE, _aggregate_monthly_revenue(warehouse.read(SALES.name))
    )


def refresh_monthly_revenue(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Refresh the summary with raw corrections not yet applied to sales; return the changed rows.

    The old and new months of each corrected sale are recomputed rather than adjusted, so the
    refresh is idempotent. For other months, only keys and dates near the corrected keys are
    scanned, and their summary partitions are left unchanged.
    """
    changes_df = spool(typed(latest_changes(corrections, SALES.key), SALES))
    candidates_df = scan_keys_in_batch_ranges(
        warehouse.read(SALES.name), changes_df, SALES.key, "sale_date"
    )
    old_and_new_df = union_all(
        [
            candidates_df.join(changes_df, SALES.key, "left_semi"),
            changes_df.filter(~col("is_void")),
        ]
    )
    months = get_affected_partitions(SALES, old_and_new_df)
    affected_df = warehouse.read(SALES.name, months)
    summaries = {
        "old": warehouse.read(MONTHLY_REVENUE.name, months),
        "new": _aggregate_monthly_revenue(apply_corrections(affected_df, changes_df)),
    }
    group_cols = ["store_id", "sale_month"]
    metric_cols = {
        version: [f"{version}_sales", f"{version}_revenue"] for version in summaries
    }
    comparison_df = pin(
        union_all(
            df.toDF(*group_cols, *metric_cols[version])
            for version, df in summaries.items()
        )
        .groupBy(*group_cols)
        .agg(
            *(
                zeroifnull(F.max(name)).alias(name)
                for name in metric_cols["old"] + metric_cols["new"]
            )
        )
    )
    refreshed_df = comparison_df.filter(col("new_sales") > 0).select(
        *group_cols, *metric_cols["new"]
    )
    warehouse.replace_parts(
        MONTHLY_REVENUE.name, months, refreshed_df.toDF(*MONTHLY_REVENUE.columns)
    )
    return comparison_df.filter("old_sales != new_sales OR old_revenue != new_revenue")


def store_buyer_sketches(
    warehouse: Warehouse, sales: DataFrame, products: DataFrame
) -> None:
    """Store one HyperLogLog sketch of distinct buyers per category and month."""
    joined_df = lookup_join(
        drop_null_rows(sales, "customer_id"),
        drop_null_rows(products, "category").select("product_id", "category"),
        "product_id",
        "inner",
    )
    sketches_df = joined_df.groupBy(
        "category", month_start("sale_date").alias("sale_month")
    ).agg(
        count("sale_date").alias("sale_count"),
        hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"),
    )
    warehouse.replace(BUYER_SKETCHES, sketches_df.filter(col("sale_count") > 0))


def estimate_buyers(warehouse: Warehouse) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct buyers per category from the sketches."""
    periods = stack(
        lit(3),
        *(lit("month"), col("sale_month")),
        *(lit("year"), trunc("sale_month", "year")),
        *(lit("all"), lit(None)),
    )
    return (
        warehouse.read(BUYER_SKETCHES.name)
        .select("*", periods.alias("period_level", "period_start"))
        .groupBy("category", "period_level", "period_start")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def store_sample(
    warehouse: Warehouse, sales: DataFrame, fraction: float = 0.1, seed: int = 0
) -> None:
    """Store a sample of sales with a non-null amount, each selected with probability ``fraction``.

    Sampling uses a hash of ``row_no``, so the result does not depend on partitioning or retries.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    bucket = pmod(xxhash64(ROW_NO, lit(seed)), _SAMPLE_BUCKETS)
    sample_df = sales.filter(bucket < round(fraction * _SAMPLE_BUCKETS))
    warehouse.replace(
        SALES_SAMPLE, drop_null_rows(sample_df, "sale_amount"), fraction=fraction
    )


def estimate_revenue(
    warehouse: Warehouse, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate revenue per category from the stored sample, and include the exact sales count."""
    scale = 1 / warehouse.properties(SALES_SAMPLE.name)["fraction"]
    sample_df = warehouse.read(SALES_SAMPLE.name).select(
        "product_id", col("sale_amount").alias("sampled_amount")
    )
    totals_df = totals_by_attribute(
        union_all([sales.select("product_id", "sale_amount"), sample_df]),
        products,
        "product_id",
        ["category"],
        how="left",
        row_count=count("sale_amount"),
        sample_rows=count("sampled_amount"),
        cents=sum_hundredths("sampled_amount"),
    )
    estimate = (col("cents") * scale / 100).alias("estimated_revenue")
    return totals_df.filter(col("row_count") > 0).select(
        "category", "row_count", "sample_rows", estimate
    )
