"""Defect rate factor models and confidence intervals."""

import datetime
from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from starmart.functions.business import defect_rate_pct, has_plausible_counts
from starmart.models.quality import record_metrics
from starmart.operators.cleaning import drop_null_rows
from starmart.operators.joins import lookup_join
from starmart.runtime import pin, pin_and_observe, spool, union_all
from starmart.schema import Table
from starmart.sources.warehouse import Warehouse

DEFECT_RATE_MODEL = Table(
    "defect_rate_model", {"attribute": "string", "member": "string", "factor": "double"}
)

_PREDICTORS = ("shift_name", "product_id", "line_id")


def _with_expected_counts(
    cells: DataFrame, factors: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``expected`` as ``exposure`` times the cell's factors. Missing factors default to 1."""
    expected = col("exposure")
    for name, factor_df in factors.items():
        cells = cells.join(
            factor_df.select(name, col("factor").alias(f"{name}_factor")), name, "left"
        )
        expected *= coalesce(f"{name}_factor", lit(1.0))
    return cells.withColumn("expected", expected)


def fit_factors(
    cells: DataFrame, attributes: Sequence[str], iterations: int, prior: float = 0.0
) -> dict[str, DataFrame]:
    """Fit ``observed = exposure * one factor per attribute`` by iterative proportional fitting.

    Each iteration refits the attributes in order, holding the other factors fixed. ``prior`` is
    added to the observed and expected totals to shrink factors with little data towards 1.
    """
    factor = try_divide(F.sum("observed") + prior, F.sum("expected") + prior)
    factors: dict[str, DataFrame] = {}
    for _ in range(iterations):
        for name in attributes:
            fixed_factors = {
                other: df for other, df in factors.items() if other != name
            }
            grouped = drop_null_rows(
                _with_expected_counts(cells, fixed_factors), name
            ).groupBy(name)
            factors[name] = spool(grouped.agg(zeroifnull(factor).alias("factor")))
    return factors


def line_and_product_factors(runs: DataFrame, iterations: int = 10) -> DataFrame:
    """Decompose defect rates into a base rate per product and a multiplier per line.

    This controls for product mix: defect-prone products raise a line's raw rate but not its factor.
    """
    key_columns = {"product": "product_id", "line": "line_id"}
    cells = pin(
        drop_null_rows(runs, *key_columns.values())
        .filter(has_plausible_counts())
        .groupBy(*key_columns.values())
        .agg(
            F.sum("units_produced").alias("exposure"),
            F.sum("defect_units").alias("observed"),
        )
    )
    factors = fit_factors(cells, list(key_columns.values()), iterations)
    return union_all(
        cells.groupBy(key)
        .agg(
            F.sum("exposure").alias("units_produced"),
            F.sum("observed").alias("defect_units"),
        )
        .join(factors[key], key)
        .withColumnRenamed(key, "entity_id")
        .select(lit(kind).alias("factor_kind"), "*")
        for kind, key in key_columns.items()
    )


def train_rate_model(
    warehouse: Warehouse, runs: DataFrame, products: DataFrame, iterations: int = 3
) -> None:
    """Fit and store the mean defect rate and a multiplier per shift, product and line.

    Products with no runs fall back to the mean factor of their category.
    """
    cells, metrics = pin_and_observe(
        runs.groupBy(*_PREDICTORS).agg(
            F.count("*").alias("runs"), F.sum(defect_rate_pct()).alias("observed")
        ),
        mean_rate=zeroifnull(try_divide(F.sum("observed"), F.sum("runs"))),
    )
    mean_rate = metrics["mean_rate"]
    cells = cells.withColumn("exposure", col("runs") * mean_rate)
    factors = fit_factors(cells, _PREDICTORS, iterations, prior=mean_rate / 2)

    product_factors = products.join(factors["product_id"], "product_id", "left")
    category_means = product_factors.groupBy("category").agg(
        avg("factor").alias("factor")
    )
    imputed = lookup_join(
        product_factors.filter(isnull("factor")).drop("factor"),
        category_means,
        "category",
        "inner",
    )
    factors["product_id"] = factors["product_id"].union(
        imputed.select("product_id", "factor")
    )

    model_df = union_all(
        factor_df.select(lit(name), col(name).cast("string"), "factor").toDF(
            *DEFECT_RATE_MODEL.columns
        )
        for name, factor_df in factors.items()
    )
    warehouse.replace(
        DEFECT_RATE_MODEL, drop_null_rows(model_df, "factor"), mean_rate=mean_rate
    )


def predict_rates(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Add ``predicted_rate_pct`` using the stored model. Unseen values get a factor of 1."""
    model_df = warehouse.read(DEFECT_RATE_MODEL.name)
    dtypes = dict(runs.dtypes)
    factors = {
        name: model_df.filter(col("attribute") == name).withColumn(
            name, col("member").try_cast(dtypes[name])
        )
        for name in _PREDICTORS
    }
    mean_rate = warehouse.properties(DEFECT_RATE_MODEL.name)["mean_rate"]
    return _with_expected_counts(
        runs.withColumn("exposure", lit(mean_rate)), factors
    ).select(*runs.columns, least("expected", lit(100.0)).alias("predicted_rate_pct"))


def backtest_rate_model(
    warehouse: Warehouse, runs: DataFrame, products: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Train on runs before ``cutoff``, score the remaining runs, and record error metrics."""
    valid_runs = spool(
        drop_null_rows(runs, "run_date")
        .filter(has_plausible_counts())
        .drop("downtime_minutes")
    )
    is_train = col("run_date") < cutoff
    train_rate_model(warehouse, valid_runs.filter(is_train), products)
    actual = col("actual_rate_pct")
    mean_rate = warehouse.properties(DEFECT_RATE_MODEL.name)["mean_rate"]
    predictions, metrics = pin_and_observe(
        predict_rates(warehouse, valid_runs.filter(~is_train)).select(
            "run_id", defect_rate_pct().alias("actual_rate_pct"), "predicted_rate_pct"
        ),
        runs=F.count("*"),
        mean_absolute_error=avg(F.abs(actual - col("predicted_rate_pct"))),
        baseline_absolute_error=avg(F.abs(actual - mean_rate)),
    )
    record_metrics(warehouse, DEFECT_RATE_MODEL.name, metrics)
    return predictions


def rate_intervals(
    runs: DataFrame, products: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Return each category's mean defect rate with a bootstrap percentile interval.

    The mean, variance and skewness of a resampled mean follow exactly from the sample's first
    three moments. The Cornish-Fisher expansion converts these to percentiles, so a single pass
    replaces thousands of resamples. Sums use decimals to keep the results deterministic.
    """
    rate = defect_rate_pct()
    count = col("run_count")
    categories = drop_null_rows(products, "category").select("product_id", "category")
    category_stats = (
        lookup_join(
            runs.filter(has_plausible_counts()), categories, "product_id", "inner"
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("run_count"),
            F.min(rate).alias("lowest"),
            F.max(rate).alias("highest"),
            *(
                F.sum((rate**n).cast("decimal(28, 17)")).alias(f"sum_{n}")
                for n in (1, 2, 3)
            ),
        )
    )

    def clamp(value: Column) -> Column:
        return greatest(least(value, "highest"), "lowest")

    mean, moment_2, moment_3 = (
        col(f"sum_{n}").cast("double") / count for n in (1, 2, 3)
    )
    variance = when(moment_2 > mean**2, moment_2 - mean**2)
    skewness = (moment_3 - 3 * mean * variance - mean**3) / sqrt(variance**3 * count)

    def estimate_percentile(z: float) -> Column:
        skew_term = greatest(least(skewness, lit(1.0)), lit(-1.0)) * (z * z - 1) / 6
        return clamp(mean + zeroifnull(sqrt(variance / count) * (z + skew_term)))

    z = NormalDist().inv_cdf((1 + confidence) / 2)
    return category_stats.select(
        "category",
        count,
        clamp(mean).alias("mean_rate_pct"),
        estimate_percentile(-z).alias("low_pct"),
        estimate_percentile(z).alias("high_pct"),
    )
