"""Predict customer lapse (churn): the probability of no purchases in the months after a cutoff.

To avoid data leakage, the model is trained on a snapshot taken one horizon earlier, whose labels
are fully known by the cutoff date.
"""

import datetime
import math
from collections.abc import Mapping

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log,
    log1p,
    sqrt,
    var_pop,
    when,
)

from starmart.analytics.customers import aggregate_customer_days
from starmart.models.quality import record_metrics
from starmart.runtime import literal_rows, pin
from starmart.schema import Table
from starmart.sources.warehouse import Warehouse

LAPSE_MODEL = Table("lapse_model", {"term": "string", "weight": "double"}, key="term")

_INTERCEPT = "intercept"


def _feature_columns() -> dict[str, Column]:
    recency = col("recency_days")
    frequency = col("active_days")
    tenure = col("tenure_days")
    # Expected visits since the last purchase, based on the customer's visit rate until then.
    missed_visits = recency * frequency / (tenure - recency + 90)
    return {
        "log_recency": log(recency),
        "root_recency": sqrt(recency),
        "log_active_days": log(frequency),
        "log_tenure": log(tenure),
        "log_missed_visits": log1p(missed_visits),
    }


def _build_snapshots(
    sales: DataFrame, cutoffs: list[datetime.date], horizon_days: int
) -> DataFrame:
    """Build each customer's features and lapse label as of every cutoff after their first sale."""
    age = datediff("cutoff", "sale_date")
    past_age = when(age > 0, age)
    return (
        aggregate_customer_days(sales)
        .withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min(past_age).alias("recency_days"),
            F.max(past_age).alias("tenure_days"),
            count(past_age).alias("active_days"),
            (count_if(age.between(1 - horizon_days, 0)) == 0).alias("lapsed"),
        )
        .filter(col("active_days") > 0)
    )


def _fit(examples: DataFrame) -> dict[str, float]:
    """Fit logistic regression weights, or only a smoothed intercept if either class is absent."""
    lapsed, retained = examples.agg(
        count_if("lapsed"), count_if(~col("lapsed"))
    ).first()
    if not (lapsed and retained):
        return {_INTERCEPT: math.log((lapsed + 1) / (retained + 1))}
    features = _feature_columns()
    # With so few features, reweighted least squares needs far fewer passes than a gradient method.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=1e-4
    ).fit(
        examples.select(
            array_to_vector(array(*features.values())).alias("features"),
            col("lapsed").cast("double").alias("label"),
        )
    )
    return {
        _INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients.tolist())),
    }


def _probability(weights: Mapping[str, float]) -> Column:
    terms = {_INTERCEPT: lit(1.0), **_feature_columns()}
    return 1 / (1 + exp(-sum(terms[name] * weight for name, weight in weights.items())))


def _compute_metrics(predictions: DataFrame) -> dict[str, float | None]:
    label = col("lapsed").cast("double")
    metrics = predictions.agg(
        count("*").alias("customers"),
        avg((col("lapse_probability") - label) ** 2).alias("mean_squared_error"),
        var_pop(label).alias("baseline_squared_error"),
    ).first()
    auc = None
    if metrics.baseline_squared_error:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="lapse_probability")
        auc = evaluator.evaluate(predictions.withColumn("label", label))
    return {**metrics.asDict(), "area_under_roc": auc}


def predict_lapses(
    warehouse: Warehouse,
    sales: DataFrame,
    cutoff: datetime.date,
    horizon_days: int = 184,
) -> DataFrame:
    """Score customers with a purchase before ``cutoff``, and store the model and its metrics.

    ``lapsed`` is the actual outcome observed in ``sales`` within the horizon.
    """
    train_cutoff = cutoff - datetime.timedelta(days=horizon_days)
    snapshots = pin(_build_snapshots(sales, [train_cutoff, cutoff], horizon_days))
    weights = _fit(snapshots.filter(col("cutoff") == train_cutoff))
    warehouse.replace(
        LAPSE_MODEL, literal_rows(warehouse.spark, weights.items(), LAPSE_MODEL.ddl)
    )
    predictions = snapshots.filter(col("cutoff") == cutoff).select(
        "customer_id",
        "recency_days",
        "lapsed",
        _probability(weights).alias("lapse_probability"),
    )
    record_metrics(warehouse, LAPSE_MODEL.name, _compute_metrics(predictions))
    return predictions
