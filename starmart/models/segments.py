"""Customer segmentation using k-means on recency, frequency and revenue."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from starmart.runtime import literal_rows, pin_and_observe
from starmart.schema import Table
from starmart.sources.warehouse import Warehouse

# One row per segment and feature, with the scaling parameters and the scaled centroid coordinate.
SEGMENT_MODEL = Table(
    "segment_model",
    {
        "segment": "int",
        "feature": "string",
        "mean": "double",
        "deviation": "double",
        "centre": "double",
    },
)

_FEATURES = ("recency_days", "active_days", "revenue")
_MAX_STARTS = 10


def _log_transform(feature: str) -> Column:
    return log1p(greatest(feature, lit(0)))


def _standardize(feature: str, mean: float, stddev: float) -> Column:
    return (_log_transform(feature) - mean) / stddev if stddev else lit(0.0)


def train_segments(
    warehouse: Warehouse, profiles: DataFrame, num_segments: int = 5
) -> None:
    """Cluster customer profiles and store the model. Segment 1 has the highest-revenue centroid.

    Features are log-transformed to reduce skew from a few large customers, then standardized.
    """
    moments = profiles.agg(
        *(
            struct(avg(_log_transform(name)), stddev_pop(_log_transform(name)))
            for name in _FEATURES
        )
    ).first()
    scaling_params = [(name, *stats) for name, stats in zip(_FEATURES, moments)]
    point = array(*(_standardize(*params) for params in scaling_params))
    weighted_points = profiles.groupBy(point.alias("point")).agg(
        count("*").alias("weight")
    )
    centroids = sorted(
        _fit_centroids(weighted_points, num_segments), key=lambda c: -c[-1]
    )
    rows = [
        (segment, *params, value)
        for segment, centroid in enumerate(centroids, start=1)
        for params, value in zip(scaling_params, centroid)
    ]
    warehouse.replace(
        SEGMENT_MODEL, literal_rows(warehouse.spark, rows, SEGMENT_MODEL.ddl)
    )


def _fit_centroids(weighted_points: DataFrame, k: int) -> list[list[float]]:
    """Fit centroids to distinct weighted points, retrying with a new seed if a cluster is empty."""
    points, metrics = pin_and_observe(weighted_points, distinct=count("*"))
    if metrics["distinct"] <= k:
        return [row.point for row in points.collect()]
    vectors = points.select(array_to_vector(col("point")).alias("features"), "weight")
    for seed in range(_MAX_STARTS):
        init_mode = "random" if seed else "k-means||"
        kmeans = KMeans(
            k=k, weightCol="weight", initMode=init_mode, seed=seed, tol=0.01, maxIter=50
        )
        model = kmeans.fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    return [centroid.tolist() for centroid in model.clusterCenters()]


def assign_segments(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest stored centroid, including for unseen customers."""
    distances: dict[int, Column] = {}
    for row in sorted(warehouse.read(SEGMENT_MODEL.name).collect()):
        diff = _standardize(row.feature, row.mean, row.deviation) - row.centre
        distances[row.segment] = distances.get(row.segment, lit(0.0)) + diff * diff
    squared_distances = array(*distances.values()).cast("array<double>")
    return profiles.withColumn(
        "segment",
        array_position(squared_distances, array_min(squared_distances)).cast("int"),
    )
