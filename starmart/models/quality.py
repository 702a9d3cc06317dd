"""Store evaluation metrics from each model's latest training run."""

from collections.abc import Mapping

from starmart.runtime import literal_rows
from starmart.schema import Table
from starmart.sources.warehouse import Warehouse

MODEL_QUALITY = Table(
    "model_quality", {"model": "string", "figure": "string", "value": "double"}
)


def record_metrics(
    warehouse: Warehouse, model: str, metrics: Mapping[str, float | None]
) -> None:
    """Write a model's metrics, overwriting its previous ones."""
    rows = [(model, name, value) for name, value in metrics.items()]
    metrics_df = literal_rows(warehouse.spark, rows, MODEL_QUALITY.ddl)
    warehouse.write_part(MODEL_QUALITY, model, metrics_df)
