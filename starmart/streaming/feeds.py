"""Shared streaming helpers: file sources, micro-batch handling and exactly-once aggregation.

Spark replays a micro-batch if the query stopped before committing it. Each batch handler receives
a batch id that is stable across replays and uses it to make its writes idempotent.
"""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.schema import Table
from starmart.sources.landed import SCHEMAS
from starmart.sources.warehouse import Warehouse, short_digest

# A row is late if it arrives more than this many days after its event date.
LATE_AFTER_DAYS = 7

# RocksDB keeps state on disk, with a changelog in shared storage, so state can outgrow the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, trigger and state partitioning options for a file stream.

    Attributes:
        files_per_batch: Maximum files per feed in each micro-batch. Defaults to all new files.
        every: Processing-time trigger interval, such as ``"5 minutes"``. By default the stream
            processes all available files and then stops.
        state_partitions: Number of state partitions or state table buckets, fixed when the stream
            first starts. Defaults to the session's shuffle partition count.
    """

    files_per_batch: int | None = None
    every: str | None = None
    state_partitions: int | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


def read_feed(
    spark: SparkSession, input_folder: str, schema: str, options: StreamOptions
) -> DataFrame:
    """Read a folder of Parquet files as a stream. ``schema`` is DDL or a landed table name."""
    reader = spark.readStream.schema(SCHEMAS.get(schema, schema))
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    return reader.parquet(input_folder)


def with_state_buckets(
    spark: SparkSession, table: Table, options: StreamOptions
) -> Table:
    """Return a copy of the table definition with one bucket per state partition."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return replace(table, buckets=options.state_partitions or shuffle_partitions)


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start or resume a query that calls ``batch_handler`` with each micro-batch and its id."""
    stream_id = short_digest(checkpoint_dir.rstrip("/"))
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    spark = stream_df.sparkSession
    settings = {
        name: spark.conf.get(name, value)
        for name, value in _STATE_STORE_DEFAULTS.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    with _STREAM_START_LOCK, _temporary_spark_conf(spark, settings):
        return (
            stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(
                lambda batch_df, epoch_id: batch_handler(
                    batch_df, f"{stream_id}-{epoch_id:08d}"
                )
            )
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query retains the settings it was started with."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_batch_applied(warehouse: Warehouse, table: Table, batch_id: str) -> bool:
    """Return whether the table's ``last_batch`` property matches ``batch_id``."""
    return warehouse.properties(table.name).get("last_batch") == batch_id


def add_to_totals(
    warehouse: Warehouse,
    table: Table,
    group_keys: Sequence[str],
    batch_id: str,
    increments_df: DataFrame,
    **derived_columns: Column,
) -> None:
    """Merge a batch's partial sums into an aggregate table, unless the batch was already applied.

    ``derived_columns`` are recomputed from the updated totals rather than summed.
    """
    if is_batch_applied(warehouse, table, batch_id):
        return
    totals_df = (
        increments_df.unionByName(
            warehouse.read(table.name).select(*increments_df.columns)
        )
        .groupBy(*group_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in increments_df.columns
                if name not in group_keys
            )
        )
    )
    warehouse.replace(
        table, totals_df.withColumns(derived_columns), last_batch=batch_id
    )
