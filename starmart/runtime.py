"""Helpers for Spark session setup, shared scratch storage, checkpointing and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.sources.storage import Storage

_MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with AQE enabled, which the library needs to split skewed joins."""
    builder = SparkSession.builder.appName("starmart").config(
        map={
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.checkpoint.compress": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(extra_conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder for as long
    as the application runs.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starmart-")
        Storage(spark, checkpoint_dir).remove_at_exit()
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/starmart-{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, enabling column pruning and accurate size statistics.

    Iterative joins need accurate statistics because size estimates compound on each iteration
    with `pin`. The output directory is removed when the application exits.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "spool")
    rows.write.parquet(path)
    Storage(spark, path).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(path)


def pin_and_observe(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame with `pin` and collect aggregate metrics in the same pass."""
    return _materialize_and_observe(pin, rows, metrics)


def spool_and_observe(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame with `spool` and collect aggregate metrics in the same pass."""
    return _materialize_and_observe(spool, rows, metrics)


def _materialize_and_observe(
    materialize: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metrics: Mapping[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df), observation.get


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions in a thread pool so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), spark_schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
