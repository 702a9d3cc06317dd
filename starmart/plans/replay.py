"""Backfill by replaying landing zone tables through a streaming job as newly arriving files."""

import math
import time
from collections.abc import Callable, Mapping

from pyspark.sql.streaming import StreamingQuery

from starmart.runtime import scratch_folder
from starmart.sources.landed import LandingZone
from starmart.sources.storage import Storage
from starmart.streaming.feeds import StreamOptions

_SESSIONS = 2
_BATCHES_PER_SESSION = 2
_SMALLEST_FILE, _LARGEST_FILE = 2**20, 128 * 2**20


def replay(
    landed: LandingZone, orders: Mapping[str, str], start: Callable[..., StreamingQuery]
) -> list[str]:
    """Replay tables as files over several micro-batches, restarting the query halfway through.

    ``orders`` maps each table name to the column that defines its arrival order. ``start`` is
    called with one input directory per table, the checkpoint directory and the stream options.
    Returns the input directories.
    """
    spark = landed.spark
    storage = Storage(spark, scratch_folder(spark, "replay"))
    files_per_batch = _files_per_batch(landed, orders)
    files_per_session = files_per_batch * _BATCHES_PER_SESSION
    for name, order_column in orders.items():
        partitioned_df = landed.read(name).repartitionByRange(
            files_per_session * _SESSIONS, order_column
        )
        partitioned_df.write.parquet(storage.path(f"waiting/{name}"))

    input_dirs = [storage.path(f"arrived/{name}") for name in orders]
    cores = spark.sparkContext.defaultParallelism
    state_partitions = max(files_per_batch, min(cores, 4 * files_per_batch))
    options = StreamOptions(
        files_per_batch=files_per_batch, state_partitions=state_partitions
    )
    # The file source reads the oldest files first, so assign increasing modification times.
    mtime_ms = int(time.time() * 1000)
    for _ in range(_SESSIONS):
        for name in orders:
            pending_files = sorted(storage.names(f"waiting/{name}"), key=_part_number)
            for file in pending_files[:files_per_session]:
                storage.move(f"waiting/{name}/{file}", f"arrived/{name}/{file}")
                storage.set_modified(f"arrived/{name}/{file}", mtime_ms)
                mtime_ms += 1
        start(*input_dirs, storage.path("progress"), options).awaitTermination()
    return input_dirs


def _part_number(file: str) -> tuple[int, str]:
    return int(file.split("-")[1]), file


def _files_per_batch(landed: LandingZone, orders: Mapping[str, str]) -> int:
    """Return the file count per micro-batch: one per core, adjusted to keep file sizes in range."""
    batch_bytes = max(landed.size(name) for name in orders) / (
        _SESSIONS * _BATCHES_PER_SESSION
    )
    cores = landed.spark.sparkContext.defaultParallelism
    return math.ceil(
        max(batch_bytes / _LARGEST_FILE, min(cores, batch_bytes / _SMALLEST_FILE), 1)
    )
