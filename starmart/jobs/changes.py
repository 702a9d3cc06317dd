"""Track the latest accepted change per key so that later merges cannot apply stale changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from starmart.operators.cleaning import CHANGE_ORDER, latest_changes
from starmart.operators.joins import scan_keys_in_batch_ranges
from starmart.runtime import spool
from starmart.schema import Table
from starmart.sources.warehouse import Warehouse


def accept_latest_changes(
    warehouse: Warehouse, table: Table, changes_df: DataFrame
) -> DataFrame:
    """Log and return the latest change per key, unless a previous merge accepted a newer one.

    Changes are logged in ``accepted_changes_<table>`` before they are applied. A change that
    matches the logged one is accepted again, so an interrupted merge can be retried.
    """
    key, version = table.key, struct(*CHANGE_ORDER)
    columns = {
        key: table.columns[key],
        "changed_at": "timestamp_ntz",
        "change_id": "bigint",
    }
    changelog = Table(f"accepted_changes_{table.name}", columns)
    warehouse.create(changelog)
    log_df = scan_keys_in_batch_ranges(
        warehouse.read(changelog.name), changes_df, key, *CHANGE_ORDER
    )
    accepted_df = spool(
        latest_changes(changes_df, key)
        .join(log_df.groupBy(key).agg(F.max(version).alias("_noted")), key, "left")
        .filter(isnull("_noted") | (version >= col("_noted")))
    )
    warehouse.append(
        changelog.name, accepted_df.filter(~version.eqNullSafe(col("_noted")))
    )
    return accepted_df.drop("_noted")
