"""Identity resolution: find customer ids that refer to the same customer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from starmart.functions.text import lower_case, strip_whitespace
from starmart.operators.cleaning import latest_changes, drop_null_rows
from starmart.operators.graphs import connected_components, resolve_paths
from starmart.operators.joins import lookup_join
from starmart.operators.matching import one_edit_links


def resolve_current_ids(id_changes: DataFrame) -> DataFrame:
    """Resolve each id in a change log to its current id, following replacements transitively.

    Only the latest replacement of each id is used. Ids in a cycle resolve to the cycle's smallest
    id. ``in_ring`` flags ids that are in a cycle or lead to one.
    """
    edge_cols = ("old_customer_id", "new_customer_id")
    edges = latest_changes(
        drop_null_rows(id_changes, *edge_cols), "old_customer_id"
    ).select(*edge_cols)
    return resolve_paths(edges.toDF("node", "next")).select(
        col("node").alias("customer_id"),
        col("end").alias("current_id"),
        col("hops").cast("int"),
        "in_ring",
    )


def find_duplicate_registrations(customers: DataFrame) -> DataFrame:
    """Cluster customers linked by names within one edit, blocking on region and join date.

    Matching ignores case and surrounding whitespace in names. ``group_id`` is the smallest
    customer id in the cluster.
    """
    blocking_keys = ["region", "join_date"]
    candidates = (
        drop_null_rows(customers, *blocking_keys)
        .withColumn("name", lower_case(strip_whitespace("customer_name")))
        .filter(col("name") != "")
    )
    edges = one_edit_links(candidates, "customer_id", "name", blocking_keys)
    members = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(members, group_sizes, "group_id").select(
        "customer_id", "group_id", "group_size"
    )
