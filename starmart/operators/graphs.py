"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from starmart.operators.joins import lookup_join
from starmart.runtime import spool, spool_and_observe, union_all

# Each pass extends every path this many times; n jumps multiply the path length by n + 1.
_JUMPS_PER_PASS = 3


def resolve_paths(edges: DataFrame) -> DataFrame:
    """Resolve each node to its terminal node, given one ``node`` to ``next`` edge per source node.

    Returns ``node``, ``end``, ``hops`` and ``in_ring`` for all source and destination nodes. A
    path that enters a cycle ends at the smallest id in that cycle.
    """
    edges = spool(edges.select("node", "next"))
    paths = _run_pointer_jumping(edges)
    results = [paths.filter("ended").withColumn("in_ring", lit(False))]
    cyclic_paths = paths.filter("NOT ended")
    if not cyclic_paths.isEmpty():
        # Only a cycle's smallest node is its own lowest reachable id. Removing its outgoing edge
        # turns the cycle and all paths leading into it into a tree.
        is_cycle_min = col("node") == col("lowest")
        acyclic_edges = edges.join(
            cyclic_paths.filter(~is_cycle_min), "node", "left_semi"
        )
        results.append(
            _run_pointer_jumping(acyclic_edges).withColumn("in_ring", lit(True))
        )
        results.append(
            _as_terminal_nodes(cyclic_paths.filter(is_cycle_min), in_ring=True)
        )
    results.append(
        _as_terminal_nodes(
            results[0].select(col("end").alias("node")).distinct(), in_ring=False
        )
    )
    return union_all(df.select("node", "end", "hops", "in_ring") for df in results)


def _as_terminal_nodes(nodes: DataFrame, in_ring: bool) -> DataFrame:
    return nodes.withColumns(
        {"end": col("node"), "hops": lit(0), "in_ring": lit(in_ring)}
    )


def _run_pointer_jumping(edges: DataFrame) -> DataFrame:
    """Repeatedly extend each path with the path from its current end node (pointer jumping).

    Once a pass terminates no path and decreases no ``lowest`` value, every remaining path has
    traversed a full cycle.
    """
    paths = edges.select(
        "node",
        col("next").alias("end"),
        lit(1).cast("bigint").alias("hops"),
        col("next").alias("lowest"),
        lit(False).alias("ended"),
    )
    columns = paths.columns
    while True:
        paths = paths.select(*columns)
        successor_paths = paths.toDF("end", *(f"on_{name}" for name in columns[1:]))
        extended_paths = paths.filter("NOT ended").withColumn(
            "lowest_before", col("lowest")
        )
        for _ in range(_JUMPS_PER_PASS):
            extended_paths = extended_paths.join(successor_paths, "end", "left").select(
                "node",
                coalesce("on_end", "end").alias("end"),
                (col("hops") + zeroifnull("on_hops")).alias("hops"),
                least("lowest", "on_lowest").alias("lowest"),
                coalesce("on_ended", lit(True)).alias("ended"),
                "lowest_before",
            )
        has_advanced = col("ended") | (col("lowest") < col("lowest_before"))
        paths, metrics = spool_and_observe(
            union_all(
                [
                    extended_paths.select(*columns, has_advanced.alias("advanced")),
                    paths.filter("ended"),
                ]
            ),
            advanced=count_if("advanced"),
            still_open=count_if(~col("ended")),
        )
        if not all(metrics.values()):
            return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest id in its connected ``component``.

    ``edges`` has two id columns. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). Each step is an aggregation and
    a join, so a node's adjacency list is never collected in one place.
    """
    child, parent = col("child"), col("parent")
    # A step can only merge edges or lower their endpoint ids, so these metrics detect any change.
    metric_exprs = {
        "links": count("*"),
        "ends": F.sum(child.cast("decimal(20, 0)") + parent),
    }
    oriented_edges = edges.select(greatest(*edges.columns), least(*edges.columns))
    current_edges, previous_metrics = spool_and_observe(
        oriented_edges.toDF("child", "parent").filter(child != parent).distinct(),
        **metric_exprs,
    )
    while True:
        current_edges, metrics = spool_and_observe(
            _small_star(_large_star(current_edges)), **metric_exprs
        )
        if metrics == previous_metrics:
            break
        previous_metrics = metrics
    roots = current_edges.select(parent.alias("child"), parent).distinct()
    return current_edges.union(roots).toDF("node", "component")


def _lowest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each child to its parent's smallest parent, if there is one."""
    grandparents = _lowest_parents(edges).withColumnRenamed("child", "parent")
    return lookup_join(edges, grandparents, "parent").select(
        "child", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each child's edge to its smallest parent, and attach its other parents to that node."""
    new_child = when(col("parent") == col("lowest"), col("child")).otherwise(
        col("parent")
    )
    return (
        lookup_join(edges, _lowest_parents(edges), "child")
        .select(new_child.alias("child"), col("lowest").alias("parent"))
        .distinct()
    )
