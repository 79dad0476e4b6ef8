"""Connected components by iterative graph contraction, using only joins and aggregations.

In each round, every node merges into the lowest-ranked of itself and its neighbours, and self-loops are dropped.
High-degree nodes do not cause skew, because leader selection is partially aggregated before the shuffle.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from terracelake.operators.partitioning import compute_task_count
from terracelake.scratch import SizedDataFrame, materialize, materialize_with_size

# Minimum and maximum edges per task. The task count drops as the graph shrinks with each round.
EDGES_PER_TASK = (10_000, 2_000_000)
# A star graph needs two rounds with the same ordering to collapse. Chains shrink by a constant factor with each
# new random ordering.
_ROUNDS_PER_ORDER = 2


def label_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Label each node with the smallest node in its connected component. ``edges`` is a two-column edge list."""
    return join_component_labels(
        nodes, node_col, find_connected_components(edges), label_col
    )


def join_component_labels(
    nodes: DataFrame, node_col: str, labels: SizedDataFrame, label_col: str
) -> DataFrame:
    """Join the labels from ``find_connected_components`` to ``nodes``. An isolated node is its own label."""
    return nodes.join(
        labels.for_join().toDF(node_col, label_col), node_col, "left"
    ).withColumn(label_col, coalesce(label_col, node_col))


def find_connected_components(edges: DataFrame) -> SizedDataFrame:
    """Return each non-isolated ``node`` with the smallest node in its component as ``label``."""
    remaining_edges = materialize_with_size(_deduplicate_edges(edges), "links")
    if not remaining_edges.count:
        return SizedDataFrame(remaining_edges.rows.toDF("node", "label"), 0, 0)
    rounds: list[SizedDataFrame] = []
    while remaining_edges.count:
        num_tasks = compute_task_count(
            edges.sparkSession, remaining_edges.count, *EDGES_PER_TASK
        )
        assignments = _elect_leaders(
            remaining_edges.rows, len(rounds) // _ROUNDS_PER_ORDER
        )
        rounds.append(materialize_with_size(assignments.coalesce(num_tasks), "leaders"))
        leaders = rounds[-1].for_join()
        contracted = remaining_edges.rows.join(leaders.toDF("a", "new_a"), "a").join(
            leaders.toDF("b", "new_b"), "b"
        )
        remaining_edges = materialize_with_size(
            _deduplicate_edges(contracted.select("new_a", "new_b")).coalesce(num_tasks),
            "links",
        )
    return _label_by_min_node(reduce(_propagate_leaders, reversed(rounds)))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return (
            struct(xxhash64(lit(seed), column), col(column).alias("node"))
            if seed
            else col(column)
        )

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("other")
    )
    return endpoints.groupBy("node").agg(
        min_by("other", sort_key("other")).alias("leader")
    )


def _propagate_leaders(
    later: SizedDataFrame, earlier: SizedDataFrame
) -> SizedDataFrame:
    """Resolve each leader in ``earlier`` to its final leader in ``later``. The measured size stays valid."""
    joined = earlier.rows.join(
        later.for_join().toDF("leader", "final"), "leader", "left"
    )
    return replace(
        earlier, rows=joined.selectExpr("node", "coalesce(final, leader) AS leader")
    )


def _label_by_min_node(final_leaders: SizedDataFrame) -> SizedDataFrame:
    """Label each node with the smallest node that shares its final leader."""
    roots = materialize(final_leaders.rows, "roots")
    num_tasks = compute_task_count(
        roots.sparkSession, final_leaders.count, *EDGES_PER_TASK
    )
    min_nodes = materialize_with_size(
        roots.groupBy("leader").agg(F.min("node").alias("label")).coalesce(num_tasks),
        "smallest",
    )
    return materialize_with_size(
        roots.join(min_nodes.for_join(), "leader").select("node", "label"), "components"
    )
