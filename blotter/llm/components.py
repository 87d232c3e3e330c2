"""Connected components via large-star/small-star (Kiveris et al., 2014), converging in few rounds on any graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from blotter.llm.shuffles import (
    skew_join,
    checkpoint_and_clean_shuffles,
    drop_size_estimate,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each `node` with its smallest reachable node as `component`.

    The smallest node of each component is omitted. Neighbours are only ever aggregated to their minimum, so no task
    has to hold an entire component or adjacency list in memory.
    """
    directed = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("parent")
    )
    links = checkpoint_and_clean_shuffles(directed.filter("node > parent").distinct())
    while True:
        links = drop_size_estimate(links)
        bidirectional = links.selectExpr(
            "stack(2, parent, node, node, parent) AS (parent, neighbour)"
        )
        neighbour_stats = checkpoint_and_clean_shuffles(
            bidirectional.groupBy("parent").agg(
                F.min("neighbour").alias("lowest"), count("*").alias("n")
            )
        )
        if neighbour_stats.filter("lowest < parent AND n > 1").isEmpty():
            return links.withColumnRenamed("parent", "component")

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star = skew_join(links, neighbour_stats, "parent", "n").selectExpr(
            "node", "least(lowest, parent) AS parent"
        )
        links = checkpoint_and_clean_shuffles(large_star.distinct())

        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        parent_stats = checkpoint_and_clean_shuffles(
            links.groupBy("node").agg(
                F.min("parent").alias("lowest"), count("*").alias("n")
            )
        )
        node_expr = "if(parent = lowest, node, parent) AS node"
        links = checkpoint_and_clean_shuffles(
            skew_join(links, parent_stats, "node", "n")
            .selectExpr(node_expr, "lowest AS parent")
            .distinct()
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair, updating `roots` in place to map every node to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
