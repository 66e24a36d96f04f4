"""Distributed connected components for graphs of any size, using joins and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairprep.operators.joins import salted_join
from pairprep.storage import materialize, releases_scratch


def _orient_edges(
    input_edges: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    """Materialize the distinct edges, directed from the larger ``node`` to the smaller ``parent``."""
    edges = input_edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    return materialize(edges.where("node != parent").distinct(), "edges")


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Materialize each node's smallest parent, parent count and child count."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    node_stats = endpoints.groupBy("node").agg(
        F.min("parent").alias("smallest"),
        F.count("parent").alias("parents"),
        F.count_if(F.isnull("parent")).alias("children"),
    )
    return materialize(node_stats, "nodes")


@releases_scratch
def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``, where ``component`` is the smallest node id in the component.

    The smallest node itself is omitted. ``input_edges`` has two id columns.

    Each iteration redirects a node's edge from its smallest parent to the grandparent, and replaces
    its other edges with edges between the parents of their endpoints (Liu and Tarjan 2019). Path
    lengths halve and the edge count never grows, until every component is a star. Each iteration
    is materialized, and the join is salted to handle skew from nodes with many children.
    """
    edges = _orient_edges(input_edges, *input_edges.columns)
    while True:
        node_stats = _aggregate_neighbours(edges)
        if node_stats.where("parents > 1 OR (parents = 1 AND children > 0)").isEmpty():
            return edges.toDF("node", "component")
        with_grandparents = salted_join(
            edges.join(node_stats.select("node", "smallest"), "node"),
            node_stats.selectExpr(
                "node AS parent", "nvl(smallest, node) AS grandparent"
            ),
            "parent",
            identity=["node"],
            key_counts=node_stats.select("node", "children"),
        )
        edges = _orient_edges(
            with_grandparents,
            F.expr("if(parent = smallest, node, smallest)"),
            "grandparent",
        )
