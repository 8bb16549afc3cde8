"""Compute connected components using only DataFrame operations.

Large-star and small-star steps alternate (Kiveris et al., 2014). They never increase the edge count
and converge in O(log^2 n) rounds. Neighbours are processed with aggregations and salted joins, so
no single task has to collect all of a node's neighbours.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    struct,
)

from meterlens.llm.frames import Scratch
from meterlens.llm.joins import with_group_aggregates


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute `(item, component)` from edges `(a, b)`, where `component` is the minimum reachable item.

    Only items connected to another item are returned. Edges with a null endpoint are ignored.
    """
    directed = input_edges.where("a != b").select(
        greatest("a", "b").alias("id"), least("a", "b").alias("to")
    )
    edges = scratch.table(directed.distinct())
    while not _is_star_forest(edges):
        edges = scratch.table(_small_star(_large_star(edges)).distinct())
    roots = edges.select("to").distinct().select(col("to").alias("id"), "to")
    return edges.unionByName(roots).toDF("item", "component")


def with_component_min(
    items: DataFrame, components: DataFrame, column: str
) -> DataFrame:
    """Add `least`, the minimum of `column` in each item's component. An isolated item is its own component."""
    labelled = items.join(components, "item", "left").withColumn(
        "component", coalesce("component", "item")
    )
    return with_group_aggregates(
        labelled, "component", "item", F.min(column).alias("least")
    )


def _build_edges(df: DataFrame, *endpoints: tuple[str, str]) -> DataFrame:
    pairs: list[Column] = [
        struct(col(src).alias("id"), col(dst).alias("to")) for src, dst in endpoints
    ]
    return df.select(inline(array(*pairs)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    bidirectional = _build_edges(edges, ("id", "to"), ("to", "id"))
    nodes = bidirectional.groupBy("id").agg(
        F.min("to").alias("least"), count("*").alias("n")
    )
    return nodes.where("least < id AND n > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _build_edges(edges, ("id", "to"), ("to", "id")),
        "id",
        "to",
        F.min("to").alias("least"),
    )
    return neighbours.where("`to` > id").select(
        col("to").alias("id"), least("id", "least").alias("to")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = with_group_aggregates(
        edges, "id", "to", F.min("to").alias("least")
    )
    return smaller_neighbours.select(
        expr("if(`to` = least, id, `to`)").alias("id"), col("least").alias("to")
    )
