"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.llm.groups import with_group_totals
from leadfunnel.sources.folders import Folder


def connected_components(input_edges: DataFrame, work_dir: Folder) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component, given edges between integer nodes `a` and `b`.

    Root nodes are omitted from the result. The number of iterations is logarithmic in the component size. Each
    iteration is checkpointed to `work_dir`, and no single task holds all the neighbours of a high-degree node.
    """
    edges = input_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    for iteration in count():
        edges = work_dir.write(f"stars_{iteration}", edges.distinct())
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "root")
        edges = _small_star(
            work_dir.write(f"large_stars_{iteration}", _large_star(edges))
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_totals(
        _symmetrize_edges(edges), "node", "other", smallest=F.min("other")
    )
    return (
        edges_with_min.filter("other > node")
        .select("other", F.least("node", "smallest"))
        .toDF("node", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_totals(edges, "node", "other", smallest=F.min("other"))
    return edges_with_min.selectExpr(
        "if(other = smallest, node, other)", "smallest"
    ).toDF("node", "other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), F.count("*").alias("degree"))
    )
    return node_stats.filter("smallest < node AND degree > 1").count() == 0
