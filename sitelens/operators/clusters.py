"""Clusters of points that chain together within a link distance.

Links come from the grid-cell radius join, restricted to points of the same
group, so no pair farther apart than one cell is ever formed.  A cluster is a
connected component of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators.components import connected_components
from sitelens.operators.search import within_radius


def link_pairs(points: DataFrame, group: str, node: str, link_m: float) -> DataFrame:
    """(group, src, dst) for every ordered pair of distinct nodes within ``link_m``."""
    p = points.select(group, node, "lat", "lon").distinct()
    centres = p.select(group, F.col(node).alias("_dst"), F.col("lat").alias("c_lat"),
                       F.col("lon").alias("c_lon"))
    near = within_radius(p, centres, link_m, keys=[group])
    return (near.where(F.col(node) != F.col("_dst"))
            .select(group, F.col(node).alias("src"), F.col("_dst").alias("dst")))


def cluster_points(points: DataFrame, group: str, node: str, link_m: float) -> DataFrame:
    """``points`` with ``cluster_id`` (smallest node of its component) and ``size`` (its points)."""
    links = link_pairs(points, group, node, link_m).select(
        F.struct(F.col(group).alias("g"), F.col("src").alias("n")).alias("a"),
        F.struct(F.col(group).alias("g"), F.col("dst").alias("n")).alias("b"))
    labels = connected_components(links).select(
        F.col("node.g").alias(group), F.col("node.n").alias(node), F.col("component.n").alias("cluster_id"))
    with_label = (points.join(labels, [group, node], "left")
                  .withColumn("cluster_id", F.coalesce("cluster_id", node)))
    sizes = with_label.groupBy(group, "cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return with_label.join(sizes, [group, "cluster_id"], "inner")
