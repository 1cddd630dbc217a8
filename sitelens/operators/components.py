"""Connected components of a graph given as a table of links.

Each round every node that has a smaller neighbour points at its smallest one.
Pointers only ever lead to smaller nodes, so they form trees; pointer doubling
flattens the trees, the links are redrawn between the roots, and links inside
one tree disappear.  Rounds repeat until no link is left, however long the
chains are.  A long chain halves its links at least every few rounds.

The smallest neighbour is a ``min`` that combines before the shuffle, and all
joins start at written tables, so adaptive execution can split the partition of
a node that a large share of all links meet at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.session import staged


def _replaced(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """``df`` with ``column`` replaced by its root, where it has one."""
    found = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    return (df.join(found, F.col(column) == F.col("_node"), "left")
            .withColumn(column, F.coalesce("_root", column)).drop("_node", "_root"))


def _flattened(pointers: DataFrame) -> DataFrame:
    """Pointers (node, root) followed to the end of their chains, by doubling."""
    while True:
        above = pointers.select(F.col("node").alias("_node"), F.col("root").alias("_above"))
        pointers = staged(pointers.join(above, F.col("root") == F.col("_node"), "left")
                          .select("node", F.coalesce("_above", "root").alias("root"),
                                  F.col("_above").isNotNull().alias("moved")), "components")
        moved = not pointers.where("moved").isEmpty()
        pointers = pointers.select("node", "root")
        if not moved:
            return pointers


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    ``links`` holds pairs in columns ``a`` and ``b`` of one orderable type, in
    any direction and repeated or not.  Nodes without a link to another node
    are not in the result, nor are links with a null end.
    """
    def ordered(df: DataFrame) -> DataFrame:
        return (df.where(F.col("low") != F.col("high"))
                .select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
                .distinct())

    links = staged(ordered(links.select(F.col(a).alias("low"), F.col(b).alias("high"))), "components")
    nodes = links.select(F.explode(F.array("low", "high")).alias("node")).distinct()
    labels = nodes.select("node", F.col("node").alias("component"))
    while not links.isEmpty():
        roots = _flattened(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")))
        labels = staged(_replaced(labels, "component", roots), "components")
        links = staged(ordered(_replaced(_replaced(links, "low", roots), "high", roots)), "components")
    return labels
