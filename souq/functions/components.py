"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souq.functions.checkpoints import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``a, b``: ``node, root`` for every linked node.

    Each round points every node at its smallest neighbour and contracts the
    links to those, so at least half of the remaining nodes go; it ends when no
    link is left.
    """
    edges = cut_lineage(links.where("a != b").select("a", "b").distinct())
    roots = None
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).select("node", F.least("node", "root").alias("root"))
        up = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
        parents = cut_lineage(parents.join(up, "root").select("node", F.col("next").alias("root")))
        if roots is None:
            roots = parents
        else:
            up = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = cut_lineage(roots.join(up, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        ends = parents.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        edges = edges.join(ends, "a").join(ends.toDF("b", "rb"), "b").select(F.col("ra").alias("a"), F.col("rb").alias("b"))
        edges = cut_lineage(edges.where("a != b").distinct())
    return roots if roots is not None else edges.toDF("node", "root")
