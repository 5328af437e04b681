"""Connected components of links between 64-bit ids, without bringing them to one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """node and root, the smallest id it is linked to over any number of links, for ids in links (a, b).

    Every node points to its smallest neighbour, pointers are followed to their ends, and the
    links between what is found are treated in the same way, until none are left.
    """
    roots = None
    while True:
        n = 2 * links.count()
        both = links.select(F.col("a").alias("node"), F.col("b").alias("to")).union(links.select("b", "a"))
        step = stored(both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("root")), "roots", n)
        while True:
            end = step.select(F.col("node").alias("root"), F.col("root").alias("end"))
            further = stored(step.join(end, "root").select("node", F.col("end").alias("root"), (F.col("end") != F.col("root")).alias("moved")), "roots", n)
            step = further.drop("moved")
            if further.where("moved").isEmpty():
                break
        if roots is None:
            roots, nodes = step, n
        else:
            end = step.select(F.col("node").alias("root"), F.col("root").alias("end"))
            roots = stored(roots.join(end, "root", "left").select("node", F.coalesce("end", "root").alias("root")), "roots", nodes)
        a, b = (step.select(F.col("node").alias(c), F.col("root").alias(c + "_root")) for c in "ab")
        links = links.join(a, "a").join(b, "b").where("a_root != b_root").select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct()
        links = stored(links, "links", n)
        if links.isEmpty():
            return roots
