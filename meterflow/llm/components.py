"""Connected components of a large, sparse graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.store import stored


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them.

    ``links`` holds (a, b) with a > b. The large star moves the larger
    neighbours of each node, the small star the node itself and its smaller
    neighbours. Both keep the components as they are.
    """
    if larger_only:
        around = links.union(links.select("b", "a")).toDF("node", "near")
    else:
        around = links.toDF("node", "near")
    least = around.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    joined = around.join(least, "node")
    if larger_only:
        moved = joined.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("near").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component: columns ``node`` and ``root``.

    ``links`` has two columns of node ids; direction, repeats and self-links do
    not matter. Rounds grow with the logarithm of the longest chain; each round's
    links are stored, so that no round repeats the work of earlier ones.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        # The sum over all labels falls with every contraction and stays once each node hangs on its root.
        now = links.agg(F.count("*").alias("n"), F.sum(F.col("b").cast("decimal(38,0)")).alias("total"),
                        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("digest")).first()
        if now == before or not now["n"]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        links = stored(_star(_star(links, True), False), "links")
