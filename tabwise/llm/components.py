"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Give every id in ``links`` (columns ``a``, ``b``) the smallest id that it reaches, as ``component``.

    Each round every node points to its smallest neighbour, pointers are
    followed twice, and links are redrawn between the nodes pointed to.  Links
    inside a merged group vanish, so the table shrinks until none is left.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    labels = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("p")))
        for _ in range(2):
            up = parent.select(F.col("a").alias("p"), F.col("p").alias("q"))
            parent = parent.join(up, "p").select("a", F.col("q").alias("p"))
        parent = saved(parent)
        labels = saved(labels.join(parent.withColumnRenamed("a", "component"), "component", "left")
                       .select("id", F.coalesce("p", "component").alias("component")))
        links = saved(links.join(parent, "a").select(F.col("p").alias("a"), "b")
                      .join(parent.select(F.col("a").alias("b"), "p"), "b").select("a", F.col("p").alias("b"))
                      .where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    return labels
