"""Connected components of a graph given by its links, as distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for each node but those smallest ones.

    ``links`` has two columns of integers. In each pass every node links its
    smaller neighbours to the smallest of them, until each has only one; then the
    paths to the smallest node are halved until they have one step. Both take a
    number of passes that grows with the logarithm of a chain's length. Links with
    a null or of a node to itself count for nothing.
    """
    left, right = links.columns
    ordered = lambda a, b: (F.greatest(a, b).alias("node"), F.least(a, b).alias("smaller"))
    found = links.where(f"{left} != {right}").select(*ordered(left, right)).distinct().checkpoint()
    while True:
        least = found.withColumn("least", F.min("smaller").over(Window.partitionBy("node")))
        # A node keeps the link to its smallest neighbour; that neighbour takes over the others.
        moved = F.when(F.col("smaller") == F.col("least"), F.struct("node", "smaller")).otherwise(
            F.struct(F.col("smaller").alias("node"), F.col("least").alias("smaller"))
        )
        found = least.select(moved.alias("link"), (F.col("smaller") != F.col("least")).alias("moved"))
        found = found.groupBy("link").agg(F.max("moved").alias("moved")).select("link.*", "moved").checkpoint()
        again = found.where("moved").limit(1).count()
        found = found.select("node", "smaller")
        if not again:
            break
    while True:
        above = found.select(F.col("node").alias("smaller"), F.col("smaller").alias("above"))
        found = found.join(above, "smaller", "left").select("node", F.coalesce("above", "smaller").alias("smaller"), "above").checkpoint()
        again = found.where("above is not null").limit(1).count()
        found = found.select("node", "smaller")
        if not again:
            return found.withColumnRenamed("smaller", "component")
