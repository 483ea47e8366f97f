"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with, for every node with a link.

    ``links`` has two columns of long ids, ``a`` and ``b``, in any order and
    with repeats.  In each round every node moves to its smallest neighbour
    and on to where that moved, three times over; links whose ends meet go.
    The rounds needed grow with the logarithm of the longest chain.
    """
    links = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while links.take(1):
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(ends.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("from_"), F.least("a", "b").alias("to_")), "steps")
        moves = step
        for _ in range(2):
            onward = moves.select(F.col("from_").alias("at_"), F.col("to_").alias("on_"))
            moves = moves.join(onward, moves["to_"] == onward["at_"]).select("from_", F.col("on_").alias("to_"))
        moves = stored(moves, "moves")
        labels = labels.join(moves, labels["component"] == moves["from_"], "left").select("node", F.coalesce("to_", "component").alias("component"))
        labels = stored(labels, "labels")
        for end in ("a", "b"):
            links = links.join(moves, links[end] == moves["from_"]).drop(end, "from_").withColumnRenamed("to_", end)
        links = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return labels
