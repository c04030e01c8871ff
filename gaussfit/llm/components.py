"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaussfit.workspace import written


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``).

    ``component`` is the smallest node that is reachable.  Alternates two steps:
    every node links its larger neighbours, then its smaller ones, to the
    smallest neighbour it knows, until each node has one link, to a node that has
    none.  The number of rounds grows with the logarithm of the graph; each moves
    about one row a link, with minima combined before the shuffle, so that a hub
    needs no large group.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b"), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        # each node's larger neighbours go to its minimum
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # each node and its smaller neighbours go to its minimum
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        links = written(down.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
            links.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("below").alias("below"), F.sum("above").alias("above"))
        if ends.where("below > 1 OR below > 0 AND above > 0").isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
