"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import workspace


def _state(links: DataFrame) -> tuple:
    """Tells tables of links apart, whatever their order."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) with a neighbour:
    component is the smallest node that it reaches.

    A round links every node's larger neighbours to the smallest of all its
    neighbours, and then its smaller neighbours and itself to the smallest of
    these.  Long chains fold up, so the rounds grow with the logarithm of the
    longest one, and no node's neighbours are ever gathered in one row.  It
    ends when a round changes nothing."""
    links = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = workspace.cut_lineage(links.where("high != low").distinct())
    before, now = None, _state(links)
    while now != before:
        ends = F.explode(F.array(F.struct("high", "low"), F.struct(F.col("low").alias("high"), F.col("high").alias("low"))))
        least = links.select(ends.alias("e")).groupBy(F.col("e.high").alias("low")).agg(F.min("e.low").alias("least"))
        larger = links.join(least, "low").select("high", F.least("low", "least").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = workspace.cut_lineage(smaller.union(least).where("high != low").distinct())
        before, now = now, _state(links)
    nodes = links.union(links.select("low", "low")).distinct()
    return nodes.toDF("node", "component")
