"""Connected components of a link table, computed by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import saved


def _hang(neighbours: DataFrame) -> DataFrame:
    """Every (node, neighbour) with the smallest neighbour of the node."""
    least = neighbours.groupBy("node").agg(F.min("near").alias("least"))
    return neighbours.join(least, "node")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest node around it."""
    both = links.select(F.col("node"), F.col("near")).unionAll(
        links.select(F.col("near").alias("node"), F.col("node").alias("near"))
    )
    return _hang(both).where("near > node").select(F.col("near").alias("node"), F.least("node", "least").alias("near")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    hung = _hang(links)
    return (
        hung.select(F.explode(F.array("node", "near")).alias("node"), F.col("least").alias("near"))
        .where("node <> near")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has two bigint columns; order, repeats and self-links don't
    matter and nulls are ignored.  Returns ``node`` and ``component`` (the
    smallest node reachable) for nodes with a link to another node.  Each step
    replaces links by links to smaller nodes; the number of steps grows with
    the logarithm of the longest chain, and no step holds a component in one
    task.
    """
    a, b = links.columns[:2]
    current = saved(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    )
    digest = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if found[0] == 0 or tuple(found) == digest:
            return current.select("node", F.col("near").alias("component"))
        digest = tuple(found)
        current = saved(_small_star(_large_star(current)))
