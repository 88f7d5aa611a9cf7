"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (two columns a, b of one type).

    The component is the least node that can be reached. Each round rewires
    every node's neighbours to the least of them, first the larger neighbours,
    then the smaller ones, until only stars around the least nodes are left.
    That takes a logarithmic number of rounds for long chains too. A round is
    checkpointed to the session's shared folder. Self-loops and repeated edges
    are allowed and null ends are left out; an empty table gives an empty result.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    seen = _state(links)
    while seen[0]:
        links = _to_least(_to_least(links, larger=True), larger=False).checkpoint()
        now = _state(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    """Count and checksum of the edges, equal only if nothing changed."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Join each node's larger (or else smaller) neighbours to the least node around it."""
    around = links.select("a", "b")
    if larger:
        around = around.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    near = around.join(least, "a")
    if larger:
        moved = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = (near.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))))
    return moved.where(F.col("a") != F.col("b")).distinct()
