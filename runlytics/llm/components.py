"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import materialize


def _contract(edges: DataFrame) -> DataFrame:
    """Link all neighbours of each node to its smallest one: first the larger, then the smaller.

    The smallest neighbours are stored before the edges look them up, because adaptive execution
    splits the edges of a hub over several tasks only where no side of the join is aggregated.
    """
    both = edges.union(edges.select("b", "a"))
    smallest = materialize(both.groupBy("a").agg(F.min("b").alias("m")))
    larger = both.join(smallest, "a").where("b > a")
    down = larger.select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
    down = materialize(down)
    smallest = materialize(down.groupBy("a").agg(F.min("b").alias("m")))
    smaller = down.join(smallest, "a").where("b != m").select("b", "m")
    return smaller.union(smallest).toDF("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links (``a``, ``b``) with the smallest node it can reach.

    Each round contracts the neighbourhood of every node, so the number of rounds grows with
    the logarithm of the longest path. All steps are aggregates and joins; no component is ever
    gathered in one place. Returns ``node`` and ``component_id`` for nodes that have a link to
    another node.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, state, before = materialize(edges.distinct()), None, ()
    while state != before:
        edges, before = materialize(_contract(edges)), state
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    roots = edges.select("b", "b").distinct()
    return edges.union(roots).toDF("node", "component_id")
