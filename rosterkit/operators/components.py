"""Connected components of an undirected graph with the large-star / small-star method.

The alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converge in O(log^2 n) rounds to a
forest of stars, each centred on the smallest node of its component.  Every round is a
few aggregations and joins over the edge list; no group of neighbours is ever
collected into one row, and lineage is cut with reliable checkpoints every round.  The
smallest neighbours are written before rows are joined to them, so that Spark can split the
join of a node that holds a large share of all edges.
Rounds stop as soon as the edges form a star forest, which is checked directly, so
input that is already a forest of stars needs no round at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.session import checkpointed


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, without self loops or repeats."""
    return (edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
            .filter(F.col("hi") != F.col("lo")).distinct())


def large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    mins = checkpointed(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    out = (both.join(mins, "u").filter(F.col("v") > F.col("u"))
           .select(F.col("v").alias("a"), F.col("m").alias("b")))
    return _canonical(out)


def small_star(e: DataFrame) -> DataFrame:
    mins = checkpointed(e.groupBy("hi").agg(F.min("lo").alias("m")))
    spokes = e.join(mins, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    centre = mins.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionByName(centre))


def is_star_forest(e: DataFrame) -> bool:
    """TRUE iff every component of the (hi, lo) edges is a star centred on its smallest node.

    That holds exactly when no node is the larger end of two edges and no node is both
    a larger and a smaller end; one aggregation over the edge ends decides it.
    """
    ends = e.select(F.col("hi").alias("n"), F.lit(1).alias("as_hi")).unionByName(
        e.select(F.col("lo").alias("n"), F.lit(0).alias("as_hi")))
    per_node = ends.groupBy("n").agg(F.sum("as_hi").alias("his"),
                                     F.count_if(F.col("as_hi") == 0).alias("los"))
    broken = per_node.filter((F.col("his") > 1) | ((F.col("his") > 0) & (F.col("los") > 0)))
    return broken.limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         src: str = "src", dst: str = "dst",
                         component: str = "component") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``node`` (ids, any integral type); ``edges`` has ``src``
    and ``dst``.  Isolated nodes are their own component.
    """
    e = checkpointed(_canonical(edges.select(F.col(src).cast("long").alias("a"),
                                             F.col(dst).cast("long").alias("b"))))
    while not is_star_forest(e):
        e = checkpointed(small_star(checkpointed(large_star(e))))
    labelled = nodes.select(F.col(node).cast("long").alias("_n")).join(
        e.select(F.col("hi").alias("_n"), F.col("lo").alias("_c")), "_n", "left")
    return labelled.select(F.col("_n").alias(node),
                           F.coalesce("_c", "_n").alias(component))
