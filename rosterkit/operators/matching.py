"""Clusters of unique records linked by a shared email or shared phone digits.

Links are never materialised pairwise: each email group and each phone group becomes
a star of edges to its smallest member (a hash aggregate and a join), and the
connected components of those stars are found with large-star / small-star rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.operators.components import connected_components
from rosterkit.session import checkpointed


def star_edges(nodes: DataFrame, key: str) -> DataFrame:
    """Edges (src, dst) from each row to the smallest row with the same ``key``."""
    keyed = nodes.filter(F.col(key).isNotNull()).select("record_seq", key)
    centres = checkpointed(keyed.groupBy(key).agg(F.min("record_seq").alias("_centre")))
    return (keyed.join(centres, key)
            .filter(F.col("record_seq") != F.col("_centre"))
            .select(F.col("record_seq").alias("src"), F.col("_centre").alias("dst")))


def match_clusters(unique: DataFrame) -> DataFrame:
    """``cluster_id`` = smallest record_seq of the component each unique record is in.

    ``unique`` holds one cleaned row per identity with record_seq, email and phone.
    Equal emails link; equal non-empty phones link; NULL links nothing.
    """
    nodes = checkpointed(unique.select(
        "record_seq", "email",
        F.when(F.length("phone") > 0, F.col("phone")).alias("_phone")))
    edges = star_edges(nodes, "email").unionByName(star_edges(nodes, "_phone"))
    comps = connected_components(nodes.select(F.col("record_seq").alias("node")), edges)
    return comps.select(F.col("node").alias("record_seq"),
                        F.col("component").alias("cluster_id"))
