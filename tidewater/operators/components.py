"""Connected components of linked nodes.

Links are rewired in alternating steps until every node points straight at the
smallest node of its component.  One step hangs a node's larger neighbours
under the smallest node around it, the next does the same for its smaller
neighbours.  The number of steps grows with the logarithm of the longest
chain, not with its length.  Every step consists of grouped minimums, which
combine before their shuffle, and joins against one row per node, so a node
with a third of all links is split like any skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import cut_lineage


def _smallest_around(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _rewire(links: DataFrame) -> DataFrame:
    """One pair of steps over links ``u`` > ``v``."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    around = _smallest_around(both)
    raised = (both.join(around, "u").where("v > u")
              .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
    below = _smallest_around(raised)
    lowered = raised.join(below, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return lowered.union(below.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003), F.bit_xor(F.xxhash64("v", "u"))).first())


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` → ``component`` (smallest node reachable) for every node that has a link.

    ``links`` holds pairs in any direction; nulls and links of a node to
    itself are ignored, so a node without other links has no row.
    """
    current = cut_lineage(links.where(F.col(a) != F.col(b))
                          .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    seen = _fingerprint(current)
    while seen[0]:
        current = cut_lineage(_rewire(current))
        now = _fingerprint(current)
        if now == seen:
            break
        seen = now
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str, key: str) -> DataFrame:
    """``node`` → ``cluster_id`` for every node of ``nodes``; nodes that share a ``key`` are linked."""
    members = memberships.select(F.col(node).alias("a"), F.col(key).alias("k")).distinct()
    hubs = members.groupBy("k").agg(F.min("a").alias("b"))
    found = link_components(members.join(hubs, "k"))
    return (nodes.select(node).join(found, F.col(node) == F.col("node"), "left")
            .select(node, F.coalesce("component", node).alias("cluster_id")))
