"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.llm.storage import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Per node ``a``, the smallest of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each linked node the smallest node reachable from it.

    ``edges`` has two columns of the same type, in any direction and with any
    repetition.  Returns ``node, root`` for every node of an edge between two
    different nodes; edges that are null or join a node to itself are ignored.

    Alternates two contractions until nothing changes: every node links its
    larger neighbours to its smallest neighbour, then links itself and its
    smaller neighbours to the smallest one.  The edge list never grows, and
    the number of steps is logarithmic in the size of the longest chain.
    Minima are aggregated before each shuffle, so a node with very many
    neighbours does not gather them in one task.
    """
    left, right = edges.columns
    a, b = F.col(left), F.col(right)
    links = stored(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = (both.join(_least_neighbour(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = _least_neighbour(large)
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct())
        links = stored(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
