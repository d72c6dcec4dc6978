"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with the smallest node it reaches.

    Returns ``node``, ``component`` for each node that has an edge to another
    node.  Rounds of "connect larger neighbours to the smallest neighbour" and
    "connect smaller neighbours to the smallest one" turn every component into
    a star around its smallest node; the number of rounds grows with the
    logarithm of a component's width.  The smallest neighbour comes from an
    aggregate that is combined before the shuffle, so a node with very many
    neighbours never gathers them in one task.  Each round is written to the
    checkpoint folder.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outward = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        outward = stored(outward.where("a <> b").distinct(), "links")
        smallest = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = outward.join(smallest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = stored(inward.select("e.*").where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
