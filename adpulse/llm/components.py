"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)`` but the roots, each its component's least node.

    Alternates two steps until nothing changes: link a node's larger neighbours to its
    least one, then its smaller neighbours and itself. Both keep components whole and
    shorten paths, so the number of steps grows with the logarithm of the nodes. A node's
    neighbours are only reduced to a minimum, never gathered.
    """
    spark = links.sparkSession
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    state, links = None, stored(spark, ordered.distinct(), "links")
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("b"), F.least("a", "m").alias("m"))
        links = links.join(least, "b").select("a", F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        smaller = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(spark, smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
