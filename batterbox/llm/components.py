"""Connected components of an edge table, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batterbox.llm.tables import store
from batterbox.session import remove_own_path


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node id each node can reach: ``node``, ``component``.

    ``edges`` holds links ``a``, ``b`` between long ids, in any direction, with
    repeats, self-links and nulls ignored.  Nodes without a link to another
    node are absent from the result; an empty table gives an empty result.

    Alternates the large-star and small-star steps: every node hands its larger
    (then its smaller) neighbours to the smallest node it knows.  The edge
    count never grows, the number of rounds is logarithmic in practice, and
    each round is stored, so a lost executor never reaches back further.
    """
    spark = edges.sparkSession
    linked = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    current, path = store(linked, "links")
    before = _state(current)
    while before[0]:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lows = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(lows, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lows = large.groupBy("u").agg(F.min("v").alias("low"))
        passed = large.join(lows, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        following, new_path = store(passed.union(lows).distinct(), "links")
        after = _state(following)
        remove_own_path(spark, path)
        current, path = following, new_path
        if after == before:
            break
        before = after
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a round changed anything."""
    checksum = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), checksum).first())
