"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.tables import settle


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row ``(node, component)`` per linked node; component is its smallest node.

    Each round points every node's larger neighbours at the smallest node
    near it (large star), then its smaller neighbours too (small star), until
    each component is a star around its smallest node. The number of links
    never grows, and rounds grow with the logarithm of the longest chain.
    The smallest neighbours are written before they are joined, so both sides
    of each join are plain shuffles and a hub node's rows can be split.
    Self-links and nulls are ignored; no links give no rows.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    stars = settle(ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    before = _fingerprint(stars)
    while before[0]:
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
            stars.select(F.col("low").alias("node"), F.col("high").alias("near")))
        nearest = settle(both.groupBy("node").agg(
            F.min(F.least("node", "near")).alias("smallest")), "nearest")
        large = settle(both.where("near > node").join(nearest, "node")
                       .select(F.col("near").alias("high"), F.col("smallest").alias("low"))
                       .distinct(), "large-star")
        lowest = settle(large.groupBy("high").agg(F.min("low").alias("smallest")), "lowest")
        small = large.join(lowest, "high").where("low <> smallest").select(
            F.col("low").alias("high"), F.col("smallest").alias("low"))
        stars = settle(small.unionByName(lowest.withColumnRenamed("smallest", "low")).distinct(),
                       "small-star")
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    members = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return members.unionByName(roots)
