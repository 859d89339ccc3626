"""Connected components of a large graph, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.common import store


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    """For each ``a``, the smallest of itself and its neighbours; combines before the shuffle."""
    return pairs.groupBy(F.col("a").alias("hub")).agg(F.least(F.min("b"), F.first("a")).alias("low"))


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it sees."""
    pairs = _both_ways(edges)
    low = _smallest_neighbour(pairs)
    return (pairs.where("b > a").join(low, F.col("a") == F.col("hub"))
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _smallest_neighbour(pairs)
    joined = pairs.join(low, F.col("a") == F.col("hub"))
    smaller = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return smaller.unionAll(low.select(F.col("hub").alias("a"), F.col("low").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
                 .first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node: rows ``node``, ``component`` (its smallest node).

    ``edges`` has columns ``a`` and ``b`` of one orderable type, without nulls. Two
    alternating steps move links toward the smallest node until every component is a
    star; the number of rounds grows with the logarithm of the longest path. Each round
    is stored, so lost executors cost one round at most. Nodes without a link to
    another node are not returned.
    """
    edges = store(edges.where("a <> b").select("a", "b").distinct(), "links")
    before = _fingerprint(edges)
    while True:
        edges = store(_link_smaller(_link_larger(edges)), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
