"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.hot_keys import join_split
from tradeflow.session import reuse


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node
    of ``links`` (two columns of ids) but the smallest of each component.

    Each round hangs every node's neighbours on the smallest of them, first the
    larger neighbours and then the smaller ones, until all nodes hang on the
    smallest of their component.  The number of rounds grows with the
    logarithm of the longest chain.  Links are written between rounds, and the
    many links of one node are joined in slices.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node > to").distinct()
    edges = reuse(edges, "links")
    state = None
    while True:
        both = edges.union(edges.select("to", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        larger = join_split(both, lowest, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        larger = reuse(larger, "links")
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = join_split(larger, lowest, "node").select(F.explode(F.array(F.struct("node", "low"), F.struct(F.col("to").alias("node"), "low"))).alias("e"))
        edges = reuse(smaller.select("e.node", F.col("e.low").alias("to")).where("node > to").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("to").alias("component"))
        state = now
