"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpulse.sources.state import checkpoint_root


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; component is the smallest node reachable.

    ``edges`` has two bigint columns a and b, in any direction, repeats and
    self-links allowed. Each round hooks the larger neighbours of every node to
    its smallest neighbour, then its smaller ones, which turns any graph into
    stars in about a logarithmic number of rounds. Every round is written to
    the shared checkpoint folder, so a lost executor costs one round at most.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a > b").distinct().checkpoint()
    )
    seen = _fingerprint(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").filter("b > a and b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
