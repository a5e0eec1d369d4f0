"""Connected components of a large graph, as joins and grouped minima.

Alternating star contraction: one step points every node's larger neighbours at
the smallest node around it, the next does so for the smaller ones. Links never
outnumber those of the input, and chains collapse in a logarithmic number of
rounds. Only a count and a checksum per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of `links` (a, b) with the smallest node that it reaches.

    Returns (node, component), one row for each node that isn't the smallest of
    its component. Repeated links, links in either direction and links from a
    node to itself are fine; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = _downward(links).checkpoint()
    seen = None
    while (state := _state(stars)) != seen:
        seen = state
        stars = _small_stars(_large_stars(stars)).checkpoint()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (links.filter("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_stars(links: DataFrame) -> DataFrame:
    around = links.union(links.select("b", "a"))
    lowest = around.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("b"), F.least("a", "low").alias("low"))
    return _downward(links.join(lowest, "b").select("a", F.col("low").alias("b")))


def _small_stars(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    return _downward(links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())
