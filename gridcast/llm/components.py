"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours the smallest value it knows, then its smaller ones.  The links turn
    into stars around the smallest node in a number of rounds that grows with the
    logarithm of the longest path.  Minima are combined before they are shuffled,
    no node's neighbours are ever gathered, and the driver sees counts only.
    """
    stars = materialize(_down(links), "links")
    state = _state(stars)
    while True:
        stars = materialize(_to_smaller(_to_larger(stars)), "links")
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    """Equal for two sets of links only if they are the same (up to hash collisions)."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _down(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _to_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _down(moved.union(least.select("a", F.col("m").alias("b"))))
