"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regkit.session import materialize


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for all linked nodes but the roots.

    ``links`` has integer columns ``a`` and ``b``.  Each round ties the larger neighbours of a
    node to its smallest one, then the smaller ones too, which about halves every path; it is
    written below ``path``, so a lost executor repeats one round only.  Without links the
    result is empty.
    """
    stars = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), f"{path}/0"
    )
    state, number = _digest(stars), 0
    while True:
        number += 1
        stars = materialize(_tie_smaller(_tie_larger(stars)), f"{path}/{number}")
        before, state = state, _digest(stars)
        if state == before:
            return stars


def _digest(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _tie_larger(stars: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest of the node and its neighbours."""
    both = stars.select("node", "root").union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    tied = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.least("least", "node").alias("root"))
    return tied.distinct()


def _tie_smaller(stars: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    others = stars.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return least.select("node", F.col("least").alias("root")).union(others).distinct()
