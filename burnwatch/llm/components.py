"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from burnwatch.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that links (columns ``a`` and ``b``) reach,
    for every id that is linked to another and is not that smallest one itself.

    In each round every id passes its smallest neighbour first to its larger neighbours and
    then to its smaller ones, which turns each component into a star in a number of rounds
    that grows with the logarithm of its size. Links in which an id is null or links to itself
    are ignored. Each round is written to the checkpoint folder.
    """
    links = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == state:
            return links.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
        state = now
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            links.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(
            F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        links = materialize(
            large.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .union(least.select("hi", "m")).distinct())
