"""Connected components of a link table, entirely in joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates the large-star and small-star steps: each hangs a node's neighbours on the
    smallest node it knows, until every component is one star. The number of steps grows
    with the logarithm of a component's size. Each step's links are written to the shared
    folder. Self-links and nulls are ignored; an empty table gives an empty table.
    """
    a, b = F.col("a"), F.col("b")
    links = stored(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .distinct(), "links")
    before = None
    while (state := _state(links)) != before:
        before = state
        links = stored(_small_star(_large_star(links)), "links")
    leaves = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return leaves.unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """Number and order-free checksum of the links."""
    mixed = F.xxhash64("high", "low")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 24))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node among itself and its neighbours."""
    both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
        links.select(F.col("low").alias("u"), F.col("high").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("high"), F.col("m").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of these neighbours."""
    least = links.groupBy("high").agg(F.min("low").alias("m"))
    smaller = links.join(least, "high").where("low != m").select(F.col("low").alias("high"), "m")
    return (smaller.unionByName(least.select("high", "m"))
            .select("high", F.col("m").alias("low")).distinct())
