"""Products that are ordered together."""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.schema import NA


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """``(items, n)``: every set of items that at least ``least`` of ``baskets(items)`` hold, items ascending.

    Sets grow by one item at a time and only from frequent ones, since a set can't be more frequent
    than its parts. A basket is kept as ``(found, more)``: it holds the set ``found`` with each of the
    later items ``more``. The larger sets are counted as they are formed; only frequent ones are kept.
    """
    held = baskets.select(F.array().cast("array<string>").alias("found"), F.array_sort("items").alias("more"))
    levels = []
    while not levels or not levels[-1].isEmpty():
        sets = held.select("found", F.explode("more").alias("item")).groupBy("found", "item").agg(F.count("*").alias("n"))
        levels.append(sets.where(F.col("n") >= least).checkpoint())
        # A basket adds few sets to these counts, so there are few frequent ones however many baskets there are.
        frequent = F.broadcast(levels[-1].groupBy("found").agg(F.collect_set("item").alias("frequent")))
        kept = held.join(frequent, "found").select("found", F.array_intersect("more", "frequent").alias("more"))
        held = kept.where(F.size("more") > 1).checkpoint().select("found", "more", F.posexplode("more").alias("at", "item")).select(
            F.concat("found", F.array("item")).alias("found"), F.expr("slice(more, at + 2, size(more))").alias("more"))
    return reduce(DataFrame.unionByName, levels).select(F.concat("found", F.array("item")).alias("items"), "n")


def products_bought_together(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Which product is also on orders with certain others, for sets on at least ``min_share`` of all orders.

    ``Confidence`` is the share of the orders with ``Products`` that have ``AlsoBought`` too; ``Lift`` relates it to
    the share among all orders. Lines without an order number or product are left out.
    """
    baskets = (lines.where(F.col("OrderNumber").isNotNull() & (F.col("ProductCode") != NA))
               .groupBy("OrderNumber").agg(F.collect_set("ProductCode").alias("items")).checkpoint())
    orders = baskets.count()
    sets = frequent_sets(baskets, max(1, math.ceil(Decimal(str(min_share)) * orders)))
    rules = sets.where(F.size("items") > 1).select("items", F.col("n").alias("Orders"), F.explode("items").alias("AlsoBought"))
    rules = rules.withColumn("Products", F.array_remove("items", F.col("AlsoBought")))
    parts = sets.select(F.col("items").alias("Products"), F.col("n").alias("with_products"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("AlsoBought"), F.col("n").alias("with_item"))
    confidence = F.col("Orders") / F.col("with_products")
    return rules.join(parts, "Products").join(single, "AlsoBought").select(
        "Products", "AlsoBought", "Orders", confidence.alias("Confidence"),
        (confidence / (F.col("with_item") / F.lit(orders))).alias("Lift"))
