"""Totals over every subtree of a forest by parallel tree contraction.

Each round rakes all leaves into their parents and compresses chains: a node with a single child
may be taken out, and what it held travels on with the child. Whether it is depends on random
numbers, so that no two neighbours go at once. A chain thus shrinks by about a third a round, and
the number of rounds grows with the logarithm of the tree's depth, not with the depth. Then the
nodes taken out are put back, last ones first, and get their totals from the child they had.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored


def subtree_totals(tree: DataFrame, measures: list[str]) -> DataFrame:
    """``(id, *measures)``: the sum of each measure over the node and all nodes below it.

    ``tree`` is ``(id, parent, *measures)`` with unique ids; roots have a null parent. Measures
    are integers without nulls. Every join has a side that is unique in its key, and children are
    combined before they are shuffled, so a node may have any number of them.
    """
    nothing = [F.lit(0).cast("long").alias(f"up_{m}") for m in measures]
    left = stored(tree.select("id", "parent", *[F.col(m).cast("long").alias(m) for m in measures], *nothing), "tree")
    done, taken_out, round_no = [], [], 0
    while not left.isEmpty():
        children = left.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
            F.count("*").alias("n_children"), F.min("id").alias("child"))
        left = stored(left.join(children, "id", "left"), "tree")
        leaves = left.where("n_children is null")
        done.append(leaves.select("id", *measures))
        left, out = _compress(_rake(left.where("n_children > 0"), leaves, measures), measures, round_no)
        taken_out.append(out)
        round_no += 1
    if not done:
        return left.select("id", *measures)
    totals = reduce(DataFrame.unionByName, done)
    for out in reversed([o for o in taken_out if not o.isEmpty()]):
        below = totals.select(F.col("id").alias("child"), *[F.col(m).alias(f"below_{m}") for m in measures])
        back = out.join(below, "child").select("id", *[(F.col(m) + F.col(f"below_{m}")).alias(m) for m in measures])
        totals = stored(totals.unionByName(back), "totals")
    return totals


def _rake(inner: DataFrame, leaves: DataFrame, measures: list[str]) -> DataFrame:
    """Add to each inner node what its leaves hold and bring along; ``raked`` says whether it had any."""
    given = leaves.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
        F.lit(True).alias("raked"), *[F.sum(F.col(m) + F.col(f"up_{m}")).alias(f"given_{m}") for m in measures])
    return inner.join(given, "id", "left").select(
        "id", "parent", "n_children", "child", F.coalesce("raked", F.lit(False)).alias("raked"),
        *[(F.col(m) + F.coalesce(f"given_{m}", F.lit(0))).alias(m) for m in measures], *[f"up_{m}" for m in measures])


def _compress(inner: DataFrame, measures: list[str], round_no: int) -> tuple[DataFrame, DataFrame]:
    """Take nodes out of chains: the tree that is left, and ``(id, child, *measures)`` of those taken out."""
    def draw(node: str) -> F.Column:
        return F.xxhash64(F.lit(round_no), node)

    goes = (F.col("parent").isNotNull() & (F.col("n_children") == 1) & ~F.col("raked")
            & (draw("id") > draw("child")) & (draw("id") > draw("parent")))
    inner = stored(inner.withColumn("goes", goes), "raked")
    out = inner.where("goes").select(F.col("child").alias("id"), F.struct("id", "parent", *measures, *[
        f"up_{m}" for m in measures]).alias("above"))
    joined = stored(inner.where("not goes").select("id", "parent", *measures, *[f"up_{m}" for m in measures])
                    .join(out, "id", "left"), "compressed")
    taken = F.col("above").isNotNull()
    left = joined.select("id", F.when(taken, F.col("above.parent")).otherwise(F.col("parent")).alias("parent"), *measures, *[
        (F.col(f"up_{m}") + F.when(taken, F.col(f"above.{m}") + F.col(f"above.up_{m}")).otherwise(0)).alias(f"up_{m}")
        for m in measures])
    return left, joined.where(taken).select(F.col("above.id").alias("id"), F.col("id").alias("child"), *[
        (F.col(f"above.{m}") + F.col(f"up_{m}")).alias(m) for m in measures])
