"""The prefix trie of conversations: which beginnings they share, and what sharing them saves.

A node is a sequence of first turns, named by a 128-bit hash of these. Turns are numbered and
hashed in slices of one global sort, so that even a conversation with most of the turns is
spread over many tasks. Totals over subtrees come from parallel tree contraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderlens.llm.storage import stored
from orderlens.llm.tree_totals import subtree_totals

ENDS_AT_ONCE = 4096


def _earlier() -> WindowSpec:
    """The slices of the same conversation before a slice."""
    return Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, at, n_turns, role, text, slice)``: every turn with its place, from 1, and their number.

    ``turns`` is ``(conv_id, turn, role, text)``, ordered by ``turn``, null first, then role and
    text. A null role or text is empty; rows with a null ``conv_id`` belong nowhere and are left out.
    """
    order = ["conv_id", "turn", "role", "text", "row"]
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *[
        F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")], F.monotonically_increasing_id().alias("row"))
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "role", "text", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().alias("seat")),
        "turns")
    runs = rows.groupBy("conv_id", "slice").agg(F.min("seat").alias("first"), F.count("*").alias("n"))
    runs = runs.select("conv_id", "slice", (F.coalesce(F.sum("n").over(_earlier()), F.lit(0)) + 1 - F.col("first")).alias("shift"),
                       F.sum("n").over(Window.partitionBy("conv_id")).alias("n_turns"))
    return rows.join(runs, ["conv_id", "slice"]).select(
        "conv_id", (F.col("seat") + F.col("shift")).alias("at"), "n_turns", "role", "text", "slice")


def with_prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, n_turns, id, parent, words)`` for each numbered turn.

    ``id`` stands for the conversation up to this turn, ``parent`` for what comes before it. Both
    combine the hashes of all turns with their places, so slices can be hashed apart.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    hashed = stored(turns.select("conv_id", "slice", "at", "n_turns", words.alias("words"), *[
        F.xxhash64(F.lit(seed), "at", "role", "text").alias(part) for seed, part in enumerate(("high", "low"))]), "hashed_turns")
    before = hashed.groupBy("conv_id", "slice").agg(F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low")).select(
        "conv_id", "slice", *[F.coalesce(F.bit_xor(part).over(_earlier()), F.lit(0)).alias(f"{part}_before") for part in ("high", "low")])
    so_far = Window.partitionBy("conv_id", "slice").orderBy("at")
    prefixes = hashed.join(before, ["conv_id", "slice"]).select("*", *[
        F.col(f"{part}_before").bitwiseXOR(F.bit_xor(part).over(so_far)).alias(f"{part}_so_far") for part in ("high", "low")])
    return prefixes.select(
        "conv_id", F.col("at").alias("depth"), "n_turns", F.struct(F.col("high_so_far").alias("high"), F.col("low_so_far").alias("low")).alias("id"),
        F.struct(*[F.col(f"{part}_so_far").bitwiseXOR(F.col(part)).alias(part) for part in ("high", "low")]).alias("parent"), "words")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, which come sorted and in parts; no more than one part is held."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        found = []
        for high, low, ids in zip(batch["high"], batch["low"], batch["ids"]):
            if node == (high, low):
                digest.update(b",")
            else:
                if node is not None:
                    found.append((*node, digest.hexdigest()))
                node, digest = (high, low), hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(found, columns=["high", "low", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["high", "low", "ends_sha256"])


def ends_digests(ends: DataFrame) -> DataFrame:
    """``(id, ends_sha256)``: the digest of the comma-joined, ascending ``conv_id`` values of each node."""
    parts = ends.groupBy("id", F.floor(F.col("conv_id") / ENDS_AT_ONCE).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (parts.select("id.high", "id.low", "part", "ids").repartition("high", "low").sortWithinPartitions("high", "low", "part")
            .mapInPandas(_digests, "high long, low long, ends_sha256 string")
            .select(F.struct("high", "low").alias("id"), "ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    Conversations that start with it are its members. ``conv_id`` is the smallest of them and, with
    ``depth``, names the node; ``parent_conv_id`` does so for the beginning one turn shorter. The others
    are ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``, the words that need no second
    encoding, both over the subtree, and ``ends_sha256``, a digest of the members that end here. The root,
    at depth 0, has all conversations. ``conversations(conv_id)`` may name ones without turns.
    Repeated rows are turns of their own; see ``numbered_turns`` for order and nulls. Without
    any conversation there are no rows. Other columns are ignored.
    """
    steps = stored(with_prefixes(numbered_turns(turns)), "steps")
    root = F.struct(*[F.lit(0).cast("long").alias(part) for part in ("high", "low")])
    every = steps.where("depth = 1").select("conv_id", "n_turns")
    if conversations is not None:
        every = conversations.where("conv_id is not null").select("conv_id").distinct().join(every, "conv_id", "full").select(
            "conv_id", F.coalesce("n_turns", F.lit(0)).alias("n_turns"))
    steps = steps.unionByName(every.select("conv_id", F.lit(0).alias("depth"), "n_turns", root.alias("id"),
                                           F.lit(None).cast("struct<high: long, low: long>").alias("parent"), F.lit(0).alias("words")))
    nodes = stored(steps.groupBy("id").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.min("words").alias("words")), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "id", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    totals = subtree_totals(nodes.select("id", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), (
        (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    ends = ends_digests(steps.where("depth = n_turns").select("id", "conv_id"))
    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").join(totals, "id").join(ends, "id", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
