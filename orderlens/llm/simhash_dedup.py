"""Near-duplicate documents by SimHash, with pigeonring filtering of the candidates.

A fingerprint is 64 bits. Two documents are linked when their fingerprints differ in at
most ``max_bits`` bits, and linked documents form one group.

The bits are cut into ``segments`` on a ring. If two fingerprints differ in at most
``max_bits`` bits, then some segment starts a chain along the ring in which the first 1, 2,
3, ... segments together differ in at most that share of ``max_bits`` (rounded down). A chain
therefore fixes which segments must be equal: they are the join key. The candidates a key
yields must keep every budget of its chain before the whole distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from orderlens.llm.components import connected_components
from orderlens.llm.storage import stored

LOWER = bytes(range(256)).lower()


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer.

    Words are what white space (space, tab, line breaks) separates, with A-Z lower-cased. A
    text of fewer words than a shingle is one shingle; a null or wordless text gives 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    hashes = [digest(joined[a:b - 1], 42) for a, b in zip(starts, ends[min(shingle_words, len(ends)) - 1:])]
    ones = _ones_per_bit(np.array(hashes, dtype=">u8"))
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def _ones_per_bit(hashes: np.ndarray, block: int = 1 << 16) -> np.ndarray:
    total = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), block):
        bits = np.unpackbits(hashes[i:i + block].view(np.uint8).reshape(-1, 8), axis=1)
        total += bits.sum(axis=0, dtype=np.int64)
    return total


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs(doc_id, text)``."""
    @pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("fp"))


def ring_masks(segments: int) -> list[int]:
    """Bit masks of the ring's segments, as even as 64 bits allow."""
    cuts = [64 * i // segments for i in range(segments + 1)]
    return [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]


def chain_keys(segments: int, chain: int, max_bits: int) -> list[tuple[int, tuple[int, ...]]]:
    """``(start, equal segments)`` for every way a chain can keep its budgets.

    Fingerprints within ``max_bits`` agree on all the equal segments of at least one entry.
    """
    budgets = [max_bits * n // segments for n in range(1, chain + 1)]
    allowed = [set(bad) for n in range(budgets[-1] + 1) for bad in combinations(range(chain), n)
               if all(sum(i < n for i in bad) <= most for n, most in enumerate(budgets, 1))]
    widest = [bad for bad in allowed if not any(bad < other for other in allowed)]
    return [(start, tuple((start + i) % segments for i in range(chain) if i not in bad))
            for start in range(segments) for bad in widest]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_fingerprints(prints: DataFrame, max_bits: int = 3, segments: int = 7, chain: int = 4,
                      dense_key: int = 2000) -> DataFrame:
    """Links ``(a, b)`` that join all of ``prints(fp)`` (distinct) within ``max_bits`` bits.

    Every pair within the distance is linked directly or, where over ``dense_key``
    fingerprints share one key, through a third fingerprint that is as near to both
    (see ``_dense_links``). More segments with a longer chain give longer, more selective
    keys and more of them: 7 and 4 suit up to about a billion fingerprints, 10 and 9 more.
    """
    masks = ring_masks(segments)
    patterns = chain_keys(segments, chain, max_bits)
    keys = F.array(*[F.struct(F.lit(i).alias("pattern"), F.col("fp").bitwiseAND(
        F.lit(_signed(sum(masks[s] for s in equal)))).alias("key")) for i, (_, equal) in enumerate(patterns)])
    keyed = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.pattern", "k.key")
    shared = keyed.groupBy("pattern", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keyed.join(shared, ["pattern", "key"]), "shared_keys")

    sparse = shared.where(F.col("n") <= dense_key)
    differ = F.col("a").bitwiseXOR(F.col("b"))
    in_budget = F.lit(False)
    for start in range(segments):
        ring = [masks[(start + i) % segments] for i in range(chain)]
        chains = [F.bit_count(differ.bitwiseAND(F.lit(_signed(sum(ring[:n]))))) <= max_bits * n // segments
                  for n in range(1, chain + 1)]
        within = chains[0]
        for one in chains[1:]:
            within = within & one
        here = [i for i, (s, _) in enumerate(patterns) if s == start]
        in_budget = in_budget | (F.col("pattern").isin(here) & within)
    pairs = (sparse.select("pattern", "key", F.col("fp").alias("a"))
             .join(sparse.select("pattern", "key", F.col("fp").alias("b")), ["pattern", "key"])
             .where("a < b").where(in_budget).where(F.bit_count(differ) <= max_bits).select("a", "b"))
    dense = shared.where(F.col("n") > dense_key).select("fp").distinct()
    return pairs.unionByName(_dense_links(dense, max_bits)).distinct()


def _dense_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among crowded fingerprints without comparing them in pairs.

    Each fingerprint names all points within ``max_bits // 2`` bits (its near points) and
    within the rest of the distance (its far points). Whatever names one point is linked to
    the smallest fingerprint that has it as a near point. These two are within ``max_bits``,
    and any two fingerprints within it meet at a point on the way between them.
    """
    near_bits = max_bits // 2
    far_bits = max_bits - near_bits
    flips = [(len(bits), _signed(sum(1 << b for b in bits))) for n in range(far_bits + 1)
             for bits in combinations(range(64), n)]
    near_flip = np.array([n <= near_bits for n, _ in flips])
    by = np.array([flip for _, flip in flips], dtype="int64")

    def points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                fps = batch["fp"].to_numpy()[i:i + 256]
                yield pd.DataFrame({"point": (fps[:, None] ^ by).ravel(), "fp": np.repeat(fps, len(by)),
                                    "near": np.tile(near_flip, len(fps))})

    named = prints.mapInPandas(points, "point long, fp long, near boolean")
    hubs = named.where("near").groupBy("point").agg(F.min("fp").alias("hub"))
    return (named.join(hubs, "point").where("fp != hub")
            .select(F.least("fp", "hub").alias("a"), F.greatest("fp", "hub").alias("b")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, **ring: int) -> DataFrame:
    """``(doc_id, fp, component_id)`` per row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` of the row's group. Rows without words share
    fingerprint 0 and are a group like any other. Repeated rows stay; a null ``doc_id`` never
    names a group that has another id. Other columns are ignored; an empty table gives none.
    """
    prints = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_fingerprints(firsts.select("fp"), max_bits, **ring))
    linked = groups.join(firsts, groups["node"] == firsts["fp"]).select("fp", "component", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    # Stored, so that the last join has plain shuffles on both sides and can split a frequent fingerprint.
    named = stored(firsts.join(linked.join(smallest, "component").select("fp", "linked_id"), "fp", "left").select(
        "fp", F.coalesce("linked_id", "first_id").alias("component_id")), "fingerprint_groups")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")
