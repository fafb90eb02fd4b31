"""Drop passages that repeat, within or across documents, by content-defined chunking.

A gear hash rolls over the characters; where its low bits are zero, a chunk may end. Ends
depend only on the characters just before them, so an insertion moves the chunks around
it and leaves those of the rest as they were. Chunks with equal digests are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from orderlens.llm.storage import stored

REACH = 16
GEAR = np.random.default_rng(2024).integers(0, 1 << 16, 256, dtype=np.uint16)


def gear_hashes(chars: np.ndarray) -> np.ndarray:
    """The 16-bit gear hash after each character: h = 2 h + gear[character].

    A character is shifted out after 16 steps, so each hash is a sum over a window of 16
    characters, and sums over 1, 2, 4 and 8 characters give those over twice as many.
    """
    hashes = GEAR[chars & 255]
    width = 1
    while width < REACH:
        longer = hashes.copy()
        longer[width:] += hashes[:-width] << np.uint16(width)
        hashes, width = longer, 2 * width
    return hashes


def chunk_ends(text: str, mean: int = 32, least: int = 24, most: int = 256) -> list[int]:
    """Where the chunks of a text end. ``mean``, a power of two, is what they have beyond ``least`` on average."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if not len(chars):
        return []
    shift = np.uint16(REACH - (mean.bit_length() - 1))
    ends, last = [], 0
    for end in [*(np.flatnonzero(gear_hashes(chars) >> shift == 0) + 1).tolist(), len(chars)]:
        while end - last > most:
            last += most
            ends.append(last)
        if end - last >= least or end == len(chars) > last:
            ends.append(end)
            last = end
    return ends


def with_chunks(docs: DataFrame) -> DataFrame:
    """One row per chunk of each text: ``(doc_id, text_key, start, end, again, high, low)``.

    The digest is 128 bits, as two integers. ``again`` says that the chunk occurred before in the same text.
    """
    @pandas_udf("ends array<int>, high array<long>, low array<long>, again array<boolean>")
    def chunks(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                ends = chunk_ends(text)
                raw = [xxhash.xxh3_128_digest(text[a:b].encode("utf-8", "replace")) for a, b in zip([0, *ends], ends)]
                first = {digest: i for i, digest in reversed(list(enumerate(raw)))}
                digests = np.frombuffer(b"".join(raw), dtype=">i8").astype("int64").reshape(-1, 2)
                rows.append((ends, digests[:, 0], digests[:, 1], [first[d] < i for i, d in enumerate(raw)]))
            yield pd.DataFrame(rows, columns=["ends", "high", "low", "again"])

    cut = stored(docs.where("text != ''").select("doc_id", F.xxhash64("text").alias("text_key"), chunks("text").alias("c"))
                 .select("doc_id", "text_key", "c.*"), "chunks")
    starts = F.slice(F.concat(F.array(F.lit(0)), F.col("ends")), 1, F.size("ends"))
    each = F.arrays_zip(starts.alias("start"), *[F.col(c) for c in ("ends", "again", "high", "low")])
    return cut.select("doc_id", "text_key", F.explode(each).alias("c")).select(
        "doc_id", "text_key", "c.start", F.col("c.ends").alias("end"), "c.again", "c.high", "c.low")


def drop_repeated_passages(docs: DataFrame, min_chars: int = 100) -> DataFrame:
    """``(doc_id, text, repeated)`` for every row of ``docs(doc_id, text)``.

    ``repeated`` lists the spans ``(start, end)`` in code points that were dropped from the text:
    runs of chunks that occurred before, of at least ``min_chars`` characters. A chunk stays where
    it occurs first in the document with the smallest id. Shorter repeats are ordinary phrases
    and stay. Rows that share an id do not count as repeats of each other; rows with a null id
    lose what a row with an id holds. Null and empty texts stay; other columns are ignored.
    """
    chunks = with_chunks(docs)
    new = chunks.where("not again")
    firsts = (new.groupBy("high", "low").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
              .where("n > 1 and first_id is not null").drop("n"))
    elsewhere = new.join(firsts, ["high", "low"]).where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    place = ["doc_id", "text_key", "start", "end"]
    spans = (elsewhere.select(place).unionByName(chunks.where("again").select(place))
             .groupBy(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"))
             .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))

    @pandas_udf("text string, repeated array<struct<start: int, end: int>>")
    def without(rows: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in rows:
            cut = [cut_spans(text, runs(found, min_chars)) for text, found in zip(texts, spans)]
            yield pd.DataFrame(cut, columns=["text", "repeated"])

    return (docs.select("doc_id", "text")
            .join(spans, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.xxhash64("text") == F.col("of_key")), "left")
            .select("doc_id", without("text", "spans").alias("kept")).select("doc_id", "kept.*"))


def runs(spans: list[dict] | None, min_chars: int) -> list[tuple[int, int]]:
    """Sorted spans that touch or repeat, joined; only those of at least ``min_chars``."""
    out: list[tuple[int, int]] = []
    for span in spans if spans is not None else ():
        if out and out[-1][0] <= span["start"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], span["end"]))
        else:
            out.append((span["start"], span["end"]))
    return [(a, b) for a, b in out if b - a >= min_chars]


def cut_spans(text: str | None, spans: list[tuple[int, int]]) -> tuple[str | None, list[dict]]:
    """The text without the spans, and the spans as records."""
    if not spans:
        return text, []
    starts, ends = zip(*spans)
    return ("".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])),
            [{"start": a, "end": b} for a, b in spans])
