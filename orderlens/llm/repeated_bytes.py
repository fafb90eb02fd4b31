"""Remove byte strings that occur in an earlier document, by prefix-free parsing.

A rolling hash triggers the cuts: a string of ``length`` bytes belongs to the smallest hash of
the ``GRAM``-byte strings in it. Neighbouring strings with the same trigger make one phrase, so
equal text is cut alike wherever it stands, and highly repetitive text gives few different phrases.
The dictionary of phrases and the parse of the documents are put into one order, shard by shard:
by trigger, phrase and document. There

* a phrase that an earlier document holds is repeated as a whole,
* a phrase whose trigger no other phrase has is new as a whole,
* of the few phrases in between, all suffixes are ordered by their first ``length`` bytes in the same way.

Orders go by 64-bit hashes of the strings, since only equality matters here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from orderlens.llm.storage import stored

GRAM = 20
SLICE_BYTES = 500_000
PHRASES_AT_ONCE = 500_000  # single strings are up to one for each byte, so slices alone would not bound them
SHARD_BYTES = 12_000_000
BYTE_VALUES = np.random.default_rng(12).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE, SCRAMBLE = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
SIX_BYTES = np.uint64((1 << 48) - 1)
LAST = np.iinfo(np.int64).max  # the place of rows without an id, after all others
# What is known of a phrase: trigger and phrase hash, then where it stands. Packed values are
# stored byte by byte, first bytes first, so that what they have in common compresses away.
FIELDS = {"trigger": "<u8", "phrase": "<u8", "doc": "<i8", "text_key": "<u4", "start": "<u4", "n": "<u1"}
PACKED = "shard int, seen boolean, " + ", ".join(f"{name} binary" for name in FIELDS)
MARKS = "doc long, text_key long, start long, n int, open boolean"


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * SCRAMBLE
    return x ^ (x >> np.uint64(29))


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` bytes in a row, built from windows of 1, 2, 4, ... bytes."""
    n = len(data) - length + 1
    hashes, width, total, at = BYTE_VALUES[data], 1, None, 0
    while True:
        if length & width:
            part = hashes[at:at + n]
            total = part if total is None else total * np.uint64(pow(BASE, width, 1 << 64)) + part
            at += width
        if 2 * width > length:
            return scrambled(total)
        hashes = hashes[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + hashes[width:]
        width *= 2


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def phrases(data: np.ndarray, ends: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The phrases of the strings that start in ``data``, which holds the end of their document for each start."""
    whole = window_hashes(data, length)
    least = sliding_minimum(window_hashes(data, GRAM), length - GRAM + 1)
    at = np.flatnonzero(np.arange(len(whole)) + length <= ends[:len(whole)])
    new = np.ones(len(at), dtype=bool)
    new[1:] = (least[at[1:]] != least[at[:-1]]) | (np.diff(at) != 1)
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(at)))
    parts = -(-sizes // (length - GRAM))  # a phrase is shorter than its strings, so its first and last one cover it
    inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(at[first], parts) + inner * (length - GRAM)
    n = np.minimum(np.repeat(sizes, parts) - inner * (length - GRAM), length - GRAM)
    phrase = scrambled(whole[starts] * np.uint64(3) + n.astype(np.uint64)) + whole[starts + n - 1]
    return {"trigger": least[starts] & SIX_BYTES, "phrase": phrase & SIX_BYTES, "start": starts, "n": n}


def single_strings(data: np.ndarray, ends: np.ndarray, length: int, wanted: np.ndarray) -> dict[str, np.ndarray]:
    """The strings that start where ``wanted`` says, each as a phrase and trigger of its own."""
    starts = np.flatnonzero(wanted[:len(data) - length + 1])
    whole = window_hashes(data, length)[starts]
    return {"trigger": whole & SIX_BYTES, "phrase": whole >> np.uint64(16), "start": starts, "n": np.ones_like(starts)}


def in_order(found: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """The phrases by trigger, phrase and document; whether one is seen in an earlier document; where triggers begin."""
    by = np.lexsort((found["doc"], found["phrase"], found["trigger"]))
    found = {name: values[by] for name, values in found.items()}
    new_trigger = np.ones(len(by), dtype=bool)
    new_trigger[1:] = found["trigger"][1:] != found["trigger"][:-1]
    new_phrase = new_trigger.copy()
    new_phrase[1:] |= found["phrase"][1:] != found["phrase"][:-1]
    first_doc = found["doc"][new_phrase][np.cumsum(new_phrase) - 1]
    return found, found["doc"] > first_doc, new_trigger


def _packed(slices: list[dict[str, np.ndarray]], shards: int) -> Iterator[pa.RecordBatch]:
    """Phrases by shard of their trigger. Those seen before in the same slices are marked and weigh on no other."""
    found = {name: np.concatenate([one[name] for one in slices]).astype(kind) for name, kind in FIELDS.items()}
    ordered, seen_in_order, _ = in_order(found | {"place": np.arange(len(found["doc"]))})
    seen = np.empty_like(seen_in_order)
    seen[ordered["place"]] = seen_in_order
    group = (found["trigger"] % np.uint64(shards)).astype(np.int64) * 2 + seen
    by = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[by], prepend=-1))
    groups, spans = group[by][cuts], list(zip(cuts, np.append(cuts[1:], len(by))))
    columns = [values[by].view(np.uint8).reshape(len(by), -1) for values in found.values()]
    yield pa.record_batch([pa.array(groups // 2, pa.int32()), pa.array(groups % 2 == 1), *[
        pa.array([values[a:b].T.tobytes() for a, b in spans], pa.binary()) for values in columns]],
        names=["shard", "seen", *FIELDS])


def _parser(length: int, shards: int):
    """Cut ``(doc, text_key, text)`` into phrases, or into single strings where ``open`` lists spans of them."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            texts = batch.column("text").cast(pa.large_string())
            offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
            low, high = int(offsets[0]), int(offsets[-1])
            data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8, count=high - low, offset=low if high > low else 0)
            offsets = offsets - low
            ids = batch.column("doc").to_numpy()
            keys = batch.column("text_key").to_numpy()
            wanted = _open_spans(batch, offsets) if "open" in batch.schema.names else None
            slices, held = [], 0
            for at in range(0, len(data), SLICE_BYTES):
                part = data[at:at + SLICE_BYTES + length - 1]
                if len(part) < length:
                    continue
                docs = np.searchsorted(offsets, np.arange(at, at + len(part)), side="right") - 1
                one = (phrases(part, offsets[docs + 1] - at, length) if wanted is None
                       else single_strings(part, offsets[docs + 1] - at, length, _wanted(*wanted, at, len(part))))
                docs = docs[one["start"]]
                slices.append(one | {"doc": ids[docs], "text_key": keys[docs], "start": one["start"] + at - offsets[docs]})
                held += len(docs)
                if held >= PHRASES_AT_ONCE:
                    yield from _packed(slices, shards)
                    slices, held = [], 0
            if slices:
                yield from _packed(slices, shards)

    return parse


def _open_spans(batch: pa.RecordBatch, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where spans of open strings begin and end in the bytes of a batch."""
    spans = batch.column("open")
    start, n = (spans.flatten().field(name).to_numpy() for name in ("start", "n"))
    start = start + np.repeat(offsets[:-1], spans.value_lengths().to_numpy())
    return start, start + n


def _wanted(starts: np.ndarray, ends: np.ndarray, at: int, size: int) -> np.ndarray:
    """Which of the ``size`` bytes from ``at`` start an open string."""
    edges = np.zeros(size + 1, dtype=np.int32)
    here = (starts < at + size) & (ends > at)
    np.add.at(edges, np.maximum(starts[here] - at, 0), 1)
    np.add.at(edges, np.minimum(ends[here] - at, size), -1)
    return np.cumsum(edges)[:-1] > 0


def _unpacked(shard: pa.Table, seen: bool, names: list[str]) -> dict[str, np.ndarray]:
    """The phrases of a shard that were seen before where they were packed, or those that were not."""
    rows = shard.select(names).filter(pa.array(np.array(shard.column("seen")) == seen))
    return {name: np.concatenate([np.empty(0, dtype=FIELDS[name]), *[
        np.frombuffer(packed.as_buffer(), dtype=np.uint8).reshape(np.dtype(FIELDS[name]).itemsize, -1).T.copy().view(FIELDS[name])[:, 0]
        for packed in rows.column(name)]]) for name in names}


def _merge(shard: pa.Table) -> pa.Table:
    """Put the phrases of one shard in order: those seen in an earlier document, and those left open."""
    known = _unpacked(shard, True, ["doc", "text_key", "start", "n"])
    new = _unpacked(shard, False, list(FIELDS))
    new, seen, new_trigger = in_order(new)
    trigger, left = np.cumsum(new_trigger) - 1, ~seen
    lowest, highest = np.full(new_trigger.sum(), LAST), np.full(new_trigger.sum(), -LAST)
    np.minimum.at(lowest, trigger[left], new["doc"][left])
    np.maximum.at(highest, trigger[left], new["doc"][left])
    unsure = left & (lowest < highest)[trigger]
    marked = seen | unsure
    columns = [np.concatenate([known[name], new[name][marked]]) for name in ("doc", "text_key", "start", "n")]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32())
    return pa.table([*[pa.array(values, kind) if values.dtype == kind.to_pandas_dtype() else pa.array(values.astype(kind.to_pandas_dtype()))
                       for values, kind in zip(columns, kinds)],
                     pa.array(np.concatenate([np.zeros(len(known["doc"]), dtype=bool), unsure[marked]]))],
                    names=["doc", "text_key", "start", "n", "open"])


def covered(marks: np.ndarray | None, length: int) -> list[tuple[int, int]]:
    """The bytes of all marked strings as sorted spans that do not touch. A mark is start times 2**16 plus number."""
    if marks is None or not len(marks):
        return []
    marks = np.sort(marks)
    starts, reach = marks >> 16, np.maximum.accumulate((marks >> 16) + (marks & 0xFFFF) - 1 + length)
    apart = starts[1:] > reach[:-1]
    return list(zip(starts[np.append(True, apart)].tolist(), reach[np.append(apart, True)].tolist()))


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, kept, removed)`` for every row of ``docs(doc_id, text)``.

    A byte of a text's UTF-8 form is removed if it lies in a string of ``length`` bytes that also
    starts in a document with a smaller id. Strings are judged on the texts as given. ``removed`` lists
    the spans ``(start, end)`` of removed bytes, ``kept`` has the others, joined; a cut may fall inside a
    character. A null text is empty. Rows that share an id remove nothing from each other; rows with a
    null id come after all others. Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(int(LAST))).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    # Where ids repeat, a checksum of the text tells the rows apart; elsewhere it would only take room.
    unique = texts.groupBy("doc").count().where("count > 1").isEmpty()
    texts = texts.withColumn("text_key", F.lit(0).cast("long") if unique else F.crc32(F.col("text").cast("binary")))
    size = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1

    def judged(parts: DataFrame, name: str) -> DataFrame:
        return stored(parts.drop("doc_id").mapInArrow(_parser(length, shards), PACKED).groupBy("shard").applyInArrow(_merge, MARKS), name)

    marks = judged(texts, "phrases")
    # A text has fewer marks than bytes.
    unsure = marks.where("open").groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "n")).alias("open"))
    open_texts = texts.join(unsure, ["doc", "text_key"])
    seen = marks.where("not open").unionByName(judged(open_texts, "strings"))

    @pandas_udf("kept binary, removed array<struct<start: long, end: long>>")
    def without(rows: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for some, marked in rows:
            cut = [covered(spans, length) for spans in marked]
            yield pd.DataFrame({"kept": [_left(text.encode("utf-8"), spans) for text, spans in zip(some, cut)],
                                "removed": [[{"start": a, "end": b} for a, b in spans] for spans in cut]})

    seen = seen.groupBy("doc", "text_key").agg(F.collect_list(F.col("start") * (1 << 16) + F.col("n")).alias("seen"))
    return texts.join(seen, ["doc", "text_key"], "left").select("doc_id", without("text", "seen").alias("found")).select(
        "doc_id", "found.*")


def _left(raw: bytes, spans: list[tuple[int, int]]) -> bytes:
    if not spans:
        return raw
    starts, ends = zip(*spans)
    return b"".join(raw[a:b] for a, b in zip([0, *ends], [*starts, len(raw)]))
