"""Pack documents into training sequences whose windows keep the mixture of sources.

Documents are dealt at random, by a hash of their id, into slices of bounded size, and each
slice is packed by one task. Within it, deficit round-robin takes runs of tokens from one
queue per source: every window adds to a source's deficit its share of the window, and a
source is served while its deficit covers its next run. What a source was given too little
or too much in earlier slices is its deficit at the start of the next one.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PACKED = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("token_ids", pa.binary())])


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


@lru_cache(maxsize=1)
def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """A fast encoder that gives the ids of the byte-level BPE tokenizer file with this content."""
    parts, as_byte = json.loads(vocabulary), byte_characters()
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(as_byte[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def load_tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_str(vocabulary)


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The text's ids. The fast encoder gives up on very long runs of white space; the tokenizer itself takes any text."""
    try:
        return load_encoding(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(load_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@dataclass(frozen=True)
class Run:
    """Tokens ``start`` to ``stop`` of one document, which a queue hands out together."""

    doc_id: int | None
    source: str | None
    ids: np.ndarray
    start: int
    stop: int

    def __len__(self) -> int:
        return self.stop - self.start


def round_robin(queues: dict[object, deque], deficits: dict[object, float], window: int,
                targets: dict[object, float] | None = None) -> Iterator[Run]:
    """Take all runs of the queues in deficit round-robin order.

    ``targets`` are the wanted shares of the sources; by default each source's part of all
    tokens. Once a queue is dry, the others share its part.
    """
    sizes = {source: sum(map(len, queue)) for source, queue in queues.items()}
    queues = dict(queues)
    deficits = {source: deficits.get(source, 0.0) for source in queues}
    while queues:
        shares = {source: (targets or sizes).get(source, 0.0) for source in queues}
        if not any(shares.values()):
            shares = {source: sizes[source] for source in queues}
        whole = sum(shares.values())
        for source, share in shares.items():
            deficits[source] += window * share / whole
            queue = queues[source]
            while queue and len(queue[0]) <= deficits[source]:
                deficits[source] -= len(queue[0])
                yield queue.popleft()
            if not queue:
                del queues[source]


def sequence_lengths(tokens: int, window: int) -> list[int]:
    """Whole windows, then the rest as falling powers of two, which need no padding."""
    rest = tokens % window
    return [window] * (tokens // window) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def cut_to_sequences(runs: Iterable[Run], lengths: list[int]) -> Iterator[tuple[int, int, Run, int, int]]:
    """``(sequence, offset, run, start, stop)`` of every piece when the runs fill sequences of these lengths."""
    sequence, offset = 0, 0
    for run in runs:
        at = run.start
        while at < run.stop:
            stop = min(run.stop, at + lengths[sequence] - offset)
            yield sequence, offset, run, at, stop
            offset, at = offset + stop - at, stop
            if offset == lengths[sequence]:
                sequence, offset = sequence + 1, 0


def pack_documents(docs: DataFrame, vocabulary_path: str, window: int = 2048, run_tokens: int = 512,
                   end_id: int = 1, targets: dict[str, float] | None = None,
                   slice_chars: int = 4_000_000) -> DataFrame:
    """Pieces of all ``docs(doc_id, text, source)`` with their places in sequences.

    Each document is its ids followed by ``end_id``, in runs of at most ``run_tokens``, so that
    no source fills a window alone. A piece has its document's ids from ``start`` on as
    unsigned 32-bit little-endian integers in ``token_ids``, at ``offset`` of its sequence.
    Sequences have ``window`` tokens; the last ones of a slice are shorter powers of two.
    A null text is empty and gives the end id alone; rows with a null source share a queue;
    repeated rows are all packed. Other columns are ignored; an empty table gives none.
    ``vocabulary_path`` is read here, not on the executors.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    size = F.coalesce(F.length("text"), F.lit(0)) + 1
    slices = (docs.select(F.sum(size)).first()[0] or 0) // slice_chars + 1
    dealt = docs.select("doc_id", "text", "source", F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(slices)).alias("slice"))

    source = Window.partitionBy("source")
    held = F.sum("size").over(source.orderBy("slice")) - F.col("size")
    owed = (dealt.groupBy("source", "slice").agg(F.sum(size).alias("size"))
            .select(F.col("source").alias("owed_to"), F.col("slice").alias("in_slice"),
                    (F.sum("size").over(source) * F.col("slice") / slices - held).alias("owed")))

    def pack(slice_docs: pa.Table, slice_owed: pa.Table) -> pa.Table:
        queues: dict[object, deque] = defaultdict(deque)
        chars = tokens = 0
        rows = zip(*(slice_docs.column(c).to_pylist() for c in ("doc_id", "text", "source")))
        for doc_id, text, source in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
            ids = np.append(token_ids(text or "", vocabulary.value), end_id).astype("<u4")
            chars, tokens = chars + len(text or "") + 1, tokens + len(ids)
            queues[source].extend(Run(doc_id, source, ids, at, min(at + run_tokens, len(ids)))
                                  for at in range(0, len(ids), run_tokens))
        deficits = {s: o * tokens / max(1, chars) for s, o in
                    zip(*(slice_owed.column(c).to_pylist() for c in ("owed_to", "owed")))}
        first = slice_docs.column("slice")[0].as_py() << 24 if len(slice_docs) else 0
        runs = round_robin(queues, deficits, window, targets)
        pieces = [(run.doc_id, run.source, start, stop - start, len(run.ids), first + sequence, offset,
                   run.ids[start:stop].tobytes())
                  for sequence, offset, run, start, stop in cut_to_sequences(runs, sequence_lengths(tokens, window))]
        columns = zip(*pieces) if pieces else [[]] * len(PACKED)
        return pa.table([pa.array(values, kind) for values, kind in zip(columns, PACKED.types)], schema=PACKED)

    return (dealt.groupBy("slice").cogroup(owed.groupBy("in_slice"))
            .applyInArrow(pack, from_arrow_schema(PACKED)))
