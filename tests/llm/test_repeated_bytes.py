"""Removal of repeated byte strings against brute force on made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import repeated_bytes as RB


def by_hand(docs, length):
    """``(doc_id, kept, removed)`` by looking up every string of ``length`` bytes."""
    texts = [(float("inf") if i is None else i, i, (t or "").encode()) for i, t in docs]
    first = {}
    for place, _, raw in texts:
        for at in range(len(raw) - length + 1):
            first[raw[at:at + length]] = min(place, first.get(raw[at:at + length], place))
    found = []
    for place, doc_id, raw in texts:
        hit = bytearray(len(raw) + 2)
        for at in range(len(raw) - length + 1):
            if first[raw[at:at + length]] < place:
                hit[at + 1:at + 1 + length] = b"\1" * length
        edges = [i for i in range(len(raw) + 1) if hit[i] != hit[i + 1]]
        spans = tuple(zip(edges[::2], edges[1::2]))
        found.append((doc_id, bytes(b for b, h in zip(raw, hit[1:]) if not h), spans))
    return sorted(found, key=repr)


def removed(df, length):
    rows = RB.remove_repeated_bytes(df, length).collect()
    return sorted(((r["doc_id"], bytes(r["kept"]), tuple(map(tuple, r["removed"]))) for r in rows), key=repr)


@pytest.mark.parametrize("slice_bytes,shard_bytes", [(2_000_000, 32_000_000), (97, 3000)])
def test_copies_edits_and_stitched_texts(spark, monkeypatch, slice_bytes, shard_bytes):
    monkeypatch.setattr(RB, "SHARD_BYTES", shard_bytes)
    draw = random.Random(slice_bytes)

    def text(n):
        return "".join(draw.choices("abcdefgh éß\n", k=n))

    base = [text(draw.randrange(300)) for _ in range(12)]
    docs = list(enumerate(base, 5))
    for i in range(20, 60):
        cut = [t[draw.randrange(len(t) + 1):][:draw.randrange(20, 120)] for t in draw.choices(base, k=3)]
        docs.append((i, draw.choice(["", "-"]).join(cut)))           # passages of 20 to 120, side by side
    docs += [(70 + i, base[3][:-i] + "!") for i in range(1, 9)]      # copies with other ends
    docs += [(90, " " * 400), (91, " " * 333), (92, "ab" * 200), (93, "x" + "ab" * 150), (1, "ab" * 30)]
    docs += [(100, None), (101, ""), (102, "short"), (None, base[2]), (None, "new " * 5), docs[0], (5, base[1] + base[2])]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as start", "'x' as open", "2 as doc")
    monkeypatch.setattr(RB, "SLICE_BYTES", slice_bytes)
    assert removed(table.repartition(4), 50) == by_hand(docs, 50)


def test_open_strings_are_handed_on_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(RB, "SLICE_BYTES", 300)
    monkeypatch.setattr(RB, "PHRASES_AT_ONCE", 500)
    texts = ["".join(random.Random(i).choices("abcdefgh", k=2000)) for i in range(5)]
    spans = pa.array([[{"start": 0, "n": 1951}]] * 5, pa.list_(pa.struct([("start", pa.int64()), ("n", pa.int32())])))
    batch = pa.record_batch([pa.array(range(5)), pa.array([0] * 5), pa.array(texts), spans], names=["doc", "text_key", "text", "open"])
    held = [sum(len(x) for x in part.column("n").to_pylist()) for part in RB._parser(50, 3)([batch])]
    assert sum(held) == 5 * 1951 and max(held) < 800
    docs = [*enumerate(texts), (5, texts[0][:700] + texts[1][300:900]), (6, texts[2][40:] + "end")]
    assert removed(spark.createDataFrame(docs, "doc_id long, text string"), 50) == by_hand(docs, 50)


def test_no_documents(spark):
    assert removed(spark.createDataFrame([], "doc_id long, text string"), 50) == []


def test_hashes_tell_strings_apart():
    data = np.frombuffer(b"the cat sat on the cat sat off the mat", dtype=np.uint8)
    for length in (1, 7, 10, 16):
        hashes = RB.window_hashes(data, length).tolist()
        strings = [data[i:i + length].tobytes() for i in range(len(data) - length + 1)]
        assert len(hashes) == len(strings) and len(set(zip(hashes, strings))) == len(set(hashes)) == len(set(strings))
    values = np.array([5, 3, 9, 1, 7, 8, 2])
    assert RB.sliding_minimum(values, 3).tolist() == [3, 1, 1, 1, 2]
