"""How far the vocabularies of a corpus' sources lie apart.

Terms are counted without building strings for their occurrences. In each slice of the Arrow
text buffer, pointers to the word starts are sorted by what they point to with a multikey
quicksort. Equal terms are then neighbours, and every run of them gives the term's occurrences
and documents per source. Spark adds up the slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

# ASCII letters and everything outside ASCII make terms; A-Z are lower-cased.
LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
SLICE_BYTES = 16_000_000
BILLION = 1_000_000_000
COUNTS = "lang string, source string, term string, n long, docs long"


def term_pointers(data: np.ndarray, doc_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every term in ``data``; terms end where the next document starts."""
    letter = LETTER[data]
    joined = letter[1:] & letter[:-1]
    inner = doc_starts[(doc_starts > 0) & (doc_starts < len(data))]
    joined[inner - 1] = False
    starts = np.flatnonzero(letter & ~np.concatenate([[False], joined]))
    ends = np.flatnonzero(letter & ~np.concatenate([joined, [False]])) + 1
    return starts, ends - starts


def sort_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pointers in term order, and whether a run of equal terms starts at each; equal terms stay in page order.

    A multikey quicksort that compares seven characters at a time: a slice of pointers is split
    by the next seven, and only parts that are still equal there and have more are split again.
    """
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype=">u8", buffer=padded, strides=(1,))

    def characters(pointers: np.ndarray, depth: int) -> np.ndarray:
        """The next seven characters, and in the last byte whether there are more."""
        left = lengths[pointers] - depth
        unused = (64 - 8 * np.minimum(left, 7)).astype(np.uint64)
        return eight[starts[pointers] + depth].astype(np.uint64) >> unused << unused | (left > 7).astype(np.uint64)

    keys = characters(np.arange(len(starts)), 0)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    places, depth = np.flatnonzero(keys & 1), 7
    while len(places):
        pointers, parts = order[places], np.cumsum(first)[places]
        keys = characters(pointers, depth)
        by = np.lexsort((keys, parts))
        order[places], keys = pointers[by], keys[by]
        first[places[1:]] |= keys[1:] != keys[:-1]
        places, depth = places[keys & 1 > 0], depth + 7
    return order, first


def count_slice(data: np.ndarray, doc_starts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(start, length, group, occurrences, documents)`` for every term and group in a slice of texts.

    ``groups`` numbers the group of each document. A term is given by one place where it stands.
    """
    starts, lengths = term_pointers(data, doc_starts)
    order, first = sort_pointers(data, starts, lengths)
    docs = np.searchsorted(doc_starts, starts, side="right")[order] - 1
    in_doc = np.flatnonzero(first | np.concatenate([[True], docs[1:] != docs[:-1]])[:len(docs)])
    n_groups = int(groups.max(initial=0)) + 1
    keys = np.cumsum(first)[in_doc] * n_groups + groups[docs[in_doc]]
    by = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.concatenate([[True], np.diff(keys[by]) != 0])[:len(by)])
    shown = order[in_doc[by[new]]]
    occurrences = np.diff(np.append(in_doc, len(order)))[by]
    return (starts[shown], lengths[shown], keys[by[new]] % n_groups,
            np.add.reduceat(occurrences, new) if len(new) else occurrences, np.diff(np.append(new, len(by))))


def strings_at(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The strings at these places of ``data``."""
    ends = np.cumsum(lengths)
    gathered = data[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(gathered))


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Document ranges of about ``SLICE_BYTES``; a longer document is one by itself."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        yield first, last
        first = last


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term of ``(lang, source, text)``."""
    for batch in filter(len, batches):
        texts = batch.column("text").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        labels = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
        numbers = {label: i for i, label in enumerate(dict.fromkeys(labels))}
        langs, sources = (pa.array(names, pa.string()) for names in zip(*numbers))
        groups = np.array([numbers[label] for label in labels], dtype=np.int64)
        for first, last in _slices(offsets):
            low, high = int(offsets[first]), int(offsets[last])
            if low == high:
                continue
            lower = LOWER[np.frombuffer(data, dtype=np.uint8, count=high - low, offset=low)]
            starts, lengths, group, n, docs = count_slice(lower, offsets[first:last] - low, groups[first:last])
            yield pa.record_batch([langs.take(pa.array(group)), sources.take(pa.array(group)),
                                   strings_at(lower, starts, lengths), pa.array(n), pa.array(docs)],
                                  names=["lang", "source", "term", "n", "docs"])


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in parts per billion: at least 1, with one occurrence added to each term."""
    whole = F.call_function("div", (n + 1).cast("decimal(28,0)") * F.lit(BILLION).cast("decimal(10,0)"),
                            (total + terms).cast("decimal(28,0)"))
    return F.lit(1).cast("long") + whole


def shares(n: np.ndarray, out_of: np.ndarray) -> np.ndarray:
    """``share`` for arrays, where ``out_of`` is the sum of total and terms. Divides in three steps, to stay in 64 bits."""
    whole, rest = np.zeros_like(n), n + 1
    for _ in range(3):
        whole, rest = whole * 1000 + rest * 1000 // out_of, rest * 1000 % out_of
    return whole + 1


def apart(p: Column, q: Column) -> Column:
    """The squared difference of two shares relative to the second, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for the sources of each language in ``docs(lang, source, text)``.

    A language keeps the terms found in at least ``min_docs`` of its documents. Part ``pair`` tells how far a
    source is from each other source of the language, over all kept terms. Part ``term`` lists the ``top`` terms
    that a source uses more than the whole language does. Null values count as empty text; repeated
    rows are documents of their own. Sources without terms still have their pairs; where a language keeps no
    term these are 0. Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = (docs.mapInArrow(count_terms, COUNTS).groupBy("lang", "term", "source")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    # A term has one entry per source here, however many documents hold it.
    terms = stored(counts.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"),
        F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
        .where(F.col("docs") >= min_docs).drop("docs"), "terms")
    used = terms.select("lang", F.explode("by_source").alias("source", "n")).groupBy("lang", "source").agg(
        F.sum("n").alias("used"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(kept, "lang", "left")
              .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("used", "kept", "total")]))
    groups = stored(groups, "sources")

    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value"]
    pairs = _pairs(terms, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    own = terms.select("lang", "term", F.col("n").alias("n_all"), F.explode("by_source").alias("source", "n"))
    p, q = share(F.col("n"), F.col("used"), F.col("kept")), share(F.col("n_all"), F.col("total"), F.col("kept"))
    marked = (own.join(groups, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q"))
              .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                     apart(F.col("p"), F.col("q")).alias("value"))
              .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top))
    return pairs.withColumn("rank", F.row_number().over(ranked)).select(*columns, "rank").unionByName(
        marked.select(*columns, "rank"))


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for every source and each other one (``item``) of its language.

    Terms with the same count in every source are weighed together, which rare terms mostly are.
    """
    members = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "used"))).alias("members"),
                                         F.first("kept").alias("kept"))
    alike = (terms.select("lang", F.array_sort(F.map_entries("by_source")).alias("by_source"))
             .groupBy("lang", "by_source").agg(F.count("*").alias("alike"))
             .withColumn("by_source", F.map_from_entries("by_source")))
    counts = F.transform("members", lambda m: F.coalesce(F.element_at("by_source", m["source"]), F.lit(0)))
    out_of = F.transform("members", lambda m: m["used"] + F.col("kept"))
    weighed = alike.join(members, "lang").select("lang", "alike", counts.alias("n"), out_of.alias("out_of"))
    known = (weighed.mapInArrow(add_differences, "lang string, own int, other int, high long, low long")
             .groupBy("lang", "own", "other").agg((F.sum("high") * (1 << 30) + F.sum("low")).alias("value")))
    places = members.select("lang", F.posexplode("members.source").alias("own", "source"))
    every = places.join(places.select("lang", F.col("own").alias("other"), F.col("source").alias("item")), "lang")
    return every.where("own != other").join(known, ["lang", "own", "other"], "left").select(
        "lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))


def add_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up ``apart`` for each two sources over rows ``(lang, alike, n, out_of)``, with one entry per source.

    Sums are given in two parts, ``high`` in units of 2**30, as they may exceed 64 bits on the way.
    """
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for lang in dict.fromkeys(langs):
            rows = batch.filter(pa.array(langs == lang))
            n, out_of = (rows.column(c).flatten().to_numpy().reshape(len(rows), -1) for c in ("n", "out_of"))
            p, alike = shares(n, out_of), rows.column("alike").to_numpy()[:, None]
            others = np.arange(p.shape[1], dtype=np.int32)
            for own in others:
                values = (p[:, own:own + 1] - p) ** 2 // p
                yield pa.record_batch([pa.array([lang] * len(others), pa.string()), np.full_like(others, own), others,
                                       ((values >> 30) * alike).sum(0), ((values & (1 << 30) - 1) * alike).sum(0)],
                                      names=["lang", "own", "other", "high", "low"])
