"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words.

The patterns are all windows of consecutive words of the benchmark items. The search looks
at the last two words below its window: a shift table says how far it may move without
passing an occurrence; where it may not move, the patterns that end in these two words are
compared directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Letters, digits and everything outside ASCII make words; A-Z are lower-cased.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
# The search tables of so much text take about 400 MB in each Python worker.
MAX_BENCHMARK_CHARS = 3_000_000


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text as UTF-8; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class WindowSearch:
    """Wu-Manber tables over the windows of some items, one set per window length.

    Items shorter than a window are one window of their own length.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = 13):
        patterns: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = words_of(text)
            length = min(window, len(words))
            for i in range(len(words) - length + 1 if words else 0):
                patterns[length][tuple(words[i:i + length])].add(item)
        self.tables = [self._tables(length, found) for length, found in sorted(patterns.items())]

    @staticmethod
    def _tables(length: int, patterns: dict[tuple, set]) -> tuple:
        block = min(2, length)
        shifts: dict[tuple, int] = {}
        buckets: dict[tuple, dict[tuple, set]] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(block, length + 1):
                part = pattern[end - block:end]
                shifts[part] = min(shifts.get(part, length), length - end)
            buckets[pattern[-block:]][pattern] = items
        return length, block, shifts, dict(buckets)

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word spans of the occurrences, and the items that occur."""
        spans, items = [], set()
        for length, block, shifts, buckets in self.tables:
            furthest, end, n = length - block + 1, length, len(words)
            while end <= n:
                part = tuple(words[end - block:end])
                shift = shifts.get(part, furthest)
                if shift:
                    end += shift
                    continue
                found = buckets[part].get(tuple(words[end - length:end]))
                if found:
                    items |= found
                    spans.append((end - length, end))
                end += 1
        return spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as sorted spans that do not touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_parts(benchmark: DataFrame, max_chars: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items of ``benchmark(item_id, text)``, gathered in parts of about ``max_chars`` at most."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    parts = (items.select(F.sum(F.length("text"))).first()[0] or 0) // max_chars + 1
    for part in range(parts):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]


FOUND = "n_words long, n_hit long, item_ids array<string>, spans array<array<long>>"


def benchmark_search(benchmark: DataFrame, window: int = 13,
                     max_chars: int = MAX_BENCHMARK_CHARS) -> Callable[[Column | str], Column]:
    """A function of a text column that gives what it holds of ``benchmark(item_id, text)``.

    The struct has ``n_words``, ``n_hit`` (words inside any occurrence of a window of ``window``
    words of an item), the sorted ``item_ids`` with occurrences and the hit word ``spans``. A
    benchmark over ``max_chars`` is searched in several passes, whose findings are united. Null
    and wordless texts have no words and no hits; an item with a null id counts in ``n_hit`` but
    is not listed; items that share an id are one item.
    """
    context = benchmark.sparkSession.sparkContext
    passes = [_search_column(context.broadcast(WindowSearch(items, window).tables))
              for items in benchmark_parts(benchmark, max_chars)]
    if len(passes) == 1:
        return passes[0]
    return lambda text: _united(F.array(*[one(text) for one in passes]))


def contaminated(found: Column, one_in: int = 20) -> Column:
    """Whether at least one in ``one_in`` of the words is hit."""
    return (found["n_hit"] > 0) & (found["n_hit"] * one_in >= found["n_words"])


def _finding(n_words: int, spans: list[tuple[int, int]], items: set) -> tuple:
    spans = merged(spans)
    return n_words, sum(b - a for a, b in spans), sorted(i for i in items if i is not None), [list(s) for s in spans]


def _search_column(tables) -> Callable[[Column | str], Column]:
    @pandas_udf(FOUND)
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = WindowSearch([])
        finder.tables = tables.value
        for texts in batches:
            words = map(words_of, texts)
            yield _frame([_finding(len(w), *finder.search(w)) for w in words])

    return hits


def _united(findings: Column) -> Column:
    """One finding from those of several passes over the same text."""
    @pandas_udf(FOUND)
    def unite(findings: pd.Series) -> pd.DataFrame:
        return _frame([_finding(found[0]["n_words"], [tuple(s) for f in found for s in f["spans"]],
                                {i for f in found for i in f["item_ids"]}) for found in findings])

    return unite(findings)


def _frame(findings: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(findings, columns=["n_words", "n_hit", "item_ids", "spans"])
