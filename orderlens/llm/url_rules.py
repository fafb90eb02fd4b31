"""Judge URLs by nested host and path rules with a sort-merge range join.

A host is keyed by its labels in reverse (``com example www``), so a host and all its
subdomains are one interval of keys. URLs and rules are sorted by key; one sweep over both
keeps a stack of the rule hosts whose intervals hold the current URL.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Below every character of a host, so that a host sorts before its subdomains and these before its neighbours.
END = "\x01"
OTHER = "\x02"  # stands for that character where a host itself holds it


class Rule(NamedTuple):
    """``verdict`` for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: str) -> str:
    return "".join(label + END for label in reversed(host.replace(END, OTHER).split(".")))


def judge_urls(pages: DataFrame, rules: list[Rule] | DataFrame, default: str = "allow",
               max_rules: int = 200_000) -> DataFrame:
    """``(page_id, url, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    The longest fitting rule, host and path together, decides; of equally long ones the one with
    the longer host, then the one that blocks. ``rule`` is its host and path; where none fits it
    is null and the verdict is ``default``. A null URL or one without ``://`` has an empty host
    and path, which no rule fits. Repeated rows and null ids stay; other columns are ignored.
    ``rules`` may be a table ``(verdict, host, path)``: it is swept in parts of about
    ``max_rules`` rules, so that a task never holds more. URLs are sorted where they lie and
    not shuffled, so a host with most of the pages is no burden to any one task.
    """
    labels = F.reverse(F.split(F.translate("host", END, OTHER), r"\."))
    urls = (pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
            .withColumn("key", F.concat(F.array_join(labels, END), F.lit(END)))
            .withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default), "host_length": F.lit(-1)})
            .sortWithinPartitions("key"))
    for part in _parts(rules, max_rules):
        urls = urls.mapInPandas(_sweep(sorted(part, key=lambda r: host_key(r.host))), urls.schema)
    return urls.select("page_id", "url", "host", "path", "rule", "verdict")


def _parts(rules: list[Rule] | DataFrame, max_rules: int) -> Iterator[list[Rule]]:
    if not isinstance(rules, DataFrame):
        yield from (rules[i:i + max_rules] for i in range(0, len(rules), max_rules))
        return
    rules = rules.select("verdict", "host", "path").where("host is not null and path is not null")
    parts = rules.count() // max_rules + 1
    for part in range(parts):
        yield [Rule(*r) for r in rules.where(F.pmod(F.xxhash64("host", "path"), F.lit(parts)) == part).collect()]


def _sweep(rules: list[Rule]):
    """Improve the verdicts of sorted URLs by these rules, which are sorted too."""
    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        following = 0
        active: list[tuple[str, dict[int, dict[str, Rule]]]] = []  # nested host keys, each with its rules by path length
        for batch in batches:
            judged = []
            columns = (batch[c] for c in ("key", "path", "rule", "verdict", "host_length"))
            for key, path, rule, verdict, host_length in zip(*columns):
                while following < len(rules) and (start := host_key(rules[following].host)) <= key:
                    _leave(active, start)
                    if not active or active[-1][0] != start:
                        active.append((start, {}))
                    _add(active[-1][1], rules[following])
                    following += 1
                _leave(active, key)
                best = (len(rule) if rule is not None else -1, host_length, verdict == "block")
                for _, paths in active:
                    for length, by_path in paths.items():
                        if found := by_path.get(path[:length]):
                            rank = (len(found.host + found.path), len(found.host), found.verdict == "block")
                            if rank > best:
                                best, rule, verdict = rank, found.host + found.path, found.verdict
                judged.append((rule, verdict, best[1]))
            yield batch.assign(**{name: pd.Series(values, index=batch.index, dtype=kind) for name, values, kind in zip(
                ("rule", "verdict", "host_length"), zip(*judged), ("object", "object", "int32"))} if judged else {})

    return sweep


def _leave(active: list, key: str) -> None:
    """Drop the hosts whose interval ends before ``key``."""
    while active and not key.startswith(active[-1][0]):
        active.pop()


def _add(paths: dict[int, dict[str, Rule]], rule: Rule) -> None:
    same = paths.setdefault(len(rule.path), {})
    if rule.path not in same or rule.verdict == "block":
        same[rule.path] = rule
