"""Find credentials in texts with patterns and with the entropy of random-looking strings.

Everything is a column expression. Positions are code points, ends exclusive. Texts without
findings, null and empty ones give an empty list.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
# Kind, what it looks like, and what must hold for a match of it. In order of rank at the same start.
PATTERNS = (
    ("assign", ASSIGNED + "[A-Za-z0-9+/_.=-]+",
     lambda match: F.length(F.regexp_replace(match, "^" + ASSIGNED, "")) >= 6),
    ("access", "AKIA[A-Z0-9]+", lambda match: F.length(match) >= 20),
    ("hex", "[0-9a-f]{24,}", lambda match: F.length(match) >= 24),
)
# Runs of 20 or more characters of secrets. One that ends in the name of a value given next belongs to that match.
CANDIDATE = ("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
             r"""(?!(?<=(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6})""")
# Character class of a whole run and the bits per character from which it looks random in a window of 20. Letters
# joined by signs alone are in no class: they are paths and titles in addresses.
CLASSES = (("^[0-9]+$", 3.1), ("^[A-Za-z]+$", 3.9), ("^[0-9a-fA-F]+$", 3.2), ("^[A-Za-z0-9]+$", 3.7),
           ("^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_-]+$", 3.8))
# Strings that only look random: made-up examples, counting sequences, one character repeated.
ALLOWED = r"(?i)example|sample|dummy|placeholder|changeme|your_|01234567|12345678|abcdefgh|(.)\1{5}"


def matches(text: Column, pattern: str, together: int = 64) -> Column:
    """All leftmost matches as an array of ``(start, end, found)``.

    Positions are running sums of lengths: first within groups of ``together`` matches, then over
    the groups, so that appending to a list copies short lists only.
    """
    stepping = rf"(?s)\G(.*?)({pattern})"
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(stepping), F.lit(1)).alias("before"),
                         F.regexp_extract_all(text, F.lit(stepping), F.lit(2)).alias("found"))
    none = F.expr("cast(array() as array<struct<start: int, end: int, found: string>>)")
    no_groups = F.expr("cast(array() as array<struct<at: int, spans: array<struct<start: int, end: int, found: string>>>>)")

    def step(so_far: Column, match: Column) -> Column:
        start = so_far["at"] + F.length(match["before"])
        end = start + F.length(match["found"])
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), match["found"].alias("found")))).alias("spans"))

    def group(all_found: Column, first: Column) -> Column:
        return F.aggregate(F.slice(all_found, first, F.lit(together)), F.struct(F.lit(0).alias("at"), none.alias("spans")), step)

    def offsets(groups: Column) -> Column:
        return F.aggregate(groups, F.expr("array(0)"), lambda sums, g: F.concat(sums, F.array(F.element_at(sums, -1) + g["at"])))

    def shifted(groups: Column, sums: Column) -> Column:
        return F.flatten(F.transform(groups, lambda g, i: F.transform(g["spans"], lambda s: F.struct(
            (s["start"] + F.get(sums, i)).alias("start"), (s["end"] + F.get(sums, i)).alias("end"), s["found"].alias("found")))))

    firsts = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(together))
    groups = once(found, lambda f: F.transform(firsts, lambda first: group(f, first)), no_groups)
    listed = once(groups, lambda g: once(offsets(g), lambda sums: shifted(g, sums), none), none)
    return F.when(text.rlike(pattern), listed).otherwise(none)


def once(value: Column, use: Callable[[Column], Column], empty: Column) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used; ``empty`` has the result's type."""
    return F.aggregate(F.array(value), empty, lambda _, one: use(one))


def highest_entropy(string: Column, window: int = 20, piece: int = 256) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    Long strings are taken in pieces that overlap by a window, since finding a character takes
    time in proportion to its position. Null for strings shorter than a window.
    """
    overlapping = F.regexp_extract_all(string, F.lit(f"(?s)(?=(.{{{window},{piece + window - 1}}})).{{1,{piece}}}"), F.lit(1))
    return F.array_max(F.transform(overlapping, lambda s: _highest_entropy(s, window)))


def _highest_entropy(string: Column, window: int) -> Column:
    """``highest_entropy`` of a short string.

    With c the count of each character, the entropy is log(window) - sum(c log c) / window. As
    the window moves by one, only the counts of the leaving and the entering character change.
    """
    weights = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)])

    def count(char: Column, within: Column) -> Column:
        return F.length(within) - F.length(F.replace(within, char, F.lit("")))

    def weight(count: Column) -> Column:
        return F.get(weights, count)

    first = F.substring(string, 1, window)
    total = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0), lambda s, c: s + weight(count(c, first)))

    def move(state: Column, at: Column) -> Column:
        leaving, entering = F.substr(string, at, F.lit(1)), F.substr(string, at + window, F.lit(1))
        kept = F.substr(string, at + 1, F.lit(window - 1))
        out, into = count(leaving, kept), count(entering, kept)
        total = state["total"] - weight(out + 1) + weight(out) - weight(into) + weight(into + 1)
        return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"))

    moves = F.when(F.length(string) > window, F.sequence(F.lit(1), F.length(string) - window)).otherwise(
        F.expr("cast(array() as array<int>)"))
    least = F.aggregate(F.array(total), F.lit(0.0), lambda _, start: F.aggregate(
        moves, F.struct(start.alias("total"), start.alias("least")), move, lambda s: s["least"]))
    return math.log2(window) - least / window


def looks_random(string: Column) -> Column:
    """Whether some window's entropy reaches the level of the string's character class."""
    level = reduce(lambda below, one: F.when(string.rlike(one[0]), F.lit(one[1])).otherwise(below),
                   reversed(CLASSES), F.lit(99.0))
    return highest_entropy(string) >= level


def secret_spans(text: Column | str, allowed: str = ALLOWED) -> Column:
    """Array of ``(start, rank, end, kind)`` of all secrets, sorted.

    The kinds are ``assign`` (a value of 6 or more characters given to a password, token or the
    like), ``access`` (an access key id), ``hex`` (24 or more hexadecimal digits) and ``entropy``:
    other strings of 20 or more letters, digits and signs that look random for their character
    class and that ``allowed`` does not match. These are only added where no other kind was found.
    """
    text = F.col(text) if isinstance(text, str) else text
    text = F.coalesce(text, F.lit(""))

    def named(spans: Column, kind: str, rank: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                     s["end"].alias("end"), F.lit(kind).alias("kind")))

    def kept(pattern: str, holds: Callable[[Column], Column]) -> Column:
        return F.filter(matches(text, pattern), lambda s: holds(s["found"]))

    base = F.concat(*[named(kept(pattern, holds), kind, rank) for rank, (kind, pattern, holds) in enumerate(PATTERNS)])
    # Values given to a name are matched along with the candidates, so that none is found inside of them.
    strings = F.filter(matches(text, f"{ASSIGNED}[A-Za-z0-9+/_.=-]+|{CANDIDATE}"), lambda s: (
        s["found"].rlike("^[A-Za-z0-9+/_-]+$") & ~s["found"].rlike("[0-9a-f]{24}|AKIA[A-Z0-9]{16}")
        & ~s["found"].rlike(allowed) & looks_random(s["found"])))
    return F.array_sort(F.concat(base, named(strings, "entropy", len(PATTERNS))))


def joined(spans: Column) -> Column:
    """The spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
