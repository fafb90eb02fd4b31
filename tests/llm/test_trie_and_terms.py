"""Conversation tries, subtree totals and source vocabularies against brute force on made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlens.llm import source_divergence as SD
from orderlens.llm.conversation_trie import numbered_turns, prefix_trie
from orderlens.llm.tree_totals import subtree_totals

TURNS = "conv_id long, turn long, role string, text string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def trie_by_hand(conversations):
    """The rows of ``prefix_trie`` from ``{conv_id: [(role, text), ...]}``."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, members):
        children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^ \t-\r]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        found.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                      len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


def test_trie_of_shared_repeated_and_empty_conversations(spark):
    # made-up chat turns: few texts, so that many beginnings are shared, and one long conversation
    draw = random.Random(5)
    conversations = {c: [(draw.choice(["user", ""]), draw.choice(["a b", "a  b\n", "", "ü"])) for _ in range(draw.randrange(5))]
                     for c in range(-5, 40)}
    conversations[5000] = [("user", "a b")] * 60
    turns = [(c, i if i else None, role or None, text or None) for c, said in conversations.items()
             for i, (role, text) in enumerate(said)]
    turns += [(None, 1, "user", "belongs nowhere")]
    table = spark.createDataFrame(turns, TURNS).selectExpr("*", "1 as depth", "'x' as id").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert rows(prefix_trie(table, ids)) == trie_by_hand(conversations)


def test_trie_without_conversations_or_turns(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert rows(prefix_trie(nothing)) == []
    empty = hashlib.sha256(b"3").hexdigest()
    assert rows(prefix_trie(nothing, spark.createDataFrame([(3,)], "conv_id long"))) == [(3, 0, None, 1, 0, 1, 0, empty)]


def test_turns_are_numbered_across_slices(spark):
    # one conversation with nearly all turns, repeated ones among them; chat turns made up for this test
    turns = [(1, i // 2, "user", str(i // 4)) for i in range(400)] + [(2, 7, "b", "x"), (2, 7, "a", "y"), (2, None, "z", "z")]
    numbered = numbered_turns(spark.createDataFrame(turns, TURNS).repartition(7)).collect()
    assert sorted(r["at"] for r in numbered if r["conv_id"] == 1) == list(range(1, 401))
    assert {r["n_turns"] for r in numbered if r["conv_id"] == 1} == {400}
    assert all(r["text"] == str((r["at"] - 1) // 4) for r in numbered if r["conv_id"] == 1)
    assert [r["role"] for r in sorted((r for r in numbered if r["conv_id"] == 2), key=lambda r: r["at"])] == ["z", "a", "b"]


def test_subtree_totals_of_chains_stars_and_random_trees(spark):
    draw = random.Random(1)
    parents = {0: None, 1000: None}
    parents |= {i: i - 1 for i in range(1, 40)}                      # a chain
    parents |= {i: 20 for i in range(40, 90)}                        # a star on it
    parents |= {1000 + i: 1000 + draw.randrange(i) for i in range(1, 60)}
    weights = {node: draw.randrange(10) for node in parents}
    totals = dict(weights)
    for node in parents:
        above = parents[node]
        while above is not None:
            totals[above] += weights[node]
            above = parents[above]
    tree = spark.createDataFrame([(n, p, weights[n], 1) for n, p in parents.items()], "id long, parent long, w long, n long")
    got = {r["id"]: r["w"] for r in subtree_totals(tree, ["w", "n"]).collect()}
    assert got == totals


def divergence_by_hand(docs, min_docs, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower)))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(terms.keys())
    found = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        sources = {s: c for (of, s), c in counts.items() if of == lang}
        whole = sum(sources.values(), Counter())

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(whole)
        for s in sources:
            pairs = [(o, sum((p[s][t] - p[o][t])**2 // p[o][t] for t in kept)) for o in sources if o != s]
            terms = [(t, (p[s][t] - q[t])**2 // q[t]) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, listed, most in (("pair", pairs, None), ("term", terms, top)):
                listed = sorted(listed, key=lambda x: (-x[1], x[0].encode()))[:most]
                found += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(listed, 1)]
    return sorted(found, key=repr)


def test_source_divergence_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(SD, "SLICE_BYTES", 200)
    draw = random.Random(3)
    words = ["the", "The", "THE", "éa", "Éa", "x-y", "a1b", "sevenup", "eightlet", "eightlets", "averylongwordindeed", "averylongwordindee", "\x00", "字"]
    docs = [(draw.choice(["en", "fr", None]), draw.choice(["web", "books", "news", None]), " ".join(draw.choices(words, k=draw.randrange(9))))
            for _ in range(80)]
    docs += [("de", "web", None), ("de", "books", ""), ("en", "empty", "..."), ("en", "web", "the " * 500), docs[0], docs[0]]
    table = spark.createDataFrame(docs, "lang string, source string, text string").selectExpr("*", "1 as n", "'x' as term")
    got = rows(SD.source_divergence(table.repartition(3), min_docs=3, top=4))
    assert got == divergence_by_hand(docs, 3, 4)
    assert rows(SD.source_divergence(table.limit(0))) == []


@pytest.mark.parametrize("n,out_of", [(0, 1), (10**12, 10**15), (8 * 10**14, 9 * 10**15)])
def test_shares_stay_exact_for_large_counts(n, out_of):
    assert SD.shares(np.array([n]), np.array([out_of])).tolist() == [1 + 10**9 * (n + 1) // out_of]
