"""Deduplication, packing, URL rules and neighbours against brute force on small made-up rows."""

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm.chunk_dedup import chunk_ends, drop_repeated_passages, gear_hashes
from orderlens.llm.components import connected_components
from orderlens.llm.line_templates import drop_template_lines
from orderlens.llm.nearest_neighbours import ProjectedTree, chi_square_quantile, nearest_neighbours, search
from orderlens.llm.sequence_packing import load_encoding, pack_documents, sequence_lengths
from orderlens.llm.simhash_dedup import fingerprint, near_duplicate_groups, near_fingerprints
from orderlens.llm.url_rules import Rule, judge_urls

DOCS = "doc_id long, text string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed, words):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghijklmnop"), rng.integers(2, 9))) for _ in range(words))


def groups_of(links, nodes):
    """Smallest reachable node of each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (5, 5), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == groups_of(real, {n for link in real for n in link})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("dense_key", [2000, 2])
def test_near_fingerprints_join_all_within_the_distance(spark, dense_key):
    rng = np.random.default_rng(2)
    prints = {int(x) for x in rng.integers(-2**63, 2**63, 12)}
    for base in list(prints)[:6]:
        for _ in range(6):
            near = base
            for bit in rng.choice(64, rng.integers(1, 6), replace=False):
                near ^= -(1 << 63) if bit == 63 else 1 << int(bit)
            prints.add(near)
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    links = near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long"), dense_key=dense_key).collect()
    assert {tuple(x) for x in links} <= set(near)
    assert groups_of(links, prints) == groups_of(near, prints)


def test_near_duplicate_groups_of_odd_rows(spark):
    text = prose(1, 400)
    docs = [(7, text), (3, text.upper()), (9, text + " end"), (4, prose(2, 300)), (5, None), (6, " \n"), (6, " \n"), (None, text), (8, "one two")]
    rows = near_duplicate_groups(spark.createDataFrame([(*d, 0) for d in docs], DOCS + ", fp int")).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"]) for r in rows) == [(-1, 3), (3, 3), (4, 4), (5, 5), (6, 5), (6, 5), (7, 3), (8, 8), (9, 3)]
    assert fingerprint(None) == fingerprint("\t") == 0 and fingerprint("A b\nc") == fingerprint("a B c")


def test_gear_hash_equals_the_rolling_one():
    from orderlens.llm.chunk_dedup import GEAR
    chars = np.frombuffer("some text, é and 😀 more of it".encode("utf-32-le"), dtype=np.uint32)
    rolling, want = 0, []
    for c in chars:
        rolling = (2 * rolling + int(GEAR[c & 255])) % 2**16
        want.append(rolling)
    assert gear_hashes(chars).tolist() == want
    ends = chunk_ends("x" * 1000 + prose(3, 200))
    assert ends[-1] == len("x" * 1000 + prose(3, 200)) and max(np.diff([0, *ends])) <= 256


def test_repeated_passages_go_from_all_but_the_first(spark):
    shared, own = prose(10, 80), [prose(s, 60) for s in range(11, 17)]
    docs = [(2, f"{own[0]} {shared} {own[1]}"), (1, f"{own[2]} {shared}"), (3, own[3]), (4, f"{own[4]} {shared} {own[5]} {shared}"),
            (5, None), (6, ""), (None, own[3]), (7, "ab " * 3000)]
    rows = {r["doc_id"]: r for r in drop_repeated_passages(spark.createDataFrame(docs, DOCS)).collect()}
    middle = shared[150:-150]
    assert middle in rows[1]["text"] and middle not in rows[2]["text"] and middle not in rows[4]["text"]
    assert own[0][:-60] in rows[2]["text"] and rows[1]["repeated"] == []
    assert rows[3]["text"] == own[3] and rows[5]["text"] is None and rows[6]["text"] == ""
    for i, text in docs:
        kept, at = "", 0
        for a, b in rows[i]["repeated"]:
            kept, at = kept + text[at:a], b
        assert text is None or rows[i]["text"] == kept + text[at:]


def test_template_lines_go_where_they_recur(spark):
    notice = "Copyright {} by the owners of this page all rights reserved"
    docs = [(i, f"{prose(i, 12)}\n{notice.format(2000 + i)}\nshort line") for i in range(6)]
    docs += [(10, notice.format(1)), (11, None), (12, ""), (None, notice.format(7) + "\nkeep me")]
    frame = spark.createDataFrame([(*d, d[0]) for d in docs], DOCS + ", at long")
    rows = {r["doc_id"]: r for r in drop_template_lines(frame).collect()}
    assert frame.columns == drop_template_lines(frame).columns and len(rows) == len(docs)
    assert rows[0]["text"] == docs[0][1]
    assert all(rows[i]["text"] == f"{prose(i, 12)}\nshort line" and rows[i]["at"] == i for i in range(1, 6))
    assert (rows[10]["text"], rows[11]["text"], rows[12]["text"], rows[None]["text"]) == ("", None, "", "keep me")


def test_evidence_for_a_recurring_line_depends_on_its_length(spark):
    long, unspaced, short, number = prose(90, 60), "永和九年岁在癸丑暮春之初" * 6, "All rights reserved.", "12"
    docs = [(i, "\n".join([prose(100 + i, 9), short, number, "}"] + [long, unspaced] * (i in (3, 7)))) for i in range(1, 9)]
    docs += [(20, "\n".join(["Only one page says so."] * 9)), (20, "Only one page says so.")]
    rows = drop_template_lines(spark.createDataFrame(docs, DOCS)).collect()
    texts = {r["doc_id"]: r["text"] for r in rows if r["doc_id"] != 20}
    assert texts[1] == docs[0][1] and texts[3] == "\n".join([prose(103, 9), number, "}", long, unspaced])
    assert all(texts[i] == "\n".join([prose(100 + i, 9), number, "}"]) for i in (2, 4, 5, 6, 7, 8))
    assert sorted(r["text"] for r in rows if r["doc_id"] == 20) == sorted(t for i, t in docs if i == 20)


def test_ordinary_short_lines_stay_however_many_texts_hold_them(spark):
    words, draw = ["And.", "The end came soon.", "import numpy as np", "Yes"], random.Random(1)
    docs = []
    for i in range(1000):
        lines = [f"{prose(i, 3)} {j}" for j in range(16)] + words
        draw.shuffle(lines)
        docs.append((i, "\n".join([*lines, "All rights reserved."])))
    texts = {r["doc_id"]: r["text"] for r in drop_template_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert texts[0] == docs[0][1]
    assert all(texts[i] == text.removesuffix("\nAll rights reserved.") for i, text in docs[1:])


def test_rows_of_numbers_share_no_template(spark):
    tables = [(i, "\n".join(f"{i}.{j} {i * j} 2020-01-{i + 10} | {i + j} {j}% kg" for j in range(5))) for i in range(1, 9)]
    dated = [(i, f"Page {i} was last changed on 2020-01-{i}") for i in range(11, 19)]
    texts = {r["doc_id"]: r["text"] for r in drop_template_lines(spark.createDataFrame(tables + dated, DOCS)).collect()}
    assert all(texts[i] == text for i, text in tables)
    assert [texts[i] for i, _ in dated] == [dated[0][1]] + [""] * 7


def test_packing_takes_very_long_white_space(spark):
    encoding = Tokenizer.from_file(VOCABULARY)
    texts = {1: "a" + " " * 1_000_000 + "b", 2: "\n" * 1_000_000}
    pieces = pack_documents(spark.createDataFrame([(i, t, "s") for i, t in texts.items()], DOCS + ", source string"), VOCABULARY).collect()
    for doc_id, text in texts.items():
        mine = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["token_ids"] for p in mine), "<u4").tolist()
        assert ids == encoding.encode(text, add_special_tokens=False).ids + [1]


def test_packing_is_an_exact_round_trip(spark):
    encoding = Tokenizer.from_file(VOCABULARY)
    docs = [(i, prose(i, 30 * (i % 9) ** 2), f"s{i % 3}") for i in range(40)]
    docs += [(50, None, None), (51, "", "s1"), (52, "é 😀\n\n  x <|endoftext|>", "s1"), (None, "no id", "s2")]
    pieces = pack_documents(spark.createDataFrame(docs, DOCS + ", source string"), VOCABULARY, window=256, run_tokens=64, slice_chars=9000).collect()
    for doc_id, text, _ in docs:
        mine = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["token_ids"] for p in mine), "<u4").tolist()
        assert ids == encoding.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p["start"] for p in mine] == np.cumsum([0, *[p["length"] for p in mine]])[:-1].tolist()
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())
    assert sequence_lengths(700, 256) == [256, 256, 128, 32, 16, 8, 4] and not sequence_lengths(0, 256)


def test_full_windows_keep_the_mixture(spark):
    docs = [(i, prose(i, 200), "large" if i % 4 else "small") for i in range(120)]
    pieces = pack_documents(spark.createDataFrame(docs, DOCS + ", source string"), VOCABULARY, run_tokens=128).toPandas()
    by_window = pieces.pivot_table("length", "sequence_id", "source", "sum", fill_value=0)
    full = by_window[by_window.sum(axis=1) == 2048]
    assert len(full) > 10 and (full["small"] / 2048).between(0.25 - 0.13, 0.25 + 0.13).all()


def test_vocabulary_has_every_byte():
    with open(VOCABULARY, encoding="utf-8") as file:
        content = file.read()
    assert load_encoding(content).decode_bytes(load_encoding(content).encode_ordinary("\x00ÿ")) == "\x00ÿ".encode()
    assert len(json.loads(content)["model"]["vocab"]) >= 256


def test_url_rules_equal_trying_every_rule(spark):
    rng = np.random.default_rng(4)
    hosts = ["com", "a.com", "b.a.com", "xa.com", "a.com.org", "org", "b.org", "a-b.com"]
    paths = ["/", "/x", "/x/", "/x/y", "/y", ""]
    rules = list({(h, p): Rule(str(rng.choice(["allow", "block"])), h, p) for h, p in
                  zip(rng.choice(hosts, 25), rng.choice(paths, 25))}.values())
    urls = [f"http://{h.upper()}{p}{e}" for h in hosts for p in paths for e in ("", "?q=/x", "#/x")] + [None, "", "a.com/x", "x://", "x://:?"]

    def judge(host, path):
        fit = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fit, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == "block"), default=None)
        return (best.host + best.path, best.verdict) if best else (None, "allow")

    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, rule int")
    table = spark.createDataFrame(rules, "verdict string, host string, path string")
    for given, size in ((rules, 100), (rules, 3), (table, 4)):
        rows = judge_urls(pages, given, max_rules=size).collect()
        assert len(rows) == len(urls)
        assert all((r["rule"], r["verdict"]) == judge(r["host"], r["path"]) for r in rows)
    assert {(r["host"], r["path"]) for r in rows if r["url"] in (None, "", "a.com/x", "x://")} == {("", "")}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((2000, 16)) + 3 * rng.standard_normal((20, 16))[np.arange(2000) % 20]
    vectors[500:540] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3100, [0.0] * 16), (3200, [float("nan")] * 16), (3300, [None] + [1.0] * 15), (3400, [1.0] * 3), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table.where("vec_id % 100 = 0"), table, cell_rows=150, part_rows=90).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 2000, 100))
    assert [v for v, _ in found[100]] == list(range(501 - 1, 510))
    right = 0
    for query, near in found.items():
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        apart[query] = np.inf
        right += len({v for v, _ in near} & set(np.lexsort((np.arange(2000), apart))[:10].tolist()))
        assert all(score == pytest.approx(apart[v]) for v, score in near) and len(near) == 10
    assert right >= 0.9 * 200
    few = nearest_neighbours(table.where("vec_id = 0"), table.where("vec_id < 4")).collect()
    assert len(few) == 3
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_a_host_with_control_characters_is_no_subdomain(spark):
    pages = spark.createDataFrame([(1, "http://org\x01evil/"), (2, "http://evil.org/")], "page_id long, url string")
    found = {r["page_id"]: r["rule"] for r in judge_urls(pages, [Rule("block", "org", "/")]).collect()}
    assert found == {1: None, 2: "org/"}


def test_a_repeated_query_has_different_neighbours(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(12)] + [(0, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors.where("vec_id = 0"), vectors, k=10, dimensions=2).collect()
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"])] == list(range(1, 11))


def test_few_vectors_are_verified_where_vectors_lie_in_clusters():
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((5000, 32)) + 20 * rng.standard_normal((50, 32))[np.arange(5000) % 50]
    projection = rng.standard_normal((32, 8))
    points, stop = vectors @ projection, chi_square_quantile(0.97, 8)
    tree, right, verified = ProjectedTree(points[::5], 4), 0, 0
    cells = tree.cells(points)
    for query in range(0, 5000, 250):
        assert tree.open_cells(points[query], 0, 1, 0.0).tolist() == [cells[query]]
        ids, _, done = search(np.arange(5000), vectors, points, query, vectors[query], points[query], 10, np.inf, stop)
        apart = ((vectors - vectors[query]) ** 2).sum(1)
        apart[query] = np.inf
        right, verified = right + len(set(ids) & set(np.argsort(apart)[:10])), verified + done
    assert right >= 0.9 * 200 and verified < 0.1 * 20 * 5000


def test_equal_vectors_beyond_the_number_sought_change_nothing(spark):
    rows = [(i, [1.0, 2.0]) for i in range(40)] * 2 + [(i, [1.0, i - 37.5]) for i in range(40, 45)]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<float>, cell int, part int")
    found = {}
    for r in nearest_neighbours(table.where("vec_id in (3, 30, 40)"), table, k=4, cell_rows=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == {3: [0, 1, 2, 4], 30: [0, 1, 2, 3], 40: [0, 1, 2, 3]}
