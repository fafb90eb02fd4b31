"""Toxicity, page text, secrets and decontamination on small texts made up for these tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import secret_scan
from orderlens.llm.decontamination import WindowSearch, benchmark_search, contaminated, words_of
from orderlens.llm.html_text import extract_main_text, main_text
from orderlens.llm.toxicity import features, fit_cumulative_link, fit_severity, labelled_sample, severity

DOCS = "doc_id long, text string"


def test_ordinal_fit_orders_the_thresholds_and_finds_the_weight():
    rng = np.random.default_rng(1)
    held = rng.random((600, 6)) < 0.4
    grade = np.clip(held[:, 0].astype(int) + held[:, 1], 0, 2)
    row, feature = np.nonzero(held)
    weights, thresholds = fit_cumulative_link(row, feature, grade, 6, 3)
    assert thresholds[0] < thresholds[1]
    assert min(weights[:2]) > 5 * max(abs(weights[2:]).max(), 0.1)


def test_severity_on_held_out_texts(spark):
    rng = np.random.default_rng(3)
    plain = [f"w{i:03d}" for i in range(200)]
    rows, truth = [], {}
    for i in range(600):
        rude = i % 4 == 0
        words = list(rng.choice(plain, 30)) + (["grumblewort", "Snarkling"][: 1 + i % 8 // 4] if rude else [])
        rows.append((i, " ".join(rng.permutation(words))))
        truth[i] = rude
    docs = spark.createDataFrame([*rows, (1000, None), (1001, ""), (None, "w001")], DOCS)
    labels = spark.createDataFrame([(i, int(truth[i])) for i in range(400)] + [(None, 1), (5, None), (9999, 1)],
                                   "doc_id long, toxic int")
    model = fit_severity(labelled_sample(docs, labels))
    judged = {r["doc_id"]: r["s"] for r in docs.select("doc_id", severity("text", model).alias("s")).collect()}
    assert np.mean([judged[i]["toxic"] == truth[i] for i in range(400, 600)]) >= 0.98
    assert not judged[1000]["toxic"] and not judged[1001]["toxic"] and not judged[None]["toxic"]
    assert judged[404]["expected_severity"] > 1 > judged[401]["expected_severity"]


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b")], DOCS)
    model = fit_severity(labelled_sample(docs, spark.createDataFrame([], "doc_id long, toxic int")))
    assert docs.select(severity("text", model)["toxic"]).first()[0] is False


def test_features_are_words_and_stems():
    assert features("Walking, ox") == {"walking", "ox", "walk-", "walki-", "walkin-"}
    assert features(None) == set()


PAGE = """<html><head><title>T</title><script>if (a < b) {"<p>no</p>"}</script></head><body><header>Top</header>
<ul class="menu"><li><a href=1>Home</a></ul><div id="content"><h1>Caf&eacute; news</h1>
<p>A first paragraph, long enough to count, with  two   spaces.<p>Unclosed <b>second<br>paragraph, also of some length.
<div class="share">Share me</div><table><tr><td>Cell one<td>Cell two</table></div>
<div id="comments"><p>I disagree, strongly, with all of the above, as ever, and at length.</p></div>
<form>Name</form><footer>&copy; us</footer>"""


def test_main_text_keeps_the_article_only():
    assert main_text(PAGE) == ("Café news\nA first paragraph, long enough to count, with two spaces.\n"
                               "Unclosed second paragraph, also of some length.\nCell one\nCell two")


@pytest.mark.parametrize("wrapper", ['div class="content has-sidebar"', 'div class="post comments-open"', "form",
                                     'div class="elementor-widget"', 'div id="content" class="no-sidebar"'])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrappers_with_unwanted_names_keep_the_article(wrapper, inner):
    story, reply = "A story of some length, told in full.", "<p>I disagree, at length.</p>"
    page = (f"<body><div class=ad>Buy</div><{wrapper}><{inner}><p>{story}</p><p>{story}</p></{inner}>"
            f"<div id=comments>{reply * 2}</div></{wrapper.split()[0]}><form>Name</form>")
    assert main_text(page) == f"{story}\n{story}"


def test_replies_longer_than_the_article_go():
    reply = "<article><p>I disagree, at length, with all of this.</p></article>"
    assert main_text(f"<div><p>A short story, told in full.</p></div><div id=comments>{reply * 2}</div>") == "A short story, told in full."


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_short_sections_beside_a_long_one_stay(tag):
    long = "word, word, word, " + "word " * 76 + "end"
    page = f"<{tag}><section>{f'<p>{long}</p>' * 5}</section><section><p>That is all.</p></section></{tag}>"
    assert main_text(page).split("\n") == [long] * 5 + ["That is all."]


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain words", "plain words"), ("<p>", ""), ("<nav>x</nav>", ""),
    ("<article><p>Short.</p></article>", "Short."), ("<p>a &amp b &#8364;</p>", "a & b €"), ("<" * 50 + "p>x", "<" * 49 + "x")])
def test_odd_pages(html, text):
    assert main_text(html).replace("\n", "") == text


def test_nested_sections_without_an_article_element_stay():
    story = "Paragraph {} of a story, which is long enough to count as prose, with a comma or two."
    sizes, told = (4, 3, 3), iter(range(10))
    sections = "".join("<div class=row><div class=text>" + "".join(f"<p>{story.format(next(told))}</p>" for _ in range(n)) + "</div></div>"
                       for n in sizes)
    links = "<div>" + "".join(f"<div><a href=/{i}>Another story to read, number {i}</a></div>" for i in range(9)) + "</div>"
    page = f"<body><div id=page>{links}{sections}{links}</div></body>"
    assert main_text(page).split("\n") == [story.format(i) for i in range(10)]


def test_deep_and_long_pages():
    assert main_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"
    assert main_text("<article>" + "<p>word, word</p>" * 20000 + "</article>").count("\n") == 19999


def test_pages_keep_all_rows(spark):
    pages = spark.createDataFrame([(1, None, "<p>x</p>", 5), (1, None, "<p>x</p>", 5), (None, "u", None, 6)],
                                  "page_id long, url string, html string, text int")
    assert sorted(r["text"] for r in extract_main_text(pages).collect()) == ["", "x", "x"]
    assert extract_main_text(pages.limit(0)).count() == 0


# Invented credentials.
SECRETS = ['password = "hunter22x"', "API_KEY:abc123", "token=short secret=abcde passwd: abcdef", "AKIA" + "Q7" * 9, "AKIAQQQ",
           "0123456789abcdef0123456789ab", "😀 Secret = '+/_.=-x' 😀 aabbccddeeff00112233445566", "secret=ab: token: longenough",
           "x" * 50_000 + " token=abcdefgh", "k9Xw2LmQ8rTz4VbN7cYp1", "example" + "k9Xw2LmQ8rTz4VbN7cYp1", "", "no secrets here",
           "passwordpassword=abcdefgh", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1", None]


def base_spans(text):
    """The patterns' matches by Python's regular expressions."""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_secrets_match_regular_expressions_and_entropy_adds(spark):
    docs = spark.createDataFrame(list(enumerate(SECRETS)), DOCS)
    found = {r["doc_id"]: [tuple(s) for s in r["s"]] for r in
             docs.select("doc_id", secret_scan.secret_spans("text").alias("s")).collect()}
    for i, text in enumerate(SECRETS):
        assert [s for s in found[i] if s[3] != "entropy"] == base_spans(text or ""), text
    assert [i for i in found if any(s[3] == "entropy" for s in found[i])] == [9]


# Random strings made up for this test, and texts that only resemble them.
RANDOM = ["qZrTbKxWmPvLdHsNfJcGyRtQ", "84029715360284917563", "k9Xw2LmQ8rTz4VbN7cYp1", "k9Xw/2LmQ8+rTz4VbN_7cYp1"]
PLAIN = ["AbstractDocumentFactoryElement", "/usr/share/documentation/packages", "11112222333344445555", "a-long-title-in-an-address-of-a-page"]


def test_random_strings_of_every_class_are_found(spark):
    docs = spark.createDataFrame(list(enumerate([f"see {s}." for s in RANDOM + PLAIN])), DOCS)
    found = {r[0]: [tuple(s) for s in r[1]] for r in docs.select("doc_id", secret_scan.secret_spans("text")).collect()}
    assert found == {i: [(4, 3, 4 + len(s), "entropy")] * (s in RANDOM) for i, s in enumerate(RANDOM + PLAIN)}


def test_random_strings_within_other_findings_are_not_added(spark):
    key = RANDOM[2]
    texts = [f"token={key}", f"{key}token=abcdef", f"{key}token=ab", f"{key}0123456789abcdefabcdefabc", f"x {key} secret: {key} {key}"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = {r[0]: [s["kind"] for s in r[1]] for r in docs.select("doc_id", secret_scan.secret_spans("text")).collect()}
    assert found == {0: ["assign"], 1: ["assign"], 2: ["entropy"], 3: ["hex"], 4: ["entropy", "assign", "entropy"]}


def test_a_text_of_very_many_findings(spark):
    hashes = [hashlib.md5(str(i).encode()).hexdigest() for i in range(100_000)]
    text = "é\n".join(hashes) + " " + RANDOM[2] * 5000
    [(spans,)] = spark.createDataFrame([(1, text)], DOCS).select(secret_scan.joined(secret_scan.secret_spans("text"))).collect()
    assert spans.split(",")[:-1] == [f"hex:{34 * i}:{34 * i + 32}" for i in range(100_000)]
    assert spans.split(",")[-1] == f"entropy:{34 * 100_000 - 1}:{len(text)}"


def test_entropy_is_the_highest_of_all_windows(spark):
    strings = ["a" * 300 + "bcdefghijklmnopqrs" + "a" * 500, "ab" * 200 + "cdefghijklmnopqrstuv", "abcdefghijklmnopqrstuvwx", "a" * 25, "aaaaabbbbbcccccddddde1f2g3", "ab" * 10]
    got = spark.createDataFrame([(i, s) for i, s in enumerate(strings)], DOCS).select(
        "doc_id", secret_scan.highest_entropy(F.col("text"))).collect()
    for i, value in got:
        windows = [strings[i][a:a + 20] for a in range(len(strings[i]) - 19)]
        shares = [[w.count(c) / 20 for c in set(w)] for w in windows]
        assert value == pytest.approx(max(-sum(p * np.log2(p) for p in s) for s in shares))


def brute_force_hits(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        pattern = words_of(item_text)
        length = min(window, len(pattern))
        for a in range(len(pattern) - length + 1 if pattern else 0):
            for b in range(len(words) - length + 1):
                if words[b:b + length] == pattern[a:a + length]:
                    hit |= set(range(b, b + length))
                    found.add(item)
    return len(words), len(hit), sorted(i for i in found if i is not None)


def test_decontamination_equals_brute_force_in_one_or_more_passes(spark):
    rng = np.random.default_rng(5)

    def text(n):
        return " ".join(rng.choice(["a", "b", "Cé", "9"], n))

    items = [("1", text(9)), ("2", text(5)), ("2", text(6)), ("10", "a"), (None, "b b b b b"), ("11", None), ("12", "!?"), ("13", "zz")]
    docs = [(i, text(int(n))) for i, n in enumerate(rng.integers(0, 60, 60))] + [(100, None), (101, ""), (102, "ZZ-zz")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for max_chars in (10_000, 12):
        search = benchmark_search(benchmark, window=5, max_chars=max_chars)
        rows = spark.createDataFrame(docs, DOCS).select("doc_id", search("text").alias("f"), contaminated(search("text")).alias("c"))
        for r in rows.collect():
            want = brute_force_hits(dict(docs)[r["doc_id"]], items, 5)
            assert (r["f"]["n_words"], r["f"]["n_hit"], r["f"]["item_ids"]) == want
            assert r["c"] == (want[1] > 0 and 20 * want[1] >= want[0])
    assert WindowSearch([]).search([b"a"]) == ([], set())


def test_hex_digest_is_of_the_utf8_text(spark):
    from orderlens.llm.jobs import hex_digest
    assert spark.range(1).select(hex_digest(F.lit("é"))).first()[0] == hashlib.sha256("é".encode()).hexdigest()
