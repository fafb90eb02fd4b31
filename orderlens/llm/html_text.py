"""Extract the main text of web pages by scoring the containers of their paragraphs.

Each paragraph earns points for its length and its commas and passes them on to the elements
around it, less the further up they are. A container's points are discounted by the share of
its text that is links. The best container is kept, or what is around it and holds the whole
article, with siblings that are not mostly links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that begin a new block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table
    tbody td tfoot th thead tr ul""".split())
PARAGRAPHS = frozenset("p pre td li dd dt blockquote figcaption h1 h2 h3 h4 h5 h6".split())
# Elements that never hold the article's own text.
DROPPED = frozenset("""script style noscript template head nav footer header aside button select textarea iframe
    object svg math canvas audio video menu dialog title""".split())
UNWANTED = re.compile(r"""(?:^|[\s_-])(?:ads?|adverts?|advertisements?|banners?|breadcrumbs?|comments?|cookies?|consent
    |disqus|footer|masthead|menus?|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|replies
    |respond|share|sharing|sidebars?|social|sponsor(?:ed)?|subscribe|toolbar|widgets?)(?:$|[\s_-])""", re.I | re.X)
# Names that tell how a page is laid out, not what the element is.
MODIFIERS = re.compile(r"(?:^|(?<=\s))(?:\S*-)?(?:has|no|with|without)[_-]\S+|(?:comments?|sidebars?)[_-](?:open|closed|left|right|none)(?!\S)", re.I)
REPLIES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.I)
# From how many characters a paragraph counts as prose, and how much of a page's prose its article has at least.
PROSE_CHARS, NEARLY_ALL = 60, 0.9
# An element of the first kind closes an open one of the second kind that it can't lie in.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
FENCES = frozenset("ul ol dl table body article section div main".split())


class Element:
    """A node of the page; ``parts`` are texts and elements in page order."""

    __slots__ = ("tag", "parent", "parts", "dropped", "doubt", "score", "chars", "link_chars", "prose")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.doubt = ""
        self.parts: list[str | Element] = []
        self.score, self.chars, self.link_chars, self.prose = 0.0, 0, 0, 0


class PageTree(HTMLParser):
    """Builds the tree; elements left open are closed by what can't lie in them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in BLOCKS:
            self._close({"p"}, FENCES)
        if tag in CLOSES:
            self._close(CLOSES[tag], FENCES)
        if tag == "body":
            self._close({"head"}, frozenset())
        named = MODIFIERS.sub("", " ".join(v for k, v in attrs if k in ("class", "id", "role") and v))
        hidden = any(k == "hidden" for k, _ in attrs)
        element = Element(tag, self.at, tag in DROPPED or hidden)
        if tag == "form" or tag != "body" and UNWANTED.search(named):
            element.doubt = "replies" if REPLIES.search(named) else "other"
        self.at.parts.append(element)
        if tag not in VOID:
            self.at = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, frozenset() if tag in BLOCKS else FENCES)

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)

    def _close(self, tags: set[str], fences: frozenset[str]) -> None:
        """Close the innermost open element of these tags, unless a fence lies before it."""
        element = self.at
        while element.parent is not None:
            if element.tag in tags:
                self.at = element.parent
                return
            if element.tag in fences:
                return
            element = element.parent


def kept_elements(root: Element) -> list[Element]:
    """All elements outside dropped ones, each before what it holds."""
    found, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        if not element.dropped:
            found.append(element)
            waiting.extend(p for p in reversed(element.parts) if not isinstance(p, str))
    return found


def drop_doubtful(elements: list[Element]) -> None:
    """Drop forms and elements with unwanted names, unless they wrap the article.

    They do if they hold the page's main element or first article, or most of its text outside
    links. Replies can be longer than what they reply to, and notices longer than a short article
    beside them: these also need to leave little text outside.
    """
    if not any(e.doubt for e in elements):
        return
    within, doubtful, linked = {}, {}, {}
    for e in elements:
        doubtful[e] = e if e.doubt else doubtful.get(e.parent)
        linked[e] = e.tag == "a" or linked.get(e.parent, False)
    own = dict.fromkeys([None, *elements], 0)
    for e in reversed(elements):
        chars = 0 if linked[e] else sum(len(p.strip()) for p in e.parts if isinstance(p, str))
        within[e] = within.get(e, 0) + chars
        within[e.parent] = within.get(e.parent, 0) + within[e]
        own[doubtful[e]] += chars
    total, free = within[None], own[None]
    beside = any(e.tag in ("article", "main") and doubtful[e] is None and within[e] for e in elements)
    core = next((e for e in elements if e.tag == "main"), None) or next(
        (e for e in elements if e.tag == "article" and within[e] >= free * (
            4 if doubtful[e] is not None and doubtful[e].doubt == "replies" else 1)), None)
    around = set()
    while core is not None:
        around.add(core)
        core = core.parent
    for e in elements:
        if e.parent is not None and e.parent.dropped:
            e.dropped = True
        elif e.doubt:
            most = 2 * within[e] > total and (not beside and e.doubt != "replies" or 4 * free < within[e])
            e.dropped = e not in around and not most
            free += 0 if e.dropped else own[e]


def score_tree(elements: list[Element]) -> None:
    """Set each element's text, link and prose lengths and its score."""
    for element in reversed(elements):
        own = [p for p in element.parts if isinstance(p, str)]
        element.chars += sum(len(t.strip()) for t in own)
        commas = sum(t.count(",") for t in own)
        if element.tag == "a":
            element.link_chars = element.chars
        if element.tag in PARAGRAPHS and element.chars >= PROSE_CHARS and _belongs(element):
            element.prose = element.chars
        if element.parent is not None:
            element.parent.prose += element.prose
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
        if element.tag in PARAGRAPHS or element.tag in BLOCKS and any(t.strip() for t in own):
            points = 1 + commas + min(element.chars / 100, 3) if element.chars >= 25 else element.chars / 25
            above, share = element.parent, 1.0
            if element.tag not in PARAGRAPHS:
                element.score += points
                share = 0.5
            while above is not None and share >= 0.1:
                above.score += points * share
                above, share = above.parent, share / 2
    for element in elements:
        element.score *= 1 - element.link_chars / max(1, element.chars)


def text_blocks(elements: list[Element]) -> list[str]:
    """The blocks of text in these elements in page order; white space is one space, empty blocks go."""
    blocks, open_block = [], []

    def end_block() -> None:
        if text := " ".join("".join(open_block).split()):
            blocks.append(text)
        open_block.clear()

    waiting: list[str | Element | None] = list(reversed(elements))
    while waiting:
        part = waiting.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            open_block.append(part)
        elif part.tag == "br":
            open_block.append(" ")
        elif not part.dropped:
            if part.tag in BLOCKS:
                end_block()
                waiting.append(None)
            waiting.extend(reversed(part.parts))
    end_block()
    return blocks


def main_text(html: str | None) -> str:
    """The article's blocks joined by line breaks; empty for a null page or one without text."""
    page = PageTree()
    page.feed(html or "")
    page.close()
    drop_doubtful(kept_elements(page.root))
    elements = kept_elements(page.root)
    score_tree(elements)
    containers = [e for e in elements if e.tag in BLOCKS and e.tag not in PARAGRAPHS] or [page.root]
    best = max(containers, key=lambda e: e.score)
    if best.parent is None or best.score <= 0:
        return "\n".join(text_blocks([page.root]))
    best = _all_sections(_whole_article(best))
    siblings = [p for p in best.parent.parts if not isinstance(p, str) and not p.dropped]
    return "\n".join(text_blocks([s for s in siblings if s is best or _belongs(s)]))


def _whole_article(best: Element) -> Element:
    """The outermost article around the element, else the main element around it, else itself."""
    around, element = {}, best
    while element.parent is not None:
        around[element.tag] = element
        element = element.parent
    return around.get("article") or around.get("main") or best


def _all_sections(best: Element) -> Element:
    """The innermost element around the best one that holds nearly all prose of the page.

    An article may be cut into sections that each have containers of their own. Parts of the
    element that are mostly links are dropped.
    """
    page = best
    while page.parent is not None:
        page = page.parent
    whole = best
    while whole.parent.parent is not None and whole.prose < NEARLY_ALL * page.prose:
        whole = whole.parent
    waiting = [whole] if whole is not best else []
    while waiting:
        for part in waiting.pop().parts:
            if not isinstance(part, str) and part.tag in BLOCKS and part is not best:
                part.dropped = part.dropped or 2 * part.link_chars > part.chars > 0
                waiting.append(part)
    return whole


def _belongs(sibling: Element) -> bool:
    """Whether a sibling of the best container is part of the article, however short it is."""
    return sibling.chars > 0 and sibling.link_chars < 0.25 * sibling.chars


@pandas_udf(StringType())
def main_text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in batches:
        yield pages.map(main_text, na_action=None).astype(object)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``, of any length.

    Null ids, null URLs and repeated rows stay; other columns are ignored.
    """
    return pages.select("page_id", "url", main_text_of("html").alias("text"))
