"""Main text of web pages by scoring the element tree.

Every paragraph gives points for its length and its commas to the elements
around it, fewer with each level.  An element's points are reduced by the
share of its text that is in links.  If the element with most points lies in
an article or main element, that is kept as a whole, else the element and those
siblings that look like part of the same text.  Navigation, adverts,
forms, comments and the like never take part.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = HEADINGS | set("p pre li td th dd dt blockquote figcaption".split())
#: What a head may hold; anything else begins the body, also without </head>.
HEAD_PARTS = set("head title base link meta script style noscript template".split())
#: Elements that never hold main text.
LEFT_OUT = set("head title script style noscript template nav footer aside button select textarea iframe object svg canvas dialog menu".split())
#: Words in a class, id or role that mark the same, unless the element proves
#: to be a wrapper around the main text.  Forms and page headers count alike.
SIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice alert popup modal overlay newsletter subscribe signup share sharing social comment comments reply replies "
    "respond disqus sidebar aside menu nav navbar navigation breadcrumb breadcrumbs footer related recommended widget "
    "toolbar pagination pager login search hidden complementary contentinfo".split()
)
#: Side parts that are often longer than the text they stand beside.
LONG_SIDES = set("comment comments reply replies respond disqus cookie cookies consent".split())
#: Page headers are left out, headers inside an article are part of it.
ARTICLE = {"article", "main"}
ENDS_PARAGRAPH = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
SIBLING_SHARE = 0.2  # of the best element's points that a sibling needs
MANY_LINKS = 0.5
LONG_BLOCK = 80  # characters from which text outside a paragraph counts like one
TEASER_SHARE = 0.25  # of the text elsewhere that an article in a side part needs
MOST, NEARLY_ALL = 0.5, 0.9


class _Page(HTMLParser):
    """Collects elements and text blocks in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Of each block-level element: its parent, tag, whether it is left out or inside an article, and its side words.
        self.parent, self.tag, self.out, self.inside = [0], ["html"], [False], [False]
        self.side: list[set[str]] = [set()]
        self.open = [0]
        self.count: dict[str, int] = {}
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.parts: list[str] = []
        self.links, self.in_link = 0, False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Marked sections are comments in HTML, whatever their keyword."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1], text, min(self.links, len(text))))
        self.parts, self.links = [], 0

    def close_element(self) -> None:
        self.count[self.tag[self.open.pop()]] -= 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self.in_link = True
        if tag not in HEAD_PARTS:
            self.end_head(tag == "body")
        if tag in ("br", "hr", "img"):
            self.parts.append(" ")
        if tag in VOID or tag in INLINE and not self._marked(attrs):
            return
        self.end_block()
        ends = ENDS_PARAGRAPH.get(tag, ())
        while len(self.open) > 1 and (self.tag[self.open[-1]] == "p" or self.tag[self.open[-1]] in ends):
            self.close_element()
        above = self.open[-1]
        inside = self.inside[above] or tag in ARTICLE
        words = self._words(attrs)
        hidden = any(name == "hidden" for name, _ in attrs) and tag not in ("body", *ARTICLE)
        out = self.out[above] or tag in LEFT_OUT or hidden
        side = words & SIDE_WORDS | {tag} & {"form"} | (set() if inside else (words | {tag}) & {"header"})
        for column, value in ((self.parent, above), (self.tag, tag), (self.out, out), (self.inside, inside), (self.side, side)):
            column.append(value)
        self.open.append(len(self.tag) - 1)
        self.count[tag] = self.count.get(tag, 0) + 1

    def end_head(self, anywhere: bool) -> None:
        """Close an open head; unless ``anywhere``, only if nothing in it is open."""
        if self.count.get("head") and (anywhere or self.tag[self.open[-1]] == "head"):
            self.handle_endtag("head")

    @staticmethod
    def _words(attrs: list) -> set[str]:
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        return set(re.split(r"[^a-z0-9]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()))

    def _marked(self, attrs: list) -> bool:
        return bool(attrs) and (any(name == "hidden" for name, _ in attrs) or not SIDE_WORDS.isdisjoint(self._words(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if self.count.get(tag):
            self.end_block()
            while self.tag[self.open[-1]] != tag:
                self.close_element()
            self.close_element()

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.end_head(False)
        self.parts.append(data)
        if self.in_link:
            self.links += len(data)


def _leave_out_sides(page: _Page) -> None:
    """Leave out the elements with side words, but not those that only wrap
    the main text: a main element, the longest article, or on pages without
    either most of the text."""
    size = len(page.tag)
    prose = [0] * size
    for element, text, links in page.blocks:
        if not page.out[element] and (page.tag[element] in PARAGRAPHS or len(text) >= LONG_BLOCK):
            prose[element] += len(text) - links
    beside = [False] * size
    for i in range(1, size):
        beside[i] = beside[page.parent[i]] or not LONG_SIDES.isdisjoint(page.side[i])
    for i in range(size - 1, 0, -1):  # children come after their parents
        prose[page.parent[i]] += prose[i]
    mains = [i for i in range(size) if page.tag[i] == "main" and prose[i]]
    articles = [i for i in range(size) if page.tag[i] == "article" and prose[i] and not page.side[i]]
    longest = max(articles, key=lambda i: (not beside[i], prose[i]), default=None)
    around_main, around_article = set(), set()
    for held, around in ((mains, around_main), ([] if longest is None else [longest], around_article)):
        for i in held:
            while i:
                i = page.parent[i]
                around.add(i)
    for i in range(1, size):
        wraps = page.tag[i] in ("html", "body", *ARTICLE) or i in around_main
        if i in around_article:  # a short article in a side part is a teaser
            wraps = wraps or TEASER_SHARE * (prose[0] - prose[i]) <= prose[longest]
        elif not mains and longest is None:
            wraps = wraps or prose[i] > prose[0] * (MOST if LONG_SIDES.isdisjoint(page.side[i]) else NEARLY_ALL)
        page.out[i] = page.out[i] or page.out[page.parent[i]] or bool(page.side[i]) and not wraps


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks with single spaces, joined by an
    empty line; '' for a page without any."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    _leave_out_sides(page)
    size = len(page.tag)
    points, chars, linked = [0.0] * size, [0] * size, [0] * size
    blocks = [b for b in page.blocks if not page.out[b[0]]]
    for element, text, links in blocks:
        chars[element] += len(text)
        linked[element] += links
        worth = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
        holder = page.parent[element] if page.tag[element] in PARAGRAPHS else element
        for level in (1, 2, 3):
            points[holder] += worth / level
            if not holder:
                break
            holder = page.parent[holder]
    for i in range(size - 1, 0, -1):  # children come after their parents
        chars[page.parent[i]] += chars[i]
        linked[page.parent[i]] += linked[i]
    density = [b / a if a else 0.0 for a, b in zip(chars, linked)]
    score = [p * (1 - d) for p, d in zip(points, density)]
    best = max(range(size), key=score.__getitem__)
    kept = [False] * size
    around, i = [], best
    while i:
        if page.tag[i] in ARTICLE:
            around.append(i)
        i = page.parent[i]
    if around:
        # The article as a whole; of a main element around it all but lists of links.
        article = next((i for i in reversed(around) if page.tag[i] == "article"), around[-1])
        whole = [False] * size
        for i in range(around[-1], size):
            whole[i] = i == article or whole[page.parent[i]]
            text = page.tag[i] in PARAGRAPHS or density[i] < MANY_LINKS
            kept[i] = i == around[-1] or whole[i] or kept[page.parent[i]] and text
        return "\n\n".join(text for element, text, _ in blocks if kept[element])
    for i in range(size):
        beside = i and best and page.parent[i] == page.parent[best] and chars[i] and density[i] < MANY_LINKS
        alike = score[i] >= SIBLING_SHARE * score[best] or page.tag[i] in PARAGRAPHS
        kept[i] = i == best or bool(i and kept[page.parent[i]]) or bool(beside and alike)
    return "\n\n".join(text for element, text, _ in blocks if kept[element])


def main_text_of(html: Column) -> Column:
    """The main text of a column of pages; '' for NULL."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(html)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, base_dir, "pages")
    texts = pages.select("page_id", "url", main_text_of(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
