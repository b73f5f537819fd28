"""Extract the main text of web pages by tag-path ratios.

A page is read as a sequence of text blocks, each with the path of tags that
leads to it. What is marked as something else (menus, footers, forms, adverts,
comments) is left out by tag, role or name. For the rest, text length and
punctuation are added up per path and divided by the path's number of blocks.
These ratios are smoothed over neighbouring blocks and fused per container, so
that headings and short paragraphs count with the text around them, and
containers whose weight falls below a share of the heaviest are dropped.
"""

from __future__ import annotations

from html.parser import HTMLParser
from string import ascii_letters

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import replace_column
from shelfwise.session import read_table

# A container counts as content from this share of the heaviest one's weight.
CONTENT_SHARE = 0.2
PUNCTUATION = frozenset(".,;:!?…。，、！？；：،؟।")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements that structure a text, as opposed to containers, which divide a page.
FLOW = HEADINGS | frozenset("p li ul ol dl dt dd blockquote pre table thead tbody tfoot tr th caption figure figcaption address details "
                            "summary center".split())
SCOPES = frozenset("ul ol dl table".split())
# A block that starts ends an open paragraph, and these more.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
OTHER_TAGS = frozenset("nav footer aside form button select option textarea dialog menu head title script style template noscript noframes svg "
                       "math iframe object canvas audio video".split())
OTHER_ROLES = frozenset("navigation contentinfo complementary search form dialog alertdialog alert menu menubar".split())
# First or last words of class names and ids that mark something other than the article.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices "
    "notification alert popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar sidebar aside footer "
    "copyright comment comments commentlist disqus replies respond share sharing social newsletter subscribe subscription signup login search "
    "related recommended recommendations widget widgets".split())
# Whole names of a page's own header; that of an article holds its title.
HEADER_NAMES = frozenset("header masthead topbar site-header page-header main-header".split())


class _Element:
    """An open element: its path, and what its place in the page says about text in it."""

    __slots__ = ("tag", "path", "container", "other", "header", "article", "link")

    def __init__(self, tag: str, path: int, container: int, above: _Element | None):
        self.tag, self.path, self.container = tag, path, container
        self.other, self.header, self.article, self.link = (above.other, above.header, above.article, above.link) if above else (False, False, 0, False)


class PageReader(HTMLParser):
    """The text blocks of one page, in order, with their tag paths."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.paths: dict[tuple, int] = {}
        self.parents = [-1]
        self.open = [_Element("", 0, 0, None)]
        self.count: dict[str, int] = {}
        self.blocks: list[tuple[str, int, int, int, int]] = []
        self.pieces: list[str] = []
        self.linked = 0

    def _flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            at = self.open[-1]
            self.blocks.append((text, max(len(text) - self.linked, 0), at.path, at.container, at.article))
        self.pieces, self.linked = [], 0

    def _pop(self, count: int) -> None:
        for element in self.open[len(self.open) - count:]:
            self.count[element.tag] -= 1
        del self.open[len(self.open) - count:]

    def _close(self, tags: set[str]) -> None:
        """End what is open of ``tags``, up to the list, table or container around it."""
        found = 0
        for back, element in enumerate(reversed(self.open), 1):
            if element.tag in tags:
                found = back
            elif element.tag in SCOPES or element.tag not in INLINE and element.tag not in FLOW:
                break
        self._pop(found)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.pieces.append(" " if tag in ("br", "hr") else "")
            return
        above = self.open[-1]
        if tag not in INLINE:
            self._flush()
            self._close(ENDS.get(tag, {"p"}))
            if tag in ("main", "article") and self.count.get("nav"):
                self._pop(len(self.open) - next(i for i, e in enumerate(self.open) if e.tag == "nav"))
            above = self.open[-1]
        given = {name: value or "" for name, value in attrs}
        path, container = above.path, above.container
        if tag not in INLINE:
            label = tag if tag in FLOW else (tag, given.get("class"), given.get("id"))
            path = self.paths.setdefault((above.path, label), len(self.parents))
            if path == len(self.parents):
                self.parents.append(above.container)
            container = container if tag in FLOW else path
        element = _Element(tag, path, container, above)
        if tag == "article" or tag == "main":
            element.article = max(above.article, 2 if tag == "article" else 1)
        element.link = element.link or tag == "a"
        if tag not in ("html", "body"):
            self._judge(element, given)
        self.open.append(element)
        self.count[tag] = self.count.get(tag, 0) + 1

    def _judge(self, element: _Element, given: dict[str, str]) -> None:
        given_names = f"{given.get('class', '')} {given.get('id', '')}".lower().replace("_", "-").split()
        names = set()
        for name in given_names:
            words = name.split("-")
            if element.tag in ("main", "article"):
                names.add(name)
            elif not {"has", "no", "with"} & set(words):
                names |= {words[0], words[-1]}
        element.header = element.header or element.tag == "header" or given.get("role") == "banner" or not HEADER_NAMES.isdisjoint(given_names)
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "").lower()
        element.other = element.other or element.tag in OTHER_TAGS or hidden or given.get("role") in OTHER_ROLES or bool(names & OTHER_NAMES)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            for back, element in enumerate(reversed(self.open), 1):
                if element.tag == tag:
                    self._pop(back)
                if element.tag == tag or element.tag not in INLINE:
                    return
        elif self.count.get(tag):
            self._flush()
            self._pop(next(back for back, element in enumerate(reversed(self.open), 1) if element.tag == tag))

    def handle_data(self, data: str) -> None:
        at = self.open[-1]
        # Of an article's own header, the headings are kept.
        if at.other or at.header and not (at.article and any(e.tag in HEADINGS for e in self.open[-3:])):
            return
        self.pieces.append(data)
        if at.link:
            self.linked += len(data.strip())


def _finished(html: str) -> str:
    """The page without a comment or tag that is cut off at its end."""
    comment = html.rfind("<!--")
    if comment > html.rfind("-->"):
        html = html[:comment]
    tag = html.rfind("<")
    return html[:tag] if tag >= 0 and html[tag + 1:tag + 2] in (*"/!?", *ascii_letters) and ">" not in html[tag:] else html


def main_text(html: str | None) -> str:
    """The blocks of the page's article, joined by one space."""
    reader = PageReader()
    reader.feed(_finished(html or ""))
    reader.close()
    reader._flush()
    marked = max((block[4] for block in reader.blocks), default=0)
    blocks = [block for block in reader.blocks if block[4] == marked]
    totals: dict[int, list[int]] = {}
    for text, length, path, _, _ in blocks:
        total = totals.setdefault(path, [0, 0, 0])
        total[0] += length
        total[1] += sum(map(text.count, PUNCTUATION))
        total[2] += 1
    ratios = [totals[b[2]][0] / totals[b[2]][2] * (1 + totals[b[2]][1] / totals[b[2]][2]) for b in blocks]
    weights = [0.0] * len(reader.parents)
    for i, block in enumerate(blocks):
        near = [ratios[j] for j in (i - 1, i + 1) if 0 <= j < len(blocks) and blocks[j][3] == block[3]]
        weights[block[3]] += (2 * ratios[i] + sum(near)) / (2 + len(near))
    least = CONTENT_SHARE * max(weights)
    # A container within a heavy one belongs to it. Paths are numbered from the root down; the page itself passes nothing on.
    page = {path for (_, label), path in reader.paths.items() if label[0] in ("html", "body")} | {0}
    for path, parent in enumerate(reader.parents):
        if parent > 0 and parent not in page:
            weights[path] = max(weights[path], weights[parent])
    return " ".join(block[0] for block in blocks if weights[block[3]] >= least)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the column html replaced by text, the main text of each page.

    Character references are decoded; white space within a block becomes one
    space, and blocks follow in page order, joined by one space. Null and empty
    pages, and pages without an article, have an empty text. Broken and cut-off
    markup is read as browsers do, as far as it matters for text. Each row is
    judged by itself, so repeated rows stay; an empty table gives no rows. A
    column of ``pages`` that is called text is replaced.
    """
    return replace_column(pages.drop("text"), "html", "text string", lambda: lambda pages: {"text": pa.array(map(main_text, pages), pa.string())})


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, url, text and n_chars of every stored web page."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
