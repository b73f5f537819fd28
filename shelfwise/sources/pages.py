"""Stored product pages: title, main image, description and final URL per page.

Real-world HTML is often broken (unclosed tags, stray end tags), which XML
functions reject, so pages are parsed with the standard library's tolerant
``html.parser`` inside ``mapInPandas``: Arrow batches of pages go to Python
workers partition by partition, and each page is parsed on its own. A page
that cannot be read yields an ``error`` value instead of failing the job.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Elements that never have an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Spaces, tabs, line breaks and no-break spaces, collapsed to one space in titles.
_BLANKS = re.compile("[ \t\r\n\u00a0]+")

TITLE_ID = "productTitle"
IMAGE_BLOCK_ID = "main-image-container"
DESCRIPTION_ID = "feature-bullets"

PAGE_DETAILS_SCHEMA = (
    "product_key STRING, url STRING, fetched_at TIMESTAMP, title STRING, "
    "image_url STRING, description STRING, error STRING"
)


class _PageScan(HTMLParser):
    """One pass over a page, tracking open elements to find the three parts."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.html = html
        self._line_starts = [0]
        for m in re.finditer("\n", html):
            self._line_starts.append(m.end())
        self.stack: list[str] = []
        self.title_depth: int | None = None
        self.title_found = False
        self.title_parts: list[str] = []
        self.image_depth: int | None = None
        self.image_found = False
        self.image_src: str | None = None
        self.desc_depth: int | None = None
        self.desc_start: int | None = None
        self.desc_end: int | None = None
        self.in_script = 0

    def _offset(self) -> int:
        line, col = self.getpos()
        return self._line_starts[line - 1] + col

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` like a comment, whatever it names."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag, attrs):
        attrs_d = dict(reversed(attrs))  # of repeated attributes the first counts
        el_id = attrs_d.get("id")
        if tag == "script":
            self.in_script += 1
        if tag == "img" and self.image_depth is not None and self.image_src is None:
            if attrs_d.get("src") is not None:
                self.image_src = attrs_d["src"]
        if tag in VOID_ELEMENTS:
            self._note_empty(el_id)
            return
        self.stack.append(tag)
        depth = len(self.stack)
        if el_id == TITLE_ID and not self.title_found:
            self.title_found = True
            self.title_depth = depth
        if el_id == IMAGE_BLOCK_ID and not self.image_found:
            self.image_found = True
            self.image_depth = depth
        if el_id == DESCRIPTION_ID and self.desc_start is None:
            self.desc_start = self._offset()
            self.desc_depth = depth

    def _note_empty(self, el_id):
        """An element without content can be the first with an id, too."""
        self.title_found = self.title_found or el_id == TITLE_ID
        self.image_found = self.image_found or el_id == IMAGE_BLOCK_ID
        if el_id == DESCRIPTION_ID and self.desc_start is None:
            self.desc_start = self._offset()
            self.desc_end = self.desc_start + len(self.get_starttag_text())

    def handle_startendtag(self, tag, attrs):
        # Browsers ignore the slash of <tag/>.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "script" and self.in_script:
            self.in_script -= 1
        # Close the nearest open element of this name; a stray end tag is ignored.
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i] == tag:
                self._close_to(i, tag, at_end_tag=True)
                return

    def _close_to(self, index: int, tag: str, at_end_tag: bool = False):
        depth = index + 1
        if self.title_depth is not None and depth <= self.title_depth:
            self.title_depth = None
        if self.image_depth is not None and depth <= self.image_depth:
            self.image_depth = None
        if self.desc_depth is not None and depth <= self.desc_depth:
            if at_end_tag and depth == self.desc_depth:
                start = self._offset()
                close = self.html.find(">", start)
                self.desc_end = len(self.html) if close < 0 else close + 1
            else:
                self.desc_end = self._offset()
            self.desc_depth = None
        del self.stack[index:]

    def handle_data(self, data):
        if self.title_depth is not None and not self.in_script:
            self.title_parts.append(data)

    def finish(self):
        self.close()
        if self.desc_start is not None and self.desc_end is None:
            self.desc_end = len(self.html)


def extract_page(status, html) -> tuple[str | None, str | None, str | None, str | None]:
    """``(title, image_url, description, error)`` for one stored response."""
    if status != 200 or html is None:
        return None, None, None, "status"
    scan = _PageScan(html)
    try:
        scan.feed(html)
        scan.finish()
    except Exception:
        return None, None, None, "parse"
    title = _BLANKS.sub(" ", "".join(scan.title_parts)).strip(" ")
    if not scan.title_found or title == "":
        return None, None, None, "no title"
    if scan.image_src is None:
        return None, None, None, "no image"
    description = ""
    if scan.desc_start is not None:
        description = html[scan.desc_start:scan.desc_end]
    return title, scan.image_src, description, None


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        parts = [
            extract_page(None if pd.isna(s) else int(s), None if h is None or (isinstance(h, float) and pd.isna(h)) else h)
            for s, h in zip(pdf["status"], pdf["html"])
        ]
        out = pd.DataFrame(parts, columns=["title", "image_url", "description", "error"], dtype=object)
        yield pd.DataFrame({
            "product_key": pdf["product_key"].values,
            "url": pdf["url"].values,
            "fetched_at": pdf["fetched_at"].values,
            "title": out["title"].values,
            "image_url": out["image_url"].values,
            "description": out["description"].values,
            "error": out["error"].values,
        })


def extract_product_pages(pages: DataFrame) -> DataFrame:
    """One row per stored page: ``product_key, url, fetched_at, title, image_url, description, error``.

    ``error`` is null on success, else ``status`` (not 200, or no body),
    ``no title`` (missing or empty title) or ``no image`` (no ``img`` with a
    ``src`` in the image block); on error the three parts are null. A missing
    description is the empty string. Text inside ``script`` never counts.
    """
    # Ship this module's code with the task, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = pages.select("product_key", "url", "status", "html", "fetched_at")
    return rows.mapInPandas(_extract_batches, PAGE_DETAILS_SCHEMA)
