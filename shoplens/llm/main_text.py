"""Main text of web pages, by the ratio of text to tags.

The standard library's parser turns a page into events, read as lines: one
for every block of text, with its characters and the tags met since the last.
The lines' ratios are smoothed along the page, lines over a threshold mark
content, and the regions that hold it are kept whole, short lines included.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold main text, and words in class, id or role that say the same of most elements.
ASIDE = frozenset(
    "head script style noscript template nav header footer aside button select textarea iframe object svg math "
    "canvas audio video dialog menu".split()
)
ASIDE_WORDS = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|banner|breadcrumbs?|cookies?|consent|footer|header|menu|modal|nav\w*"
    r"|newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[_-])",
    re.IGNORECASE,
)
COMMENT_WORDS = re.compile(r"(?:^|[_-])(?:comments?|disqus|replies)(?:$|[_-])", re.IGNORECASE)
#: Names that begin so tell what a frame has or lacks: has-sidebar, no-comments.
FRAME_WORDS = re.compile(r"(?:has|no|with|without)[_-]", re.IGNORECASE)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = frozenset(["article", "main"])
REGIONS = ARTICLES | {"section", "div", "td", "body"}
#: Elements whose end tag may be left out: a new one ends the one before.
_ENDS_ITSELF = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
#: Weights of the lines around a line: a Gaussian of one line's deviation.
KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)
KERNEL /= KERNEL.sum()


@dataclass
class Line:
    text: str
    tags: int
    region: int
    in_article: bool
    #: The innermost form, marked element or article around the line.
    holder: int


class Holder(NamedTuple):
    """A form, marked element or article; ``parent`` is the next one around it."""

    parent: int
    kind: str


def _mark(tag: str, attrs: list[tuple[str, str | None]]) -> str | None:
    """What an element's names say that it holds: a comment, an aside, or nothing of the kind.

    A paragraph or heading is one only if all its names say so.
    """
    names = [x for name, value in attrs if value and name in ("class", "id", "role") for x in value.split()]
    names = [x for x in names if not FRAME_WORDS.match(x)]
    for kind, pattern in (("comment", COMMENT_WORDS), ("aside", ASIDE_WORDS)):
        found = [bool(pattern.search(x)) for x in names]
        if found and (all(found) if tag in _ENDS_ITSELF else any(found)):
            return kind
    return "aside" if tag == "form" else None


class _Lines(HTMLParser):
    """Collects a page's lines outside menus and the like, with what holds them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.holders = [Holder(0, "page")]
        self.regions = [(0, True)]  # the region around each, and whether it stays one with a single line
        self._open: list[tuple] = []  # tag, then aside, region, article and holder as before it
        self._names: Counter[str] = Counter()  # of the open elements
        self._aside, self._region, self._article, self._holder = False, 0, False, 0
        self._tags, self._text = 0, []

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append(Line(text, self._tags, self._region, self._article, self._holder))
            self._tags = 0
        self._text.clear()

    def _hold(self, kind: str) -> None:
        self.holders.append(Holder(self._holder, kind))
        self._holder = len(self.holders) - 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag not in INLINE:
            self._end_line()
            if tag in _ENDS_ITSELF and self._open and self._open[-1][0] == tag:
                self._close(len(self._open) - 1)
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        self._open.append((tag, self._aside, self._region, self._article, self._holder))
        self._names[tag] += 1
        if tag in ARTICLES:
            self._hold("article")
        if tag in ASIDE and not (self._article and tag == "header"):
            self._aside = True
        elif tag not in ("html", "body") and (kind := _mark(tag, attrs)):
            if tag in INLINE:
                self._aside = True
            else:
                self._hold(kind)
        if tag in REGIONS and not self._article:
            self.regions.append((self._region, tag in ARTICLES))
            self._region, self._article = len(self.regions) - 1, tag in ARTICLES

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag not in INLINE:
            self._end_line()
        if not self._names[tag]:
            return None
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] == tag:
                return self._close(k)
            if tag in INLINE and self._open[k][0] not in INLINE:
                return None
        return None

    def _close(self, k: int) -> None:
        _, self._aside, self._region, self._article, self._holder = self._open[k]
        self._names.subtract(x[0] for x in self._open[k:])
        del self._open[k:]

    def handle_data(self, data: str) -> None:
        if not self._aside:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def _unmarked(lines: list[Line], holders: list[Holder]) -> list[Line]:
    """The lines without those of comments, forms and marked elements.

    An element that holds most of the page's text is its frame, whatever its
    mark, unless that says comments. An article in a marked element stays if it
    is longer than all that is outside; else it's a teaser.
    """
    held = [0] * len(holders)
    for x in lines:
        held[x.holder] += len(x.text)
    for k in range(len(holders) - 1, 0, -1):  # holders come after those around them
        held[holders[k].parent] += held[k]
    free, inside = [True], [True]  # of asides all the way up, and up to the next article
    comment = [False]
    for k, (parent, kind) in enumerate(holders[1:], 1):
        aside = kind == "comment" or kind == "aside" and 2 * held[k] <= held[0]
        comment.append(comment[parent] or kind == "comment")
        free.append(free[parent] and not aside)
        inside.append(not comment[k] and (kind == "article" or inside[parent] and not aside))
    size = lambda some: sum(len(x.text) for x in lines if some[x.holder])
    chosen = inside if size(inside) > 2 * size(free) else free
    out, tags = [], 0
    for x in lines:  # the tags of what goes count for the next line
        tags += x.tags
        if chosen[x.holder]:
            out.append(replace(x, tags=tags))
            tags = 0
    return out


def _joined_regions(lines: list[Line], regions: list[tuple[int, bool]]) -> list[int]:
    """For each region the one it counts as: that around it, if it has a single line."""
    within = [0] * len(regions)
    for x in lines:
        within[x.region] += 1
    for k in range(len(regions) - 1, 0, -1):
        within[regions[k][0]] += within[k]
    out = [0]
    for k, (parent, stays) in enumerate(regions[1:], 1):
        out.append(k if stays or within[k] > 1 else out[parent])
    return out


def main_text(html: str | None) -> str:
    """The page's main text: its blocks in page order, parted by empty lines.

    White space inside a block becomes one space and character references are
    decoded. The text is empty if the page has none.
    """
    page = _Lines()
    page.feed(html or "")
    page.close()
    lines = _unmarked(page.lines, page.holders)
    if any(x.in_article for x in lines):
        lines = [x for x in lines if x.in_article]
    if not lines:
        return ""
    ratios = np.array([len(x.text) / max(1, x.tags) for x in lines])
    around = np.convolve(np.pad(ratios, len(KERNEL) // 2, mode="edge"), KERNEL, mode="valid")
    content = around >= min(around.mean(), around.std() or np.inf)
    region = _joined_regions(lines, page.regions)
    kept = {region[x.region] for x, is_content in zip(lines, content) if is_content}
    return "\n\n".join(x.text for x in lines if region[x.region] in kept)


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text.

    ``pages`` has page_id, url and html; other columns are ignored. A NULL
    page counts as empty; repeated rows give repeated results. A page is
    parsed whole, whatever its length, and none is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                some = batch.slice(first, 500)
                texts = pa.array([main_text(x.as_py()) for x in some["html"]], pa.string())
                yield pa.RecordBatch.from_arrays([some["page_id"], some["url"], texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        run, "page_id long, url string, text string"
    )
