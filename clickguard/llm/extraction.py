"""The main text of web pages.

A streaming parser turns a page into lines, one for each block of text, and counts
the tags in each. Lines with much text for their tags are likely content: the
ratios are smoothed over neighbouring lines with a Gaussian and cut at their
standard deviation. The page's content region is its article or, without one, the
smallest part of the page that holds all content lines. The main text is every line
in it apart from parts that are marked as something else, such as menus, adverts or
comments. Without an article, the parts around the region belong to the text too,
unless they are lists of links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from clickguard.llm.common import map_rows

#: Elements whose text is not part of the page's text.
HARD = frozenset(
    "head title script style noscript template button select option textarea iframe object svg canvas".split())
#: Elements that are not content, unless the page's article stands in them.
NEVER = HARD | frozenset("nav footer aside form dialog menu".split())
#: Elements that hold other blocks; all that may close a region.
CONTAINERS = frozenset("html body div article main section header figure table ul ol dl blockquote".split())
#: Other elements that begin and end a line.
BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre hr address details summary fieldset legend".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Classes, ids and roles of parts that are not the article, however much text they hold.
OTHER_MARKS = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies "
    "consent gdpr popup modal breadcrumb breadcrumbs comment comments disqus reply replies respond share sharing "
    "newsletter subscribe subscription signup login pagination pager skip".split())
#: Those that layouts also give to what is around the content; such a wrapper stays.
LAYOUT_MARKS = frozenset(
    "banner notice notices notification overlay sidebar menu nav navbar navigation footer masthead social related "
    "recommended widget toolbar search contentinfo complementary dialog alert".split())
MARKS = OTHER_MARKS | LAYOUT_MARKS
#: Words that leave the meaning of a mark as it is, as in "comment-list" or "site-footer".
FILLERS = frozenset("site main top bottom left right list area box block links post posts item items".split())
#: Marks that only count outside an article.
OUTER_MARKS = frozenset(["header", "topbar"])
ARTICLES = frozenset(["article", "main"])
#: How surely a part is not content; marks around each other add up.
NONE, LAYOUT, OTHER, ALWAYS = 0, 1, 2, 1 << 30

#: Characters given to the parser at a time.
CHUNK = 1 << 16
#: Lines over which ratios are smoothed, as a standard deviation.
SMOOTHING = 1.0

_WORD = re.compile(r"[a-z]+")


class Line(NamedTuple):
    """A block's text, its characters for each tag and in links, the part it lies in, and its innermost mark."""

    text: str
    ratio: float
    linked: int
    part: int
    mark: int


def mark_words(value: str) -> set[str]:
    """The marks among the names in a class, id or role.

    A name is a mark as a whole only: "sidebar" is one, and so is "site-footer",
    but "has-sidebar" and "related-work" say something else.
    """
    found = set()
    for name in value.lower().split():
        words = set(_WORD.findall(name)) - FILLERS
        if words and words <= MARKS | OUTER_MARKS:
            found |= words
    return found


class PageReader(HTMLParser):
    """Collects a page's lines and the tree of its containers while it is fed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parents, self.names = [-1], ["page"]
        # Marked elements: the marked one around each, and how firm the mark is. The first stands for none.
        self.around, self.firmness = [-1], [0]
        # The innermost mark around each article, by name.
        self.articles: list[tuple[str, int]] = []
        # Open elements: name, part of the page, and innermost mark.
        self.open: list[tuple[str, int, int]] = [("page", 0, 0)]
        self.held: list[str] = []
        self.tags = 1
        self.linked, self.in_link = 0, False

    def end_line(self) -> None:
        text = " ".join("".join(self.held).split())
        if text:
            name, part, mark = self.open[-1]
            linked = 0 if name in HEADINGS else self.linked  # titles often link to their own page
            self.lines.append(Line(text, len(text) / self.tags, linked, part, mark))
        self.held, self.tags, self.linked = [], 1, 0

    def _firmness(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """How surely an element is not content: NONE, LAYOUT, OTHER or ALWAYS."""
        if tag in HARD:
            return ALWAYS
        if not attrs and tag not in NEVER and tag != "header":
            return NONE
        names = {name for name, _, _ in self.open}
        inside = not names.isdisjoint(ARTICLES)
        if tag == "form":  # some sites put the whole page into one
            return LAYOUT
        if tag in NEVER or tag == "header" and not inside:
            return OTHER
        if tag in ("html", "body", *ARTICLES) or "pre" in names:
            return NONE
        found: set[str] = set()
        for name, value in attrs:
            if name == "id" and (tag in HEADINGS or tag == "section" and inside):
                continue  # an anchor made from the heading's words
            if name in ("class", "id", "role"):
                found |= mark_words(value or "")
            elif name == "hidden" or name == "aria-hidden" and value == "true":
                return OTHER
            elif name == "style" and re.search(r"display\s*:\s*none", value or "", re.IGNORECASE):
                return OTHER
        if found & OTHER_MARKS:
            return OTHER
        return LAYOUT if found & LAYOUT_MARKS or found and not inside else NONE

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.held.append(" ")
        elif tag in CONTAINERS or tag in NEVER or tag in BLOCKS:
            self.end_line()
            if tag in BLOCKS:
                self._close_block(tag)
        self.tags += 1
        if tag == "a":
            self.in_link = True
        if tag in VOID:
            return
        marked = self._firmness(tag, attrs)
        if marked or tag in CONTAINERS or tag in BLOCKS:
            _, part, mark = self.open[-1]
            if tag in CONTAINERS:
                self.parents.append(part)
                self.names.append(tag)
                part = len(self.parents) - 1
            if marked and tag not in NEVER and tag not in CONTAINERS and tag not in BLOCKS:
                self.end_line()
            if marked:
                self.around.append(mark)
                self.firmness.append(marked)
                mark = len(self.around) - 1
            if tag in ARTICLES:
                self.articles.append((tag, mark))
            self.open.append((tag, part, mark))

    def _close_block(self, tag: str) -> None:
        """A new block ends an open one of its kind that lacks an end tag, and any paragraph."""
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name in CONTAINERS or name in NEVER:
                return
            if name in (tag, "p") or name[0] == tag[0] == "h":
                del self.open[at:]
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in CONTAINERS or tag in NEVER or tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag == "a" or tag in CONTAINERS:  # a link that is never closed ends with what is around it
            self.in_link = False
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name == tag:
                if self.open[-1][2] and tag not in CONTAINERS and tag not in BLOCKS:
                    self.end_line()
                del self.open[at:]
                return
            if tag not in CONTAINERS and tag not in NEVER and (name in CONTAINERS or name in NEVER):
                return  # a stray end tag does not close what is around its block

    def handle_data(self, data: str) -> None:
        self.held.append(data)
        if self.in_link:
            self.linked += len(data.strip())


def high_ratios(lines: list[Line]) -> list[bool]:
    """Whether each line's text-to-tag ratio, its own or smoothed, reaches the standard deviation of all."""
    ratios = np.array([line.ratio for line in lines])
    reach = int(3 * SMOOTHING)
    bell = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    padded = np.pad(ratios, reach, mode="edge")
    smooth = np.convolve(padded, bell / bell.sum(), "valid")
    return (np.maximum(ratios, smooth) >= ratios.std()).tolist()


def skipped_marks(reader: PageReader, high: list[bool]) -> list[bool]:
    """Whether the text in each marked element is left out.

    No mark counts around a ``main``. Comments and teasers can be articles too, so
    marks around an ``article`` only give way if no article has weaker ones. On a page
    with neither, a layout mark gives way around most of the text in lines of high ratio.
    """
    around, firmness = reader.around, reader.firmness
    total = [NONE] * len(around)
    for mark in range(1, len(around)):
        total[mark] = firmness[mark] + total[around[mark]]
    shown = [(name, mark) for name, mark in reader.articles if total[mark] < ALWAYS]
    weakest = min((total[mark] for _, mark in shown), default=NONE)
    lifted = [mark == 0 for mark in range(len(around))]
    for name, mark in shown:
        if name == "main" or total[mark] == weakest:
            while not lifted[mark]:
                lifted[mark] = True
                mark = around[mark]
    if not shown:
        # Characters in lines of high ratio, without those of skipped parts inside.
        much = [0] * len(around)
        for line, is_high in zip(reader.lines, high):
            much[line.mark] += len(line.text) * is_high
        most = sum(much) / 2
        for mark in range(len(around) - 1, 0, -1):
            lifted[mark] = lifted[mark] or firmness[mark] == LAYOUT and much[mark] > most
            if lifted[mark]:
                much[around[mark]] += much[mark]
    skipped = [False] * len(around)
    for mark in range(1, len(around)):
        skipped[mark] = skipped[around[mark]] or not lifted[mark]
    return skipped


def main_text(html: str | None) -> str:
    """The page's main text, one line for each block; empty if there is none."""
    reader = PageReader()
    for at in range(0, len(html or ""), CHUNK):
        reader.feed(html[at:at + CHUNK])
    reader.close()
    reader.end_line()
    if not reader.lines:
        return ""
    high = high_ratios(reader.lines)
    skipped = skipped_marks(reader, high)
    lines = [line for line in reader.lines if not skipped[line.mark]]
    if not lines:
        return ""
    content = [line for line, is_high in zip(reader.lines, high) if is_high and not skipped[line.mark]]

    def around(part: int) -> list[int]:
        path = []
        while part >= 0:
            path.append(part)
            part = reader.parents[part]
        return path[::-1]

    paths = {part: around(part) for part in {line.part for line in lines}}
    shared = None
    for line in content or lines:
        path = paths[line.part]
        shared = path if shared is None else [a for a, b in zip(shared, path) if a == b]
    # An article is never split.
    region = next((part for part in shared if reader.names[part] in ARTICLES), shared[-1])
    kept = {part for part, path in paths.items() if region in path}
    if reader.names[region] not in ARTICLES:
        # Characters outside links less those in them.
        plain = dict.fromkeys(paths, 0)
        for line in lines:
            plain[line.part] += len(line.text) - 2 * line.linked
        kept.update(part for part, surplus in plain.items() if surplus > 0)
    return "\n".join(line.text for line in lines if line.part in kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page; a null page has an empty text."""
    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html in found:
            yield page_id, url, main_text(html)

    return map_rows(pages, ["page_id", "url", "html"], "page_id BIGINT, url STRING, text STRING", rows)
