"""The main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered where links
hold much of them. An article is where many dense elements lie side by side, so the
element with the largest sum of its children's densities is taken.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold an article's text.
OTHER_CONTENT = frozenset("""aside button canvas datalist dialog embed footer form head header iframe input menu nav noscript object
    script select style svg template textarea title""".split())
#: Words in the class or id of elements around an article.
OTHER_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related share sharing
    sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Elements that always stay, whatever their class is.
PAGE = frozenset("html body main article".split())
#: Elements that flow within a block's text; all others start a block of their own.
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike
    strong sub sup time tt u var wbr""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element on the left ends when one on the right starts inside it.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option", "optgroup"}}
ENDS = {tag: [open_tag for open_tag, by in ENDED_BY.items() if tag in by] for by in ENDED_BY.values() for tag in by}
_SCOPE = {"table", "ul", "ol", "dl", "select", "article", "body"}  # implied ends do not reach beyond these
_NAME = re.compile(r"[a-z]+")
# A comment, a declaration, or a tag with its name and attributes. What is not closed reaches to the end of the
# page, so a page is read in one pass however broken it is.
_MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^>])*+)(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""(?:^|[\s"'/])(?:class|id)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements whose content is no markup.
_RAW = {tag: re.compile(f"</{tag}", re.I) for tag in ("iframe", "noembed", "script", "style", "textarea", "title", "xmp")}


class Page:
    """A page as a list of elements in the order of their start tags; texts know their element and block.

    Elements without an end tag are closed as browsers do it in the common cases:
    a paragraph by the next block, a list item by the next one, all by the end of what holds them.
    """

    def __init__(self, html: str):
        self.tag, self.parent, self.dropped = ["html"], [0], [False]
        self.path = [0]  # open elements
        self.held = [Counter()]  # how many of each are open within each open scope
        self.block = 0
        self.texts: list[tuple[int, int, str]] = []  # (element, block, text)
        self._read(html)

    def _read(self, html: str) -> None:
        at = 0
        while found := _MARKUP.search(html, at):
            self._text(html[at: found.start()])
            at, (end, tag, attributes) = found.end(), found.groups()
            if not tag:
                continue
            tag = tag.lower()
            if end:
                self._end(tag)
                continue
            self._start(tag, attributes)
            if tag in _RAW:
                close = _RAW[tag].search(html, at)
                at = close.start() if close else len(html)
        self._text(html[at:])

    def _text(self, text: str) -> None:
        if text:
            self.texts.append((self.path[-1], self.block, unescape(text)))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "body") and tag in (self.tag[i] for i in self.path[:3]):
            return
        if tag not in INLINE:
            self.block += 1
            self._end_implied(tag)
        names = {n for value in _NAMES.findall(attributes) for n in _NAME.findall(value.lower())}
        other = tag in OTHER_CONTENT or (tag not in PAGE and not names.isdisjoint(OTHER_NAMES))
        self.tag.append(tag)
        self.parent.append(self.path[-1])
        self.dropped.append(other or self.dropped[self.path[-1]])
        if tag in EMPTY:
            self.texts.append((self.path[-1], self.block, " "))
        else:
            self.path.append(len(self.tag) - 1)
            self.held[-1][tag] += 1
            if tag in _SCOPE:
                self.held.append(Counter())

    def _end_implied(self, tag: str) -> None:
        ended = [t for t in ("p", *ENDS.get(tag, ())) if self.held[-1][t]]
        if ended:
            self._close(next(d for d in range(len(self.path) - 1, 0, -1) if self.tag[self.path[d]] in ended))

    def _close(self, depth: int) -> None:
        while len(self.path) > depth:
            tag = self.tag[self.path.pop()]
            if tag in _SCOPE:
                self.held.pop()
            self.held[-1][tag] -= 1

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if tag in ("html", "body") or not any(held[tag] for held in reversed(self.held)):
            return  # what follows a body still belongs to the page
        for depth in range(len(self.path) - 1, 0, -1):
            if self.tag[self.path[depth]] == tag:
                self._close(depth)
                return
            if tag in INLINE and self.tag[self.path[depth]] not in INLINE:
                return


def densities(page: Page) -> tuple[list[float], list[float], list[int]]:
    """Density of every element, the sum of its children's densities, and where its descendants end.

    Elements that cannot hold the article have density 0 and do not count in those around them.
    """
    n = len(page.tag)
    chars, tags, link_chars, link_tags = [0] * n, [1] * n, [0] * n, [int(t == "a") for t in page.tag]
    last = list(range(n))
    for element, _, text in page.texts:
        if not page.dropped[element]:
            chars[element] += len(text.strip())
    for i in range(n - 1, 0, -1):
        up = page.parent[i]
        last[up] = max(last[up], last[i])
        if page.dropped[i]:
            continue
        if page.tag[i] == "a":
            link_chars[i] = chars[i]
        for values in (chars, tags, link_chars, link_tags):
            values[up] += values[i]
    density, total = [0.0] * n, [0.0] * n
    in_links = link_chars[0] / max(chars[0], 1)
    for i in range(n - 1, -1, -1):
        if chars[i] and not page.dropped[i]:
            c, l = chars[i], link_chars[i]
            # The more of an element, and of the page, are links, the larger the base of the logarithm.
            base = math.log(c / max(c - l, 1) * l + in_links * c + math.e ** math.e)
            density[i] = c / tags[i] * math.log(max(c / max(l, 1) * tags[i] / max(link_tags[i], 1), 1.0)) / math.log(base)
            total[page.parent[i]] += density[i] if i else 0.0
    return density, total, last


def article_elements(page: Page) -> list[tuple[int, int]]:
    """(first, last) element numbers of the parts of the page that form its article.

    The densest sum marks the article's core. The least density on the way from there up
    to the body is the threshold: from the body down, every element that reaches it gives
    its own subtree with the largest sum, or the ``article`` element around that.
    """
    density, total, last = densities(page)

    def core(i: int) -> int:
        return max(range(i, last[i] + 1), key=lambda k: (total[k] or density[k], -k))

    best = core(0)
    body = next((i for i, tag in enumerate(page.tag) if tag == "body"), 0)
    threshold, at = density[best], best
    while at not in (0, body):
        threshold = min(threshold, density[at])
        at = page.parent[at]
    parts, i = [], 0
    while i < len(density):
        if density[i] and density[i] >= threshold:
            top = part = core(i)
            while top not in (0, i) and page.tag[top] != "article":
                top = page.parent[top]
            part = top if page.tag[top] == "article" else part
            parts.append((part, last[part]))
            i = last[i] + 1
        else:
            i += 1
    return parts


def main_text(html: str | None) -> str:
    """The article of a page: one line for each block, white space within a block as one blank."""
    if not html:
        return ""
    page = Page(html)
    parts = article_elements(page)
    blocks: dict[int, list[str]] = {}
    at = 0
    for element, block, text in page.texts:
        if not page.dropped[element] and any(first <= element <= last for first, last in parts):
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(texts).split()) for texts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "main_text") -> DataFrame:
    """All columns of ``pages`` but the html, and the main text of each page in ``text_col``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    readers' comments are left out; character references are decoded. A page without an
    article, or with a null or empty html, has an empty text. Rows are independent of each
    other. A column that is already named ``text_col`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    chosen = pages.select(*[F.col(f"`{c}`") for c in kept], F.col(html_col).cast("string").alias(text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch[text_col]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), texts], [*kept, text_col])

    return chosen.mapInArrow(run, chosen.schema)
