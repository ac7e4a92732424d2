"""Main text of web pages.

A page is streamed through the standard library's parser into lines, one per
block of text.  The ratio of text to tags per line, smoothed over neighbouring
lines with a Gaussian and clustered by a threshold, tells the content region.
If an ``article`` or ``main`` element holds that region, all of its text is
returned except for the parts that its tags mark as something else.  On pages
whose tags tell nothing, the region itself decides: the innermost element around
its lines, and what reads on from there, without menus and legal lines at the ends.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelabels.llm import tables

#: Elements whose whole content is not part of an article.
ASIDE_TAGS = frozenset(
    "head title script style noscript template nav header footer aside form button select textarea iframe object svg"
    " canvas dialog menu".split()
)
#: Words in an element's class, id or role that say the same.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer"
    " discussion dialog footer header hidden menu modal nav navbar navigation newsletter notice notification pagination"
    " popup promo promotion related replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar"
    " widget".split()
)
#: Before such a word they tell how the page is laid out, as in ``has-sidebar``.
LAYOUT_WORDS = frozenset("has have no not with without".split())
#: The share that counts as most of a text.
MOST = 0.75
#: Elements that start and end a line.
BLOCK_TAGS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li"
    " main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements of these are closed by the next block.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Tags of one of these lines of siblings close each other, up to the list or table around them.
SIBLINGS = {"li": "ol ul menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table"}

#: Elements that can be the article, and those that are it when the content lies in them.
CONTAINERS = frozenset("html body div section td article main center".split())
ARTICLES = frozenset(("article", "main"))
#: Elements around a whole page; what lies directly in them need not belong to the article.
PAGES = frozenset(("", "html", "body"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Width, in lines, of the Gaussian that smooths the ratios.
SMOOTHING = 1.5

_WORDS = re.compile(r"[a-z]+")
#: What the legal line at the end of a page says.
_LEGAL = re.compile(r"©|\(c\) ?\d{4}|\bcopyright,? (?:©|\(c\)|\d{4})|\ball rights reserved", re.IGNORECASE)
_SENTENCE_END = re.compile(r"[.!?…:;。！？][\"'”’»)\]]*$")
_SPLIT_CASE = re.compile(r"(?<=[a-z])(?=[A-Z])")


def _is_aside(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    if tag in ASIDE_TAGS:
        return True
    for name, value in attributes:
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style" and value and re.search(r"display\s*:\s*none", value):
            return True
    return False


def _is_named_aside(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    if tag in ("html", "body", "article", "main"):
        return False
    for name, value in attributes:
        if name in ("class", "id", "role") and value:
            for part in value.split():
                words = _WORDS.findall(_SPLIT_CASE.sub(" ", part).lower())
                if not ASIDE_WORDS.isdisjoint(words) and words[0] not in LAYOUT_WORDS:
                    return True
    return False


class _Lines(HTMLParser):
    """Collects a page's lines: pieces of text, number of tags, the innermost element around it.

    With each piece stands the innermost element around it that is named like an aside, or 0, and
    whether it is part of a link.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # tag, number, aside, named aside around, link
        self.open: list[tuple[str, int, bool, int, bool]] = [("", 0, False, 0, False)]
        self.lines: list[tuple[list[tuple[str, int, bool]], int, int]] = []
        self.text: list[tuple[str, int, bool]] = []
        self.tags = 0
        self.elements = [""]  # tags by number
        self.parents = [0]  # the element around each; its number is smaller
        self.named: dict[int, int] = {}  # elements named like asides, and the next one around each
        self.articles: list[tuple[str, int]] = []  # article and main elements, and the named aside around each

    def flush(self) -> None:
        if self.text:
            self.lines.append((self.text, self.tags, self.open[-1][1]))
        self.text = []
        self.tags = 0

    def close_down_to(self, depth: int) -> None:
        self.flush()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in ASIDE_TAGS:
            self.flush()
            # A block ends an open paragraph, and a list item the item before it.
            around = SIBLINGS.get(tag, "").split()
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.open[depth][0]
                if name in PARAGRAPHS or (around and SIBLINGS.get(name) == SIBLINGS[tag]):
                    self.close_down_to(depth)
                    break
                if name in around or name in BLOCK_TAGS and not around or name in ASIDE_TAGS:
                    break
        elif tag == "br":
            self.handle_data(" ")
        self.tags += 1
        if tag not in VOID_TAGS:
            _, parent, aside, named, link = self.open[-1]
            number = len(self.elements)
            self.elements.append(tag)
            self.parents.append(parent)
            aside = aside or _is_aside(tag, attributes)
            if not aside and tag in ARTICLES:
                self.articles.append((tag, named))
            if not aside and _is_named_aside(tag, attributes):
                self.named[number] = named
                named = number
            self.open.append((tag, number, aside, named, link or tag == "a"))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth][0]
            if name == tag:
                if tag in BLOCK_TAGS or tag in ASIDE_TAGS:
                    self.close_down_to(depth)
                elif self.open[depth][2:] != self.open[depth - 1][2:]:
                    del self.open[depth:]
                else:
                    del self.open[depth]
                return
            if name in ASIDE_TAGS or (name in BLOCK_TAGS and tag not in BLOCK_TAGS and tag not in ASIDE_TAGS):
                return  # a stray end tag does not reach out of the block it stands in

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append((data, self.open[-1][3], self.open[-1][4]))

    def asides(self) -> set[int]:
        """The elements named like asides that are, with all that are named so inside them."""
        own: Counter[int] = Counter()
        for pieces, _, _ in self.lines:
            for text, named, _ in pieces:
                own[named] += len(text.strip())
        held = Counter(own)
        for element in sorted(self.named, reverse=True):
            held[self.named[element]] += held[element]
        # One that holds most of the text, its own and what is found without it, isn't an aside.  Nor is
        # one that holds the main element or the only article.
        kept, found = {0}, own[0]
        articles = [named for tag, named in self.articles if tag == "article"]
        for named in [named for tag, named in self.articles if tag == "main"] + articles * (len(articles) == 1):
            while named not in kept:
                kept.add(named)
                found += own[named]
                named = self.named[named]
        for element in sorted(self.named, key=lambda e: (-held[e], e)):
            if element not in kept and self.named[element] in kept and held[element] >= MOST * (held[element] + found):
                kept.add(element)
                found += own[element]
        return set(self.named) - kept


def _smooth(values: np.ndarray) -> np.ndarray:
    reach = int(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    whole = np.convolve(values, kernel)[reach : reach + len(values)]
    return whole / np.convolve(np.ones(len(values)), kernel)[reach : reach + len(values)]


class _Line(NamedTuple):
    text: str
    tags: int
    element: int
    linked: bool  # most of it is links


def _lines(parser: _Lines) -> list[_Line]:
    """The lines that aren't in elements named like asides, white space made single spaces."""
    asides, lines = parser.asides(), []
    for pieces, tags, element in parser.lines:
        pieces = [(text, link) for text, named, link in pieces if named not in asides]
        text = " ".join("".join(text for text, _ in pieces).split())
        if text:
            links = sum(len(text.strip()) for text, link in pieces if link)
            lines.append(_Line(text, tags, element, 2 * links > len(text)))
    return lines


def _held(parser: _Lines, lines: list[_Line], chosen: np.ndarray) -> list[int]:
    """How many characters of the chosen lines each element holds."""
    held = [0] * len(parser.elements)
    for line, counts in zip(lines, chosen, strict=True):
        if counts:
            held[line.element] += len(line.text)
    for element in range(len(held) - 1, 0, -1):
        held[parser.parents[element]] += held[element]
    return held


def _inside(parser: _Lines, element: int) -> list[bool]:
    """For every element, whether it is the given one or lies in it."""
    inside = [False] * len(parser.elements)
    inside[element] = True
    for number in range(element + 1, len(inside)):
        inside[number] = inside[parser.parents[number]]
    return inside


def _region(parser: _Lines, lines: list[_Line], core: np.ndarray, content: np.ndarray) -> list[str]:
    """The article of a page that doesn't mark it, from its ``core`` lines and the region around them."""
    container, headed = [0], [False]  # the innermost container around each element, and whether it is in a heading
    for number in range(1, len(parser.elements)):
        tag, parent = parser.elements[number], parser.parents[number]
        container.append(number if tag in CONTAINERS else container[parent])
        headed.append(tag in HEADINGS or (tag not in CONTAINERS and headed[parent]))
    held = _held(parser, lines, core)
    holder = max(e for e, size in enumerate(held) if size == held[0] and container[e] == e)
    inside = _inside(parser, holder)
    around = {0, holder}
    element = holder
    while element:
        element = parser.parents[element]
        around.add(element)
    whole_page = parser.elements[holder] in PAGES
    places = np.flatnonzero(core)

    def belongs(place: int) -> bool:
        """Whether a line before or after all core lines is part of the article."""
        line = lines[place]
        own = container[line.element]
        if inside[line.element] and held[own] and not (own == holder and whole_page):
            return True  # beside core lines in an element of theirs
        if line.linked or _LEGAL.search(line.text):
            return False
        if inside[line.element] or headed[line.element]:
            return True
        return own in around or bool(content[place] and _SENTENCE_END.search(line.text))

    # Elements inside the holder are judged one by one; outside it, the article ends at the first line that isn't part of it.
    kept = set(range(places[0], places[-1] + 1))
    for way in (range(places[0] - 1, -1, -1), range(places[-1] + 1, len(lines))):
        for place in way:
            if belongs(place):
                kept.add(place)
            elif not inside[lines[place].element] or whole_page:
                break
    return [lines[place].text for place in sorted(kept)]


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by line feeds; empty for null or no text."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    lines = _lines(parser)
    if not lines:
        return ""
    raw = np.array([len(line.text) / max(1, line.tags) for line in lines], np.float64)
    ratios = _smooth(raw)
    threshold = ratios.mean() - ratios.std() if len(lines) < 4 else max(ratios.std(), 1e-9)
    content = ratios >= threshold
    # An article or main element that holds most of the content region's text is the article.
    held = _held(parser, lines, content)
    marked = [e for e, size in enumerate(held) if size >= MOST * held[0] and parser.elements[e] in ARTICLES]
    if marked:
        inside = _inside(parser, max(marked))
        return "\n".join(line.text for line in lines if inside[line.element])
    prose = np.array([not line.linked and not _LEGAL.search(line.text) for line in lines])
    core = next(c for c in (content & prose & (raw >= ratios.mean()), content & prose, content) if c.any())
    return "\n".join(_region(parser, lines, core, content))


def extract(pages: DataFrame, html: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of the whole ``html`` added; null pages get an empty text.

    A column that is already named ``text_col`` is replaced.
    """

    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(x if isinstance(x, str) else None) for x in column], dtype="object")

    return pages.withColumn(text_col, texts(F.col(html)))


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and its length ``n_chars``."""
    pages = extract(tables.read(spark, path, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
