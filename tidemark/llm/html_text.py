"""Main text of web pages by tag-path ratios.

Every piece of text has a path of tags from the root of its page. Menus and
notices repeat short pieces on one path; articles put long, punctuated pieces
on few paths. Text length and punctuation are summed per path, smoothed along
the page and multiplied. The paths that score high lead to the smallest element
that holds them all. The elements at its edges are then scored one by one, and
those that hold links, labels or a copyright line in place of an article go.
What is left stays whole, short lines too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: Paths and elements with at least this share of the best score belong to the article.
THRESHOLD = 0.2

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FORMULA_TAGS = frozenset(
    "math menclose mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup "
    "msup mtable mtd mtext mtr munder munderover semantics".split()
)
INLINE_TAGS = FORMULA_TAGS | frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
SKIPPED_TAGS = frozenset(
    "annotation annotation-xml aside audio button canvas datalist dialog footer head iframe menu nav noscript object "
    "option script select style svg template textarea title video".split()
)
#: Words in a `class`, `id` or `role` that may mark something other than the article, as forms do.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr login masthead menu modal "
    "nav navbar navigation newsletter notice notices pager pagination popup promo promotion related replies reply "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: An opening tag ends these open elements of the same kind.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that hold a line of their own, whatever they link to.
_LINES = frozenset("blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 li p pre".split())
_LEGAL = ("©", "(c)", "copyright", "all rights reserved")


class _PageReader(HTMLParser):
    """Collects blocks of text and the elements they lie in, without skipped
    parts. An element is a number; its parent's is smaller."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, skipped, element (an inline tag's is the one around it)
        self.n_open: Counter[str] = Counter()
        self.tags, self.parents, self.paths, self.marked = [""], [0], [0], [False]
        self.path_numbers: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[int, str, int]] = []  # element, text, length of link text
        self.pieces: list[str] = []
        self.linked = 0

    def finish(self) -> None:
        """End the current block."""
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.blocks.append((self.open[-1][2] if self.open else 0, text, self.linked))
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        inline = tag in INLINE_TAGS
        if not inline:
            self.finish()
            self._end_siblings(tag)
        if tag in VOID_TAGS:
            return
        _, skipped, element = self.open[-1] if self.open else ("", False, 0)
        skipped = skipped or self._skips(tag, attrs)
        if not inline and not skipped:
            step = (self.paths[element], tag)
            self.tags.append(tag)
            self.parents.append(element)
            self.paths.append(self.path_numbers.setdefault(step, len(self.path_numbers) + 1))
            self.marked.append(self._marks(tag, attrs))
            element = len(self.tags) - 1
        self.open.append((tag, skipped, element))
        self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self.n_open[tag]:
            return
        at = len(self.open) - 1
        while self.open[at][0] != tag:
            if tag in INLINE_TAGS and self.open[at][0] not in INLINE_TAGS:
                return
            at -= 1
        if tag not in INLINE_TAGS:
            self.finish()
        self._close(at)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.pieces.append(data)
            if self.n_open["a"]:
                self.linked += len(data)

    def _close(self, at: int) -> None:
        for tag, _, _ in self.open[at:]:
            self.n_open[tag] -= 1
        del self.open[at:]

    def _end_siblings(self, tag: str) -> None:
        """Close what a new block ends without a tag of its own."""
        ended = _SIBLINGS.get(tag, set()) | {"p"}
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name in ended:
                self._close(i)
            elif name not in INLINE_TAGS:
                break

    def _skips(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED_TAGS or tag == "header" and not (self.n_open["article"] or self.n_open["main"]):
            return True
        return tag not in ("html", "body", "main") and any(name == "hidden" for name, _ in attrs)

    def _marks(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether an element may hold something other than the article."""
        if tag == "form":
            return True
        if not attrs or tag in ("html", "body", "main"):
            return False
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        words = "".join(c if c.isalpha() else " " for c in names).split()
        return not SKIPPED_NAMES.isdisjoint(words)


class _Page:
    """The blocks of a page with their measures, and sums over elements."""

    def __init__(self, reader: _PageReader) -> None:
        self.tags, self.parents, self.marked = reader.tags, reader.parents, reader.marked
        self.blocks = reader.blocks
        self.element = np.array([element for element, _, _ in reader.blocks])
        self.path = np.array(reader.paths)[self.element]
        self.length = np.array([len(text) for _, text, _ in reader.blocks])
        self.linked = np.minimum([linked for _, _, linked in reader.blocks], self.length)
        self.stops = np.array([sum(map(text.count, ".,;:!?。，！？")) for _, text, _ in reader.blocks])

    def below(self, values: np.ndarray) -> list[float]:
        """For every element, the sum of `values` over the blocks in it."""
        sums = np.bincount(self.element, values, len(self.tags)).tolist()
        for element in range(len(sums) - 1, 0, -1):
            sums[self.parents[element]] += sums[element]
        return sums

    def inside(self, chosen: set[int]) -> np.ndarray:
        """Which blocks lie in one of the chosen elements."""
        within = [0 in chosen]
        for element in range(1, len(self.tags)):
            within.append(element in chosen or within[self.parents[element]])
        return np.array(within)[self.element]

    def above(self, element: int) -> Iterator[int]:
        """An element and all around it, without the root."""
        while element:
            yield element
            element = self.parents[element]

    def high(self, kept: np.ndarray) -> np.ndarray:
        """The kept blocks on tag paths that look like an article's."""
        path = self.path[kept]
        sums = [np.bincount(path, values[kept]) for values in (self.length - self.linked, self.stops)]
        ratios = np.stack([total[path] for total in sums]) / np.bincount(path)[path]
        padded = np.pad(ratios, ((0, 0), (1, 1)), "edge")
        length, stops = (padded[:, :-2] + padded[:, 1:-1] + padded[:, 2:]) / 3
        scores = length * (1 + stops)
        found = np.zeros(len(kept), bool)
        found[kept] = scores >= THRESHOLD * scores.max()
        return found


def _without_marked(page: _Page) -> np.ndarray:
    """Leave out marked elements, but not those around the main element or the
    longest article. On pages without a main element or a single article, those
    with half of the text, on paths that score high, stay too."""
    everything = np.ones(len(page.blocks), bool)
    if not any(page.marked):
        return everything
    held = page.below(page.length - page.linked)
    mains = [element for element, tag in enumerate(page.tags) if tag == "main"]
    articles = [element for element, tag in enumerate(page.tags) if tag == "article"]
    needed = {around for element in mains for around in page.above(element)}
    if articles:
        plain = [element for element in articles if not page.marked[element]]
        needed.update(page.above(max(plain or articles, key=held.__getitem__)))
    if not mains and len(articles) != 1:
        high = page.below(page.high(everything))
        needed.update(element for element, size in enumerate(held) if high[element] and 2 * size >= held[0])
    return ~page.inside({element for element, marked in enumerate(page.marked) if marked} - needed)


def _trim(page: _Page, kept: np.ndarray) -> np.ndarray:
    """Find the element that holds the article, and leave out what lies around
    it and what at its edges is no part of it."""
    high = page.below(page.high(kept))
    # Parents come before their children, so the last element with everything is the innermost.
    region = max(element for element, n in enumerate(high) if n == high[0])
    if page.tags[region] in _LINES or region in page.element[kept]:
        region = page.parents[region]
    named = {page.tags[element]: element for element in page.above(region)}
    if named.keys() & {"main", "article"}:
        return kept & page.inside({named.get("main", named.get("article"))})

    length, linked, stops, n = (page.below(np.where(kept, values, 0)) for values in (page.length, page.linked, page.stops, 1))
    children: dict[int, list[int]] = {}
    for element in range(1, len(page.tags)):
        if length[element]:
            children.setdefault(page.parents[element], []).append(element)
    texts: dict[int, str] = {}
    for element, text, _ in page.blocks:
        texts.setdefault(element, text)
    direct = set(page.element[kept].tolist())
    while True:
        parts = children.get(region, [])
        scores = {part: (length[part] - linked[part]) / n[part] * (1 + stops[part] / n[part]) for part in parts}
        best = max(scores.values(), default=0)

        def foreign(part: int) -> bool:
            if page.tags[part] not in _LINES and 2 * linked[part] >= length[part]:
                return True
            first = part
            while first not in texts and first in children:
                first = children[first][0]
            if n[part] <= 3 and length[part] <= 300 and any(sign in texts.get(first, "").lower() for sign in _LEGAL):
                return True
            return part in children and not stops[part] and scores[part] < THRESHOLD * best

        if region in direct:
            return kept & page.inside({region})
        while len(parts) > 1 and foreign(parts[0]):
            parts = parts[1:]
        while len(parts) > 1 and foreign(parts[-1]):
            parts = parts[:-1]
        if len(parts) != 1 or parts[0] not in children:
            return kept & page.inside(set(parts))
        region = parts[0]


def _with_title(page: _Page, kept: np.ndarray, article: np.ndarray) -> np.ndarray:
    """Add the heading that stands before an article without one, and the lines
    between them, if none of them is a list of links."""
    tags = [page.tags[element] for element in page.element]
    first = int(np.argmax(article))
    if any(tag == "h1" for tag, inside in zip(tags, article) if inside):
        return article
    title = next((i for i in range(first - 1, -1, -1) if kept[i] and tags[i] == "h1"), first)
    between = np.zeros(len(article), bool)
    between[title:first] = kept[title:first]
    return article if (2 * page.linked[between] >= page.length[between]).any() else article | between


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order, one per line, white space
    inside a block turned into single spaces. Empty if there is none."""
    reader = _PageReader()
    reader.feed(html or "")
    reader.close()
    reader.finish()
    if not reader.blocks:
        return ""
    page = _Page(reader)
    kept = _without_marked(page)
    if not kept.any():
        return ""
    article = _with_title(page, kept, _trim(page, kept))
    return "\n".join(text for (_, text, _), inside in zip(page.blocks, article) if inside)


def _main_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in batches:
        yield pages.map(main_text)


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: `page_id, url, text` and `n_chars`, its length.

    Null and empty pages, and pages of markup only, give an empty text.
    Repeated rows stay.
    """
    extract = F.pandas_udf(_main_texts, "string")
    texts = pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
