"""Main text of web pages by a tree-structured graphical model over their elements.

Every block element is frame, main text or rest.  An element's tag, names,
links and length speak for one of the three, and so does its parent.  Messages
from the leaves up and from the root down give each element's exact marginals,
and the text of elements that are most likely main text is the page's text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.page_parts import EXAMPLE_PAGES
from tidewater.session import ship_library
from tidewater.sources.tables import read_table

FRAME, MAIN, REST = range(3)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base col embed hr input link meta param source track".split())
_HIDDEN = frozenset("script style template head noscript svg iframe object select textarea button option".split())
# An open element of these kinds ends where one of the listed kinds begins.
_ENDED_BY = {
    "p": frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "head": frozenset(["body"]),
}
_ENDS = {tag: [kind for kind, enders in _ENDED_BY.items() if tag in enders] for tag in frozenset().union(*_ENDED_BY.values())}
_BOUNDARY = frozenset("ul ol dl table article section div body".split())


@dataclass
class Element:
    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    part: str | None = None
    chars: int = 0
    linked: int = 0


class _Page(HTMLParser):
    """Block elements in page order, and the pieces of text with their element."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.elements, self.open, self.links = [Element("#page", -1)], [0], 0
        # Where in ``open`` each tag stands, and the elements that no tag within them ends.
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.bounds = [0]
        self.blocks: list[tuple[int, list[str]]] = []
        self.fresh = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.handle_data(" ")
            return
        self.fresh = True
        if tag in _EMPTY:
            return
        ended = max((self.depths[t][-1] for t in _ENDS.get(tag, ()) if self.depths[t]), default=0)
        if ended and ended >= self.bounds[-1]:
            self._close(ended)
        element = Element(tag, self.open[-1])
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                element.names += re.findall(r"[a-z]+", value.lower())
            elif name == "data-part":
                element.part = value
        self.depths[tag].append(len(self.open))
        if tag in _BOUNDARY:
            self.bounds.append(len(self.open))
        self.open.append(len(self.elements))
        self.elements.append(element)
        self.links = 0

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _INLINE and tag not in _EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.fresh = True
        if self.depths[tag]:
            self._close(self.depths[tag][-1])

    def _close(self, depth: int) -> None:
        """End the open element at ``depth`` and all within it."""
        while len(self.open) > depth:
            tag = self.elements[self.open.pop()].tag
            self.depths[tag].pop()
            if tag in _BOUNDARY:
                self.bounds.pop()

    def handle_data(self, data: str) -> None:
        if self.fresh or not self.blocks:
            self.blocks.append((self.open[-1], []))
            self.fresh = False
        self.blocks[-1][1].append(data)
        size, element = len(data.strip()), self.elements[self.open[-1]]
        element.chars += size
        element.linked += size if self.links else 0


def _features(elements: list[Element]) -> list[list[str]]:
    """What speaks for an element's kind: its tag, its names, its share of linked text and its length."""
    chars, linked = [e.chars for e in elements], [e.linked for e in elements]
    for i in range(len(elements) - 1, 0, -1):
        chars[elements[i].parent] += chars[i]
        linked[elements[i].parent] += linked[i]
    shares = ("links " + ("none" if not a else "some" if 2 * a < n else "most") for a, n in zip(linked, chars, strict=True))
    sizes = ("size " + ("none" if not n else "short" if n < 100 else "long") for n in chars)
    return [["tag " + e.tag, share, size, *("name " + n for n in set(e.names))] for e, share, size in zip(elements, shares, sizes, strict=True)]


class PageModel:
    """Potentials counted on labelled pages, and exact inference by message passing."""

    def __init__(self, pages: list[str]) -> None:
        counts: dict[str, list[float]] = defaultdict(lambda: [0.0] * 3)
        steps, totals = [[0.05] * 3 for _ in range(3)], [0.0] * 3
        for page in pages:
            elements = _Page(page.format(long="Words of a text. " * 20, short="Few words")).elements
            kinds: list[int] = []
            for element, features in zip(elements, _features(elements), strict=True):
                above = kinds[element.parent] if kinds else FRAME
                kind = {"main": MAIN, "rest": REST}.get(element.part or "", above)
                if kinds:
                    steps[above][kind] += 1
                kinds.append(kind)
                totals[kind] += 1
                for feature in features:
                    counts[feature][kind] += 1
        self.steps = [[n / sum(row) for n in row] for row in steps]
        self.evidence = {f: [log((n + 0.1) / (total + 1)) for n, total in zip(c, totals, strict=True)] for f, c in counts.items()}

    def marginals(self, elements: list[Element]) -> list[list[float]]:
        """Each element's probabilities of being frame, main text and rest."""
        local = []
        for features in _features(elements):
            sums = [sum(x) for x in zip((0.0, 0.0, 0.0), *(self.evidence[f] for f in features if f in self.evidence), strict=True)]
            top = max(sums)
            local.append([exp(s - top) for s in sums])
        below, upward = [row[:] for row in local], [[1.0] * 3 for _ in elements]
        for i in range(len(elements) - 1, 0, -1):
            message = [sum(p * b for p, b in zip(row, below[i], strict=True)) for row in self.steps]
            upward[i] = [m / max(message) for m in message]
            parent = below[elements[i].parent]
            scaled = [b * m for b, m in zip(parent, upward[i], strict=True)]
            parent[:] = [s / max(scaled) for s in scaled]
        found = [[below[0][FRAME] + 1e-12, below[0][MAIN] * 0.05, 0.0]]
        for i in range(1, len(elements)):
            without = [f / u for f, u in zip(found[elements[i].parent], upward[i], strict=True)]
            here = [b * sum(w * row[k] for w, row in zip(without, self.steps, strict=True)) for k, b in enumerate(below[i])]
            found.append([h / sum(here) for h in here])
        return found

    def main_text(self, html: str) -> str:
        """The page's main text: white space made single within a block, one line per block."""
        page = _Page(html)
        marginals = self.marginals(page.elements)
        hidden = [False]
        for element in page.elements[1:]:
            hidden.append(hidden[element.parent] or element.tag in _HIDDEN)
        chosen = [p[MAIN] >= p[REST] and (p[MAIN] >= p[FRAME] or len(page.elements) == 1) and not h for p, h in zip(marginals, hidden, strict=True)]
        lines = (" ".join("".join(pieces).split()) for at, pieces in page.blocks if chosen[at])
        return "\n".join(line for line in lines if line)


@cache
def page_model() -> PageModel:
    return PageModel(EXAMPLE_PAGES)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = page_model()
    for batch in batches:
        texts = [model.main_text(html.as_py() or "") for html in batch.column("html")]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``; a null page has an empty text."""
    ship_library(spark)
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(spark, read_table(spark, base, "pages", ("page_id", "url", "html")))
