"""Main text of web pages by a graphical model over the document tree.

Each block element of a page is main text or not. Whether it is depends on what
it is called (tag, class, id, role), on what its children are called, on whether
it is a row of links, and on its parent: a tree of binary variables with a
potential for each parent and child. A page around an ``article`` isn't main text
itself; one with nothing but a header and a footer around its paragraphs is.
An element without a telling name mostly is what its parent is; one with a name
depends on it less, so adverts in an article don't speak against the article.
Sum-product message passing, once up and once down the tree, gives the exact
probability of each element. Potentials are counted in labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.batches import map_batches
from usagelens.llm.labelled_pages import PAGES

# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary
table tbody td tfoot th thead tr ul""".split())
# Elements whose text isn't shown as text of the page.
HIDDEN = frozenset("""head title script style noscript template iframe object svg math canvas audio video button
select option textarea""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when another one of these begins beside them.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Tags that stand for any kind of text; a page may repeat them thousands of times.
GENERIC = frozenset("""html body p div span section ul ol li dl dt dd table tbody thead tr td th hr center h1 h2 h3 h4
h5 h6""".split())


@dataclass
class Element:
    """A block element: its parent's place (-1: none), names and mark, how many
    links begin in it, and how many characters it has in links and in all."""

    parent: int
    names: list[str]
    marked: bool | None = None
    links: int = 0
    linked: int = 0
    letters: int = 0
    holds: set[str] = field(default_factory=set)


class PageTree(HTMLParser):
    """The block elements of a page in order, and its text in ``blocks``:
    pairs of an element's place and the text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element(-1, [])]
        self.blocks: list[tuple[int, str]] = []
        self._open: list[tuple[str, int, int]] = []  # tag, element, and where the innermost block is open
        self._count: Counter[str] = Counter()
        self._text: list[str] = []
        self._hidden = self._links = 0
        self.feed(html)
        self.close()
        self._end_block()
        for element in self.elements[1:]:
            self.elements[element.parent].holds.update(f"holds {name}" for name in names_of(element))
            if element.links == 1 and element.linked == element.letters:
                self.elements[element.parent].holds.add("holds link")

    def parse_marked_section(self, i, report=1):
        """Pass over a declaration like ``<![if x]>``, right or wrong, up to the next ``>``."""
        return self.parse_bogus_comment(i, 0)

    def _here(self) -> int:
        return self._open[-1][1] if self._open else 0

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                self.blocks.append((self._here(), text))
            self._text = []

    def _close_from(self, place: int) -> None:
        closed = [tag for tag, _, _ in self._open[place:]]
        self._count.subtract(closed)
        self._hidden -= sum(tag in HIDDEN for tag in closed)
        self._links -= closed.count("a")
        if any(tag in BLOCKS for tag in closed):
            self._end_block()
        del self._open[place:]

    def _last(self, tags: set[str], within: frozenset[str] = frozenset()) -> int | None:
        if any(self._count[tag] > 0 for tag in tags):
            for i in range(len(self._open) - 1, -1, -1):
                if self._open[i][0] in tags:
                    return i
                if self._open[i][0] in within:
                    return None
        return None

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._end_block()
            if self._open and self._open[self._open[-1][2]][0] == "p":
                self._close_from(self._open[-1][2])
        if tag in SIBLINGS:
            ended = self._last(SIBLINGS[tag], frozenset(("ul", "ol", "dl", "table")))
            if ended is not None:
                self._close_from(ended)
        if tag in VOID:
            self._text.append(" " if tag == "br" else "")
            return
        here = self._here()
        if tag in BLOCKS:
            found = dict(attrs)
            words = re.findall("[a-z]+", " ".join(
                found.get(n) or "" for n in ("class", "id", "role")).lower())
            self.elements.append(Element(here, sorted({f"<{tag}>", *words}), True if "data-main" in found
                                         else False if "data-other" in found else None))
            here = len(self.elements) - 1
        block = len(self._open) if tag in BLOCKS or not self._open else self._open[-1][2]
        self._open.append((tag, here, block))
        self._count[tag] += 1
        self._hidden += tag in HIDDEN
        self._links += tag == "a"
        self.elements[here].links += tag == "a"

    def handle_endtag(self, tag):
        ended = self._last({tag})
        if ended is not None:
            self._close_from(ended)

    def handle_data(self, data):
        if not self._hidden:
            self._text.append(data)
            element, n = self.elements[self._here()], len(data.strip())
            element.letters += n
            element.linked += n if self._links else 0


def names_of(element: Element) -> list[str]:
    """What an element is called, without names that any kind of text may have."""
    return [n for n in element.names if n[1:-1] not in GENERIC]


def signs_of(element: Element) -> list[str]:
    """What tells whether an element is main text."""
    row = element.links > 1 and element.linked == element.letters
    return [*names_of(element), *element.holds, *["row of links"] * row]


@dataclass
class ExtractionModel:
    """Log-odds of main text for each sign, and the chances that a child of an
    element is main text if the element is and if it isn't: for children without
    telling names, with names of main text, and with names of other text."""

    signs: dict[str, float] = field(default_factory=dict)
    chances: tuple[tuple[float, float], ...] = ((0.98, 0.02), (0.9, 0.9), (0.1, 0.1))
    plain: float = 0.5
    """Log-odds of the whole page; a page without any sign is main text."""

    def kind(self, element: Element) -> int:
        """Which of the ``chances`` hold for an element. Names that main text and
        other text have alike tell nothing."""
        odds = sum(self.signs.get(n, 0.0) for n in names_of(element))
        return 0 if abs(odds) < 1 else 1 if odds > 0 else 2

    def log_odds(self, elements: list[Element]) -> list[float]:
        """The log-odds of main text of each element, given the whole page."""
        chances = [self.chances[self.kind(e)] for e in elements]
        up = [sum(self.signs.get(n, 0.0) for n in signs_of(e)) for e in elements]
        up[0] += self.plain
        sent = [0.0] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            stays, starts = chances[i]
            odds = math.exp(max(-50.0, min(50.0, up[i])))
            sent[i] = math.log((stays * odds + 1 - stays) / (starts * odds + 1 - starts))
            up[elements[i].parent] += sent[i]
        belief = up
        for i in range(1, len(elements)):
            stays, starts = chances[i]
            parent = math.exp(max(-50.0, min(50.0, belief[elements[i].parent] - sent[i])))
            belief[i] += math.log((stays * parent + starts) / ((1 - stays) * parent + 1 - starts))
        return belief

    def main_text(self, html: str | None) -> str:
        if not html:
            return ""
        page = PageTree(html)
        odds = self.log_odds(page.elements)
        return "\n".join(text for element, text in page.blocks if odds[element] > 0)


def fit_extraction_model(pages: Iterable[str] = PAGES, unseen: float = 0.01) -> ExtractionModel:
    """Count signs, parents and children in pages whose main text is marked.
    ``unseen`` is added to each count of a sign."""
    seen, size, labelled = {True: Counter(), False: Counter()}, Counter(), []
    for html in pages:
        labels: list[bool] = []
        for element in PageTree(html).elements:
            above = labels[element.parent] if labels else False
            labels.append(above if element.marked is None else element.marked)
            seen[labels[-1]].update(signs_of(element))
            size[labels[-1]] += 1
            labelled.append((element, above, labels[-1]))
    share = {label: size[label] + unseen for label in (True, False)}
    signs = {n: math.log((seen[True][n] + unseen) / share[True] * share[False] / (seen[False][n] + unseen))
             for n in seen[True] | seen[False]}
    # A child tells of its parent only if it looks like main text: menus and adverts are everywhere.
    model = ExtractionModel({n: odds for n, odds in signs.items() if signs.get(n.removeprefix("holds "), 1) > 0
                             or not n.startswith("holds ")})
    children = Counter((model.kind(e), above, label) for e, above, label in labelled if e.parent >= 0)
    chance = lambda kind, above: (children[kind, above, True] + 0.5) / (
        children[kind, above, True] + children[kind, above, False] + 1)
    model.chances = tuple((chance(kind, True), chance(kind, False)) for kind in range(3))
    return model


def extract_main_text(pages: DataFrame, model: ExtractionModel) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html; other columns
    are ignored), from the whole page.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Text blocks keep
    their order, one to a line; white space within a block becomes one blank and
    character references are decoded. A NULL or empty page, and one without
    main text, has an empty text. Repeated rows are extracted each.
    """
    def extract(batch):
        texts = [model.main_text(html) for html in batch.column("html").to_pylist()]
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts,
                "n_chars": [len(t) for t in texts]}

    return map_batches(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"), extract,
                       pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()),
                                  ("n_chars", pa.int64())]))
