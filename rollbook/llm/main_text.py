"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into blocks at its block-level tags. Each block is described by its
words, the share of them inside links, the same of the blocks before and after, whether
it stands loose on a page that sets its text in paragraphs, and whether the nearest
telling element around it is an article or something beside one (a menu, footer,
sidebar, notice, advert, form or reader comments). A form or an
element named like one of these that holds most of the page's words is only a wrapper
and says nothing, unless an article stands outside of it. A decision tree grown on the labelled blocks below decides which blocks are main text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "loose", "inside")
# Labelled blocks: the features in order (links are shares; loose is 1 outside of a
# page's paragraphs, -1 in them, 0 on a page set without; inside is 1 in an article, -1 beside one, 0 unknown), then 1 for
# main text. 0 words: no neighbour.
LABELLED_BLOCKS = """
 9 0.00   6 1.00  80 0.00  -1  1 1
 1 0.00  70 0.00  50 0.00   0  1 1
 2 0.00   3 0.00   4 0.00   1  1 1
80 0.05   9 0.00  60 0.00  -1  1 1
45 0.00  80 0.00   0 0.00   0  1 1
12 0.00   1 1.00   9 0.00   1  1 1
30 0.60  40 0.10  55 0.00  -1  1 1
 6 1.00  70 0.00  60 0.00   0  1 1
 7 0.00   8 0.00   6 0.00   1  1 1
 3 0.00   8 0.00  12 1.00  -1  1 1
 5 0.00   1 1.00   1 0.00   0  1 1
 2 0.00   2 0.00   2 0.00   1  1 1
 2 0.00  40 0.00   2 0.00  -1  1 1
 3 0.00   2 0.00   3 0.00   0  1 1
 8 0.00   1 1.00   2 0.00   1  1 1
 4 1.00   4 0.00  20 0.00  -1  1 1
 5 1.00  60 0.00  30 0.00   0  1 1
 3 1.00   8 0.00   4 0.00   1  1 1
 1 1.00   0 0.00   1 1.00  -1 -1 0
 1 1.00   1 1.00   1 1.00   0 -1 0
 8 0.00   1 1.00  10 0.00   1 -1 0
14 0.00  60 0.00   0 0.00  -1 -1 0
55 0.00  40 0.00  30 0.00   0 -1 0
90 0.02   5 0.00  70 0.00   1 -1 0
 5 0.40  90 0.00   6 1.00  -1 -1 0
25 0.00   2 0.00   3 0.00   0 -1 0
40 0.00   8 0.00  75 0.00   0  0 1
75 0.03  40 0.00  20 0.00   0  0 1
20 0.00  75 0.03  60 0.10   0  0 1
 6 0.00  35 0.00  80 0.00   0  0 1
 5 0.00   2 1.00  23 0.00   0  0 1
 8 0.00   3 1.00  40 0.00   0  0 1
 7 0.00  20 0.00  45 0.00   0  0 1
11 0.00   0 0.00  25 0.00   0  0 1
 9 0.00   4 1.00  65 0.00   0  0 1
35 0.10  12 0.00  18 0.00   0  0 1
18 0.00  60 0.00   3 1.00   0  0 1
40 0.00  35 0.00   0 0.00   0  0 1
25 0.00  60 0.00   2 1.00   0  0 1
60 0.00   0 0.00   0 0.00   0  0 1
30 0.00  50 0.00   4 0.00   0  0 1
22 0.05   5 1.00   5 1.00   0  0 1
 4 0.00  60 0.00  45 0.00   0  0 1
 1 1.00   1 1.00   1 1.00   0  0 0
 3 1.00   2 1.00   5 0.00   0  0 0
12 0.90  30 0.00   4 1.00   0  0 0
 1 1.00   1 1.00  60 0.00   0  0 0
 4 1.00   3 1.00  45 0.00   0  0 0
 6 0.80  50 0.00  40 0.00   0  0 0
 3 1.00  40 0.00   0 0.00   0  0 0
 2 1.00   2 1.00  30 0.00   0  0 0
 5 1.00  25 0.00  70 0.00   0  0 0
 3 0.00   2 1.00   2 0.00   0  0 0
 5 0.00   2 1.00   3 1.00   0  0 0
 4 0.00   3 1.00   0 0.00   0  0 0
 7 0.00   6 0.90   5 0.80   0  0 0
25 0.80  10 0.70   8 1.00   0  0 0
 2 0.00   4 1.00   3 0.00   0  0 0
 6 0.00   5 0.00   0 0.00   0  0 0
 3 0.00   0 0.00   4 1.00   0  0 0
10 0.00   1 1.00   5 0.00   1  0 0
12 0.00   2 1.00  14 0.00   1  0 0
 7 0.00   1 1.00  60 0.00   1  0 0
15 0.00  40 0.00   0 0.00   1  0 0
20 0.00   9 0.00   0 0.00   1  0 0
 6 0.00  70 0.00   3 1.00   1  0 0
14 0.10   3 0.00   0 0.00   1  0 0
 9 0.00  50 0.00  45 0.00   1  0 0
60 0.00  40 0.00  30 0.00   1  0 1
85 0.02   6 0.00  50 0.00   1  0 1
50 0.00   3 1.00  70 0.00   1  0 1
 1 0.00  10 0.00  50 0.00  -1  0 1
 3 0.00  10 0.00  30 0.00  -1  0 1
 2 0.00  12 0.00   4 0.00  -1  0 1
 1 0.00  60 0.00  40 0.00  -1  0 1
 3 0.00   8 0.00   7 0.00  -1  0 1
 2 0.00  45 0.00  14 0.00  -1  0 1
 8 0.00   3 0.00  15 0.00  -1  0 1
 4 0.00   5 0.00  12 0.00  -1  0 1
30 0.05  10 0.00  14 0.00  -1  0 1
70 0.02  40 0.00  35 0.00  -1  0 1
 3 1.00   2 1.00   4 1.00  -1  0 0
 1 1.00   1 1.00  10 0.00  -1  0 0
12 0.90  50 0.00   5 1.00  -1  0 0
 9 0.00   0 0.00   4 1.00  -1 -1 0
35 0.00  30 0.00  50 0.00  -1 -1 0
18 0.00  12 0.00   0 0.00   1 -1 0
 6 0.00   9 0.00   7 0.00  -1 -1 0
 1 0.00   2 0.00   3 0.00  -1  0 1
 4 0.00  30 0.00   0 0.00  -1  0 1
 6 0.00   1 1.00   4 0.00  -1  0 1
 9 0.00   6 0.00   2 0.00  -1  0 1
 2 0.00   1 1.00   2 0.00  -1  0 1
15 0.00  70 0.00   1 1.00  -1  0 1
 5 0.00   4 0.00   5 0.00   1  0 0
11 0.00   1 1.00   8 0.00   1  0 0
 3 0.00  25 0.00   0 0.00   1  0 0
17 0.00   7 0.00  90 0.00   1  0 0
 8 0.00   2 1.00   1 0.00   1  0 0
13 0.00   2 0.00   0 0.00   1  0 0
 6 0.00   2 1.00  40 0.00   0  0 1
 4 0.00   3 1.00  28 0.00   0  0 1
 3 0.00   1 1.00  55 0.00   0  0 1
"""

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_UNSEEN = frozenset("script style noscript template title head svg math iframe object select textarea button datalist".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HEAD = frozenset("html head title base link meta style script noscript template".split())
_BESIDE = frozenset("nav footer aside form menu dialog".split())
# Elements that hold text of their own, and of these the ones that end where the next begins.
_TEXTS = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt td th pre blockquote figcaption caption summary".split())
_NAMES = ("class", "id", "role")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ENDED_BY_NEXT = frozenset("p li dd dt td th".split())
_MARK = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|notice|popup|modal"
    r"|newsletter|subscribe|nav(?:bar|igation)?|menu|breadcrumbs?|pagination|sidebar|widget|related|share|social"
    r"|comments?|disqus|replies|footer|masthead|complementary|contentinfo|search|alert)(?:$|[^a-z])"
)


class _Element:
    """An element that may tell what its text is; ``mark`` is what its names say.

    Site builders make ids from headings, such as "related-work". So a heading's names say
    nothing, nor does an id of several words within an article (``slug``).
    """

    __slots__ = ("around", "tag", "mark", "slug", "comment", "words", "articles", "inside", "beside")

    def __init__(self, around: _Element | None, tag: str, attrs: list[tuple[str, str | None]]):
        self.around, self.tag = around, tag
        telling = tag not in ("body", "html") and tag not in _HEADINGS
        marks = [(name, value) for name, value in attrs if telling and value and name in _NAMES and _MARK.search(value.lower())]
        self.mark = bool(marks)
        self.slug = all(name == "id" and not value.strip().isalpha() for name, value in marks)
        self.comment = any(value and "comment" in value.lower() for _, value in attrs)
        self.words = self.articles = 0  # all words in it, and those of them in articles
        self.inside, self.beside = 0, False  # beside: it or an element around it, other than a div, stands beside the text

    def judge(self, words: int, articles: int) -> None:
        """Set ``inside`` on a page of so many words, after the element around."""
        around, beside = (self.around.inside, self.around.beside) if self.around else (0, False)
        wrapper = 2 * self.words > words and self.articles == articles
        if self.tag in ("article", "main"):
            # A comment or a teaser can be an article too. A marked div around the
            # main article is only a wrapper, such as one named for the page's layout.
            self.inside = -1 if self.comment or beside else 1
        elif self.tag in _BESIDE and not (self.tag == "form" and wrapper) or self.tag == "header" and around < 1:
            self.inside = -1
        else:
            self.inside = -1 if self.mark and not wrapper and not (self.slug and around == 1) else around
        self.beside = beside or self.tag != "div" and self.inside < 0


class _Blocks(HTMLParser):
    """``blocks``: (text, words inside links, whether a paragraph or the like holds it,
    the element around) in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool, _Element | None]] = []
        self.elements: list[_Element] = []  # each after the one around it
        self.open: list[_Element] = []
        self.parts: list[str] = []
        self.linked = self.unseen = 0
        self.tag = ""  # the block-level element that began last, until one ends
        self.depth = 0  # block-level elements that are open
        self.link: tuple[int, str] | None = None  # the open link: depth and tag where it began
        self.head = False

    def _cut(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append((text, self.linked, self.tag in _TEXTS, self.open[-1] if self.open else None))
        self.parts, self.linked = [], 0

    def _end_head(self) -> None:
        """What belongs to the body ends a head that was not closed."""
        if self.head and self.unseen == 1:
            self.head, self.unseen = False, 0

    def judged(self) -> list[tuple[str, int, int, int]]:
        """(text, words inside links, loose, inside) of each block."""
        total = held = free = 0
        for text, linked, holder, element in self.blocks:
            words = text.count(" ") + 1
            total += words
            held += (words - linked) * holder
            free += (words - linked) * (not holder)
            if element:
                element.words += words
        for element in reversed(self.elements):
            if element.tag in ("article", "main") and not element.comment:
                element.articles = element.words
            if element.around:
                element.around.words += element.words
                element.around.articles += element.articles
        articles = sum(e.articles for e in self.elements if not e.around)
        for element in self.elements:
            element.judge(total, articles)
        return [
            (text, linked, (-1 if holder else 1) if held > free else 0, element.inside if element else 0)
            for text, linked, holder, element in self.blocks
        ]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _HEAD:
            self._end_head()
        if tag in _BLOCKS:
            self._cut()
            if self.link and tag == self.link[1] and tag in _ENDED_BY_NEXT:
                self.link = None
            self.tag = tag
            self.depth += tag not in _VOID
            if tag == "body":
                self.head, self.unseen = False, 0
        elif tag == "br":
            self.parts.append(" ")
        if tag in _VOID:
            return
        if tag == "head":
            if self.head:
                return
            self.head = True
        self.unseen += tag in _UNSEEN
        if tag == "a":  # also ends one that was left open
            self.link = self.depth, self.tag
        if tag in _BLOCKS and tag not in ("p", "li", "td", "tr", "dd", "dt") or attrs:
            self.open.append(_Element(self.open[-1] if self.open else None, tag, attrs))
            self.elements.append(self.open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._cut()
            self.tag = ""
            self.depth = max(0, self.depth - 1)
        if tag == "a" or self.link and self.depth < self.link[0]:
            self.link = None
        if tag != "head" or self.head:
            self.unseen = max(0, self.unseen - (tag in _UNSEEN))
        self.head = self.head and tag != "head"
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if self.head and not data.isspace():
            self._end_head()
        if not self.unseen:
            self.parts.append(data)
            if self.link:
                self.linked += len(data.split())


def text_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """The page's blocks and a row of ``FEATURES`` for each."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._cut()
    blocks = parser.judged()
    texts = [t for t, *_ in blocks]
    out = np.zeros((len(texts) + 2, len(FEATURES)))
    for i, (text, linked, loose, inside) in enumerate(blocks, 1):
        words = text.count(" ") + 1
        out[i, :2] = words, min(1.0, linked / words)
        out[i, 6:] = loose, inside
    out[1:-1, 2:4], out[1:-1, 4:6] = out[:-2, :2], out[2:, :2]
    return texts, out[1:-1]


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 7, least: int = 3) -> tuple | float:
    """A decision tree: ``(feature, limit, at most, above)``, or the share of 1s in a
    leaf, which holds ``least`` rows or more."""
    if depth == 0 or labels.min() == labels.max():
        return float(labels.mean())
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            if min(low.sum(), (~low).sum()) < least:
                continue
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, limit, low
    if best is None:
        return float(labels.mean())
    _, feature, limit, low = best
    parts = (grow_tree(rows[part], labels[part], depth - 1, least) for part in (low, ~low))
    return feature, float(limit), *parts


def classify(tree: tuple | float, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(rows), tree >= 0.5)
    feature, limit, low, high = tree
    return np.where(rows[:, feature] <= limit, classify(low, rows), classify(high, rows))


@lru_cache(maxsize=1)
def content_tree() -> tuple | float:
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)
    return grow_tree(table[:, :-1], table[:, -1])


def main_text(html: str) -> str:
    texts, rows = text_blocks(html)
    return "\n".join(t for t, keep in zip(texts, classify(content_tree(), rows), strict=True) if keep)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) for every page.

    Blocks keep page order, one per line, with character references decoded and white
    space as single blanks. A NULL or empty page, or one without main text, has an
    empty text. Rows may repeat; other columns are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")
    )

    def run(batches):
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
