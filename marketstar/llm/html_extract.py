"""Extract the main text of web pages by classifying flat text blocks.

A page is cut into blocks at its block-level tags.  A decision tree judges each block by its number
of words, its share of linked words, the same of its neighbours, and where in the page it stands.  The tree
is grown on the small table of labelled blocks below.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("words", "linked", "words_before", "linked_before", "words_after", "linked_after", "article", "side", "heading")

#: Blocks of made-up pages in the order of FEATURES, and last whether the block is main text.
LABELLED = """
 5 1.00   0 0.00   4 1.00 0 1 0 0
 4 1.00   5 1.00   6 1.00 0 1 0 0
12 0.00   3 1.00  40 0.00 0 1 0 0
30 0.00   9 0.00  55 0.00 0 1 0 0
85 0.02  60 0.00  40 0.00 0 1 0 0
 9 0.00  80 0.00   0 0.00 0 1 0 0
60 0.10  12 0.00  25 0.00 0 1 1 0
 1 0.00  70 0.00  90 0.00 0 1 0 0
 5 1.00  40 0.00   5 1.00 1 1 0 0
 9 0.00   9 0.00   3 0.00 1 1 0 0
12 0.00  80 0.00   0 0.00 1 1 0 0
20 0.00  15 0.00  10 0.00 1 1 0 0
40 0.00  60 0.00  50 0.00 1 1 0 0
 4 0.00  30 0.00  20 0.00 1 1 1 0
 7 0.00   2 1.00  45 0.00 1 0 1 1
45 0.00   7 0.00  60 0.00 1 0 0 1
 1 0.00  45 0.00  38 0.00 1 0 0 1
 2 0.00   1 0.00   3 0.00 1 0 0 1
90 0.05   2 0.00  14 0.00 1 0 0 1
14 0.20  90 0.00   0 0.00 1 0 0 1
 3 0.00   6 1.00   8 1.00 1 0 0 1
25 0.60  50 0.00  40 0.00 1 0 0 1
 8 0.00   6 0.00   6 0.00 1 0 0 1
 4 0.00  20 0.00   4 0.00 1 0 0 1
 5 0.00  91 0.00   1 0.00 1 0 0 1
10 0.00  57 0.00   0 0.00 1 0 0 1
11 0.00  35 0.00   4 1.00 1 0 0 1
 9 0.00   9 0.00   3 0.00 1 0 0 1
 6 0.00   4 0.00   2 0.00 1 0 0 1
 5 0.00   3 1.00   4 1.00 1 0 0 1
 6 0.00   0 0.00   0 0.00 1 0 0 1
 4 0.00   6 0.00   4 0.00 1 0 1 1
 3 0.00  13 0.00   3 1.00 1 0 1 1
 8 0.10   3 1.00   0 0.00 1 0 0 1
 3 1.00  30 0.00  35 0.00 1 0 0 1
 1 0.00   1 0.00   1 0.00 1 0 0 1
 6 1.00   3 1.00   5 1.00 0 0 0 0
 3 1.00   0 0.00   3 1.00 0 0 0 0
12 0.90   4 1.00  50 0.00 0 0 0 0
20 0.75  60 0.00   6 1.00 0 0 0 0
40 0.80  35 0.70  30 0.90 0 0 0 0
 2 1.00  80 0.00  70 0.00 0 0 0 0
55 0.00   8 0.00  70 0.02 0 0 0 1
70 0.02  55 0.00  30 0.00 0 0 0 1
30 0.00  70 0.00   4 1.00 0 0 0 1
18 0.00   3 1.00  40 0.00 0 0 0 1
16 0.10  25 0.00  20 0.00 0 0 0 1
48 0.25  60 0.00  44 0.00 0 0 0 1
 8 0.00  40 0.00  65 0.00 0 0 0 1
24 0.00   3 0.00   2 0.00 0 0 0 1
20 0.00   4 0.00   3 0.00 0 0 0 1
15 0.00   2 0.00   2 0.00 0 0 0 1
22 0.00   6 1.00   5 0.00 0 0 0 1
 2 0.00  24 0.00  20 0.00 0 0 0 1
 4 0.00  35 0.00  50 0.00 0 0 1 1
 9 0.00   2 1.00  55 0.00 0 0 1 1
 6 0.00   5 1.00  48 0.00 0 0 1 1
 5 0.00   4 1.00   3 1.00 0 0 0 0
 6 0.00   2 0.50   5 1.00 0 0 1 0
 8 0.10   3 1.00   0 0.00 0 0 0 0
 7 0.00   6 0.00   4 0.00 0 0 0 0
 3 0.00   4 0.00   2 0.00 0 0 0 0
"""

_SILENT = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button", "canvas"}
_SIDE = {"nav", "footer", "aside", "form", "menu", "dialog"}
_MAIN = {"article", "main"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements and names whose articles are never the page's own: replies, teasers, link lists.
_CLOSED = {"nav", "footer", "aside", "menu", "dialog"}
_CLOSED_NAMES = re.compile("comments?|disqus|footer|menu|nav|navbar|navigation|related|replies|respond|complementary|contentinfo")
_SIDE_NAMES = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|login|masthead|modal|newsletter|notice|popup|promo|search|share|sharing|"
    r"sidebar|signup|social|sponsored|subscribe|toolbar|widget")
#: Words that say where such a part stands or what holds it.
_PLACES = re.compile(
    "site|main|page|post|article|entry|story|blog|user|primary|secondary|top|bottom|left|right|upper|lower|header|head|global|mobile|"
    "desktop|sticky|fixed|floating|inline|wrapper|wrap|container|box|block|area|section|region|panel|list|items?|group|inner|outer|body|"
    "text|title|form|field|buttons?|btns?|links?|icons?|bar|posts|articles|stories|message|policy|overlay|dialog|thread|tags")
_NOT_PREFIXES = {"no", "non", "not", "has", "is"}


@lru_cache(maxsize=10_000)
def _side_of(names: str) -> int:
    """What the class, id and role of an element say: 2 for a side part with no article of the page inside, 1 for others, 0 for none.

    A name counts if all its words do, after a short prefix such as ``wp-`` or none: ``has-sidebar`` names no sidebar.
    """
    found = 0
    for name in names.lower().split():
        words = [w for w in re.split(r"[\W\d_]+", name) if w]
        kinds = [2 if _CLOSED_NAMES.fullmatch(w) else 1 if _SIDE_NAMES.fullmatch(w) else 0 if _PLACES.fullmatch(w) else None for w in words]
        if len(kinds) > 1 and kinds[0] is None and len(words[0]) <= 3 and words[0] not in _NOT_PREFIXES:
            del kinds[0]
        if kinds and None not in kinds:
            found = max(found, *kinds)
    return found


class _Blocks(HTMLParser):
    """Collect (text, words, linked words, article, side, heading) for every block of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple] = []
        self.open: list[tuple[str, bool, bool, int]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.links = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A declaration such as ``<![if x]>`` is a comment up to the next ``>``, as browsers read it."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def _state(self) -> tuple[bool, bool, int]:
        return self.open[-1][1:] if self.open else (False, False, 0)

    def flush(self) -> None:
        found = "".join(self.parts).split()
        if found:
            _, article, side = self._state()
            heading = any(re.fullmatch("h[1-6]", t[0]) for t in self.open[-3:])
            self.blocks.append((" ".join(found), len(found), min(self.linked, len(found)), article, side > 0, heading))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag in _EMPTY:
            if tag not in _INLINE:
                self.flush()
            return
        if tag not in _INLINE:
            self.flush()
        if tag in ("p", "li") and self.open:
            # A new paragraph or list item ends the last one, and what was left open in it.
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] == tag:
                    self._cut(k)
                    break
                if self.open[k][0] not in _INLINE and self.open[k][0] != "p":
                    break
        silent, article, side = self._state()
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v) if tag not in ("html", "body") else ""
        named = _side_of(names) if names else 0
        if tag in _MAIN and (not side or side == 1 and not named):
            # A wrapper may be named after a part beside the article that it holds too.
            article, side = True, 0
        elif tag in _CLOSED:
            side = 2
        elif tag in _SIDE or tag == "header" and not article or named:
            side = max(side, named, 1)
        self.links += tag == "a"
        self.open.append((tag, silent or tag in _SILENT or any(k == "hidden" for k, _ in attrs), article, side))

    def _cut(self, k: int) -> None:
        self.links -= sum(t[0] == "a" for t in self.open[k:])
        del self.open[k:]

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self.flush()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self._cut(k)
                break

    def handle_data(self, data):
        if not self._state()[0]:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.split())


def blocks(html: str | None) -> list[tuple]:
    """The text blocks of a page in order."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def features(found: list[tuple]) -> list[tuple]:
    """The values of FEATURES for every block."""
    shape = [(0, 0.0), *((b[1], b[2] / b[1]) for b in found), (0, 0.0)]
    return [(*shape[i], *shape[i - 1], *shape[i + 1], *map(int, found[i - 1][3:])) for i in range(1, len(found) + 1)]


def grow(rows: list[tuple]) -> tuple:
    """A decision tree over rows of features with the label last, split by Gini impurity until pure.

    A leaf is (label,), a branch (feature, limit, tree up to the limit, tree above).
    """
    labels = [r[-1] for r in rows]
    if len(set(labels)) == 1:
        return (labels[0],)

    def impurity(part: list[tuple]) -> float:
        share = sum(r[-1] for r in part) / len(part)
        return len(part) * share * (1 - share)

    best = None
    for f in range(len(rows[0]) - 1):
        values = sorted({r[f] for r in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            parts = [r for r in rows if r[f] <= limit], [r for r in rows if r[f] > limit]
            cost = sum(map(impurity, parts))
            if best is None or cost < best[0] - 1e-12:
                best = cost, f, limit, parts
    if best is None:
        return (round(sum(labels) / len(labels)),)
    return best[1], best[2], grow(best[3][0]), grow(best[3][1])


@lru_cache(maxsize=1)
def tree() -> tuple:
    """The tree grown on LABELLED."""
    return grow([tuple(map(float, line.split())) for line in LABELLED.strip().splitlines()])


def is_main(values: tuple) -> bool:
    """The tree's verdict on one block."""
    node = tree()
    while len(node) > 1:
        node = node[2] if values[node[0]] <= node[1] else node[3]
    return bool(node[0])


def main_text(html: str | None) -> str:
    """The blocks of main text joined by blank lines; where a page marks its article, only blocks inside count."""
    found = blocks(html)
    marked = any(b[3] and not b[4] for b in found)
    return "\n\n".join(b[0] for b, x in zip(found, features(found)) if is_main(x) and (b[3] or not marked))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page, one row per input row; text is empty if there is none or html is null."""
    text = F.pandas_udf(lambda pages: pages.map(main_text), "string")
    return pages.select(F.col("page_id").alias("page_id"), F.col("url").alias("url"), text(F.coalesce("html", F.lit(""))).alias("text"))
