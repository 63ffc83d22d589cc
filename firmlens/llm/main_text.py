"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block of the page is one line. Menus, forms, adverts,
notices, reader comments and the like give no lines. The text lengths of neighbouring
lines, without their links, are summed in a sliding window; where the sums surge above
a share of the page's largest sum the main text begins, where they dive back it ends,
and all text between is kept, in page order.

Elements that a page marks as articles count by the text they hold. One with less text
than stands around it, or with under a quarter of the largest one's, is a teaser or a
comment and is left out. Lines of the others, or else of the page's main element where
it holds most of the text, weigh more, so that their short lines are kept too, and
text outside them weighs nothing.

Defined results for odd rows: a null or empty page, and one without any main text,
gives an empty text; elements that are never closed end where the next section
begins; repeated rows are extracted one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.tables import corpus_table
from firmlens.llm.text_arrays import blocks

#: Lines summed in one window; the share of the largest sum at which text surges and dives, and the characters that always do.
WINDOW, SHARE, LEAST = 3, 0.1, 40
#: Share of the largest article's text below which another one is a teaser.
TEASER = 0.25

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b(?:"[^"]*"|'[^']*'|[^'">])*>.*?(?:</\1\s*>|\Z)|<([!?/]?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S | re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_SECTIONS = frozenset("article main section div header footer nav aside body form".split())
_ASIDE = frozenset("head nav footer aside form select button dialog menu".split())
#: Words that name an element without main text, and those that may stand beside them in such a name.
_REMARKS = frozenset("comment comments commentlist disqus respond replies teaser teasers related recommended recommendations".split())
_ASIDE_WORDS = _REMARKS | frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored sponsors promo promos promotion sidebar sidebars cookie cookies consent gdpr notice notices "
    "banner banners alert alerts popup popups modal menu menus nav navbar navigation breadcrumb breadcrumbs footer footers masthead share sharing social "
    "newsletter subscribe subscription toolbar pagination pager contentinfo complementary search".split()
)
_BESIDE = frozenset(
    "site page main top bottom left right primary secondary inner outer section area box block bar list item items links buttons button icons form field container "
    "wrapper wrap widget panel group row column slot unit text body content thread reader user post posts article articles story stories signup policy message global mobile".split()
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[^\W\d_]+")
_HEADING = re.compile(r"h[1-6]")
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclass
class _Line:
    """A block's text, its length without links, and the innermost article and main element around it (-1: none)."""

    text: str
    weight: int
    article: int
    main: int


def _named(name: str, attributes: str) -> set[str]:
    """Words by which an element's class, id or role says that it holds no main text.

    A name counts as a whole: "comment-list" does, "share-prices" does not. A heading's id is an anchor and says nothing.
    """
    found: set[str] = set()
    for kind, value in _NAMES.findall(attributes):
        if kind.lower() == "id" and _HEADING.fullmatch(name):
            continue
        for whole in value.strip("\"'").split():
            words = {word.lower() for word in _NAME_PARTS.findall(whole)}
            if words <= _ASIDE_WORDS | _BESIDE:
                found |= words & _ASIDE_WORDS
    return found


def _inside(positions: list[int], start: int, end: int) -> bool:
    at = bisect_right(positions, start)
    return at < len(positions) and positions[at] < end


def _ends(tags: list[re.Match]) -> dict[int, int]:
    """For each opening tag the number of its closing tag, by nesting of the same name."""
    open_: dict[str, list[int]] = {}
    ends = {}
    for i, tag in enumerate(tags):
        name = tag[3] and tag[3].lower()
        if not name or name in _VOID:
            continue
        if tag[2] == "/":
            if open_.get(name):
                ends[open_[name].pop()] = i
        elif not tag[2]:
            open_.setdefault(name, []).append(i)
    return ends


def _lines(page: str) -> list[_Line]:
    """The page's blocks as lines, with one empty line for each aside."""
    tags = list(_TAG.finditer(page))
    ends = _ends(tags)
    names = [(tag[3] or "").lower() if not tag[2] else "" for tag in tags]
    marks = [i for i, name in enumerate(names) if name in ("article", "main")]
    lines: list[_Line] = []
    parts: list[str] = []
    around: dict[str, list[tuple[int, int]]] = {"article": [], "main": []}
    linked = at = 0
    link_from = skip_to = -1

    def innermost(name: str) -> int:
        return around[name][-1][0] if around[name] else -1

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(_Line(text, max(0, len(text) - linked), innermost("article"), innermost("main")))
        parts, linked = [], 0

    # Characters, up to each tag, in the page's longer stretches of text.
    gaps = (after.start() - tag.end() for tag, after in pairwise(tags))
    long = list(accumulate((gap if gap >= LEAST else 0 for gap in gaps), initial=0)) + [0]
    long[-1] = long[-2] + (len(page) - tags[-1].end() if tags else 0)

    def aside(i: int, name: str, attributes: str, end: int) -> bool:
        if name == "form":
            return 2 * (long[end] - long[i]) <= long[-1]
        if name in _ASIDE:
            return True
        if name in ("main", "body", "html"):
            return False
        words = _named(name, attributes) if attributes else set()
        if words & _REMARKS or attributes and _HIDDEN.search(attributes):
            return True
        # Any other element around an article was left open, or frames it.
        return bool(words or name == "header" and not around["article"]) and not _inside(marks, i, end)

    for i, tag in enumerate(tags):
        if i > skip_to:
            piece = page[at : tag.start()]
            parts.append(piece)
            if link_from >= 0:
                linked += len(piece)
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or i < skip_to:
            continue
        if tag[2] == "/":
            if name == "a":
                link_from = -1
            elif name not in _INLINE:
                close()
            for open_ in around.values():
                while open_ and open_[-1][1] <= i:
                    open_.pop()
            continue
        if name == "a":
            link_from = i
        elif name == "br":
            parts.append(" ")
        elif name not in _INLINE:
            close()
        if tag[2]:
            continue
        # An aside that is never closed ends at the next section.
        end = ends.get(i)
        if aside(i, name, tag[4], len(tags) if end is None else end):
            close()
            lines.append(_Line("", 0, innermost("article"), innermost("main")))
            skip_to = end if end is not None else next((j for j in range(i + 1, len(tags)) if names[j] in _SECTIONS), len(tags))
            link_from = -1
        elif name in around:
            around[name].append((i, len(tags) if end is None else end))
    if len(tags) > skip_to:
        parts.append(page[at:])
    close()
    return lines


def _weighed(lines: list[_Line]) -> tuple[list[_Line], np.ndarray]:
    """The lines without those of teasers and comments, and the weights of the rest."""
    held = Counter()
    for line in lines:
        held[line.article] += line.weight
    largest = max((n for article, n in held.items() if article >= 0), default=0)
    stories = {article for article, n in held.items() if article >= 0 and n >= held[-1] and n >= TEASER * largest}
    lines = [line for line in lines if line.article < 0 or line.article in stories]
    told = np.array([line.article >= 0 for line in lines], bool)
    free = np.array([line.weight for line in lines], float)
    if not stories:
        told = np.array([line.main >= 0 for line in lines], bool)
        if free[told].sum() < free[~told].sum():
            told[:] = False
    if not told.any():
        return lines, free
    return lines, np.where(told, [len(line.text) + LEAST * bool(line.text) for line in lines], 0.0)


def main_text(page: str) -> str:
    """The text between the first surge and the last dive of the page's line blocks."""
    lines, weights = _weighed(_lines(page))
    if not lines:
        return ""
    sums = np.convolve(np.pad(weights, WINDOW // 2), np.ones(WINDOW), "valid")
    high = np.flatnonzero((sums > min(SHARE * sums.max(initial=0), LEAST)) & (weights > 0))
    if not len(high):
        return ""
    return " ".join(line.text for line in lines[high[0] : high[-1] + 1] if line.text)


def extract_main_text(pages: DataFrame, markup: str = "html") -> DataFrame:
    """``pages`` with the column ``text`` in place of the markup."""
    kept = [c for c in pages.columns if c not in (markup, "text")]
    types = {field.name: field.dataType.simpleString() for field in pages.schema.fields}

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, markup):
            texts = [main_text(page) if page else "" for page in batch.column(markup).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    schema = ", ".join([*(f"`{c}` {types[c]}" for c in kept), "text string"])
    return pages.select(*[F.col(f"`{c}`") for c in (*kept, markup)]).mapInArrow(extracted, schema)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = corpus_table(spark, source, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
