"""The main text of web pages, by two passes of block rules.

A page is cut into blocks at block-level tags.  Blocks inside navigation,
footers, forms and the like are dropped.  The first pass labels the others by
their length and their shares of stop words and link text; short blocks that
stay undecided take the label of their nearest decided neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickerlens.llm.tables import table

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der die ein eine für im in ist mit nicht sich und von zu "
    "au avec dans de des du en est et la le les par pas pour que sur un une "
    "al con de del el en es la las los no para por que se su un una y".split()
)
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of the same kind begins.
OPEN_ENDED = frozenset("p li dt dd tr td th option".split())
BOILERPLATE = frozenset("head nav header footer aside form menu dialog button select template".split())
_NAME = (
    r"(?:ads?|advert[a-z]*|banner|promo[a-z]*|sponsor[a-z]*|sidebar|menu|nav[a-z]*|breadcrumbs?|header|footer|cookies?|consent|notice"
    r"|popup|modal|comments?|disqus|respond|responses?|replies|share|social|related|newsletter|subscribe|login|search)"
)
#: Whole class names made of boilerplate words: "site-header" and "related-posts", but not "post-header" or "has-sidebar".
NAMED = re.compile(
    rf"(?:(?:site|global|top|bottom|left|right|primary|secondary|(?:main|page)(?!.header))[_-])?{_NAME}"
    rf"(?:[_-]+(?:{_NAME}|bar|box|list|links?|items?|area|section|wrapper|container|widget|block|form|buttons?|icons?|posts?|articles?|slot|unit|[0-9]+))*",
    re.I,
)
#: A comment, an element without text, a declaration, or a tag with its name and attributes.  A quote opens a value only
#: after an equals sign, and what is never closed reaches to the end of the page, so no part of a page is read twice.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|textarea|svg|iframe)\b[^>]*+(?:>.*?(?:</\1\s*>|\Z)|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)",
    re.S | re.I,
)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WHITE = re.compile(r"\s+")

LONG, SHORT = 200, 80
STOP_HIGH, STOP_LOW = 0.25, 0.12
LINKS_HIGH = 0.4


@dataclass
class Block:
    text: str
    linked: int
    inside: bool = False  # in an article element
    named: frozenset[int] = frozenset()  # elements with a boilerplate name around it
    main: bool | None = None  # None: not decided

    @property
    def unlinked(self) -> int:
        return len(self.text) - self.linked


def _without_named(blocks: list[Block], landmarks: list[frozenset[int]]) -> list[Block]:
    """``blocks`` less those in elements with a boilerplate name.

    The name of an element that holds the article says nothing: one around all
    ``landmarks`` and most of the page's text.
    """
    holders = frozenset.intersection(*landmarks) if landmarks else frozenset()
    total = sum(b.unlinked for b in blocks)
    holders = {e for e in holders if 2 * sum(b.unlinked for b in blocks if e in b.named) > total}
    return [b for b in blocks if b.named <= holders]


def blocks_of(page: str) -> list[Block]:
    """Text blocks in page order, without those inside boilerplate elements."""
    found: list[Block] = []
    text: list[str] = []
    links = linked = dropped = at = 0
    opened: list[tuple[str, bool, frozenset[int]]] = []
    around = Counter()  # open elements by name
    articles: list[frozenset[int]] = []
    titles: list[frozenset[int]] = []

    def named() -> frozenset[int]:
        return opened[-1][2] if opened else frozenset()

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not dropped:
            piece = html.unescape(piece)
            text.append(piece)
            linked += len(piece.strip()) if links else 0

    def close() -> None:
        nonlocal linked
        if joined := WHITE.sub(" ", "".join(text)).strip():
            found.append(Block(joined, linked, around["article"] > 0, named()))
        text.clear()
        linked = 0

    def pop(count: int) -> None:
        nonlocal dropped
        for _ in range(count):
            name, boiler, _ = opened.pop()
            dropped -= boiler
            around[name] -= 1

    for tag in TAG.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if tag[2] else 1
        if name in INLINE:
            if name == "br":
                add(" ")
            continue
        close()
        if tag[2]:
            if around[name]:
                pop(next(i for i, (other, *_) in enumerate(reversed(opened), 1) if other == name))
        elif name not in VOID:
            if name in OPEN_ENDED and opened and opened[-1][0] == name:
                pop(1)
            marks = " ".join(a or b or c for a, b, c in MARKS.findall(tag[4]))
            inside = around["article"] + around["main"] > 0
            boiler = name in BOILERPLATE and not (name == "header" and inside)
            names = {m.lower() for m in marks.split() if NAMED.fullmatch(m)} - ({"header"} if inside else set())
            marked = named()
            if names and name not in ("html", "body", "article", "main"):
                marked |= {tag.start()}
            opened.append((name, boiler, marked))
            around[name] += 1
            dropped += boiler
            if not dropped and name in ("article", "main"):
                articles.append(marked)
            elif not dropped and name == "h1":
                titles.append(marked)
    add(page[at:])
    close()
    return _without_named(found, articles or titles)


def _first_pass(block: Block) -> bool | None:
    words = block.text.lower().split()
    stops = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
    if block.linked > LINKS_HIGH * len(block.text):
        return None if block.inside else False  # an article can list links; its neighbours decide
    if len(block.text) >= SHORT and stops >= STOP_HIGH or len(block.text) >= LONG and stops >= STOP_LOW:
        return True
    return None


def main_text(page: str | None) -> str:
    """Main blocks joined by line breaks; empty for a page without any.

    An undecided block is main if its nearest decided neighbour on either side
    is, or if nothing on the page could be decided.  If undecided blocks hold
    most of the page's unlinked text, they are the article, in a language
    without known stop words or in short paragraphs, and all of them are main.
    """
    blocks = blocks_of(page or "")
    for block in blocks:
        block.main = _first_pass(block)
    undecided = sum(b.unlinked for b in blocks if b.main is None)
    bulk = 2 * undecided > sum(b.unlinked for b in blocks)
    before, after = [], []
    for seen, order in ((before, blocks), (after, blocks[::-1])):
        last = None
        for block in order:
            last = block.main if block.main is not None else last
            seen.append(last)
    kept = []
    for block, left, right in zip(blocks, before, reversed(after)):
        if block.main or block.main is None and (bulk or left or right or left is right is None):
            kept.append(block.text)
    return "\n".join(kept)


@F.pandas_udf(StringType())
def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield batch.map(main_text, na_action=None).astype(object)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``; NULL and empty pages have an empty text."""
    return pages.withColumn("text", extracted("html"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract_text(table(spark, root, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
