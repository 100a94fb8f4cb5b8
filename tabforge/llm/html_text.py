"""Main text of web pages from flat text blocks.

A page becomes a flat list of blocks, each with its word count, its share of words inside links
and the kind of region it stands in. A small decision tree, trained on the labelled table below,
looks at a block and its two neighbours and says whether it belongs to the article.

Regions named like sidebars, notices or comments are no article, unless the page has no article
text outside them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.tables import read_table, text_of

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|iframe|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.DOTALL | re.IGNORECASE)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label "
                   "mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Regions that never hold the article, by tag, and ones that seldom do, by class, id or role.
OTHER_TAGS = frozenset("nav footer aside form head button select dialog menu".split())
OTHER_NAMES = frozenset(
    "ad ads advert advert-box advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header menu modal nav navbar navigation newsletter notice popup promo "
    "related respond share sharing sidebar social sponsor sponsored subscribe toolbar "
    "comment-body comment-list comment-respond comments-area cookie-banner cookie-notice "
    "main-navigation nav-menu post-navigation related-posts share-buttons site-footer site-header "
    "social-links widget-area".split())
REGIONS = frozenset("div section ul ol table header article main p dl figure body".split()) | OTHER_TAGS

UNKNOWN, ARTICLE, OTHER = 0, 1, 2
# So many words outside links, in no marked region, are taken for an article.
ARTICLE_WORDS = 25

# Labelled blocks: region, then words and link share of the block, the one before and the one
# after, then 1 for article text. Regions: 0 unknown, 1 article, 2 other.
LABELLED_BLOCKS = np.array([
    (1, 60, 0.0, 8, 0.0, 45, 0.0, 1), (1, 1, 0.0, 80, 0.0, 1, 0.0, 1),
    (1, 8, 0.0, 6, 1.0, 60, 0.0, 1), (1, 3, 0.0, 0, 0.0, 0, 0.0, 1),
    (1, 4, 1.0, 30, 0.0, 25, 0.1, 1), (1, 200, 0.1, 1, 0.0, 9, 0.0, 1),
    (1, 3, 0.0, 1, 1.0, 5, 0.0, 1), (1, 1, 0.0, 2, 1.0, 2, 1.0, 1),
    (1, 1, 1.0, 1, 1.0, 1, 1.0, 1), (1, 2, 1.0, 1, 0.0, 3, 0.9, 1),
    (1, 5, 0.6, 4, 1.0, 0, 0.0, 1), (1, 25, 0.9, 3, 1.0, 12, 0.8, 1),
    (2, 1, 1.0, 1, 1.0, 1, 1.0, 0), (2, 14, 0.0, 1, 1.0, 9, 0.0, 0),
    (2, 70, 0.0, 60, 0.0, 50, 0.0, 0), (2, 9, 0.0, 120, 0.0, 0, 0.0, 0),
    (2, 30, 0.2, 6, 1.0, 40, 0.0, 0), (2, 2, 0.0, 0, 0.0, 0, 0.0, 0),
    (0, 55, 0.0, 7, 0.0, 62, 0.0, 1), (0, 34, 0.05, 40, 0.0, 3, 1.0, 1),
    (0, 90, 0.1, 2, 1.0, 2, 1.0, 1), (0, 18, 0.0, 70, 0.0, 44, 0.0, 1),
    (0, 5, 0.0, 60, 0.0, 75, 0.0, 1), (0, 7, 0.0, 3, 1.0, 58, 0.0, 1),
    (0, 2, 1.0, 2, 1.0, 2, 1.0, 0), (0, 4, 1.0, 50, 0.0, 3, 1.0, 0),
    (0, 3, 0.0, 2, 1.0, 4, 1.0, 0), (0, 6, 0.0, 3, 1.0, 0, 0.0, 0),
    (0, 25, 0.9, 4, 1.0, 12, 0.8, 0), (0, 5, 0.0, 4, 0.0, 3, 0.5, 0),
    (0, 12, 0.7, 45, 0.0, 50, 0.0, 0), (0, 20, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 2, 0.0, 0, 0.0, 60, 0.0, 1), (0, 2, 0.0, 0, 0.0, 3, 0.0, 1),
    (0, 3, 0.0, 4, 0.0, 5, 0.0, 1), (0, 4, 0.0, 3, 0.0, 0, 0.0, 1),
    (0, 2, 0.0, 1, 1.0, 45, 0.0, 1), (0, 2, 0.0, 40, 0.0, 0, 0.0, 1),
    (0, 3, 0.0, 2, 0.0, 2, 0.0, 1), (0, 2, 0.0, 0, 0.0, 0, 0.0, 1),
])


@dataclass
class Region:
    """An open element: its kind, whether its name speaks against it, and what it stands in."""

    tag: str
    kind: int
    named: bool
    around: Region | None


@dataclass
class Block:
    """One block of text: its words, how many of them stand in links, and its region."""

    text: str
    words: int
    linked: int
    region: int


def split_blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page in order.

    Inline tags don't end a block, nor does a line break tag, which counts as white space.
    Character references are decoded and white space becomes single spaces.
    """
    blocks: list[Block] = []
    parts: list[str] = []
    regions: list[Region] = []
    places: list[Region | None] = []
    linked, in_link, done = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, text.count(" ") + 1, linked, UNKNOWN))
            places.append(regions[-1] if regions else None)
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text.split()) if in_link else 0

    for match in _TOKEN.finditer(page):
        add(page[done:match.start()])
        done = match.end()
        if not match[3]:
            continue
        tag, ending = match[3].lower(), bool(match[2])
        if tag == "a":
            in_link = not ending
        elif tag == "br":
            parts.append(" ")
        if tag in INLINE:
            continue
        close()
        if tag not in REGIONS or tag == "p":
            continue
        if not ending:
            regions.append(_open_region(tag, match[4], regions[-1] if regions else None))
        elif any(tag == region.tag for region in regions):
            while regions.pop().tag != tag:
                pass
    add(page[done:])
    close()
    _judge_regions(blocks, places)
    return blocks


def _open_region(tag: str, attributes: str, around: Region | None) -> Region:
    """The region that a tag opens: other regions stay so inside, articles until one opens.

    An article's own name counts only inside another article, where it may be a comment.
    """
    kind = around.kind if around else UNKNOWN
    if kind == OTHER or tag in OTHER_TAGS or tag == "header" and kind != ARTICLE:
        return Region(tag, OTHER, False, around)
    names = " ".join(filter(None, (name for found in _NAME.findall(attributes or "")
                                   for name in found)))
    named = not OTHER_NAMES.isdisjoint(names.lower().split())
    if tag in ("article", "main"):
        return Region(tag, ARTICLE, named and kind == ARTICLE, around)
    return Region(tag, kind, named and tag != "body", around)


def _judge_regions(blocks: list[Block], places: list[Region | None]) -> None:
    """Set the region of every block.

    While there is no article text outside named regions, the outermost one with the most text is
    taken for the article's own and its name is forgotten.
    """
    while True:
        outside, inside = {UNKNOWN: 0, ARTICLE: 0, OTHER: 0}, {}
        for block, place in zip(blocks, places):
            block.region, named, around = place.kind if place else UNKNOWN, None, place
            while around and block.region != OTHER:
                named, around = around if around.named else named, around.around
            words = block.words - min(block.linked, block.words)
            if named:
                block.region = OTHER
                region, total = inside.get(id(named), (named, 0))
                inside[id(named)] = region, total + words
            else:
                outside[block.region] += words
        region, words = max(inside.values(), key=lambda one: one[1], default=(None, 0))
        if not words or outside[ARTICLE] or outside[UNKNOWN] >= ARTICLE_WORDS:
            return
        region.named = False


def describe_blocks(blocks: list[Block]) -> np.ndarray:
    """Region, words and link share of each block, then words and link share of the one before
    and the one after (zero at the ends)."""
    own = np.array([(b.words, min(b.linked / b.words, 1)) for b in blocks])
    edge = np.zeros((1, 2))
    return np.hstack([np.array([[b.region] for b in blocks]), own,
                      np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


def grow_tree(rows: np.ndarray, labels: np.ndarray):
    """A decision tree by Gini impurity: ``(feature, cut, below, above)`` or a leaf's label."""
    if len(set(labels)) == 1:
        return int(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] < cut
            impurity = sum(part.size * part.mean() * (1 - part.mean())
                           for part in (labels[below], labels[~below]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, cut, below
    if best is None:
        return int(labels.mean() >= 0.5)
    _, feature, cut, below = best
    return feature, cut, grow_tree(rows[below], labels[below]), grow_tree(rows[~below],
                                                                          labels[~below])


def classify(tree, rows: np.ndarray) -> np.ndarray:
    """The tree's label for every row."""
    if not isinstance(tree, tuple):
        return np.full(len(rows), bool(tree))
    feature, cut, low, high = tree
    below, found = rows[:, feature] < cut, np.zeros(len(rows), bool)
    found[below], found[~below] = classify(low, rows[below]), classify(high, rows[~below])
    return found


@lru_cache(maxsize=1)
def block_tree():
    """The tree trained on the labelled table."""
    return grow_tree(LABELLED_BLOCKS[:, :-1], LABELLED_BLOCKS[:, -1])


def main_text(page: str | None) -> str:
    """The article of one page, its blocks joined by line breaks; empty if there is none."""
    blocks = split_blocks(page or "")
    if not blocks:
        return ""
    kept = classify(block_tree(), describe_blocks(blocks))
    return "\n".join(block.text for block, keep in zip(blocks, kept) if keep)


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract_main_text(page: Column) -> Column:
    """The article text of an HTML column; null and empty pages give the empty text."""
    return F.arrow_udf(_main_texts, "string")(page)


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html") -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``."""
    return pages.select(
        F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
        extract_main_text(text_of(html_column)).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of the pages of a folder of tables."""
    return extract_pages(read_table(spark, data_dir, "pages"))
