"""Main text of web pages: flat text blocks, classified by a small decision tree."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|button|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
# Tags inside a line of text; every other tag ends a block.
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn del em font i ins kbd mark q s samp small span strong sub sup "
                    "time tt u var wbr img".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Containers that frame the page by their tag or role attribute, and words of a class or id that hint at it.
_FRAME_TAGS = frozenset("nav footer header aside form menu dialog head".split())
_MAIN_TAGS = frozenset("article main".split())
_FRAME_WORDS = frozenset(
    "ad ads advert advertisement banner sponsor sponsored promo cookie cookies consent notice popup modal newsletter "
    "subscribe signup login nav navigation navbar menu breadcrumb breadcrumbs sidebar widget footer header masthead "
    "comment comments reply replies disqus share sharing social related recommended toolbar pagination pager".split())
# Words of a class or id that settle it: adverts, notices, reader comments, sign-ups, side bars and menus.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo cookie cookies consent gdpr notice notices "
    "popup modal newsletter subscribe signup login comment comments reply replies disqus sidebar menu navbar breadcrumb "
    "breadcrumbs".split())
# Words of a state (``has-comments``, ``ad-free``), which say nothing about what a container holds.
_STATE_WORDS = frozenset("no not has with without free open closed enabled disabled allowed accepted".split())
# Words that add no subject to a heading: "Leave a reply", "Reader comments".
_PLAIN_WORDS = frozenset(
    "a an the to of from our your my us all add leave write post posts join latest new reader readers user users visitor "
    "visitors section list box area block form wrapper container content policy settings".split())
# A heading that repeats a name is short; an unclosed one is not searched to the end of the page.
_OWN_HEADING = re.compile(
    r"\s*(?:<(?:header|hgroup|div)\b[^<>]*>\s*)*<(h[1-6])\b[^<>]*>(.{0,1000}?)</\1\s*>", re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An article has a header of its own, which holds its title.
_TITLE_WORDS = frozenset("header masthead".split())

# Labelled blocks: words, link density, words and link density of the block before, the same of the
# block after, a heading, inside a container named like a frame, inside a framing container, inside an
# article, and whether the block is main text.
LABELLED_BLOCKS = [
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 1, 0, 0), (2, 1.0, 0, 0.0, 2, 1.0, 0, 0, 1, 0, 0),
    (9, 0.0, 1, 1.0, 12, 0.0, 0, 0, 1, 0, 0), (40, 0.0, 3, 1.0, 80, 0.0, 0, 0, 1, 0, 0),
    (12, 0.1, 90, 0.0, 0, 0.0, 0, 0, 1, 0, 0), (25, 0.0, 60, 0.0, 30, 0.0, 0, 0, 1, 1, 0),
    (6, 1.0, 50, 0.0, 70, 0.0, 0, 0, 1, 1, 0), (90, 0.0, 50, 0.0, 10, 0.0, 0, 0, 1, 1, 0),
    (120, 0.0, 4, 0.0, 60, 0.0, 0, 0, 1, 0, 0), (1, 0.0, 40, 0.0, 60, 0.0, 0, 0, 0, 1, 1),
    (3, 0.0, 10, 0.0, 2, 0.0, 0, 0, 0, 1, 1), (12, 0.0, 9, 0.0, 80, 0.0, 0, 0, 0, 1, 1),
    (80, 0.0, 12, 0.0, 60, 0.0, 0, 0, 0, 1, 1), (200, 0.1, 80, 0.0, 12, 0.0, 0, 0, 0, 1, 1),
    (30, 0.4, 60, 0.0, 40, 0.0, 0, 0, 0, 1, 1), (5, 1.0, 3, 1.0, 4, 1.0, 0, 0, 0, 1, 1),
    (9, 0.8, 60, 0.0, 3, 1.0, 0, 0, 0, 1, 1), (12, 0.0, 2, 1.0, 5, 0.9, 0, 0, 0, 1, 1),
    (2, 0.5, 4, 1.0, 2, 1.0, 0, 0, 0, 1, 1), (70, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0, 1, 1),
    (6, 0.9, 0, 0.0, 3, 1.0, 0, 0, 0, 1, 1), (4, 1.0, 70, 0.0, 50, 0.0, 0, 0, 0, 1, 1),
    (2, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0, 1, 1), (60, 0.0, 50, 0.0, 40, 0.0, 0, 0, 0, 0, 1),
    (35, 0.1, 8, 0.0, 70, 0.0, 0, 0, 0, 0, 1), (90, 0.2, 60, 0.0, 3, 1.0, 0, 0, 0, 0, 1),
    (8, 0.0, 45, 0.0, 60, 0.0, 0, 0, 0, 0, 1), (7, 0.0, 2, 1.0, 70, 0.0, 0, 0, 0, 0, 1),
    (14, 0.0, 60, 0.0, 3, 1.0, 0, 0, 0, 0, 1), (3, 1.0, 3, 1.0, 3, 1.0, 0, 0, 0, 0, 0),
    (8, 0.9, 2, 1.0, 4, 1.0, 0, 0, 0, 0, 0), (20, 0.8, 5, 1.0, 6, 0.9, 0, 0, 0, 0, 0),
    (4, 0.0, 3, 1.0, 3, 1.0, 0, 0, 0, 0, 0), (6, 0.0, 4, 0.0, 2, 1.0, 0, 0, 0, 0, 0),
    (5, 0.0, 2, 1.0, 0, 0.0, 0, 0, 0, 0, 0), (40, 0.7, 10, 0.9, 8, 0.8, 0, 0, 0, 0, 0),
    (300, 0.2, 7, 0.0, 14, 0.0, 0, 0, 0, 0, 1), (14, 0.8, 0, 0.0, 14, 0.0, 0, 0, 0, 0, 0),
    (120, 1.0, 2, 1.0, 90, 1.0, 0, 0, 0, 0, 0), (300, 0.2, 2, 1.0, 90, 1.0, 0, 0, 0, 0, 1),
    (2, 0.0, 3, 0.0, 200, 0.1, 0, 0, 0, 0, 1), (5, 0.0, 14, 0.0, 200, 0.1, 0, 0, 0, 0, 1),
    (5, 0.0, 90, 1.0, 90, 1.0, 0, 0, 0, 0, 0), (5, 0.0, 45, 0.0, 2, 1.0, 0, 0, 0, 0, 1),
    (5, 0.0, 3, 0.0, 8, 1.0, 0, 0, 0, 1, 1), (2, 0.0, 3, 0.0, 30, 0.9, 0, 0, 0, 0, 0),
    (2, 0.0, 7, 0.0, 90, 1.0, 0, 0, 0, 0, 1), (5, 0.0, 0, 0.0, 14, 0.0, 0, 0, 0, 0, 1),
    (5, 0.0, 0, 0.0, 30, 0.9, 0, 0, 0, 0, 0), (2, 0.0, 30, 0.9, 200, 0.1, 0, 0, 0, 0, 1),
    (5, 0.0, 3, 0.0, 0, 0.0, 0, 0, 0, 0, 0), (120, 1.0, 200, 0.1, 7, 0.0, 0, 0, 0, 0, 0),
    (2, 0.0, 200, 0.1, 2, 1.0, 0, 0, 0, 0, 1), (35, 0.1, 2, 1.0, 45, 0.0, 0, 0, 0, 0, 1),
    (2, 0.0, 30, 0.9, 0, 0.0, 0, 0, 0, 0, 0), (2, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0, 0, 0),
    (14, 0.0, 0, 0.0, 2, 1.0, 0, 0, 0, 0, 1), (80, 0.0, 7, 0.0, 0, 0.0, 0, 0, 0, 0, 1),
    (2, 0.0, 90, 1.0, 45, 0.0, 0, 0, 0, 0, 1), (2, 0.0, 8, 1.0, 7, 0.0, 0, 0, 0, 0, 1),
    (5, 0.0, 2, 1.0, 7, 0.0, 0, 0, 0, 0, 1), (2, 0.0, 200, 0.1, 0, 0.0, 0, 0, 0, 0, 1),
    (2, 0.0, 8, 1.0, 90, 1.0, 0, 0, 0, 0, 0), (14, 0.0, 0, 0.0, 45, 0.0, 0, 1, 0, 0, 0),
    (14, 0.8, 7, 0.0, 14, 0.0, 1, 1, 0, 1, 0), (14, 0.0, 30, 0.9, 45, 0.0, 1, 0, 0, 1, 1),
    (2, 0.0, 8, 1.0, 200, 0.1, 0, 1, 0, 0, 0), (5, 0.0, 90, 1.0, 7, 0.0, 1, 0, 0, 0, 1),
    (35, 0.1, 3, 0.0, 2, 1.0, 0, 1, 0, 1, 1), (3, 1.0, 8, 1.0, 45, 0.0, 0, 1, 0, 1, 0),
    (35, 0.1, 14, 0.0, 3, 0.0, 0, 1, 0, 0, 0), (5, 0.0, 8, 1.0, 200, 0.1, 0, 1, 0, 1, 0),
    (5, 0.0, 7, 0.0, 0, 0.0, 1, 1, 0, 0, 0), (8, 1.0, 0, 0.0, 30, 0.9, 1, 1, 0, 0, 0),
    (2, 0.0, 3, 0.0, 90, 1.0, 0, 1, 0, 0, 0), (80, 0.0, 90, 1.0, 0, 0.0, 0, 1, 0, 1, 1),
    (14, 0.0, 30, 0.9, 8, 1.0, 1, 1, 0, 1, 1), (3, 1.0, 90, 1.0, 7, 0.0, 1, 1, 0, 0, 0),
    (14, 0.0, 8, 1.0, 45, 0.0, 1, 1, 0, 1, 1), (5, 0.0, 2, 1.0, 45, 0.0, 1, 1, 0, 1, 1),
    (8, 0.0, 200, 0.1, 7, 0.0, 1, 1, 0, 1, 0), (8, 0.0, 0, 0.0, 3, 0.0, 1, 1, 0, 0, 0),
    (5, 0.0, 30, 0.9, 14, 0.0, 1, 1, 0, 1, 1), (300, 0.2, 90, 1.0, 200, 0.1, 0, 1, 0, 1, 1),
    (14, 0.0, 200, 0.1, 45, 0.0, 1, 1, 0, 1, 1), (5, 0.0, 3, 0.0, 90, 1.0, 1, 1, 0, 1, 0),
    (5, 0.0, 30, 0.9, 30, 0.9, 0, 1, 0, 1, 0), (14, 0.0, 7, 0.0, 90, 1.0, 0, 1, 0, 0, 0),
    (8, 0.0, 8, 1.0, 14, 0.0, 1, 1, 0, 1, 1), (5, 0.0, 200, 0.1, 200, 0.1, 1, 1, 0, 1, 1),
]


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    heading: bool
    named: bool
    framed: bool
    article: bool


def _words(text: str) -> set[str]:
    """Lower-cased words of a name or heading; ``commentList`` has two."""
    return {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", text)}


def _set_aside(attributes: str, page: str, at: int) -> bool:
    """Whether the class or id of a container that opens before ``at`` names an advert, a notice or comments.

    A name that repeats the section's own heading, such as ``modal-verbs``, is
    about the subject of the text, unless the heading has no other subject.
    """
    names = [_words(n) for kind, *value in _ATTRIBUTE.findall(attributes) if kind.lower() != "role"
             for n in "".join(value).split()]
    names = [n for n in names if n & _ASIDE_WORDS and not n & _STATE_WORDS]
    if not names:
        return False
    own = _OWN_HEADING.match(page, at)
    heading = _words(re.sub(r"<[^>]*>", " ", own[2])) if own else set()
    return any(not n <= heading or n <= _FRAME_WORDS | _ASIDE_WORDS | _PLAIN_WORDS for n in names)


def _role(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool, bool]:
    """Whether a container is named like a frame, whether it is one, and whether it holds the article."""
    if tag in ("body", "html", *_MAIN_TAGS, *_HEADINGS):
        return False, False, tag in _MAIN_TAGS
    names, roles = set(), set()
    for kind, *value in _ATTRIBUTE.findall(attributes):
        (roles if kind.lower() == "role" else names).update(re.split(r"[^a-z]+", "".join(value).lower()))
    named = bool(names & (_FRAME_WORDS - _TITLE_WORDS if in_article else _FRAME_WORDS))
    return named, tag in _FRAME_TAGS and not (tag == "header" and in_article) or bool(roles & _FRAME_WORDS), False


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, with white space and character references resolved."""
    found: list[Block] = []
    parts: list[tuple[str, bool]] = []
    open_tags: list[tuple[str, bool, bool, bool]] = []
    links = 0
    aside = False  # in a paragraph that is an advert or a notice

    def close() -> None:
        text = " ".join(html.unescape("".join(p for p, _ in parts)).split())
        if text:
            linked = sum(len(p.split()) for p, in_link in parts if in_link)
            words = len(text.split())
            tag, *roles = open_tags[-1] if open_tags else ("", False, False, False)
            named, framed, article = roles
            found.append(Block(text, words, min(1.0, linked / words), tag in _HEADINGS, named, framed or aside, article))
        parts.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append((page[at : token.start()], links > 0))
        at = token.end()
        if token[3] is None:
            continue
        tag, closing = token[3].lower(), bool(token[2])
        if tag == "a":
            links = 0 if closing else 1
        if tag in _INLINE:
            continue
        close()
        if tag in _VOID:
            continue
        aside = tag == "p" and not closing and _set_aside(token[4], page, at)
        if tag == "p":
            continue
        if not closing:
            named, framed, article = open_tags[-1][1:] if open_tags else (False, False, False)
            naming, framing, main = _role(tag, token[4], article)
            if tag not in ("body", "html", *_MAIN_TAGS, *_HEADINGS):
                framing = framing or _set_aside(token[4], page, at)
            open_tags.append((tag, named or naming, framed or framing, article or main))
        else:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
                links = 0
    if at < len(page):
        parts.append((page[at:], links > 0))
    close()
    return found


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """Decision tree with the split of least Gini impurity at every node: ``(feature, limit, below, above)``."""
    if len(set(labels.tolist())) < 2:
        return bool(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            below = rows[:, feature] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[below], labels[~below]))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, feature, limit, below)
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, limit, below = best
    return feature, limit, grow(rows[below], labels[below]), grow(rows[~below], labels[~below])


@lru_cache(maxsize=1)
def block_tree() -> tuple | bool:
    table = np.array(LABELLED_BLOCKS, float)
    return grow(table[:, :-1], table[:, -1])


def main_text(page: str | None) -> str:
    """Main blocks of a page joined by spaces; empty for a null page or one without main text."""
    found = blocks(page or "")
    edge = Block("", 0, 0.0, False, False, False, False)
    kept = []
    for before, block, after in zip([edge, *found], found, [*found[1:], edge], strict=False):
        row = (block.words, block.link_density, before.words, before.link_density, after.words, after.link_density,
               block.heading, block.named, block.framed, block.article)
        node = block_tree()
        while isinstance(node, tuple):
            feature, limit, below, above = node
            node = below if row[feature] <= limit else above
        if node and not block.framed:
            kept.append(block.text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` to ``pages(html, ...)``; columns of these names are replaced."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype(object)

    kept = [c for c in pages.columns if c not in ("text", "n_chars")]
    return pages.select(*kept, extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
