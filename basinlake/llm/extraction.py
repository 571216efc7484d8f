"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks.  Each block has a cost for being called content and one for being
called boilerplate; blocks that follow each other or stand near in the document tree pay for being
labelled apart.  The labelling of least total cost is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.llm.common import read_table

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
                   r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
#: Tags that stay inside a block; all others end it.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside form button select menu dialog".split())
#: Words in class, id or role that mark menus, adverts and notices.
PART = re.compile(r"ads?|advert.*|breadcrumbs?|cookies?|consent|footer|menu|nav.*|newsletter|notice|popup|share|sharing|sidebar|social|subscribe")
#: Words that mark such parts too, but also stand on elements that hold the article.
LOOSE_PART = re.compile(r"banner|header|promo.*|related|sponsor.*|widget")
#: What may stand beside those words: "site-footer" and "cookie-bar" are page parts, "entry-header" is not.
PLACES = frozenset("bottom desktop fixed global left main mobile primary right secondary site sticky top".split())
SHAPES = frozenset("area bar block box button buttons container group holder icons inner links list modal outer overlay panel row section slot strip unit wrap "
                   "wrapper".split())
COMMENTS = frozenset("comment comments disqus".split())
#: Names with these words describe the page around an element: "has-sidebar", "comments-open".
STATES = frozenset("closed disabled enabled has hide is layout no open show with without".split())
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONTENT_TAGS = frozenset(("article", "main"))
NEIGHBOURS, RELATIVES, CERTAIN = 1.0, 0.5, 1000.0
#: What a boilerplate name weighs, and what an article inside the named element weighs against it.
NAME, ARTICLE = 4.0, 2.5
#: Smaller flows count as none.
LEAST = 1e-9


def page_part(names: str) -> str:
    """What the names of an element say: ``comments``, a page ``part``, perhaps one (``loose``), or nothing."""
    found = ""
    for name in names.split():
        words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
        if not words or STATES.intersection(words):
            continue
        if words[0] in COMMENTS or words[-1] in COMMENTS:
            return "comments"
        sure, loose = any(map(PART.fullmatch, words)), any(map(LOOSE_PART.fullmatch, words))
        beside = PLACES if "header" in words else PLACES | SHAPES
        if (sure or loose) and all(w in beside or PART.fullmatch(w) or LOOSE_PART.fullmatch(w) for w in words):
            found = "part" if sure or found == "part" else "loose"
    return found


class Element(NamedTuple):
    """An open element, with what holds for all text inside it."""

    tag: str = ""
    #: Numbers of the innermost element that is no inline one, and of the one around that.
    block: int = 0
    parent: int = 0
    linked: bool = False
    content: bool = False
    boilerplate: bool = False
    #: Number of the innermost element named as a page part, or 0, whether its name is sure, and whether an article lies inside it.
    named: int = 0
    sure: bool = False
    article_inside: bool = False


@dataclass
class Block:
    text: str
    linked: int
    within: Element


def blocks(html: str) -> list[Block]:
    """Text blocks in page order, with character references decoded and white space folded."""
    found: list[Block] = []
    stack = [Element()]
    opened: Counter = Counter()
    parts: list[str] = []
    linked = count = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(text, linked, stack[-1]))
        parts.clear()
        linked = 0

    for match in TOKEN.finditer(html):
        piece = html[at:match.start()]
        if piece:
            parts.append(piece)
            linked += len(piece) if stack[-1].linked else 0
        at = match.end()
        if not match[3]:
            continue
        tag = match[3].lower()
        if tag not in INLINE:
            close()
        if match[2]:
            while opened[tag]:
                last = stack.pop().tag
                opened[last] -= 1
                if last == tag:
                    break
        elif tag not in VOID and not match[4].rstrip().endswith("/"):
            if tag in ("p", "li", "dt", "dd", "option", "tr", "td", "th") and stack[-1].tag == tag:
                stack.pop()
                opened[tag] -= 1
            count += 1
            opened[tag] += 1
            stack.append(_inside(stack[-1], tag, match[4], count))
    parts.append(html[at:])
    close()
    return found


def _inside(around: Element, tag: str, attributes: str, number: int) -> Element:
    """The element that ``tag`` opens inside another."""
    names = " ".join(next(filter(None, m), "") for m in NAMED.findall(attributes))
    part = page_part(names) if names and tag not in ("html", "body", *CONTENT_TAGS) else ""
    new = around._replace(tag=tag, linked=around.linked or tag == "a", content=around.content or tag in CONTENT_TAGS,
                          boilerplate=around.boilerplate or part == "comments" or (tag in BOILERPLATE_TAGS and not (tag == "header" and around.content)),
                          article_inside=around.article_inside or tag in CONTENT_TAGS)
    if tag not in INLINE:
        new = new._replace(block=number, parent=around.block)
    return new._replace(named=number, sure=part == "part", article_inside=False) if part in ("part", "loose") else new


def costs(block: Block, share: float = 0.0) -> tuple[float, float]:
    """What it costs to call the block boilerplate, and to call it content.

    ``share`` is the part of the page's text that stands in the block's named element.  Where the name is not sure, or
    an article lies inside, it counts less the more of the page beyond half it covers: such an element is no mere page part.
    """
    within = block.within
    if within.boilerplate:
        return 0.0, CERTAIN
    if within.content and not within.named:
        return CERTAIN, 0.0
    words, links = len(block.text.split()), min(1.0, block.linked / len(block.text))
    sentence = block.text[-1] in ".!?:;\"'»”…"
    name = 0.0 if not within.named else NAME if within.sure and not within.article_inside else NAME * min(1.0, 2 - 2 * share)
    article = ARTICLE if within.named and within.article_inside else 0.0
    return 0.2 + min(3.0, words / 10) * (1 - links) + 0.8 * sentence + article, 1.2 + 3 * links + name


def minimum_cut(keep: list[float], drop: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for nodes on the source's side of a minimum cut.

    ``keep`` are the capacities from the source, ``drop`` those to the sink.  Each node sends what the source offers
    it beyond its own way to the sink along shortest paths to nodes whose way is still free.  When none can be reached
    any more, all that it reaches lies on the source's side for good and is not searched again.
    """
    room: list[dict[int, float]] = [{} for _ in keep]
    for a, b, size in edges:
        room[a][b] = room[a].get(b, 0.0) + size
        room[b][a] = room[b].get(a, 0.0) + size
    over = [k - d for k, d in zip(keep, drop, strict=True)]
    kept = [False] * len(keep)
    for start in range(len(keep)):
        while over[start] > LEAST and not kept[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                for b, size in room[a].items():
                    if size > LEAST and b not in came and not kept[b]:
                        came[b] = a
                        queue.append(b)
                        if over[b] < -LEAST:
                            end = b
                            break
            if end is None:
                for a in came:
                    kept[a] = True
                break
            path, b = [], end
            while b != start:
                path.append((came[b], b))
                b = came[b]
            flow = min(over[start], -over[end], *(room[a][b] for a, b in path))
            over[start] -= flow
            over[end] += flow
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
    return kept


def main_text(html: str | None) -> str:
    """The content blocks of the whole page joined by spaces; empty for null, empty and text-free pages."""
    found = blocks(html) if isinstance(html, str) else []
    if not found:
        return ""
    sizes: Counter = Counter()
    for block in found:
        sizes[block.within.named] += len(block.text)
    total = sizes.total()
    prices = [costs(b, sizes[b.within.named] / total) for b in found]
    edges, last = [], {}
    for i, block in enumerate(found):
        within = block.within
        if within.boilerplate:  # a menu or advert between paragraphs says nothing about them, nor does a named element
            continue
        if i and not found[i - 1].within.boilerplate and found[i - 1].within.named == within.named:
            edges.append((i - 1, i, NEIGHBOURS))
        siblings = within.parent, within.named
        if siblings in last:
            edges.append((last[siblings], i, RELATIVES))
        last[siblings] = i
    kept = minimum_cut([p[0] for p in prices], [p[1] for p in prices], edges)
    return " ".join(b.text for b, k in zip(found, kept, strict=True) if k)


def extract_text(pages: DataFrame) -> DataFrame:
    """All rows and columns of ``pages`` with the main text of ``html`` as ``main_text``."""
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html], dtype="object")

    return pages.withColumn("main_text", extract(F.col("html")))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract_text(read_table(spark, source_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
