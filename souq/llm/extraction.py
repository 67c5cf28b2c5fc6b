"""Main text of web pages by the maximum-scoring contiguous region.

A page is read as a row of words and tags.  Words score positive and tags
negative; how strongly depends on the element they stand in, with weights
learned from pages whose own markup labels the article.  One linear scan finds
the contiguous region of highest total score, from which blocks of menus,
notices, adverts, forms and comments are left out.  Where a class, id or role
alone says that text stands beside the article, its words still count a little:
an element that outweighs the rest of the page is a wrapper of the article.  The
region then grows to the ends of the element that it fills, so that short blocks
at its edges aren't lost.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tags, comments and declarations.  As in browsers, only a quote that starts an attribute's value may hide a ">".
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|</?[a-zA-Z][^\s/>]*+(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*)?)*+(?:>|\Z)", re.S)
_NAME = re.compile(r"</?([a-zA-Z][^\s>/]*)")
_ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_ROLE_WORD = re.compile(r"[a-z]+")
_SPACES = re.compile(r"\s+")

# Elements whose content is never text of the page.
_RAW = frozenset("script style noscript template textarea title svg iframe object canvas".split())
# Elements that a slash at the end of their start tag closes.
_FOREIGN = frozenset(("svg", "math"))
# Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on within a line; all others start a new block.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()) | frozenset(
    "math annotation merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
# Elements beside the article, and words in class, id or role that say so.
_ASIDE = frozenset("nav footer header aside form menu button select dialog head".split())
_ASIDE_ROLES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header menu "
    "nav navbar navigation newsletter notice popup promo related reply replies respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
_ARTICLE = frozenset(("article", "main"))
# Elements that running text is full of; they cost little where no page says otherwise.
_PROSE = _INLINE | frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption".split())
_MAX_WEIGHT = 6.0
# Elements open in a page's body: html and body.
_BODY_DEPTH = 2
# Weight of words that only a class, id or role sets beside the article, when they compete with the rest.
_MARKED_WEIGHT = 0.25


def _tokens(page: str) -> Iterable[tuple[str, str, str]]:
    """``(kind, name, content)`` in page order: kind ``text``, ``start`` or ``end``; raw elements are skipped."""
    at = 0
    while at < len(page):
        tag = _TOKEN.search(page, at)
        if tag is None:
            yield "text", "", page[at:]
            return
        if tag.start() > at:
            yield "text", "", page[at : tag.start()]
        at = tag.end()
        named = _NAME.match(tag.group())
        if not named:
            continue
        name = named.group(1).lower()
        if tag.group()[1] == "/":
            yield "end", name, ""
        elif name in _FOREIGN and tag.group().endswith("/>"):
            continue
        elif name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        else:
            yield "start", name, tag.group()


def _context(name: str, tag: str, above: str) -> str:
    """The kind of element that text stands in: the nearest that marks content or what lies beside it."""
    if name in _ASIDE or name in _ARTICLE:
        # The heading group of an article belongs to it.
        return above if name == "header" and above in _ARTICLE else name
    if name in ("html", "body"):
        return above
    roles = " ".join(next(filter(None, found), "") for found in _ROLE.findall(tag)).lower() if "=" in tag else ""
    marks = _ASIDE_ROLES.intersection(_ROLE_WORD.findall(roles))
    if above in _ARTICLE:
        marks -= {"header"}
    return "." + min(marks) if marks else above


def _beside(context: str) -> bool:
    return context in _ASIDE or context.startswith(".")


class Block(NamedTuple):
    """A run of text between block elements, and where it stands in the page."""

    context: str
    text: str
    tags: list[str]  # before it, since the last block
    article: int  # number of the innermost article or main element around it, or 0
    depth: int  # open elements around it
    low: int  # fewest elements open since the last block
    links: int  # words within links


def read_blocks(page: str | None) -> list[Block]:
    """Blocks of a page in order; the last has no text, only the tags at the page's end."""
    blocks: list[Block] = []
    stack: list[tuple[str, str, int]] = []
    context, text, tags, links = "", [], [], []
    article = articles = low = 0
    opened: Counter = Counter()

    def close() -> None:
        nonlocal tags, low
        joined = _SPACES.sub(" ", html.unescape("".join(text))).strip()
        if joined:
            blocks.append(Block(context, joined, tags, article, len(stack), low, len(" ".join(links).split())))
            tags, low = [], len(stack)
        text.clear()
        links.clear()

    for kind, name, content in _tokens(page or ""):
        if kind == "text":
            text.append(content)
            if opened["a"]:
                links.append(content)
            continue
        inline = name in _INLINE
        if name == "br":
            text.append(" ")
        if not inline:
            close()
        tags.append(f"{name}@{context}")
        if kind == "start":
            inner = _context(name, content, context)
            if inner != context:
                close()
            if name not in _VOID:
                stack.append((name, context, article))
                opened[name] += 1
                context = inner
                if name in _ARTICLE:
                    articles += 1
                    article = articles
        elif opened[name]:
            depth = next(depth for depth in range(len(stack) - 1, -1, -1) if stack[depth][0] == name)
            if stack[depth][1:] != (context, article):
                close()
            _, context, article = stack[depth]
            opened.subtract(above[0] for above in stack[depth:])
            del stack[depth:]
            low = min(low, depth)
    close()
    blocks.append(Block(context, "", tags, article, 0, 0, 0))
    return blocks


def _outside(name: str) -> str:
    return name.split("@")[0]


def learn_weights(pages: DataFrame, *, max_pages: int = 2_000) -> dict[str, float]:
    """Weights of words by context (``+context``) and of tags, from pages that mark their article.

    ``pages`` has ``html``.  At most ``max_pages`` pages with an article or
    main element are read, chosen by a hash of the page; equal pages count as one.  A weight is the log
    odds of standing inside the article; words never count against
    unmarked contexts and tags never count in favour of a region.
    """

    @F.pandas_udf("array<struct<key: string, inside: boolean, n: long>>")
    def counted(htmls: pd.Series) -> pd.Series:
        rows = []
        for page in htmls:
            seen: Counter = Counter()
            for block in read_blocks(page):
                seen["+" + block.context, block.context in _ARTICLE] += len(block.text.split())
                places = (tag.partition("@") for tag in block.tags)
                # What menus are made of says nothing of lists in running text.
                seen.update((name, place in _ARTICLE) for name, _, place in places if not _beside(place))
            rows.append([{"key": key, "inside": inside, "n": n} for (key, inside), n in seen.items() if n])
        return pd.Series(rows)

    marked = pages.select("html").where(F.col("html").rlike("(?i)<(article|main)[ >]")).withColumn("pick", F.xxhash64("html"))
    # Only hashes are gathered to find the sample's bound; the pages stay where they are.
    last = marked.select("pick").distinct().orderBy("pick").limit(max_pages).agg(F.max("pick")).first()[0]
    sample = marked.where(F.col("pick") <= last) if last is not None else marked.limit(0)
    counts = sample.select(F.explode(counted("html")).alias("c")).groupBy("c.key", "c.inside").agg(F.sum("c.n").alias("n"))
    table: dict[str, list[int]] = {}
    for row in counts.collect():  # one row for each tag name and context name
        table.setdefault(row["key"], [0, 0])[row["inside"]] = row["n"]
    return {key: max(-_MAX_WEIGHT, min(_MAX_WEIGHT, math.log((inside + 1) / (outside + 1)))) for key, (outside, inside) in table.items()}


def _best_region(blocks: list[Block], weights: dict[str, float], word_weight: Callable[[str], float]) -> tuple[float, slice]:
    """Score and place of the contiguous blocks with the highest total."""
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for i, block in enumerate(blocks):
        for tag in block.tags:
            name = _outside(tag)
            total += min(-0.01, weights.get(name, -0.05 if name in _PROSE else -0.5))
        if total <= 0:
            total, start = 0.0, i
        # Link texts speak for no region: menus are made of them.
        total += word_weight(block.context) * max(0, len(block.text.split()) - block.links)
        if total > best:
            best, best_range = total, (start, i + 1)
    return best, slice(*best_range)


def _whole_element(blocks: list[Block], region: slice) -> slice:
    """``region`` with the rest of the article it lies in, or else of the element that its blocks share.

    Without an article, the page's body is no such element, and blocks that are
    mostly links end it.
    """
    first, end = region.start, region.stop
    words: Counter = Counter()
    for block in blocks[first:end]:
        if block.article and not _beside(block.context):
            words[block.article] += len(block.text.split())
    if words:
        inside = [i for i, block in enumerate(blocks) if block.article == words.most_common(1)[0][0]]
        return slice(min(first, inside[0]), max(end, inside[-1] + 1))
    if first == end:
        return region
    shared = min([blocks[first].depth - 1, *(block.low for block in blocks[first + 1 : end])])
    menu = lambda block: 2 * block.links > len(block.text.split())
    while shared > _BODY_DEPTH and first > 0 and blocks[first].low >= shared and not menu(blocks[first - 1]):
        first -= 1
    while shared > _BODY_DEPTH and end < len(blocks) and blocks[end].low >= shared and not menu(blocks[end]):
        end += 1
    return slice(first, end)


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The main text of one whole page: its blocks joined by line feeds, empty if it has none."""
    blocks = read_blocks(page)

    def word_weight(context: str) -> float:
        word = weights.get("+" + context, -1.0 if _beside(context) else 1.0)
        return min(-0.5, word) if _beside(context) else max(0.5, word)

    best, region = _best_region(blocks, weights, word_weight)
    marked = Counter()
    for block in blocks:
        if block.context.startswith("."):
            marked[block.context] += len(block.text.split())
    wrappers = {mark for mark, words in marked.items() if words * _MARKED_WEIGHT > best}
    if wrappers:
        blocks = [block._replace(context="") if block.context in wrappers else block for block in blocks]
        _, region = _best_region(blocks, weights, word_weight)
    return "\n".join(block.text for block in blocks[_whole_element(blocks, region)] if block.text and not _beside(block.context))


def extracted_text(page: Column | str, weights: dict[str, float]) -> Column:
    """Main text of each whole page; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: main_text(page, weights))

    return extracted(page)
