"""Main text of web pages by maximum-scoring subsequences.

A page is a row of tokens: words score above zero, tags below.  The best contiguous
region of a page is the one with the greatest sum, found in one linear scan.  What
a tag costs is learned from labelled pages, those that mark their article
themselves: a tag that seldom or never occurs within articles costs much.

Parts that are never article text (scripts, menus, forms, adverts, comments of
readers and the like) are taken out before the scan, by the element's name or by
the words of its ``class``, ``id`` and ``role``.  Within an article only a whole class or role
counts: ids there name sections by their headings.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, declarations, elements with raw text, then any tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|textarea|noscript|title|template|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.IGNORECASE | re.DOTALL)
_ROLE = re.compile(r"(?<![\w:-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements that never hold article text.
DROPPED = frozenset("head nav footer aside form button select dialog menu object canvas".split())
# Words of class, id or role that name such parts on an element of any kind.
DROPPED_ROLES = frozenset(
    "ad ads advert adverts advertisement banner sponsored promo promotion sidebar nav navbar navigation menu breadcrumb "
    "breadcrumbs header footer masthead notice cookie cookies consent popup modal newsletter subscribe comment comments "
    "disqus share sharing social related recommended complementary contentinfo search toolbar pagination pager".split())
# Headers that belong to a text, not to the page around it.
TEXT_HEADERS = frozenset(("page-header", "entry-header", "post-header", "article-header"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements within a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
_IN_FORM = re.compile(r"<(/?form|article|main)\b", re.IGNORECASE)
# Start tags that end an open paragraph.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre search section summary table ul".split())
# Elements that end at the next of these, unless a new list or table lies between.
_SIBLINGS = {name: group for group in (
    ("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("tbody", "thead", "tfoot"), ("option",)) for name in group}
_PARENTS = frozenset("ul ol menu dl table select".split()) | ARTICLE
# What an end tag doesn't reach out of, if not a table.
_BOUNDS = {"li": _PARENTS, "dt": _PARENTS, "dd": _PARENTS}


def _unwanted(name: str, attributes: str, around: list[str]) -> bool:
    """Whether an element within the open elements ``around`` is never article text."""
    within_article = not ARTICLE.isdisjoint(around)
    if name in DROPPED or name == "header" and not within_article:
        return True
    if name in ARTICLE or name in HEADINGS or name in ("html", "body") or not attributes:
        return False
    for attribute, *values in _ROLE.findall(attributes):
        value = "".join(values).lower()
        parts = re.findall(r"[a-z0-9]+", " ".join(own for own in value.split() if own not in TEXT_HEADERS))
        if attribute.lower() == "id":
            # An id such as "related-work" may come from a heading, also on pages that mark no article.
            if parts and "article" not in around and DROPPED_ROLES.issuperset(parts):
                return True
        elif not DROPPED_ROLES.isdisjoint(value.split() if within_article else parts):
            return True
    return False


def _is_certain(name: str, attributes: str) -> bool:
    """Whether an unwanted element is so by its name or by a whole class, id or role."""
    return name in DROPPED or name == "header" or any(
        not DROPPED_ROLES.isdisjoint("".join(values).lower().split()) for _, *values in _ROLE.findall(attributes))


def _level_after(name: str, closing: bool, around: list[str]) -> int:
    """How many of the open elements ``around`` stay open at a tag.  HTML lets many
    elements go without an end tag: they end at the next of their kind or with their parent."""
    level = len(around)
    if closing:
        for at in range(level - 1, -1, -1):
            if around[at] == name:
                return at
            # Ends of inline elements don't reach out of a block, nor those of blocks out of a table or list.
            if name in INLINE and around[at] not in INLINE or name not in ARTICLE and around[at] in _BOUNDS.get(name, ("table",)):
                break
        return level
    if name in _ENDS_PARAGRAPH:
        at = level - 1
        while at >= 0 and around[at] in INLINE:
            at -= 1
        if at >= 0 and around[at] == "p":
            level = at
    if name in _SIBLINGS:
        for at in range(level - 1, -1, -1):
            if around[at] in _SIBLINGS[name]:
                return at
            if around[at] in _PARENTS:
                break
    return level


def page_tokens(page: str) -> Iterator[tuple[str, str]]:
    """``("", text)`` for text and ``(tag, "")`` for tags, such as ``p`` or ``/p``,
    without the parts that are never article text.  An element left open ends where HTML ends it, at
    the latest with the page or with the article around it.  A form around an article is kept, and so is an element
    that is named like a menu or the like (``has-sidebar``) but holds most words of the page."""
    kept: set[int] = set()
    while True:
        doubtful: list[tuple[int, int]] = []
        tokens = list(_tokens(page, kept, doubtful))
        words = [len(_MARKUP.sub(" ", page[start:end]).split()) for start, end in doubtful]
        every = sum(words) + sum(len(text.split()) for _, text in tokens)
        more = {start for (start, _), own in zip(doubtful, words) if 2 * own > every}
        if not more:
            return iter(tokens)
        kept |= more


def _tokens(page: str, kept: set[int], doubtful: list[tuple[int, int]]) -> Iterator[tuple[str, str]]:
    """The tokens of ``page_tokens``.  Elements whose start tags end at the places ``kept`` stay.  ``doubtful`` receives the
    ranges of dropped parts that only a part of their attributes' words tells from text."""
    at, around, dropped = 0, [], None  # the open elements, and the place of the dropped one among them
    doubt = None  # where a doubtful part begins
    for found in _MARKUP.finditer(page):
        if dropped is None and found.start() > at:
            yield "", page[at:found.start()]
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        closing = bool(found["close"])
        level = _level_after(name, closing, around)
        own_end = closing and level == dropped and around[level] == name
        del around[level:]
        if dropped is not None and (level <= dropped or name in ARTICLE and not closing):
            dropped = None  # at an article, the part before it was never closed
            if doubt is not None:
                doubtful.append((doubt, found.start()))
                doubt = None
        if not closing and name not in VOID:
            if dropped is None and at not in kept and _unwanted(name, found["attributes"], around) and not (
                    name == "form" and (inner := _IN_FORM.search(page, at)) and inner[1].lower() in ARTICLE):
                dropped = len(around)
                if ARTICLE.isdisjoint(around) and not _is_certain(name, found["attributes"]):
                    doubt = at
            around.append(name)
        if dropped is None and not own_end:
            yield found["close"] + name, ""
    if doubt is not None:
        doubtful.append((doubt, len(page)))
    if dropped is None and at < len(page):
        yield "", page[at:]


def tag_costs(pages: list[str], word_score: float = 1.0, prior: float = 0.01) -> dict[str, float]:
    """Cost of each tag from pages that mark one article: the log odds of standing
    outside rather than inside, at least a tenth of a word.

    The marks of articles themselves cost ten times as much, so that no region reaches beyond them.  For
    other tags one more of each kind is counted than was seen: a tag that is rare in articles costs some words, not an article."""
    inside, outside = Counter(), Counter()
    for page in pages:
        level = 0
        for tag, _ in page_tokens(page):
            if tag:
                level -= tag.startswith("/") and tag[1:] in ARTICLE
                (inside if level > 0 else outside)[tag] += 1
                level += tag in ARTICLE
    def cost(tag: str) -> float:
        weight, more = (10, prior) if tag.removeprefix("/") in ARTICLE else (1, 1)
        return max(0.1, weight * word_score * math.log((outside[tag] + more) / (inside[tag] + more)))

    return {tag: cost(tag) for tag in inside | outside}


def main_text(page: str | None, costs: dict[str, float], unseen: float = 1.0) -> str:
    """The blocks of the best region of a page, one on each line; empty if it has no words."""
    # Blocks with their words and the cost of the tags before each.
    blocks: list[tuple[float, int, str]] = []
    cost, parts = 0.0, []

    def close() -> None:
        nonlocal cost, parts
        if parts and (words := "".join(parts).split()):
            blocks.append((cost, len(words), " ".join(words)))
            cost = 0.0
        parts = []

    for tag, text in page_tokens(page or ""):
        if not tag:
            parts.append(html.unescape(text) if "&" in text else text)
            continue
        name = tag.removeprefix("/")
        if name == "br":
            parts.append(" ")
        elif name not in INLINE:
            close()
        cost += costs.get(tag, 0.1 if name in INLINE else unseen)
    close()
    best = total = 0.0
    first = start = end = 0
    for i, (before, words, _) in enumerate(blocks):
        if total - before <= 0:
            total, first = 0.0, i
        else:
            total -= before
        total += words
        if total > best:
            best, start, end = total, first, i + 1
    return "\n".join(text for _, _, text in blocks[start:end])


def extract_text(
    pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), column: str = "html", labelled_pages: int = 500,
) -> DataFrame:
    """The columns ``keep`` and ``text`` for each page, empty if it has none.

    Costs come from up to ``labelled_pages`` pages with exactly one article element,
    picked by a hash of the page; without any, each block tag costs one word.  A null
    page is empty.  Only the sample is shuffled."""
    marked = pages.where(F.regexp_count(F.lower(F.col(column)), F.lit(r"<article\b")) == 1).select(
        F.xxhash64(column).alias("key"), F.col(column).alias("page"))
    # The sample is chosen by narrow keys; only its pages reach Spark's driver, one of equal ones.
    keys = [row.key for row in marked.select("key").distinct().orderBy("key").limit(labelled_pages).collect()]
    sample = marked.where(F.col("key").isin(keys)).groupBy("key").agg(F.first("page").alias("page"))
    costs = tag_costs([row.page for row in sample.orderBy("key").collect()])
    schema = pages.select(*keep).schema.add("text", "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(page, costs) for page in part.column(part.num_columns - 1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], schema.names)

    return pages.select(*keep, F.col(column).alias("__page")).mapInArrow(extract, schema)
