"""The main text of web pages, by a style tree of each site.

The pages of a host are laid over each other: elements with the same tags and classes from
the root down are one node of the site's tree. A node matters as far as it differs from page
to page, measured by the entropy of its presentation (the tags of its children) and of its
content (its text). Branches in which neither varies are the site's frame and are removed
from each page. Where the page itself says what an element is, by its tag or its class,
that decides: menus and adverts go even if they vary, an article stays even if it is repeated.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from batchgate.llm.storage import stored

#: A branch goes if its presentation and its content both have less of the greatest possible entropy.
LEAST_IMPORTANCE = 0.3
#: Fewer pages of a host say nothing about its frame.
LEAST_PAGES = 5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|select|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[a-z/!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")
_ARTICLE = re.compile(r"<(?:article|main)\b", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: An element that ends an open one of the same group.
SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
ARTICLE = frozenset(("article", "main"))
FRAME_TAGS = frozenset("nav footer aside form button dialog menu".split())
FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer gdpr "
    "menu modal nav navbar navigation newsletter notice pagination popup promo promotion related respond search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)


@dataclass
class Element:
    tag: str
    path: int
    article: bool
    frame: bool
    dull: bool = False
    holds_article: bool = False
    children: list[str] = field(default_factory=list)
    text: list[str] = field(default_factory=list)


def _wraps_article(page: str, at: int, tag: str) -> bool:
    """Whether an article begins before the element ends whose content starts at ``at``."""
    article = _ARTICLE.search(page, at)
    if not article:
        return False
    depth = 1
    for found in re.finditer(rf"<(/?){re.escape(tag)}(?=[\s/>])", page[at : article.start()], re.I):
        depth += -1 if found[1] else 1
        if not depth:
            return False
    return True


def _opened(parent: Element, tag: str, more: str, page: str, at: int, article_seen: bool) -> Element:
    values = [value.strip("\"'").lower() for value in _NAMES.findall(more)] if more else []
    names = sorted({w for value in values for w in _WORD.findall(value)})
    style = f"{tag}.{'.'.join(names)}" if names else tag
    parent.children.append(style)
    article = parent.article or tag in ARTICLE
    frame = parent.frame or tag in FRAME_TAGS or (tag == "header" and not article)
    if values and not frame and tag not in ARTICLE and tag != "body":
        # Whole names only: "has-sidebar" is no sidebar.
        whole = {name for value in values for name in value.split()}
        frame = not FRAME_NAMES.isdisjoint(whole) or ("header" in whole and not article)
        # What holds the page's article is no frame; further articles there are comments or teasers.
        frame = frame and (article_seen or not _wraps_article(page, at, tag))
    return Element(tag, xxh3_64_intdigest(style, parent.path & 0xFFFFFFFF) >> 1, article, frame, parent.dull and not article)


def read_page(page: str, unimportant: frozenset[int] = frozenset(), nodes: list | None = None) -> list[str]:
    """The blocks of text outside the frame; ``nodes`` gets the elements that the site's tree is made of."""
    root = Element("", 0, False, False)
    stack, blocks, block, at = [root], [], [], 0
    article_seen = False

    def end_block() -> None:
        if block:
            if text := " ".join(html.unescape("".join(block)).split()):
                blocks.append(text)
            block.clear()

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            if element.article or element.holds_article:
                stack[-1].holds_article = True
            elif nodes is not None and not element.frame:
                nodes.append(element)
                stack[-1].text.extend(element.text)

    def put(text: str) -> None:
        top = stack[-1]
        if text and not top.frame and not top.dull:
            block.append(text)
            if nodes is not None and not top.article:
                top.text.append(text)

    for token in _TOKEN.finditer(page):
        put(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            put(" ")
        if token["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if depth:
                close(depth)
            continue
        ended = SIBLINGS.get(tag, "").split() or (["p"] if tag not in INLINE else [])
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in ended:
                close(i)
                break
            if stack[i].tag not in INLINE and stack[i].tag != "p":
                break
        if tag not in VOID:
            element = _opened(stack[-1], tag, token["more"], page, at, article_seen)
            article_seen = article_seen or (element.article and not element.frame)
            element.dull = element.dull or (element.path in unimportant and not element.article)
            stack.append(element)
    put(page[at:])
    end_block()
    close(1)
    return blocks


def site_frames(pages: DataFrame) -> DataFrame:
    """host and the paths of its branches that hardly vary from page to page."""

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                nodes: list[Element] = []
                read_page(page, nodes=nodes)
                for node in nodes:
                    rows.append((host, node.path, 0, xxh3_64_intdigest(" ".join(node.children)) >> 1))
                    rows.append((host, node.path, 1, xxh3_64_intdigest(" ".join("".join(node.text).split())) >> 1))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["host", "path", "kind", "variant"])

    seen = pages.mapInArrow(elements, "host string, path long, kind long, variant long")
    n = F.sum("n")
    entropy = F.when(n > 1, (F.log(n) - F.sum(F.col("n") * F.log("n")) / n) / F.log(n)).otherwise(1.0)
    parts = seen.groupBy("host", "path", "kind", "variant").agg(F.count("*").alias("n")).groupBy("host", "path", "kind").agg(entropy.alias("importance"), n.alias("pages"))
    nodes = parts.groupBy("host", "path").agg(F.max("importance").alias("importance"), F.max("pages").alias("pages"))
    low = nodes.where((F.col("importance") < LEAST_IMPORTANCE) & (F.col("pages") >= LEAST_PAGES))
    return low.groupBy("host").agg(F.collect_list("path").alias("frame"))


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars.

    Blocks stand in page order, one to a line, with single blanks inside. Null pages and pages
    without text give an empty text. Pages with a null url or one without a host are one site. Repeated
    rows are read each for itself, an empty table gives an empty result, and other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    frames = stored(site_frames(rows.select("host", "html")), "frames")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ["\n".join(read_page(page, frozenset(frame or ()))) for page, frame in zip(batch["html"].to_pylist(), batch["frame"].to_pylist())]
            yield pa.record_batch({
                "page_id": batch["page_id"], "url": batch["url"], "text": pa.array(found, pa.string()), "n_chars": pa.array(map(len, found), pa.int64()),
            })

    joined = rows.join(frames, "host", "left").select("page_id", "url", "html", "frame")
    return joined.mapInArrow(texts, "page_id long, url string, text string, n_chars long")
