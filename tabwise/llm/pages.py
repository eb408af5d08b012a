"""Main text of web pages, with the parts removed that a site repeats on many of its pages.

A page is cut into blocks of text.  Menus, adverts, forms and the like go by their
markup.  Every element's subtree is hashed, and one that recurs on at least half of a
host's pages is part of the site's template, so its text goes as well.  Paragraphs and the
like inside an article are never taken for a template.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.tables import in_batches, saved
from tabwise.sources.tables import table_path

TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 10
"""A host needs this many pages with an element before it can count as a template."""

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var".split())
_DROPPED = frozenset("nav footer aside form head noscript template iframe svg button select dialog menu object canvas".split())
_DROPPED_NAMES = frozenset("""ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies
    disclaimer footer menu nav navigation newsletter notice popup promo search share sidebar social sponsored
    ad-banner ad-container ad-slot ad-wrapper comment-list comments-area cookie-banner cookie-bar cookie-consent cookie-notice left-sidebar main-menu
    main-nav main-navigation nav-bar nav-menu newsletter-signup page-footer right-sidebar search-box search-form share-buttons side-bar sidebar-left
    sidebar-right site-footer site-nav site-navigation social-links social-share""".split())
"""Whole class names, ids and roles; a name that only contains one of them, such as has-sidebar, says nothing about its own element."""
_NEVER_BY_NAME = frozenset("html body main article".split())
_SECTIONS = frozenset("section h1 h2 h3 h4 h5 h6".split())
_MAIN = frozenset(("article", "main"))
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th figcaption".split())
_COMMENTS = frozenset("comment comments comment-list comments-area".split())
"""Reader comments are often articles of their own."""


def _is_dropped(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in _DROPPED or tag == "header" and not in_main:
        return True
    if not attributes or tag in _NEVER_BY_NAME and tag != "article":
        return False
    names = _COMMENTS if tag == "article" else _DROPPED_NAMES
    # The id of a heading, or of a section of the article, is a link target made from its title.
    titled = tag in _SECTIONS and (in_main or tag != "section")
    return any(not names.isdisjoint((a or b or c).lower().replace("_", "-").split())
               for kind, a, b, c in _NAMES.findall(attributes) if not (titled and kind.lower() == "id"))


class _Element:
    """An open element: its tag, whether its text is dropped or belongs to the article, and the blocks before it."""

    __slots__ = ("tag", "dropped", "in_main", "first", "subtree")

    def __init__(self, tag: str, markup: str, dropped: bool, in_main: bool, first: int) -> None:
        self.tag, self.dropped, self.in_main, self.first = tag, dropped, in_main, first
        self.subtree = blake2b(markup.encode(errors="replace"), digest_size=8)


def page_blocks(page: str) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The page's text blocks in order, and for each element the hash of its subtree with its first block and the one after its last.

    Only the article counts where the page marks one.  Elements left open end with the one around them.
    """
    blocks: list[tuple[str, bool]] = []
    elements: list[tuple[int, int, int]] = []
    parts: list[str] = []
    stack, still_open = [_Element("", "", False, False, 0)], Counter()

    def read(text: str) -> None:
        stack[-1].subtree.update(text.encode(errors="replace"))
        if not stack[-1].dropped:
            parts.append(html.unescape(text))

    def flush() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            blocks.append((text, stack[-1].in_main))

    def close(tag: str) -> None:
        """End the innermost element of this tag and all inside it."""
        done = False
        while not done:
            last = stack[-1]
            if last.tag not in _INLINE:
                flush()
            stack.pop()
            still_open[last.tag] -= 1
            mark = last.subtree.digest()
            stack[-1].subtree.update(mark)
            if last.tag not in _INLINE and last.first < len(blocks) and last.tag not in _NEVER_BY_NAME and not (last.in_main and last.tag in _PROSE):
                elements.append((int.from_bytes(mark, "little", signed=True), last.first, len(blocks)))
            done = last.tag == tag

    at = 0
    for token in _TOKEN.finditer(page):
        read(page[at:token.start()])
        at, tag = token.end(), (token[3] or "").lower()
        if not tag:
            continue
        if token[2]:
            if still_open[tag]:
                close(tag)
        elif tag in _VOID:
            stack[-1].subtree.update(token[0].encode(errors="replace"))
            if tag in ("br", "hr"):
                parts.append(" ")
        else:
            if tag not in _INLINE:
                if still_open["p"]:
                    close("p")
                elif tag == "li" and stack[-1].tag == "li":
                    close("li")
                flush()
            in_main = stack[-1].in_main or tag in _MAIN
            stack.append(_Element(tag, token[0], stack[-1].dropped or _is_dropped(tag, token[4], in_main), in_main, len(blocks)))
            still_open[tag] += 1
    read(page[at:])
    while len(stack) > 1:
        close(stack[-1].tag)
    flush()
    if any(in_main for _, in_main in blocks):
        places = [0]
        for _, in_main in blocks:
            places.append(places[-1] + in_main)
        elements = [(mark, places[first], places[last]) for mark, first, last in elements if places[first] < places[last]]
        blocks = [block for block in blocks if block[1]]
    return [text for text, _ in blocks], elements


_ELEMENTS = pa.list_(pa.struct([("mark", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            found = [page_blocks(p or "") for p in part.column("html").to_pylist()]
            elements = [[dict(zip(("mark", "first", "last"), e)) for e in own] for _, own in found]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array([b for b, _ in found], pa.list_(pa.string())), pa.array(elements, _ELEMENTS)],
                                             ["page_id", "url", "blocks", "elements"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page, its blocks joined by line feeds; empty where there is none.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  A null page gives an empty text.  Pages without a host share one.
    Rows that share a page id each give a row; what either's template loses, both lose.
    """
    parsed = saved(in_batches(pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")),
                              _parse, "page_id bigint, url string, blocks array<string>, elements array<struct<mark: bigint, first: int, last: int>>"))
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))).alias("host")
    elements = parsed.select("page_id", host, F.explode(F.array_distinct("elements.mark")).alias("element"))
    sizes = parsed.groupBy(host).agg(F.count("*").alias("pages")).where(F.col("pages") >= TEMPLATE_PAGES)
    templates = (elements.groupBy("host", "element").agg(F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_PAGES)
                 .join(sizes, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("pages")).select("host", "element"))
    # Written first, so that its size is known and texts are shuffled only if many pages lose a part.
    removed = saved(elements.join(templates, ["host", "element"]).groupBy("page_id").agg(F.collect_set("element").alias("removed")))
    gone = F.filter("elements", lambda e: F.array_contains("removed", e["mark"]))
    kept = F.filter("blocks", lambda _, k: ~F.exists(gone, lambda e: (e["first"] <= k) & (k < e["last"])))
    text = F.array_join(F.when(F.col("removed").isNull(), F.col("blocks")).otherwise(kept), "\n")
    rows = parsed.withColumn("removed", F.lit(None).cast("array<bigint>")) if removed.isEmpty() else parsed.join(removed, "page_id", "left")
    return rows.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return main_texts(spark.read.parquet(table_path(base_dir, "pages")))
