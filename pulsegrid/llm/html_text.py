"""Main text of web pages by the distribution of text over lines.

A page is stripped to its lines: one per block of text, as a browser would break it.
Menus, headers, footers, adverts, forms and other furniture leave empty lines behind. Text
lengths are then summed over sliding windows of lines. Where the sum surges, an article
begins; where it dives to nothing, it ends; the lines between are the page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.sources.tables import read_table

#: Lines in a window.
WINDOW = 3
#: Characters in a window that mark the beginning of a text.
SURGE = 80

# Elements whose content is never text of the page.
RAW = "script style template noscript iframe svg object canvas audio video textarea title".split()
FURNITURE = set("nav aside header footer form button select dialog menu label".split())
# Elements that do not break a line; every other one does.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark math q ruby rb rp "
             "rt s samp select small span strike strong sub sup time tt u var wbr button".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
# Words in class, id and role attributes that mark furniture.
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice overlay pager pagination popup promo promotion recommendations recommended related replies respond search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
# With one of these in the same name it speaks of the page's layout ("has-sidebar"), or of an article's heading.
LAYOUT_WORDS = {"has", "no", "with", "without"}
ARTICLE_WORDS = {"article", "entry", "post", "story"}

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP = re.compile(
    rf"<!--(?:.*?-->|.*)|<(?P<raw>{'|'.join(RAW)})\b{_ATTRIBUTES}>(?:.*?</(?P=raw)\b[^>]*>|.*)"
    rf"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>|<[!?/a-z][^>]*(?:>|\Z)", re.I | re.S)
_NAMING = re.compile(r"""(?<![\w-])(class|id|role|hidden|aria-hidden)(?![\w-])(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Line(NamedTuple):
    text: str
    #: Characters outside links.
    unlinked: int
    #: Whether an ``article`` or ``main`` element holds the line.
    in_article: bool


class _Open(NamedTuple):
    name: str
    article: bool
    furniture: bool


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name == "header" and in_article:
        # The header of an article holds its heading.
        return False
    if name in FURNITURE:
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    for key, value in _NAMING.findall(attributes):
        value = value.strip("\"'")
        if key.lower() == "hidden" or key.lower() == "aria-hidden" and value.lower() == "true":
            return True
        for one in value.split():
            words = {w.lower() for w in _NAME_WORD.findall(one)}
            marks = words & FURNITURE_WORDS
            if marks == {"header"} and (in_article or words & ARTICLE_WORDS):
                continue
            if marks and not words & LAYOUT_WORDS:
                return True
    return False


class _Page:
    """The lines of a page, gathered from its markup in order."""

    def __init__(self):
        self.lines: list[Line | None] = []
        self.opened: list[_Open] = []
        self.names: Counter[str] = Counter()
        self.articles = self.furniture = self.linked = 0
        self.in_link = False
        self.parts: list[str] = []

    def add(self, text: str) -> None:
        if text and not self.furniture:
            self.parts.append(text)
            if self.in_link:
                self.linked += len(text)

    def end_line(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split())
        if text:
            self.lines.append(Line(text, max(0, len(text) - self.linked), self.articles > 0))
        self.parts.clear()
        self.linked = 0

    def open(self, name: str, attributes: str) -> None:
        inline = name in INLINE
        if not inline and self.opened and self.opened[-1].name == "p":
            self.close_to(len(self.opened) - 1)
        furniture = _is_furniture(name, attributes, self.articles > 0)
        # Inline elements matter only where one of them is, or is in, furniture.
        if name in VOID or inline and not furniture and not self.furniture:
            return
        self.opened.append(_Open(name, name in ARTICLE, furniture))
        self.names[name] += 1
        self.articles += name in ARTICLE
        self.furniture += furniture
        if furniture and not inline:
            self.lines.append(None)

    def close(self, name: str) -> None:
        if self.names[name]:
            depth = max(i for i, e in enumerate(self.opened) if e.name == name)
            if name not in INLINE or all(e.name in INLINE for e in self.opened[depth:]):
                self.close_to(depth)

    def close_to(self, depth: int) -> None:
        for element in self.opened[depth:]:
            self.names[element.name] -= 1
            self.articles -= element.article
            self.furniture -= element.furniture
        del self.opened[depth:]


def page_lines(html: str) -> list[Line | None]:
    """The lines of a page in order; ``None`` stands for a piece of furniture."""
    page = _Page()
    at = 0
    for m in _MARKUP.finditer(html):
        page.add(html[at:m.start()])
        at = m.end()
        if m["name"] is None:
            continue
        name = m["name"].lower()
        if name not in INLINE:
            page.end_line()
        elif name == "br":
            page.add(" ")
        if m["close"]:
            page.close(name)
            if name == "a" or name not in INLINE:
                page.in_link = False
        else:
            page.open(name, m["attributes"])
            page.in_link |= name == "a"
    page.add(html[at:])
    page.end_line()
    return page.lines


def main_text(html: str | None) -> str:
    """The lines between each surge of text and the dive after it, joined by line feeds."""
    lines = page_lines(html or "")
    surge = SURGE
    if any(line and line.in_article for line in lines):
        # The page names its article: every line in it is text, and all else furniture.
        lines = [line._replace(unlinked=len(line.text)) if line and line.in_article else None for line in lines]
        surge = 1
    length = np.array([line.unlinked if line else 0 for line in lines], np.int64)
    before = np.concatenate([[0], np.cumsum(length)])
    window = before[np.minimum(np.arange(len(length)) + WINDOW, len(length))] - before[:-1]
    surge = min(surge, int(window.max(initial=0)))
    kept, inside = [], False
    for line, own, total in zip(lines, length.tolist(), window.tolist()):
        inside = total > 0 and (inside or own > 0 and total >= surge)
        if inside and line:
            kept.append(line.text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page, from its whole ``html``.

    White space inside a line becomes one space. A page that is null, empty or all furniture
    has an empty text of no characters. Further columns are ignored, repeated rows are kept.
    """
    def read(batches):
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(read, "page_id bigint, url string, text string, n_chars bigint"))


def corpus_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
