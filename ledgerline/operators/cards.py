"""Article cards of landed tag listing pages.

A card is an ``<article>`` whose class attribute holds the token
``post-card-inline``.  Pages are split into cards, and the raw card fields are
read, in one pass of the standard library's HTML parser per page inside
``mapInArrow``: the pages stay where the scan put them and only card rows
leave the Python worker.  Every field is then finished with native Spark
expressions (URLs, stripping, dates, view counts).

Markup inside ``<script>``, ``<style>`` or comments is never a card, and
unclosed tags such as a bare ``<br>`` are tolerated.  Each field selector takes
the first matching descendant of the card; a text is all nested text with
entities decoded.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ledgerline.functions.dates import parse_iso_date
from ledgerline.functions.text import absolute_url, parse_reach, strip_text

CARD_CLASS = "post-card-inline"
TITLE_LINK_CLASS = "post-card-inline__title-link"
AUTHOR_CLASS = "post-card-inline__author"
TEXT_CLASS = "post-card-inline__text"
STATS_CLASS = "post-card-inline__stats"

# Elements that never have content or an end tag in HTML.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content follows the rules of XML.
FOREIGN_ROOTS = frozenset(("svg", "math"))
# Elements whose text is not part of the visible text of a card.
HIDDEN_TEXT_ELEMENTS = frozenset(("script", "style"))
# Elements whose start ends a paragraph that is still open.
PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split()
)

RAW_FIELDS = ("href", "title_text", "time_datetime", "author_href", "author_text", "description", "stats_text")


class _Card:
    """Fields of one card, filled while the parser walks its descendants."""

    def __init__(self, start: int, depth: int):
        self.start = start
        self.end: int | None = None
        self.depth = depth
        self.link_seen = False
        self.href: str | None = None
        self.title: list[str] | None = None
        self.link_depth: int | None = None
        self.time_seen = False
        self.time_datetime: str | None = None
        self.author_seen = False
        self.author_depth: int | None = None
        self.author_link_seen = False
        self.author_link_depth: int | None = None
        self.author_href: str | None = None
        self.author_text: list[str] | None = None
        self.text_depth: int | None = None
        self.description: list[str] | None = None
        self.stats_depth: int | None = None
        self.stats: list[str] | None = None

    def start_tag(self, tag: str, classes: set[str], attrs: dict, depth: int | None) -> None:
        if tag == "a":
            if not self.link_seen and TITLE_LINK_CLASS in classes:
                self.link_seen = True
                self.href = _attr(attrs, "href")
                self.title = []
                self.link_depth = depth
            if self.author_depth is not None and not self.author_link_seen:
                self.author_link_seen = True
                self.author_href = _attr(attrs, "href")
                self.author_text = []
                self.author_link_depth = depth
        elif tag == "time" and not self.time_seen:
            self.time_seen = True
            self.time_datetime = _attr(attrs, "datetime")
        elif tag == "p":
            if not self.author_seen and AUTHOR_CLASS in classes:
                self.author_seen = True
                self.author_depth = depth
            if self.description is None and TEXT_CLASS in classes:
                self.description = []
                self.text_depth = depth
        elif tag == "div" and self.stats is None and STATS_CLASS in classes:
            self.stats = []
            self.stats_depth = depth

    def text(self, data: str) -> None:
        if self.link_depth is not None:
            self.title.append(data)
        if self.author_link_depth is not None:
            self.author_text.append(data)
        if self.text_depth is not None:
            self.description.append(data)
        if self.stats_depth is not None:
            self.stats.append(data)

    def end_element(self, depth: int) -> None:
        if self.link_depth == depth:
            self.link_depth = None
        if self.author_link_depth == depth:
            self.author_link_depth = None
        if self.author_depth == depth:
            self.author_depth = None
        if self.text_depth == depth:
            self.text_depth = None
        if self.stats_depth == depth:
            self.stats_depth = None

    def row(self, html: str) -> dict:
        def joined(parts):
            return None if parts is None else "".join(parts)

        return {
            "card": html[self.start:self.end],
            "href": self.href,
            "title_text": joined(self.title),
            "time_datetime": self.time_datetime,
            "author_href": self.author_href,
            "author_text": joined(self.author_text),
            "description": joined(self.description),
            "stats_text": joined(self.stats),
        }


def _attr(attrs: dict, name: str) -> str | None:
    if name not in attrs:
        return None
    value = attrs[name]
    return "" if value is None else value


class _CardSplitter(HTMLParser):
    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.html = html
        self.line_starts = [0, *(m.end() for m in re.finditer("\n", html))]
        self.stack: list[str] = []
        self.cards: list[_Card] = []
        self.open_cards: list[_Card] = []
        self.hidden = 0

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, self_closing=False)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, self_closing=True)

    def _start(self, tag, attrs, self_closing):
        if tag in PARAGRAPH_ENDS and "p" in self.stack:
            self._close("p", self._offset())
        # Of a repeated attribute the first counts.  A slash closes a tag in drawings and formulas only.
        attr_map = dict(reversed(attrs))
        if self_closing and tag not in FOREIGN_ROOTS and FOREIGN_ROOTS.isdisjoint(self.stack):
            self_closing = False
            if tag in self.CDATA_CONTENT_ELEMENTS:
                self.set_cdata_mode(tag)
        classes = set((attr_map.get("class") or "").split())
        if self_closing or tag in VOID_ELEMENTS:
            for card in self.open_cards:
                card.start_tag(tag, classes, attr_map, None)
            return
        self.stack.append(tag)
        depth = len(self.stack)
        if tag in HIDDEN_TEXT_ELEMENTS:
            self.hidden += 1
        if tag == "article" and CARD_CLASS in classes and not self.hidden:
            card = _Card(self._offset(), depth)
            self.cards.append(card)
            self.open_cards.append(card)
        for card in self.open_cards:
            card.start_tag(tag, classes, attr_map, depth)

    def handle_endtag(self, tag):
        if tag not in VOID_ELEMENTS and tag in self.stack:
            close = self.html.find(">", self._offset())
            self._close(tag, len(self.html) if close < 0 else close + 1)

    def _close(self, tag: str, explicit_end: int) -> None:
        """Close the innermost open ``tag`` and whatever is open inside it."""
        start = self._offset()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i] == tag:
                break
        for depth in range(len(self.stack), i, -1):
            closing = self.stack[depth - 1]
            if closing in HIDDEN_TEXT_ELEMENTS:
                self.hidden -= 1
            end = explicit_end if depth == i + 1 else start
            for card in list(self.open_cards):
                card.end_element(depth)
                if card.depth == depth:
                    card.end = end
                    self.open_cards.remove(card)
        del self.stack[i:]

    def handle_data(self, data):
        if self.hidden:
            return
        for card in self.open_cards:
            card.text(data)

    def finish(self) -> list[_Card]:
        self.close()
        for card in self.open_cards:
            card.end = len(self.html)
        self.open_cards = []
        return self.cards


def split_cards(html: str | None) -> list[dict]:
    """Cards of one page in document order, with their raw fields."""
    if not html:
        return []
    parser = _CardSplitter(html)
    parser.feed(html)
    return [card.row(html) for card in parser.finish()]


_CARD_COLUMNS = (
    ("position", IntegerType()),
    ("card", StringType()),
) + tuple((name, StringType()) for name in RAW_FIELDS)


def explode_article_cards(pages: DataFrame, html_column: str = "html", with_markup: bool = True) -> DataFrame:
    """One row per card of each page, in page order (``position`` from 0).

    Every other page column is copied; ``card`` is the element's markup and
    the raw field columns hold the attribute values and texts the selectors
    found (NULL when absent).  NULL html, error pages and pages without cards
    give no rows.  ``with_markup=False`` leaves out the card markup when only
    the fields are needed downstream, so less data crosses later shuffles.
    """
    keep = [f for f in pages.schema.fields if f.name != html_column]
    card_columns = [(n, t) for n, t in _CARD_COLUMNS if with_markup or n != "card"]
    schema = StructType(keep + [StructField(name, dtype, True) for name, dtype in card_columns])
    keep_names = [f.name for f in keep]
    out_names = [f.name for f in schema.fields]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.select(keep_names)
            # One page at a time, so that a worker never holds the cards of many pages.
            for page, html in enumerate(batch.column(html_column)):
                cards = split_cards(html.as_py())
                if not cards:
                    continue
                copied = kept.take(pa.array([page] * len(cards), pa.int64()))
                found = [
                    pa.array(range(len(cards)), pa.int32()) if name == "position" else pa.array([card[name] for card in cards], pa.string())
                    for name, _ in card_columns
                ]
                yield pa.RecordBatch.from_arrays([*copied.columns, *found], names=out_names)

    return pages.mapInArrow(split, schema)


def extract_article_fields(cards: DataFrame, domain: str) -> DataFrame:
    """Typed article fields from the raw card fields of
    :func:`explode_article_cards`.

    ``news_url`` and ``author_url`` are the domain plus the link by plain
    concatenation (NULL without the link or its href); title and author name
    are stripped; the description is kept as found; ``publish_time`` parses
    the first time element's ``datetime``; ``reach`` is the view count.
    """
    return cards.withColumns(
        {
            "news_url": absolute_url(domain, F.col("href")),
            "title": strip_text(F.col("title_text")),
            "publish_time": parse_iso_date(F.col("time_datetime")),
            "author_url": absolute_url(domain, F.col("author_href")),
            "author_name": strip_text(F.col("author_text")),
            "source_article_description": F.col("description"),
            "reach": parse_reach(F.col("stats_text")),
        }
    )
