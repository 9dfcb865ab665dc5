"""Structure of stored portal pages, read with Python's ``html.parser``.

Spark has no HTML reader (``xpath`` needs well-formed XML, which real pages
are not), so each page is scanned once inside an Arrow UDF that returns the raw
fields of every card or comment as an array of structs.  The parsing of those
fields (links, counts, likes, moderation) stays in native Spark expressions, in
:mod:`newslens.sources.pages`.

Only a few megabytes of pages are taken apart at a time, whatever the size of
an Arrow batch.

Listing cards are delimited by their own ``div`` and by the start of the next
card, so an unclosed tag never moves text from one card to another.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens import config
from newslens.session import ship_library

CARD_FIELDS = T.ArrayType(
    T.StructType(
        [
            T.StructField("card_pos", T.IntegerType()),
            T.StructField("has_title", T.BooleanType()),
            T.StructField("href", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("has_badge", T.BooleanType()),
            T.StructField("badge", T.StringType()),
            T.StructField("date_text", T.StringType()),
        ]
    )
)

COMMENT_FIELDS = T.ArrayType(
    T.StructType(
        [
            T.StructField("text", T.StringType()),
            T.StructField("likes_text", T.StringType()),
        ]
    )
)


def _classes(attrs) -> set[str]:
    for name, value in attrs:
        if name == "class" and value:
            return set(value.split())
    return set()


def _attr(attrs, key):
    for name, value in attrs:
        if name == key:
            return value
    return None


class _ListingScanner(HTMLParser):
    """Collects title link, badge and date of every ``div.sa_text`` card."""

    TAGS = frozenset({"div", "a"})

    def capturing(self) -> bool:
        return self.capture is not None

    def __init__(self, card_class, title_classes, badge_classes, date_class):
        super().__init__(convert_charrefs=True)
        self.card_class = card_class
        self.title_classes = set(title_classes)
        self.badge_classes = set(badge_classes)
        self.date_class = date_class
        self.cards: list[dict] = []
        self.card = None
        self.depth = 0  # open divs inside the current card, the card included
        self.capture = None  # field being collected: title, badge or date_text
        self.capture_depth = 0
        self.buffer: list[str] = []

    def _end_capture(self):
        if self.capture is not None and self.card is not None:
            self.card[self.capture] = "".join(self.buffer)
        self.capture, self.buffer = None, []

    def _end_card(self):
        self._end_capture()
        self.card = None
        self.depth = 0

    def handle_starttag(self, tag, attrs):
        classes = _classes(attrs)
        if tag == "div" and self.card_class in classes:
            self._end_card()
            self.card = {
                "card_pos": len(self.cards),
                "has_title": False,
                "href": None,
                "title": None,
                "has_badge": False,
                "badge": None,
                "date_text": None,
            }
            self.cards.append(self.card)
            self.depth = 1
            return
        if self.card is None:
            return
        if tag == "div":
            self.depth += 1
            if self.date_class in classes and self.card["date_text"] is None:
                self._end_capture()  # of a link that was never closed
                self.capture, self.capture_depth, self.buffer = "date_text", self.depth, []
        elif tag == "a":
            if self.capture in ("title", "badge"):
                self._end_capture()
            if self.title_classes <= classes and not self.card["has_title"]:
                self.card["has_title"] = True
                self.card["href"] = _attr(attrs, "href")
                self.capture, self.buffer = "title", []
            elif self.badge_classes <= classes and not self.card["has_badge"]:
                self.card["has_badge"] = True
                self.capture, self.buffer = "badge", []

    def handle_endtag(self, tag):
        if self.card is None:
            return
        if tag == "a" and self.capture in ("title", "badge"):
            self._end_capture()
        elif tag == "div":
            if self.capture == "date_text" and self.depth == self.capture_depth:
                self._end_capture()
            self.depth -= 1
            if self.depth <= 0:
                self._end_card()

    def handle_data(self, data):
        if self.capture is not None:
            self.buffer.append(data)


class _ThreadScanner(HTMLParser):
    """Collects the text of every closed comment span and its like counter.

    A span inside a comment belongs to its text.  Likes count only inside the
    div that follows the comment's parent element, whatever kind that is.
    """

    TAGS = None

    def capturing(self) -> bool:
        return self.in_text or self.in_likes

    def __init__(self, text_class, likes_class):
        super().__init__(convert_charrefs=True)
        self.text_class = text_class
        self.likes_class = likes_class
        self.comments: list[dict] = []
        self.open: list[str] = []
        self.in_text = False
        self.in_likes = False
        self.buffer: list[str] = []
        self.level = 0  # elements around the current comment
        self.tools = -1  # elements around the div that may hold its likes; -1 outside of it
        self.pending = None  # last closed comment still waiting for its likes

    def handle_starttag(self, tag, attrs):
        if tag == "span" and not self.in_text and self.text_class in _classes(attrs):
            self.pending = None
            self.in_text, self.in_likes, self.buffer = True, False, []
            self.level, self.tools = len(self.open), -1
        elif self.pending is not None:
            if tag == "div" and self.tools < 0 and len(self.open) == self.level - 1:
                self.tools = len(self.open)
            elif tag == "em" and self.tools >= 0 and self.likes_class in _classes(attrs):
                self.in_likes, self.buffer = True, []
        if tag not in _VOID:
            self.open.append(tag)

    def handle_endtag(self, tag):
        if tag not in self.open:
            return
        while self.open.pop() != tag:
            pass
        depth = len(self.open)
        if self.in_text:
            if depth <= self.level:
                if depth == self.level and tag == "span":
                    self.pending = {"text": "".join(self.buffer), "likes_text": None}
                    self.comments.append(self.pending)
                self.in_text, self.buffer = False, []
        elif self.pending is not None:
            if tag == "em" and self.in_likes:
                self.pending["likes_text"] = "".join(self.buffer)
                self.pending = None
            elif depth <= self.tools or depth < self.level - 1:
                self.pending = None
            if self.pending is None:
                self.in_likes, self.buffer = False, []

    def handle_data(self, data):
        if self.in_text or self.in_likes:
            self.buffer.append(data)


# Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# One start tag, end tag or comment.  Attribute values may be quoted with
# either quote and hold '>' inside quotes.
_TAG = re.compile(
    r"<(?:!--.*?--\s*>|(/?)([A-Za-z][A-Za-z0-9:_-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>)",
    re.S,
)
_ATTR = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


def _attrs(text: str) -> list[tuple[str, str | None]]:
    out = []
    for m in _ATTR.finditer(text):
        value = m.group(2) if m.group(2) is not None else m.group(3) if m.group(3) is not None else m.group(4)
        out.append((m.group(1).lower(), None if value is None else unescape(value)))
    return out


def _drive(handler, html: str) -> None:
    """Feed ``html`` to a scanner's start/end/data handlers with a regex tokenizer.

    Several times faster than ``HTMLParser.feed`` on portal pages, and equal
    to it on them: text is entity-decoded, tag and attribute names are
    lower-cased, comments are skipped and a cut-off tag at the end is text.
    """
    pos = 0
    tags = handler.TAGS
    for m in _TAG.finditer(html):
        if m.start() > pos and handler.capturing():
            chunk = html[pos:m.start()]
            handler.handle_data(unescape(chunk) if "&" in chunk else chunk)
        pos = m.end()
        name = m.group(2)
        if name is None:
            continue
        name = name.lower()
        if tags is not None and name not in tags:
            continue
        if m.group(1):
            handler.handle_endtag(name)
        else:
            body = m.group(3)
            handler.handle_starttag(name, _attrs(body))
            if body.rstrip().endswith("/"):
                handler.handle_endtag(name)
    if pos < len(html) and handler.capturing():
        chunk = html[pos:]
        handler.handle_data(unescape(chunk) if "&" in chunk else chunk)


def scan_listing(html: str | None) -> list[dict] | None:
    """Raw fields of every card of one listing page, in document order."""
    if html is None:
        return None
    scanner = _ListingScanner(
        config.CARD_CLASS, config.TITLE_LINK_CLASSES, config.BADGE_CLASSES, config.DATE_CLASS
    )
    _drive(scanner, html)
    scanner._end_card()
    return scanner.cards


def scan_thread(html: str | None) -> list[dict] | None:
    """Text and raw like counter of every closed comment span of one thread page."""
    if html is None:
        return None
    scanner = _ThreadScanner(config.COMMENT_TEXT_CLASS, config.LIKES_CLASS)
    _drive(scanner, html)
    return scanner.comments


#: Bytes of pages whose fields are held as Python objects at a time.
SCAN_BYTES = 2 << 20
_CARDS = pa.list_(pa.struct([("card_pos", pa.int32()), ("has_title", pa.bool_()), ("href", pa.string()), ("title", pa.string()), ("has_badge", pa.bool_()), ("badge", pa.string()), ("date_text", pa.string())]))
_COMMENTS = pa.list_(pa.struct([("text", pa.string()), ("likes_text", pa.string())]))


def scan_pages(batches: Iterator[pa.Array], scan: Callable[[str | None], list[dict] | None], kind: pa.DataType) -> Iterator[pa.Array]:
    """``scan`` of every page, in arrays of about ``SCAN_BYTES`` of pages, one page at least."""
    for pages in batches:
        part = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(pages), 0), np.int64)) // SCAN_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(pages)]
        for start, end in zip(edges, edges[1:]):
            yield pa.array([scan(h.as_py()) for h in pages[start:end]], kind)


# Spark evaluates an expression again for each filter that it moves below it,
# unless the expression is marked as non-deterministic.  Each page is to be
# scanned once.


@F.arrow_udf(CARD_FIELDS)
def _listing_cards(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return scan_pages(pages, scan_listing, _CARDS)


@F.arrow_udf(COMMENT_FIELDS)
def _thread_comments(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return scan_pages(pages, scan_thread, _COMMENTS)


_listing_cards, _thread_comments = _listing_cards.asNondeterministic(), _thread_comments.asNondeterministic()


def listing_cards(c) -> Column:
    """``array<struct>`` of raw card fields of a listing page's HTML."""
    ship_library()
    return _listing_cards(F.col(c) if isinstance(c, str) else c)


def thread_comments(c) -> Column:
    """``array<struct<text, likes_text>>`` of a thread page's HTML."""
    ship_library()
    return _thread_comments(F.col(c) if isinstance(c, str) else c)
