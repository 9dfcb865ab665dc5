"""Main text of web pages, without the templates of their sites.

A page's elements are hashed bottom-up, so equal subtrees have equal hashes.
Subtrees that stand on many different pages of a host are its template and are
deleted, inside an ``article`` or ``main`` element too: sharing boxes and lists
of links stand there as well.  Its paragraphs, headings and quotes are never
template, as copied passages are text.  Markup that names its purpose (menus,
footers, adverts, scripts) goes without counting, and an ``article`` or ``main``
element, where there is one, bounds the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.tokens import slices
from newslens.session import cut_lineage, ship_library

#: A subtree is template if it stands on so many different pages of a host, and on such a share of them.
MIN_PAGES, MIN_SHARE = 10, 0.2

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_SPACE = re.compile(r"\s+")
#: Elements without an end tag, elements whose content is no markup, and elements inside a line of text.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
#: Elements that never hold main text, and words of a class, id or role that say the same.
_DROPPED = frozenset("script style noscript template iframe object embed svg canvas nav header footer aside form button select textarea input menu dialog head title noembed noframes xmp".split())
_PURPOSE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promos promotion banner nav navbar navigation menu menus breadcrumb breadcrumbs sidebar footer masthead "
    "cookie cookies consent notice notices newsletter subscribe subscription signup social share sharing related recommended teaser teasers comment comments disqus reply replies "
    "pagination pager popup modal search login skip complementary contentinfo".split()
)
#: What such words may be joined with in a name; any other word, as in share-price, makes it a name of text.
_LAYOUT = frozenset(
    "site page main global local top bottom left right upper lower header head body text inner outer content area bar box block wrap wrapper container row col column section group list item items "
    "link links button buttons icon icons form field widget slot unit panel primary secondary mobile desktop sticky fixed inline user reader readers thread count legal gdpr "
    "article articles post posts story stories news media google dfp to the and".split()
)
#: Start tags that end an open element of the second kind.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements whose id is an anchor.
_ANCHORED = frozenset("h1 h2 h3 h4 h5 h6 p section article".split())
_IN_PARAGRAPH = _INLINE | {"p"}
_MAIN = ("article", "main")
#: Elements of running text.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_TREES = pa.list_(pa.struct([("tree", pa.int64()), ("first", pa.int32()), ("end", pa.int32())]))


@lru_cache(maxsize=10_000)
def _is_purpose(name: str) -> bool:
    """Whether a class, id or role as a whole says that an element holds no main text."""
    parts = [p for p in re.split(r"[-_]+", name.lower()) if p and not p.isdigit()]
    return any(p in _PURPOSE for p in parts) and all(p in _PURPOSE or p in _LAYOUT for p in parts)


def _dropped(tag: str, attributes: list[tuple[str, str]]) -> bool:
    """Whether an element holds no main text, by its tag or names.

    The ids of headings, paragraphs and sections are anchors made from their
    text, so these don't count.
    """
    if tag in _DROPPED:
        return True
    named = [value for key, value in attributes if key.lower() != "id" or tag not in _ANCHORED]
    return tag not in ("body", "html", "main") and any(_is_purpose(name) for value in named for name in value.split())


class _Element:
    __slots__ = ("tag", "dropped", "digest", "first", "inside")

    def __init__(self, tag: str, dropped: bool, first: int, inside: bool, names: str):
        self.tag, self.dropped, self.first, self.inside = tag, dropped, first, inside
        self.digest = xxhash.xxh64(f"{tag} {names}")


def page_blocks(page: str | None) -> tuple[list[str], list[tuple[int, int, int]]]:
    """Blocks of text in page order, and the subtrees that hold them as ``(hash, first block, end)``.

    If the page has an ``article`` or ``main`` element with text, only blocks
    in one come.  Subtrees beside it then hold none of the blocks, but show what
    the site repeats.  Subtrees in it come unless they hold running text or half
    of all the text: that is the article, however often it is copied.  Of
    subtrees that hold the same blocks only the innermost comes, since it stands
    wherever the others do.
    """
    page = page or ""
    texts: list[str] = []
    trees: list[tuple[int, int, int]] = []
    prose = 0  # end of the last running text in an article
    within: list[bool] = []
    line: list[str] = []
    stack = [_Element("", False, 0, False, "")]
    open_tags: Counter = Counter()

    def flush() -> None:
        text = _SPACE.sub(" ", "".join(line)).strip()
        line.clear()
        if text:
            texts.append(text)
            within.append(stack[-1].inside)
            stack[-1].digest.update(text)

    def close() -> None:
        nonlocal prose
        e = stack[-1]
        if e.tag not in _INLINE:
            flush()
        stack.pop()
        open_tags[e.tag] -= 1
        value = e.digest.intdigest()
        stack[-1].digest.update(value.to_bytes(8, "little"))
        if e.inside and e.tag in _PROSE and len(texts) > e.first:
            prose = len(texts)
        if e.tag not in _INLINE and e.tag not in ("body", "html", *_MAIN) and len(texts) > e.first >= prose and (not trees or trees[-1][1:] != (e.first, len(texts))):
            trees.append((value - (1 << 63), e.first, len(texts)))

    def close_through(tags: frozenset | set, passing: frozenset | set) -> None:
        """Close the nearest open element of ``tags`` if only ``passing`` ones stand above it."""
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                while len(stack) > depth:
                    close()
                return
            if stack[depth].tag not in passing:
                return

    at = 0
    while True:
        m = _MARKUP.search(page, at)
        if not stack[-1].dropped:
            line.append(html.unescape(page[at : m.start() if m else len(page)]))
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        block = tag not in _INLINE
        if m[1]:
            if open_tags[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        if tag == "br":
            line.append(" ")
            continue
        if block:
            close_through({"p"}, _IN_PARAGRAPH)
            if tag in _ENDS:
                close_through(_ENDS[tag], _IN_PARAGRAPH | _ENDS[tag])
            flush()
        if tag in _VOID:
            continue
        if tag in _RAW:
            end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        attributes = [(key, a or b or c) for key, a, b, c in _ATTRIBUTE.findall(m[3])] if m[3] else []
        parent = stack[-1]
        dropped = parent.dropped or _dropped(tag, attributes)
        stack.append(_Element(tag, dropped, len(texts), parent.inside or tag in _MAIN and not dropped, " ".join(value for _, value in attributes)))
        open_tags[tag] += 1
    while len(stack) > 1:
        close()
    flush()
    if not any(within):
        return texts, trees
    # Number of article blocks, and of their characters, before each block.
    before = [0, *accumulate(map(int, within))]
    chars = [0, *accumulate(len(text) * inside for text, inside in zip(texts, within))]
    found = [(tree, before[first], before[end]) for tree, first, end in trees if 2 * (chars[end] - chars[first]) < chars[-1]]
    return [text for text, inside in zip(texts, within) if inside], found


def host(url: Column) -> Column:
    """Host name of an address in lower case; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(id, url, text)``: the main text of every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order.  A null or empty
    page, and one without main text, gives an empty text.  Repeated rows each
    give their own row.  Pages of a host with the same text count once, so
    copies of a page don't make its text a template; a page without a host name
    belongs to the host "".

    Only hashes are counted and joined; a template is looked up by host and
    hash, so a host with a third of all pages is spread over the tasks.
    """
    ship_library(pages.sparkSession)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [page_blocks(x) for x in batch.column("html").to_pylist()]
            blocks = pa.array([texts for texts, _ in found], pa.list_(pa.string()))
            subtrees = pa.array([[dict(zip(("tree", "first", "end"), t)) for t in trees] for _, trees in found], _TREES)
            yield pa.record_batch([*(batch.column(c) for c in ("id", "url", "key", "host")), blocks, subtrees], ["id", "url", "key", "host", "blocks", "trees"])

    source = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.xxhash64(id_column, url_column, html_column).alias("key"), host(F.col(url_column)).alias("host"), F.col(html_column).cast("string").alias("html")
    )
    id_type = source.schema["id"].dataType.simpleString()
    read = source.mapInArrow(blocks, f"id {id_type}, url string, key long, host string, blocks array<string>, trees array<struct<tree:long,first:int,end:int>>")
    trees = cut_lineage(read.where(F.size("blocks") > 0).select("key", "host", F.xxhash64("blocks").alias("content"), F.explode_outer("trees").alias("t")).select("key", "host", "content", "t.*"))
    sizes = trees.select("host", "content").distinct().groupBy("host").agg((F.count(F.lit(1)) * MIN_SHARE).alias("least"))
    template = trees.where("tree is not null").select("host", "tree", "content").distinct().groupBy("host", "tree").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= MIN_PAGES)
    template = template.join(sizes, "host").where("pages >= least").select("host", "tree")
    # Subtrees lie inside or beside each other; of those by first block, the longest first, one that ends later than all before stands alone.
    spans = F.array_sort(F.collect_set(F.struct("first", (-F.col("end")).alias("before"))))
    outer = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<first:int,end:int>>").alias("found")),
        lambda state, s: F.when(-s["before"] > state["end"], F.struct((-s["before"]).alias("end"), F.concat(state["found"], F.array(F.struct(s["first"].alias("first"), (-s["before"]).alias("end")))).alias("found"))).otherwise(state),
        lambda state: state["found"],
    )
    deleted = trees.where("end > first").join(template, ["host", "tree"]).groupBy("key").agg(outer.alias("deleted"))
    kept = F.filter("blocks", lambda block, i: ~F.exists("deleted", lambda d: (i >= d["first"]) & (i < d["end"])))
    text = F.array_join(F.when(F.col("deleted").isNull(), F.col("blocks")).otherwise(kept), " ")
    return read.join(deleted, "key", "left").select(F.col("id").alias(id_column), F.col("url").alias(url_column), text.alias("text"))
