"""Article exports to typed comment tables.

Both exports are mapped onto one typed article table (``schemas.ARTICLES``):
the flat export by parsing its list-text cell, the nested one by dropping
incomplete elements.  Comment rows come from ``posexplode`` over the kept
pairs; no step shuffles.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.config import HOT_MIN_COMMENTS
from newslens.functions.literals import parse_comments
from newslens.functions.text import normalize_space
from newslens.operators.ranking import top_k
from newslens.operators.words import hot_rows
from newslens.session import ship_library

ARTICLE_COLUMNS = ["article_id", "title", "date_text", "total_comments", "crawled_at", "comments", "parse_ok"]


def parse_article_rows(rows: DataFrame) -> DataFrame:
    """Typed article table of the flat export, one row per input row.

    ``comments`` holds the well-formed ``(comment, likes)`` pairs of the cell;
    ``parse_ok`` is false (and ``comments`` null) for null, empty or
    unparsable cells.
    """
    parsed = rows.withColumn("_p", parse_comments("comments"))
    return parsed.select(
        "article_id",
        "title",
        "date_text",
        "total_comments",
        "crawled_at",
        F.col("_p.comments").alias("comments"),
        F.col("_p.parse_ok").alias("parse_ok"),
    )


def ingest_article_docs(docs: DataFrame) -> DataFrame:
    """Typed article table of the nested export, one row per input row."""
    kept = F.filter("comments", lambda e: e["comment"].isNotNull() & e["likes"].isNotNull())
    return docs.select(
        "article_id",
        "title",
        "date_text",
        "total_comments",
        "crawled_at",
        kept.alias("comments"),
        F.col("comments").isNotNull().alias("parse_ok"),
    )


def union_exports(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Both typed tables stacked by column name, with their ``source``."""
    return (
        flat.select(F.lit("flat").alias("source"), *ARTICLE_COLUMNS)
        .unionByName(nested.select(F.lit("nested").alias("source"), *ARTICLE_COLUMNS))
    )


def reconcile_exports(exports: DataFrame) -> DataFrame:
    """Per article: rows, matching titles and comment texts of the two stacked exports.

    Titles and comment texts are compared exactly.  Values are counted per
    article and value first, so the rows of a hot article never meet in one
    task, and repeated rows change only the row counts.
    """
    value = lambda kind, text: F.struct(F.lit(kind).alias("kind"), text.alias("text"))
    texts = F.transform(F.coalesce("comments", F.array()), lambda c: value("comment", c["comment"]))
    values = F.concat(F.array(value("row", F.lit(None).cast("string")), value("title", F.col("title"))), F.array_distinct(texts))
    found = (
        exports.select("article_id", "source", F.explode(values).alias("v"))
        .groupBy("article_id", "v.kind", "v.text")
        .agg(F.count_if(F.col("source") == "flat").alias("flat"), F.count_if(F.col("source") == "nested").alias("nested"))
    )
    rows, text = F.col("kind") == "row", (F.col("kind") == "comment") & F.col("text").isNotNull()
    in_flat, in_nested = F.col("flat") > 0, F.col("nested") > 0
    counts = found.groupBy("article_id").agg(
        F.sum(F.when(rows, F.col("flat"))).alias("n_flat"),
        F.sum(F.when(rows, F.col("nested"))).alias("n_nested"),
        F.bool_or((F.col("kind") == "title") & F.col("text").isNotNull() & in_flat & in_nested).alias("same"),
        F.count_if(text & in_flat & in_nested).alias("texts_both"),
        F.count_if(text & in_flat & ~in_nested).alias("texts_flat_only"),
        F.count_if(text & ~in_flat & in_nested).alias("texts_nested_only"),
    )
    title_match = F.when((F.col("n_flat") > 0) & (F.col("n_nested") > 0), F.col("same")).alias("title_match")
    return counts.select("article_id", "n_flat", "n_nested", title_match, "texts_both", "texts_flat_only", "texts_nested_only")


def clean_titles(articles: DataFrame) -> DataFrame:
    """Normalise title whitespace and drop titles holding a double quote.

    Null titles are kept.
    """
    cleaned = articles.withColumn("title", normalize_space("title"))
    return cleaned.where(F.col("title").isNull() | ~F.col("title").contains('"'))


def explode_comments(articles: DataFrame, keep=("article_id", "title", "total_comments", "crawled_at")) -> DataFrame:
    """One row per complete comment of a typed article table.

    ``comment_pos`` is the 0-based position among the complete comments.
    """
    complete = F.filter("comments", lambda e: e["comment"].isNotNull() & e["likes"].isNotNull())
    return articles.select(*keep, F.posexplode(complete).alias("comment_pos", "_c")).select(
        *keep,
        F.col("comment_pos").cast("int").alias("comment_pos"),
        F.col("_c.comment").alias("comment_text"),
        F.col("_c.likes").alias("likes"),
    )


def flatten_comments(rows: DataFrame) -> DataFrame:
    """Flat export to clean comment rows.

    Columns: article_id, title, total_comments, crawled_at, comment_pos,
    comment_text, likes.
    """
    cleaned = clean_titles(rows.select("article_id", "title", "total_comments", "crawled_at", "comments"))
    typed = cleaned.withColumn("comments", parse_comments("comments")["comments"])
    return explode_comments(typed)


def top_liked_comments(comments: DataFrame, k: int = 100, min_comments: int = HOT_MIN_COMMENTS) -> DataFrame:
    """The ``k`` most-liked comments of hot articles, ranked 1..k.

    Ties: article_id, crawled_at, comment_pos, title, comment_text.
    """
    order = [
        F.col("likes").desc(),
        F.col("article_id").asc(),
        F.col("crawled_at").asc(),
        F.col("comment_pos").asc(),
        F.col("title").asc(),
        F.col("comment_text").asc(),
    ]
    best = top_k(hot_rows(comments, min_comments), k, order)
    return best.select(
        F.col("rank").cast("int"),
        "article_id",
        "title",
        "total_comments",
        "crawled_at",
        "comment_pos",
        "comment_text",
        "likes",
    )


def best_comments(top: DataFrame) -> DataFrame:
    """The report projection of the most-liked comments."""
    return top.select("rank", "article_id", "title", "comment_text", "likes")


class _RawNumber(str):
    """A JSON number kept exactly as written."""


def _reject_constant(name):
    raise ValueError(f"not strict JSON: {name}")


def json_array_elements(text):
    """Elements of a strict JSON array as text, or None if ``text`` is not one.

    A string element gives its value; any other element gives its compact JSON
    text with keys in their original order and numbers as written.
    """
    if text is None:
        return None
    decoder = json.JSONDecoder(
        object_pairs_hook=lambda pairs: _Object(pairs),
        parse_float=_RawNumber,
        parse_int=_RawNumber,
        parse_constant=_reject_constant,
    )
    try:
        value = decoder.decode(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, list):
        return None
    out = []
    for element in value:
        if isinstance(element, str) and not isinstance(element, _RawNumber):
            out.append(_safe(element))
        else:
            out.append(_safe(_to_json(element)))
    return out


class _Object(list):
    """A JSON object as its ordered (key, value) pairs."""


def _to_json(value) -> str:
    if isinstance(value, _RawNumber):
        return str(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if value is None:
        return "null"
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, _Object):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _to_json(v) for k, v in value) + "}"
    return "[" + ",".join(_to_json(v) for v in value) + "]"


def _safe(text: str) -> str:
    """Text that Arrow can encode: lone surrogates become U+FFFD."""
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-8", "surrogatepass").decode("utf-8", "replace")


_JSON_VALUE_START = r'[\]"{\-0-9tfn]'
_JSON_ARRAY_START = rf"\A[ \t\n\r]*\[[ \t\n\r]*(?:{_JSON_VALUE_START}|\[[ \t\n\r]*(?:{_JSON_VALUE_START}|\[))"


@F.pandas_udf(T.ArrayType(T.StringType()))
def _json_elements(cells: pd.Series) -> pd.Series:
    return pd.Series([json_array_elements(None if c is None else str(c)) for c in cells])


def explode_json_comments(rows: DataFrame) -> DataFrame:
    """One row per element of cells that are strict JSON arrays.

    Columns: article_id, crawled_at, title, element_pos, element.
    """
    ship_library()
    # After an opening bracket, JSON allows only a value start or the closing
    # bracket; Python-quoted cells such as [['a', 1]] fail this at once and
    # never reach the decoder.
    could_be_json = F.col("comments").rlike(_JSON_ARRAY_START)
    cells = F.when(could_be_json, F.col("comments"))
    return rows.select(
        "article_id", "crawled_at", "title", F.posexplode(_json_elements(cells)).alias("element_pos", "element")
    ).withColumn("element_pos", F.col("element_pos").cast("int"))
