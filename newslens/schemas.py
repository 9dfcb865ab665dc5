"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

COMMENT = T.StructType(
    [
        T.StructField("comment", T.StringType()),
        T.StructField("likes", T.LongType()),
    ]
)
COMMENT_LIST = T.ArrayType(COMMENT)

ARTICLE_ROWS = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("total_comments", T.LongType()),
        T.StructField("comments", T.StringType()),
        T.StructField("crawled_at", T.TimestampNTZType()),
    ]
)

ARTICLE_DOCS = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("total_comments", T.LongType()),
        T.StructField("comments", COMMENT_LIST),
        T.StructField("crawled_at", T.TimestampNTZType()),
    ]
)

# The typed article table shared by both exports.
ARTICLES = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("total_comments", T.LongType()),
        T.StructField("crawled_at", T.TimestampNTZType()),
        T.StructField("comments", COMMENT_LIST),
        T.StructField("parse_ok", T.BooleanType()),
    ]
)

LISTING_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("section_code", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

THREAD_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

LABELLED_COMMENTS = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("keyword_rank", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("comment_text", T.StringType()),
        T.StructField("likes", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("labelled_at", T.TimestampNTZType()),
    ]
)

KEYWORD_LISTS = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

STOPWORDS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

TABLES = {
    "article_rows": ARTICLE_ROWS,
    "article_docs": ARTICLE_DOCS,
    "listing_pages": LISTING_PAGES,
    "thread_pages": THREAD_PAGES,
    "labelled_comments": LABELLED_COMMENTS,
    "keyword_lists": KEYWORD_LISTS,
    "stopwords": STOPWORDS,
}
