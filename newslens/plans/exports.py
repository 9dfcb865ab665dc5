"""Publishing and reading back files: CSV, JSON Lines, text lists, rank folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.functions.literals import comments_to_text
from newslens.functions.records import line_fields
from newslens.functions.text import strip_space
from newslens.plans.comments import _top_liked, comments_by_keyword
from newslens.plans.headlines import top_hot_headline_words
from newslens.schemas import ARTICLE_DOCS
from newslens.session import cut_lineage, new_output_dir
from newslens.sources.files import (
    read_csv,
    read_json,
    read_numbered_lines,
    write_csv,
    write_json,
    write_single_csv,
    write_single_text,
)
from newslens.sources.tables import read_table

# Header names of the flat article CSV, in column order.
ARTICLE_CSV_HEADER = [
    ("article_id", "Index", T.LongType()),
    ("title", "Title", T.StringType()),
    ("date_text", "Date", T.StringType()),
    ("total_comments", "Total Comments", T.LongType()),
    ("comments", "Comments", T.StringType()),
    ("crawled_at", "Crawled At", T.TimestampNTZType()),
]

# Header names of the per-keyword comment files read by the sentiment step.
KEYWORD_CSV_HEADER = [
    ("keyword", "Keyword", T.StringType()),
    ("title", "Title", T.StringType()),
    ("comment_text", "Comment_Text", T.StringType()),
    ("likes", "Comment_Value", T.LongType()),
]

TOP_COMMENTS_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("article_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("total_comments", T.LongType()),
        T.StructField("crawled_at", T.TimestampNTZType()),
        T.StructField("comment_pos", T.IntegerType()),
        T.StructField("comment_text", T.StringType()),
        T.StructField("likes", T.LongType()),
    ]
)


def _header_schema(header) -> T.StructType:
    return T.StructType([T.StructField(h, t) for _, h, t in header])


def article_csv_round_trip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the flat export as CSV with a header and read it back unchanged."""
    out = out or new_output_dir(spark, "article_csv_round_trip")
    rows = read_table(spark, base, "article_rows")
    write_csv(rows.select(*[F.col(c).alias(h) for c, h, _ in ARTICLE_CSV_HEADER]), f"{out}/articles", header=True)
    back = read_csv(spark, f"{out}/articles", _header_schema(ARTICLE_CSV_HEADER), header=True)
    return back.select(*[F.col(f"`{h}`").alias(c) for c, h, _ in ARTICLE_CSV_HEADER])


def export_articles_json(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the nested export as JSON Lines (Unicode unescaped) and read it back."""
    out = out or new_output_dir(spark, "export_articles_json")
    write_json(read_table(spark, base, "article_docs"), f"{out}/articles")
    return read_json(spark, f"{out}/articles", ARTICLE_DOCS)


def export_top_comments_single_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish the most-liked comments as exactly one CSV file, in rank order."""
    out = out or new_output_dir(spark, "export_top_comments_single_csv")
    path = f"{out}/top_liked_comments.csv"
    write_single_csv(_top_liked(spark, base), path, [F.col("rank")], header=True)
    return read_csv(spark, path, TOP_COMMENTS_SCHEMA, header=True)


def keyword_comment_csv(tagged: DataFrame) -> DataFrame:
    """Keyword-tagged comments projected to the per-keyword file layout."""
    return tagged.select("rank", *[F.col(c).alias(h) for c, h, _ in KEYWORD_CSV_HEADER])


def read_keyword_comment_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``rank=N`` folder of keyword comment CSVs; rank from the folder."""
    schema = _header_schema(KEYWORD_CSV_HEADER).add("rank", T.IntegerType())
    back = read_csv(spark, path, schema, header=True)
    return back.select("rank", *[F.col(h).alias(c) for c, h, _ in KEYWORD_CSV_HEADER])


def keyword_comment_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write keyword-tagged comments as one CSV folder per rank and read them back."""
    out = out or new_output_dir(spark, "keyword_comment_files")
    write_csv(keyword_comment_csv(comments_by_keyword(spark, base)), f"{out}/by_rank", header=True, partition_by=["rank"])
    return read_keyword_comment_files(spark, f"{out}/by_rank")


def read_ranked_files(spark: SparkSession, path: str) -> DataFrame:
    """Union of ``comments{r}.csv`` / ``comment{r}.csv`` files, rank from the name."""
    back = read_csv(spark, path, _header_schema(KEYWORD_CSV_HEADER), header=True)
    rank = F.regexp_extract(F.col("_metadata.file_name"), r"^comments?([0-9]+)\.csv$", 1)
    return back.select(
        rank.cast("int").alias("rank"), *[F.col(h).alias(c) for c, h, _ in KEYWORD_CSV_HEADER]
    )


def export_keyword_count_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write top words as ``word<TAB>n`` lines and as a bare list; return the first file."""
    out = out or new_output_dir(spark, "export_keyword_count_lines")
    top = cut_lineage(top_hot_headline_words(spark, base))
    counts = top.select("rank", F.concat_ws("\t", "word", F.col("n").cast("string")).alias("value"))
    write_single_text(counts, f"{out}/keyword_counts.txt", [F.col("rank")])
    write_single_text(top.select("rank", F.col("word").alias("value")), f"{out}/keywords.txt", [F.col("rank")])
    lines = read_numbered_lines(spark, f"{out}/keyword_counts.txt")
    return lines.select(F.col("line_no").cast("int").alias("line_no"), "line")


def read_line_records(spark: SparkSession, path: str, min_fields: int = 4) -> DataFrame:
    """Article summary lines, one record per physical line.

    Skips the header, which is the first line of the whole input, lines with fewer than ``min_fields`` CSV fields
    and lines whose last field is not an integer.  Columns: line_no, index,
    title, total_comments.
    """
    lines = read_numbered_lines(spark, path).where(F.col("line_no") > 1)
    parsed = lines.select("line_no", line_fields("line").alias("f"))
    last = strip_space(F.element_at("f", -1))
    kept = parsed.where((F.size("f") >= min_fields) & last.rlike(r"\A[+-]?[0-9]+\z"))
    return kept.select(
        F.col("line_no").cast("bigint"),
        F.get("f", 0).try_cast("bigint").alias("index"),
        F.get("f", 1).alias("title"),
        last.try_cast("bigint").alias("total_comments"),
    )


POSITIONAL_COMMENTS = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("total_comments", T.IntegerType()),
        T.StructField("comment", T.StringType()),
        T.StructField("likes", T.IntegerType()),
    ]
)


def read_positional_comments(spark: SparkSession, path: str, schema: T.StructType = POSITIONAL_COMMENTS) -> DataFrame:
    """Headerless comma-delimited rows read by position with declared types.

    Empty fields, quoted or not, read as null.
    """
    back = read_csv(spark, path, schema, header=False)
    return back.select(
        *[
            (F.when(F.col(f.name) != "", F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
            for f in schema.fields
        ]
    )


def serialize_comment_cells(spark: SparkSession, base: str) -> DataFrame:
    """Nested comment lists rendered as one pair-list text cell per article row."""
    docs = read_table(spark, base, "article_docs").where(F.col("comments").isNotNull())
    return docs.select("article_id", "crawled_at", comments_to_text("comments").alias("comments_text"))


# Reference SQL (DuckDB dialect): both round trips give back their input.

ARTICLE_CSV_ROUND_TRIP_SQL = "SELECT article_id, title, date_text, total_comments, comments, crawled_at FROM article_rows"

EXPORT_ARTICLES_JSON_SQL = "SELECT article_id, title, date_text, total_comments, comments, crawled_at FROM article_docs"
