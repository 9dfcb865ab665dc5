"""Comment and article jobs over the two article exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.literals import parse_comments
from newslens.operators import articles, comments, keywords
from newslens.operators.ranking import top_k_per_group
from newslens.plans.headlines import top_hot_headline_words
from newslens.plans.keywords import chosen_list, read_keyword_files
from newslens.session import cut_lineage, new_output_dir
from newslens.sources.files import write_csv
from newslens.sources.tables import read_table


def parse_article_rows(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed flat export; writes the table and quarantines unparsable cells.

    Writes ``{out}/articles`` (Parquet, nested comments) and
    ``{out}/quarantine`` (rows with ``parse_ok`` false and their raw cell),
    and returns the written typed table.
    """
    out = out or new_output_dir(spark, "parse_article_rows")
    rows = read_table(spark, base, "article_rows")
    parsed = rows.withColumn("_p", parse_comments("comments"))
    parsed.write.mode("overwrite").parquet(f"{out}/parsed")
    staged = spark.read.parquet(f"{out}/parsed")
    staged.where(~F.col("_p.parse_ok")).select(
        "article_id", "title", "date_text", "total_comments", "crawled_at", F.col("comments").alias("raw_comments")
    ).write.mode("overwrite").parquet(f"{out}/quarantine")
    typed = staged.select(
        "article_id", "title", "date_text", "total_comments", "crawled_at",
        F.col("_p.comments").alias("comments"), F.col("_p.parse_ok").alias("parse_ok"),
    )
    typed.write.mode("overwrite").parquet(f"{out}/articles")
    return spark.read.parquet(f"{out}/articles")


def ingest_article_docs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed nested export; writes the table and returns it."""
    out = out or new_output_dir(spark, "ingest_article_docs")
    comments.ingest_article_docs(read_table(spark, base, "article_docs")).write.mode("overwrite").parquet(f"{out}/articles")
    return spark.read.parquet(f"{out}/articles")


def _typed_flat(spark: SparkSession, base: str) -> DataFrame:
    return comments.parse_article_rows(read_table(spark, base, "article_rows"))


def union_article_exports(spark: SparkSession, base: str) -> DataFrame:
    """Both exports stacked into one typed table with each row's source."""
    nested = comments.ingest_article_docs(read_table(spark, base, "article_docs"))
    return comments.union_exports(_typed_flat(spark, base), nested)


def article_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each article over all crawls of both exports."""
    return articles.history(union_article_exports(spark, base))


def reconcile_article_exports(spark: SparkSession, base: str) -> DataFrame:
    """Per article: what the flat and the nested export share and what only one of them has."""
    return comments.reconcile_exports(union_article_exports(spark, base))


def flatten_comments(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean comment rows of the flat export; writes the comment table."""
    out = out or new_output_dir(spark, "flatten_comments")
    comments.flatten_comments(read_table(spark, base, "article_rows")).write.mode("overwrite").parquet(f"{out}/comments")
    return spark.read.parquet(f"{out}/comments")


def _top_liked(spark: SparkSession, base: str) -> DataFrame:
    flat = comments.flatten_comments(read_table(spark, base, "article_rows"))
    return cut_lineage(comments.top_liked_comments(flat))


def top_liked_comments(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The 100 most-liked comments of hot articles; writes them as CSV with a header."""
    out = out or new_output_dir(spark, "top_liked_comments")
    top = _top_liked(spark, base)
    write_csv(top, f"{out}/top_liked_comments", header=True)
    return top


def best_comments(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The most-liked comments report (article, title, comment, likes); CSV without header."""
    out = out or new_output_dir(spark, "best_comments")
    report = comments.best_comments(_top_liked(spark, base))
    write_csv(report, f"{out}/best_comments", header=False)
    return report


def comments_by_keyword(spark: SparkSession, base: str) -> DataFrame:
    """Each comment tagged with every top hot-headline word its title contains.

    Titles are matched per article row before the comments are exploded, so
    the keyword join costs article rows, not comment rows.
    """
    kw = top_hot_headline_words(spark, base).select("rank", F.col("word").alias("keyword"))
    return _tagged_comments(spark, base, kw, bounded=True)


def comments_by_keyword_file(spark: SparkSession, base: str, list_id: int | None = None) -> DataFrame:
    """Each comment tagged with every keyword of a supplied keyword file that its title contains.

    ``list_id`` chooses the file, by default the one with the smallest id.
    """
    return _tagged_comments(spark, base, chosen_list(read_keyword_files(spark, base), list_id).select("rank", "keyword"))


def _tagged_comments(spark: SparkSession, base: str, kw: DataFrame, bounded: bool = False) -> DataFrame:
    """Comments of the titles that hold a keyword; only their cells are parsed."""
    rows = read_table(spark, base, "article_rows").select("article_id", "title", "total_comments", "crawled_at", "comments")
    tagged = keywords.contains_join(comments.clean_titles(rows), "title", kw, bounded=bounded)
    typed = tagged.withColumn("comments", parse_comments("comments")["comments"])
    exploded = comments.explode_comments(typed, keep=("rank", "keyword", "article_id", "title", "crawled_at"))
    return exploded.select("rank", "keyword", "article_id", "title", "crawled_at", "comment_pos", "comment_text", "likes")


def top_liked_comments_per_keyword(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per top hot-headline word, its ``k`` most-liked tagged comments.

    Ties: article_id, crawled_at, comment_pos, comment_text.  The per-keyword
    ranking keeps at most ``k`` rows per keyword inside each task before the
    shuffle, so a keyword that tags a third of all comments costs k rows per
    task.
    """
    order = [
        F.col("likes").desc(),
        F.col("article_id").asc(),
        F.col("crawled_at").asc(),
        F.col("comment_pos").asc(),
        F.col("comment_text").asc(),
    ]
    ranked = top_k_per_group(comments_by_keyword(spark, base), k, ["rank"], order, "comment_rank")
    return ranked.select(
        "rank", "keyword", F.col("comment_rank").cast("int"), "article_id", "title", "crawled_at", "comment_pos", "comment_text", "likes"
    )


def keyword_like_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per top headline word: tagged comments, articles and like statistics."""
    return keywords.keyword_like_stats(comments_by_keyword(spark, base))


def explode_json_comments(spark: SparkSession, base: str) -> DataFrame:
    """One row per element of comment cells that are strict JSON arrays."""
    return comments.explode_json_comments(read_table(spark, base, "article_rows"))


def latest_article_crawl(spark: SparkSession, base: str) -> DataFrame:
    """The most recent crawl of each article of the flat export."""
    return articles.latest_crawl(_typed_flat(spark, base))


def comment_coverage_by_article(spark: SparkSession, base: str) -> DataFrame:
    """Badge count against collected comments in each article's latest crawl."""
    return articles.comment_coverage(latest_article_crawl(spark, base))


def office_comment_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per press office: articles, hot articles, badge total, comments and likes."""
    return articles.office_activity(latest_article_crawl(spark, base))


def top_commented_articles(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` articles with the largest badge in their latest crawl."""
    return articles.top_commented(latest_article_crawl(spark, base), k)


# Reference SQL (DuckDB dialect) over the stored tables registered as views.

INGEST_ARTICLE_DOCS_SQL = """
SELECT article_id, title, date_text, total_comments, crawled_at,
       list_filter(comments, lambda x: x.comment IS NOT NULL AND x.likes IS NOT NULL) AS comments,
       comments IS NOT NULL AS parse_ok
FROM article_docs"""
