"""Keyword-file jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators import keywords
from newslens.sources import pages
from newslens.sources.tables import read_table


def read_keyword_files(spark: SparkSession, base: str) -> DataFrame:
    """Raw keyword-file lines to ranked keyword lists."""
    return keywords.read_keyword_lists(read_table(spark, base, "keyword_lists"))


def chosen_list(lines: DataFrame, list_id: int | None = None) -> DataFrame:
    """The rows of one keyword file, by default the one with the smallest id."""
    return lines.where(F.col("list_id") == (lines.agg(F.min("list_id")).scalar() if list_id is None else list_id))


def keyword_list_hits(spark: SparkSession, base: str) -> DataFrame:
    """Per listed keyword: article rows and distinct articles whose headline holds it."""
    return keywords.keyword_hits(read_table(spark, base, "article_rows"), read_keyword_files(spark, base))


def keyword_trend_daily(spark: SparkSession, base: str, list_id: int | None = None) -> DataFrame:
    """Daily distinct listed articles whose headline holds each keyword of one list.

    ``list_id`` chooses the keyword file; by default the first file.
    """
    lists = chosen_list(read_keyword_files(spark, base), list_id)
    cards = pages.extract_listing_cards(read_table(spark, base, "listing_pages"))
    return keywords.keyword_trend_daily(cards, lists)


# Reference SQL (DuckDB dialect) over the stored tables registered as views.

_SPACE = r"[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]"

READ_KEYWORD_FILES_SQL = rf"""
WITH k AS (
  SELECT list_id, line_no,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(line, '\p{{Nd}}', '', 'g'),
           '^{_SPACE}+|{_SPACE}+$', '', 'g'), '^''+|''+$', '', 'g'), '^{_SPACE}+|{_SPACE}+$', '', 'g') AS keyword
  FROM keyword_lists)
SELECT list_id, CAST(row_number() OVER (PARTITION BY list_id ORDER BY line_no) AS INTEGER) AS rank, keyword
FROM k WHERE keyword <> ''"""

KEYWORD_LIST_HITS_SQL = f"""
WITH kw AS ({READ_KEYWORD_FILES_SQL}),
m AS (SELECT kw.list_id, kw.rank, count(*) AS n_rows, count(DISTINCT a.article_id) AS n_articles
      FROM kw JOIN article_rows a ON contains(a.title, kw.keyword) GROUP BY 1, 2)
SELECT kw.list_id, kw.rank, kw.keyword, coalesce(m.n_rows, 0) AS n_rows, coalesce(m.n_articles, 0) AS n_articles
FROM kw LEFT JOIN m USING (list_id, rank)"""
