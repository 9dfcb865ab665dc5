"""Headline word jobs over the flat article export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import words
from newslens.sources.tables import read_table


def _titles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "article_rows").select("title", "total_comments")


def headline_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every headline word over all article rows."""
    return words.word_counts(_titles(spark, base))


def hot_headline_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every headline word over articles with 300+ comments."""
    return words.word_counts(words.hot_rows(_titles(spark, base)))


def top_headline_words(spark: SparkSession, base: str, k: int = 30) -> DataFrame:
    """The ``k`` commonest headline words, mis-decoded words repaired after ranking."""
    return words.top_words(headline_word_counts(spark, base), k)


def top_hot_headline_words(spark: SparkSession, base: str, k: int = 30) -> DataFrame:
    """The ``k`` commonest words of hot headlines, repaired after ranking."""
    return words.top_words(hot_headline_word_counts(spark, base), k)


def hot_vs_all_word_lift(spark: SparkSession, base: str, min_hot: int = 5) -> DataFrame:
    """How much more often each word appears in hot headlines than in all."""
    return words.word_lift(_titles(spark, base), min_hot)


def repair_mojibake_titles(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct title with its Latin-1 mis-decoding undone."""
    return words.repaired_titles(_titles(spark, base))


# Reference SQL (DuckDB dialect) over the stored tables registered as views,
# stating what the jobs above return.

_WORDS = r"""(SELECT lower(w) AS word, total_comments
     FROM (SELECT unnest(regexp_extract_all(title, '[\p{L}\p{Nd}_'']+')) AS w, total_comments FROM article_rows))"""

_REPAIR = r"""CASE WHEN regexp_full_match(word, '[\x{00}-\x{ff}]*')
     THEN coalesce(try(decode(unhex(array_to_string(
          list_transform(string_split(word, ''), lambda c: printf('%02x', unicode(c))), '')))), word)
     ELSE word END"""

HEADLINE_WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM {_WORDS} GROUP BY word"

HOT_HEADLINE_WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM {_WORDS} WHERE total_comments >= 300 GROUP BY word"

TOP_HEADLINE_WORDS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, {_REPAIR} AS word, n FROM (
  SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank
  FROM ({HEADLINE_WORD_COUNTS_SQL}) QUALIFY rank <= 30)"""

TOP_HOT_HEADLINE_WORDS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, {_REPAIR} AS word, n FROM (
  SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank
  FROM ({HOT_HEADLINE_WORD_COUNTS_SQL}) QUALIFY rank <= 30)"""

HOT_VS_ALL_WORD_LIFT_SQL = f"""
WITH c AS (SELECT word, count(*) FILTER (WHERE total_comments >= 300) AS n_hot, count(*) AS n_all
           FROM {_WORDS} GROUP BY word)
SELECT word, n_hot, n_all,
       (n_hot / (SELECT sum(n_hot) FROM c)) / (n_all / (SELECT sum(n_all) FROM c)) AS lift
FROM c WHERE n_hot >= 5"""

REPAIR_MOJIBAKE_TITLES_SQL = f"""
SELECT title, repaired, repaired <> title AS changed FROM (
  SELECT word AS title, {_REPAIR} AS repaired
  FROM (SELECT DISTINCT title AS word FROM article_rows WHERE title IS NOT NULL))"""
