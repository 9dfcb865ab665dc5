"""Title keyword-token jobs: tokens, counts, frequent keywords, comment tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.literals import parse_comments
from newslens.functions.text import clean_text
from newslens.operators import nouns, tokens
from newslens.operators.comments import explode_comments, flatten_comments
from newslens.operators.keywords import counted_keywords, keyword_echo
from newslens.plans.keywords import chosen_list
from newslens.session import cut_lineage
from newslens.sources.tables import read_table


def _tokenized(spark: SparkSession, base: str) -> DataFrame:
    rows = read_table(spark, base, "article_rows")
    return tokens.tokenize_titles(rows, read_table(spark, base, "stopwords"))


def tokenize_titles(spark: SparkSession, base: str) -> DataFrame:
    """Each article row with its filtered title tokens."""
    return _tokenized(spark, base).select("article_id", "crawled_at", "title", "title_tokens")


def title_keyword_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each title token across all article rows."""
    return tokens.token_counts(_tokenized(spark, base).select("title_tokens"))


def learned_title_nouns(spark: SparkSession, base: str) -> DataFrame:
    """Headline nouns and how often they occur with any particle, learnt from the headlines."""
    words = cut_lineage(nouns.title_words(read_table(spark, base, "article_rows")))
    return nouns.count_nouns(nouns.learn_nouns(words), read_table(spark, base, "stopwords"))


def title_nouns(spark: SparkSession, base: str) -> DataFrame:
    """Each article row with the learnt nouns of its title in place of its words."""
    words = cut_lineage(nouns.title_words(read_table(spark, base, "article_rows")))
    rows = nouns.replace_by_nouns(_tokenized(spark, base), "title_tokens", nouns.learn_nouns(words), read_table(spark, base, "stopwords"))
    return rows.select("article_id", "crawled_at", "title", F.col("title_tokens").alias("title_nouns"))


def top_title_keywords(spark: SparkSession, base: str, k: int = 30) -> DataFrame:
    """The ``k`` most frequent title tokens."""
    return tokens.top_keywords(title_keyword_counts(spark, base), k)


def frequent_title_keywords(spark: SparkSession, base: str, above: int = 10) -> DataFrame:
    """Top title keywords counted more than ``above`` times."""
    return tokens.frequent_keywords(top_title_keywords(spark, base), above)


def articles_with_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Article rows whose title tokens hold a frequent keyword, each at most once."""
    rows = _tokenized(spark, base)
    # Keywords come from the same tokenised rows, so one plan feeds both sides.
    frequent = tokens.frequent_keywords(tokens.top_keywords(tokens.token_counts(rows.select("title_tokens"))))
    kept = tokens.rows_with_keywords(rows, frequent)
    return kept.select("article_id", "title", "date_text", "total_comments", "comments", "crawled_at", "title_tokens")


def tokenize_keyword_comments(spark: SparkSession, base: str) -> DataFrame:
    """Keyword tokens of every comment on articles whose title holds a frequent keyword."""
    return _comment_tokens(spark, base, articles_with_keywords(spark, base))


def comment_tokens_by_count_file(spark: SparkSession, base: str, list_id: int | None = None, above: int = 10) -> DataFrame:
    """Keyword tokens of every comment on articles whose title holds a frequent keyword of a supplied count file.

    ``list_id`` chooses the file, by default the one with the smallest id.  Its
    keywords are those with a count above ``above``.
    """
    lines = chosen_list(read_table(spark, base, "keyword_lists"), list_id)
    return _comment_tokens(spark, base, tokens.rows_with_any_keyword(_tokenized(spark, base), counted_keywords(lines, above)))


def _comment_tokens(spark: SparkSession, base: str, articles: DataFrame) -> DataFrame:
    typed = articles.withColumn("comments", parse_comments("comments")["comments"])
    rows = explode_comments(typed, keep=("article_id", "crawled_at", "title_tokens"))
    tokenized = tokens.tokenize(rows, "comment_text", "comment_tokens", read_table(spark, base, "stopwords"))
    return tokenized.select("article_id", "crawled_at", "title_tokens", "comment_pos", "comment_tokens", "likes")


def headline_keyword_echo(spark: SparkSession, base: str) -> DataFrame:
    """How many comments take up each headline keyword, under its own articles and elsewhere."""
    comments = flatten_comments(read_table(spark, base, "article_rows")).select("article_id", "comment_text").distinct()
    return keyword_echo(_tokenized(spark, base), comments.select("article_id", clean_text("comment_text").alias("text")))


def extract_comment_nouns(spark: SparkSession, base: str, analyzer_factory=tokens.whitespace_analyzer) -> DataFrame:
    """Nouns of every collected comment from a user-supplied analyzer."""
    comments = flatten_comments(read_table(spark, base, "article_rows"))
    nouns = tokens.extract_nouns(comments, "comment_text", "nouns", read_table(spark, base, "stopwords"), analyzer_factory)
    return nouns.select("article_id", "crawled_at", "comment_pos", F.col("nouns"))


# Reference SQL (DuckDB dialect) over the stored tables registered as views.

_TOKENS = r"""(SELECT r.*, list_filter(
       string_split(regexp_replace(lower(coalesce(r.title, '')), '[^a-z|가-힣]', ' ', 'g'), ' '),
       lambda t: length(t) >= 2 AND NOT list_contains(sw.words, t)) AS title_tokens
     FROM article_rows r, (SELECT coalesce(list(word), []) AS words FROM stopwords WHERE word IS NOT NULL) sw)"""

TOKENIZE_TITLES_SQL = f"SELECT article_id, crawled_at, title, title_tokens FROM {_TOKENS}"

TITLE_KEYWORD_COUNTS_SQL = f"""
SELECT keyword, count(*) AS n FROM (SELECT unnest(title_tokens) AS keyword FROM {_TOKENS}) GROUP BY keyword"""

TOP_TITLE_KEYWORDS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, keyword, n FROM (
  SELECT keyword, n, row_number() OVER (ORDER BY n DESC, keyword) AS rank
  FROM ({TITLE_KEYWORD_COUNTS_SQL}) QUALIFY rank <= 30)"""

FREQUENT_TITLE_KEYWORDS_SQL = f"""
SELECT rank, regexp_replace(keyword, '^''+|''+$', '', 'g') AS keyword, n
FROM ({TOP_TITLE_KEYWORDS_SQL}) WHERE n > 10"""

ARTICLES_WITH_KEYWORDS_SQL = f"""
SELECT article_id, title, date_text, total_comments, comments, crawled_at, title_tokens FROM {_TOKENS}
WHERE list_has_any(title_tokens, (SELECT coalesce(list(keyword), []) FROM ({FREQUENT_TITLE_KEYWORDS_SQL})))"""


LEARNED_TITLE_NOUNS_SQL = r"""
WITH w AS (SELECT word, count(*) AS n
           FROM (SELECT unnest(string_split(regexp_replace(lower(title), '[^a-z|가-힣]', ' ', 'g'), ' ')) AS word FROM article_rows)
           WHERE word <> '' GROUP BY word),
b AS (SELECT *, substr(word, 1, k) AS p, substr(word, k + 1, 1) AS following FROM (SELECT *, unnest(range(1, length(word) + 1)) AS k FROM w)),
s AS (SELECT p, sum(n) AS f, CASE WHEN count(*) = 1 THEN 0 ELSE ln(sum(n)) - sum(n * ln(n)) / sum(n) END AS entropy
      FROM (SELECT p, following, sum(n) AS n FROM b GROUP BY ALL) GROUP BY p),
c AS (SELECT s.*, (s.f / a.f) ^ (1 / (length(s.p) - 1)) AS cohesion FROM s JOIN s a ON a.p = substr(s.p, 1, 1) WHERE length(s.p) > 1),
x AS (SELECT word, n, k, p, cohesion, entropy, max(cohesion * entropy) OVER (PARTITION BY word) AS best FROM b JOIN c USING (p)),
chosen AS (SELECT * FROM x WHERE cohesion * entropy >= best - 1e-9 QUALIFY row_number() OVER (PARTITION BY word ORDER BY k DESC) = 1)
SELECT p AS noun, CAST(sum(n) AS BIGINT) AS n, count(*) AS n_forms, any_value(cohesion) AS cohesion, any_value(entropy) AS entropy
FROM chosen WHERE p NOT IN (SELECT word FROM stopwords WHERE word IS NOT NULL) GROUP BY p"""
