"""Jobs over model-labelled comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import sentiment
from newslens.sources.tables import read_table


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "labelled_comments")


def validate_sentiment_labels(spark: SparkSession, base: str) -> DataFrame:
    """Stored model replies normalised to labels or sentinels, with a validity flag."""
    return sentiment.validate_labels(_labelled(spark, base))


def keyword_sentiment_shares(spark: SparkSession, base: str) -> DataFrame:
    """Per top keyword: label counts and the negative share."""
    return sentiment.keyword_shares(validate_sentiment_labels(spark, base))


def keyword_sentiment_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Weekly negative share of labelled comments per top keyword."""
    return sentiment.keyword_weekly(_labelled(spark, base))


def model_label_shares(spark: SparkSession, base: str) -> DataFrame:
    """Per sentiment model: label counts and failure rate, to compare models."""
    return sentiment.model_label_shares(_labelled(spark, base))


def keyword_like_shares(spark: SparkSession, base: str) -> DataFrame:
    """Per top keyword: how reader likes split over negative, positive and neutral comments."""
    return sentiment.keyword_like_shares(_labelled(spark, base))


def office_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Per press office: how many comments on its articles are negative, positive or neutral."""
    return sentiment.office_shares(_labelled(spark, base), read_table(spark, base, "article_rows"))


def sentiment_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Negative share by press office, week and keyword, with every subtotal and the grand total."""
    return sentiment.subtotals(_labelled(spark, base), read_table(spark, base, "article_rows"))


def sentiment_label_corpus(spark: SparkSession, base: str) -> DataFrame:
    """One text per sentiment label joining all its comments."""
    return sentiment.label_corpus(validate_sentiment_labels(spark, base))


def sentiment_word_weights(spark: SparkSession, base: str, k: int = 200) -> DataFrame:
    """The ``k`` commonest comment words of each label with relative weights."""
    return sentiment.label_word_weights(validate_sentiment_labels(spark, base), k)


def sentiment_prompts(spark: SparkSession, base: str, template: str = sentiment.DEFAULT_PROMPT) -> DataFrame:
    """The model message for each distinct (title, comment) pair."""
    return sentiment.prompts(_labelled(spark, base), template)


def label_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """Pairs labelled more than once with different valid labels."""
    return sentiment.disagreements(validate_sentiment_labels(spark, base))


def sample_comments_per_label(spark: SparkSession, base: str, seed: int = 7, n: int = 50) -> DataFrame:
    """A seeded uniform sample of up to ``n`` validly labelled comments per label."""
    return sentiment.sample_per_label(validate_sentiment_labels(spark, base), seed, n)


# Reference SQL (DuckDB dialect) over the stored tables registered as views.

_SPACE = r"[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]"

VALIDATE_SENTIMENT_LABELS_SQL = rf"""
SELECT label_id, keyword, keyword_rank, title, comment_text, likes, label_clean,
       label_clean IN ('0', '1', '2') AS valid
FROM (SELECT *, CASE WHEN label IS NULL THEN 'Error'
                     WHEN s IN ('0', '1', '2') THEN s
                     WHEN s = 'Error' THEN 'Error'
                     ELSE 'Invalid Response' END AS label_clean
      FROM (SELECT *, regexp_replace(label, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS s FROM labelled_comments))"""

_VALID = f"(SELECT * FROM ({VALIDATE_SENTIMENT_LABELS_SQL}) WHERE valid)"

KEYWORD_SENTIMENT_SHARES_SQL = f"""
SELECT keyword_rank, keyword, n_negative, n_positive, n_neutral, n_failed,
       CASE WHEN n_negative + n_positive + n_neutral > 0
            THEN n_negative / (n_negative + n_positive + n_neutral) END AS negative_share
FROM (SELECT keyword_rank, keyword,
             count(*) FILTER (WHERE label_clean = '0') AS n_negative,
             count(*) FILTER (WHERE label_clean = '1') AS n_positive,
             count(*) FILTER (WHERE label_clean = '2') AS n_neutral,
             count(*) FILTER (WHERE NOT valid) AS n_failed
      FROM ({VALIDATE_SENTIMENT_LABELS_SQL}) GROUP BY 1, 2)"""

KEYWORD_SENTIMENT_WEEKLY_SQL = f"""
SELECT keyword_rank, keyword, week, n_valid, n_negative, n_negative / n_valid AS negative_share
FROM (SELECT v.keyword_rank, v.keyword, CAST(date_trunc('week', l.labelled_at) AS DATE) AS week,
             count(*) AS n_valid, count(*) FILTER (WHERE v.label_clean = '0') AS n_negative
      FROM {_VALID} v JOIN labelled_comments l USING (label_id) GROUP BY 1, 2, 3)"""

SENTIMENT_LABEL_CORPUS_SQL = f"""
SELECT label_clean AS label, count(*) AS n_comments, string_agg(comment_text, ' ' ORDER BY label_id) AS corpus
FROM {_VALID} WHERE comment_text IS NOT NULL GROUP BY 1"""

_COMMENT_WORDS = r"""(SELECT label_clean AS label, lower(w) AS word
     FROM (SELECT label_clean, unnest(regexp_extract_all(comment_text, '[\p{{L}}\p{{Nd}}_'']+')) AS w
           FROM {src} WHERE comment_text IS NOT NULL))"""

SENTIMENT_WORD_WEIGHTS_SQL = f"""
SELECT label, CAST(rank AS INTEGER) AS rank, word, n, n / max(n) OVER (PARTITION BY label) AS weight FROM (
  SELECT label, word, n, row_number() OVER (PARTITION BY label ORDER BY n DESC, word) AS rank
  FROM (SELECT label, word, count(*) AS n FROM {_COMMENT_WORDS.format(src=_VALID)} GROUP BY 1, 2)
  QUALIFY rank <= 200)"""

SENTIMENT_PROMPTS_SQL = """
SELECT title, comment_text,
       'Title: ' || coalesce(title, '') || chr(10) || 'Comment: ' || coalesce(comment_text, '') AS prompt
FROM (SELECT DISTINCT title, comment_text FROM labelled_comments)"""

LABEL_DISAGREEMENTS_SQL = f"""
SELECT title, comment_text, count(*) AS n_labellings, list_sort(list(DISTINCT label_clean)) AS labels
FROM {_VALID} WHERE title IS NOT NULL AND comment_text IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT label_clean) >= 2"""

_TRAIN = f"(SELECT * FROM {_VALID} WHERE comment_text IS NOT NULL)"

TRAIN_SENTIMENT_NAIVE_BAYES_SQL = f"""
WITH w AS {_COMMENT_WORDS.format(src=_TRAIN)},
vocab AS (SELECT DISTINCT word FROM w),
labels AS (SELECT DISTINCT label_clean AS label FROM {_TRAIN}),
cnt AS (SELECT label, word, count(*) AS n FROM w GROUP BY 1, 2),
tot AS (SELECT label, count(*) AS n_c FROM w GROUP BY 1),
v AS (SELECT count(*) AS v FROM vocab)
SELECT l.label, vo.word, coalesce(c.n, 0) AS n,
       ln((coalesce(c.n, 0) + 1) / (coalesce(t.n_c, 0) + v.v)) AS log_prob
FROM labels l CROSS JOIN vocab vo CROSS JOIN v
LEFT JOIN cnt c ON c.label = l.label AND c.word = vo.word
LEFT JOIN tot t ON t.label = l.label
UNION ALL
SELECT label_clean AS label, NULL AS word, count(*) AS n, ln(count(*) / (SELECT count(*) FROM {_TRAIN})) AS log_prob
FROM {_TRAIN} GROUP BY 1"""

SENTIMENT_MODEL_HOLDOUT_SQL = f"""
WITH tr AS (SELECT * FROM {_TRAIN} WHERE label_id % 5 <> 0),
te AS (SELECT * FROM {_TRAIN} WHERE label_id % 5 = 0),
w AS {_COMMENT_WORDS.format(src="tr")},
vocab AS (SELECT DISTINCT word FROM w),
labels AS (SELECT DISTINCT label_clean AS label FROM tr),
cnt AS (SELECT label, word, count(*) AS n FROM w GROUP BY 1, 2),
tot AS (SELECT label, count(*) AS n_c FROM w GROUP BY 1),
v AS (SELECT count(*) AS v FROM vocab),
lp AS (SELECT l.label, vo.word, ln((coalesce(c.n, 0) + 1) / (coalesce(t.n_c, 0) + v.v)) AS lp
       FROM labels l CROSS JOIN vocab vo CROSS JOIN v
       LEFT JOIN cnt c ON c.label = l.label AND c.word = vo.word LEFT JOIN tot t ON t.label = l.label),
prior AS (SELECT label_clean AS label, ln(count(*) / (SELECT count(*) FROM tr)) AS lp FROM tr GROUP BY 1),
tw AS (SELECT label_id, lower(x) AS word
       FROM (SELECT label_id, unnest(regexp_extract_all(comment_text, '[\\p{{L}}\\p{{Nd}}_'']+')) AS x FROM te)),
ws AS (SELECT tw.label_id, lp.label, sum(lp.lp) AS s FROM tw JOIN lp USING (word) GROUP BY 1, 2),
sc AS (SELECT te.label_id, te.label_clean AS truth, p.label, p.lp + coalesce(ws.s, 0) AS score
       FROM te CROSS JOIN prior p LEFT JOIN ws ON ws.label_id = te.label_id AND ws.label = p.label),
pred AS (SELECT label_id, truth, label FROM sc
         QUALIFY row_number() OVER (PARTITION BY label_id ORDER BY score DESC, label) = 1)
SELECT t.truth AS label, t.n, t.n_correct, t.n_correct / t.n AS recall, coalesce(p.predicted, 0) AS predicted
FROM (SELECT truth, count(*) AS n, count(*) FILTER (WHERE label = truth) AS n_correct FROM pred GROUP BY 1) t
LEFT JOIN (SELECT label, count(*) AS predicted FROM pred GROUP BY 1) p ON p.label = t.truth"""

MODEL_LABEL_SHARES_SQL = f"""
SELECT model_name, count(*) AS n_rows, count(*) FILTER (WHERE valid) AS n_valid,
       count(*) FILTER (WHERE label_clean = '0') AS n_negative,
       count(*) FILTER (WHERE label_clean = '1') AS n_positive,
       count(*) FILTER (WHERE label_clean = '2') AS n_neutral,
       count(*) FILTER (WHERE label_clean = 'Invalid Response') AS n_invalid,
       count(*) FILTER (WHERE label_clean = 'Error') AS n_error,
       (count(*) FILTER (WHERE NOT valid)) / count(*) AS failure_rate
FROM ({VALIDATE_SENTIMENT_LABELS_SQL}) v JOIN labelled_comments l USING (label_id)
GROUP BY model_name"""

KEYWORD_LIKE_SHARES_SQL = f"""
SELECT keyword_rank, keyword, CAST(lv AS BIGINT) AS likes_valid,
       CASE WHEN lv > 0 THEN neg / lv END AS negative_like_share,
       CASE WHEN lv > 0 THEN pos / lv END AS positive_like_share,
       CASE WHEN lv > 0 THEN neu / lv END AS neutral_like_share
FROM (SELECT keyword_rank, keyword, sum(coalesce(likes, 0)) AS lv,
             sum(CASE WHEN label_clean = '0' THEN coalesce(likes, 0) ELSE 0 END) AS neg,
             sum(CASE WHEN label_clean = '1' THEN coalesce(likes, 0) ELSE 0 END) AS pos,
             sum(CASE WHEN label_clean = '2' THEN coalesce(likes, 0) ELSE 0 END) AS neu
      FROM {_VALID} GROUP BY 1, 2)"""

OFFICE_SENTIMENT_SQL = f"""
SELECT office, count(*) FILTER (label_clean = '0') AS n_negative, count(*) FILTER (label_clean = '1') AS n_positive,
       count(*) FILTER (label_clean = '2') AS n_neutral, count(*) FILTER (label_clean = '0') / count(*) AS negative_share
FROM (SELECT v.title, v.comment_text, arg_max(v.label_clean, (l.labelled_at, l.label_id)) AS label_clean
      FROM ({VALIDATE_SENTIMENT_LABELS_SQL}) v JOIN labelled_comments l USING (label_id)
      WHERE v.valid AND v.title IS NOT NULL AND v.comment_text IS NOT NULL GROUP BY ALL)
JOIN (SELECT DISTINCT title, article_id // 10000000000 AS office FROM article_rows) USING (title)
GROUP BY office
"""

SENTIMENT_SUBTOTALS_SQL = f"""
SELECT office, week, keyword, count(DISTINCT label_id) AS n_valid, count(DISTINCT label_id) FILTER (label_clean = '0') AS n_negative,
       count(DISTINCT label_id) FILTER (label_clean = '0') / count(DISTINCT label_id) AS negative_share
FROM (SELECT v.label_id, v.label_clean, v.title, v.keyword, CAST(date_trunc('week', l.labelled_at) AS DATE) AS week
      FROM {_VALID} v JOIN labelled_comments l USING (label_id))
JOIN (SELECT DISTINCT title, article_id // 10000000000 AS office FROM article_rows) USING (title)
GROUP BY CUBE (office, week, keyword) HAVING count(*) > 0"""
