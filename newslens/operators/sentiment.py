"""Sentiment labels of keyword-tagged comments.

Model replies are normalised to the labels ``0`` (negative), ``1``
(positive), ``2`` (neutral) or a sentinel (``Invalid Response``, ``Error``).
Summaries group by keyword or label after a partial aggregation; the
per-label word table aggregates (label, word) first, so the per-label ranking
only ever sees distinct words, and Spark's window group limit keeps at most k
of them per label before the final sort.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.config import LABEL_ERROR, LABEL_INVALID, LABEL_NEGATIVE, LABEL_NEUTRAL, LABEL_POSITIVE, VALID_LABELS
from newslens.functions.text import strip_space, word_tokens
from newslens.operators.articles import office_of
from newslens.operators.ranking import top_k_per_group
from newslens.session import ship_library

DEFAULT_PROMPT = "Title: {title}\nComment: {comment}"

# What the model is asked to do: one digit for the comment's stance.
RUBRIC = (
    "You classify the sentiment of a reader comment on a news article. "
    "Answer 0 if the comment contains any significant negative element, "
    "including insults, criticism or sarcasm; 1 if it expresses support or "
    "praise; 2 if it is factual, neutral or balanced. Reply with the digit only."
)


def require_columns(df: DataFrame, *names: str) -> None:
    """Fail with a clear message when a required column is missing."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s) {missing}; the table has {df.columns}")


def clean_label(label: Column) -> Column:
    """Stored reply to a label: 0/1/2 kept, 'Error' or null to Error, else Invalid Response."""
    stripped = strip_space(label)
    return (
        F.when(label.isNull(), F.lit(LABEL_ERROR))
        .when(stripped.isin(*VALID_LABELS), stripped)
        .when(stripped == LABEL_ERROR, F.lit(LABEL_ERROR))
        .otherwise(F.lit(LABEL_INVALID))
    )


def with_clean_labels(labelled: DataFrame) -> DataFrame:
    """All columns plus ``label_clean`` and ``valid``."""
    require_columns(labelled, "comment_text", "label")
    lc = clean_label(F.col("label"))
    return labelled.withColumn("label_clean", lc).withColumn("valid", lc.isin(*VALID_LABELS))


def validate_labels(labelled: DataFrame) -> DataFrame:
    """Stored model replies with ``label_clean`` and ``valid``, one row per input row."""
    return with_clean_labels(labelled).select(
        "label_id", "keyword", "keyword_rank", "title", "comment_text", "likes", "label_clean", "valid"
    )


def keyword_shares(validated: DataFrame) -> DataFrame:
    """Per keyword: negative, positive, neutral and failed counts, and the negative share."""
    lc = F.col("label_clean")
    counts = validated.groupBy("keyword_rank", "keyword").agg(
        F.count(F.when(lc == LABEL_NEGATIVE, 1)).alias("n_negative"),
        F.count(F.when(lc == LABEL_POSITIVE, 1)).alias("n_positive"),
        F.count(F.when(lc == LABEL_NEUTRAL, 1)).alias("n_neutral"),
        F.count(F.when(~lc.isin(*VALID_LABELS), 1)).alias("n_failed"),
    )
    total = F.col("n_negative") + F.col("n_positive") + F.col("n_neutral")
    return counts.withColumn("negative_share", F.when(total > 0, F.col("n_negative") / total))


def model_label_shares(labelled: DataFrame) -> DataFrame:
    """Per model: rows, label counts and the share of failed replies."""
    rows = with_clean_labels(labelled)
    lc = F.col("label_clean")
    counts = rows.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.count(F.when(lc == LABEL_NEGATIVE, 1)).alias("n_negative"),
        F.count(F.when(lc == LABEL_POSITIVE, 1)).alias("n_positive"),
        F.count(F.when(lc == LABEL_NEUTRAL, 1)).alias("n_neutral"),
        F.count(F.when(lc == LABEL_INVALID, 1)).alias("n_invalid"),
        F.count(F.when(lc == LABEL_ERROR, 1)).alias("n_error"),
    )
    return counts.withColumn("failure_rate", (F.col("n_invalid") + F.col("n_error")) / F.col("n_rows"))


def keyword_like_shares(labelled: DataFrame) -> DataFrame:
    """Per keyword: likes of validly labelled comments and each label's share of them."""
    rows = with_clean_labels(labelled).where("valid").withColumn("_likes", F.coalesce("likes", F.lit(0)))
    lc = F.col("label_clean")
    sums = rows.groupBy("keyword_rank", "keyword").agg(
        F.sum("_likes").alias("likes_valid"),
        F.sum(F.when(lc == LABEL_NEGATIVE, F.col("_likes")).otherwise(0)).alias("_neg"),
        F.sum(F.when(lc == LABEL_POSITIVE, F.col("_likes")).otherwise(0)).alias("_pos"),
        F.sum(F.when(lc == LABEL_NEUTRAL, F.col("_likes")).otherwise(0)).alias("_neu"),
    )

    def share(c):
        return F.when(F.col("likes_valid") > 0, F.col(c) / F.col("likes_valid"))

    return sums.select(
        "keyword_rank",
        "keyword",
        F.col("likes_valid").cast("bigint"),
        share("_neg").alias("negative_like_share"),
        share("_pos").alias("positive_like_share"),
        share("_neu").alias("neutral_like_share"),
    )


def office_shares(labelled: DataFrame, articles: DataFrame) -> DataFrame:
    """Per press office: labels of the comments on its articles, and the negative share.

    A (title, comment) pair counts once, with its latest valid label, for every
    office that has an article of exactly that title.  Pairs are counted per
    title before the join, so a title with very many comments costs one row.
    """
    rows = with_clean_labels(labelled).where("valid and title is not null and comment_text is not null")
    latest = rows.groupBy("title", "comment_text").agg(F.max(F.struct("labelled_at", "label_id", "label_clean")).alias("_l"))
    names = {"n_negative": LABEL_NEGATIVE, "n_positive": LABEL_POSITIVE, "n_neutral": LABEL_NEUTRAL}
    by_title = latest.groupBy("title").agg(*[F.count_if(F.col("_l.label_clean") == v).alias(n) for n, v in names.items()])
    offices = articles.where("title is not null").select("title", office_of("article_id").alias("office")).distinct()
    counts = by_title.join(offices, "title").groupBy("office").agg(*[F.sum(n).alias(n) for n in names])
    return counts.withColumn("negative_share", F.col("n_negative") / (F.col("n_negative") + F.col("n_positive") + F.col("n_neutral")))


def iso_week_monday(ts: Column) -> Column:
    """The Monday of the ISO week of a timestamp, as a date."""
    d = F.to_date(ts)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def keyword_weekly(labelled: DataFrame) -> DataFrame:
    """Weekly valid and negative counts per keyword, and the negative share."""
    rows = with_clean_labels(labelled).where("valid")
    counts = rows.groupBy("keyword_rank", "keyword", iso_week_monday(F.col("labelled_at")).alias("week")).agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.count(F.when(F.col("label_clean") == LABEL_NEGATIVE, 1)).alias("n_negative"),
    )
    return counts.withColumn("negative_share", F.col("n_negative") / F.col("n_valid"))


def subtotals(labelled: DataFrame, articles: DataFrame) -> DataFrame:
    """Valid and negative labels by press office, week and keyword, with all subtotals; null means all.

    A comment counts for every office that has an article of exactly its title,
    and once where offices are merged.  Labels are counted per title, week and
    keyword first, so one aggregation over few rows gives every level.
    """
    rows = with_clean_labels(labelled).where("valid and title is not null")
    counts = rows.groupBy("title", iso_week_monday(F.col("labelled_at")).alias("week"), "keyword").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label_clean") == LABEL_NEGATIVE).alias("negative")
    )
    offices = articles.where("title is not null").select("title", office_of("article_id").alias("office"))
    first = offices.groupBy("title").agg(F.min("office").alias("first"))
    # The smallest office stands for the title where offices are merged.
    each = counts.join(offices.distinct(), "title").join(first, "title").withColumn("once", (F.col("office") == F.col("first")).cast("long"))
    level = lambda c: F.when(F.grouping("office") == 1, F.sum(F.col(c) * F.col("once"))).otherwise(F.sum(c))
    sums = each.cube("office", "week", "keyword").agg(level("n").alias("n_valid"), level("negative").alias("n_negative")).where("n_valid > 0")
    return sums.withColumn("negative_share", F.col("n_negative") / F.col("n_valid"))


def label_corpus(validated: DataFrame, extra_keys=()) -> DataFrame:
    """One text per label (and ``extra_keys``) joining its comments by label_id order.

    The whole label's text is one value, so a label's rows meet in one task;
    pass ``extra_keys`` (such as keyword) to split very large labels.
    """
    rows = validated.where(F.col("valid") & F.col("comment_text").isNotNull())
    keys = ["label_clean", *extra_keys]
    grouped = rows.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("label_id", "comment_text"))).alias("_c"),
        F.count(F.lit(1)).alias("n_comments"),
    )
    return grouped.select(
        F.col("label_clean").alias("label"),
        *extra_keys,
        "n_comments",
        F.array_join(F.transform("_c", lambda s: s["comment_text"]), " ").alias("corpus"),
    )


def label_word_weights(validated: DataFrame, k: int = 200) -> DataFrame:
    """Per label, the ``k`` commonest comment words and their weight n / max n."""
    rows = validated.where(F.col("valid") & F.col("comment_text").isNotNull())
    counts = (
        rows.select(F.col("label_clean").alias("label"), F.explode(word_tokens("comment_text")).alias("word"))
        .groupBy("label", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = top_k_per_group(counts, k, ["label"], [F.col("n").desc(), F.col("word").asc()])
    top_n = F.max("n").over(Window.partitionBy("label"))
    return best.select("label", F.col("rank").cast("int"), "word", "n", (F.col("n") / top_n).alias("weight"))


def prompt_text(template: str, title: Column, comment: Column) -> Column:
    """The template with {title} and {comment} replaced verbatim; null as empty text.

    The template is split on its placeholders once, so a value that itself
    contains a placeholder is never substituted again.
    """
    parts = re.split(r"(\{title\}|\{comment\})", template)
    values = {"{title}": F.coalesce(title, F.lit("")), "{comment}": F.coalesce(comment, F.lit(""))}
    return F.concat(*[values.get(p, F.lit(p)) for p in parts if p != ""] or [F.lit("")])


def prompts(labelled: DataFrame, template: str = DEFAULT_PROMPT) -> DataFrame:
    """One prompt per distinct (title, comment_text) pair."""
    pairs = labelled.select("title", "comment_text").distinct()
    return pairs.select("title", "comment_text", prompt_text(template, F.col("title"), F.col("comment_text")).alias("prompt"))


def disagreements(validated: DataFrame) -> DataFrame:
    """Pairs labelled more than once with different valid labels."""
    rows = validated.where(F.col("valid") & F.col("title").isNotNull() & F.col("comment_text").isNotNull())
    grouped = rows.groupBy("title", "comment_text").agg(
        F.count(F.lit(1)).alias("n_labellings"), F.array_sort(F.collect_set("label_clean")).alias("labels")
    )
    return grouped.where(F.size("labels") >= 2)


def sample_per_label(validated: DataFrame, seed: int, n: int = 50) -> DataFrame:
    """Up to ``n`` rows per label, chosen uniformly at random by a seeded hash.

    Each row's draw is ``xxhash64(seed, label_id)``, so the sample depends
    only on the seed and the rows, never on partitioning; the per-label top-n
    is cut inside each task before the shuffle.
    """
    rows = validated.where("valid").select(
        F.col("label_clean").alias("label"), "label_id", "comment_text", F.xxhash64(F.lit(seed), "label_id").alias("_draw")
    )
    picked = top_k_per_group(rows, n, ["label"], [F.col("_draw").asc(), F.col("label_id").asc()], "_r")
    return picked.select("label", "label_id", "comment_text")


# --- applying a user-supplied model ---------------------------------------

REPLY = T.StructType([T.StructField("reply", T.StringType()), T.StructField("failed", T.BooleanType())])


def model_replies(model_factory: Callable[[], Callable[..., str]], *cols: Column) -> Column:
    """``struct<reply, failed>`` of calling a model on each row's values.

    ``model_factory`` runs once per task (iterator pandas UDF), so clients and
    loaded weights are set up once, not per row.  A call that raises gives
    ``failed = true``; the row is kept.
    """
    ship_library()

    @F.pandas_udf(REPLY)
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for batch in batches:
            replies, failed = [], []
            for values in batch.itertuples(index=False):
                try:
                    reply = model(*values)
                    replies.append(None if reply is None else str(reply))
                    failed.append(False)
                except Exception:
                    replies.append(None)
                    failed.append(True)
            yield pd.DataFrame({"reply": replies, "failed": failed})

    return call(F.struct(*cols))


def validated_reply(reply: Column) -> Column:
    """A rubric reply: stripped 0/1/2, a failure to Error, anything else Invalid Response."""
    stripped = strip_space(reply["reply"])
    return (
        F.when(reply["failed"], F.lit(LABEL_ERROR))
        .when(stripped.isin(*VALID_LABELS), stripped)
        .otherwise(F.lit(LABEL_INVALID))
    )


def raw_reply(reply: Column) -> Column:
    """A reply kept as given (whitespace stripped); a failure gives Error."""
    return F.when(reply["failed"], F.lit(LABEL_ERROR)).otherwise(F.coalesce(strip_space(reply["reply"]), F.lit("")))
