"""Headline word counts and rankings.

Words are the lower-cased runs of letters, decimal digits, underscore and
apostrophe of a title (:func:`newslens.functions.text.word_tokens`).  Counts
are ``explode`` + ``groupBy().count()``: Spark aggregates partially inside each
map task before the shuffle, so a word that fills a third of all titles costs
one row per task in the exchange, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.config import HOT_MIN_COMMENTS
from newslens.functions.text import repair_mojibake, word_tokens
from newslens.operators.ranking import top_k


def hot_rows(articles: DataFrame, min_comments: int = HOT_MIN_COMMENTS) -> DataFrame:
    """Rows whose comment badge is at least ``min_comments`` (null is not hot)."""
    return articles.where(F.col("total_comments") >= min_comments)


def word_counts(df: DataFrame, text: str = "title") -> DataFrame:
    """``(word, n)``: occurrences of every word of ``text``, repeats included."""
    return (
        df.select(F.explode(word_tokens(text)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_words(counts: DataFrame, k: int = 30, repair: bool = True) -> DataFrame:
    """``(rank, word, n)``: the ``k`` commonest words, ties by word.

    With ``repair``, mis-decoded words are repaired after ranking, so repair
    never merges counts.
    """
    best = top_k(counts, k, [F.col("n").desc(), F.col("word").asc()])
    word = repair_mojibake(F.col("word")) if repair else F.col("word")
    return best.select(F.col("rank").cast("int"), word.alias("word"), "n")


def word_lift(df: DataFrame, min_hot: int = 5, min_comments: int = HOT_MIN_COMMENTS) -> DataFrame:
    """``(word, n_hot, n_all, lift)`` for words seen ``min_hot`` times in hot titles.

    ``lift = (n_hot / H) / (n_all / A)`` where H and A are the word totals of
    hot and of all titles.  One scan counts both: every occurrence carries a
    hot flag, and one aggregation sums both counts.
    """
    tokens = df.select(
        F.explode(word_tokens("title")).alias("word"),
        (F.col("total_comments") >= min_comments).alias("hot"),
    )
    counts = tokens.groupBy("word").agg(
        F.count(F.when(F.col("hot"), 1)).alias("n_hot"), F.count(F.lit(1)).alias("n_all")
    )
    # Both totals come from one scalar subquery over the same counts, whose
    # shuffle Spark reuses; they are then used as constants.
    totals = counts.agg(F.struct(F.sum("n_hot").alias("h"), F.sum("n_all").alias("a"))).scalar()
    return counts.where(F.col("n_hot") >= min_hot).select(
        "word",
        "n_hot",
        "n_all",
        ((F.col("n_hot") / totals["h"]) / (F.col("n_all") / totals["a"])).alias("lift"),
    )


def repaired_titles(df: DataFrame) -> DataFrame:
    """``(title, repaired, changed)`` per distinct non-null title."""
    titles = df.select("title").where(F.col("title").isNotNull()).distinct()
    repaired = repair_mojibake(F.col("title"))
    return titles.select("title", repaired.alias("repaired"), (repaired != F.col("title")).alias("changed"))


def word_bursts(cards: DataFrame, days: int = 28, min_articles: int = 3, factor: int = 3) -> DataFrame:
    """``(day, word, n_articles, past_mean)``: days on which a word is in far more listed articles than before.

    An article counts once a day for each of its words.  ``past_mean`` averages
    the ``days`` days before, those without the word as 0; it takes ``factor``
    times as many to make a burst.  The first ``days`` days give none.  The frame
    runs over daily counts, of which a word has one row for each day.
    """
    seen = cards.select(F.to_date("fetched_at").alias("day"), "url", F.explode(F.array_distinct(word_tokens("title"))).alias("word"))
    daily = seen.groupBy("day", "word").agg(F.count_distinct("url").alias("n_articles"))
    first = cards.agg(F.min(F.to_date("fetched_at"))).scalar()
    number = F.unix_date("day")
    before = Window.partitionBy("word").orderBy(number).rangeBetween(-days, -1)
    past = F.coalesce(F.sum("n_articles").over(before), F.lit(0))
    rows = daily.withColumn("past", past).where((F.datediff("day", first) >= days) & (F.col("n_articles") >= min_articles) & (days * F.col("n_articles") >= factor * F.col("past")))
    return rows.select("day", "word", "n_articles", (F.col("past") / days).alias("past_mean"))
