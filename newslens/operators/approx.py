"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both merge partially inside each task, so a hot article or office
never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import word_tokens
from newslens.operators.articles import office_of
from newslens.operators.sentiment import iso_week_monday
from newslens.operators.temporal import clock_hour


def distinct_comments_per_article(comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per article: exact comment rows and a HyperLogLog++ estimate of distinct texts.

    ``rsd`` is the relative standard deviation; 0.01 keeps the estimate well
    inside a 5% error.
    """
    return comments.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("comment_text", rsd).alias("distinct_est"),
    )


def likes_quantiles_by_office(comments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per press office: exact comment count and approximate p50, p90, p99 of likes.

    The summaries return observed values whose rank error is at most
    ``n / accuracy``.
    """
    q = F.percentile_approx("likes", [0.5, 0.9, 0.99], accuracy)
    return (
        comments.withColumn("office", office_of("article_id"))
        .groupBy("office")
        .agg(F.count(F.lit(1)).alias("n_comments"), q.alias("_q"))
        .select(
            "office",
            "n_comments",
            F.get("_q", 0).alias("p50"),
            F.get("_q", 1).alias("p90"),
            F.get("_q", 2).alias("p99"),
        )
    )


def heavy_hitter_words(articles: DataFrame, share: float = 0.005, slack: float = 0.0005) -> DataFrame:
    """Headline words that make up at least ``share`` of all word occurrences.

    Counts come from one partially aggregated ``groupBy``, whose shuffle is
    bounded by the vocabulary, not by the number of occurrences; they are
    exact, which is within any stated error.  The cut is ``share - slack`` of
    the total, so words just above ``share`` always appear and words below
    ``share - slack`` never do.
    """
    counts = articles.select(F.explode(word_tokens("title")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_est")
    )
    total = counts.agg(F.sum("n_est")).scalar()
    return counts.where(F.col("n_est") >= (share - slack) * total)


def summarise_hours(fetches: DataFrame, log2_size: int = 14) -> DataFrame:
    """``(hour, n_fetches, urls)``: fetches per clock hour, and a mergeable sketch of their distinct urls.

    A sketch of ``2 ** log2_size`` registers is off by 0.8 percent on average.
    """
    return fetches.groupBy(clock_hour("fetched_at").alias("hour")).agg(F.count(F.lit(1)).alias("n_fetches"), F.hll_sketch_agg("url", log2_size).alias("urls"))


def roll_up_hours(hours: DataFrame) -> DataFrame:
    """Fetches and distinct urls per hour, day and ISO week, all from hourly summaries."""
    periods = {"hour": F.col("hour"), "day": F.to_date("hour").cast("timestamp_ntz"), "week": iso_week_monday(F.col("hour")).cast("timestamp_ntz")}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in periods.items()]))
    merged = hours.select(each.alias("p"), "n_fetches", "urls").groupBy("p").agg(F.sum("n_fetches").alias("n_fetches"), F.hll_union_agg("urls").alias("urls"))
    return merged.select("p.period", "p.period_start", "n_fetches", F.hll_sketch_estimate("urls").alias("n_articles"))
