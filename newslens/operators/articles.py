"""Article-level views over the typed article table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.config import HOT_MIN_COMMENTS, LABEL_NEGATIVE, LABEL_NEUTRAL, LABEL_POSITIVE, OFFICE_DIVISOR
from newslens.operators.ranking import top_k


def office_of(article_id: str = "article_id", divisor: int = OFFICE_DIVISOR) -> Column:
    """Press office: ``article_id`` divided by 10^10, rounded down, in exact integers."""
    return F.expr(f"({article_id} - pmod({article_id}, {divisor})) div {divisor}").cast("bigint")


def n_comments(comments: Column) -> Column:
    """Length of a comment list, 0 when the list is null."""
    return F.coalesce(F.size(comments), F.lit(0))


def latest_crawl(articles: DataFrame) -> DataFrame:
    """The most recent crawl of each article, with its number of crawls.

    Among rows of the latest ``crawled_at``: parse_ok first, then more
    comments, then the smaller title, date_text and total_comments (nulls
    last).  One aggregation picks the row: ``min`` over a struct whose leading
    fields encode that order; the crawls are counted apart, on two narrow
    columns.  Spark combines both partially per task, so a hot
    article never gathers its rows in one place.
    """
    age = F.expr("timestampdiff(MICROSECOND, crawled_at, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    key = F.struct(
        age.alias("k_age"),
        (~F.coalesce(F.col("parse_ok"), F.lit(False))).alias("k_bad"),
        (-n_comments(F.col("comments"))).alias("k_fewer"),
        F.col("title").isNull().alias("k_t0"),
        F.col("title").alias("k_t"),
        F.col("date_text").isNull().alias("k_d0"),
        F.col("date_text").alias("k_d"),
        F.col("total_comments").isNull().alias("k_c0"),
        F.col("total_comments").alias("k_c"),
        F.struct("title", "date_text", "total_comments", "crawled_at", "comments", "parse_ok").alias("row"),
    )
    best = articles.groupBy("article_id").agg(F.min(key).alias("_best"))
    crawls = articles.select(F.col("article_id").alias("_id"), "crawled_at").distinct().groupBy("_id").agg(F.count("crawled_at").alias("n_crawls"))
    return best.join(crawls, F.col("article_id").eqNullSafe(F.col("_id"))).select(
        "article_id",
        "_best.row.title",
        "_best.row.date_text",
        "_best.row.total_comments",
        "_best.row.crawled_at",
        "_best.row.comments",
        "_best.row.parse_ok",
        "n_crawls",
    )


def history(articles: DataFrame) -> DataFrame:
    """Every version of each article's title, badge count and number of comments, with the time it was valid.

    Crawls of the same time are reduced to one first: the greatest badge count,
    then the most comments, then the smallest title, nulls last.  So an
    article has one row for each time it was crawled when its versions are
    told apart, however often its rows repeat.
    """
    size = F.when(F.col("comments").isNotNull(), F.size("comments"))
    best = F.min(F.struct(F.col("total_comments").isNull(), -F.col("total_comments"), F.col("n").isNull(), -F.col("n"), F.col("title").isNull(), "title", F.struct("title", "total_comments", F.col("n").alias("n_comments")).alias("state")))
    crawls = articles.withColumn("n", size).groupBy("article_id", "crawled_at").agg(best.alias("b")).select("article_id", "crawled_at", "b.state")
    by_time = Window.partitionBy("article_id").orderBy("crawled_at")
    changed = F.row_number().over(by_time) == 1
    changed = changed | ~F.col("state").eqNullSafe(F.lag("state").over(by_time))
    marked = crawls.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(by_time).cast("int"))
    versions = marked.groupBy("article_id", "version").agg(F.first("state").alias("state"), F.min("crawled_at").alias("valid_from"), F.count(F.lit(1)).alias("n_crawls"))
    next_from = F.lead("valid_from").over(Window.partitionBy("article_id").orderBy("version"))
    return versions.select("article_id", "version", "state.*", "valid_from", next_from.alias("valid_to"), "n_crawls")


def comment_coverage(latest: DataFrame, min_comments: int = HOT_MIN_COMMENTS) -> DataFrame:
    """Badge count against comments collected, per article."""
    collected = n_comments(F.col("comments"))
    return latest.select(
        "article_id",
        "total_comments",
        collected.cast("int").alias("collected"),
        F.when(F.col("total_comments") != 0, collected / F.col("total_comments")).alias("coverage"),
        F.coalesce(F.col("total_comments") >= min_comments, F.lit(False)).alias("hot"),
    )


def office_activity(latest: DataFrame, min_comments: int = HOT_MIN_COMMENTS) -> DataFrame:
    """Per press office: articles, hot articles, badge total, comments and likes."""
    likes = F.aggregate(F.coalesce(F.col("comments"), F.array()), F.lit(0).cast("bigint"), lambda acc, e: acc + F.coalesce(e["likes"], F.lit(0)))
    return (
        latest.withColumn("office", office_of("article_id"))
        .groupBy("office")
        .agg(
            F.count(F.lit(1)).alias("n_articles"),
            F.count(F.when(F.col("total_comments") >= min_comments, 1)).alias("n_hot"),
            F.coalesce(F.sum("total_comments"), F.lit(0)).cast("bigint").alias("badge_total"),
            F.sum(n_comments(F.col("comments"))).cast("bigint").alias("collected"),
            F.sum(likes).cast("bigint").alias("likes_total"),
        )
    )


def top_commented(latest: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` articles with the largest badge in their latest crawl."""
    rows = latest.where(F.col("total_comments").isNotNull())
    best = top_k(rows, k, [F.col("total_comments").desc(), F.col("article_id").asc()])
    return best.select(
        F.col("rank").cast("int"),
        "article_id",
        "title",
        "total_comments",
        n_comments(F.col("comments")).cast("int").alias("collected"),
    )


def divided(latest: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per article: its comments by label, how evenly they divide, and the most-liked one of each side.

    ``labelled`` has ``article_id``, ``comment_pos``, ``comment_text``,
    ``likes`` and ``label`` of every comment.  Ties of likes go to the earlier
    comment.  Articles without comments keep their row.
    """
    names = {"n_negative": LABEL_NEGATIVE, "n_positive": LABEL_POSITIVE, "n_neutral": LABEL_NEUTRAL}
    order = F.struct(F.coalesce("likes", F.lit(0)), -F.col("comment_pos"), "comment_text")
    top = lambda label: F.max(F.when(F.col("label") == label, order))["comment_text"]
    counts = labelled.groupBy("article_id").agg(
        *[F.count_if(F.col("label") == v).alias(n) for n, v in names.items()], top(LABEL_NEGATIVE).alias("top_negative"), top(LABEL_POSITIVE).alias("top_positive")
    )
    rows = latest.select("article_id", "title").join(counts, "article_id", "left").fillna(0, list(names))
    more = F.greatest("n_negative", "n_positive")
    balance = F.when(more > 0, F.least("n_negative", "n_positive") / more)
    return rows.select("article_id", "title", *names, balance.alias("balance"), "top_negative", "top_positive")
