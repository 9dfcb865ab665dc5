"""Views over fetched comment threads.

The newest successful fetch of a URL is picked *before* its HTML is scanned,
from the key columns only: ``max(struct(fetched_at, page_id))`` per URL is a
partial aggregation, so a URL re-fetched all through the period (a third of
all rows) costs one small row per task in the shuffle, and only the winning
pages are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens import config
from newslens.functions.text import normalize_space
from newslens.operators.joins import semi_join_keys
from newslens.operators.temporal import asof_join, interval_join
from newslens.session import cut_lineage
from newslens.sources.pages import collected_comments, fetched_threads, thread_page_comments


def latest_fetches(pages: DataFrame) -> DataFrame:
    """The newest successful fetch of each URL (ties: greater page_id).

    The winner of each URL is picked from the key columns alone (the scan
    reads no HTML for it), then the winning pages are kept by a semi join on
    ``page_id`` that is broadcast when the winner set is small enough.  Page
    bodies are thus read once and never sorted or shuffled.
    Columns: page_id, url, fetched_at, status, html.
    """
    ok = fetched_threads(pages)
    winners = (
        ok.select("url", "fetched_at", "page_id")
        .groupBy("url")
        .agg(F.max(F.struct("fetched_at", "page_id")).alias("_w"))
        .select(F.col("_w.page_id").alias("page_id"))
    )
    return semi_join_keys(ok, winners, "page_id").select("page_id", "url", "fetched_at", "status", "html")


def latest_thread_comments(pages: DataFrame, notice: str = config.MODERATION_NOTICE) -> DataFrame:
    """Per URL, the comments of its newest successful fetch.

    Columns: url, page_id, fetched_at, comments, n_shown, n_moderated.
    """
    return thread_page_comments(latest_fetches(pages), notice).select(
        "url", "page_id", "fetched_at", "comments", "n_shown", "n_moderated"
    )


def moderated_share(latest: DataFrame) -> DataFrame:
    """Share of moderated comments on each URL's newest fetch."""
    return latest.select(
        "url",
        "page_id",
        F.col("n_shown").cast("int").alias("n_shown"),
        F.col("n_moderated").cast("int").alias("n_moderated"),
        F.when(F.col("n_shown") > 0, F.col("n_moderated") / F.col("n_shown")).alias("share"),
    )


def likes_total(comments) -> "F.Column":
    """Sum of the likes of a comment list."""
    return F.aggregate(comments, F.lit(0).cast("bigint"), lambda acc, e: acc + e["likes"])


def thread_growth_daily(pages: DataFrame, notice: str = config.MODERATION_NOTICE) -> DataFrame:
    """Per (url, day): fetches, and the most comments and likes on one page."""
    per_page = thread_page_comments(pages, notice)
    return (
        per_page.select(
            "url",
            F.to_date("fetched_at").alias("day"),
            F.size("comments").alias("n"),
            likes_total(F.col("comments")).alias("likes"),
        )
        .groupBy("url", "day")
        .agg(
            F.count(F.lit(1)).alias("n_fetches"),
            F.max("n").cast("int").alias("max_comments"),
            F.max("likes").alias("max_likes_total"),
        )
    )


def nest_comments(pages: DataFrame, notice: str = config.MODERATION_NOTICE) -> DataFrame:
    """One row per fetched page with at least one kept comment, comments in order."""
    per_page = thread_page_comments(pages, notice)
    return per_page.where(F.size("comments") > 0).select(
        "page_id",
        "url",
        "fetched_at",
        F.size("comments").cast("int").alias("n_comments"),
        "comments",
    )


def fetch_coverage(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Per thread fetch: the comment count that the last listing before it showed, and the share that it collected."""
    fetches = pages.select("page_id", "url", "fetched_at", collected_comments().alias("n_comments"))
    shown = cards.where("comment_count is not null").select("url", "fetched_at", "page_id", (-F.col("card_pos")).alias("place"), "comment_count")
    found = asof_join(fetches, shown, "url", "fetched_at", "card", ties=("page_id", "place"))
    count = F.col("card.comment_count")
    return found.select(
        "page_id", "url", "fetched_at", F.col("card.fetched_at").alias("listed_at"), count.alias("comment_count"), "n_comments", F.when(count != 0, F.col("n_comments") / count).alias("coverage")
    )


def hot_since(cards: DataFrame, min_comments: int = config.HOT_MIN_COMMENTS) -> DataFrame:
    """``(url, alert_at)``: when a listing first showed each article with ``min_comments`` comments."""
    return cards.where(F.col("comment_count") >= min_comments).groupBy("url").agg(F.min("fetched_at").alias("alert_at"))


def first_hours(pages: DataFrame, alerts: DataFrame, hours: int = 6) -> DataFrame:
    """Per hot article: fetches, comments and new comments from its alert to ``hours`` later.

    Fetches are matched with the alerts on their keys alone.  Only the pages of
    those hours and earlier ones are read, to tell which texts are new.
    """
    ok = fetched_threads(pages)
    keys = ok.select("page_id", "url", "fetched_at")
    inside = interval_join(keys, alerts, "url", "fetched_at", "alert_at", 3600 * hours).select("page_id", "url", F.lit(True).alias("inside"))
    before = keys.join(alerts, "url").where("fetched_at < alert_at").select("page_id", "url", F.lit(False).alias("inside"))
    needed = cut_lineage(inside.unionByName(before))
    comments = thread_page_comments(semi_join_keys(ok, needed, "page_id")).select("page_id", F.explode("comments").alias("c"))
    texts = comments.join(needed, "page_id").groupBy("url", "c.comment").agg(
        F.bool_or("inside").alias("inside"), F.bool_or(~F.col("inside")).alias("before"), F.max(F.when(F.col("inside"), F.col("c.likes"))).alias("likes")
    )
    reaction = texts.where("inside").groupBy("url").agg(F.count(F.lit(1)).alias("n_comments"), F.count_if(~F.col("before")).alias("n_new"), F.max("likes").alias("likes_max"))
    fetched = needed.where("inside").groupBy("url").agg(F.count(F.lit(1)).alias("n_fetches"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return alerts.join(fetched, "url", "left").join(reaction, "url", "left").select("url", "alert_at", *map(number, ("n_fetches", "n_comments", "n_new")), "likes_max")


def copied_comments(comments: DataFrame, min_articles: int = 3, min_chars: int = 10, hours: int = 24) -> DataFrame:
    """Comment texts that appeared under ``min_articles`` or more articles within ``hours``.

    ``comments`` has ``(url, fetched_at, comment_text)``.  A text appears under
    an article once, when a page first shows it, so fetching a page again
    changes nothing.  ``burst_articles`` is the largest number of articles that
    it reached within ``hours`` and ``burst_start`` the earliest time from which
    it did.  Appearances are counted by time first and then looked at in spans
    of ``hours``, each with the span after it, so a text that is posted
    everywhere is never read by one task.
    """
    texts = comments.select("url", "fetched_at", normalize_space("comment_text").alias("comment_text")).where(F.length("comment_text") >= min_chars)
    first = texts.groupBy("comment_text", "url").agg(F.min("fetched_at").alias("at"))
    moments = first.groupBy("comment_text", "at").agg(F.count(F.lit(1)).alias("n"))
    span = F.expr(f"timestampdiff(HOUR, timestamp_ntz'2000-01-01', date_trunc('HOUR', at)) div {hours}")
    spans = moments.withColumn("own", span).withColumn("span", F.explode(F.array(F.col("own"), F.col("own") - 1)))
    reached = F.expr(f"sum(n) over (partition by comment_text, span order by at range between current row and interval {hours} hours following)")
    starts = spans.withColumn("reached", reached).where("span = own")
    best = F.max(F.struct("reached", (-F.expr("timestampdiff(MICROSECOND, timestamp_ntz'2000-01-01', at)")).alias("early"), "at"))
    return (
        starts.groupBy("comment_text")
        .agg(F.sum("n").alias("n_articles"), best.alias("b"))
        .where(F.col("b.reached") >= min_articles)
        .select("comment_text", "n_articles", F.col("b.reached").alias("burst_articles"), F.col("b.at").alias("burst_start"))
    )
