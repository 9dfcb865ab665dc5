"""Typed rows from stored listing and comment-thread pages.

Listing pages become one row per article card; thread pages become one row
per visible comment, or one row per page with its ordered comment list.  The
HTML is scanned once per page (:mod:`newslens.functions.html`); links, counts
and likes are then parsed with native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens import config
from newslens.functions.html import listing_cards, thread_comments
from newslens.functions.text import strip_space


def absolute_url(c: Column, base: str = config.BASE_URL) -> Column:
    """Prefix the site root to links that start with '/'."""
    return F.when(c.startswith("/"), F.concat(F.lit(base), c)).otherwise(c)


def parse_comment_count(c: Column, suffix: str = config.BADGE_SUFFIX) -> Column:
    """Badge text to a count: the text before the suffix, commas removed.

    Null when that part is not all digits, e.g. ``1,234댓글`` gives 1234 and
    ``댓글`` gives null.
    """
    digits = F.regexp_replace(F.substring_index(c, suffix, 1), ",", "")
    return F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint"))


def parse_likes(c: Column, thousands: bool = True) -> Column:
    """Like counter text to a count: all digits or else 0.

    With ``thousands`` the commas of ``1,234`` are removed first (1234);
    without, such text is not all digits and counts 0.
    """
    digits = F.regexp_replace(c, ",", "") if thousands else c
    return F.coalesce(F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint")), F.lit(0).cast("bigint"))


def extract_listing_cards(
    pages: DataFrame,
    base_url: str = config.BASE_URL,
    no_date: str = config.NO_DATE,
) -> DataFrame:
    """One row per card with both a title link and a comment badge.

    Columns: page_id, fetched_at, card_pos, url, title, date_text,
    comment_count.  ``card_pos`` counts every card of the page, kept or not.
    """
    cards = pages.select(
        "page_id", "fetched_at", F.explode(listing_cards("html")).alias("c")
    ).where(F.col("c.has_title") & F.col("c.has_badge"))
    return cards.select(
        "page_id",
        "fetched_at",
        F.col("c.card_pos").alias("card_pos"),
        absolute_url(F.col("c.href"), base_url).alias("url"),
        strip_space(F.col("c.title")).alias("title"),
        F.coalesce(strip_space(F.col("c.date_text")), F.lit(no_date)).alias("date_text"),
        parse_comment_count(F.col("c.badge")).alias("comment_count"),
    )


def fetched_threads(pages: DataFrame) -> DataFrame:
    """Successful thread fetches: status 200 with a page body."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def collected_comments(notice: str = config.MODERATION_NOTICE) -> Column:
    """Number of unmoderated comments on a fetched page; null for a failed fetch."""
    fetched = (F.col("status") == 200) & F.col("html").isNotNull()
    return F.when(fetched, F.size(F.filter(thread_comments(F.when(fetched, F.col("html"))), lambda x: ~x["text"].contains(notice))))


def thread_page_comments(pages: DataFrame, notice: str = config.MODERATION_NOTICE) -> DataFrame:
    """One row per successful thread fetch with its comments.

    Columns: page_id, url, fetched_at, comments (``array<struct<comment,
    likes>>`` of the unmoderated comments in page order), n_shown (closed
    comment spans) and n_moderated (spans showing the moderation notice).
    """
    scanned = fetched_threads(pages).select(
        "page_id", "url", "fetched_at", thread_comments("html").alias("raw")
    )
    kept = F.filter("raw", lambda x: ~x["text"].contains(notice))
    return scanned.select(
        "page_id",
        "url",
        "fetched_at",
        F.transform(
            kept,
            lambda x: F.struct(
                x["text"].alias("comment"), parse_likes(x["likes_text"]).alias("likes")
            ),
        ).alias("comments"),
        F.size("raw").alias("n_shown"),
        (F.size("raw") - F.size(kept)).alias("n_moderated"),
    )


def extract_thread_comments(pages: DataFrame, notice: str = config.MODERATION_NOTICE) -> DataFrame:
    """One row per visible, unmoderated comment of each successful fetch.

    Columns: page_id, url, fetched_at, comment_pos, comment_text, likes.
    """
    per_page = thread_page_comments(pages, notice)
    return per_page.select(
        "page_id", "url", "fetched_at", F.posexplode("comments").alias("comment_pos", "c")
    ).select(
        "page_id",
        "url",
        "fetched_at",
        F.col("comment_pos").cast("int").alias("comment_pos"),
        F.col("c.comment").alias("comment_text"),
        F.col("c.likes").alias("likes"),
    )
