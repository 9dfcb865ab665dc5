"""Jobs over stored listing and comment-thread pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens import config
from newslens.operators import approx, threads, words
from newslens.operators.keywords import reaction_report
from newslens.operators.ranking import gapless_index
from newslens.session import cut_lineage, new_output_dir
from newslens.sources import pages
from newslens.sources.files import write_csv
from newslens.sources.tables import read_table


def extract_listing_cards(spark: SparkSession, base: str) -> DataFrame:
    """One row per article card of every stored listing page."""
    return pages.extract_listing_cards(read_table(spark, base, "listing_pages"))


def extract_thread_comments(spark: SparkSession, base: str) -> DataFrame:
    """One row per visible, unmoderated comment of every successful thread fetch."""
    return pages.extract_thread_comments(read_table(spark, base, "thread_pages"))


def nest_comments(spark: SparkSession, base: str) -> DataFrame:
    """Each thread page's kept comments as one ordered list."""
    return threads.nest_comments(read_table(spark, base, "thread_pages"))


def moderated_comment_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of moderated comments on each URL's newest successful fetch."""
    return threads.moderated_share(threads.latest_thread_comments(read_table(spark, base, "thread_pages")))


def thread_growth_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per article URL and day: fetches and the most comments and likes on one page."""
    return threads.thread_growth_daily(read_table(spark, base, "thread_pages"))


def latest_cards(listing: DataFrame, min_comments: int = config.COLLECT_MIN_COMMENTS) -> DataFrame:
    """``(url, _c)``: per URL the card of its latest listing page, of the cards with ``min_comments`` comments."""
    cards = pages.extract_listing_cards(listing).where(F.col("comment_count") >= min_comments)
    return cards.groupBy("url").agg(
        F.max(
            F.struct(
                "fetched_at", "page_id", (-F.col("card_pos")).alias("neg_pos"), "card_pos", "title", "date_text", "comment_count"
            )
        ).alias("_c")
    )


def build_articles(listing: DataFrame, thread_pages: DataFrame, min_comments: int = config.COLLECT_MIN_COMMENTS) -> DataFrame:
    """Article table from stored pages.

    Cards with at least ``min_comments`` comments; per URL the card of the
    latest listing fetch (ties: greater page_id, then smaller card_pos),
    joined to the URL's newest successful thread.  Both sides are reduced to
    one row per URL by partial aggregations hashed on url, so the join reuses
    that partitioning.  ``article_index`` numbers the rows without gaps in the
    chosen cards' listing order.
    """
    chosen = latest_cards(listing, min_comments)
    latest = threads.latest_thread_comments(thread_pages).select("url", F.col("comments").alias("thread_comments"))
    joined = chosen.join(latest, "url").select(
        "url",
        F.col("_c.title").alias("title"),
        F.col("_c.date_text").alias("date_text"),
        F.col("_c.comment_count").alias("total_comments"),
        F.col("thread_comments").alias("comments"),
        F.col("_c.fetched_at").alias("_fetched_at"),
        F.col("_c.page_id").alias("_page_id"),
        F.col("_c.card_pos").alias("_card_pos"),
    )
    indexed = gapless_index(joined, [F.col("_fetched_at"), F.col("_page_id"), F.col("_card_pos")], "article_index")
    return indexed.select("article_index", "url", "title", "date_text", "total_comments", "comments")


def articles_from_pages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build the article table from stored pages and write it as Parquet."""
    out = out or new_output_dir(spark, "articles_from_pages")
    built = build_articles(read_table(spark, base, "listing_pages"), read_table(spark, base, "thread_pages"))
    built.write.mode("overwrite").parquet(f"{out}/articles")
    return spark.read.parquet(f"{out}/articles")


def thread_refetch_queue(spark: SparkSession, base: str) -> DataFrame:
    """Listed articles whose comments are to be fetched again, and why.

    ``missing``: never fetched; ``failed``: no fetch succeeded; ``stale``: the
    last success is older than the latest listing.
    """
    listed = latest_cards(read_table(spark, base, "listing_pages")).select(
        "url", F.col("_c.title").alias("title"), F.col("_c.comment_count").alias("comment_count"), F.col("_c.fetched_at").alias("listed_at")
    )
    succeeded = (F.col("status") == 200) & F.col("html").isNotNull()
    fetches = (
        read_table(spark, base, "thread_pages", spread_out=False)
        .select("url", "fetched_at", succeeded.alias("ok"))
        .groupBy("url")
        .agg(F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("last_success_at"), F.count_if(~F.col("ok")).alias("n_failed"))
    )
    reason = (
        F.when(F.col("n_failed").isNull(), "missing")
        .when(F.col("last_success_at").isNull(), "failed")
        .when(F.col("last_success_at") < F.col("listed_at"), "stale")
    )
    queue = listed.join(fetches, "url", "left").withColumn("reason", reason).where("reason is not null")
    return queue.withColumn("n_failed", F.coalesce("n_failed", F.lit(0)).cast("bigint")).select(
        "url", "title", "comment_count", "listed_at", "last_success_at", "n_failed", "reason"
    )


def thread_fetch_coverage(spark: SparkSession, base: str) -> DataFrame:
    """For each thread fetch, the comment count listed at that time and how much of it the fetch collected."""
    return threads.fetch_coverage(read_table(spark, base, "thread_pages"), extract_listing_cards(spark, base))


def hot_article_first_hours(spark: SparkSession, base: str, hours: int = 6) -> DataFrame:
    """How readers react in the first hours after an article becomes hot."""
    alerts = cut_lineage(threads.hot_since(extract_listing_cards(spark, base)))
    return threads.first_hours(read_table(spark, base, "thread_pages"), alerts, hours)


def copied_comments(spark: SparkSession, base: str) -> DataFrame:
    """Comment texts posted under several articles within a day, a sign of organised commenting."""
    return threads.copied_comments(extract_thread_comments(spark, base))


def headline_word_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a headline word is in far more listed articles than over the four weeks before."""
    return words.word_bursts(extract_listing_cards(spark, base))


def approx_fetched_articles_by_period(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Approximate distinct articles fetched per hour, day and week.

    Writes the hourly summaries to ``{out}/hourly``; days and weeks are merged
    from these without reading a page again.
    """
    out = out or new_output_dir(spark, "approx_fetched_articles_by_period")
    approx.summarise_hours(read_table(spark, base, "thread_pages", spread_out=False)).write.mode("overwrite").parquet(f"{out}/hourly")
    return approx.roll_up_hours(spark.read.parquet(f"{out}/hourly"))


def reader_reaction_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """From stored pages to the readers' reaction to the top headline words; writes it as CSV with a header."""
    out = out or new_output_dir(spark, "reader_reaction_report")
    articles = articles_from_pages(spark, base, out)
    top = cut_lineage(words.top_words(words.word_counts(articles)))
    report = cut_lineage(reaction_report(articles, top))
    write_csv(report, f"{out}/reader_reaction_report", header=True)
    return report
