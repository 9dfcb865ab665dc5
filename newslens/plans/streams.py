"""Streaming jobs fed from the stored tables, as files arriving in a folder.

Each job reads its table with the file stream source, processes what is
available and returns the committed result table.  ``out`` holds the
checkpoint and the result; pass the same ``out`` again to resume.
``max_files`` caps the files taken per micro-batch (none by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.literals import parse_comments
from newslens.operators import comments as comment_ops
from newslens.operators import keywords
from newslens.plans.headlines import top_hot_headline_words
from newslens.plans.labelling import ModelFactory, label_distinct, rubric_labels
from newslens.session import cut_lineage, new_output_dir
from newslens.sources.tables import read_stream
from newslens.streaming import jobs
from newslens.streaming.tables import SnapshotTable, run_available


def stream_latest_thread_comments(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per article URL, the comments of its newest successful thread fetch."""
    out = out or new_output_dir(spark, "stream_latest_thread_comments")
    return jobs.latest_thread_comments(read_stream(spark, base, "thread_pages", max_files=max_files), out)


def latest_thread_upsert(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per URL, the newest successful fetch with comment count and likes, merged batch by batch."""
    out = out or new_output_dir(spark, "latest_thread_upsert")
    return jobs.latest_thread_summary(read_stream(spark, base, "thread_pages", max_files=max_files), out)


def stream_thread_fetch_counts_hourly(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Hourly thread fetches, failures, collected comments and distinct URLs."""
    out = out or new_output_dir(spark, "stream_thread_fetch_counts_hourly")
    return jobs.fetch_counts_hourly(read_stream(spark, base, "thread_pages", max_files=max_files), out)


def stream_listing_word_trend(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Top 10 listing headline words per six-hour window, sliding hourly."""
    out = out or new_output_dir(spark, "stream_listing_word_trend")
    return jobs.listing_word_trend(read_stream(spark, base, "listing_pages", max_files=max_files), out)


def stream_comment_first_seen(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """When each distinct comment text was first and last seen on each thread."""
    out = out or new_output_dir(spark, "stream_comment_first_seen")
    return jobs.comment_first_seen(read_stream(spark, base, "thread_pages", max_files=max_files), out)


def stream_card_sightings(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per card URL: first and last sighting, sightings and the largest badge."""
    out = out or new_output_dir(spark, "stream_card_sightings")
    return jobs.card_sightings(read_stream(spark, base, "listing_pages", max_files=max_files), out)


def stream_hot_article_alerts(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """One alert per article the first time a listing shows it with 300+ comments."""
    out = out or new_output_dir(spark, "stream_hot_article_alerts")
    return jobs.hot_article_alerts(read_stream(spark, base, "listing_pages", max_files=max_files), out)


def stream_thread_sessions(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each URL's successful fetches grouped into sessions split by gaps over two hours."""
    out = out or new_output_dir(spark, "stream_thread_sessions")
    return jobs.thread_sessions(read_stream(spark, base, "thread_pages", max_files=max_files), out)


def stream_stalled_hot_threads(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Hot articles whose comments were not fetched successfully for 24 hours, and when fetching resumed."""
    out = out or new_output_dir(spark, "stream_stalled_hot_threads")
    listings, fetches = (read_stream(spark, base, t, max_files=max_files) for t in ("listing_pages", "thread_pages"))
    return jobs.stalled_hot_threads(listings, fetches, out)


def stream_sentiment_labelling(
    spark: SparkSession,
    base: str,
    model_factory: ModelFactory,
    out: str | None = None,
    keywords_df: DataFrame | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Label keyword-tagged comments of newly arriving article exports.

    Keywords are the top hot-headline words of the stored export unless
    given.  Every distinct (title, comment) pair is labelled once across the
    whole stream (stored under ``{out}/labels``); each batch's labelled rows
    go to ``{out}/labelled/batch={id}``, rewritten if the batch is replayed.
    """
    out = out or new_output_dir(spark, "stream_sentiment_labelling")
    if keywords_df is None:
        keywords_df = top_hot_headline_words(spark, base).select("rank", F.col("word").alias("keyword"))
    kw = cut_lineage(keywords_df)
    commits = SnapshotTable(spark, f"{out}/commits")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in commits.committed():
            return
        typed = comment_ops.clean_titles(batch).withColumn("comments", parse_comments("comments")["comments"])
        tagged = keywords.contains_join(typed, "title", kw, bounded=True)
        rows = comment_ops.explode_comments(tagged, keep=("rank", "keyword", "title")).select(
            "rank", "keyword", "title", "comment_text", "likes"
        )
        labelled = label_distinct(rows, ["title", "comment_text"], rubric_labels(model_factory), out)
        labelled.write.mode("overwrite").parquet(f"{out}/labelled/batch={batch_id}")
        commits.commit(batch_id)

    run_available(read_stream(spark, base, "article_rows", max_files=max_files), f"{out}/checkpoint", handle)
    done = commits.committed()
    if not done:
        return spark.createDataFrame(
            [], "rank int, keyword string, title string, comment_text string, likes bigint, label string"
        )
    return spark.read.parquet(f"{out}/labelled").where(F.col("batch") <= done[-1]).drop("batch")
