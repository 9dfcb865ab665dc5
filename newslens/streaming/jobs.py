"""Streaming jobs: each reads a stream, maintains a result table, returns it.

Every job takes a streaming DataFrame (any source: files landing in a
folder, Kafka, ...) and an output folder holding the query checkpoint and the
result table, runs until the available input is processed, and returns the
committed result.  Running it again with the same folder resumes where the
last run stopped.

Two patterns are used:

* Sliding windows use Structured Streaming's stateful aggregation with a
  watermark as long as the allowed lateness, in update mode; each update
  replaces its window's row in the result table.  State older than the
  watermark is dropped, so state stays bounded.
* Per-key summaries (latest fetch, first sighting, counts) have no time bound,
  so instead of keeping unbounded operator state they are merged into the
  buckets of a result table that they touch, with an associative combine
  (``tables.SnapshotTable``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens import config, schemas
from newslens.functions.text import word_tokens
from newslens.operators.sessions import sessions
from newslens.operators.temporal import asof_join, clock_hour
from newslens.operators.threads import latest_fetches, likes_total
from newslens.sources.pages import collected_comments, extract_listing_cards, fetched_threads, thread_page_comments
from newslens.session import cut_lineage
from newslens.streaming.tables import SnapshotTable, aggregate, keep_max, run_available

LATEST_THREAD = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("comments", schemas.COMMENT_LIST),
    ]
)


def event_time(ntz) -> "F.Column":
    """A wall-clock ``timestamp_ntz`` as the instant with that UTC reading.

    Watermarks need instants; reading the wall clock as UTC keeps window
    boundaries on whole hours whatever the session time zone.
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ntz})")
    return F.timestamp_micros(micros)


def wall_clock(instant) -> "F.Column":
    """Inverse of :func:`event_time`: the UTC reading of an instant as ``timestamp_ntz``."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ'1970-01-01 00:00:00')")


def _or_empty(spark: SparkSession, df: DataFrame | None, schema: T.StructType) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], schema)


def track_latest_threads(fetches: DataFrame, out: str) -> DataFrame:
    """Keep, per URL, the comments of its newest successful fetch.

    Per batch, only the newest fetch of each URL that beats the stored one is
    parsed; an older fetch arriving later never replaces a newer one.
    Columns: url, fetched_at, page_id, comments.
    """
    spark = fetches.sparkSession
    table = SnapshotTable(spark, f"{out}/table")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table.committed():
            return
        candidates = latest_fetches(batch)
        current = table.read()
        if current is not None:
            stored = current.select("url", F.struct("fetched_at", "page_id").alias("_cur"))
            candidates = candidates.join(stored, "url", "left").where(
                F.col("_cur").isNull() | (F.struct("fetched_at", "page_id") > F.col("_cur"))
            )
        parsed = thread_page_comments(candidates).select("url", "fetched_at", "page_id", "comments")
        table.merge(parsed, batch_id, ["url"], keep_max(["url"], ["fetched_at", "page_id"], ["comments"]))

    run_available(fetches, f"{out}/checkpoint", handle)
    return _or_empty(spark, table.read(), LATEST_THREAD)


def latest_thread_comments(fetches: DataFrame, out: str) -> DataFrame:
    """Per URL: page_id, fetched_at and comments of the newest successful fetch."""
    return track_latest_threads(fetches, out).select("url", "page_id", "fetched_at", "comments")


def latest_thread_summary(fetches: DataFrame, out: str) -> DataFrame:
    """Per URL: the newest successful fetch with its comment count and likes total."""
    latest = track_latest_threads(fetches, out)
    return latest.select(
        "url",
        "page_id",
        "fetched_at",
        F.size("comments").cast("int").alias("comment_count"),
        likes_total(F.col("comments")).alias("likes_total"),
    )


def _replace_by_batch(keys: list[str], values: list[str]):
    return keep_max(keys, ["_batch"], values)


def fetch_counts_hourly(fetches: DataFrame, out: str) -> DataFrame:
    """Hourly fetches, failures, collected comments and distinct URLs.

    The table has a row for each hour and url, so an hour's urls never meet in
    one place and a late fetch of any age only adds to its own row.
    """
    spark = fetches.sparkSession
    table = SnapshotTable(spark, f"{out}/table")
    keys, values = ["window_start", "url"], ["n_fetches", "n_failed", "n_comments"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table.committed():
            return
        rows = batch.select(clock_hour("fetched_at").alias("window_start"), "url", collected_comments().alias("n"))
        counts = rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_fetches"), F.count_if(F.col("n").isNull()).alias("n_failed"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_comments")
        )
        table.merge(counts, batch_id, keys, aggregate(keys, [F.sum(v).alias(v) for v in values]))

    run_available(fetches, f"{out}/checkpoint", handle)
    result = table.read()
    if result is None:
        return spark.createDataFrame(
            [], "window_start timestamp_ntz, window_end timestamp_ntz, n_fetches bigint, n_failed bigint, n_comments bigint, n_urls bigint"
        )
    hours = result.groupBy("window_start").agg(*[F.sum(v).alias(v) for v in values], F.count(F.lit(1)).alias("n_urls"))
    return hours.select("window_start", F.expr("timestampadd(HOUR, 1, window_start)").alias("window_end"), *values, "n_urls")


def listing_word_trend(listings: DataFrame, out: str, k: int = 10, lateness: str = "3 days") -> DataFrame:
    """Top ``k`` card-title words per six-hour window sliding every hour."""
    spark = listings.sparkSession
    table = SnapshotTable(spark, f"{out}/table")
    cards = extract_listing_cards(listings).withColumn("event_time", event_time("fetched_at"))
    words = cards.withWatermark("event_time", lateness).select("event_time", F.explode(word_tokens("title")).alias("word"))
    counts = words.groupBy(F.window("event_time", "6 hours", "1 hour"), "word").agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(wall_clock("window.start").alias("window_start"), "word", "n", F.lit(batch_id).alias("_batch"))
        table.merge(rows, batch_id, ["window_start", "word"], _replace_by_batch(["window_start", "word"], ["n"]))

    run_available(counts, f"{out}/checkpoint", handle, output_mode="update")
    result = table.read()
    if result is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, rank int, word string, n bigint")
    w = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = result.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("window_start").cast("timestamp_ntz"), F.col("rank").cast("int"), "word", "n")


def comment_first_seen(fetches: DataFrame, out: str) -> DataFrame:
    """Per (url, comment text): first and last sighting and the most likes seen."""
    spark = fetches.sparkSession
    table = SnapshotTable(spark, f"{out}/table")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table.committed():
            return
        comments = thread_page_comments(batch).select(
            "url", "page_id", "fetched_at", F.explode("comments").alias("c")
        )
        per_key = comments.groupBy("url", F.col("c.comment").alias("comment_text")).agg(
            F.min(F.struct("fetched_at", "page_id")).alias("first"),
            F.max("fetched_at").alias("last_seen"),
            F.max("c.likes").alias("max_likes"),
        )
        combine = aggregate(
            ["url", "comment_text"],
            [F.min("first").alias("first"), F.max("last_seen").alias("last_seen"), F.max("max_likes").alias("max_likes")],
        )
        table.merge(per_key, batch_id, ["url", "comment_text"], combine)

    run_available(fetches, f"{out}/checkpoint", handle)
    result = table.read()
    if result is None:
        return spark.createDataFrame(
            [], "url string, comment_text string, first_seen timestamp_ntz, first_page_id bigint, last_seen timestamp_ntz, max_likes bigint"
        )
    return result.select(
        "url",
        "comment_text",
        F.col("first.fetched_at").alias("first_seen"),
        F.col("first.page_id").alias("first_page_id"),
        "last_seen",
        "max_likes",
    )


def card_sightings(listings: DataFrame, out: str) -> DataFrame:
    """Per card URL: first and last sighting, sightings and the largest badge."""
    spark = listings.sparkSession
    table = SnapshotTable(spark, f"{out}/table")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table.committed():
            return
        cards = extract_listing_cards(batch)
        per_url = cards.groupBy("url").agg(
            F.min(F.struct("fetched_at", "page_id", "card_pos", "title")).alias("first"),
            F.max("fetched_at").alias("last_seen"),
            F.count(F.lit(1)).alias("n_sightings"),
            F.max("comment_count").alias("max_comment_count"),
        )
        combine = aggregate(
            ["url"],
            [
                F.min("first").alias("first"),
                F.max("last_seen").alias("last_seen"),
                F.sum("n_sightings").alias("n_sightings"),
                F.max("max_comment_count").alias("max_comment_count"),
            ],
        )
        table.merge(per_url, batch_id, ["url"], combine)

    run_available(listings, f"{out}/checkpoint", handle)
    result = table.read()
    if result is None:
        return spark.createDataFrame(
            [], "url string, title string, first_seen timestamp_ntz, last_seen timestamp_ntz, n_sightings bigint, max_comment_count bigint"
        )
    return result.select(
        "url",
        F.col("first.title").alias("title"),
        F.col("first.fetched_at").alias("first_seen"),
        "last_seen",
        F.col("n_sightings").cast("bigint"),
        "max_comment_count",
    )


def hot_article_alerts(listings: DataFrame, out: str, min_comments: int = config.HOT_MIN_COMMENTS) -> DataFrame:
    """One alert per article the first time a listing shows it as hot.

    The alert table keeps, per URL, the earliest hot sighting by event time
    (a late, earlier sighting corrects it).  Each batch also appends the URLs
    that became hot for the first time to ``{out}/alerts``, once per URL
    ever: the folder of a batch is rewritten, never duplicated, when the
    batch is replayed after a restart.
    """
    spark = listings.sparkSession
    table = SnapshotTable(spark, f"{out}/table")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table.committed():
            return
        hot = extract_listing_cards(batch).where(F.col("comment_count") >= min_comments)
        per_url = hot.groupBy("url").agg(
            F.min(F.struct("fetched_at", "page_id", "card_pos", "title", "comment_count")).alias("first")
        )
        current = table.read()
        fresh = per_url if current is None else per_url.join(current.select("url"), "url", "left_anti")
        fresh.select(
            "url", F.col("first.fetched_at").alias("alert_at"), F.col("first.title").alias("title"),
            F.col("first.comment_count").alias("comment_count"),
        ).write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id:012d}")
        table.merge(per_url, batch_id, ["url"], aggregate(["url"], [F.min("first").alias("first")]))

    run_available(listings, f"{out}/checkpoint", handle)
    result = table.read()
    if result is None:
        return spark.createDataFrame([], "url string, alert_at timestamp_ntz, title string, comment_count bigint")
    return result.select(
        "url",
        F.col("first.fetched_at").alias("alert_at"),
        F.col("first.title").alias("title"),
        F.col("first.comment_count").alias("comment_count"),
    )


def thread_sessions(fetches: DataFrame, out: str, gap_seconds: int = 7200) -> DataFrame:
    """Sessions of each URL's successful fetches, split by gaps longer than ``gap_seconds``.

    Each batch appends its successful fetches (url, page_id, fetched_at,
    comment count) to a log, one folder per batch, rewritten on replay; the
    sessions are cut over the whole log (``operators.sessions``), so late
    fetches merge sessions exactly as if they had arrived in order, and a
    URL fetched all through the period is split across tasks.
    """
    spark = fetches.sparkSession
    log = f"{out}/log"
    table = SnapshotTable(spark, f"{out}/commits")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table.committed():
            return
        pages = thread_page_comments(batch).select("url", "page_id", "fetched_at", F.size("comments").alias("n"))
        pages.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")
        table.commit(batch_id)

    run_available(fetches, f"{out}/checkpoint", handle)
    done = table.committed()
    if not done:
        return spark.createDataFrame(
            [], "url string, session_start timestamp_ntz, session_end timestamp_ntz, n_fetches bigint, max_comments int"
        )
    # Batches run in order, so every batch up to the last commit is complete.
    logged = spark.read.parquet(log).where(F.col("batch") <= done[-1])
    found = sessions(logged.select("url", "fetched_at", "n"), "url", "fetched_at", gap_seconds, "n")
    return found.select("url", "session_start", "session_end", "n_fetches", F.col("_max").cast("int").alias("max_comments"))


def _latest_time(pages: DataFrame, out: str) -> dt.datetime | None:
    """The latest ``fetched_at`` that the stream has brought so far."""
    table = SnapshotTable(pages.sparkSession, f"{out}/table", 1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.max("fetched_at").alias("latest")).where("latest is not null").select(F.lit(1).alias("id"), "latest")
        table.merge(latest, batch_id, ["id"], aggregate(["id"], [F.max("latest").alias("latest")]))

    run_available(pages.select("fetched_at"), f"{out}/checkpoint", handle)
    found = table.read()
    return found.first()["latest"] if found is not None else None


def stalled_hot_threads(listings: DataFrame, fetches: DataFrame, out: str, hours: int = 24) -> DataFrame:
    """Waits of more than ``hours`` for a successful fetch of a hot article's comments.

    An article is hot from its alert on.  The alert and every success after it
    start a wait, which the next success ends; a wait without one counts once
    its time is up by the latest page of either stream.  Successes are kept by
    url and time, so a late one corrects the waits around it.  Waits are also
    logged under ``{out}/alerts`` when they are first seen, once each.
    """
    spark = fetches.sparkSession
    hot = cut_lineage(hot_article_alerts(listings, f"{out}/hot").select("url", "alert_at"))
    successes = SnapshotTable(spark, f"{out}/successes")
    keys = ["url", "fetched_at"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        successes.merge(fetched_threads(batch).select(*keys).distinct(), batch_id, keys, lambda rows: rows.distinct())

    run_available(fetches.select("url", "fetched_at", "status", "html"), f"{out}/checkpoint", handle)
    times = [t for t in (_latest_time(listings, f"{out}/listed"), _latest_time(fetches, f"{out}/fetched")) if t]
    schema = "url string, silent_since timestamp_ntz, due_at timestamp_ntz, resumed_at timestamp_ntz"
    if not times:
        return spark.createDataFrame([], schema)
    stored = successes.read()
    stored = spark.createDataFrame([], "url string, fetched_at timestamp_ntz") if stored is None else stored
    ends = stored.join(hot, "url").where("fetched_at > alert_at").select("url", F.col("fetched_at").alias("resumed_at"))
    starts = ends.select("url", F.col("resumed_at").alias("silent_since")).unionByName(hot.select("url", F.col("alert_at").alias("silent_since")))
    # The wait that a success ends began just before it.
    just_before = F.expr("timestampadd(MICROSECOND, -1, resumed_at)")
    ended = asof_join(ends.withColumn("silent_since", just_before), starts, "url", "silent_since", "start").select("url", "start.silent_since", "resumed_at")
    open_ = starts.groupBy("url").agg(F.max("silent_since").alias("silent_since")).withColumn("resumed_at", F.lit(None).cast("timestamp_ntz"))
    waits = ended.unionByName(open_).withColumn("due_at", F.expr(f"timestampadd(HOUR, {hours}, silent_since)"))
    stalled = cut_lineage(waits.where(F.col("due_at") < F.coalesce("resumed_at", F.lit(max(times)))).select("url", "silent_since", "due_at", "resumed_at"))
    log = SnapshotTable(spark, f"{out}/alerts", 1)
    done = log.read()
    fresh = stalled.select("url", "silent_since", "due_at")
    fresh = fresh if done is None else fresh.join(done, ["url", "silent_since"], "left_anti")
    log.merge(fresh, len(log.committed()), ["url", "silent_since"], lambda rows: rows)
    return stalled
