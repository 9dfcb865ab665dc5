"""Streaming jobs: batch-by-batch results, restarts and late rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

from newslens.compare import bag
from newslens.operators.threads import latest_thread_comments
from newslens.schemas import LISTING_PAGES, THREAD_PAGES
from newslens.sources.pages import extract_listing_cards, thread_page_comments
from newslens.sources.tables import read_table
from newslens.streaming import jobs
from newslens.streaming.tables import SnapshotTable, aggregate, keep_max


def split_into_files(spark, df, folder, parts, seed=3):
    """Write the rows in a shuffled order as ``parts`` files, named in arrival order."""
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/_tmp{i}")
        src = [f for f in os.listdir(f"{folder}/_tmp{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/_tmp{i}/{src}", f"{folder}/batch-{i:03d}.parquet")


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.fixture()
def threads(spark, sf001):
    return read_table(spark, sf001, "thread_pages", spread_out=False)


def run_in_two_parts(spark, df, schema, scratch, job, shuffle=True, parts=4):
    """Run ``job`` over the first half of the files, then again after the rest arrive.

    Files are written one after another, so they arrive in that order.  With
    ``shuffle`` the rows are dealt out in random order (arbitrary lateness);
    without it they keep table order, whose lateness the watermarks allow.
    """
    folder = f"{scratch}/input"
    os.makedirs(folder)
    rows = df.collect()
    if shuffle:
        random.Random(5).shuffle(rows)
    size = (len(rows) + parts - 1) // parts
    chunks = [rows[i * size:(i + 1) * size] for i in range(parts)]
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append").parquet(folder)
        if i == parts // 2 - 1:
            job(stream(spark, folder, schema), f"{scratch}/out")
    return job(stream(spark, folder, schema), f"{scratch}/out")


def test_latest_thread_comments_survive_restart(spark, threads, scratch):
    got = run_in_two_parts(spark, threads, THREAD_PAGES, scratch, jobs.latest_thread_comments)
    want = latest_thread_comments(threads).select("url", "page_id", "fetched_at", "comments")
    assert bag(got.collect()) == bag(want.collect())


def test_rerun_without_new_files_changes_nothing(spark, threads, scratch):
    split_into_files(spark, threads, f"{scratch}/in", 4)
    first = jobs.latest_thread_summary(stream(spark, f"{scratch}/in", THREAD_PAGES), f"{scratch}/out").collect()
    again = jobs.latest_thread_summary(stream(spark, f"{scratch}/in", THREAD_PAGES), f"{scratch}/out").collect()
    assert bag(first) == bag(again)


def test_hourly_counts_match_a_batch_count(spark, threads, scratch):
    got = run_in_two_parts(spark, threads, THREAD_PAGES, scratch, jobs.fetch_counts_hourly, shuffle=False)
    pages = thread_page_comments(threads).select("page_id", F.size("comments").alias("n"))
    want = (
        threads.join(pages, "page_id", "left")
        .groupBy(F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("window_start"))
        .agg(
            F.count("*").alias("n_fetches"),
            F.count(F.when(~((F.col("status") == 200) & F.col("html").isNotNull()), 1)).alias("n_failed"),
            F.sum(F.coalesce("n", F.lit(0))).cast("bigint").alias("n_comments"),
            F.count_distinct("url").alias("n_urls"),
        )
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "n_fetches", "n_failed", "n_comments", "n_urls")
    )
    assert bag(got.collect()) == bag(want.collect())


def test_first_seen_matches_a_batch_aggregate(spark, threads, scratch):
    got = run_in_two_parts(spark, threads, THREAD_PAGES, scratch, jobs.comment_first_seen)
    c = thread_page_comments(threads).select("url", "page_id", "fetched_at", F.explode("comments").alias("c"))
    want = c.groupBy("url", F.col("c.comment").alias("comment_text")).agg(
        F.min(F.struct("fetched_at", "page_id")).alias("f"), F.max("fetched_at").alias("last_seen"), F.max("c.likes").alias("max_likes")
    ).select("url", "comment_text", "f.fetched_at", "f.page_id", "last_seen", "max_likes")
    assert bag(got.collect()) == bag(want.collect())


def python_sessions(rows, gap_seconds=7200):
    out = []
    by_url = {}
    for url, ts, n in rows:
        by_url.setdefault(url, []).append((ts, n))
    for url, items in by_url.items():
        items.sort()
        start = prev = items[0][0]
        count, best = 0, 0
        for ts, n in items:
            if (ts - prev).total_seconds() > gap_seconds:
                out.append((url, start, count, best, prev))
                start, count, best = ts, 0, 0
            count, best, prev = count + 1, max(best, n), ts
        out.append((url, start, count, best, prev))
    return out


def test_sessions_match_plain_python(spark, threads, scratch):
    import datetime as dt

    got = run_in_two_parts(spark, threads, THREAD_PAGES, scratch, jobs.thread_sessions).collect()
    pages = thread_page_comments(threads).select("url", "fetched_at", F.size("comments").alias("n")).collect()
    want = [(u, s, e + dt.timedelta(hours=2), c, m) for u, s, c, m, e in python_sessions([tuple(r) for r in pages])]
    assert bag(got) == bag(want)


def test_card_sightings_and_alerts(spark, sf001, scratch):
    listings = read_table(spark, sf001, "listing_pages", spread_out=False)
    got = run_in_two_parts(spark, listings, LISTING_PAGES, f"{scratch}/s", jobs.card_sightings)
    cards = extract_listing_cards(listings)
    want = cards.groupBy("url").agg(
        F.min(F.struct("fetched_at", "page_id", "card_pos", "title")).alias("f"),
        F.max("fetched_at").alias("last_seen"), F.count("*").alias("n"), F.max("comment_count").alias("m"),
    ).select("url", "f.title", "f.fetched_at", "last_seen", "n", "m")
    assert bag(got.collect()) == bag(want.collect())

    alerts = run_in_two_parts(spark, listings, LISTING_PAGES, f"{scratch}/a", jobs.hot_article_alerts)
    hot = cards.where("comment_count >= 300").groupBy("url").agg(
        F.min(F.struct("fetched_at", "page_id", "card_pos", "title", "comment_count")).alias("f")
    ).select("url", "f.fetched_at", "f.title", "f.comment_count")
    assert bag(alerts.collect()) == bag(hot.collect())
    log = spark.read.parquet(f"{scratch}/a/out/alerts").groupBy("url").count().where("count > 1")
    assert log.count() == 0


def test_word_trend_matches_a_batch_count(spark, sf001, scratch):
    from newslens.functions.text import word_tokens

    listings = read_table(spark, sf001, "listing_pages", spread_out=False)
    got = run_in_two_parts(spark, listings, LISTING_PAGES, scratch, jobs.listing_word_trend, shuffle=False)
    cards = extract_listing_cards(listings)
    w = cards.select(F.window(F.col("fetched_at").cast("timestamp"), "6 hours", "1 hour").alias("w"), F.explode(word_tokens("title")).alias("word"))
    counts = w.groupBy(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "word").agg(F.count("*").alias("n"))
    from pyspark.sql import Window

    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("n"), "word"))).where("rank <= 10")
    assert bag(got.collect()) == bag(ranked.select("window_start", "rank", "word", "n").collect())


def test_snapshot_merge_skips_replayed_batches(spark, scratch):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1)
    table = SnapshotTable(spark, f"{scratch}/t")
    newer = spark.createDataFrame([("u", t0 + dt.timedelta(days=1), 2, "new")], "url string, fetched_at timestamp_ntz, page_id long, v string")
    older = spark.createDataFrame([("u", t0, 1, "old"), ("w", t0, 3, "w")], newer.schema)
    combine = keep_max(["url"], ["fetched_at", "page_id"], ["v"])
    assert table.merge(newer, 0, ["url"], combine)
    assert table.merge(older, 1, ["url"], combine)
    assert not table.merge(older, 1, ["url"], combine)
    assert sorted((r.url, r.v) for r in table.read().collect()) == [("u", "new"), ("w", "w")]

    sums = SnapshotTable(spark, f"{scratch}/s")
    batch = spark.createDataFrame([("k", 2)], "key string, n long")
    add = aggregate(["key"], [F.sum("n").alias("n")])
    sums.merge(batch, 0, ["key"], add)
    sums.merge(batch, 0, ["key"], add)
    sums.merge(batch, 1, ["key"], add)
    assert [(r.key, r.n) for r in sums.read().collect()] == [("k", 4)]


def test_stream_labelling_matches_batch_and_calls_once(spark, sf001, scratch):
    from newslens.plans.headlines import top_hot_headline_words
    from newslens.plans.labelling import label_comment_sentiment
    from newslens.plans.streams import stream_sentiment_labelling

    log = os.path.join(scratch, "calls")
    os.makedirs(log)

    def factory():
        def model(rubric, title, comment):
            # Made-up replies; every call is logged.
            with open(os.path.join(log, f"{os.getpid()}.log"), "a", encoding="utf-8") as f:
                f.write(repr((title, comment)) + "\n")
            return str(len(title) % 3)

        return model

    rows = read_table(spark, sf001, "article_rows", spread_out=False)
    table = f"{scratch}/base/article_rows.parquet"
    all_rows = rows.collect()
    half = len(all_rows) // 2
    spark.createDataFrame(all_rows[:half], rows.schema).coalesce(2).write.parquet(table)
    kw = top_hot_headline_words(spark, sf001).select("rank", F.col("word").alias("keyword"))
    out = f"{scratch}/out"
    stream_sentiment_labelling(spark, f"{scratch}/base", factory, out=out, keywords_df=kw, max_files=1)
    spark.createDataFrame(all_rows[half:], rows.schema).coalesce(2).write.mode("append").parquet(table)
    got = stream_sentiment_labelling(spark, f"{scratch}/base", factory, out=out, keywords_df=kw, max_files=1)
    want = label_comment_sentiment(spark, sf001, factory, out=f"{scratch}/batch")
    assert bag(got.collect()) == bag(want.collect())
    calls = [line for f in os.listdir(log) for line in open(os.path.join(log, f), encoding="utf-8")]
    pairs = {(r.title, r.comment_text) for r in want.collect()}
    assert len(calls) == 2 * len(pairs)


def test_sessions_split_a_hot_key_across_partitions(spark):
    import datetime as dt

    from newslens.operators.sessions import sessions

    t0 = dt.datetime(2026, 3, 1)
    gaps = [0, 3600, 7200, 7201, 60, 7200, 7200.5, 10, 86400, 1]
    rows, t = [], t0
    for i in range(400):
        t = t + dt.timedelta(seconds=gaps[i % len(gaps)])
        rows.append(("hot", t, i % 7))
    rows += [("cold", t0, 1), ("cold", t0 + dt.timedelta(hours=3), 2)]
    df = spark.createDataFrame(rows, "url string, fetched_at timestamp_ntz, n int").repartition(9)
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = df.orderBy("url", "fetched_at").where("url = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
        assert spread > 1
        got = sessions(df, "url", "fetched_at", 7200, "n").select("url", "session_start", "session_end", "n_fetches", "_max").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = [(u, s, e + dt.timedelta(hours=2), c, m) for u, s, c, m, e in python_sessions(rows)]
    assert bag(got) == bag(want)


def test_batch_of_one_key_rewrites_one_bucket(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t", 8)
    rows = lambda keys: spark.createDataFrame([(k, 1) for k in keys], "k int, n long")
    total = aggregate(["k"], [F.sum("n").alias("n")])
    for batch_id, keys in enumerate([range(100), [7], [7], [8]]):
        table.merge(rows(keys), batch_id, ["k"], total)
    written = {v: [b for b in os.listdir(f"{scratch}/t/{v}") if b.startswith("_bucket")] for v in os.listdir(f"{scratch}/t") if v.startswith("v=")}
    assert len(written["v=000000000003"]) == 1 and len(written["v=000000000002"]) == 1
    assert {r.k: r.n for r in table.read().collect()} == {k: {7: 3, 8: 2}.get(k, 1) for k in range(100)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stalled_threads_match_brute_force_after_a_restart(spark, data_root, scratch, folder):
    import datetime as dt

    listings, fetches = (read_table(spark, f"{data_root}/{folder}", t, spread_out=False) for t in ("listing_pages", "thread_pages"))
    for part in range(2):
        for name, df in (("l", listings), ("f", fetches)):
            df.where(F.col("page_id") % 2 == part).write.mode("append").parquet(f"{scratch}/{name}")
        got = jobs.stalled_hot_threads(stream(spark, f"{scratch}/l", LISTING_PAGES), stream(spark, f"{scratch}/f", THREAD_PAGES), f"{scratch}/out").collect()
    hot = extract_listing_cards(listings).where("comment_count >= 300").groupBy("url").agg(F.min("fetched_at")).collect()
    pages = fetches.select("url", "fetched_at", (F.col("status") == 200) & F.col("html").isNotNull()).collect()
    latest = max(t for df in (listings, fetches) for (t,) in df.select("fetched_at").collect())
    want = []
    for url, since in hot:
        times = [since, *sorted({t for u, t, ok in pages if u == url and ok and t > since}), None]
        for start, end in zip(times, times[1:]):
            due = start + dt.timedelta(hours=24)
            if due < (end or latest):
                want.append((url, start, due, end))
    assert bag(got) == bag(want)
    log = [(r.url, r.silent_since) for r in SnapshotTable(spark, f"{scratch}/out/alerts").read().collect()]
    assert len(log) == len(set(log)) and set(log) >= {(url, start) for url, start, _, _ in want}
