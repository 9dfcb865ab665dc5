"""Jobs over time against plain Python over the same rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from newslens.compare import differences
from newslens.operators import threads
from newslens.operators.temporal import asof_join, interval_join
from newslens.plans import comments, pages
from newslens.sources.tables import read_table

HOUR = dt.timedelta(hours=1)
EVENT, STATE = "k string, at timestamp_ntz, id int", "k string, at timestamp_ntz, rank int, value int"


def moments(rng, n):
    """Keys and times of which one key has most."""
    return [(rng.choice("aaaaab"), dt.datetime(2026, 3, 2) + rng.randrange(200) * HOUR / 4) for _ in range(n)]


def test_last_state_is_carried_over_ranges(spark):
    rng = random.Random(1)
    events = [(*m, i) for i, m in enumerate(moments(rng, 400))] + [("c", dt.datetime(2026, 3, 3), 900)]
    states = [(*m, rng.randrange(3), i) for i, m in enumerate(moments(rng, 60))] + [("a", dt.datetime(2026, 3, 2), 0, -1)]
    got = asof_join(spark.createDataFrame(events, EVENT), spark.createDataFrame(states, STATE), "k", "at", "s", ties=("rank", "value"))
    want = []
    for k, at, i in events:
        past = [(t, r, v) for key, t, r, v in states if key == k and t <= at]
        want.append((i, max(past)[2] if past else None))
    assert sorted(got.select("id", "s.value").collect()) == sorted(want)
    none = asof_join(spark.createDataFrame(events, EVENT), spark.createDataFrame([], STATE), "k", "at", "s")
    assert none.where("s is null").count() == len(events)


def test_events_meet_their_intervals(spark):
    rng = random.Random(2)
    events = [(*m, i) for i, m in enumerate(moments(rng, 300))]
    starts = [(*m, i) for i, m in enumerate(moments(rng, 20))]
    got = interval_join(spark.createDataFrame(events, EVENT), spark.createDataFrame(starts, "k string, start timestamp_ntz, n int"), "k", "at", "start", 7200)
    want = [(i, n) for k, at, i in events for key, start, n in starts if k == key and start <= at <= start + 2 * HOUR]
    assert sorted(got.select("id", "n").collect()) == sorted(want)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(spark, data_root, request):
    """A data folder with its cards, fetches and comments as Python rows."""
    base = f"{data_root}/{request.param}"
    cards = pages.extract_listing_cards(spark, base).collect()
    fetches = read_table(spark, base, "thread_pages").select("page_id", "url", "fetched_at", "status", F.col("html").isNotNull().alias("body")).collect()
    texts = defaultdict(list)
    for c in pages.extract_thread_comments(spark, base).collect():
        texts[c.page_id].append((c.comment_text, c.likes))
    return base, cards, fetches, texts


def test_fetch_coverage(spark, stored):
    base, cards, fetches, texts = stored
    want = []
    for f in fetches:
        past = [(c.fetched_at, c.page_id, -c.card_pos, c.comment_count) for c in cards if c.url == f.url and c.comment_count is not None and c.fetched_at <= f.fetched_at]
        listed, _, _, count = max(past) if past else (None,) * 4
        n = len(texts[f.page_id]) if f.status == 200 and f.body else None
        want.append((f.page_id, f.url, f.fetched_at, listed, count, n, n / count if count and n is not None else None))
    assert differences(pages.thread_fetch_coverage(spark, base).collect(), want) == ([], [])


def test_first_hours_of_hot_articles(spark, stored):
    base, cards, fetches, texts = stored
    alerts = {}
    for c in cards:
        if (c.comment_count or 0) >= 300:
            alerts[c.url] = min(alerts.get(c.url, c.fetched_at), c.fetched_at)
    want = []
    for url, at in alerts.items():
        own = [f for f in fetches if f.url == url and f.status == 200 and f.body]
        inside = [f for f in own if at <= f.fetched_at <= at + 6 * HOUR]
        seen = {t for f in own if f.fetched_at < at for t, _ in texts[f.page_id]}
        found = [x for f in inside for x in texts[f.page_id]]
        new = {t for t, _ in found}
        want.append((url, at, len(inside), len(new), len(new - seen), max((n for _, n in found), default=None)))
    assert differences(pages.hot_article_first_hours(spark, base).collect(), want) == ([], [])


def test_word_bursts(spark, stored):
    base, cards, _, _ = stored
    daily = defaultdict(set)
    for c in cards:
        for w in regex.findall(r"[\p{L}\p{Nd}_']+", c.title or ""):
            daily[c.fetched_at.date(), w.lower()].add(c.url)
    first, want = min((c.fetched_at.date() for c in cards), default=None), []
    for (day, word), urls in daily.items():
        past = sum(len(daily.get((day - dt.timedelta(i), word), ())) for i in range(1, 29))
        if (day - first).days >= 28 and len(urls) >= 3 and 28 * len(urls) >= 3 * past:
            want.append((day, word, len(urls), past / 28))
    assert differences(pages.headline_word_bursts(spark, base).collect(), want) == ([], [])


def test_periods_merge_hourly_summaries(spark, stored, scratch):
    base, _, fetches, _ = stored
    want = defaultdict(list)
    for f in fetches:
        day = f.fetched_at.replace(hour=0, minute=0, second=0, microsecond=0)
        for period, start in (("hour", day + f.fetched_at.hour * HOUR), ("day", day), ("week", day - dt.timedelta(day.weekday()))):
            want[period, start].append(f.url)
    got = {(r.period, r.period_start): r for r in pages.approx_fetched_articles_by_period(spark, base, scratch).collect()}
    assert got.keys() == want.keys()
    for key, urls in want.items():
        assert got[key].n_fetches == len(urls)
        assert abs(got[key].n_articles - len(set(urls))) <= max(1, 0.05 * len(set(urls)))


def test_article_history(spark, stored):
    base = stored[0]
    crawls = defaultdict(dict)
    for r in comments.union_article_exports(spark, base).collect():
        n = None if r.comments is None else len(r.comments)
        state = (r.title, r.total_comments, n)
        order = lambda s: (s[1] is None, -(s[1] or 0), s[2] is None, -(s[2] or 0), s[0] is None, (s[0] or "").encode())
        kept = crawls[r.article_id].setdefault(r.crawled_at, state)
        crawls[r.article_id][r.crawled_at] = min(kept, state, key=order)
    want = []
    for article, states in crawls.items():
        versions = []
        for at, state in sorted(states.items()):
            if versions and versions[-1][0] == state:
                versions[-1][2] += 1
            else:
                versions.append([state, at, 1])
        ends = [v[1] for v in versions[1:]] + [None]
        want += [(article, i, *state, at, end, n) for i, ((state, at, n), end) in enumerate(zip(versions, ends), 1)]
    assert differences(comments.article_history(spark, base).collect(), want) == ([], [])


def brute_force_copies(rows):
    first = defaultdict(dict)
    for url, at, text in rows:
        text = regex.sub(r"\s+", " ", text or "").strip(" ")
        if len(text) >= 10:
            first[text][url] = min(at, first[text].get(url, at))
    found = set()
    for text, seen in first.items():
        n, start = min((-sum(a <= b <= a + 24 * HOUR for b in seen.values()), a) for a in seen.values())
        if n <= -3:
            found.add((text, len(seen), -n, start))
    return found


def test_copied_comments_match_brute_force(spark, sf001):
    rng = random.Random(4)
    texts = ["made up comment one", "made  up\u3000comment one ", "another made up text", "too short", None]
    rows = [(f"u{rng.randrange(40)}", dt.datetime(1999, 12, 30) + rng.randrange(900) * HOUR / 4, rng.choice(texts)) for _ in range(120)]
    rows += [(f"v{i}", dt.datetime(2026, 3, 2) + 12 * i * HOUR, "exactly a day apart") for i in range(3)]
    made = spark.createDataFrame(rows, "url string, fetched_at timestamp_ntz, comment_text string")
    got = {tuple(r) for r in threads.copied_comments(made).collect()}
    assert got == brute_force_copies(rows) and len(got) == 3
    stored = pages.extract_thread_comments(spark, sf001).select("url", "fetched_at", "comment_text").collect()
    assert {tuple(r) for r in pages.copied_comments(spark, sf001).collect()} == brute_force_copies(stored)
