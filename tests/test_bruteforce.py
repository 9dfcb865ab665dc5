"""Multi-step jobs against plain-Python versions over whole tables.

The Python versions reuse only the per-cell helpers (literal parsing, page
scanning); grouping, picking, joining and numbering are written out here.
"""

import pytest

from newslens.compare import bag
from newslens.functions.html import scan_listing, scan_thread
from newslens.functions.literals import parse_comment_cell
from newslens.plans import comments as jobs
from newslens.plans import headlines, pages
from newslens.sources.tables import read_table

NOTICE = "클린봇이 부적절한 표현을 감지한 댓글입니다."


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def rows_of(spark, base, name):
    return read_table(spark, base, name).collect()


def python_flatten(articles):
    out = []
    for r in articles:
        title = None if r.title is None else " ".join(r.title.split())
        if title is not None and '"' in title:
            continue
        kept, ok = parse_comment_cell(r.comments)
        for pos, c in enumerate(kept or []):
            out.append((r.article_id, title, r.total_comments, r.crawled_at, pos, c["comment"], c["likes"]))
    return out


def test_flatten_comments(spark, base, scratch):
    got = jobs.flatten_comments(spark, base, out=scratch).collect()
    assert bag(got) == bag(python_flatten(rows_of(spark, base, "article_rows")))


def test_top_liked_comments(spark, base, scratch):
    flat = [r for r in python_flatten(rows_of(spark, base, "article_rows")) if r[2] is not None and r[2] >= 300]
    flat.sort(key=lambda r: (-r[6], r[0], r[3], r[4], r[1] or "", r[5]))
    want = [(i + 1, *r) for i, r in enumerate(flat[:100])]
    got = jobs.top_liked_comments(spark, base, out=scratch).collect()
    assert [tuple(r)[0] for r in got] != [] and bag(got) == bag(want)


def test_comments_by_keyword(spark, base):
    words = [(r.rank, r.word) for r in headlines.top_hot_headline_words(spark, base).collect()]
    want = []
    for a, title, _, crawled, pos, text, likes in python_flatten(rows_of(spark, base, "article_rows")):
        for rank, w in words:
            if w and title is not None and w in title:
                want.append((rank, w, a, title, crawled, pos, text, likes))
    assert bag(jobs.comments_by_keyword(spark, base).collect()) == bag(want)


def python_latest(articles):
    best = {}
    crawls = {}
    for r in articles:
        kept, ok = parse_comment_cell(r.comments)
        n = len(kept) if kept is not None else 0
        key = (
            -r.crawled_at.timestamp(),
            not ok,
            -n,
            r.title is None, r.title or "",
            r.date_text is None, r.date_text or "",
            r.total_comments is None, r.total_comments or 0,
        )
        pairs = None if kept is None else [(c["comment"], c["likes"]) for c in kept]
        row = (r.article_id, r.title, r.date_text, r.total_comments, r.crawled_at, pairs, ok)
        if r.article_id not in best or key < best[r.article_id][0]:
            best[r.article_id] = (key, row)
        crawls.setdefault(r.article_id, set()).add(r.crawled_at)
    return {a: (row, len(crawls[a])) for a, (_, row) in best.items()}


def test_latest_article_crawl_and_office_activity(spark, base):
    latest = python_latest(rows_of(spark, base, "article_rows"))
    want = [(*row[:5], row[5], row[6], n) for row, n in latest.values()]
    assert bag(jobs.latest_article_crawl(spark, base).collect()) == bag(want)
    offices = {}
    for (a, title, date, tc, crawled, kept, ok), _ in latest.values():
        o = offices.setdefault(a // 10**10, [0, 0, 0, 0, 0])
        o[0] += 1
        o[1] += 1 if tc is not None and tc >= 300 else 0
        o[2] += tc or 0
        o[3] += len(kept or [])
        o[4] += sum(likes for _, likes in kept or [])
    assert bag(jobs.office_comment_activity(spark, base).collect()) == bag([(k, *v) for k, v in offices.items()])


def python_cards(listing):
    out = []
    for p in listing:
        for c in scan_listing(p.html) or []:
            if not (c["has_title"] and c["has_badge"]):
                continue
            href = c["href"]
            url = "https://news.portal.test" + href if href is not None and href.startswith("/") else href
            date = c["date_text"].strip() if c["date_text"] is not None else "날짜 정보 없음"
            digits = (c["badge"] or "").split("댓글")[0].replace(",", "")
            count = int(digits) if digits and all("0" <= ch <= "9" for ch in digits) else None
            out.append((p.page_id, p.fetched_at, c["card_pos"], url, (c["title"] or "").strip(), date, count))
    return out


def python_thread(html):
    out = []
    for c in scan_thread(html) or []:
        if NOTICE in c["text"]:
            continue
        t = (c["likes_text"] or "").replace(",", "")
        out.append((c["text"], int(t) if t and all("0" <= ch <= "9" for ch in t) else 0))
    return out


def test_articles_from_pages(spark, base, scratch):
    cards = [c for c in python_cards(rows_of(spark, base, "listing_pages")) if c[6] is not None and c[6] >= 9]
    chosen = {}
    for c in cards:
        key = (c[1], c[0], -c[2])
        if c[3] not in chosen or key > chosen[c[3]][0]:
            chosen[c[3]] = (key, c)
    threads = {}
    for t in rows_of(spark, base, "thread_pages"):
        if t.status == 200 and t.html is not None:
            key = (t.fetched_at, t.page_id)
            if t.url not in threads or key > threads[t.url][0]:
                threads[t.url] = (key, t.html)
    joined = sorted((c for _, c in chosen.values() if c[3] in threads), key=lambda c: (c[1], c[0], c[2]))
    want = [(i + 1, c[3], c[4], c[5], c[6], python_thread(threads[c[3]][1])) for i, c in enumerate(joined)]
    got = pages.articles_from_pages(spark, base, out=scratch).collect()
    assert bag(got) == bag(want)


def successful_threads(spark, base):
    return [t for t in rows_of(spark, base, "thread_pages") if t.status == 200 and t.html is not None]


def test_thread_jobs(spark, base):
    threads = successful_threads(spark, base)
    per_page = {t.page_id: python_thread(t.html) for t in threads}
    want_rows = [(t.page_id, t.url, t.fetched_at, i, c, n) for t in threads for i, (c, n) in enumerate(per_page[t.page_id])]
    assert bag(pages.extract_thread_comments(spark, base).collect()) == bag(want_rows)
    want_nest = [(t.page_id, t.url, t.fetched_at, len(per_page[t.page_id]), per_page[t.page_id]) for t in threads if per_page[t.page_id]]
    assert bag(pages.nest_comments(spark, base).collect()) == bag(want_nest)
    days = {}
    for t in threads:
        d = days.setdefault((t.url, t.fetched_at.date()), [0, 0, 0])
        d[0] += 1
        d[1] = max(d[1], len(per_page[t.page_id]))
        d[2] = max(d[2], sum(n for _, n in per_page[t.page_id]))
    assert bag(pages.thread_growth_daily(spark, base).collect()) == bag([(u, d, *v) for (u, d), v in days.items()])
    latest = {}
    for t in threads:
        if t.url not in latest or (t.fetched_at, t.page_id) > (latest[t.url].fetched_at, latest[t.url].page_id):
            latest[t.url] = t
    want_share = []
    for url, t in latest.items():
        shown = scan_thread(t.html)
        moderated = sum(1 for c in shown if NOTICE in c["text"])
        want_share.append((url, t.page_id, len(shown), moderated, moderated / len(shown) if shown else None))
    assert bag(pages.moderated_comment_share(spark, base).collect()) == bag(want_share)


def test_keyword_trend_daily(spark, base):
    from newslens.plans.keywords import keyword_trend_daily, read_keyword_files

    lists = [r for r in read_keyword_files(spark, base).collect()]
    first = min(r.list_id for r in lists)
    ranks = {}
    for r in lists:
        if r.list_id == first:
            ranks[r.keyword] = min(ranks.get(r.keyword, r.rank), r.rank)
    agg = {}
    for c in python_cards(rows_of(spark, base, "listing_pages")):
        for kw, rank in ranks.items():
            if kw and kw in c[4]:
                a = agg.setdefault((c[1].date(), rank, kw), [set(), 0])
                a[0].add(c[3])
                a[1] += 1
    want = [(d, r, k, len(u), n) for (d, r, k), (u, n) in agg.items()]
    assert bag(keyword_trend_daily(spark, base).collect()) == bag(want)


def test_predictions_follow_the_model(spark, base):
    import math

    from newslens.functions.text import word_tokens
    from newslens.plans.models import predict_comment_sentiment, train_sentiment_naive_bayes

    params = train_sentiment_naive_bayes(spark, base).collect()
    prior = {r.label: r.log_prob for r in params if r.word is None}
    lp = {(r.label, r.word): r.log_prob for r in params if r.word is not None}
    vocab = {w for _, w in lp}
    flat = read_table(spark, base, "article_rows")
    from newslens.operators.comments import flatten_comments

    rows = flatten_comments(flat).select("article_id", "crawled_at", "comment_pos", word_tokens("comment_text").alias("w")).collect()
    want = []
    for r in rows:
        scores = {c: prior[c] + sum(lp[(c, w)] for w in r.w if w in vocab) for c in sorted(prior)}
        best = max(scores.values())
        label = min(c for c, s in scores.items() if s == best)
        want.append((r.article_id, r.crawled_at, r.comment_pos, label, best))
    got = predict_comment_sentiment(spark, base).collect()
    assert bag(got, digits=6) == bag(want, digits=6)
    assert all(not math.isnan(r.score) for r in got)
