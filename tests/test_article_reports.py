"""Reports over both exports and stored pages, with hand-derived results on invented rows."""

import datetime as dt

from newslens.operators import comments, keywords
from newslens.plans import pages

DAY = dt.datetime(2026, 4, 1)


def test_exports_are_compared_per_article(spark):
    rows = [
        ("flat", 1, "A", [("x", 1), ("x", 2), ("", 0)]),
        ("flat", 1, "A", [("x", 1), ("x", 2), ("", 0)]),
        ("nested", 1, "A", [("x", 5), ("y", 0)]),
        ("nested", 1, None, None),
        ("flat", 2, None, None),
        ("nested", 2, None, []),
        ("flat", 3, "C", [("z", 1)]),
    ]
    exports = spark.createDataFrame(rows, "source string, article_id long, title string, comments array<struct<comment:string,likes:long>>")
    got = {tuple(r) for r in comments.reconcile_exports(exports).collect()}
    assert got == {(1, 2, 2, True, 1, 1, 1), (2, 1, 1, False, 0, 0, 0), (3, 1, 0, None, 0, 1, 0)}


def test_reaction_report(spark):
    articles = spark.createDataFrame(
        [("u2", "budget vote", [("good", 5), ("bad", 7)]), ("u1", "budgets", [("fine", 7), ("", 7)]), ("u3", "vote", [])],
        "url string, title string, comments array<struct<comment:string,likes:long>>",
    )
    top = spark.createDataFrame([(1, "budget", 2), (2, "vote", 2), (3, "Vote", 1)], "rank int, word string, n long")
    got = [tuple(r) for r in keywords.reaction_report(articles, top).orderBy("rank").collect()]
    assert got == [(1, "budget", 2, 4, 26, "fine", 7, "u1"), (2, "vote", 2, 2, 12, "bad", 7, "u2"), (3, "Vote", 0, 0, 0, None, None, None)]


def test_refetch_queue(spark, scratch):
    card = '<div class="sa_text"><a class="sa_text_title _NLOG_IMPRESSION" href="https://n.test/{0}">T{0}</a><a class="sa_text_cmt _COMMENT_COUNT_LIST">{1}댓글</a></div>'
    page = "".join(card.format(i, n) for i, n in ((1, 9), (2, 20), (3, 30), (4, 40), (5, 8)))
    at = lambda hours: DAY + dt.timedelta(hours=hours)
    spark.createDataFrame([(1, "100", "https://n.test/list", at(5), page)], "page_id long, section_code string, url string, fetched_at timestamp_ntz, html string").write.parquet(f"{scratch}/listing_pages.parquet")
    fetches = [(2, 500, "x", 6), (2, 200, None, 7), (3, 200, "x", 4), (3, 404, None, 9), (4, 200, "x", 5), (5, 500, "x", 1)]
    rows = [(i, f"https://n.test/{n}", at(h), status, html) for i, (n, status, html, h) in enumerate(fetches)]
    spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, status int, html string").write.parquet(f"{scratch}/thread_pages.parquet")
    got = [tuple(r)[1:] for r in pages.thread_refetch_queue(spark, scratch).orderBy("url").collect()]
    assert got == [("T1", 9, at(5), None, 0, "missing"), ("T2", 20, at(5), None, 2, "failed"), ("T3", 30, at(5), at(4), 1, "stale")]
