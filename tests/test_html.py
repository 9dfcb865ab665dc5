"""Listing cards and thread comments from made-up portal pages."""

import datetime as dt

import pyarrow as pa

from newslens.config import MODERATION_NOTICE
from newslens.functions.html import SCAN_BYTES, scan_listing, scan_pages, scan_thread
from newslens.operators.threads import latest_thread_comments, moderated_share
from newslens.plans.pages import build_articles
from newslens.sources.pages import extract_listing_cards, extract_thread_comments

T0 = dt.datetime(2026, 4, 1, 9, 0)


def card(href, title, badge=None, date=None, close=True):
    parts = [f'<li class="sa_item"><div class="sa_text"><a href="{href}" class="sa_text_title _NLOG_IMPRESSION">'
             f'<strong class="sa_text_strong">{title}</strong></a><div class="sa_text_info">']
    if date is not None:
        parts.append(f'<div class="sa_text_datetime"><b>{date}</b></div>')
    if badge is not None:
        parts.append(f'<a href="{href}?type=comment" class="sa_text_cmt _COMMENT_COUNT_LIST">{badge}</a>')
    parts.append("</div></div></li>" if close else "</div></li>")
    return "".join(parts)


# Made-up listing page: the second card is missing its closing </div>, the
# third has no badge, the fourth has no date and a relative link.
LISTING = (
    "<html><body><ul>"
    + card("https://news.portal.test/article/001/0000000001", " 국회 &quot;예산&quot; 통과 ", "1,234댓글", "3시간전")
    + card("/article/002/0000000002", "정부 &amp; 여당", "87댓글+", "12분전", close=False)
    + card("/article/003/0000000003", "배지 없음", None, "1시간전")
    + card("/article/004/0000000004", "날짜 없음", "댓글", None)
    + "</ul></body></html>"
)


def comment(text, likes):
    tool = "" if likes is None else f'<div class="u_cbox_tool"><a><em class="u_cbox_cnt_recomm">{likes}</em></a></div>'
    return (f'<li class="u_cbox_comment"><div class="u_cbox_area"><div class="u_cbox_text_wrap">'
            f'<span class="u_cbox_contents">{text}</span></div>{tool}</div></li>')


# Made-up thread pages; the last one is cut off inside a comment.
THREAD = "<ul>" + comment("좋아요 &lt;3", "1,234") + comment(MODERATION_NOTICE, "5") + comment("", "") + comment("줄\n바꿈", None) + "</ul>"
TRUNCATED = "<ul>" + comment("첫 댓글", "7") + '<li><div class="u_cbox_text_wrap"><span class="u_cbox_contents">잘린'


def test_listing_cards(spark):
    pages = spark.createDataFrame([(1, "100", "https://news.portal.test/list", T0, LISTING)], "page_id long, section_code string, url string, fetched_at timestamp_ntz, html string")
    rows = [tuple(r) for r in extract_listing_cards(pages).orderBy("card_pos").collect()]
    assert rows == [
        (1, T0, 0, "https://news.portal.test/article/001/0000000001", '국회 "예산" 통과', "3시간전", 1234),
        (1, T0, 1, "https://news.portal.test/article/002/0000000002", "정부 & 여당", "12분전", 87),
        (1, T0, 3, "https://news.portal.test/article/004/0000000004", "날짜 없음", "날짜 정보 없음", None),
    ]


def threads(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, status int, html string")


def test_thread_comments(spark):
    pages = threads(spark, [(1, "u1", T0, 200, THREAD), (2, "u2", T0, 200, TRUNCATED), (3, "u3", T0, 404, None), (4, "u4", T0, 500, THREAD)])
    rows = [(r.page_id, r.comment_pos, r.comment_text, r.likes) for r in extract_thread_comments(pages).orderBy("page_id", "comment_pos").collect()]
    assert rows == [(1, 0, "좋아요 <3", 1234), (1, 1, "", 0), (1, 2, "줄\n바꿈", 0), (2, 0, "첫 댓글", 7)]


def test_latest_fetch_and_moderation_share(spark):
    later = T0 + dt.timedelta(hours=1)
    pages = threads(spark, [(1, "u", T0, 200, THREAD), (2, "u", later, 200, TRUNCATED), (3, "u", later, 200, THREAD), (4, "u", later + dt.timedelta(days=1), 503, None)])
    got = moderated_share(latest_thread_comments(pages)).collect()
    assert [(r.url, r.page_id, r.n_shown, r.n_moderated, r.share) for r in got] == [("u", 3, 4, 1, 0.25)]


def test_articles_from_pages(spark):
    listing = spark.createDataFrame(
        [(1, "100", "l", T0, LISTING), (2, "100", "l", T0 + dt.timedelta(hours=2), card("/article/002/0000000002", "새 제목", "90댓글", "방금"))],
        "page_id long, section_code string, url string, fetched_at timestamp_ntz, html string",
    )
    fetched = threads(spark, [
        (10, "https://news.portal.test/article/002/0000000002", T0, 200, THREAD),
        (11, "https://news.portal.test/article/001/0000000001", T0, 404, None),
    ])
    rows = build_articles(listing, fetched).collect()
    assert [(r.article_index, r.url, r.title, r.total_comments, len(r.comments)) for r in rows] == [
        (1, "https://news.portal.test/article/002/0000000002", "새 제목", 90, 3)
    ]


def test_broken_thread_markup():
    # Made-up fragments: an unclosed comment, a nested span, and a counter outside the comment's own tools.
    span = lambda text: f'<div class="wrap"><span class="u_cbox_contents">{text}'
    likes = lambda n: f'<em class="u_cbox_cnt_recomm">{n}</em>'
    read = lambda page: [(c["text"], c["likes_text"]) for c in scan_thread(page)]
    assert read(f'{span("lost")}</div><span class="nick">Kim</span>{span("kept")}</span></div><div>{likes(3)}</div>') == [("kept", "3")]
    assert read(f'{span("a <span>b</span> c")}</span></div><div>{likes(1)}</div>') == [("a b c", "1")]
    assert read(f'<div>{span("x")}</span></div><div>no counter</div></div><div>{likes(99)}</div>') == [("x", None)]
    assert read(f'<div>{span("z")}</span></div></div><div><div>{likes(9)}</div></div>') == [("z", None)]
    for parent in ("p", "li", "section"):
        page = f'<{parent}><span class="u_cbox_contents">y<br></span></{parent}><p>{likes(5)}</p><div>{likes(7)}</div><div>{likes(8)}</div>'
        assert read(f"<div>{page}</div>") == [("y", "7")] == read(page)


def test_date_beside_an_unclosed_link():
    page = '<div class="sa_text"><a class="sa_text_title _NLOG_IMPRESSION" href="/a">Title<div class="sa_text_datetime">3시간전</div></div>'
    (found,) = scan_listing(page)
    assert (found["title"], found["date_text"]) == ("Title", "3시간전")


def test_pages_are_scanned_a_few_at_a_time():
    pages = [None, "a" * (SCAN_BYTES // 2), "b" * (3 * SCAN_BYTES), *["c"] * 50, "d" * (SCAN_BYTES // 2), "e" * SCAN_BYTES]
    scanned = list(scan_pages(iter([pa.array(pages), pa.array([], pa.string())]), lambda h: h and [h[0], str(len(h))], pa.list_(pa.string())))
    assert [row for part in scanned for row in part.to_pylist()] == [h and [h[0], str(len(h))] for h in pages]
    assert [len(part) for part in scanned if len(part)] == [2, 51, 1, 1]
