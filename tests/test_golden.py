"""Small invented article fixtures with hand-derived results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newslens.functions.literals import parse_comments
from newslens.operators import comments, keywords, tokens, words

T0 = dt.datetime(2026, 4, 1, 9, 0)

# Invented articles: a boundary badge, a comma and stopword, repeats and a
# digit, a quoted title, an article without comments and a malformed cell.
ARTICLES = [
    (1, "국회 예산 통과", "1시간전", 300, "[['좋은 결정', 12], ['반대 합니다', 40]]", T0),
    (2, "[속보] 예산안, 국회 AI 논의", "1시간전", 299, "[['글쎄', 99]]", T0),
    (3, "예산 예산 3차", "1시간전", 1200, "[[\"it's fine\", 40], ['', 0]]", T0),
    (4, '"국회" 개혁', "1시간전", 500, "[['찬성', 7]]", T0),
    (5, "선거", "1시간전", 9, "[]", T0),
    (6, "속보", "1시간전", 300, "[['broken', 1", T0),
]


@pytest.fixture()
def articles(spark):
    return spark.createDataFrame(ARTICLES, "article_id long, title string, date_text string, total_comments long, comments string, crawled_at timestamp_ntz")


@pytest.fixture()
def stopwords(spark):
    return spark.createDataFrame([("속보", "newsroom")], "word string, category string")


def test_title_tokens(articles, stopwords):
    got = {r.article_id: r.title_tokens for r in tokens.tokenize_titles(articles, stopwords).collect()}
    assert got == {1: ["국회", "예산", "통과"], 2: ["예산안", "국회", "ai", "논의"], 3: ["예산", "예산"], 4: ["국회", "개혁"], 5: ["선거"], 6: []}


def test_top_title_keywords(articles, stopwords):
    top = tokens.top_keywords(tokens.token_counts(tokens.tokenize_titles(articles, stopwords)))
    assert [(r.keyword, r.n) for r in top.orderBy("rank").collect()] == [
        ("국회", 3), ("예산", 3), ("ai", 1), ("개혁", 1), ("논의", 1), ("선거", 1), ("예산안", 1), ("통과", 1)
    ]


def test_top_hot_words(articles):
    top = words.top_words(words.word_counts(words.hot_rows(articles)))
    assert [(r.word, r.n) for r in top.orderBy("rank").collect()] == [
        ("예산", 3), ("국회", 2), ("3차", 1), ("개혁", 1), ("속보", 1), ("통과", 1)
    ]


def test_flatten_and_top_liked(articles):
    flat = comments.flatten_comments(articles)
    assert sorted((r.article_id, r.comment_pos) for r in flat.collect()) == [(1, 0), (1, 1), (2, 0), (3, 0), (3, 1)]
    top = comments.top_liked_comments(flat).orderBy("rank").collect()
    assert [(r.article_id, r.comment_pos, r.likes) for r in top] == [(1, 1, 40), (3, 0, 40), (1, 0, 12), (3, 1, 0)]


def test_substring_join_and_token_join(spark, articles, stopwords):
    flat = comments.flatten_comments(articles)
    kw = spark.createDataFrame([(1, "예산"), (2, "국회"), (3, "ai")], "rank int, word string")
    tagged = keywords.tag_comments(flat, kw)
    counts = {r.keyword: r.n for r in tagged.groupBy("keyword").agg(F.count("*").alias("n")).collect()}
    assert counts == {"예산": 5, "국회": 3}
    rows = tokens.tokenize_titles(articles, stopwords)
    kept = tokens.rows_with_keywords(rows, spark.createDataFrame([("예산",)], "keyword string"))
    assert sorted(r.article_id for r in kept.collect()) == [1, 3]


def test_parse_keeps_every_row(articles):
    parsed = comments.parse_article_rows(articles).collect()
    assert [r.parse_ok for r in sorted(parsed, key=lambda r: r.article_id)] == [True] * 5 + [False]


def test_latest_crawl_prefers_parsed_rows_then_more_comments(spark):
    rows = spark.createDataFrame(
        [
            (1, "b", None, 5, "[['x', 1]]", T0),
            (1, "a", None, 5, "[['x', 1]]", T0),
            (1, "c", None, 5, "[['x', 1], ['y', 2]]", T0),
            (1, "d", None, 5, "bad", T0 + dt.timedelta(days=1)),
            (1, "e", None, 5, "[]", T0 + dt.timedelta(days=1)),
            (1, "e", None, 5, "[]", T0 + dt.timedelta(days=1)),
        ],
        "article_id long, title string, date_text string, total_comments long, comments string, crawled_at timestamp_ntz",
    )
    from newslens.operators.articles import latest_crawl

    got = latest_crawl(comments.parse_article_rows(rows)).collect()
    assert [(r.title, r.n_crawls, r.parse_ok) for r in got] == [("e", 2, True)]
    same_day = rows.where(F.col("crawled_at") == T0)
    got = latest_crawl(comments.parse_article_rows(same_day)).collect()
    assert [r.title for r in got] == ["c"]


def test_explode_json_keeps_numbers_as_written(spark):
    df = spark.createDataFrame(
        [(1, T0, "t", '["a", ["b", 1.50], {"comment": "c", "likes": 3}, null]'), (2, T0, "t", "[['a', 1]]"), (3, T0, "t", '["x"] junk')],
        "article_id long, crawled_at timestamp_ntz, title string, comments string",
    )
    got = [(r.article_id, r.element_pos, r.element) for r in comments.explode_json_comments(df).orderBy("article_id", "element_pos").collect()]
    assert got == [(1, 0, "a"), (1, 1, '["b",1.50]'), (1, 2, '{"comment":"c","likes":3}'), (1, 3, "null")]


def test_parse_cells_in_spark_match_python(spark, articles):
    from newslens.functions.literals import parse_comment_cell

    got = {r.article_id: (r.p.parse_ok) for r in articles.select("article_id", parse_comments("comments").alias("p")).collect()}
    assert got == {a[0]: parse_comment_cell(a[4])[1] for a in ARTICLES}


def test_top_liked_comments_per_keyword_match_a_python_sort(spark, sf001):
    from newslens.plans.comments import comments_by_keyword, top_liked_comments_per_keyword

    got = [(r.rank, r.comment_rank, r.article_id, r.comment_pos, r.likes) for r in top_liked_comments_per_keyword(spark, sf001, k=3).collect()]
    by_rank = {}
    for r in comments_by_keyword(spark, sf001).collect():
        by_rank.setdefault(r.rank, []).append(r)
    want = []
    for rank, rows in by_rank.items():
        rows.sort(key=lambda r: (-r.likes, r.article_id, r.crawled_at, r.comment_pos, r.comment_text))
        want += [(rank, i + 1, r.article_id, r.comment_pos, r.likes) for i, r in enumerate(rows[:3])]
    assert sorted(got) == sorted(want)


def test_grouped_gapless_index_across_partitions(spark):
    from newslens.operators.ranking import gapless_index

    rows = [(g, i) for g in ("a", "b", "c") for i in range(0, 3000, 3)] + [("a", 1)]
    df = spark.createDataFrame(rows, "g string, k int").repartition(7)
    got = sorted((r.g, r.k, r.n) for r in gapless_index(df, [F.col("k")], "n", partition_by=["g"]).collect())
    want = []
    for g in ("a", "b", "c"):
        keys = sorted(k for gg, k in rows if gg == g)
        want += [(g, k, i + 1) for i, k in enumerate(keys)]
    assert got == sorted(want)


def test_analyzer_tokens_equal_the_native_split(articles, stopwords):
    native = {r.article_id: r.title_tokens for r in tokens.tokenize_titles(articles, stopwords).collect()}
    analyzed = {r.article_id: r.title_tokens for r in tokens.tokenize_titles(articles, stopwords, tokens.whitespace_analyzer).collect()}
    assert analyzed == native


def test_explode_json_matches_python_on_every_cell(spark, sf001, odd):
    from newslens.operators.comments import explode_json_comments, json_array_elements
    from newslens.sources.tables import read_table

    for base in (sf001, odd):
        rows = read_table(spark, base, "article_rows")
        got = [(r.article_id, r.crawled_at, r.element_pos, r.element) for r in explode_json_comments(rows).collect()]
        want = []
        for r in rows.collect():
            for i, e in enumerate(json_array_elements(r.comments) or []):
                want.append((r.article_id, r.crawled_at, i, e))
        assert sorted(got, key=repr) == sorted(want, key=repr)
