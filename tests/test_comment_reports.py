"""Comment and article reports against plain Python over the tables that they sum up."""

from collections import defaultdict

import pytest
import regex

from newslens.compare import bag, differences
from newslens.plans import comments, exports, labelling, models
from newslens.sources.files import read_csv


@pytest.fixture(scope="module")
def latest(spark, sf001):
    return comments.latest_article_crawl(spark, sf001).collect()


def test_best_comments_and_like_stats(spark, sf001):
    flat = [r for r in comments.flatten_comments(spark, sf001).collect() if (r.total_comments or 0) >= 300]
    order = lambda r: (-r.likes, r.article_id, r.crawled_at, r.comment_pos, r.title is not None, r.title, r.comment_text)
    want = [(i, r.article_id, r.title, r.comment_text, r.likes) for i, r in enumerate(sorted(flat, key=order)[:100], 1)]
    assert differences(comments.best_comments(spark, sf001).collect(), want) == ([], [])
    tagged = defaultdict(list)
    for r in comments.comments_by_keyword(spark, sf001).collect():
        tagged[r["rank"], r.keyword].append((r.article_id, r.likes))
    want = [(*k, len(v), len({a for a, _ in v}), sum(n for _, n in v), sum(n for _, n in v) / len(v), max(n for _, n in v)) for k, v in tagged.items()]
    assert differences(comments.keyword_like_stats(spark, sf001).collect(), want) == ([], [])


def test_article_coverage_and_ranking(spark, sf001, latest):
    n = lambda r: len(r.comments or [])
    want = [(r.article_id, r.total_comments, n(r), n(r) / r.total_comments if r.total_comments else None, (r.total_comments or 0) >= 300) for r in latest]
    assert differences(comments.comment_coverage_by_article(spark, sf001).collect(), want) == ([], [])
    top = sorted((r for r in latest if r.total_comments is not None), key=lambda r: (-r.total_comments, r.article_id))[:20]
    want = [(i, r.article_id, r.title, r.total_comments, n(r)) for i, r in enumerate(top, 1)]
    assert differences(comments.top_commented_articles(spark, sf001).collect(), want) == ([], [])


def test_exports_stack_and_bad_cells_are_set_aside(spark, odd, scratch):
    parsed = comments.parse_article_rows(spark, odd, scratch)
    stacked = comments.union_article_exports(spark, odd)
    assert bag(stacked.where("source = 'flat'").drop("source").select(parsed.columns).collect()) == bag(parsed.collect())
    assert bag(stacked.where("source = 'nested'").drop("source").select(parsed.columns).collect()) == bag(comments.ingest_article_docs(spark, odd).select(parsed.columns).collect())
    aside = spark.read.parquet(f"{scratch}/quarantine")
    assert aside.count() == parsed.where("not parse_ok").count() > 0
    assert bag(aside.select("article_id", "crawled_at").collect()) == bag(parsed.where("not parse_ok").select("article_id", "crawled_at").collect())


def test_divided_articles(spark, sf001, latest, scratch):
    labels = {(r.article_id, r.crawled_at, r.comment_pos): r.label for r in models.predict_comment_sentiment(spark, sf001).collect()}
    got = {r.article_id: r for r in models.divided_articles_report(spark, sf001, scratch).collect()}
    hot = [r for r in latest if (r.total_comments or 0) >= 300]
    assert got.keys() == {r.article_id for r in hot}
    for r in hot:
        found = defaultdict(list)
        for i, c in enumerate(r.comments or []):
            # Titles with a double quote have no rows in the comment table.
            found[labels.get((r.article_id, r.crawled_at, i))].append((-c.likes, i, c.comment))
        report = got[r.article_id]
        assert report.n_negative + report.n_positive + report.n_neutral == len(r.comments or [])
        if None not in found:
            sides = [len(found[x]) for x in "012"]
            assert [report.n_negative, report.n_positive, report.n_neutral] == sides
            assert report.balance == (min(sides[:2]) / max(sides[:2]) if max(sides[:2]) else None)
            assert [report.top_negative, report.top_positive] == [min(found[x])[2] if found[x] else None for x in "01"]
    again = models.divided_articles_report(spark, sf001, scratch)
    assert read_csv(spark, f"{scratch}/divided_articles", again.schema).count() == len(hot)


def test_model_labels_reach_the_words_of_each_label(spark, odd, scratch):
    def factory():
        return lambda rubric, title, comment: str(len(comment) % 3)

    rows = labelling.keyword_sentiment(spark, odd, factory, scratch).collect()
    words = defaultdict(int)
    for r in comments.comments_by_keyword(spark, odd).collect():
        for w in regex.findall(r"[\p{L}\p{Nd}_']+", r.comment_text):
            words[str(len(r.comment_text) % 3), w.lower()] += 1
    top = {x: max((n for (label, _), n in words.items() if label == x), default=0) for x in "012"}
    assert rows and all(r.n == words[r.label, r.word] and abs(r.weight - r.n / top[r.label]) < 1e-12 for r in rows)


def test_topic_mixtures_cover_every_title(spark, odd, scratch):
    rows = models.headline_topic_model(spark, odd, k=3, out=scratch).collect()
    assert len(rows) == exports.read_table(spark, odd, "article_rows").count()
    assert all(abs(sum(r.topic_mixture or []) - 1) < 1e-6 or not sum(r.topic_mixture or []) for r in rows)
    assert spark.read.parquet(f"{scratch}/topics").select("topic").distinct().count() == 3
