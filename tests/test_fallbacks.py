"""The paths taken when a broadcast side is over its size bound give the same results."""

import random

from newslens.compare import bag
from newslens.operators import bayes, joins, keywords, tokens
from newslens.plans import comments, keywords as keyword_jobs, pages, titles
from newslens.plans import labelling
from newslens.plans.models import predict_comment_sentiment


def test_keyword_substring_join_without_broadcast(spark, sf001, monkeypatch):
    want = keyword_jobs.keyword_list_hits(spark, sf001).collect()
    monkeypatch.setattr(keywords, "MAX_AUTOMATON_BYTES", 0)
    assert bag(keyword_jobs.keyword_list_hits(spark, sf001).collect()) == bag(want)


def test_stopwords_removed_by_join(spark, odd, monkeypatch):
    want = titles.tokenize_titles(spark, odd).collect()
    monkeypatch.setattr(tokens, "MAX_STOPWORDS_IN_MEMORY", 0)
    assert bag(titles.tokenize_titles(spark, odd).collect()) == bag(want)


def test_latest_fetch_semi_join_without_broadcast(spark, sf001, monkeypatch):
    want = pages.moderated_comment_share(spark, sf001).collect()
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    assert bag(pages.moderated_comment_share(spark, sf001).collect()) == bag(want)


def test_prediction_with_shuffled_model(spark, sf001, monkeypatch):
    want = predict_comment_sentiment(spark, sf001).collect()
    monkeypatch.setattr(bayes, "MAX_BROADCAST_VOCABULARY", 0)
    assert bag(predict_comment_sentiment(spark, sf001).collect(), digits=9) == bag(want, digits=9)


def test_labels_joined_without_broadcast(spark, sf001, scratch, monkeypatch):
    def factory():
        def model(rubric, title, comment):
            return str(len(comment) % 3)

        return model

    want = labelling.label_comment_sentiment(spark, sf001, factory, out=f"{scratch}/a").collect()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    got = labelling.label_comment_sentiment(spark, sf001, factory, out=f"{scratch}/b").collect()
    assert bag(got) == bag(want)
    assert len(want) == comments.comments_by_keyword(spark, sf001).count()


def test_substring_fallback_on_made_up_texts(spark, monkeypatch):
    from newslens.compare import bag as bag_of

    texts = spark.createDataFrame(
        [(1, "예산 예산안 국회"), (2, "AI 예산"), (3, "ai"), (4, None), (5, "국회국회"), (6, "")], "id int, title string"
    )
    kw = spark.createDataFrame(
        [(1, "예산"), (2, "예산안"), (3, "국회"), (4, "ai"), (5, ""), (6, None), (7, "회국")], "rank int, keyword string"
    )
    want = [(i, t, r, k) for i, t in [(1, "예산 예산안 국회"), (2, "AI 예산"), (3, "ai"), (5, "국회국회"), (6, "")]
            for r, k in [(1, "예산"), (2, "예산안"), (3, "국회"), (4, "ai"), (7, "회국")] if k in t]
    join = lambda: bag_of(keywords.contains_join(texts, "title", kw).select("id", "title", "rank", "keyword").collect())
    assert join() == bag_of(want)
    monkeypatch.setattr(keywords, "MAX_COMPARED_KEYWORDS", 0)
    assert join() == bag_of(want)
    monkeypatch.setattr(keywords, "MAX_AUTOMATON_BYTES", 0)
    assert join() == bag_of(want)


def test_a_hundred_thousand_keywords_need_no_nested_loop(spark):
    rng = random.Random(6)
    word = lambda n: "".join(rng.choices("가나다라마바사아자차", k=n))
    names = sorted({word(rng.randrange(3, 9)) for _ in range(160_000)})
    assert len(names) > 100_000
    titles = [(i, f"{word(20)} {rng.choice(names)}") for i in range(300)]
    found = keywords.contains_join(spark.createDataFrame(titles, "id int, title string"), "title", spark.createDataFrame([(n,) for n in names], "keyword string"))
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    known = set(names)
    want = {(i, t[a:b]) for i, t in titles for a in range(len(t)) for b in range(a + 3, min(len(t), a + 8) + 1) if t[a:b] in known}
    assert {(r.id, r.keyword) for r in found.collect()} == want
