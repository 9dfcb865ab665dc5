"""Learned, iterative and approximate jobs against brute-force versions."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from newslens.operators import approx, sentiment
from newslens.operators.comments import flatten_comments
from newslens.plans import labelling, models
from newslens.plans.titles import tokenize_titles
from newslens.sources.tables import read_table


def test_textrank_matches_numpy_power_iteration(spark, sf001):
    got = {r.keyword: r.score for r in models.headline_keyword_textrank(spark, sf001, k=1000).collect()}
    weights = defaultdict(float)
    for r in tokenize_titles(spark, sf001).collect():
        t = r.title_tokens
        for a, b in zip(t, t[1:]):
            if a != b:
                weights[tuple(sorted((a, b)))] += 1
    nodes = sorted({x for e in weights for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), w in weights.items():
        m[idx[a], idx[b]] += w
        m[idx[b], idx[a]] += w
    m = m / m.sum(axis=1, keepdims=True)
    s = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        s = 0.15 / len(nodes) + 0.85 * (s @ m)
    assert set(got) == set(nodes)
    for n in nodes:
        assert got[n] == pytest.approx(s[idx[n]], abs=1e-9)


def test_components_match_union_find(spark, sf001):
    got = {r.keyword: (r.component, r.component_size) for r in models.keyword_cooccurrence_components(spark, sf001, min_count=5, min_rows=2).collect()}
    rows = [r.title_tokens for r in tokenize_titles(spark, sf001).collect()]
    counts = Counter(t for row in rows for t in row)
    nodes = sorted(k for k, n in counts.items() if n >= 5)
    pairs = Counter()
    for row in rows:
        present = sorted(set(row) & set(nodes))
        for i, a in enumerate(present):
            for b in present[i + 1:]:
                pairs[(a, b)] += 1
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), n in pairs.items():
        if n >= 2:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == want


def test_approximate_aggregates_stay_within_bounds(spark, sf001):
    comments = flatten_comments(read_table(spark, sf001, "article_rows"))
    rows = comments.collect()
    est = {r.article_id: r for r in approx.distinct_comments_per_article(comments).collect()}
    texts = defaultdict(list)
    likes = defaultdict(list)
    for r in rows:
        texts[r.article_id].append(r.comment_text)
        likes[r.article_id // 10**10].append(r.likes)
    for a, t in texts.items():
        exact = len(set(t))
        assert est[a].n_rows == len(t)
        assert abs(est[a].distinct_est - exact) <= (1 if exact < 20 else 0.05 * exact)
    for r in approx.likes_quantiles_by_office(comments).collect():
        values = sorted(likes[r.office])
        n = len(values)
        assert r.n_comments == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_heavy_hitters(spark, sf001):
    from newslens.plans.headlines import headline_word_counts

    exact = {r.word: r.n for r in headline_word_counts(spark, sf001).collect()}
    total = sum(exact.values())
    got = {r.word: r.n_est for r in models.approx_heavy_hitter_title_words(spark, sf001).collect()}
    assert {w for w, n in exact.items() if n >= 0.005 * total} <= set(got)
    assert all(exact[w] >= 0.004 * total and abs(n - exact[w]) <= 0.001 * total for w, n in got.items())


def test_sample_per_label_is_bounded_and_repeatable(spark, sf001):
    from newslens.plans.sentiment import sample_comments_per_label

    a = sample_comments_per_label(spark, sf001, seed=1, n=5).collect()
    b = sample_comments_per_label(spark, sf001, seed=1, n=5).collect()
    assert sorted(a) == sorted(b)
    valid = sentiment.validate_labels(read_table(spark, sf001, "labelled_comments")).where("valid")
    sizes = {r.label_clean: r["count"] for r in valid.groupBy("label_clean").count().collect()}
    got = Counter(r.label for r in a)
    assert got == {k: min(5, v) for k, v in sizes.items()}


def test_missing_columns_fail_clearly(spark):
    df = spark.createDataFrame([(1, "x")], "label_id long, comment_text string")
    with pytest.raises(ValueError, match="label"):
        sentiment.validate_labels(df)


def counting_model_factory(folder):
    def factory():
        import zlib

        def model(rubric, title, comment):
            # Made-up replies for the test; every call is logged.
            with open(os.path.join(folder, f"{os.getpid()}.log"), "a", encoding="utf-8") as f:
                f.write(repr((title, comment)) + "\n")
            h = zlib.crc32((title + "\x1f" + comment).encode())
            if h % 11 == 0:
                raise RuntimeError("made-up failure")
            return [" 0", "1\n", "2", "2."][h % 4]

        return model

    return factory


def test_each_pair_is_labelled_once_and_runs_resume(spark, sf001, scratch):
    log = os.path.join(scratch, "calls")
    os.makedirs(log)
    out = os.path.join(scratch, "out")
    first = labelling.label_comment_sentiment(spark, sf001, counting_model_factory(log), out=out).collect()
    calls = [line for f in os.listdir(log) for line in open(os.path.join(log, f), encoding="utf-8")]
    assert len(calls) == len(set(calls)) == len({(r.title, r.comment_text) for r in first})
    assert {r.label for r in first} <= {"0", "1", "2", "Invalid Response", "Error"}
    assert {"Error", "Invalid Response"} <= {r.label for r in first}
    again = labelling.label_comment_sentiment(spark, sf001, counting_model_factory(log), out=out).collect()
    calls_after = [line for f in os.listdir(log) for line in open(os.path.join(log, f), encoding="utf-8")]
    assert len(calls_after) == len(calls)
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))
