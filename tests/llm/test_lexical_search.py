"""Ranked search against a score of every document."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslens.llm import lexical_search
from newslens.llm.lexical_search import rank_documents, split_terms


def brute_force(docs, items, k=10):
    counted = [(i, Counter(split_terms((t or "").encode()))) for i, t in docs if i is not None]
    total, length = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    asked = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(split_terms((text or "").encode()))
    rows = []
    for item, terms in asked.items():
        scores = []
        for i, c in counted:
            spread = 100 - 90 + 90 * sum(c.values()) * total // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * spread)) for t in terms if t in c)
            scores += [(-score, i)] if score else []
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def made_rows():
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(20_000)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 120))) for _ in range(400)]
    texts[30:60] = [texts[29]] * 30
    docs = [*enumerate(texts), (500, None), (501, ""), (502, "--- !"), (503, "W1, é梦w2 " * 3000), (7, texts[8]), (None, texts[3])]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 40)))) for i in range(30)]
    return docs, [*items, (40, None), (41, "absent"), (42, "É梦W2 é梦w2"), (3, "w1 w5"), (None, "w1")]


@pytest.mark.parametrize("asked", [10**6, 150])
def test_ranking_matches_brute_force(spark, documents, monkeypatch, asked):
    monkeypatch.setattr(lexical_search, "MAX_ASKED", asked)
    docs, items = made_rows()
    table = documents(docs).repartition(3).withColumn("score", F.lit("old"))
    found = rank_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items)


def test_pair_bounds_skip_blocks_whose_terms_never_meet():
    apart = lexical_search.Block(np.arange(2), np.array([0, 3]), np.array([50, 60]), np.array([[0, 1]]))
    together = lexical_search.Block(np.arange(2), np.array([0, 2]), np.array([50, 60]), np.array([[0, 1]]))
    assert (apart.bounds[0], together.bounds[0]) == (60, 110)
    assert not len(apart.search(np.array([0]), 61)[0]) and together.search(np.array([0]), 61)[1].tolist() == [110]


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(documents([]), items).count() == 0
    assert rank_documents(documents([(1, "a")]), items.limit(0)).count() == 0
