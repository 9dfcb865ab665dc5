"""Periodic word runs against every lag tried in turn."""

import random

import numpy as np

from newslens.llm.word_runs import collapse_runs, find_runs


def brute_force_runs(words, least=12):
    best = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end - start + lag >= max(least, 2 * lag):
                best.setdefault((start, end - start + lag), lag)
            start = end + 1
    return sorted((start, length, lag) for (start, length), lag in best.items())


def looping(rng, kinds, n):
    words = [rng.randrange(kinds) for _ in range(n)]
    if n and rng.random() < 0.7:
        start = rng.randrange(n)
        lag = 1 + rng.randrange(max(1, (n - start) // 2))
        words[start:] = [words[start + i % lag] for i in range(n - start)]
    return words


def test_runs_match_brute_force():
    rng = random.Random(1)
    for _ in range(800):
        texts = [looping(rng, rng.choice([1, 2, 3, 20]), rng.randrange(70)) for _ in range(3)]
        owner = np.repeat([0, 1, 2], [len(t) for t in texts])
        got = find_runs(np.array(sum(texts, []), np.uint64) + np.uint64(1), owner)
        starts = [0, len(texts[0]), len(texts[0]) + len(texts[1])]
        want = [(a + start, length, lag) for start, text in zip(starts, texts) for a, length, lag in brute_force_runs(text)]
        assert sorted(map(tuple, got.tolist())) == sorted(want)


def test_one_period_of_each_run_stays(documents, words):
    rng = random.Random(2)
    rows = [(i, " ".join(f"w{w}" for w in looping(rng, 30, rng.randrange(200)))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "\n\t "), (73, "so " * 20_000), (74, "a  b\n" * 6), (74, "a  b\n" * 6), (None, "x")]
    docs = documents(rows).withColumnRenamed("source", "runs")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    want = []
    for i, text in rows:
        split = (text or "").split()
        runs = [(0, len(split), 1)] if i == 73 else brute_force_runs(split)
        gone = {k for start, length, lag in runs for k in range(start + lag, start + length)}
        want.append((i, sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for k, w in enumerate(split) if k not in gone)))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert collapse_runs(documents([])).count() == 0
