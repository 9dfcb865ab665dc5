"""Substring and near-duplicate removal against brute force on rows built here."""

import random

from pyspark.sql import functions as F

from newslens.llm import near_dedup
from newslens.llm.near_dedup import drop_near_duplicates, near_duplicates
from newslens.llm.substring_dedup import remove_repeats


def corpus(words):
    """Documents with copies, shared passages, loops, short texts, and null and repeated rows."""
    rng = random.Random(5)
    shared, looped = words("s", 70), words("l", 9)
    rows = []
    for i in range(40):
        text = words(i, rng.randrange(0, 160))
        if i % 3 == 0:
            text[len(text) // 2 : len(text) // 2] = shared[rng.randrange(0, 15) :]
        if i % 7 == 0:
            text += looped * 12
        rows.append((i, " ".join(text)))
    rows += [(50 + i, rows[i][1].replace(" ", "\n", 3)) for i in range(0, 20, 2)]
    for i in range(12):
        near = rows[31][1].split()
        near[5 * i + 3] = "changed"
        rows.append((70 + i, " ".join(near)))
    return [*rows, (90, None), (91, ""), (92, " \t"), (93, "one two"), (94, "ONE two"), (None, rows[3][1]), (3, rows[3][1])]


def brute_force_cut(rows, n=50):
    owner = {}
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    for i, w in texts:
        for k in range(len(w) - n + 1 if i is not None else 0):
            key = tuple(w[k : k + n])
            owner[key] = min(owner.get(key, i), i)
    out = []
    for i, w in texts:
        gone = set()
        for k in range(len(w) - n + 1 if i is not None else 0):
            if owner[tuple(w[k : k + n])] < i:
                gone.update(range(k, k + n))
        out.append((i, b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone)))
    return sorted(out, key=str)


def test_repeated_passages_match_brute_force(documents, words):
    rows = corpus(words)
    found = remove_repeats(documents(rows).withColumn("part", F.lit(1)).withColumn("n_words", F.lit("old")))
    assert "part" in found.columns and found.columns.count("n_words") == 1
    got = [(r.doc_id, " ".join((r.text or "").split()), r.n_words, r.n_removed) for r in found.collect()]
    assert sorted(got, key=str) == brute_force_cut(rows)
    assert sum(r[3] for r in got) > 500


def test_text_without_repeats_keeps_its_white_space(documents):
    rows = [(1, " a\n\n b "), (2, None)]
    assert {(r.doc_id, r.text) for r in remove_repeats(documents(rows)).collect()} == set(rows)


def shingles(text, n):
    w = (text or "").encode().lower().split()
    return {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


def brute_force_components(rows, n, percent):
    rows = [r for r in rows if r[0] is not None]
    sets = [shingles(t, n) for _, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = find(rows[a][0]), find(rows[b][0])
                root[max(x, y)] = min(x, y)
    return {(i, len(s), find(i), find(i) == i) for (i, _), s in zip(rows, sets)}


def test_near_duplicates_match_brute_force(documents, words):
    rows = corpus(words)
    got = {tuple(r) for r in near_duplicates(documents(rows)).collect()}
    assert {r for r in got if r[0] is not None} == brute_force_components(rows, 4, 80)
    assert (None, len(shingles(rows[3][1], 4)), 3, False) in got


def test_large_region_is_split_without_losing_its_component(documents, words, monkeypatch):
    base = words("b", 300)
    rows = []
    for i in range(60):
        near = list(base)
        near[5 * i] = f"changed{i}"
        rows.append((i, " ".join(near)))
    monkeypatch.setattr(near_dedup, "BIN_DOCS", 10)
    monkeypatch.setattr(near_dedup, "SHARED_DOCS", 4)
    assert {r.component_id for r in near_duplicates(documents(rows)).collect()} == {0}


def test_pairs_in_a_large_region_of_common_boilerplate_are_all_found(documents, words, monkeypatch):
    boilerplate, rows = words("b", 300), []
    for i in range(60):
        own = words(i, 100)
        rows.append((2 * i, " ".join(boilerplate + own)))
        own[4:90:10] = [f"changed{i}x{k}" for k in range(9)]
        rows.append((2 * i + 1, " ".join(boilerplate + own)))
    monkeypatch.setattr(near_dedup, "BIN_DOCS", 4)
    monkeypatch.setattr(near_dedup, "SHARED_DOCS", 1)
    want = brute_force_components(rows, 4, 80)
    assert len({c for _, _, c, _ in want}) == 60
    assert {tuple(r) for r in near_duplicates(documents(rows)).collect()} == want


def test_pairs_at_the_limit_are_found(documents, words):
    rows = []
    for i in range(1500):
        own = words(i, 83)
        rows.append((2 * i, " ".join(own)))
        own[20] = own[60] = "changed"  # 72 of 88 shingles stay common
        rows.append((2 * i + 1, " ".join(own)))
    found = near_duplicates(documents(rows).repartition(4))
    assert found.where(F.col("component_id") != F.col("doc_id") - F.col("doc_id") % 2).count() == 0


def test_regions_are_read_deeper_until_they_fit(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BIN_DOCS", 4)
    values = lambda *v: bytes([0]) + b"".join(x.to_bytes(4, "big") for x in v)
    rows = [(i, b"", 1, values(1, 1, i % 3, i % 3, i % 3)) for i in range(9)] + [(i, b"", 1, values(2, 2, i, i, i)) for i in (10, 11)]
    rows += [(i, b"", 1, values(3, 3, 3, 3, 3)) for i in range(20, 30)] + [(40, b"", 1, values(4, 4, 4, 4, 4))]
    places = spark.createDataFrame(rows, "id long, print binary, n long, label binary")
    got = near_dedup.forest_regions(places).where("region is not null").collect()
    sizes = {i: (len(region) - 1) // 4 for i, _, region, _, _ in got}
    assert sizes == {i: 3 for i in range(9)} | {10: 2, 11: 2} | {i: 5 for i in range(20, 30)}
    assert {r.id for r in near_dedup.forest_regions(places).where("parted").collect()} == {*range(20, 30)}


def test_neighbours_in_several_trees_meet_in_one_region(spark):
    value = lambda tree, v: bytes([tree]) + v.to_bytes(4, "big") * 5
    rows = [(i, b"", 1, value(tree, 7)) for tree in range(6) for i in (1, 2)]
    rows += [(i, b"", 1, value(tree, 8)) for tree in (1, 2) for i in (3, 4, *range(5, 5 + tree))]
    got = near_dedup.forest_regions(spark.createDataFrame(rows, "id long, print binary, n long, label binary")).collect()
    regions = {r.region: sorted(s.id for s in got if s.region == r.region) for r in got}
    assert sorted(regions.values()) == [[1, 2], [3, 4, 5], [3, 4, 5, 6]]


def test_one_document_of_each_group_stays(documents, words):
    rows = corpus(words)
    kept = {i for i, _, _, k in brute_force_components(rows, 5, 80) if k}
    got = [r.doc_id for r in drop_near_duplicates(documents(rows)).collect()]
    assert {i for i in got if i is not None} == kept and None in got


def test_empty_tables(documents):
    assert remove_repeats(documents([])).count() == 0
    assert near_duplicates(documents([])).count() == 0


def test_only_texts_with_neighbours_are_moved(spark, monkeypatch):
    moved, keep = [], near_dedup.semi_join_keys

    def watched(rows, keys, on):
        found = keep(rows, keys, on)
        moved.append({r[on] for r in found.collect()})
        return found

    monkeypatch.setattr(near_dedup, "semi_join_keys", watched)
    text = lambda i: " ".join(f"w{i}x{k}" for k in range(200))
    rows = [(i, text(i)) for i in range(6)] + [(6, text(2) + " end")]
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i for i in range(6)} | {6: 2} and moved == [{2, 6}]
