"""Quality rules, source mixing and licence scan, which use built-in functions only."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from newslens.llm import licenses, line_frequency
from newslens.llm.expressions import LOWER, UPPER
from newslens.llm.mixing import fit_exponent, mix_sources
from newslens.operators import joins


def no_python(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search("Python|Pandas|Arrow", plan)


def counts(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    at = defaultdict(list)
    for k in range(len(w) - 7):
        at[tuple(w[k : k + 8])].append(k)
    repeated = {k + j for places in at.values() if len(places) > 1 for k in places for j in range(8)}
    failed = len(w) < 20 or 100 * len(repeated) > 30 * len(w)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts_match_brute_force(documents, words):
    texts = [None, "", " \n\t", "a # b\na # b\n\n", " ".join(words(1, 30)), " ".join(words(2, 9) * 5 + words(3, 40)), " ".join(["x"] * 40), " é " * 25]
    found = line_frequency.score_documents(documents(list(enumerate(texts))).withColumn("print", F.lit(1)))
    assert no_python(found)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found.collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_documents_made_of_common_lines_are_rejected(documents, words):
    line = " ".join(words("c", 25))
    rows = [(i, line.upper() if i % 2 else line, "hot") for i in range(30)]
    rows += [(100 + i, line + "\n" + " ".join(words(i, 60)), "hot") for i in range(5)]
    rows += [(200, line, "other"), (200, line, None)]
    kept = {(r.doc_id, r.n_common_words): r.kept for r in line_frequency.score_documents(documents(rows)).collect()}
    assert not any(kept[i, 25] for i in range(30))
    assert all(kept[100 + i, 25] for i in range(5)) and kept[200, 0]


def test_common_lines_are_removed_from_texts(documents, words):
    own = {i: " ".join(words("abcdef"[i % 6] + "ghijk"[i // 6], 30)) for i in range(30)}
    rows = [(i, f"Read  more at {i}\n{own[i]}\n\n  end {'' if i else 'x'}\nREAD more at 7", "a") for i in own] + [(50, "read more at 1", "b"), (51, None, "a")]
    docs = documents(rows).withColumn("part", F.lit(1))
    found = line_frequency.remove_common_lines(docs)
    assert no_python(found) and found.columns == docs.columns
    want = {i: f"{own[i]}\n" + ("" if i else "\n  end x") for i in own} | {50: "read more at 1", 51: None}
    assert {r.doc_id: r.text for r in found.collect()} == want
    scored = {r.doc_id: (r.cleaned_text, r.n_common_words) for r in line_frequency.score_documents(docs).collect()}
    assert scored == {i: (t, 0 if i >= 50 else 9 if i else 8) for i, t in want.items()}


def test_one_document_in_many_rows_has_no_common_lines(documents, words):
    text = "\n".join(" ".join(words(i, 12)) for i in range(3))
    found = line_frequency.score_documents(documents([(1, text)] * 25 + [(2, text)]))
    assert {(r.kept, r.n_common_words) for r in found.collect()} == {(True, 0)}


def without_common_lines(rows):
    """What should be left of the texts of ``(id, text, host)`` rows."""
    normal = lambda line: re.sub("[\\x09-\\x0D ]+", " ", re.sub("[0-9]+", "0", line.lower())).strip(" ")
    ids, seen = defaultdict(set), defaultdict(set)
    for i, text, host in rows:
        ids[host or ""].add(i)
        for line in (text or "").split("\n"):
            seen[host or "", normal(line)].add(i)
    limit = {h: max(line_frequency.MAX_LINE_DOCS, line_frequency.MAX_LINE_SHARE * len(found - {None})) for h, found in ids.items()}
    gone = lambda host, line: normal(line) and len(seen[host, normal(line)] - {None}) > limit[host]
    return [(i, text if text is None else "\n".join(x for x in text.split("\n") if not gone(host or "", x)), host) for i, text, host in rows]


def odd_rows(words):
    own = [" ".join(words("abcdef"[i % 6] + "ghijk"[i // 6], 5)) for i in range(30)]
    rows = [(i, f"Page {i}\n\n{own[i]}\n \t\nNEXT  page", host) for host in ("a", None, "") for i in range(30)]
    rows += [(None, "next page\nmine", "a"), (None, None, None), (3, "page 3", "a"), (3, "page 3", "a"), (40, "next page", "b"), (41, "", "a"), (42, "\n \n", "a")]
    return rows + [(50, "one\ntwo", "c")] * 25


@pytest.mark.parametrize("most_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_common_lines_of_odd_rows_match_brute_force(documents, words, monkeypatch, most_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", most_bytes)
    rows = odd_rows(words)
    found = line_frequency.remove_common_lines(documents(rows))
    assert Counter(map(tuple, found.collect())) == Counter(without_common_lines(rows))


def test_only_lines_above_the_limit_of_their_host_are_sent_to_all_tasks(documents, words, monkeypatch):
    sent = []
    monkeypatch.setattr(line_frequency, "broadcast_if_small", lambda df: sent.append(df) or joins.broadcast_if_small(df))
    monkeypatch.setattr(line_frequency, "MAX_LINE_SHARE", 0.5)
    rows = [(i, "in all\n" + ("in some" if i % 5 < 2 else ""), "a") for i in range(60)] + [(i % 30, "in all", "b") for i in range(60)]
    found = line_frequency.remove_common_lines(documents(rows))
    assert Counter(map(tuple, found.collect())) == Counter(without_common_lines(rows))
    assert [df.count() for df in sent if "line" in df.columns] == [1]


def test_texts_are_not_shuffled_to_lose_common_lines(documents, words):
    plan = line_frequency.score_documents(documents(odd_rows(words)))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_phrase_places_match_brute_force(documents):
    rng = random.Random(8)
    parts = ["MIT", "license", "apache", "License", "general", "public", "🙂", "é🙂x", "word", "7"]
    texts = [None, "", "🙂 " * 12 + "x mit license"] + [rng.choice(" -\n").join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(300)]
    want = {}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(UPPER, LOWER)))
        at = sorted((k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(w)) if w[k : k + len(phrase.split())] == phrase.split())
        want[i] = (len(w), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({x for _, x in at})))
    got = licenses.scan_licenses(documents(list(enumerate(texts)))).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got} == want


def test_phrases_and_rules_find_licences(documents):
    rows = [
        (1, "Licensed under the Apache License, Version 2.0. MIT license mit License"),
        (2, None),
        (3, "see the GNU General Public License v3 or later"),
        (4, "the permit license, smit licenses, mit-license"),
        (5, "SPDX-License-Identifier: BSD-3-Clause? use the 3-clause BSD license"),
    ]
    found = licenses.scan_licenses(documents(rows))
    assert no_python(found)
    got = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert got[1] == (12, 3, 3, 10, "apache,mit", "apache,apache-2.0,mit", 1.0)
    assert got[2] == (0, 0, None, None, "", "", 0.0)
    assert got[3][1:6] == (1, 3, 3, "gpl", "gpl")
    assert got[4][1:5] == (1, 5, 5, "mit")
    assert got[5][5] == "bsd-3-clause"
    assert len(licenses.rules()) > 200


def test_each_form_of_a_licence_is_found_alone(documents):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
    forms = [
        ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
        ("CC BY-NC-SA 4.0", "cc-by-nc-sa"),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0", "cc-by-nc-sa"),
        ("SPDX-License-Identifier: MIT", "mit"),
        ("SPDX-License-Identifier: MIT OR Apache-2.0", "apache-2.0,mit"),
        ("SPDX-License-Identifier: Zlib OR ISC", "isc,zlib"),
        ("SPDX-License-Identifier: GPL-2.0-or-later", "gpl"),
        ("Apache-2.0", "apache-2.0"),
        ("BSD-3-Clause", "bsd-3-clause"),
        ("MPL-2.0", "mpl-2.0"),
        ("FreeBSD License", "bsd-2-clause"),
        ("License: ISC", "isc"),
        ("released under MIT", "mit"),
        (bsd + "THIS SOFTWARE IS PROVIDED BY THE AUTHOR", "bsd-2-clause"),
        (bsd + "3. Neither the name of the author may be used to endorse or promote products derived from this software", "bsd-3-clause"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that", "isc"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
        ("This is free and unencumbered software released into the public domain.", "unlicense"),
        ("published by MIT, see Apache and the zlib page, version 2.0", ""),
        ("er kam mit dem Bus, mit 0 Cent", ""),
    ]
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(documents([(i, text) for i, (text, _) in enumerate(forms)])).collect()}
    assert [(text, got[i]) for i, (text, _) in enumerate(forms)] == forms
    # Every short form and sentence without alternatives is found as it stands.
    plain = [(label, form) for label, form in licenses.SHORT_FORMS] + [(label, s) for label, _, s in licenses.SENTENCES if not set(s) & set("(?{")]
    plain += [(label, f"license {word}") for label, word in licenses.WORDS]
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(documents([(i, text) for i, (_, text) in enumerate(plain)])).collect()}
    assert [(got[i], text) for i, (_, text) in enumerate(plain)] == plain


def test_mixing_meets_weights_and_limits(documents, words):
    rows = [(i, " ".join(words(i, 20)), "big") for i in range(900)] + [(1000 + i, " ".join(words(i, 20)), "small") for i in range(100)]
    rows += [(5000, "", "big"), (5001, None, None)]
    found = mix_sources(documents(rows).withColumn("mix_copy", F.lit("old")), min_entropy=0.9, blocks=10)
    assert no_python(found)
    got = found.collect()
    read = Counter(r.source for r in got if r.text)
    # Two weights with 0.9 of the largest entropy are 0.316 and 0.684, of 1,000 documents' words.
    assert read["small"] == pytest.approx(316, abs=3) and sum(read.values()) == pytest.approx(1000, abs=3)
    copies = Counter((r.doc_id, r.mix_copy) for r in got)
    assert max(copies.values()) == 1 and {i for i, _ in copies} >= {*range(1000, 1100), 5000, 5001}
    in_blocks = Counter((r.source, r.mix_block) for r in got if r.text)
    assert min(in_blocks["big", b] for b in range(10)) > 35
    assert [tuple(r) for r in sorted(got, key=str)] == [tuple(r) for r in sorted(mix_sources(documents(rows), min_entropy=0.9, blocks=10).collect(), key=str)]


def test_repetition_limit_wins_over_evenness(spark):
    totals = spark.createDataFrame([("a", 1_000_000), ("b", 1000)], "source string, tokens long")
    a = fit_exponent(totals, 1_001_000, 0.99, 4.0)
    weight = 1000**a / (1000**a + 1_000_000**a)
    assert weight * 1_001_000 / 1000 == pytest.approx(4, rel=1e-3)


def test_empty_tables(documents):
    assert line_frequency.score_documents(documents([])).count() == 0
    assert licenses.scan_licenses(documents([])).count() == 0
    assert mix_sources(documents([])).count() == 0
