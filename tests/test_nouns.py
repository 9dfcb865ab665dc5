"""Nouns learnt from made-up headlines in which particles follow their noun."""

from pyspark.sql import functions as F

from newslens.operators import nouns
from newslens.plans.titles import title_nouns, tokenize_titles


def learnt(spark, titles):
    rows = spark.createDataFrame([(t,) for t in titles], "title string")
    return rows, nouns.learn_nouns(nouns.title_words(rows))


def test_particles_do_not_split_a_noun(spark):
    particles = ["은", "이", "을", "의", "에", "도", ""]
    titles = [f"{noun}{p} {other}" for noun in ("예산", "예방접종", "국회") for p in particles for other in ("논란", "논의", "발표")]
    rows, found = learnt(spark, titles)
    names = {r.word: r.noun for r in found.collect()}
    assert {names[f"{noun}{p}"] for noun in ("예산", "예방접종", "국회") for p in particles} == {"예산", "예방접종", "국회"}
    stopwords = spark.createDataFrame([("국회",)], "word string")
    counts = {r.noun: (r.n, r.n_forms) for r in nouns.count_nouns(found, stopwords).collect()}
    assert counts["예산"] == (21, 7) and "국회" not in counts


def test_tokens_are_replaced_in_order(spark):
    _, found = learnt(spark, ["예산은 a 국회의"] * 2)
    lists = [(1, ["국회의", "예산은", "국회의"]), (2, []), (3, ["국회의", "예산은", "국회의"])]
    got = nouns.replace_by_nouns(spark.createDataFrame(lists, "id int, t array<string>"), "t", found, spark.createDataFrame([("예산은",)], "word string"))
    assert {r.id: r.t for r in got.collect()} == {1: ["국회의", "국회의"], 2: [], 3: ["국회의", "국회의"]}


def test_every_title_keeps_its_row(spark, odd):
    left, right = (f(spark, odd).select("article_id", "crawled_at", "title") for f in (title_nouns, tokenize_titles))
    assert left.exceptAll(right).count() == right.exceptAll(left).count() == 0
    assert title_nouns(spark, odd).where(F.exists("title_nouns", lambda n: F.length(n) < 2)).count() == 0


def test_no_headlines(spark):
    assert learnt(spark, [])[1].count() == 0 and learnt(spark, ["a 1 가"])[1].count() == 0
