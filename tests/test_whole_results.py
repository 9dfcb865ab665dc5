"""Results stay whole over several files, long chains and awkward cells."""

from pyspark.sql import functions as F

from newslens.functions.literals import parse_comments, parse_tokens
from newslens.operators.components import link_components
from newslens.operators.graph import pagerank
from newslens.plans.exports import read_line_records
from newslens.plans.labelling import label_distinct


def test_line_records_are_the_same_from_one_file_and_from_eight(spark, scratch):
    lines = ["idx,title,date,total"] + [f"{i},title {i},day,{i}" for i in range(40)]
    numbered = spark.createDataFrame(list(enumerate(lines)), "n int, value string")
    numbered.repartition(1).sortWithinPartitions("n").select("value").write.text(f"{scratch}/one")
    numbered.repartitionByRange(8, "n").sortWithinPartitions("n").select("value").write.text(f"{scratch}/eight")
    one, eight = ({tuple(r) for r in read_line_records(spark, f"{scratch}/{d}").collect()} for d in ("one", "eight"))
    assert one == eight == {(i + 2, i, f"title {i}", i) for i in range(40)}


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.unionByName(spark.createDataFrame([(900, 901), (901, 901), (None, 5)], "a long, b long"))
    got = {r.node: r.component for r in link_components(links).collect()}
    assert got == {i: 0 for i in range(301)} | {900: 900, 901: 900}
    assert link_components(links.limit(0)).count() == 0


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3), (2, 3, 1), (3, 4, 2), (4, 1, 1), (4, 5, 5)]
    got = {r.node: r.score for r in pagerank(spark.createDataFrame(edges, "a long, b long, w long")).collect()}
    both = edges + [(b, a, w) for a, b, w in edges]
    total = {n: sum(w for a, _, w in both if a == n) for n in range(1, 6)}
    score = dict.fromkeys(total, 0.2)
    for _ in range(300):
        score = {n: 0.03 + 0.85 * sum(score[a] * w / total[a] for a, b, w in both if b == n) for n in score}
    assert all(abs(got[n] - score[n]) < 1e-9 for n in score)


def test_escapes_in_cells(spark):
    # Made-up cells with a JSON emoji, a lone surrogate and an escaped slash.
    cells = [r'[["\ud83d\ude00 ok", 1]]', r'[["a\ud83d", 2]]', r'[["a\/b", 3]]', r"[['\ud83d', 4]]"]
    table = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    got = [r.comments[0][0] for r in table.select("i", parse_comments("cell").alias("p")).select("i", "p.comments").orderBy("i").collect()]
    assert got == ["\U0001f600 ok", "a�", "a/b", "�"]
    tokens = spark.createDataFrame([(r'["\ud83d\ude00", "\ud83d", "a\/b"]',)], "cell string")
    assert tokens.select(parse_tokens("cell").alias("t")).first().t == ["\U0001f600", "�", "a/b"]


def test_small_inputs_reach_several_tasks_once_each(spark, scratch):
    rows = spark.range(40).select((F.col("id") % 20).cast("string").alias("title"))
    parts = []

    def call(pairs):
        called = pairs.withColumn("part", F.spark_partition_id())
        parts.extend(r.part for r in called.collect())
        return pairs.withColumn("label", F.lit("0"))

    assert label_distinct(rows, ["title"], call, scratch, concurrency=4).count() == 40
    assert len(parts) == 20 and len(set(parts)) > 1
