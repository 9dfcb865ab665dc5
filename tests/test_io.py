"""Files written and read back: CSV, JSON Lines, single files, rank folders, lines."""

import os

from pyspark.sql import functions as F

from newslens.compare import bag
from newslens.plans import exports
from newslens.plans.comments import comments_by_keyword
from newslens.plans.headlines import top_hot_headline_words
from newslens.sources.files import read_numbered_lines, write_single_text
from newslens.sources.tables import read_table


def test_article_csv_round_trip_is_exact(spark, odd, scratch):
    back = exports.article_csv_round_trip(spark, odd, out=scratch).collect()
    assert bag(back) == bag(read_table(spark, odd, "article_rows").collect())


def test_csv_keeps_awkward_values(spark, scratch):
    # Made-up titles with quotes, commas, newlines, edge spaces and backslashes.
    rows = [(1, ' a, "b"\nc ', "", None, "[['x\\\\', 1]]", None), (2, None, "\t", 3, "", None)]
    df = spark.createDataFrame(rows, "article_id long, title string, date_text string, total_comments long, comments string, crawled_at timestamp_ntz")
    df.write.parquet(f"{scratch}/in/article_rows.parquet")
    back = exports.article_csv_round_trip(spark, f"{scratch}/in", out=f"{scratch}/out").collect()
    assert bag(back) == bag(rows)


def test_json_round_trip_is_exact_and_unescaped(spark, odd, scratch):
    back = exports.export_articles_json(spark, odd, out=scratch).collect()
    assert bag(back) == bag(read_table(spark, odd, "article_docs").collect())
    text = "".join(open(os.path.join(scratch, "articles", f), encoding="utf-8").read() for f in os.listdir(f"{scratch}/articles") if f.endswith(".json"))
    assert "\\u" not in text and any("가" <= ch <= "힣" for ch in text)


def test_single_csv_file_in_rank_order(spark, sf001, scratch):
    back = exports.export_top_comments_single_csv(spark, sf001, out=scratch)
    assert os.path.isfile(f"{scratch}/top_liked_comments.csv")
    assert [r["rank"] for r in back.collect()] == list(range(1, 101))


def test_reports_replace_earlier_ones(spark, sf001, scratch):
    for order in ("i", "-i"):
        df = spark.createDataFrame([(i, str(i)) for i in range(50)], "i int, value string")
        write_single_text(df, f"{scratch}/report.txt", [F.expr(order)])
    assert [int(x) for x in open(f"{scratch}/report.txt")] == [*range(49, -1, -1)]
    assert not [f for f in os.listdir(scratch) if f != "report.txt" and not f.endswith(".crc")]
    for _ in range(2):
        exports.export_top_comments_single_csv(spark, sf001, out=scratch)
    counts = [tuple(r) for r in exports.export_keyword_count_lines(spark, sf001, out=scratch).orderBy("line_no").collect()]
    top = top_hot_headline_words(spark, sf001).orderBy("rank").collect()
    assert counts == [(r["rank"], f"{r.word}\t{r.n}") for r in top]
    assert open(f"{scratch}/keywords.txt", encoding="utf-8").read().split("\n")[:-1] == [r.word for r in top]


def test_keyword_files_equal_tagged_comments(spark, odd, scratch):
    back = exports.keyword_comment_files(spark, odd, out=scratch)
    want = comments_by_keyword(spark, odd).select("rank", "keyword", "title", "comment_text", "likes")
    assert bag(back.collect()) == bag(want.collect())
    assert all(name.startswith("rank=") for name in os.listdir(f"{scratch}/by_rank") if not name.startswith(("_", ".")))


def test_numbered_lines_across_splits(spark, scratch):
    lines = [f"line {i}" for i in range(1, 2001)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    write_single_text(df, f"{scratch}/lines.txt", [F.col("i")])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_numbered_lines(spark, f"{scratch}/lines.txt").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.line) for r in got) == list(enumerate(lines, start=1))


def test_line_records_skip_short_and_bad_lines(spark, scratch):
    text = 'Index,Title,Date,Total Comments\n1,"a, b",d,300\n2,"cut\nrest",d,12\n3,t,d,x\n4,t,d, 7 \n'
    os.makedirs(f"{scratch}/summary")
    with open(f"{scratch}/summary/part-0.txt", "w", encoding="utf-8") as f:
        f.write(text)
    got = [tuple(r) for r in exports.read_line_records(spark, f"{scratch}/summary").orderBy("line_no").collect()]
    assert got == [(2, 1, "a, b", 300), (6, 4, "t", 7)]


def test_serialized_cells_parse_back(spark, odd):
    from newslens.functions.literals import parse_comment_cell

    docs = {(r.article_id, r.crawled_at): r.comments for r in read_table(spark, odd, "article_docs").collect() if r.comments is not None}
    for r in exports.serialize_comment_cells(spark, odd).collect():
        kept = [{"comment": c.comment, "likes": c.likes} for c in docs[(r.article_id, r.crawled_at)] if c.comment is not None and c.likes is not None]
        assert parse_comment_cell(r.comments_text) == (kept, True)
