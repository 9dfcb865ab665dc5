"""Jobs that take their keywords from a file, on hand-written rows."""

from newslens.operators import tokens
from newslens.operators.keywords import counted_keywords
from newslens.plans.comments import comments_by_keyword_file
from newslens.plans.titles import comment_tokens_by_count_file


def write_tables(spark, base):
    rows = [
        (1, "예산 심의", "day", 3, "[['좋은 예산 결정', 4], ['ab', 1]]", None),
        (2, "추가예산 논란", "day", 3, "[['논란 계속', 2]]", None),
        (3, None, "day", 3, "[['x', 2]]", None),
    ]
    kinds = "article_id long, title string, date_text string, total_comments long, comments string, crawled_at timestamp_ntz"
    spark.createDataFrame(rows, kinds).write.parquet(f"{base}/article_rows.parquet")
    lines = [(1, 1, "'예산'\t812"), (1, 2, "논란\t10"), (1, 3, ""), (1, 4, "논란\tx"), (1, 5, "논란\t1\t99"), (2, 1, "논란")]
    spark.createDataFrame(lines, "list_id long, line_no int, line string").write.parquet(f"{base}/keyword_lists.parquet")
    spark.createDataFrame([("계속", "other")], "word string, category string").write.parquet(f"{base}/stopwords.parquet")


def test_keyword_files_choose_comments(spark, scratch, monkeypatch):
    base = f"{scratch}/tables"
    write_tables(spark, base)
    tagged = comments_by_keyword_file(spark, base, list_id=2).collect()
    assert [(r["rank"], r.keyword, r.article_id, r.comment_text, r.likes) for r in tagged] == [(1, "논란", 2, "논란 계속", 2)]
    lines = spark.read.parquet(f"{base}/keyword_lists.parquet")
    assert [r.keyword for r in counted_keywords(lines).collect()] == ["예산"]
    want = {(1, ("좋은", "예산", "결정"), 4), (1, ("ab",), 1)}
    read = lambda: {(r.article_id, tuple(r.comment_tokens), r.likes) for r in comment_tokens_by_count_file(spark, base).collect()}
    assert read() == want
    monkeypatch.setattr(tokens, "MAX_BROADCAST_KEYWORDS", 0)
    assert read() == want
