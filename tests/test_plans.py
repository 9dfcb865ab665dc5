"""Physical plans: native jobs stay in the JVM, joins broadcast, top-k avoids a global sort."""

from newslens.plans import comments, headlines, pages, sentiment, titles


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_word_counts_are_native_and_pushed_down(spark, sf001):
    text = formatted(headlines.hot_headline_word_counts(spark, sf001))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "PushedFilters: [IsNotNull(total_comments), GreaterThanOrEqual(total_comments,300)]" in text
    assert "ReadSchema: struct<title:string,total_comments:bigint>" in text


def test_top_k_has_no_global_sort(spark, sf001):
    for df in [headlines.top_hot_headline_words(spark, sf001), titles.top_title_keywords(spark, sf001), comments.top_commented_articles(spark, sf001)]:
        p = plan(df)
        assert "TakeOrderedAndProject" in p
        assert "rangepartitioning" not in p.lower()


def test_keyword_join_broadcasts_the_keywords(spark, sf001):
    p = plan(comments.comments_by_keyword(spark, sf001))
    assert "BroadcastNestedLoopJoin" in p
    assert "CartesianProduct" not in p


def test_word_weights_limit_each_label_before_ranking(spark, sf001):
    assert "WindowGroupLimit" in plan(sentiment.sentiment_word_weights(spark, sf001))


def test_scan_reads_only_needed_columns(spark, sf001):
    text = formatted(headlines.headline_word_counts(spark, sf001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<title:string>"]


def test_comments_of_a_page_are_read_once(spark, sf001):
    for job in (pages.copied_comments, pages.nest_comments):
        assert plan(job(spark, sf001)).count("ArrowEvalPython") == 1
