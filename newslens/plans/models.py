"""Learned and iterative jobs: naive Bayes, approximate aggregates, keyword graphs, topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators import approx, bayes, graph, sentiment, tokens, topics
from newslens.operators.articles import divided
from newslens.operators.comments import flatten_comments
from newslens.operators.ranking import top_k
from newslens.operators.words import hot_rows
from newslens.plans.comments import latest_article_crawl
from newslens.session import cut_lineage, new_output_dir
from newslens.sources.files import write_csv
from newslens.sources.tables import read_table


def _training_rows(spark: SparkSession, base: str) -> DataFrame:
    validated = sentiment.validate_labels(read_table(spark, base, "labelled_comments"))
    return validated.where(F.col("valid") & F.col("comment_text").isNotNull()).select(
        "label_id", "comment_text", F.col("label_clean").alias("label")
    )


def train_sentiment_naive_bayes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Naive Bayes parameters trained on validly labelled comments; written as a table."""
    out = out or new_output_dir(spark, "train_sentiment_naive_bayes")
    bayes.train(_training_rows(spark, base)).write.mode("overwrite").parquet(f"{out}/model")
    return spark.read.parquet(f"{out}/model")


def predict_comment_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Every collected comment labelled by the naive Bayes model."""
    params = train_sentiment_naive_bayes(spark, base)
    rows = flatten_comments(read_table(spark, base, "article_rows")).select(
        "article_id", "crawled_at", "comment_pos", "comment_text"
    )
    return bayes.predict(params, rows).select("article_id", "crawled_at", "comment_pos", "label", "score")


def divided_articles_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Heavily commented articles that divide their readers, by the trained model; writes them as CSV with a header.

    A report published again at the same place replaces the earlier one.
    """
    out = out or new_output_dir(spark, "divided_articles_report")
    hot = cut_lineage(hot_rows(latest_article_crawl(spark, base)).select("article_id", "title", "comments"))
    comments = hot.select("article_id", F.posexplode("comments").alias("comment_pos", "c")).select("article_id", "comment_pos", F.col("c.comment").alias("comment_text"), "c.likes")
    report = cut_lineage(divided(hot, bayes.predict(train_sentiment_naive_bayes(spark, base), comments)))
    write_csv(report, f"{out}/divided_articles", header=True)
    return report


def sentiment_model_holdout(spark: SparkSession, base: str, folds: int = 5) -> DataFrame:
    """Per-label recall of the model on the held-out fifth (label_id mod 5 = 0)."""
    rows = _training_rows(spark, base)
    held = F.pmod(F.col("label_id"), F.lit(folds)) == 0
    params = bayes.train(rows.where(~held))
    test = rows.where(held).withColumnRenamed("label", "truth")
    predicted = bayes.predict(params, test)
    per_truth = predicted.groupBy(F.col("truth").alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("label") == F.col("truth"), 1)).alias("n_correct")
    )
    per_prediction = predicted.groupBy("label").agg(F.count(F.lit(1)).alias("predicted"))
    return per_truth.join(per_prediction, "label", "left").select(
        "label",
        "n",
        "n_correct",
        (F.col("n_correct") / F.col("n")).alias("recall"),
        F.coalesce("predicted", F.lit(0)).cast("bigint").alias("predicted"),
    )


def approx_distinct_comments_per_article(spark: SparkSession, base: str) -> DataFrame:
    """Per article: comment rows and an estimate of its distinct comment texts."""
    return approx.distinct_comments_per_article(flatten_comments(read_table(spark, base, "article_rows")))


def approx_likes_quantiles_by_office(spark: SparkSession, base: str) -> DataFrame:
    """Per press office: approximate median, 90th and 99th percentile of comment likes."""
    return approx.likes_quantiles_by_office(flatten_comments(read_table(spark, base, "article_rows")))


def approx_heavy_hitter_title_words(spark: SparkSession, base: str) -> DataFrame:
    """Headline words that each make up at least half a percent of all occurrences."""
    return approx.heavy_hitter_words(read_table(spark, base, "article_rows").select("title"))


def _title_tokens(spark: SparkSession, base: str) -> DataFrame:
    rows = read_table(spark, base, "article_rows").select("article_id", "crawled_at", "title")
    return tokens.tokenize_titles(rows, read_table(spark, base, "stopwords"))


def headline_keyword_textrank(spark: SparkSession, base: str, k: int = 30) -> DataFrame:
    """Title keywords ranked by weighted PageRank over headline adjacency; top ``k``."""
    scores = graph.pagerank(graph.adjacency_edges(_title_tokens(spark, base)))
    # Equal scores of symmetric nodes can differ in the last bits with the
    # summation order; ranking on 12 decimals (far below the convergence
    # error) lets such ties fall to the keyword.
    best = top_k(scores, k, [F.round("score", 12).desc(), F.col("node").asc()])
    return best.select(F.col("rank").cast("int"), F.col("node").alias("keyword"), "score")


def keyword_cooccurrence_components(spark: SparkSession, base: str, min_count: int = 20, min_rows: int = 3) -> DataFrame:
    """Frequent title keywords grouped into clusters of repeated co-occurrence."""
    rows = _title_tokens(spark, base)
    nodes = tokens.token_counts(rows).where(F.col("n") >= min_count).select("keyword")
    edges = graph.cooccurrence_edges(rows, nodes, min_rows=min_rows)
    comps = graph.connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(F.col("node").alias("keyword"), "component", "component_size")


def headline_topic_model(spark: SparkSession, base: str, k: int = 8, out: str | None = None) -> DataFrame:
    """Latent headline topics: writes each topic's top keywords, returns article mixtures."""
    out = out or new_output_dir(spark, "headline_topic_model")
    rows = _title_tokens(spark, base)
    topic_terms, mixtures = topics.fit_topics(rows, k=k)
    topic_terms.write.mode("overwrite").parquet(f"{out}/topics")
    return mixtures.select("article_id", "crawled_at", "title_tokens", "topic_mixture", "top_topic")
