"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import duckdb
import pytest

from newslens.compare import differences
from newslens.plans import comments, exports, headlines, keywords, sentiment, titles
from newslens.plans.models import sentiment_model_holdout, train_sentiment_naive_bayes

CASES = [
    (headlines.headline_word_counts, headlines.HEADLINE_WORD_COUNTS_SQL),
    (headlines.hot_headline_word_counts, headlines.HOT_HEADLINE_WORD_COUNTS_SQL),
    (headlines.top_headline_words, headlines.TOP_HEADLINE_WORDS_SQL),
    (headlines.top_hot_headline_words, headlines.TOP_HOT_HEADLINE_WORDS_SQL),
    (headlines.hot_vs_all_word_lift, headlines.HOT_VS_ALL_WORD_LIFT_SQL),
    (headlines.repair_mojibake_titles, headlines.REPAIR_MOJIBAKE_TITLES_SQL),
    (titles.tokenize_titles, titles.TOKENIZE_TITLES_SQL),
    (titles.title_keyword_counts, titles.TITLE_KEYWORD_COUNTS_SQL),
    (titles.top_title_keywords, titles.TOP_TITLE_KEYWORDS_SQL),
    (titles.frequent_title_keywords, titles.FREQUENT_TITLE_KEYWORDS_SQL),
    (titles.learned_title_nouns, titles.LEARNED_TITLE_NOUNS_SQL),
    (titles.articles_with_keywords, titles.ARTICLES_WITH_KEYWORDS_SQL),
    (keywords.read_keyword_files, keywords.READ_KEYWORD_FILES_SQL),
    (keywords.keyword_list_hits, keywords.KEYWORD_LIST_HITS_SQL),
    (sentiment.validate_sentiment_labels, sentiment.VALIDATE_SENTIMENT_LABELS_SQL),
    (sentiment.keyword_sentiment_shares, sentiment.KEYWORD_SENTIMENT_SHARES_SQL),
    (sentiment.keyword_sentiment_weekly, sentiment.KEYWORD_SENTIMENT_WEEKLY_SQL),
    (sentiment.sentiment_label_corpus, sentiment.SENTIMENT_LABEL_CORPUS_SQL),
    (sentiment.sentiment_word_weights, sentiment.SENTIMENT_WORD_WEIGHTS_SQL),
    (sentiment.sentiment_prompts, sentiment.SENTIMENT_PROMPTS_SQL),
    (sentiment.label_disagreements, sentiment.LABEL_DISAGREEMENTS_SQL),
    (sentiment.model_label_shares, sentiment.MODEL_LABEL_SHARES_SQL),
    (sentiment.keyword_like_shares, sentiment.KEYWORD_LIKE_SHARES_SQL),
    (sentiment.office_sentiment, sentiment.OFFICE_SENTIMENT_SQL),
    (sentiment.sentiment_subtotals, sentiment.SENTIMENT_SUBTOTALS_SQL),
    (train_sentiment_naive_bayes, sentiment.TRAIN_SENTIMENT_NAIVE_BAYES_SQL),
    (sentiment_model_holdout, sentiment.SENTIMENT_MODEL_HOLDOUT_SQL),
    (comments.ingest_article_docs, comments.INGEST_ARTICLE_DOCS_SQL),
    (exports.article_csv_round_trip, exports.ARTICLE_CSV_ROUND_TRIP_SQL),
    (exports.export_articles_json, exports.EXPORT_ARTICLES_JSON_SQL),
]

TABLES = ["article_rows", "article_docs", "listing_pages", "thread_pages", "labelled_comments", "keyword_lists", "stopwords"]


def duck(base):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    got = job(spark, base).collect()
    want = duck(base).sql(sql).fetchall()
    assert differences(got, want) == ([], [])
