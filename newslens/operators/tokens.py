"""Title and comment keyword tokens.

A title is cleaned (lower-cased, every character outside a-z, '|' and Hangul
syllables turned into a space), split by an analyzer (by default a whitespace
split standing in for a Korean noun analyzer), and filtered: stopwords as
stored and one-character tokens are dropped, order and repeats kept.

Stopwords are a bounded dictionary.  When the list is small enough it is
removed with Spark ML's ``StopWordsRemover`` (a JVM hash-set lookup per token);
a list beyond the bound is removed with an exploded anti-join instead, so the
job never ships an unbounded list to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.functions.text import clean_text, split_tokens, strip_quotes
from newslens.operators.ranking import top_k
from newslens.session import cut_lineage, ship_library

# Largest stopword list removed with an in-memory set on every task.
MAX_STOPWORDS_IN_MEMORY = 200_000
# Largest keyword set that is compared with every token array.
MAX_BROADCAST_KEYWORDS = 1_000


def remove_stopwords(df: DataFrame, tokens: str, out: str, stopwords: DataFrame) -> DataFrame:
    """Add ``out``: the ``tokens`` array minus exact stopword matches."""
    words = stopwords.select("word").where(F.col("word").isNotNull()).distinct()
    sample = [r[0] for r in words.limit(MAX_STOPWORDS_IN_MEMORY + 1).collect()]
    if len(sample) <= MAX_STOPWORDS_IN_MEMORY:
        remover = StopWordsRemover(inputCol=tokens, outputCol=out, stopWords=sample, caseSensitive=True)
        return remover.transform(df)
    return _remove_stopwords_by_join(df, tokens, out, words)


def _remove_stopwords_by_join(df: DataFrame, tokens: str, out: str, words: DataFrame) -> DataFrame:
    """Stopword removal for lists too large to hold on each task."""
    # The row id is used by two branches, so the numbered rows are
    # checkpointed once and both read the same numbering.
    rows = cut_lineage(df.withColumn("_row", F.monotonically_increasing_id()))
    exploded = rows.select("_row", F.posexplode(tokens).alias("_pos", "_tok"))
    kept = exploded.join(words.withColumnRenamed("word", "_tok"), "_tok", "left_anti")
    lists = kept.groupBy("_row").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_tok"))), lambda s: s["_tok"]).alias(out)
    )
    empty = F.array().cast("array<string>")
    return (
        rows.join(lists, "_row", "left")
        .withColumn(out, F.when(F.col(tokens).isNull(), F.lit(None)).otherwise(F.coalesce(F.col(out), empty)))
        .drop("_row")
    )


def tokenize(
    df: DataFrame,
    text: str,
    out: str,
    stopwords: DataFrame,
    min_len: int = 2,
    analyzer_factory: Callable[[], Callable[[str], list]] | None = None,
) -> DataFrame:
    """Add ``out``: cleaned, split, filtered tokens of ``text``.

    Without an analyzer the cleaned text is split on spaces natively (the
    offline stand-in for a noun analyzer); with one, its nouns are used.
    Null or empty text gives an empty array.
    """
    if analyzer_factory is not None:
        return extract_nouns(df, text, out, stopwords, analyzer_factory, min_len)
    raw = f"_{out}_raw"
    with_raw = df.withColumn(raw, split_tokens(clean_text(text), min_len))
    return remove_stopwords(with_raw, raw, out, stopwords).drop(raw)


def tokenize_titles(
    articles: DataFrame, stopwords: DataFrame, analyzer_factory: Callable[[], Callable[[str], list]] | None = None
) -> DataFrame:
    """All article columns plus ``title_tokens`` (optionally from a noun analyzer)."""
    return tokenize(articles, "title", "title_tokens", stopwords, analyzer_factory=analyzer_factory)


def token_counts(df: DataFrame, tokens: str = "title_tokens", name: str = "keyword") -> DataFrame:
    """``(keyword, n)``: occurrences of each token; empty lists add nothing."""
    return df.select(F.explode(tokens).alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("n"))


def top_keywords(counts: DataFrame, k: int = 30) -> DataFrame:
    """``(rank, keyword, n)``: the ``k`` most frequent keywords, ties by keyword."""
    best = top_k(counts, k, [F.col("n").desc(), F.col("keyword").asc()])
    return best.select(F.col("rank").cast("int"), "keyword", "n")


def frequent_keywords(top: DataFrame, above: int = 10) -> DataFrame:
    """Top keywords with apostrophes stripped and a count strictly above ``above``."""
    return top.select("rank", strip_quotes(F.col("keyword")).alias("keyword"), "n").where(F.col("n") > above)


def rows_with_keywords(rows: DataFrame, keywords: DataFrame, tokens: str = "title_tokens") -> DataFrame:
    """Rows whose ``tokens`` include a keyword as a whole token, each at most once.

    ``keywords`` is a top-k list (bounded size), so it is broadcast and the
    semi join never shuffles the article side.
    """
    kw = F.broadcast(keywords.select(F.col("keyword").alias("_kw")))
    return rows.join(kw, F.array_contains(F.col(tokens), F.col("_kw")), "left_semi")


def rows_with_any_keyword(rows: DataFrame, keywords: DataFrame, tokens: str = "title_tokens") -> DataFrame:
    """As :func:`rows_with_keywords`, for a keyword list of any size.

    A list above ``MAX_BROADCAST_KEYWORDS`` is matched token by token, which
    finds the token arrays with a keyword; their rows are kept.
    """
    keywords = cut_lineage(keywords.select("keyword").distinct())
    if keywords.count() <= MAX_BROADCAST_KEYWORDS:
        return rows_with_keywords(rows, keywords, tokens)
    each = rows.select(tokens, F.explode(F.array_distinct(tokens)).alias("keyword"))
    return rows.join(each.join(keywords, "keyword", "left_semi").select(tokens).distinct(), tokens, "left_semi")


def nouns_with_analyzer(text: Column, analyzer_factory: Callable[[], Callable[[str], list]]) -> Column:
    """``array<string>`` of nouns of ``text`` from a user-supplied analyzer.

    ``analyzer_factory`` is called once per task (an iterator pandas UDF), so an
    expensive analyzer is set up once per worker process and batch stream, not
    once per row.  Null text gives an empty array.
    """
    ship_library()

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def nouns(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        analyzer = analyzer_factory()
        for batch in batches:
            yield pd.Series([[] if t is None else [str(n) for n in analyzer(t)] for t in batch])

    return nouns(text)


def whitespace_analyzer() -> Callable[[str], list]:
    """The offline stand-in for a Korean noun analyzer: ``str.split``."""
    return str.split


def extract_nouns(
    df: DataFrame,
    text: str,
    out: str,
    stopwords: DataFrame,
    analyzer_factory: Callable[[], Callable[[str], list]] = whitespace_analyzer,
    min_len: int = 2,
) -> DataFrame:
    """Add ``out``: analyzer nouns of cleaned ``text`` minus stopwords and short nouns."""
    raw = f"_{out}_raw"
    nouns = nouns_with_analyzer(clean_text(text), analyzer_factory)
    with_raw = df.withColumn(raw, F.filter(nouns, lambda t: F.length(t) >= min_len))
    return remove_stopwords(with_raw, raw, out, stopwords).drop(raw)
