"""Keyword lists and joins of text with keywords.

A keyword "matches" a text when it occurs in it as a case-sensitive
substring.  A handful of keywords is compared with every text where it stands.
A longer list becomes an Aho-Corasick automaton, which finds all its keywords
in one pass over a text, however many there are.  A list too large to send to
every task is joined through an exact substring equi-join instead: every text
contributes its substrings of the lengths that keywords have, and those meet
the keywords in an ordinary hash join.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.text import keyword_from_line
from newslens.operators.ranking import gapless_index
from newslens.session import cut_lineage, ship_library

# Most keywords that are compared with every text one by one.
MAX_COMPARED_KEYWORDS = 50
# Most bytes of distinct keywords sent to every task as an automaton, some hundred thousand keywords.
MAX_AUTOMATON_BYTES = 4 << 20


def read_keyword_lists(lines: DataFrame) -> DataFrame:
    """``(list_id, rank, keyword)`` of raw keyword-file lines.

    Digits are deleted, whitespace and end apostrophes stripped; blank
    results are skipped and ranks are renumbered 1..n per list in line order,
    without gathering a list in one task.
    """
    kw = lines.select("list_id", "line_no", keyword_from_line(F.col("line")).alias("keyword")).where(
        F.col("keyword").isNotNull()
    )
    ranked = gapless_index(kw, [F.col("line_no")], "rank", partition_by=["list_id"])
    return ranked.select("list_id", F.col("rank").cast("int"), "keyword")


def counted_keywords(lines: DataFrame, above: int = 10) -> DataFrame:
    """``keyword`` of the lines ``keyword<TAB>count`` with a count above ``above``; other lines are skipped.

    Apostrophes are deleted and the keyword is otherwise unchanged.
    """
    pattern = r"(?s)\A([^\t]+)\t0*([0-9]+)\z"
    count = F.regexp_extract("line", pattern, 2)
    frequent = (F.length(count) > 18) | (count.try_cast("bigint") > above)
    return lines.where(F.col("line").rlike(pattern) & frequent).select(F.translate(F.regexp_extract("line", pattern, 1), "'", "").alias("keyword"))


def contains_join(
    texts: DataFrame,
    text_col: str,
    keywords: DataFrame,
    keyword_col: str = "keyword",
    bounded: bool = False,
) -> DataFrame:
    """Pairs of (text row, keyword row) where the text contains the keyword.

    Empty and null keywords match nothing; a text matching one keyword twice
    gives one pair.  ``bounded=True`` says the keyword side is already known
    to be a handful (a top-k list), which skips the size check.
    """
    kw = keywords.where(F.col(keyword_col).isNotNull() & (F.length(keyword_col) > 0))
    if bounded:
        return texts.join(F.broadcast(kw), F.col(text_col).contains(F.col(keyword_col)))
    kw = cut_lineage(kw)
    if kw.count() <= MAX_COMPARED_KEYWORDS:
        return texts.join(F.broadcast(kw), F.col(text_col).contains(F.col(keyword_col)))
    names = kw.select(keyword_col).distinct()
    if names.agg(F.sum(F.octet_length(keyword_col))).first()[0] > MAX_AUTOMATON_BYTES:
        return _contains_by_substrings(texts, text_col, kw, keyword_col)
    found = texts.withColumn("_found", F.explode(keywords_in(F.col(text_col), [r[0] for r in names.collect()])))
    return found.join(kw, found["_found"] == kw[keyword_col]).drop("_found")


def keywords_in(text: Column, keywords: list[str]) -> Column:
    """Each of the ``keywords`` that ``text`` contains, once; none for null."""
    ship_library()
    shared = SparkSession.getActiveSession().sparkContext.broadcast(keywords)

    @F.pandas_udf("array<string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for keyword in shared.value:
            automaton.add_word(keyword, keyword)
        automaton.make_automaton()
        for texts in batches:
            yield pd.Series([list({k for _, k in automaton.iter(t)}) if t and len(automaton) else [] for t in texts])

    return find(text)


def _contains_by_substrings(texts: DataFrame, text_col: str, kw: DataFrame, keyword_col: str) -> DataFrame:
    """Exact substring join without a broadcast, for large keyword lists."""
    lengths = kw.select(F.length(keyword_col).alias("_len")).distinct()
    # The row id is used by two branches, so the numbered rows are
    # checkpointed once and both read the same numbering.
    rows = cut_lineage(texts.withColumn("_row", F.monotonically_increasing_id()))
    # Substrings of each text for every keyword length (a bounded set of lengths).
    starts = rows.select("_row", text_col).join(F.broadcast(lengths), F.length(text_col) >= F.col("_len"))
    grams = starts.select(
        "_row",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.length(text_col) - F.col("_len") + 1),
                lambda i: F.substring(F.col(text_col), i, F.col("_len")),
            )
        ).alias("_gram"),
    ).distinct()
    hits = grams.join(kw, grams["_gram"] == kw[keyword_col]).drop("_gram")
    return rows.join(hits, "_row").drop("_row")


def tag_comments(comments: DataFrame, top_words: DataFrame) -> DataFrame:
    """One row per (comment, top word contained in its title).

    ``top_words`` is a ranked ``(rank, word)`` top-k list.  Articles are
    matched on their title before their comments are exploded when the caller
    passes the article table; here each comment row is matched directly.
    """
    kw = top_words.select("rank", F.col("word").alias("keyword"))
    tagged = contains_join(comments, "title", kw, bounded=True)
    return tagged.select(
        "rank", "keyword", "article_id", "title", "crawled_at", "comment_pos", "comment_text", "likes"
    )


def keyword_like_stats(tagged: DataFrame) -> DataFrame:
    """Per (rank, keyword): comments, distinct articles and like statistics."""
    return tagged.groupBy("rank", "keyword").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_distinct("article_id").alias("n_articles"),
        F.sum("likes").alias("likes_total"),
        (F.sum("likes") / F.count(F.lit(1))).alias("likes_mean"),
        F.max("likes").alias("likes_max"),
    )


def keyword_hits(rows: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per (list_id, rank): article rows and distinct articles whose title holds it."""
    matched = contains_join(rows.select("article_id", "title"), "title", keywords)
    counts = matched.groupBy("list_id", "rank").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("article_id").alias("n_articles")
    )
    return keywords.join(counts, ["list_id", "rank"], "left").select(
        "list_id",
        "rank",
        "keyword",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_articles", F.lit(0)).cast("bigint").alias("n_articles"),
    )


def keyword_trend_daily(cards: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per (day, keyword): distinct card urls and sightings whose title holds it.

    A keyword listed twice counts once, under its smallest rank.
    """
    kw = keywords.groupBy("keyword").agg(F.min("rank").alias("rank"))
    dated = cards.select("url", "title", F.to_date("fetched_at").alias("day"))
    matched = contains_join(dated, "title", kw)
    return matched.groupBy("day", "rank", "keyword").agg(
        F.count_distinct("url").alias("n_articles"), F.count(F.lit(1)).alias("n_sightings")
    )


def keyword_echo(articles: DataFrame, comments: DataFrame) -> DataFrame:
    """``(keyword, n_articles, n_own, n_elsewhere)``: how many comments mention each headline keyword.

    ``articles`` has the ``title_tokens`` of every article row and ``comments``
    the cleaned ``text`` of every comment.  Mentions are summed per keyword and
    article before they meet the articles that have the keyword.
    """
    having = cut_lineage(articles.select("article_id", F.explode("title_tokens").alias("keyword")).distinct())
    counts = having.groupBy("keyword").agg(F.count(F.lit(1)).alias("n_articles"))
    mentions = contains_join(comments, "text", having.select("keyword").distinct()).groupBy("keyword", "article_id").agg(F.count(F.lit(1)).alias("n"))
    own = F.col("own").isNotNull()
    sums = mentions.join(having.withColumn("own", F.lit(True)), ["keyword", "article_id"], "left").groupBy("keyword").agg(
        F.sum(F.when(own, F.col("n"))).alias("n_own"), F.sum(F.when(~own, F.col("n"))).alias("n_elsewhere")
    )
    return counts.join(sums, "keyword", "left").fillna(0, ["n_own", "n_elsewhere"]).select("keyword", "n_articles", "n_own", "n_elsewhere")


def reaction_report(articles: DataFrame, top_words: DataFrame) -> DataFrame:
    """Per top word: articles whose title holds it, their comments and likes, and the most-liked comment.

    Each article is summed up on its own before it meets the keywords, so no
    comment list is copied.  Ties of the most-liked comment go to the smaller
    url, then the earlier comment.  A word without articles keeps its row.
    """
    likes = F.aggregate("comments", F.lit(0).cast("bigint"), lambda total, c: total + F.coalesce(c["likes"], F.lit(0)))
    ranked = F.transform(
        "comments",
        lambda c, i: F.struct((-F.coalesce(c["likes"], F.lit(0))).alias("fewer"), F.col("url"), i.alias("pos"), c["comment"].alias("comment")),
    )
    summed = articles.select("title", F.size("comments").alias("n"), likes.alias("likes"), F.array_min(ranked).alias("best"))
    kw = top_words.select("rank", F.col("word").alias("keyword"))
    counts = contains_join(summed, "title", kw, bounded=True).groupBy("rank").agg(
        F.count(F.lit(1)).alias("n_articles"), F.sum("n").alias("n_comments"), F.sum("likes").alias("likes_total"), F.min("best").alias("best")
    )
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return kw.join(counts, "rank", "left").select(
        "rank",
        "keyword",
        *map(number, ("n_articles", "n_comments", "likes_total")),
        F.col("best.comment").alias("top_comment"),
        (-F.col("best.fewer")).cast("bigint").alias("top_likes"),
        F.col("best.url").alias("top_url"),
    )
