"""Korean nouns learnt from the headlines themselves, without an analyzer.

Korean writes particles on to their noun: one budget is 예산은, 예산이 or 예산을.
The beginning that these words share is followed by many different letters, and
its own letters hold together.  Both are counted over all words: cohesion is
how surely the first letter leads to the whole beginning, and entropy is how
open it is what comes next.  A word's noun is the beginning where their product
is greatest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import clean_text
from newslens.session import cut_lineage

#: Products that differ by less count as equal; the longest of these beginnings is the noun.
TIE = 1e-9


def title_words(rows: DataFrame, text: str = "title") -> DataFrame:
    """``(word, n)``: how often each word stands in the cleaned ``text``."""
    words = rows.select(F.explode(F.split(clean_text(text), " ")).alias("word")).where("word != ''")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _beginnings(words: DataFrame, shortest: int) -> DataFrame:
    each = words.where(F.length("word") >= shortest).select("word", "n", F.explode(F.sequence(F.lit(shortest), F.length("word"))).alias("letters"))
    return each.withColumn("beginning", F.substring("word", F.lit(1), F.col("letters")))


def score_beginnings(words: DataFrame) -> DataFrame:
    """``(beginning, cohesion, entropy)`` of every beginning of two or more letters.

    Occurrences are summed by beginning and next letter first, so one that
    starts a third of all words has a row for each letter that follows it.
    """
    following = F.substring("word", F.col("letters") + 1, F.lit(1))
    outcomes = _beginnings(words, 1).groupBy("beginning", following.alias("following")).agg(F.sum("n").alias("n"))
    entropy = F.when(F.count(F.lit(1)) == 1, 0.0).otherwise(F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n"))
    counts = cut_lineage(outcomes.groupBy("beginning").agg(F.sum("n").alias("n"), entropy.alias("entropy")))
    # One row for each letter of the cleaned text: a-z, the pipe and 11,172 syllables.
    letters = counts.where(F.length("beginning") == 1).select(F.col("beginning").alias("letter"), F.col("n").alias("n_letter"))
    cohesion = F.pow(F.col("n") / F.col("n_letter"), 1 / (F.length("beginning") - 1))
    longer = counts.where(F.length("beginning") > 1).withColumn("letter", F.substring("beginning", 1, 1))
    return longer.join(F.broadcast(letters), "letter").select("beginning", cohesion.alias("cohesion"), "entropy")


def learn_nouns(words: DataFrame) -> DataFrame:
    """``(word, n, noun, cohesion, entropy)``: the noun of every word of two or more letters."""
    scored = _beginnings(words, 2).join(score_beginnings(words), "beginning")
    each = F.struct("letters", "beginning", "cohesion", "entropy")
    found = scored.groupBy("word", "n").agg(F.max(F.col("cohesion") * F.col("entropy")).alias("best"), F.collect_list(each).alias("each"))
    near = F.array_max(F.filter("each", lambda b: b["cohesion"] * b["entropy"] >= F.col("best") - TIE))
    return found.withColumn("b", near).select("word", "n", F.col("b.beginning").alias("noun"), "b.cohesion", "b.entropy")


def count_nouns(nouns: DataFrame, stopwords: DataFrame) -> DataFrame:
    """``(noun, n, n_forms, cohesion, entropy)``: occurrences and distinct words of every noun that is no stopword."""
    counts = nouns.groupBy("noun").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_forms"), F.first("cohesion").alias("cohesion"), F.first("entropy").alias("entropy"))
    return counts.join(stopwords.select(F.col("word").alias("noun")), "noun", "left_anti")


def replace_by_nouns(rows: DataFrame, tokens: str, nouns: DataFrame, stopwords: DataFrame) -> DataFrame:
    """``rows`` with every token of ``tokens`` replaced by its noun; order and repeats stay, stopwords go.

    Equal token lists are looked up once.
    """
    lists = rows.select(F.col(tokens).alias("_list")).distinct()
    each = lists.select("_list", F.posexplode("_list").alias("_at", "word"))
    named = each.join(nouns.select("word", "noun"), "word").join(stopwords.select(F.col("word").alias("noun")), "noun", "left_anti")
    found = named.groupBy("_list").agg(F.transform(F.array_sort(F.collect_list(F.struct("_at", "noun"))), lambda s: s["noun"]).alias("_nouns"))
    replaced = rows.join(found, rows[tokens] == found["_list"], "left").withColumn(tokens, F.coalesce("_nouns", F.array().cast("array<string>")))
    return replaced.drop("_list", "_nouns")
