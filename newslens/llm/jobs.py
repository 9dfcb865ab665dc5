"""The corpus operators applied to the stored tables, with production parameters.

Every job takes ``(spark, base)`` and works on whole tables; ``base`` holds
``documents.parquet``, ``labels.parquet``, ``embeddings.parquet``,
``pages.parquet`` and ``conversations.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm import chat_format, lexical_search, licenses, line_frequency, mixing, near_dedup, page_text, piece_sampling, substring_dedup, toxicity, vector_groups, vector_search, word_runs
from newslens.llm.expressions import SPACE
from newslens.sources.tables import table_path

#: SentencePiece model in the folder that TOKENIZER_DIR names.
MODEL_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document, how many an earlier document's passages take away, and a digest of the rest."""
    cut = substring_dedup.remove_repeats(_table(spark, base, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACE + "+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def rate_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts and verdict of each document, with lines that a source repeats taken out."""
    return line_frequency.score_documents(_table(spark, base, "documents"))


def read_model(folder: str | None = None) -> bytes:
    """The SentencePiece model of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """A sampled segmentation of each document, and whether it decodes to the same text."""
    model = read_model()
    coded = piece_sampling.decode_pieces(piece_sampling.encode_texts(_table(spark, base, "documents").select("doc_id", "text"), model), model)
    return coded.select("doc_id", "pieces", F.when(F.col("pieces").isNull(), 0).otherwise(F.size("pieces")).alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """Which documents a training run reads, how often and in which block, at evened source weights."""
    return mixing.mix_sources(_table(spark, base, "documents").select("doc_id", "source", "text")).drop("text")


def scan_document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences that each document names."""
    return licenses.scan_licenses(_table(spark, base, "documents"))


def held_out(id_column: str = "doc_id") -> Column:
    """The third of all documents whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, base: str) -> toxicity.ToxicityModel:
    """The model learnt from the labelled documents that are not held out."""
    return toxicity.fit_toxicity(docs, _table(spark, base, "labels").where(~held_out()))


def rate_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of each document, learnt without the held-out labels."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, base), to="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return vector_search.top_products(_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)


def rank_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.rank_documents(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def group_similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Group of near-duplicate vectors of each vector."""
    return vector_groups.group_vectors(_table(spark, base, "embeddings"))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Group of near duplicates of each document."""
    return near_dedup.near_duplicates(_table(spark, base, "documents"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their chat format."""
    return chat_format.digest_conversations(chat_format.format_turns(conversations))


def extract_page_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of each web page."""
    return page_text.extract_text(_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def digest_word_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of words in each document: how many, the longest one, and digests of all and of the text without them."""
    found = word_runs.collapse_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        "longest.length",
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
