"""Labelling comments with a user-supplied model.

Model calls are slow, paid and not repeatable, so each job:

* reduces its rows to the distinct model inputs (one call per distinct
  title/comment pair or comment text per run);
* persists the replies, in hash chunks, to ``{out}/labels`` before any other
  use, so a stopped run resumes by labelling only the inputs that have no
  stored reply yet;
* joins the stored replies back to every input row (duplicates kept, failed
  rows kept) and publishes the labelled rows as CSV with a header.

``model_factory`` is called once per task and returns the model callable, so
a client or loaded weights are set up once per worker, not per row.  Task
retries after an executor loss can still repeat the calls of that task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.config import EMOTION_NEUTRAL, LABEL_NEUTRAL, VALID_LABELS
from newslens.operators import comments as comment_ops
from newslens.operators import sentiment
from newslens.operators.joins import broadcast_if_small
from newslens.plans.comments import comments_by_keyword
from newslens.session import cut_lineage, new_output_dir
from newslens.sources.files import read_csv, write_csv
from newslens.sources.tables import read_table

ModelFactory = Callable[[], Callable[..., str]]

# Inputs labelled per persisted chunk: a stopped run loses at most one chunk of
# model calls.
CHUNK_ROWS = 50_000


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _null_safe_on(left: DataFrame, right: DataFrame, keys) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def label_distinct(
    rows: DataFrame,
    keys: list[str],
    call: Callable[[DataFrame], DataFrame],
    out: str,
    chunks: int | None = None,
    concurrency: int | None = None,
) -> DataFrame:
    """Label each distinct ``keys`` value of ``rows`` once and join labels back.

    ``call`` turns a DataFrame of distinct keys into keys plus ``label``.
    Labels already stored under ``{out}/labels`` are reused, never
    recomputed; new labels are appended chunk by chunk (by default one chunk
    per ``CHUNK_ROWS`` pending inputs).  Each chunk is dealt to ``concurrency``
    tasks, by default one per core, which call the model side by side.
    """
    spark = rows.sparkSession
    labels_path = f"{out}/labels"
    todo = rows.select(*keys).distinct()
    if _exists(spark, labels_path):
        done = spark.read.parquet(labels_path)
        todo = todo.join(done, _null_safe_on(todo, done, keys), "left_anti")
    todo = cut_lineage(todo)
    pending = todo.count()
    if pending == 0:
        chunks = 0
    elif chunks is None:
        chunks = -(-pending // CHUNK_ROWS)
    chunk = F.pmod(F.xxhash64(*keys), F.lit(max(chunks, 1)))
    for i in range(chunks):
        part = todo.where(chunk == i).repartition(concurrency or spark.sparkContext.defaultParallelism)
        call(part).select(*keys, "label").write.mode("append").parquet(labels_path)
    # One label per distinct input: broadcast when the set is small enough,
    # so the labelled rows (where one hot pair may repeat very often) are
    # never shuffled.
    labels = broadcast_if_small(spark.read.parquet(labels_path))
    joined = rows.join(labels, _null_safe_on(rows, labels, keys), "left")
    return joined.select(*[rows[c] for c in rows.columns], labels["label"])


def _publish(labelled: DataFrame, out: str, schema: T.StructType) -> DataFrame:
    write_csv(labelled, f"{out}/labelled", header=True)
    return read_csv(labelled.sparkSession, f"{out}/labelled", schema, header=True)


KEYWORD_LABELS = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("comment_text", T.StringType()),
        T.StructField("likes", T.LongType()),
        T.StructField("label", T.StringType()),
    ]
)


def rubric_labels(model_factory: ModelFactory, rubric: str = sentiment.RUBRIC) -> Callable[[DataFrame], DataFrame]:
    """Pairs to validated rubric labels; null title or comment is sent as empty text."""

    def call(pairs: DataFrame) -> DataFrame:
        reply = sentiment.model_replies(
            model_factory, F.lit(rubric), F.coalesce("title", F.lit("")), F.coalesce("comment_text", F.lit(""))
        )
        return pairs.withColumn("_r", reply).withColumn("label", sentiment.validated_reply(F.col("_r")))

    return call


def local_labels(model_factory: ModelFactory) -> Callable[[DataFrame], DataFrame]:
    """Pairs to raw labels of a self-hosted model; empty comments are neutral without a call."""

    def call(pairs: DataFrame) -> DataFrame:
        empty = F.col("comment_text").isNull() | (F.col("comment_text") == "")
        needs_call = pairs.where(~empty)
        called = needs_call.withColumn(
            "label",
            sentiment.raw_reply(sentiment.model_replies(model_factory, F.coalesce("title", F.lit("")), F.col("comment_text"))),
        )
        skipped = pairs.where(empty).withColumn("label", F.lit(LABEL_NEUTRAL))
        return called.select("title", "comment_text", "label").unionByName(skipped.select("title", "comment_text", "label"))

    return call


def emotion_labels(model_factory: ModelFactory) -> Callable[[DataFrame], DataFrame]:
    """Comment texts to emotion words; empty comments get the neutral word without a call."""

    def call(texts: DataFrame) -> DataFrame:
        empty = F.col("comment_text").isNull() | (F.col("comment_text") == "")
        called = texts.where(~empty).withColumn(
            "label", sentiment.raw_reply(sentiment.model_replies(model_factory, F.col("comment_text")))
        )
        skipped = texts.where(empty).withColumn("label", F.lit(EMOTION_NEUTRAL))
        return called.select("comment_text", "label").unionByName(skipped.select("comment_text", "label"))

    return call


def _keyword_rows(spark: SparkSession, base: str) -> DataFrame:
    return comments_by_keyword(spark, base).select("rank", "keyword", "title", "comment_text", "likes")


def label_comment_sentiment(spark: SparkSession, base: str, model_factory: ModelFactory, out: str | None = None) -> DataFrame:
    """Keyword-tagged comments labelled 0/1/2 by a rubric model, once per distinct pair."""
    out = out or new_output_dir(spark, "label_comment_sentiment")
    labelled = label_distinct(_keyword_rows(spark, base), ["title", "comment_text"], rubric_labels(model_factory), out)
    return _publish(labelled, out, KEYWORD_LABELS)


def label_comment_sentiment_local(
    spark: SparkSession, base: str, model_factory: ModelFactory, out: str | None = None
) -> DataFrame:
    """Keyword-tagged comments labelled by a self-hosted model, replies kept unvalidated."""
    out = out or new_output_dir(spark, "label_comment_sentiment_local")
    labelled = label_distinct(_keyword_rows(spark, base), ["title", "comment_text"], local_labels(model_factory), out)
    return _publish(labelled, out, KEYWORD_LABELS)


EMOTIONS = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("total_comments", T.LongType()),
        T.StructField("crawled_at", T.TimestampNTZType()),
        T.StructField("comment_pos", T.IntegerType()),
        T.StructField("comment_text", T.StringType()),
        T.StructField("likes", T.LongType()),
        T.StructField("sentiment", T.StringType()),
    ]
)


def tag_comment_emotion(spark: SparkSession, base: str, model_factory: ModelFactory, out: str | None = None) -> DataFrame:
    """Every collected comment tagged with an emotion word, once per distinct text."""
    out = out or new_output_dir(spark, "tag_comment_emotion")
    rows = comment_ops.flatten_comments(read_table(spark, base, "article_rows"))
    labelled = label_distinct(rows, ["comment_text"], emotion_labels(model_factory), out)
    return _publish(labelled.withColumnRenamed("label", "sentiment"), out, EMOTIONS)


def keyword_sentiment(
    spark: SparkSession, base: str, model_factory: ModelFactory, out: str | None = None, k: int = 200
) -> DataFrame:
    """Article exports to labelled keyword comments and the words of each label.

    Writes the labelled comments (``{out}/labelled``) and returns, per valid
    label, its ``k`` commonest comment words with weights relative to the
    label's top word.
    """
    out = out or new_output_dir(spark, "keyword_sentiment")
    labelled = label_comment_sentiment(spark, base, model_factory, out)
    validated = labelled.withColumn("label_clean", F.col("label")).withColumn("valid", F.col("label").isin(*VALID_LABELS))
    return sentiment.label_word_weights(validated, k)
