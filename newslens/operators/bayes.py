"""Multinomial naive Bayes over comment words, trained and applied in Spark.

Training is word counting: ``explode`` + ``groupBy(label, word)``.  The
parameter table is dense (every label x every vocabulary word, Laplace
smoothing), built by exploding the label list, which holds at most the three
valid labels, against the vocabulary.

Prediction explodes each comment's words, joins them to the parameters and
sums per row.  The parameter table is
broadcast when the vocabulary is below a checked bound; above it the join is
a shuffle join whose hot words adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import word_tokens
from newslens.session import cut_lineage

# Largest vocabulary whose parameters are broadcast to every task.
MAX_BROADCAST_VOCABULARY = 2_000_000
# At most this many labels are trained (the valid labels are 0, 1 and 2).
MAX_LABELS = 16


def _labels(train: DataFrame, label: str) -> list[str]:
    values = [r[0] for r in train.select(label).distinct().limit(MAX_LABELS + 1).collect()]
    if len(values) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} distinct labels in {label!r}")
    return sorted(values)


def train(rows: DataFrame, text: str = "comment_text", label: str = "label") -> DataFrame:
    """Parameters ``(label, word, n, log_prob)``; prior rows have a null word."""
    rows = rows.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    labels = _labels(rows, label)
    occurrences = rows.select(F.col(label).alias("label"), F.explode(word_tokens(text)).alias("word"))
    counts = occurrences.groupBy("label", "word").agg(F.count(F.lit(1)).alias("n"))
    vocab = counts.select("word").distinct()
    v = vocab.agg(F.count(F.lit(1))).scalar()
    label_totals = counts.groupBy("label").agg(F.sum("n").alias("n_c"))
    dense = vocab.select("word", F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"))
    words = (
        dense.join(counts, ["label", "word"], "left")
        .join(F.broadcast(label_totals), "label", "left")
        .select(
            "label",
            "word",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            F.log((F.coalesce("n", F.lit(0)) + 1) / (F.coalesce("n_c", F.lit(0)) + v)).alias("log_prob"),
        )
    )
    n_rows = rows.agg(F.count(F.lit(1))).scalar()
    priors = rows.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n")).select(
        "label", F.lit(None).cast("string").alias("word"), "n", F.log(F.col("n") / n_rows).alias("log_prob")
    )
    return words.unionByName(priors)


def predict(params: DataFrame, rows: DataFrame, text: str = "comment_text") -> DataFrame:
    """``rows`` plus ``label`` (highest score, ties to the smaller label) and ``score``."""
    labels = _labels(params, "label")
    priors = params.where(F.col("word").isNull())
    wide = params.where(F.col("word").isNotNull()).groupBy("word").pivot("label", labels).agg(F.first("log_prob"))
    lp = [f"_lp{i}" for i in range(len(labels))]
    wide = wide.select("word", *[F.col(f"`{x}`").alias(c) for x, c in zip(labels, lp)])
    vocab_size = wide.count()
    model = F.broadcast(wide) if vocab_size <= MAX_BROADCAST_VOCABULARY else wide

    ids = cut_lineage(rows.withColumn("_rid", F.monotonically_increasing_id()))
    sums = ids.select("_rid", F.explode(word_tokens(text)).alias("word")).join(model, "word").groupBy("_rid").agg(*[F.sum(c).alias(c) for c in lp])
    scored = ids.join(sums, "_rid", "left")
    scores = [
        priors.where(F.col("label") == x).agg(F.first("log_prob")).scalar() + F.coalesce(F.col(c), F.lit(0.0))
        for x, c in zip(labels, lp)
    ]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    choice = F.lit(None).cast("string")
    for x, s in reversed(list(zip(labels, scores))):
        choice = F.when(s == best, F.lit(x)).otherwise(choice)
    return scored.select(*rows.columns, choice.alias("label"), best.alias("score"))
