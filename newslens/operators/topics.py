"""Latent topics of headlines with Spark ML's LDA.

Title tokens are turned into term-count vectors (``CountVectorizer``) and fed
to online variational LDA, which trains in mini-batches over the partitioned
rows.  Topics are described by their highest-weight terms; each article row
gets its topic mixture.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_topics(
    rows: DataFrame,
    tokens: str = "title_tokens",
    k: int = 8,
    max_iter: int = 30,
    seed: int = 11,
    terms_per_topic: int = 10,
):
    """Fit LDA on title token arrays and return ``(topics, mixtures)``.

    ``topics``: (topic, rank, keyword, weight) for the top terms of each topic.
    ``mixtures``: the input rows plus ``topic_mixture`` (array of k weights)
    and ``top_topic``.  Every word of the titles counts.
    """
    cv = CountVectorizer(inputCol=tokens, outputCol="_tf", minDF=1.0, vocabSize=2**31 - 1).fit(rows)
    tf = cv.transform(rows)
    model = LDA(k=k, maxIter=max_iter, seed=seed, featuresCol="_tf", optimizer="online").fit(tf)
    vocab = cv.vocabulary
    described = model.describeTopics(terms_per_topic)
    topics = described.select(
        "topic",
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "t"),
    ).select(
        "topic",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.termIndices").alias("term_index"),
        F.col("t.termWeights").alias("weight"),
    )
    mixtures = model.transform(tf).withColumn("topic_mixture", vector_to_array("topicDistribution")).drop(
        "_tf", "topicDistribution"
    )
    mixtures = mixtures.withColumn("top_topic", F.array_position("topic_mixture", F.array_max("topic_mixture")) - 1)
    # Only the top terms of each topic need their words.
    used = {i for row in described.select("termIndices").collect() for i in row[0]}
    terms = rows.sparkSession.createDataFrame([(i, vocab[i]) for i in sorted(used)], "term_index int, keyword string")
    topics = topics.join(F.broadcast(terms), "term_index").select("topic", "rank", "keyword", "weight")
    return topics, mixtures
