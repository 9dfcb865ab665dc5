"""Mix the sources of a corpus to target weights.

A source's natural share of all tokens is raised to an exponent between 0 and
1 and normalised again: 1 keeps the natural mix and 0 gives every source the
same weight.  The weights are then realised as whole documents under a token
budget.  Only built-in functions are used, and no step gathers the documents
of one source.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from newslens.llm.expressions import NOT_SPACE
from newslens.session import cut_lineage

#: Parts into which a source's order is cut while the last document within budget is sought.
CUTS = 4096
#: Sources whose plan is sent to every task; with more, documents are shuffled to it by source.
MAX_BROADCAST_SOURCES = 100_000
#: Exponents tried in one pass over the source totals, and passes.
TRIED, PASSES = 64, 3


def fit_exponent(totals: DataFrame, budget: float, min_entropy: float, max_repeats: float) -> float:
    """The exponent closest to the natural mix whose weights are even enough and repeat no source too often.

    ``totals`` has ``(source, tokens)``, each above 0.  Evenness is the
    weights' entropy as a share of the largest possible one; repeats are the
    times that the budget reads the smallest source.  A smaller exponent makes
    weights more even and repeats more, so the limit on repeats wins where both
    can't hold.  Each pass tries many exponents in one aggregation and narrows
    the bracket to one step between them.
    """
    n, whole, least = totals.agg(F.count(F.lit(1)), F.sum("tokens"), F.min("tokens")).first()
    if n < 2:
        return 1.0
    share = F.col("tokens") / F.lit(float(whole))

    def turn(holds: Callable[[float, float, float], bool]) -> tuple[float, float]:
        """Bracket of the exponent up to which ``holds`` is true."""
        low, high = 0.0, 1.0
        for _ in range(PASSES):
            exponents = [low + (high - low) * i / TRIED for i in range(TRIED + 1)]
            power = F.pow(share, F.col("a"))
            sums = (
                totals.select("tokens", F.explode(F.array(*map(F.lit, exponents))).alias("a"))
                .groupBy("a")
                .agg(F.sum(power).alias("z"), F.sum(power * F.ln(share)).alias("l"))
                .orderBy("a")
                .collect()
            )
            true = [i for i, r in enumerate(sums) if holds(r["a"], r["z"], r["l"])]
            if not true:
                return low, low
            if true[-1] == TRIED:
                return high, high
            low, high = exponents[true[-1]], exponents[true[-1] + 1]
        return low, high

    even, _ = turn(lambda a, z, l: math.log(z) - a * l / z >= min_entropy * math.log(n))
    _, rare = turn(lambda a, z, l: (least / whole) ** a / z * budget > max_repeats * least)
    return max(even, rare)


def mix_sources(
    docs: DataFrame,
    min_entropy: float = 0.95,
    max_repeats: float = 4.0,
    epochs: float = 1.0,
    blocks: int = 256,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The documents of a training run, each as often as it is read.

    The budget is ``epochs`` times the words of all documents.  A source's
    share of it is read as whole passes over the source in a random order fixed
    by ``seed``, and a last pass that ends with the document that meets the
    share.  Returns all columns of ``docs`` and ``mix_copy`` (the pass, from
    1), ``mix_block`` (from 0) and ``mix_order`` (order inside a block); these
    replace columns of the same name.  Every block spans an equal part of each
    source's order, so each has the target weights and copies stand far apart.

    A null source is a source like any other.  Texts without words cost no
    budget and are read once; so are sources without a word.  Rows that repeat
    an id and text share a place in the order and are read alike.
    """
    names = [c for c in docs.columns if c not in ("mix_copy", "mix_block", "mix_order")]
    draw = lambda *more: F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column, *more), 11) / F.lit(float(1 << 53))
    place = draw(F.length(text_column))
    words = F.regexp_count(F.coalesce(text_column, F.lit("")), F.lit(NOT_SPACE + "+"))
    rows = cut_lineage(docs.select(F.col(source_column).alias("source"), words.cast("long").alias("tokens"), place.alias("place")).where("tokens > 0"))
    totals = cut_lineage(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    budget = epochs * (totals.agg(F.sum("tokens")).first()[0] or 0)
    exponent = fit_exponent(totals, budget, min_entropy, max_repeats)
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    whole = totals.agg(F.sum(power)).first()[0] or 1.0
    passes = power / F.lit(whole) * F.lit(budget) / F.col("tokens")
    shares = totals.select("source", passes.alias("passes"), F.floor(passes).alias("full"), ((passes - F.floor(passes)) * F.col("tokens")).alias("rest"))

    # Where each last pass ends: first the part of the order, then the document in it.
    before = W.partitionBy("source").rowsBetween(W.unboundedPreceding, -1)
    part = F.floor(F.col("place") * CUTS)
    parts = rows.groupBy("source", part.alias("part")).agg(F.sum("tokens").alias("tokens"))
    parts = parts.withColumn("before", F.coalesce(F.sum("tokens").over(before.orderBy("part")), F.lit(0)))
    last = _same_source(parts, shares).where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("tokens") >= F.col("rest")))
    last = last.select("source", "part", (F.col("rest") - F.col("before")).alias("left"))
    inside = _same_source(rows.withColumn("part", part), last.withColumnRenamed("part", "_part")).where("part = _part")
    inside = inside.groupBy("source", "place", "left").agg(F.sum("tokens").alias("tokens"))
    inside = inside.withColumn("before", F.coalesce(F.sum("tokens").over(before.orderBy("place")), F.lit(0)))
    ends = inside.where(F.col("before") < F.col("left")).groupBy("source").agg(F.max("place").alias("end"))
    plan = _same_source(shares, ends, "left").select(F.col("source").alias("_source"), "passes", "full", F.coalesce("end", F.lit(-1.0)).alias("end"))

    copies = F.when(words == 0, 1).otherwise(F.coalesce(F.col("_full") + (place <= F.col("_end")).cast("int"), F.lit(1))).cast("int")
    plan = plan.select("_source", F.col("passes").alias("_passes"), F.col("full").alias("_full"), F.col("end").alias("_end"))
    plan = cut_lineage(plan)
    if plan.count() <= MAX_BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    read = docs.select(*names).join(plan, docs[source_column].eqNullSafe(plan["_source"]), "left")
    read = read.withColumn("mix_copy", F.explode(F.sequence(F.lit(0), copies))).where("mix_copy > 0")
    along = (F.col("mix_copy") - 1 + place) / F.greatest(F.coalesce("_passes", F.lit(1.0)), F.col("mix_copy") - 1 + place + 1e-9)
    return read.withColumn("mix_block", F.least(F.floor(along * blocks), F.lit(blocks - 1)).cast("int")).select(
        *names, "mix_copy", "mix_block", draw(F.col("mix_copy"), F.lit("order")).alias("mix_order")
    )


def _same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, null matching null."""
    right = right.withColumnRenamed("source", "_s")
    both = [c for c in right.columns if c in left.columns]
    return left.drop(*both).join(right, left["source"].eqNullSafe(right["_s"]), how).drop("_s")
