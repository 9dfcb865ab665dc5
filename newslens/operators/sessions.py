"""Sessions of timed events per key, computed without gathering a key in one task.

A new session starts when the gap to the key's previous event exceeds the
gap.  Spark's ``session_window`` orders each key's events in one task, so a
key holding a third of all events would meet in one place.  Here the events
are range-sorted by (key, time), which splits a hot key's timeline across
partitions; each partition finds its own session starts, the last event of
the key in the previous partition supplies the missing predecessor, and
per-partition counts of session starts give every event its session number.
The helper tables hold one row per (key, partition) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.session import cut_lineage


def number_sessions(events: DataFrame, key: str, ts: str, gap_seconds: int, name: str = "session_no") -> DataFrame:
    """``events`` plus ``name``: the 1-based number of each event's session within its key."""
    rows = cut_lineage(
        events.orderBy(key, ts).select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    )
    in_part = Window.partitionBy("_part", key).orderBy("_mid")
    last_per_part = rows.groupBy(key, "_part").agg(F.max(ts).alias("_last"))
    carry = last_per_part.select(
        key, "_part", F.lag("_last").over(Window.partitionBy(key).orderBy("_part")).alias("_carry")
    )
    flagged = (
        rows.withColumn("_prev", F.lag(ts).over(in_part))
        .join(carry, [key, "_part"])
        .withColumn("_prev", F.coalesce("_prev", "_carry"))
        .withColumn(
            "_new",
            F.when(
                F.col("_prev").isNull()
                | (F.expr(f"timestampdiff(MICROSECOND, _prev, {ts})") > gap_seconds * 1_000_000),
                1,
            ).otherwise(0),
        )
    )
    flagged = cut_lineage(flagged)
    starts = flagged.groupBy(key, "_part").agg(F.sum("_new").alias("_k"))
    before = starts.select(
        key,
        "_part",
        F.sum("_k").over(Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    running = F.sum("_new").over(in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        flagged.join(before, [key, "_part"])
        .withColumn(name, (F.coalesce("_before", F.lit(0)) + running).cast("bigint"))
        .drop("_part", "_mid", "_last", "_carry", "_prev", "_new", "_before")
    )


def sessions(events: DataFrame, key: str, ts: str, gap_seconds: int, value: str) -> DataFrame:
    """One row per session: key, session_start, session_end (last event + gap),
    n_fetches and the largest ``value``."""
    numbered = number_sessions(events, key, ts, gap_seconds)
    return numbered.groupBy(key, "session_no").agg(
        F.min(ts).alias("session_start"),
        F.expr(f"timestampadd(SECOND, {gap_seconds}, max({ts}))").alias("session_end"),
        F.count(F.lit(1)).alias("n_fetches"),
        F.max(value).alias("_max"),
    )
