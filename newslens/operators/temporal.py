"""Joins by time: the last row before an event, and events inside an interval.

Both split a key's timeline over tasks, so a key that holds a large share of
all events never meets in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.session import cut_lineage

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def seconds(ts: str) -> Column:
    """Whole seconds of a wall-clock time since 1970, rounded down."""
    return F.floor(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {ts})") / 1_000_000)


def clock_hour(ts: str) -> Column:
    """The start of the clock hour that holds a wall-clock time, whatever the session's time zone."""
    return F.expr(f"timestampadd(HOUR, timestampdiff(HOUR, {_EPOCH}, {ts}), {_EPOCH})")


def asof_join(events: DataFrame, states: DataFrame, on: str, at: str, to: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """``events`` plus ``to``: the last row of ``states`` with the same ``on``, at or before the event's time ``at``.

    ``to`` is a struct of all columns of ``states``, null if there is none.  Of
    states at the same time the one with the greatest ``ties`` counts.

    Events and states are sorted together by key and time, in ranges.  Each
    range finds its own last states.  A key that began in an earlier range
    takes the state from there; only the first key of a range can have done so,
    which makes one row for each range.
    """
    events, states = events.select("*"), states.select("*")
    no_ties = [F.lit(None).cast(states.schema[t].dataType).alias(f"_tie{i}") for i, t in enumerate(ties)]
    own = F.struct(*states.columns)
    both = states.select(F.col(on).alias("_on"), F.col(at).alias("_at"), F.lit(0).alias("_kind"), *[F.col(t).alias(f"_tie{i}") for i, t in enumerate(ties)], own.alias("_state")).unionByName(
        events.select(F.col(on).alias("_on"), F.col(at).alias("_at"), F.lit(1).alias("_kind"), *no_ties, F.struct(*events.columns).alias("_event")), allowMissingColumns=True
    )
    order = ["_on", "_at", "_kind", *[f"_tie{i}" for i in range(len(ties))]]
    rows = both.orderBy(*order).select("_on", "_state", "_event", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
    so_far = Window.partitionBy("_part", "_on").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = cut_lineage(rows.withColumn("_last", F.last("_state", ignorenulls=True).over(so_far)))

    ends = rows.groupBy("_part").agg(F.min(F.struct("_row", "_on")).alias("first"), F.max_by(F.struct("_on", "_last"), "_row").alias("end"))
    earlier = ends.select(F.col("end._on").alias("_on"), F.col("_part").alias("_from"), F.col("end._last").alias("_before")).where("_before is not null")
    carried = (
        ends.select("_part", F.col("first._on").alias("_on")).join(earlier, "_on").where("_from < _part").groupBy("_part", "_on").agg(F.max_by("_before", "_from").alias("_before"))
    )
    found = rows.where("_event is not null").join(F.broadcast(carried), ["_part", "_on"], "left")
    return found.select("_event.*", F.coalesce("_last", "_before").alias(to))


def interval_join(events: DataFrame, intervals: DataFrame, on: str, at: str, start: str, length: int) -> DataFrame:
    """Pairs of events and intervals with the same ``on`` where ``at`` is ``start`` or at most ``length`` seconds later.

    Time is cut into buckets as long as an interval.  An event stands in one
    and an interval in two, so they meet by key and bucket, and the exact times
    are compared there.
    """
    bucket = F.floor(seconds(at) / length)
    first = F.floor(seconds(start) / length)
    cut = intervals.withColumn("_bucket", F.explode(F.array(first, first + 1)))
    met = events.withColumn("_bucket", bucket).join(cut, [on, "_bucket"]).drop("_bucket")
    return met.where(f"{at} >= {start} and timestampdiff(MICROSECOND, {start}, {at}) <= {length}000000")
