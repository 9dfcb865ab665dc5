"""Top-k with a total order.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each partition
keeps its own k best rows and only those k-per-partition rows meet in one task,
so no global sort of the input ever happens.  The rank is numbered over the k
survivors only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.operators.joins import broadcast_if_small
from newslens.session import cut_lineage


def top_k(df: DataFrame, k: int, order, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k in ``rank_col``."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, k: int, keys, order, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered per group.

    Callers aggregate to one row per (group, item) first, so each group holds
    distinct items, not raw rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def gapless_index(df: DataFrame, order, name: str, partition_by=()) -> DataFrame:
    """Number the rows 1..n in ``order`` (per ``partition_by`` group) without
    gathering a group in one task.

    The rows are range-sorted by (group, order); each row gets its
    partition and position; the per-(group, partition) counts - one row per
    partition and group present in it, a table bounded by the partition
    count times the groups - give each partition's offset within its group,
    which is broadcast back.  The sorted rows are checkpointed first so that
    both passes see the same partitioning.
    """
    keys = [F.col(k) if isinstance(k, str) else k for k in partition_by]
    sorted_rows = df.orderBy(*keys, *order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")
    )
    sorted_rows = cut_lineage(sorted_rows)
    group_cols = list(partition_by)
    counts = sorted_rows.groupBy(*group_cols, "_part").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_part", "_first", F.sum("_n").over(earlier).alias("_before"))
    # Without groups there is one row for each partition.
    offsets = broadcast_if_small(cut_lineage(offsets)) if group_cols else F.broadcast(offsets)
    return (
        sorted_rows.join(offsets, [*group_cols, "_part"])
        .withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
        .drop("_part", "_mid", "_first", "_before")
    )
