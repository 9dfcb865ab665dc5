"""Joins whose broadcast side is checked for size first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.session import cut_lineage

# Largest key set shipped to every task as a broadcast hash table.
MAX_BROADCAST_KEYS = 5_000_000


def semi_join_keys(rows: DataFrame, keys: DataFrame, on: str, max_broadcast: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Rows of ``rows`` whose ``on`` value is in ``keys``.

    ``keys`` is materialised once and counted.  Up to ``max_broadcast``
    keys are broadcast, so ``rows`` is filtered while it is scanned and never
    shuffled; a larger key set falls back to a shuffled semi join.
    """
    keys = cut_lineage(keys.select(on).distinct())
    if keys.count() <= max_broadcast:
        return rows.join(F.broadcast(keys), on, "left_semi")
    return rows.join(keys, on, "left_semi")


# Most bytes of a table, written out as text, that are sent to every task.
MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for a broadcast if its rows take ``MAX_BROADCAST_BYTES`` at most.

    Otherwise it is joined by a shuffle, whose skewed keys adaptive execution
    splits.  ``df`` is read for this, so it should be stored already.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= MAX_BROADCAST_BYTES else df
