"""Keyed result tables maintained by streaming micro-batches.

Each micro-batch is merged into the table by key with an associative,
order-independent combine (newest fetch wins, earliest sighting wins, sums
add up), so late rows and any arrival order give the same final table.

Keys are dealt to buckets by their hash, and a merge rewrites only the buckets
that the batch touches.  The commit marker ``{path}/_commits/{batch_id}`` names
the batch that last wrote each bucket; readers follow the newest marker.  A
batch that Structured Streaming replays after a restart finds its marker and is
skipped, so nothing is counted twice; a batch interrupted before its marker
simply rewrites its own files.  The source offsets live in the query's
checkpoint folder, so nothing is skipped either.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.session import cut_lineage

# Buckets of a new table.  More make a merge cheaper where batches touch few keys.
BUCKETS = 16


class SnapshotTable:
    """A keyed table merged batch by batch, readable at its last committed batch."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets
        # Bucket folders written here, and those that the last merge replaced.
        self.written: set[str] = set()
        self.replaced: set[str] = set()

    def _fs(self, name: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def committed(self) -> list[int]:
        fs, commits = self._fs("_commits")
        names = [s.getPath().getName() for s in fs.listStatus(commits)] if fs.exists(commits) else []
        return sorted(int(n) for n in names if n.isdigit())

    def _state(self) -> dict:
        """Number of buckets, and the folder of each bucket that has rows."""
        done = self.committed()
        if not done:
            return {"buckets": self.buckets, "folders": {}}
        fs, marker = self._fs(f"_commits/{done[-1]}")
        stream = fs.open(marker)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _rows(self, folders: list[str]) -> DataFrame | None:
        return self.spark.read.parquet(*[f"{self.path}/{f}" for f in sorted(folders)]) if folders else None

    def read(self) -> DataFrame | None:
        return self._rows(list(self._state()["folders"].values()))

    def merge(self, batch: DataFrame, batch_id: int, keys: list[str], combine: Callable[[DataFrame], DataFrame]) -> bool:
        """Merge ``batch`` as micro-batch ``batch_id``; False when already merged.

        ``combine`` receives the union of the touched buckets and the batch
        (same columns) and returns one row per key.  Buckets that a merge
        replaces stay for readers until the next one; then those that this run
        wrote itself are removed.
        """
        if batch_id in self.committed():
            return False
        state = self._state()
        bucket = F.pmod(F.xxhash64(*keys), F.lit(state["buckets"])).cast("int")
        batch = cut_lineage(batch)
        touched = [str(r[0]) for r in batch.select(bucket).distinct().collect()]
        current = self._rows([state["folders"][b] for b in touched if b in state["folders"]])
        if touched:
            rows = combine(batch if current is None else current.unionByName(batch)).withColumn("_bucket", bucket)
            rows.repartition(len(touched), "_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.path}/v={batch_id:012d}")
        folders = {b: f"v={batch_id:012d}/_bucket={b}" for b in touched}
        old = {state["folders"][b] for b in touched if b in state["folders"]} & self.written
        self.commit(batch_id, state | {"folders": state["folders"] | folders})
        self.written |= set(folders.values())
        for folder in self.replaced:
            fs, p = self._fs(folder)
            fs.delete(p, True)
        self.written -= self.replaced
        self.replaced = old
        return True

    def commit(self, batch_id: int, state: dict | None = None) -> None:
        """Record ``batch_id`` as committed (written last, after the batch's data)."""
        state = state or self._state()
        fs, part = self._fs(f"_commits/.{batch_id}")
        stream = fs.create(part, True)
        stream.write(bytearray(json.dumps(state).encode()))
        stream.close()
        fs.rename(part, self._fs(f"_commits/{batch_id}")[1])


def keep_max(keys: list[str], order: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Combine: per key, the row with the greatest ``order`` columns."""

    def combine(rows: DataFrame) -> DataFrame:
        best = rows.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias("_b"))
        return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in order + values])

    return combine


def aggregate(keys: list[str], aggs: list[Column]) -> Callable[[DataFrame], DataFrame]:
    """Combine: per key, the given aggregates (which must be associative)."""

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*aggs)

    return combine


def run_available(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    """Process everything available now through ``handle`` and stop.

    The checkpoint records source offsets and commits, so running again
    later resumes after the last committed batch.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
