"""Read the stored tables of a data folder.

Each table lives at ``{base}/{name}.parquet``.  Tables are read with their
Parquet schema and then projected onto the declared schema, so a job sees the
same column names and types whatever wrote the files, and Catalyst can still
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# Smallest share of a scan (by its estimated size) worth a task of its own.
MIN_SPREAD_BYTES = 256 * 1024


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give per-row work up to one partition per core.

    A small table stored as one file scans into one partition, and its
    Python-side work (page scans, literal parsing) would then run in a single
    task.  When a scan yields fewer partitions than the session's default
    parallelism, its rows are dealt round-robin over as many partitions as
    its estimated size allows (at least ``MIN_SPREAD_BYTES`` each), so a tiny
    dimension table stays whole.  Large inputs already scan into many
    partitions and pass through without a shuffle.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    target = min(target, max(1, size // MIN_SPREAD_BYTES))
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, base: str, name: str, spread_out: bool = True) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared column types."""
    df = spark.read.parquet(table_path(base, name))
    schema = TABLES.get(name)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spread(df) if spread_out else df


def read_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` under ``base`` as a stream of newly arriving files.

    The file source watches a folder; a glob over the table's name lets it
    follow a single-file table as well as a folder of parts.
    """
    path = table_path(base, name)
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(glob)
