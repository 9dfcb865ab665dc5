"""CSV, JSON and text files that round-trip exactly.

CSV is written with doubled quotes as the escape, no whitespace trimming and
microsecond timestamps, and read back with a declared schema and
``multiLine`` so quoted newlines stay inside their field.  Empty text is
written as ``""`` and null as nothing, so both survive the trip.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, header: bool = True, partition_by=None, sep: str = ",") -> None:
    """Write ``df`` as a CSV folder, replacing earlier output."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS).option("header", str(header).lower()).option("sep", sep)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


# The reader maps a field equal to ``nullValue`` to null.  By default that is
# the empty string, which would also turn a quoted empty field ("") into null;
# a sentinel no exported value holds keeps "" as empty text, while a field
# with nothing between the delimiters still reads as null.
READ_NULL_SENTINEL = "\u0000\u0000newslens-null\u0000\u0000"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None,
    header: bool = True,
    sep: str = ",",
    infer: bool = False,
) -> DataFrame:
    """Read a CSV folder or file with a declared schema.

    ``sep`` sets the delimiter (``"\t"`` for keyword count files).  Without a
    schema every column is text, unless ``infer`` asks Spark to infer types,
    which costs an extra pass over the data.
    """
    reader = (
        spark.read.options(**CSV_OPTIONS)
        .option("nullValue", READ_NULL_SENTINEL)
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _publish_single(staged: DataFrame, path: str, write: Callable[[DataFrame, str], None]) -> None:
    """Write ``staged`` as one file and move it to ``path``, in place of an earlier one.

    The file is written to a new folder beside ``path`` first, which is removed
    afterwards; readers see the old file or the new one, never a part.
    """
    folder = f"{path}.{uuid.uuid4().hex}"
    write(staged, folder)
    fs, target, jvm = _fs(staged.sparkSession, path)
    parts = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder)) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    options = staged.sparkSession.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(target).toUri(), staged.sparkSession.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(parts[0]), fs.makeQualified(target), options)
    fs.delete(jvm.org.apache.hadoop.fs.Path(folder), True)


def write_single_csv(df: DataFrame, path: str, order, header: bool = True) -> None:
    """Write a report-sized ``df`` as exactly one CSV file at ``path``, replacing an earlier report.

    The rows go through one partition, sorted.  Only for bounded results such
    as top-k reports.
    """
    _publish_single(df.repartition(1).sortWithinPartitions(*order), path, lambda rows, folder: write_csv(rows, folder, header))


def write_single_text(df: DataFrame, path: str, order) -> None:
    """Write the ``value`` column of ``df`` as exactly one text file at ``path``, replacing an earlier one."""
    _publish_single(df.repartition(1).sortWithinPartitions(*order).select("value"), path, lambda rows, folder: rows.write.text(folder))


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines with Unicode unescaped and microsecond timestamps."""
    df.write.mode("overwrite").option("timestampNTZFormat", TIMESTAMP_FORMAT).option(
        "timestampFormat", TIMESTAMP_FORMAT
    ).option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines written by :func:`write_json` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .json(path)
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of the text files under ``path`` with 1-based line numbers.

    Lines split on ``\\n`` only.  Several files count as one text, in order of
    their names, however a writer cut it.  Files are read in parallel splits;
    each line's number is its position within its split plus the number of
    lines in all earlier splits, which a table with one row per split
    provides.  Columns: file, line_no, line.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from newslens.operators.joins import broadcast_if_small
    from newslens.session import cut_lineage

    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    lines = cut_lineage(lines)
    splits = lines.groupBy("file", "_block", "_part").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.orderBy("file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "_block", "_part", "_first", F.sum("_n").over(before).alias("_before"))
    numbered = lines.join(broadcast_if_small(cut_lineage(offsets)), ["file", "_block", "_part"])
    return numbered.select(
        "file",
        (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_mid") - F.col("_first") + 1).alias("line_no"),
        "line",
    )
