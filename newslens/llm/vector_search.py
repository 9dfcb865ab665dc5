"""Exact search for the vectors with the largest inner products.

Vectors are handled in blocks, longest first, so good results come early.  All
vectors are turned by one rotation that gathers most of their length in the
first components.  A product is then summed in steps: once the part that is
left can't lift a candidate into the results any more (Cauchy-Schwarz over the
remaining lengths), it is dropped.  What remains is scored exactly, in whole
numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from newslens.session import cut_lineage, ship_library

#: Vectors in a block of candidates and in a block of queries.
BLOCK, QUERY_BLOCK = 4096, 1024
#: Vectors that the rotation is fitted on.
FIT_VECTORS = 4096
#: Candidates taken from a block at a time, and shares of the components summed in steps.
_STEP, _PARTS = 512, (0.25, 0.5)


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or null if one is null or not finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(vector.isNotNull() & ~F.exists(vector, bad), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    """The vectors as rows, with zeros after the shorter ones."""
    lists = batch.column(column)
    sizes = np.asarray(pc.list_value_length(lists)).astype(np.int64)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.asarray(lists.flatten())
    return out


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of the block for each query: query number, row id and score.

    ``rows`` come longest first.  Ties go to the smaller id; a query never
    finds a row of its own id.
    """
    turned_q, turned = queries @ rotation, rows @ rotation
    width = rows.shape[1]
    cuts = sorted({max(1, int(width * p)) for p in _PARTS} - {width}) if width else []
    left_q = [np.sqrt((turned_q[:, c:] ** 2).sum(1)) for c in cuts]
    left = [np.sqrt((turned[:, c:] ** 2).sum(1)) for c in cuts]
    length_q, length = np.sqrt((queries**2).sum(1)), np.sqrt((rows**2).sum(1))
    best = np.full((len(queries), k), -np.inf)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for at in range(0, len(rows), _STEP):
        part = slice(at, at + _STEP)
        # Room for the rounding of the turned vectors; the last check is exact.
        least = best[:, -1] - 1e-6 * (1 + length_q * length[at])
        live = np.flatnonzero(length_q * length[at] >= least)
        if not len(live):
            continue
        keep = np.ones((len(live), len(ids[part])), bool)
        partial, done = np.zeros(keep.shape), 0
        for c, lq, l in zip(cuts, left_q, left):
            partial += turned_q[live, done:c] @ turned[part, done:c].T
            done = c
            keep &= partial + lq[live, None] * l[None, part] >= least[live, None]
            if not keep.any():
                break
        columns = np.flatnonzero(keep.any(0))
        if not len(columns):
            continue
        scores = queries[live] @ rows[part][columns].T
        scores[query_ids[live, None] == ids[part][columns][None]] = -np.inf
        merged = np.concatenate([best[live], scores], axis=1)
        best[live] = -np.sort(np.partition(-merged, k - 1, axis=1)[:, :k], axis=1)
        i, j = np.nonzero((scores >= best[live, -1:]) & (scores > -np.inf))
        found.append((live[i], ids[part][columns][j], scores[i, j]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    q, row, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((row, -score, q))
    q, row, score = q[order], row[order], score[order]
    first = np.concatenate(([True], q[1:] != q[:-1]))
    rank = np.arange(len(q)) - np.maximum.accumulate(np.where(first, np.arange(len(q)), 0))
    return q[rank < k], row[rank < k], score[rank < k]


def top_products(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: for each row marked by ``queries``, its ``k`` largest inner products.

    Components count as ``floor(scale * x)`` and scores are exact while they
    stay below 2^53.  Candidates are all rows but those of the query's id;
    ties go to the smaller id, and a query with fewer candidates returns all.
    Rows with a null id, a null vector or a null or non-finite component take
    no part.  Shorter vectors count as followed by zeros.  Of rows that repeat
    an id and vector, one takes part.

    Query blocks meet every block of candidates in a task of their own; only
    block numbers are paired on the way.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    numbers = whole_numbers(F.col(vector_column), scale)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), numbers.alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where("id is not null and v is not null").distinct()
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    rows = cut_lineage(rows.withColumn("length", length))
    n, width, asked = rows.agg(F.count(F.lit(1)), F.max(F.size("v")), F.count_if("asks")).first()
    width = width or 0
    sample = [r[0] for r in rows.orderBy(F.xxhash64("id")).limit(FIT_VECTORS).select("v").collect()]
    fit = np.zeros((len(sample) + 1, width))
    for i, v in enumerate(sample):
        fit[i, : len(v)] = v
    rotation = np.linalg.svd(fit.T @ fit)[0] if width else np.zeros((0, 0))

    # Ranges of similar length, cut further by id so that equal lengths don't gather in one block.
    blocks = max(1, -(-n // BLOCK))
    ordered = rows.repartitionByRange(blocks, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    candidates = ordered.select("id", "v")
    groups = max(1, -(-asked // QUERY_BLOCK))
    asking = rows.where("asks").select(F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"), "id", "v")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A partition's vectors as blocks, in order."""
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                yield pa.record_batch([pa.array([np.asarray(part.column("id")).tobytes()]), pa.array([_matrix(part, "v", width).tobytes()])], ["ids", "rows"])

    def pack_group(table: pa.Table) -> pa.Table:
        batch = table.combine_chunks().to_batches()[0]
        return pa.table({"group": table.column("group")[:1], "ids": [np.asarray(batch.column("id")).tobytes()], "rows": [_matrix(batch, "v", width).tobytes()]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q, ids, block in zip(*(c.to_pylist() for c in batch.columns)):
                q_ids, ids = np.frombuffer(q_ids, np.int64), np.frombuffer(ids, np.int64)
                shape = lambda x, n: np.frombuffer(x).reshape(n, width)
                i, row, score = search_block(shape(q, len(q_ids)), q_ids, shape(block, len(ids)), ids, rotation, k)
                yield pa.record_batch([pa.array(q_ids[i]), pa.array(row), pa.array(score.astype(np.int64))], ["query_id", "id", "score"])

    packed = candidates.mapInArrow(pack, "ids binary, rows binary").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    questions = asking.groupBy("group").applyInArrow(pack_group, "group int, ids binary, rows binary").select("group", F.col("ids").alias("q_ids"), F.col("rows").alias("q"))
    found = packed.join(questions, "group").select("q_ids", "q", "ids", "rows").mapInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
