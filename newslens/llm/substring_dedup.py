"""Remove passages that already stand in an earlier document.

Every document is cut into non-overlapping reference blocks of half a window.
Any repeated window of ``window`` words holds at least one whole block of the
earlier document, wherever the copy starts, so probing the blocks with every
rolling run of that length finds all repeats.  Hits are then extended: every
window around a hit is looked up with the smallest document id that has it,
and neighbouring windows that an earlier document owns join into maximal exact
repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.llm.tokens import found_in, runs_of_equal, sequence_hashes, word_hashes
from newslens.session import ship_library

#: Text in one group of documents, the unit that a task holds at a time.
GROUP_BYTES = 4 << 20
_NONE = np.iinfo(np.int64).max


class _Group:
    """The words of a group of documents, end to end."""

    def __init__(self, table: pa.Table, column: str, key: str):
        docs = table.column("doc").combine_chunks()
        docs = docs.chunk(0) if isinstance(docs, pa.ChunkedArray) else docs
        self.docs = docs
        self.texts = docs.field(column).cast(pa.binary()).to_pylist()
        each = [word_hashes(t) for t in self.texts]
        self.sizes = np.array([len(x) for x in each], np.int64)
        self.hashes = np.concatenate(each) if each else np.empty(0, np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        ids = docs.field(key)
        self.ids = np.asarray(ids.fill_null(_NONE).cast(pa.int64()))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, document and hash of each run of ``length`` words inside one document with an id."""
        last = np.where(self.ids == _NONE, 0, np.maximum(self.sizes - length + 1, 0))
        doc = np.repeat(np.arange(len(last)), last)
        start = np.arange(len(doc)) - np.repeat(np.cumsum(last) - last, last) + self.starts[doc]
        return start, doc, sequence_hashes(self.hashes, length)[start] if len(start) else np.empty(0, np.uint64)


def _packed(buckets: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, list[list[bytes]]]:
    """One row for each bucket: its number and its values as bytes."""
    order = np.argsort(buckets, kind="stable")
    buckets, edges = buckets[order], runs_of_equal(buckets[order])
    values = [v[order] for v in values]
    return buckets[edges[:-1]], [[v[a:b].tobytes() for a, b in zip(edges, edges[1:])] for v in values]


def _unpacked(table: pa.Table, column: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Values of all rows, and the row of each."""
    parts = [np.frombuffer(x, kind) for x in table.column(column).to_pylist()]
    return (np.concatenate(parts) if parts else np.empty(0, kind)), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def remove_repeats(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every word that a window shared with a document of smaller id covers.

    Returns all columns of ``docs``, the text without those words, and
    ``n_words`` and ``n_removed`` (these two replace columns of the same name).
    What is left of a text keeps its own white space.  Windows are judged on
    the input: an earlier document owns its passages even where it loses them
    itself.  Rows that share an id own their passages together and lose none
    to each other.  A row with a null id keeps its whole text and owns
    nothing; null and empty texts stay as they are.

    Documents are dealt to groups of about ``GROUP_BYTES`` by id.  A group
    sends each distinct run once, so a passage in a third of all documents
    costs one value per group, and no task sees all documents that share it.
    """
    spark = docs.sparkSession
    ship_library(spark)
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_groups = max(partitions, size // GROUP_BYTES + 1)
    n_buckets = max(partitions, n_groups // 4)  # of hashes; each group sends a row to each
    block = (window + 1) // 2
    original = docs.drop("n_words", "n_removed")
    grouped = original.select(
        F.pmod(F.xxhash64(id_column), F.lit(n_groups)).cast("int").alias("part"), F.struct("*").alias("doc")
    ).groupBy("part")

    def send_runs(table: pa.Table) -> pa.Table:
        """Each distinct run of a block's length: hit already, part of a block, or neither."""
        start, doc, h = (g := _Group(table, text_column, id_column)).windows(block)
        order = np.argsort(h, kind="stable")
        edges = runs_of_equal(h[order])[:-1]
        state = np.empty(0, np.uint8)
        if len(edges):
            aligned = np.logical_or.reduceat(((start - g.starts[doc]) % block == 0)[order], edges)
            ends = np.append(edges[1:], len(h)) - 1
            state = aligned + (aligned & (doc[order][edges] != doc[order][ends])).astype(np.uint8)
        h = h[order][edges]
        bucket = (h >> np.uint64(32)) % np.uint64(n_buckets)
        out = []
        for kind in range(3):
            at, (low,) = _packed(bucket[state == kind], [h[state == kind].astype(np.uint32)])
            out.append(pa.table({"bucket": pa.array(at, pa.int32()), "part": pa.array([table.column("part")[0].as_py()] * len(at), pa.int32()), "state": pa.array([kind] * len(at), pa.int32()), "runs": pa.array(low, pa.binary())}))
        return pa.concat_tables(out)

    def probe_blocks(table: pa.Table) -> pa.Table:
        """For each group, its runs that equal a block of another document."""
        runs, row = _unpacked(table, "runs", np.uint32)
        state, part = (np.asarray(table.column(c))[row] for c in ("state", "part"))
        order = np.argsort(runs, kind="stable")
        edges = runs_of_equal(runs[order])
        if len(edges) == 1:
            return pa.table({"part": pa.array([], pa.int32()), "bucket": pa.array([], pa.int32()), "hits": pa.array([], pa.binary())})
        most = np.maximum.reduceat(state[order], edges[:-1])
        hit = np.repeat((most == 2) | (most == 1) & (np.diff(edges) > 1), np.diff(edges))
        at, (hits,) = _packed(part[order][hit], [runs[order][hit]])
        bucket = table.column("bucket")[0].as_py()
        return pa.table({"part": pa.array(at, pa.int32()), "bucket": pa.array([bucket] * len(at), pa.int32()), "hits": pa.array(hits, pa.binary())})

    def extend_hits(table: pa.Table, hits: pa.Table) -> pa.Table:
        """Each distinct window around a hit, with the smallest id that has it here."""
        empty = pa.table({"bucket": pa.array([], pa.int32()), "part": pa.array([], pa.int32()), "windows": pa.array([], pa.binary()), "owners": pa.array([], pa.binary())})
        if not table.num_rows or not hits.num_rows:
            return empty
        g = _Group(table, text_column, id_column)
        low, row = _unpacked(hits, "hits", np.uint32)
        known = np.sort(np.asarray(hits.column("bucket")).astype(np.uint64)[row] << np.uint64(32) | low)
        start, _, h = g.windows(block)
        bucket = (h >> np.uint64(32)) % np.uint64(n_buckets)
        count = np.zeros(len(g.hashes) + 1, np.int64)
        count[start[found_in(bucket << np.uint64(32) | h & np.uint64(0xFFFFFFFF), known)] + 1] = 1
        count = np.cumsum(count)
        start, doc, h = g.windows(window)
        near = count[start + window - block + 1] > count[start]
        h, ids = h[near], g.ids[doc[near]]
        if not len(h):
            return empty
        order = np.argsort(h, kind="stable")
        edges = runs_of_equal(h[order])[:-1]
        h, ids = h[order][edges], np.minimum.reduceat(ids[order], edges)
        at, (windows, owners) = _packed((h >> np.uint64(32)) % np.uint64(n_buckets), [h, ids])
        return pa.table({"bucket": pa.array(at, pa.int32()), "part": pa.array([table.column("part")[0].as_py()] * len(at), pa.int32()), "windows": pa.array(windows, pa.binary()), "owners": pa.array(owners, pa.binary())})

    def find_owners(table: pa.Table) -> pa.Table:
        """For each group, its windows that a smaller id elsewhere has."""
        windows, row = _unpacked(table, "windows", np.uint64)
        owners, _ = _unpacked(table, "owners", np.int64)
        part = np.asarray(table.column("part"))[row]
        order = np.argsort(windows, kind="stable")
        edges = runs_of_equal(windows[order])
        first = np.repeat(np.minimum.reduceat(owners[order], edges[:-1]), np.diff(edges))
        lost = first < owners[order]
        at, (out,) = _packed(part[order][lost], [windows[order][lost]])
        return pa.table({"part": pa.array(at, pa.int32()), "lost": pa.array(out, pa.binary())})

    names = original.columns

    def cut(table: pa.Table, lost: pa.Table) -> pa.Table:
        g = _Group(table, text_column, id_column)
        start, doc, h = g.windows(window)
        elsewhere = found_in(h, np.sort(_unpacked(lost, "lost", np.uint64)[0]))
        ids = g.ids[doc]
        order = np.argsort(h, kind="stable")
        edges = runs_of_equal(h[order])
        if len(h):
            least = np.repeat(np.minimum.reduceat(ids[order], edges[:-1]), np.diff(edges))
            elsewhere[order] |= least < ids[order]
        change = np.zeros(len(g.hashes) + 1, np.int64)
        np.add.at(change, start[elsewhere], 1)
        np.add.at(change, start[elsewhere] + window, -1)
        gone = np.cumsum(change)[:-1] > 0
        removed = np.zeros(len(g.sizes), np.int64)
        texts = list(g.texts)
        for i in np.unique(np.repeat(np.arange(len(g.sizes)), g.sizes)[gone]):
            mine = gone[g.starts[i] : g.starts[i] + g.sizes[i]]
            removed[i] = mine.sum()
            texts[i] = _without(texts[i], mine)
        columns = {n: g.docs.field(n) for n in names}
        columns[text_column] = pa.array(texts, pa.binary()).cast(pa.string())
        return pa.table(columns | {"n_words": pa.array(g.sizes), "n_removed": pa.array(removed)})

    by_part = lambda df: df.groupBy("part")
    runs = grouped.applyInArrow(send_runs, "bucket int, part int, state int, runs binary")
    hits = runs.groupBy("bucket").applyInArrow(probe_blocks, "part int, bucket int, hits binary")
    windows = grouped.cogroup(by_part(hits)).applyInArrow(extend_hits, "bucket int, part int, windows binary, owners binary")
    lost = windows.groupBy("bucket").applyInArrow(find_owners, "part int, lost binary")
    fields = [T.StructField(f.name, T.StringType() if f.name == text_column else f.dataType) for f in original.schema.fields]
    schema = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return grouped.cogroup(by_part(lost)).applyInArrow(cut, schema)


def _without(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without the marked words and the white space after them."""
    data = np.frombuffer(text, np.uint8)
    space = (data == 32) | (data >= 9) & (data <= 13)
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    ends = np.append(starts[1:], len(data))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
    kept = [text[starts[a] : ends[b - 1]] for a, b in zip(edges[::2], edges[1::2])]
    return b"".join(kept)
