"""Near-duplicate vectors by an inverted multi-index.

Each half of the vectors has a codebook of its own, and a pair of codes is a
cell, so a few centres give a fine grid.  Every vector is stored in its nearest
cell and visits cells in order of their distance, until the distance at which
vectors of just the least similarity have been met as often as asked for.
What a vector meets in a cell is compared exactly.

A group of copies with a large share of all rows would fill one cell.  Such
groups show in the sample that the codebooks are fitted on.  Vectors within
half the largest angle of a group's centre are all similar to each other, so
they are counted instead of compared, and only vectors around them visit them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.tokens import mixed
from newslens.operators.components import link_components
from newslens.session import cut_lineage, ship_library

#: Vectors that a cell holds on average, and that are stored and compared in one task at most.
CELL, STORED, ASKING = 512, 4096, 16_384
#: Vectors that the codebooks are fitted on at most; the largest codebook has a 32nd of them as centres.
FIT_VECTORS = 1 << 16
#: Share of a sample whose near copies make a group that is counted, and vectors of that sample.
GROUP_SHARE, GROUP_SAMPLE = 0.005, 4096
#: Share of the vectors at the least similarity that a search meets.
RECALL = 0.995
_BATCH = 1024


def nearest_cells(first: np.ndarray, second: np.ndarray, stop: float) -> Iterator[tuple[int, int]]:
    """Cells ``(i, j)`` by ascending ``first[i] + second[j]``, as long as that is ``stop`` or less."""
    a, b = (np.flatnonzero(x <= stop) for x in (first, second))
    a, b = a[np.argsort(first[a])], b[np.argsort(second[b])]
    x, y, a, b = first[a].tolist(), second[b].tolist(), a.tolist(), b.tolist()
    queue = [(x[0] + y[0], 0, 0)] if x and y else []
    while queue and queue[0][0] <= stop:
        _, i, j = heappop(queue)
        yield a[i], b[j]
        if j + 1 < len(b):
            heappush(queue, (x[i] + y[j + 1], i, j + 1))
        if not j and i + 1 < len(a):
            heappush(queue, (x[i + 1] + y[0], i + 1, 0))


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances to all centres, less that to the nearest."""
    far = (centres**2).sum(1) - 2 * points @ centres.T
    return far - far.min(1, keepdims=True)


def _codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Centres of a k-means clustering."""
    centres = points[np.linspace(0, len(points) - 1, size).astype(int)]
    for _ in range(rounds):
        code = np.concatenate([_distances(points[i : i + _BATCH], centres).argmin(1) for i in range(0, len(points), _BATCH)])
        order = np.argsort(code, kind="stable")
        used, at = np.unique(code[order], return_index=True)
        centres[used] = np.add.reduceat(points[order], at) / np.diff(np.append(at, len(order)))[:, None]
    return centres


@dataclass
class Grid:
    """The codebooks of both halves, the distance at which a search stops, and the centres of large groups."""

    codebooks: tuple[np.ndarray, np.ndarray]
    stop: float
    groups: np.ndarray
    angle: float

    def extra(self, units: np.ndarray) -> list[np.ndarray]:
        half = self.codebooks[0].shape[1]
        return [_distances(x, c) for x, c in zip((units[:, :half], units[:, half:]), self.codebooks)]

    def place(self, units: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        """Cell of each vector, and the cells that it visits; the cells of large groups are below 0."""
        extra, width = self.extra(units), len(self.codebooks[1])
        home = extra[0].argmin(1) * width + extra[1].argmin(1)
        visits = [[i * width + j for i, j in nearest_cells(a, b, self.stop)] for a, b in zip(*extra)]
        if len(self.groups):
            angles = np.arccos(np.clip(units @ self.groups.T, -1, 1))
            own = angles.argmin(1)
            inside = angles.min(1) <= self.angle / 2 - 1e-6
            home = np.where(inside, -1 - own, home)
            around = angles <= 1.5 * self.angle + 1e-6
            around[inside, own[inside]] = False
            for v, g in zip(*np.nonzero(around)):
                visits[v].append(-1 - int(g))
        return home, visits


def fit_grid(sample: np.ndarray, total: int, least: float, recall: float = RECALL) -> Grid:
    """A grid for ``total`` vectors of unit length that are like those of ``sample``.

    The stop distance is taken from made neighbours: vectors at exactly the
    similarity ``least`` from those of the sample, in random directions.
    """
    half, random, angle = sample.shape[1] // 2, np.random.default_rng(7), float(np.arccos(least))
    size = int(max(1, min(np.sqrt(total / CELL), len(sample) / 32)))
    codebooks = (_codebook(sample[:, :half], size), _codebook(sample[:, half:], size))
    few = sample[:GROUP_SAMPLE]
    close, left, groups = few @ few.T >= np.cos(angle / 2), np.ones(len(few), bool), []
    fewest = max(3, GROUP_SHARE * len(few))
    while left.any() and (n := (close & left).sum(1)).max() >= fewest:
        members = close[n.argmax()] & left
        centre = few[members].mean(0)
        groups.append(centre / np.linalg.norm(centre))
        left &= ~members
    grid = Grid(codebooks, 0.0, np.array(groups).reshape(-1, sample.shape[1]), angle)
    away = random.normal(size=few.shape)
    away -= (away * few).sum(1, keepdims=True) * few
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    there = grid.extra(least * few + np.sqrt(1 - least**2) * away)
    steps = sum(np.take_along_axis(x, y.argmin(1)[:, None], 1)[:, 0] for x, y in zip(grid.extra(few), there))
    grid.stop = float(np.quantile(steps, recall)) + 1e-9 if len(few) else 0.0
    return grid


def _components(met: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column with a match, the first column that matches join it with."""
    column = np.arange(met.shape[1], dtype=np.int32)
    none = np.int32(met.shape[1])
    while True:
        row = np.where(met, column, none).min(1)
        lower = np.minimum(np.where(met, row[:, None], none).min(0), column)
        if (lower == column).all():
            return row, column
        column = lower


def group_vectors(vectors: DataFrame, least: float = 0.95, recall: float = RECALL, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(id, n_links, component_id, kept)``: vectors whose cosine is ``least`` or more are linked.

    ``n_links`` counts the other vectors that a vector is linked with,
    ``component_id`` is the smallest id that links reach, and ``kept`` marks
    that vector.  No link is below ``least``; of those just at it, the search
    meets the share ``recall``, and more of closer ones.  Vectors that are
    null, without length or hold a null or non-finite component are linked
    with nothing, shorter ones count as followed by zeros.  Of rows that
    repeat an id the smallest vector counts; rows with a null id are left out.

    A cell with many vectors, or with many visitors, is cut into parts that
    meet in tasks of their own.  Tasks return counts and a star for each
    group, never the pairs.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = cut_lineage(vectors.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).cast("long").alias("id")).agg(F.min(vector_column).alias("v")))
    usable = rows.where(F.col("v").isNotNull() & ~F.exists("v", bad) & F.exists("v", lambda x: x != 0))
    total, width = usable.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    kind = np.float32 if "float" in rows.schema["v"].simpleString() else np.float64

    def units(x: np.ndarray) -> np.ndarray:
        x = x.astype(np.float64)
        x /= np.abs(x).max(1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def matrix(lists: pa.ListArray) -> np.ndarray:
        sizes = np.asarray(pc.list_value_length(lists)).astype(np.int64)
        out = np.zeros((len(sizes), width), kind)
        out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.asarray(lists.flatten())
        return out

    sample = usable.orderBy(F.xxhash64("id")).limit(FIT_VECTORS).select("v").toArrow() if total else None
    if not total:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    grid = fit_grid(units(matrix(sample.column("v").combine_chunks())), total, least, recall)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, visits = grid.place(units(matrix(batch.column("v"))))
            cells, at = np.unique(np.concatenate([home, np.array([c for v in visits for c in v], np.int64)]), return_inverse=True)
            stored = np.bincount(at[: len(home)], minlength=len(cells))
            yield pa.record_batch([pa.array(cells), pa.array(stored), pa.array(np.bincount(at, minlength=len(cells)) - stored)], ["cell", "stored", "asking"])

    sizes = usable.mapInArrow(count, "cell long, stored long, asking long").groupBy("cell").agg(F.sum("stored").alias("stored"), F.sum("asking").alias("asking"))
    # A cell above a limit holds that many rows, so this list has a row for a few thousand vectors at most.
    large = sizes.where((F.col("stored") > STORED) | (F.col("asking") > ASKING)).collect()
    parts = spark.sparkContext.broadcast({r["cell"]: (-(-r["stored"] // STORED) or 1, -(-r["asking"] // ASKING) or 1) for r in large})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each vector to its cell as stored, and to those that it visits as asking."""
        for whole in batches:
            for start in range(0, whole.num_rows, _BATCH):
                batch = whole.slice(start, _BATCH)
                x = matrix(batch.column("v"))
                home, visits = grid.place(units(x))
                draw = mixed(np.asarray(batch.column("id")).astype(np.uint64)).tolist()
                out = []
                for i, (cell, seen) in enumerate(zip(home.tolist(), visits)):
                    stored, asking = parts.value.get(cell, (1, 1))
                    out += [(cell, draw[i] % stored * asking + k, False, i) for k in range(asking)]
                    for c in seen:
                        stored, asking = parts.value.get(c, (1, 1))
                        out += [(c, k * asking + draw[i] % asking, True, i) for k in range(stored)]
                cell, part, asks, at = map(np.array, zip(*out))
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(x.itemsize * width), len(x), [None, pa.py_buffer(x)]).cast(pa.binary())
                yield pa.record_batch([pa.array(cell), pa.array(part), pa.array(asks), batch.column("id").take(pa.array(at)), packed.take(pa.array(at))], ["cell", "part", "asks", "id", "v"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``(a, b, n)``: vector ``a`` found ``n`` others and belongs to the group of ``b``."""
        last, ids, stored = None, [], []
        for batch in batches:
            keys = np.column_stack([np.asarray(batch.column(c)).astype(np.int64) for c in ("cell", "part", "asks")])
            edges = np.flatnonzero((np.diff(keys, axis=0) != 0).any(1)) + 1
            for start, end in zip([0, *edges], [*edges, len(keys)]):
                place, asks = tuple(keys[start, :2]), keys[start, 2]
                if place != last:
                    last, ids, stored = place, [], []
                own = np.asarray(batch.column("id").slice(start, end - start))
                x = units(np.frombuffer(b"".join(batch.column("v").slice(start, end - start).to_pylist()), kind).reshape(-1, width))
                if not asks:
                    ids.append(own)
                    stored.append(x)
                    continue
                if not ids:
                    continue
                ids, stored = [np.concatenate(ids)], [np.concatenate(stored)]
                for i in range(0, len(x), _BATCH):
                    met = x[i : i + _BATCH] @ stored[0].T >= least
                    met &= own[i : i + _BATCH, None] != ids[0]
                    found, n = np.flatnonzero(met.any(1)), met.sum(1)
                    if len(found):
                        there = np.flatnonzero(met.any(0))
                        row, column = _components(met[np.ix_(found, there)])
                        a = np.concatenate([own[i + found], ids[0][there]])
                        b = ids[0][there][np.concatenate([row, column])]
                        yield pa.record_batch([pa.array(a), pa.array(b), pa.array(np.concatenate([n[found], np.zeros(len(there), np.int64)]))], ["a", "b", "n"])

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, _ = grid.place(units(matrix(batch.column("v"))))
            inside = pa.array(home < 0)
            yield pa.record_batch([batch.column("id").filter(inside), pa.array(home[home < 0])], ["a", "cell"])

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = usable.mapInArrow(deal, "cell long, part long, asks boolean, id long, v binary")
    found = dealt.repartition(partitions, "cell", "part").sortWithinPartitions("cell", "part", "asks").mapInArrow(meet, "a long, b long, n long")
    if len(grid.groups):
        inside = usable.mapInArrow(members, "a long, cell long")
        groups = inside.groupBy("cell").agg(F.min("a").alias("b"), (F.count(F.lit(1)) - 1).alias("n"))
        found = found.unionByName(inside.join(F.broadcast(groups), "cell").select("a", "b", "n"))
    found = cut_lineage(found)
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    joined = link_components(found.select("a", "b")).withColumnRenamed("node", "id")
    component = F.coalesce("component", "id")
    return rows.select("id").join(links, "id", "left").join(joined, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
