"""Near-duplicate documents by a forest of MinHash signatures.

Every document has a label in each of ``TREES`` trees: a row of MinHash values,
so that sorting the labels brings similar documents together.  Neighbours in
this order that share a prefix of ``SHALLOW`` values form a region.  One that is
too large for a task is read a value deeper, and again, until its parts fit; so
sparse regions find distant neighbours and dense ones only close neighbours.  Where too
many documents share even the whole label, as in a large group of copies, they
are dealt to bins by id, and a few of them join all bins and hold the group
together.  Documents of a region are compared on their whole shingle sets, and
each region reports its confirmed links as a star, never as all pairs.

Going far down can part two documents that only each other link.  So the members of
regions that are still too large at ``SURE`` values and are still in different groups are joined once more, on the rarest
shingles of each set: two sets that are similar enough must share one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.tokens import mixed, runs_of_equal, sequence_hashes, slices, word_hashes
from newslens.operators.components import link_components
from newslens.operators.joins import broadcast_if_small, semi_join_keys
from newslens.session import cut_lineage, ship_library

#: Trees, MinHash values in a label, and values that the members of a region share at least.
#: Two documents of similarity 0.8 miss each other in every tree once in 200,000 pairs.
TREES, DEPTH, SHALLOW = 12, 5, 2
#: Shared values up to which the trees are enough: pairs miss each other once in 5,000 there.
#: Documents of regions that are too large at this depth are also joined exactly.
SURE = 3
#: Members and shingles compared in one task; copies in a large group that join all its bins.
BIN_DOCS, BIN_SHINGLES, SHARED_DOCS = 1500, 2_000_000, 64
#: Documents whose shingles are counted to tell rare ones from common ones, and bits of a shingle that are counted.
COUNTED_DOCS, COUNTED_BITS = 4000, 20

_random = np.random.default_rng(20240229)
_N = TREES * DEPTH
_FACTORS = _random.integers(1 << 32, size=(_N, 1), dtype=np.uint32) | np.uint32(1)
_ADDENDS = _random.integers(1 << 32, size=(_N, 1), dtype=np.uint32)
_BATCH = 1 << 14


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Distinct hashes of the runs of ``words`` words, A-Z lower-cased; a shorter text is one run."""
    hashes = word_hashes(text.lower() if text else None)
    if not len(hashes):
        return hashes
    return np.unique(sequence_hashes(hashes, words) if len(hashes) >= words else mixed(sequence_hashes(hashes, len(hashes)) + np.uint64(len(hashes))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_N, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(x), _BATCH):
        np.minimum(least, (x[None, at : at + _BATCH] * _FACTORS + _ADDENDS).min(axis=1), out=least)
    return least


def labels(shingles: np.ndarray) -> list[bytes]:
    """Label of the set in each tree: the tree's number, then its MinHash values, in bytes that sort as the numbers do."""
    values = signature(shingles).reshape(TREES, DEPTH).astype(">u4")
    return [bytes([tree]) + row.tobytes() for tree, row in enumerate(values)]


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """``(id, n_shingles, print, labels)``: set size, digest of the set, and its label in each tree."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, prints, found = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                prints.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                found.append(labels(shingles) if len(shingles) else None)
            yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(found, pa.list_(pa.binary()))], ["id", "n_shingles", "print", "labels"])

    return docs.mapInArrow(sketch, "id long, n_shingles long, print binary, labels array<binary>")


def forest_regions(places: DataFrame) -> DataFrame:
    """Region of each place ``(id, print, n, label)`` that has neighbours: ``(id, print, region, bin, parted)``.

    A region is a prefix of labels, as short as its size allows.  ``bin`` is
    the part of a region that no prefix can divide, or minus their number for
    a document in all of them.  ``parted`` marks documents that had to leave
    neighbours with ``SURE`` or more common values; those that read deeper have
    a further row without a region for it.  Similar documents meet in several
    trees; of undivided regions with the same members only one is returned.
    """
    found = []
    for depth in range(SHALLOW, DEPTH + 1):
        places = places.withColumn("region", F.substring("label", 1, 1 + 4 * depth))
        bins = F.ceil(F.greatest(F.col("members") / BIN_DOCS, F.col("shingles") / BIN_SHINGLES)).cast("int")
        who = F.bit_xor(F.xxhash64("id", "print")).alias("who")
        sizes = places.groupBy("region").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("shingles"), who).where("members > 1").withColumn("bins", bins)
        divided = F.when(F.col("bins") > 1, F.col("region")).alias("divided")
        sizes = cut_lineage(sizes.groupBy("members", "shingles", "bins", "who", divided).agg(F.min("region").alias("region")).drop("who", "divided"))
        large = sizes.where("bins > 1")
        deepest = depth == DEPTH or large.isEmpty()
        by_id = F.xxhash64("id", "region")
        dealt = F.when(F.pmod(by_id, F.col("members")) < SHARED_DOCS, -F.col("bins")).otherwise(F.pmod(F.xxhash64(by_id), F.col("bins")))
        found.append(
            places.join(sizes if deepest else sizes.where("bins = 1"), "region").select(
                "id", "print", "region", F.when(F.col("bins") > 1, dealt).otherwise(0).cast("int").alias("bin"), (F.col("bins") > 1).alias("parted")
            )
        )
        if deepest:
            break
        # Every large region has hundreds of members or very long ones, so there are few.
        places = cut_lineage(places.join(F.broadcast(large.select("region")), "region").drop("region"))
        if depth >= SURE:
            found.append(places.select("id", "print", F.lit(None).cast("binary").alias("region"), F.lit(0).alias("bin"), F.lit(True).alias("parted")))
    return reduce(DataFrame.unionByName, found)


def region_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links ``(i, j)`` that join the members of a region whose sets overlap by ``percent`` or more.

    A member is compared with all earlier ones at once, through the postings
    of its shingles.
    """
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        if 100 * common >= percent * (sizes.sum() - common):
            yield 0, 1
        return
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    edges = runs_of_equal(shingles[order])
    # A member's place in each posting list; the earlier members stand before it.
    rank = np.empty(len(shingles), np.int64)
    rank[order] = np.arange(len(shingles)) - np.repeat(edges[:-1], np.diff(edges))
    first = np.empty(len(shingles), np.int64)
    first[order] = np.repeat(edges[:-1], np.diff(edges))
    posted, stops = owner[order], np.cumsum(sizes)
    root = np.arange(len(sets))
    for i in range(1, len(sets)):
        mine = slice(stops[i] - sizes[i], stops[i])
        length = rank[mine]
        at = np.repeat(first[mine] - np.cumsum(length) + length, length) + np.arange(length.sum())
        common = np.bincount(posted[at], minlength=i)
        near = np.flatnonzero(100 * common >= percent * (sizes[:i] + sizes[i] - common))
        for r in np.unique(root[near]):
            yield int(r), i
        if len(near):
            joined = np.unique(root[near])
            root[np.isin(root, joined)] = joined[0]
            root[i] = joined[0]


def near_duplicates(docs: DataFrame, words: int = 4, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    A text's set is its distinct runs of ``words`` words; A-Z is lower-cased
    and words end at ASCII white space.  Texts are linked when the common part
    of their sets is at least ``percent`` per cent of their union, and a
    component holds all texts that links reach.  ``component_id`` is its
    smallest id and ``kept`` marks that document.  Null and empty texts are
    linked with nothing.  Rows that repeat an id and text are all marked alike;
    a row with a null id gets the component of its text and is not kept if
    that has an id, otherwise it stays alone with a null component.

    Texts with equal sets are joined first, by a digest, and go on as one.
    Their whole sets are sent only to regions that two of them share.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = cut_lineage(_sketches(texts, words))
    classes = cut_lineage(
        sketches.where("print is not null and id is not null")
        .groupBy("print")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("labels").alias("labels"))
    )
    regions = forest_regions(classes.select("id", "print", "n", F.explode("labels").alias("label")))
    place = F.when(F.col("region").isNotNull(), F.struct("region", "bin"))
    places = cut_lineage(regions.groupBy("id", "print").agg(F.collect_list(place).alias("places"), F.max("parted").alias("parted")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            out: list[tuple] = []
            for i, text, digest, at in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "print", "places"))):
                shingles = shingle_set(text.encode(), words)
                if xxhash.xxh3_128_digest(shingles.tobytes()) != digest:
                    continue  # another text under the same id
                packed = (shingles >> np.uint64(32)).astype(np.uint32).tobytes()
                for p in at:
                    for k in range(-p["bin"]) if p["bin"] < 0 else (p["bin"],):
                        out.append((p["region"], k, i, packed))
            for a in range(0, len(out), 2000):
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out[a : a + 2000]), (pa.binary(), pa.int32(), pa.int64(), pa.binary()))], ["region", "bin", "id", "shingles"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ids, members = None, [], []

        def found() -> list[tuple[int, int]]:
            return [(ids[i], ids[j]) for i, j in region_links(members, percent)] if len(ids) > 1 else []

        for batch in batches:
            links = []
            for region, k, i, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if (region, k) != last:
                    links += found()
                    last, ids, members = (region, k), [], []
                if not ids or ids[-1] != i:
                    ids.append(i)
                    members.append(np.unique(np.frombuffer(packed, np.uint32)))
            yield _links(links)
        yield _links(found())

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = places.where(F.size("places") > 0)
    links = (
        semi_join_keys(texts, shared, "id")
        .join(shared, "id")
        .select("id", "text", "print", "places")
        .mapInArrow(sets, "region binary, bin int, id long, shingles binary")
        .repartition(partitions, "region", "bin")
        .sortWithinPartitions("region", "bin", "id")
        .mapInArrow(link, "a long, b long")
    )
    joined = link_components(links)
    parted = places.where("parted")
    if not parted.isEmpty():
        parted = parted.select("id", "print").join(joined.withColumnRenamed("node", "id"), "id", "left")
        rest = _links_between(texts, cut_lineage(parted.withColumn("component", F.coalesce("component", "id"))), words, percent)
        joined = link_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest))
    joined = joined.withColumnRenamed("node", "id")
    classes = classes.select("print", "id").join(joined, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return sketches.join(classes, "print", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id").eqNullSafe(F.coalesce("component_id", "id"))).alias("kept"),
    )


def _links_between(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """All links ``(a, b)`` between ``members`` ``(id, print, component)`` of different components.

    The shingles of every set are put in one order, the rarest first.  Two sets
    can only overlap by ``percent`` if they share one of the first that each
    would have to lose to fall below it.  Any order gives all links; counts of
    """
    members = broadcast_if_small(members.select("id", "print", "component"))

    def with_texts(ids: DataFrame) -> DataFrame:
        """Members with one of ``ids`` and their texts; other texts are not shuffled."""
        return semi_join_keys(texts.where("text is not null"), ids, "id").join(members, "id").select("id", "text", "print", "component")

    source = with_texts(members)

    def read(texts: list[str], prints: list[bytes]) -> Iterator[np.ndarray | None]:
        """Shingle sets; none for another text under the same id."""
        for text, digest in zip(texts, prints):
            shingles = shingle_set(text.encode(), words)
            yield shingles if xxhash.xxh3_128_digest(shingles.tobytes()) == digest else None

    def slots(shingles: np.ndarray) -> np.ndarray:
        return (shingles >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in slices(batches, "text"):
            for shingles in read(batch.column("text").to_pylist(), batch.column("print").to_pylist()):
                if shingles is not None:
                    np.add.at(seen, slots(shingles), 1)
        at = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(at), pa.array(seen[at])], ["slot", "n"])

    every = -(-members.count() // COUNTED_DOCS) or 1
    counted = source.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("text", "print").mapInArrow(count, "slot long, n long")
    counted = counted.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(1 << COUNTED_BITS, np.int32)
    seen[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(seen)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            rows = [np.empty((0, 5), np.int64)]
            for i, component, shingles in zip(batch.column("id").to_pylist(), batch.column("component").to_pylist(), read(batch.column("text").to_pylist(), batch.column("print").to_pylist())):
                if shingles is not None:
                    n = len(shingles)
                    first = np.lexsort((shingles, shared.value[slots(shingles)]))[: n - -(-percent * n // 100) + 1]
                    k = len(first)
                    rows.append(np.column_stack([np.full(k, i), np.full(k, component), np.full(k, n), shingles[first].view(np.int64), np.arange(1, k + 1)]))
            yield pa.record_batch([pa.array(c) for c in np.concatenate(rows).T.copy()], ["id", "component", "n", "shingle", "place"])

    rare = cut_lineage(source.mapInArrow(rarest, "id long, component long, n long, shingle long, place long"))
    between = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    rare = rare.join(between, "shingle")
    a, b = (rare.select("shingle", *(F.col(c).alias(f"{side}_{c}") for c in ("id", "component", "n", "place"))) for side in "ab")
    similar = (F.col("a_component") < F.col("b_component")) & (100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
    # What two sets share is at most what their beginnings share and all that follows the last such place.
    most = F.col("common") + F.least(F.col("a_n") - F.col("a_place"), F.col("b_n") - F.col("b_place"))
    pairs = (
        a.join(b, "shingle")
        .where(similar)
        .groupBy("a_id", "b_id", "a_n", "b_n")
        .agg(F.countDistinct("shingle").alias("common"), F.max("a_place").alias("a_place"), F.max("b_place").alias("b_place"))
        .where((100 + percent) * most >= percent * (F.col("a_n") + F.col("b_n")))
        .select("a_id", "b_id")
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "a_text"):
            c = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            found = []
            for i, j, x, y in zip(c["a_id"], c["b_id"], read(c["a_text"], c["a_print"]), read(c["b_text"], c["b_print"])):
                if x is not None and y is not None:
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    if 100 * common >= percent * (len(x) + len(y) - common):
                        found.append((i, j))
            yield _links(found)

    pairs = cut_lineage(pairs)
    paired = with_texts(pairs.select(F.explode(F.array("a_id", "b_id")).alias("id")))
    a, b = (paired.select(*(F.col(c).alias(f"{side}_{c}") for c in ("id", "text", "print"))) for side in "ab")
    return pairs.join(a, "a_id").join(b, "b_id").mapInArrow(confirm, "a long, b long")


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document left of every group of near duplicates, in all its columns.

    Rows with a null id always stay, and rows that repeat a kept id stay with it.
    """
    marked = near_duplicates(docs, words, percent, id_column, text_column)
    dropped = marked.where(F.col(id_column).isNotNull() & ~F.col("kept")).select(F.col(id_column).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_column] == dropped["_dropped"], "left_anti")
