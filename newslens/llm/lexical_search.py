"""Ranked search for the documents that share the most telling words with a text.

Texts are read once, into postings of the words that are asked for.  A block of
documents then has, for every word, the largest share of a score that it gives
in one of them.  Words of an item are also taken in pairs, and the list of the
documents that hold both has the largest sum of the two.  This is less than the
sum of both maxima wherever the words don't peak together, so an item's best
documents so far rule out more: whole blocks, documents that hold only weak
pairs, and candidates that the pairs left can't lift any more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from newslens.llm.tokens import MAX_KEPT_WORDS, slices
from newslens.session import cut_lineage, ship_library

#: Words of all items that are searched for in one pass over the documents.
MAX_ASKED = 2_000_000
_TO_SPACE = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def split_terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters outside ASCII, A-Z lower-cased."""
    return text.translate(_TO_SPACE).split() if text else []


class _Numbers(dict):
    """Number of each word that is asked for, -1 for all others."""

    def __init__(self, asked: dict[bytes, int]):
        self.asked = asked

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_KEPT_WORDS:
            self.clear()
        number = self[word] = self.asked.get(word, -1)
        return number


@dataclass
class Block:
    """Postings of a block of documents by word, then document, with what each adds to a score."""

    docs: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    pairs: np.ndarray
    bounds: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        """Bounds of all pairs, from the documents that hold both words and from each word alone."""
        n, terms = len(self.docs), self.pairs.max(initial=0) + 1
        self.edges = np.searchsorted(self.keys, np.arange(terms + 1) * n)
        sizes = np.diff(self.edges)
        best = np.zeros(terms, np.int64)
        held = np.flatnonzero(sizes)
        if len(held):
            best[held] = np.maximum.reduceat(self.values, self.edges[held])
        first, second = self.pairs.T
        fewer, more = np.where(sizes[first] <= sizes[second], (first, second), (second, first))
        length = sizes[fewer]
        pair = np.repeat(np.arange(len(self.pairs)), length)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(length) - length, length) + self.edges[fewer][pair]
        there, both = self.find(self.keys[at] % n + more[pair] * n)
        self.bounds = np.maximum(best[first], best[second])
        np.maximum.at(self.bounds, pair[both], self.values[at[both]] + self.values[there[both]])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of postings, and whether they exist."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        return at, self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)

    def search(self, own: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that the pairs ``own`` give a score of ``least`` or more, and their scores."""
        n = len(self.docs)
        own = own[np.argsort(self.bounds[own])]
        most = np.cumsum(self.bounds[own])
        weak = int(np.searchsorted(most, least))  # pairs that can't reach the score together
        terms = self.pairs[own[weak:]].ravel()
        lists = [slice(self.edges[t], self.edges[t + 1]) for t in terms]
        if not lists:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        # Sums stay below 2^53, so they are exact.
        score = np.bincount(np.concatenate([self.keys[s] for s in lists]) % n, np.concatenate([self.values[s] for s in lists]), n).astype(np.int64)
        found = np.flatnonzero(score)
        for i in range(weak - 1, -1, -1):
            found = found[score[found] + most[i] >= least]
            if not len(found):
                break
            for term in self.pairs[own[i]]:
                at, there = self.find(found + term * n)
                score[found[there]] += self.values[at[there]]
        found = found[score[found] >= least]
        return self.docs[found], score[found]


def pair_terms(weights: np.ndarray, none: int, terms: np.ndarray) -> np.ndarray:
    """The terms in pairs, the heaviest two first; ``none`` stands for a missing one."""
    terms = terms[np.lexsort((terms, -weights[terms]))]
    return np.concatenate([terms, np.full(len(terms) % 2, none)]).reshape(-1, 2)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(item, rank, id, score)``: the ``k`` documents with the highest scores above 0 for every item.

    A document's score sums, over the item's distinct terms, the term's weight
    by its rarity times its saturating frequency in the document, in whole
    numbers.  Equal scores go by ascending id.  Rows with a null id take no
    part; null and empty texts have no terms.  Rows that repeat a document id
    are documents of their own, rows that repeat an item id are one item with
    the terms of all.  An item without a match has no rows.

    Items are searched together in blocks of ``MAX_ASKED`` terms, each in one
    pass over all documents.  Only counts of the asked terms reach the driver.
    """
    ship_library(docs.sparkSession)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [sorted(set(split_terms(t))) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column("item"), pa.array(terms, pa.list_(pa.binary()))], ["item", "terms"])

    asked = items.select(F.col(item_column).alias("item"), F.col(item_text).cast("string").alias("text")).where("item is not null")
    kind = asked.schema["item"].dataType.simpleString()
    asked = cut_lineage(asked.mapInArrow(split, f"item {kind}, terms array<binary>"))
    groups = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // MAX_ASKED) or 1
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null")
    found = None
    for group in range(groups):
        part = _search(source, asked.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == group), kind, k)
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(W.partitionBy("item").orderBy(F.desc("score"), "id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def _search(source: DataFrame, asked: DataFrame, kind: str, k: int) -> DataFrame:
    """The ``k`` best documents of each task for every item."""
    context = source.sparkSession.sparkContext
    numbers: dict[bytes, int] = {}
    wanted: dict[object, set[int]] = {}
    table = asked.toArrow()
    item_type = table.schema.field("item").type
    for item, terms in zip(table.column("item").to_pylist(), table.column("terms").to_pylist()):
        wanted.setdefault(item, set()).update(numbers.setdefault(t, len(numbers)) for t in terms)
    shared = context.broadcast(numbers)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block of documents: ids, their lengths, and the places and counts of asked terms."""
        known = _Numbers(shared.value)
        for batch in slices(batches, "text"):
            texts = [split_terms(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            sizes = np.array([len(t) for t in texts])
            terms = np.concatenate([np.fromiter(map(known.__getitem__, t), np.int64, len(t)) for t in texts])
            keys, counts = np.unique((terms * len(sizes) + np.repeat(np.arange(len(sizes)), sizes))[terms >= 0], return_counts=True)
            packed = [pa.array([x.tobytes()], pa.binary()) for x in (np.asarray(batch.column("id")).astype(np.int64), sizes, keys, counts.astype(np.int32))]
            yield pa.record_batch([*packed, pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())])], ["ids", "sizes", "keys", "counts", "docs", "terms"])

    posted = cut_lineage(source.mapInArrow(post, "ids binary, sizes binary, keys binary, counts binary, docs long, terms long"))
    total, length = posted.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for ids, keys in zip(batch.column("ids").to_pylist(), batch.column("keys").to_pylist()):
                seen += np.bincount(np.frombuffer(keys, np.int64) // (len(ids) // 8), minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(at), pa.array(seen[at])], ["term", "n"])

    weights = np.zeros(len(numbers) + 1, np.int64)
    for term, n in posted.select("ids", "keys").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1)))
    each = [pair_terms(weights, len(numbers), np.array(sorted(terms), np.int64)) for terms in wanted.values()]
    pairs, place = np.unique(np.concatenate([*each, np.empty((0, 2), np.int64)]), axis=0, return_inverse=True)
    own = np.split(place.ravel(), np.cumsum([len(p) for p in each])[:-1]) if each else []
    plan = context.broadcast((list(wanted), own, pairs, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, own, pairs, weights = plan.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        for batch in batches:
            for ids, sizes, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                ids, sizes, keys, counts = np.frombuffer(ids, np.int64), np.frombuffer(sizes, np.int64), np.frombuffer(keys, np.int64), np.frombuffer(counts, np.int32).astype(np.int64)
                spread = 10 + 90 * sizes * total // max(length, 1)
                values = weights[keys // len(ids)] * (1_000_000_000 * counts // (1000 * counts + 8 * spread[keys % len(ids)]))
                block = Block(ids, keys, values, pairs)
                for i, (known, scores) in enumerate(best):
                    docs, more = block.search(own[i], max(1, int(scores[-1])) if len(scores) == k else 1)
                    if len(docs):
                        docs, scores = np.concatenate([known, docs]), np.concatenate([scores, more])
                        first = np.lexsort((docs, -scores))[:k]
                        best[i] = docs[first], scores[first]
        for item, (docs, scores) in zip(items, best):
            if len(docs):
                yield pa.record_batch([pa.array([item] * len(docs), item_type), pa.array(docs), pa.array(scores)], ["item", "id", "score"])

    return posted.select("ids", "sizes", "keys", "counts").mapInArrow(search, f"item {kind}, id long, score long")
