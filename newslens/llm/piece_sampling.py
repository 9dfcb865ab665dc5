"""Encode texts into sampled SentencePiece segmentations, and decode them.

Every way to write a word in pieces is a path through its lattice.  The
forward pass sums the probability of all paths to each position; a path is
then drawn backwards from the end.  Draws depend on the row's key and the
place in the text alone, so a segmentation can be repeated anywhere.  Pieces
never cross from a word to the next, so each distinct word's lattice is built
once for a batch, and all words' lattices and draws are worked out together.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.llm.tokens import mixed, slices
from newslens.session import ship_library

#: Text whose lattices a task holds at a time.
SLICE_BYTES = 1 << 20
_WORD = re.compile(" *[^ ]+| +")
_STEP, _FACTOR, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95), np.uint64(42)


class Pieces:
    """The vocabulary of a model: pieces with their probabilities, and their bytes.

    A unigram model stores log-probabilities.  A BPE model stores minus the
    rank of a merge, which counts as a Zipf distribution.
    """

    def __init__(self, model: bytes, temperature: float = 1.0):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int64)
        known: dict[int, tuple[int, float]] = {}
        texts: list[str] = []
        n = processor.get_piece_size()
        plain = [i for i in range(n) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))]
        scores = {i: processor.get_score(i) for i in plain}
        ranked = all(float(s).is_integer() for s in scores.values())
        self.longest = 1
        for i in range(n):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.bytes.append(bytes([value]))
            elif i in scores:
                # The model writes a space as U+2581; that character itself is left to the byte pieces.
                text = piece.replace("\u2581", " ")
                texts.append(text)
                known[_text_hash(text)] = (i, math.exp((-math.log(2 - scores[i]) if ranked else scores[i]) / temperature))
                self.longest = max(self.longest, len(text))
                self.bytes.append(text.encode())
            else:
                self.bytes.append(b"")
        self.hashes = np.array([*sorted(known), (1 << 64) - 1], np.uint64)
        self.ids = np.array([known[h][0] for h in sorted(known)] + [0], np.int32)
        self.weights = np.array([known[h][1] for h in sorted(known)] + [0.0])
        self.rare = min(self.weights[:-1], default=1.0) * 1e-4
        # By the top bits of a text's hash: 0 if no piece starts so, 1 if one does, else 2 and the piece's place.
        # Pieces that find their slot taken have one in a second table, by other bits.
        self.slots = np.zeros((2, 1 << 22), np.int32)
        starts = {_text_hash(t[:k]) for t in texts for k in range(1, len(t))}
        self.slots[0, np.fromiter(starts, np.uint64, len(starts)) >> _SHIFT] = 1
        for place, h in enumerate(sorted(known)):
            row = int(self.slots[0, h >> 42] > 1)
            self.slots[row, h >> 42 if not row else h >> 20 & 0x3FFFFF] = place + 2

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the hashed texts may start a piece, which are pieces, and the places of these."""
        slot = self.slots[0, hashes >> _SHIFT]
        maybe = np.flatnonzero(slot > 1)
        place, h = slot[maybe] - 2, hashes[maybe]
        right = self.hashes[place] == h
        wrong = np.flatnonzero(~right)
        place[wrong] = np.maximum(self.slots[1, h[wrong] >> np.uint64(20) & np.uint64(0x3FFFFF)] - 2, 0)
        right[wrong] = self.hashes[place[wrong]] == h[wrong]
        return slot > 0, maybe[right], place[right]

    def with_bytes(self, ids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters that have no piece as their UTF-8 bytes; ids and number of each text's."""
        bare = np.flatnonzero(ids >= len(self.bytes))
        written = [chr(c).encode("utf-8", "surrogatepass") for c in ids[bare] - len(self.bytes)]
        width = np.ones(len(ids), np.int64)
        width[bare] = [len(w) for w in written]
        places = np.concatenate(([0], np.cumsum(width)))
        out = np.repeat(ids, width)
        if len(bare):
            at = np.repeat(places[bare], width[bare]) + np.arange(width[bare].sum()) - np.repeat(np.cumsum(width[bare]) - width[bare], width[bare])
            out[at] = self.byte_ids[np.frombuffer(b"".join(written), np.uint8)]
        return out.astype(np.int32), np.diff(places[edges])


def _text_hash(text: str) -> int:
    h = 0
    for c in text:
        h = (h + ord(c) + 1) * int(_FACTOR) % (1 << 64)
    return h


class Lattices:
    """The lattices of distinct words, end to end: edges in order of the character where they end.

    The edges that end at character ``n`` lie between ``n`` and ``n + 1`` in
    ``shares``, by their probability, and one node has as many as pieces end there.  ``before`` is the character before an edge, -1 at
    the start of a word.  A character without a piece has an edge of its own,
    numbered from the size of the vocabulary.
    """

    def __init__(self, pieces: Pieces, words: list[str]):
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.ends = np.cumsum(sizes)
        first = self.ends - sizes
        word_end = np.repeat(self.ends.astype(np.int32), sizes)
        starts, lasts, ids, weights = [], [], [], []
        live, h = np.arange(len(codes), dtype=np.int32), np.zeros(len(codes), np.uint64)
        for length in range(1, pieces.longest + 1):
            inside = live + length <= word_end[live]
            live, h = live[inside], h[inside]
            h = (h + codes[live + length - 1] + np.uint64(1)) * _FACTOR
            goes_on, hit, at = pieces.find(h)
            starts.append(live[hit])
            ids.append(pieces.ids[at])
            weights.append(pieces.weights[at])
            if length == 1:
                alone = np.ones(len(live), bool)
                alone[hit] = False
                starts.append(live[alone])
                ids.append(len(pieces.bytes) + codes[live[alone]].astype(np.int32))
                weights.append(np.full(alone.sum(), pieces.rare))
                lasts.append(starts[0])
            lasts.append(starts[-1] + length - 1)
            live, h = live[goes_on], h[goes_on]
        start, last, ids, weights = map(np.concatenate, (starts, lasts, ids, weights))
        del starts, lasts, live, h, word_end
        order = np.argsort(last, kind="stable")
        start, self.ids, weights = start[order], ids[order], weights[order]
        is_first = np.zeros(len(codes), bool)
        is_first[first] = True
        self.before = np.where(is_first[start], -1, start - 1)
        edges = np.concatenate(([0], np.cumsum(np.bincount(last, minlength=len(codes)))))
        self.shares, self.edges = np.empty(len(start)), edges

        # Forward pass over all words at once, a character at a time.
        total = np.zeros(len(codes) + 1)
        total[-1] = 1.0  # what -1 finds
        by_size = first[np.argsort(-sizes, kind="stable")]
        longer = len(words) - np.cumsum(np.bincount(sizes))
        for place in range(sizes.max(initial=0)):
            node = by_size[: longer[place]] + place
            count = edges[node + 1] - edges[node]
            offset = np.cumsum(count) - count
            e = np.repeat(edges[node] - offset, count) + np.arange(count.sum())
            share = total[self.before[e]] * weights[e]
            total[node] = np.add.reduceat(share, offset)
            share /= np.repeat(total[node], count)
            self.shares[e] = np.cumsum(share) - np.repeat(np.arange(len(node)) - node, count)
            self.shares[edges[node + 1] - 1] = node + 1
            if place % 16 == 15 and place >= pieces.longest:  # only ratios between near characters matter
                scale = 1 / total[node]
                for back in range(pieces.longest):
                    total[node - back] *= scale


    def find(self, node: np.ndarray, draw: np.ndarray) -> np.ndarray:
        """The edge of each node whose share holds the draw."""
        edge = self.edges[node]
        late = np.flatnonzero(self.shares[edge] <= draw)
        while len(late):
            edge[late] += 1
            late = late[self.shares[edge[late]] <= draw[late]]
        return edge


class _Numbers(dict):
    """Numbers new keys in the order they come."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


def sample_pieces(texts: list[str], keys: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, end to end, and the number of each text's."""
    words = [_WORD.findall(" " + t) if t else [] for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    known = _Numbers()
    number = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
    lattices = Lattices(pieces, list(known))
    at = lattices.ends[number] - 1
    place = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    draws = mixed(np.repeat(keys.astype(np.uint64), sizes) + place.astype(np.uint64) * _STEP)
    live, steps, count = np.arange(len(at)), [], np.zeros(len(at), np.int64)
    while len(live):
        draws = mixed(draws + _STEP)
        share = (draws >> np.uint64(11)).astype(np.float64) * (1 - 1e-7) / (1 << 53)
        edge = lattices.find(at, at + share)
        steps.append((live, lattices.ids[edge]))
        count[live] += 1
        at = lattices.before[edge]
        more = at >= 0
        live, at, draws = live[more], at[more], draws[more]
    ends = np.cumsum(count)
    out = np.empty(ends[-1] if len(ends) else 0, np.int64)
    for step, (which, piece) in enumerate(steps):
        out[ends[which] - 1 - step] = piece
    edges = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(sizes)))]
    return pieces.with_bytes(out, edges)


def encode_texts(docs: DataFrame, model: bytes, seed: int = 0, temperature: float = 1.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``pieces``, a sampled segmentation of the text as piece ids.

    ``model`` is the content of a SentencePiece model file with byte pieces.
    The draw is fixed by ``seed`` and the row's id, so rows that repeat an id
    and text get the same pieces.  A higher ``temperature`` spreads the draws.
    A null text has null pieces and an empty one none.  A column named
    ``pieces`` is replaced.
    """
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)
    rows = docs.drop("pieces")
    key = F.xxhash64(F.lit(seed), F.col(id_column))
    rows = rows.select(key.alias("key"), F.col(text_column).alias("text"), F.struct("*").alias("row"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _kept(Pieces, shared.value, temperature)
        for batch in slices(batches, "text", SLICE_BYTES):
            texts = batch.column("text")
            ids, sizes = sample_pieces([t or "" for t in texts.to_pylist()], np.asarray(batch.column("key")), pieces)
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            missing = np.append(np.asarray(texts.is_null()), False)
            lists = pa.ListArray.from_arrays(pa.array(offsets, mask=missing), pa.array(ids))
            yield pa.record_batch([batch.column("row"), lists], ["row", "pieces"])

    schema = T.StructType([T.StructField("row", rows.schema["row"].dataType), T.StructField("pieces", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(encode, schema).select("row.*", "pieces")


_KEPT: dict = {}


def _kept(build: Callable, *given) -> object:
    """What ``build`` makes of its arguments; this Python worker's later tasks use it again."""
    key = (build, *given)
    if key not in _KEPT:
        for old in [k for k in _KEPT if k[0] is build]:
            del _KEPT[old]
        _KEPT[key] = build(*given)
    return _KEPT[key]


def decode_pieces(rows: DataFrame, model: bytes, column: str = "pieces", to: str = "decoded") -> DataFrame:
    """``rows`` with the text that ``column`` encodes, exactly as it was; null for null pieces."""
    spark = rows.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        table = _kept(Pieces, shared.value).bytes
        return ids.map(lambda x: None if x is None else b"".join(map(table.__getitem__, x.tolist()))[1:].decode("utf-8", "surrogatepass"))

    return rows.withColumn(to, decode(column))
