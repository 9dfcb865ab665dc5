"""Periodic runs of words, such as a phrase that a text repeats without end.

Every word of a run comes back one period later, so a word that stands only
once in a segment of text can't belong to a run there.  Texts are cut at such
words, and the pieces again at words that are now alone, until nothing changes.
Ordinary text is gone after a few passes.  What survives is compared with
itself at those lags that the start of a run could have, and each stretch of
equal words gives a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newslens.llm.tokens import mixed, runs_of_equal, slices, word_hashes
from newslens.session import ship_library

#: Fewest words of a run.
MIN_WORDS = 12
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def split_by_frequency(words: np.ndarray, owner: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and segment numbers of all stretches of ``least`` words or more in which no word is alone.

    ``owner`` numbers the text of each word.  A segment is done once a pass
    takes nothing from it; only pieces of the others are looked at again.
    """
    at, segment = np.arange(len(words)), np.asarray(owner, np.int64)
    while len(at):
        key = words[at] ^ mixed(segment.astype(np.uint64) + np.uint64(1))
        order = np.argsort(key)
        sizes = np.diff(runs_of_equal(key[order]))
        often = np.empty(len(at), bool)
        often[order] = np.repeat(sizes > 1, sizes)
        whole = (np.bincount(segment, ~often) == 0)[segment]
        yield at[whole], segment[whole]
        left = often & ~whole
        at, segment = at[left], segment[left]
        segment = np.cumsum(np.concatenate(([0], (np.diff(at) != 1) | (np.diff(segment) != 0))))[: len(at)]
        long = (np.bincount(segment) >= least)[segment] if len(at) else np.zeros(0, bool)
        at, segment = at[long], segment[long]


def _suffix_ranks(values: np.ndarray, longest: int) -> np.ndarray:
    """Place of each suffix in their order, looking ``longest`` values ahead at least."""
    rank, width = values, 1
    while width < longest:
        after = np.zeros(len(rank), np.int64)
        after[:-width] = rank[width:]
        order, rank = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)
        width *= 2
        if len(order) == len(rank):
            break
    return rank


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    """Position of the next smaller entry, or the end."""
    out, open_, ranks = [len(ranks)] * len(ranks), [], ranks.tolist()
    for i, rank in enumerate(ranks):
        while open_ and ranks[open_[-1]] > rank:
            out[open_.pop()] = i
        open_.append(i)
    return np.array(out, np.int64)


def candidate_lags(values: np.ndarray, longest: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags among which every run's period is found; ``values`` are 1 or more, with a 0 after each segment.

    In one of two opposite orders of the words, the next smaller suffix after
    the smallest word sequence of a period starts just one period later.
    """
    places, lags = [], []
    for order in (values, np.where(values, values.max(initial=0) + 1 - values, 0)):
        lag = _next_smaller(_suffix_ranks(order, longest)) - np.arange(len(values))
        at = np.flatnonzero((values > 0) & (lag + np.arange(len(values)) < len(values)))
        lag = lag[at]
        # At the period, half of the fewest words or more are equal around this place.
        around = np.zeros(len(at), np.int64)
        for step in (1, -1):
            open_ = np.ones(len(at), bool)
            for k in range((least + 1) // 2):
                i = at + (k if step > 0 else -k - 1)
                inside = (i >= 0) & (i + lag < len(values))
                i = np.where(inside, i, 0)
                open_ &= inside & (values[i] > 0) & (values[i] == values[np.where(inside, i + lag, 0)])
                around += open_
        good = around >= (least + 1) // 2
        places.append(at[good])
        lags.append(lag[good])
    return np.concatenate(places), np.concatenate(lags)


def find_runs(words: np.ndarray, owner: np.ndarray, least: int = MIN_WORDS) -> np.ndarray:
    """All runs as rows ``(start, length, period)`` by start and period, with positions in ``words``.

    A run is a longest stretch with its smallest period, of ``least`` words
    and two periods or more, inside one text.
    """
    parts = list(split_by_frequency(words, owner, least))
    at = np.concatenate([a for a, _ in parts]) if parts else np.empty(0, np.int64)
    if not len(at):
        return np.empty((0, 3), np.int64)
    at.sort()
    starts = np.concatenate(([True], (np.diff(at) != 1) | (np.diff(owner[at]) != 0)))
    number = np.cumsum(starts) - 1
    begins = np.flatnonzero(starts)
    sizes = np.diff(np.append(begins, len(at)))
    values = np.zeros(len(at) + len(sizes), np.int64)
    values[np.arange(len(at)) + number] = np.unique(words[at], return_inverse=True)[1] + 1
    place, lag = candidate_lags(values, int(sizes.max()) + 1, least)
    offset = begins + np.arange(len(begins))
    segment = np.searchsorted(offset, place, "right") - 1
    found = [np.empty((0, 3), np.int64)]
    for s, p in np.unique(np.column_stack([segment, lag]), axis=0):
        own = values[offset[s] : offset[s] + sizes[s]]
        equal = np.concatenate(([0], own[p:] == own[:-p], [0])).astype(np.int8)
        change = np.flatnonzero(np.diff(equal))
        start, length = change[::2], change[1::2] - change[::2] + p
        long = length >= max(least, 2 * p)
        found.append(np.column_stack([start[long] + at[begins[s]], length[long], np.full(long.sum(), p)]))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of the period gives the same stretch again.
    first = np.concatenate(([True], (np.diff(runs[:, :2], axis=0) != 0).any(1)))[: len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words stand in a run after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:-1] > 0


def collapse_runs(docs: DataFrame, least: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, runs, collapsed)``: the periodic runs of each text, and the text with one period left of each.

    ``runs`` holds ``(start, length, period)`` in words from 0, by start and
    period.  ``collapsed`` joins the words that stay by one space.  Words end
    at ASCII white space.  Null and empty texts have no runs and an empty
    text; rows that repeat an id each give their own row.

    Texts are handled where they are read, a few megabytes at a time, so
    nothing is shuffled and one very long text costs its own length only.
    """
    ship_library(docs.sparkSession)
    source = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            hashes = [word_hashes(t) for t in texts]
            sizes = np.array([len(h) for h in hashes])
            ends = np.cumsum(sizes)
            words = np.concatenate(hashes)
            runs = find_runs(words, np.repeat(np.arange(len(sizes)), sizes), least)
            gone = repeated_words(runs, len(words))
            doc = np.searchsorted(ends, runs[:, 0], "right")
            runs[:, 0] -= (ends - sizes)[doc]
            collapsed = []
            for text, end, size in zip(texts, ends, sizes):
                own = gone[end - size : end]
                kept = text.split()
                collapsed.append(b" ".join([w for w, g in zip(kept, own.tolist()) if not g] if own.any() else kept))
            edges = np.concatenate(([0], np.cumsum(np.bincount(doc, minlength=len(sizes))))).astype(np.int32)
            rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], fields=list(_RUN))
            yield pa.record_batch([batch.column("id"), pa.ListArray.from_arrays(edges, rows), pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(collapse, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string").withColumnRenamed("id", id_column)
