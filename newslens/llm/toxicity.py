"""Toxicity scores from a learnt lexicon, matched with spelling errors and read in context.

The lexicon holds words and word beginnings that labelled toxic texts use far
more than clean ones.  It is kept as a trie and intersected with a Levenshtein
automaton: a word is read letter by letter through all places of the trie that
one error allows, and given up as soon as none is left.  Hits inside quotation
marks or after a word that reports speech weigh less than direct abuse.  A
logistic model turns the hits of a text into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.tokens import slices
from newslens.session import cut_lineage, ship_library

#: Labelled rows that the model is fitted on at most, drawn by a hash of their id.
MAX_ROWS = 10_000
#: Fewest toxic texts with a term, least log odds of it once ``SURE`` standard errors are taken off, and lengths of a word's beginning.
MIN_TEXTS, MIN_ODDS, SURE, STEM_LETTERS = 4, 1.5, 1.0, range(4, 11)
#: Shortest word that may be misspelled; how much a quoted hit weighs; words on each side that are its context.
FUZZY_LETTERS, QUOTED_WEIGHT, CONTEXT = 5, 0.3, 6
#: Words whose hits are summed as one passage.
PASSAGE = 60
THRESHOLD = 0.7
_LETTERS = re.compile(r"[^\W\d_]+")
_REPORTS = frozenset("said says say called calls quoted quote quotes wrote word words term dit disent appelle mot sagte sagt nannte wort dijo dice llamó palabra".split())
_QUOTES = "\"“”„«»‹›"
#: Words kept with their result per Python worker.
_MAX_KEPT = 300_000


class Lexicon(dict):
    """Maps a token to the number of the term it matches: 0 none, ``2 i + 1`` term ``i``, ``2 i + 2`` term ``i`` misspelled.

    A term that ends with ``$`` is a whole word, one with ``~`` a whole word
    that may hold an error, any other a beginning.  The
    automaton's states are made when a word first reaches them.
    """

    def __init__(self, terms: list[str]):
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        self.word: dict[int, int] = {}
        self.stem: dict[int, int] = {}
        self.fuzzy: set[int] = set()
        for number, term in enumerate(terms):
            node, path = 0, [0]
            for letter in term.rstrip("$~"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
                path.append(node)
            (self.word if term[-1] in "$~" else self.stem)[node] = number
            if term[-1] == "~":
                self.fuzzy.update(path)
        self.moves: list[dict[str, int]] = []
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """Number of a set of places ``(node, errors)``; a letter may be missing from the word."""
        places = places | {(child, 1) for node, errors in places if not errors and node in self.fuzzy for child in self.children[node].values() if child in self.fuzzy}
        key = frozenset(places)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, errors in self.members[state]:
            child = self.children[node].get(letter)
            if child is not None and (not errors or child in self.fuzzy):
                reached.add((child, errors))
            if not errors and node in self.fuzzy:  # a wrong letter, or one too many
                reached.update((c, 1) for c in self.children[node].values() if c in self.fuzzy)
                reached.add((node, 1))
        self.moves[state][letter] = to = self._state(reached) if reached else -1
        return to

    def match(self, word: str) -> int:
        state, found = self.start, 0
        for letter in word:
            to = self.moves[state].get(letter)
            state = self._move(state, letter) if to is None else to
            if state < 0:
                return found
            for node, errors in self.members[state]:
                if not errors and node in self.stem:
                    found = 2 * self.stem[node] + 1
        ends = sorted((errors, self.word[node]) for node, errors in self.members[state] if node in self.word and (not errors or node in self.fuzzy))
        return 2 * ends[0][1] + 1 + ends[0][0] if ends and (not found or not ends[0][0]) else found

    def __missing__(self, token: bytes) -> int:
        if len(self) >= _MAX_KEPT:
            self.clear()
        words = _LETTERS.findall(token.decode("utf-8", "replace").lower())
        self[token] = value = next(filter(None, map(self.match, words)), 0)
        return value


def _quoted(words: list[bytes], at: int) -> bool:
    """Whether the word stands between quotation marks or soon after a word that reports speech."""
    before = b" ".join(words[max(0, at - CONTEXT) : at]).decode("utf-8", "replace").lower()
    word = words[at].decode("utf-8", "replace")
    after = b" ".join(words[at + 1 : at + 1 + CONTEXT]).decode("utf-8", "replace")
    first = re.split(_LETTERS, word, maxsplit=1)[0]
    opened = any(q in before + first for q in _QUOTES) and any(q in word[len(first) :] + after for q in _QUOTES)
    return opened or not _REPORTS.isdisjoint(_LETTERS.findall(before))


N_FEATURES = 5


def features(text: bytes | None, lexicon: Lexicon, weights: np.ndarray) -> np.ndarray:
    """What the model knows of a text: sums of the hits' weights in all, per word and in the worst passage; 0 without hits."""
    words = text.split() if text else []
    codes = np.fromiter(map(lexicon.__getitem__, words), np.int32, len(words))
    hits = np.flatnonzero(codes)
    out = np.zeros(N_FEATURES)
    if len(hits):
        code = codes[hits] - 1
        wrong = code % 2 == 1
        context = np.array([QUOTED_WEIGHT if _quoted(words, i) else 1.0 for i in hits])
        weight = weights[code // 2] * context
        total = np.concatenate(([0.0], np.cumsum(np.where(wrong, weight / 2, weight))))
        passage = total[np.searchsorted(hits, hits + PASSAGE)] - total[:-1]
        out[:] = math.log1p(total[-1]), 100 * total[-1] / (len(words) + 50), math.log1p(passage.max()), len(np.unique(code // 2)), math.log1p(weight[wrong].sum())
    return out


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    coefficients: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        x = np.clip((rows - self.centre) / self.spread, -10, 10)
        return 1 / (1 + np.exp(-np.clip(x @ self.coefficients[1:] + self.coefficients[0], -30, 30)))


def _stems(text: bytes | None) -> set[str]:
    words = set(_LETTERS.findall(text.decode("utf-8", "replace").lower())) if text else set()
    return {w[:n] for w in words for n in STEM_LETTERS if len(w) >= n} | {w + "$" for w in words if 3 <= len(w) <= 20}


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    x = np.hstack([np.ones((len(x), 1)), x])
    b, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[0, 0] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ b)
        b += step
        if np.abs(step).max() < 1e-6:
            break
    return b


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Learn the lexicon and the model from labelled documents.

    Uses at most ``MAX_ROWS`` labels, drawn by a hash of the id; only this
    bounded list is broadcast.  Null labels are left out.  Without a label of
    either kind the lexicon is empty and every text gets the same score.
    """
    ship_library(docs.sparkSession)
    chosen = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    chosen = chosen.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(MAX_ROWS)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id").select("toxic", "text")
    texts = cut_lineage(texts)
    n = dict(texts.groupBy("toxic").count().collect())
    clean, toxic = n.get(0, 0), n.get(1, 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            seen = {0: Counter(), 1: Counter()}
            for label, text in zip(batch.column("toxic").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                seen[label].update(_stems(text))
            for label, found in seen.items():
                yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array([c * (label == 1) for c in found.values()], pa.int64()), pa.array([c * (label == 0) for c in found.values()], pa.int64())], ["term", "toxic", "clean"])

    terms, weights = [], []
    if clean and toxic:
        odds = F.ln((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.ln((F.col("clean") + 0.5) / (clean + 1.0))
        counts = texts.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
        best = counts.where(F.col("toxic") >= MIN_TEXTS).withColumn("odds", odds).where(F.col("odds") - SURE * error > MIN_ODDS)
        # The terms that tell most first; of a word and its beginnings one stays.  The labelled texts bound this list.
        rows = best.orderBy(F.desc(F.col("toxic") * F.col("odds")), F.length("term"), "term").collect()
        chosen_words, beginnings = set(), set()
        akin = lambda word: word in beginnings or any(word[:n] in chosen_words for n in range(1, len(word) + 1))
        for r in rows:
            word = r["term"].rstrip("$")
            if not akin(word):
                terms.append(r["term"])
                weights.append(r["odds"])
                chosen_words.add(word)
                beginnings.update(word[:n] for n in range(1, len(word) + 1))
        # Whole words that the chosen terms stand for are also known with an error, however common their beginnings are.
        for r in rows:
            word = r["term"][:-1]
            if r["term"][-1] == "$" and len(word) >= FUZZY_LETTERS and akin(word):
                terms.append(word + "~")
                weights.append(r["odds"])

        def misspelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(terms)
            for batch in slices(batches, "text"):
                hits: list[tuple[int, int]] = []
                for label, text in zip(batch.column("toxic").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                    hits += {(c // 2 - 1, label) for c in map(lexicon.__getitem__, (text or b"").split()) if c and c % 2 == 0}
                yield pa.record_batch([pa.array([h[i] for h in hits], pa.int32()) for i in (0, 1)], ["term", "toxic"])

        # Errors don't count for a word whose neighbours are ordinary words.
        ordinary = texts.mapInArrow(misspelled, "term int, toxic int").groupBy("term").agg(F.avg("toxic").alias("share")).where("share < 0.5").collect()
        for r in ordinary:
            terms[r["term"]] = terms[r["term"]][:-1] + "$"
    weights = np.array(weights)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in slices(batches, "text"):
            rows = [features(t, lexicon, weights).tolist() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column("toxic"), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "x"])

    fit = texts.mapInArrow(read, "toxic int, x array<double>").collect()
    x = np.array([r["x"] for r in fit]).reshape(-1, N_FEATURES)
    y = np.array([r["toxic"] for r in fit], float)
    if not clean or not toxic:
        return ToxicityModel(terms, weights, np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES + 1))
    centre, spread = x.mean(0), x.std(0) + 1e-9
    return ToxicityModel(terms, weights, centre, spread, _fit_logistic((x - centre) / spread, y))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", to: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for every text; null and empty texts are scored as texts without words.

    A column named like the score is replaced.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(shared.value.terms)
        for texts in batches:
            x = np.array([features(t.encode() if t else None, lexicon, shared.value.weights) for t in texts]).reshape(-1, N_FEATURES)
            yield pd.Series(shared.value.score(x))

    return docs.withColumn(to, score(F.col(text_column)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text_column: str = "text") -> DataFrame:
    """``docs`` without the documents whose score reaches ``threshold``, in all its columns."""
    return score_toxicity(docs, model, text_column, "_toxicity").where(F.col("_toxicity") < threshold).drop("_toxicity")
