"""Language identification for whole and mixed-language texts.

Each word is scored for each language by its character n-grams; the script of its letters first rules out
languages that are not written in it. A Viterbi search over the words, with a penalty for each change of
language, then labels spans of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from billtide.llm.pieces import with_arrow_column

WORD = re.compile(r"[^\W\d_]+")
#: First code points of ranges of scripts; letters between two belong to the same one.
SCRIPTS = np.array([0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0700, 0x0900, 0x0980, 0x0A00, 0x0A80, 0x0B00,
                    0x0B80, 0x0C00, 0x0C80, 0x0D00, 0x0D80, 0x0E00, 0x0E80, 0x0F00, 0x1000, 0x10A0, 0x1100, 0x1200,
                    0x13A0, 0x1780, 0x1800, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x30A0, 0x3100, 0x3400, 0xA000, 0xAC00,
                    0xD7B0, 0xF900, 0xFB00, 0x20000])
LATIN_AGAIN = {0x1E00: 0x0000, 0x1F00: 0x0370, 0x1100: 0xAC00}
ORDERS = (1, 2, 3, 4)
BUCKETS = 1 << 16
REMEMBERED_WORDS = 400_000
WORDS_AT_ONCE = 1 << 18


def _script_of(codes: np.ndarray) -> np.ndarray:
    first = SCRIPTS[np.searchsorted(SCRIPTS, codes, side="right") - 1]
    for again, script in LATIN_AGAIN.items():
        first = np.where(first == again, script, first)
    return np.searchsorted(SCRIPTS, first)


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, a line end before each and after the last; where each word starts."""
    codes = np.frombuffer("".join(["\n", "\n".join(words), "\n"]).encode("utf-32-le", "replace"), np.uint32)
    return codes, np.flatnonzero(codes[:-1] == 10)


def _grams(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the places of n-grams within one word and its borders, and their buckets."""
    hashes, inside = np.zeros(len(codes), np.uint64), np.ones(len(codes), bool)
    for n in ORDERS:
        last = codes[n - 1:]
        hashes = (hashes[:len(last)] + last + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        inside = inside[:len(last)]
        at = np.flatnonzero(inside & ((last != 10) | (n > 1)) & ((codes[:len(last)] != 10) | (n > 1)))
        yield at, (hashes[at] % np.uint64(BUCKETS)).astype(np.int64)
        if n > 1:
            inside = inside & (last != 10)


@dataclass
class LanguageModel:
    """Log probabilities of n-gram buckets by language, and the scripts that each language is written in."""

    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages
    written: np.ndarray  # scripts x languages

    def scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, relative to its most likely one."""
        codes, starts = _codes(words)
        total = np.zeros((len(codes), len(self.languages)), np.float32)
        for at, buckets in _grams(codes):
            total[at] += self.weights[buckets]
        found = np.add.reduceat(total, starts, axis=0) / len(ORDERS)
        possible = self.written[_script_of(codes[starts + 1])]
        found = np.where(possible | ~possible.any(axis=1, keepdims=True), found, found.min(axis=1, keepdims=True) - 20)
        return found - found.max(axis=1, keepdims=True)


def _even_share(sizes: list[int], most: int) -> float:
    """How many rows each language may give so that all give ``most`` together, small ones all they have."""
    left = most
    for i, size in enumerate(sorted(sizes)):
        share = left / (len(sizes) - i)
        if size > share:
            return share
        left -= size
    return float("inf")


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", max_documents: int = 40_000) -> LanguageModel:
    """Count n-grams and scripts per language in about ``max_documents`` rows, chosen by a hash of their text.

    Languages give equally many rows, and rare ones all of theirs. Rows without text or label are not used. Only counts per bucket and language reach the driver.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {row["lang"]: row["n"] for row in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = _even_share(list(sizes.values()), max_documents)
    limits = {lang: int(share / n * (1 << 40)) for lang, n in sizes.items() if n > share}
    if limits:
        limit = F.create_map(*[F.lit(x) for x in chain.from_iterable(limits.items())])[F.col("lang")]
        rows = rows.where(limit.isNull() | (F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < limit))
    schema = StructType().add("lang", StringType()).add("slot", LongType()).add("n", LongType())

    def counts(batches):
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, whole in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                words = WORD.findall(whole.lower())
                if not words:
                    continue
                own = found.setdefault(name, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                for at in range(0, len(words), WORDS_AT_ONCE):
                    codes, starts = _codes(words[at:at + WORDS_AT_ONCE])
                    for _, buckets in _grams(codes):
                        np.add.at(own, buckets, 1)
                    np.add.at(own, BUCKETS + _script_of(codes[starts + 1]), 1)
        for name, own in found.items():
            slots = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(slots)), pa.array(slots), pa.array(own[slots])], schema.names)

    table = rows.mapInArrow(counts, schema).groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    total = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    total[table["slot"].to_numpy(np.int64), np.searchsorted(languages, table["lang"].to_numpy(str)) if languages else []] = table["n"]
    grams, scripts = total[:BUCKETS] + 0.5, total[BUCKETS:]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         scripts > 0.01 * scripts.sum(axis=0))


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word that maximises the sum of scores less ``penalty`` for each change."""
    best = int(scores.sum(axis=0).argmax())
    gain = np.cumsum(scores - scores[:, best:best + 1], axis=0, dtype=np.float64)
    lowest = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
    # Two stretches in other languages, side by side, need one change: below half its price none pays.
    if (gain - lowest).max() <= penalty / 2:
        return np.full(len(scores), best)
    value, came = scores[0].tolist(), []
    for own in scores[1:].tolist():
        top = max(value)
        source, changed = value.index(top), top - penalty
        came.append([k if v >= changed else source for k, v in enumerate(value)])
        value = [(v if v >= changed else changed) + s for v, s in zip(value, own)]
    path = [value.index(max(value))]
    for step in reversed(came):
        path.append(step[path[-1]])
    return np.array(path[::-1])


class _Labeller:
    def __init__(self, model: LanguageModel, penalty: float):
        self._model, self._penalty = model, penalty
        self._clear()

    def _clear(self) -> None:
        self._known: dict[str, int] = {}
        self._scores = np.zeros((0, len(self._model.languages)), np.float32)

    def _score(self, texts: list[list[str]]) -> list[np.ndarray]:
        together = set(chain.from_iterable(texts))
        new = together.difference(self._known)
        if len(self._known) + len(new) > REMEMBERED_WORDS:
            self._clear()
            new = together
        if new:
            ordered = list(new)
            self._known.update(zip(ordered, range(len(self._known), len(self._known) + len(ordered))))
            self._scores = np.concatenate([self._scores, self._model.scores(ordered)])
        return [self._scores[np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))] for words in texts]

    def label(self, texts: list[str | None]) -> Iterator[dict]:
        """Language, score and spans of each text."""
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            waiting.append(WORD.findall(text.lower()) if text and self._model.languages else [])
            size += len(waiting[-1])
            if size >= WORDS_AT_ONCE:
                yield from map(self._one, waiting, self._score(waiting))
                waiting, size = [], 0
        yield from map(self._one, waiting, self._score(waiting))

    def _one(self, words: list[str], scores: np.ndarray) -> dict:
        if not any(c.isalpha() for word in words for c in word):  # nothing, or only signs such as fractions
            return {"lang": "und", "score": 0.0, "spans": []}
        path = best_path(scores, self._penalty)
        starts = np.flatnonzero(np.concatenate([[True], path[1:] != path[:-1]])).tolist()
        names = self._model.languages
        if len(starts) == 1:
            return {"lang": names[path[0]], "score": 1.0, "spans": [{"start": 0, "end": len(words), "lang": names[path[0]]}]}
        letters = np.bincount(path, weights=np.fromiter(map(len, words), np.int64, len(words)), minlength=len(names))
        spans = [{"start": a, "end": b, "lang": names[path[a]]} for a, b in zip(starts, [*starts[1:], len(words)])]
        return {"lang": names[int(letters.argmax())], "score": float(letters.max() / letters.sum()), "spans": spans}


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 12.0) -> DataFrame:
    """``docs`` with a struct ``language``: ``lang``, ``score`` and ``spans``.

    ``lang`` has most of the letters, and ``score`` is its share of them. Spans count words, which are
    runs of letters. Null texts and texts without letters are ``und`` with score 0 and no spans. The
    model goes to every task; its size depends on the number of languages alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = StructType().add("start", LongType()).add("end", LongType()).add("lang", StringType())
    kind = StructType().add("lang", StringType()).add("score", DoubleType()).add("spans", ArrayType(span))
    arrow = pa.struct([("lang", pa.string()), ("score", pa.float64()),
                       ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])))])
    labellers: list[_Labeller] = []

    def languages(batch: pa.RecordBatch) -> pa.Array:
        if not labellers:
            labellers.append(_Labeller(shared.value, penalty))
        return pa.array(labellers[0].label(batch.column(text).to_pylist()), arrow)

    return with_arrow_column(docs, "language", kind, languages)
