"""Token counts of whole texts by a compiled finite-state transducer.

A byte-level BPE tokenizer is compiled into a transducer over runs of like characters. It has three
states, by what is still waiting for the next run: nothing, one space, or one apostrophe. Each
transition says how many tokens it emits, which the tokenizer library itself counts when a run is first
met in that state. A run is then a map from state to state; the maps compose, so all states of a chunk
of text are found by a parallel prefix scan, and chunks compose the same way.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from billtide.llm.pieces import CHARACTERS_AT_ONCE, has_unassigned, sections, with_arrow_column

RUNS = regex.compile(r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+")
EMPTY, SPACE, APOSTROPHE = range(3)
WAITING = ("", " ", "'")
#: Runs that a worker keeps compiled; beyond them it starts over.
COMPILED_RUNS = 400_000


class LastRun(str):
    """A run that ends its text: nothing waits behind it."""

    __slots__ = ()
    __hash__ = str.__hash__

    def __eq__(self, other) -> bool:
        return type(other) is LastRun and str.__eq__(self, other)


class TokenCounter:
    """Counts the tokens of texts as ``tokenizer`` does, without begin, end or padding tokens."""

    def __init__(self, tokenizer: Tokenizer):
        cut = tokenizer.pre_tokenizer
        if type(cut).__name__ != "ByteLevel" or cut.add_prefix_space or tokenizer.normalizer is not None:
            raise ValueError("only byte-level tokenizers without a normalizer or prefix space can be compiled")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. Texts with special strings, or with characters on which Unicode versions
        differ, are left to the library."""
        totals, parts, owners, length = [0] * len(texts), [], [], 0

        def flush() -> None:
            nonlocal length
            for owner, n in zip(owners, self._count([RUNS.findall(part) for part in parts])):
                totals[owner] += n
            parts.clear()
            owners.clear()
            length = 0

        for k, text in enumerate(texts):
            if any(special in text for special in self._special) or has_unassigned(text):
                totals[k] = self._library([text])[0]
                continue
            for part in sections(text):
                parts.append(part)
                owners.append(k)
                length += len(part)
                if length >= CHARACTERS_AT_ONCE:
                    flush()
        flush()
        return totals

    def _library(self, texts: list[str]) -> list[int]:
        return [len(found) for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _clear(self) -> None:
        self._ids: dict[str, int] = {}
        self._runs: list[str] = []
        self._next = np.zeros((0, 3), np.int8)
        self._emits = np.zeros((0, 3), np.int32)

    def _compile(self, runs: list[str]) -> None:
        """New rows of the transition table; emissions stay open (-1) until a state needs them."""
        self._ids.update(zip(runs, range(len(self._ids), len(self._ids) + len(runs))))
        self._runs += runs
        after = np.zeros((len(runs), 3), np.int8)
        for k, run in enumerate(runs):
            if run == "'":
                after[k, EMPTY] = APOSTROPHE
            elif run[-1] == " " and type(run) is str:
                after[k] = SPACE
        self._next = np.concatenate([self._next, after])
        self._emits = np.concatenate([self._emits, np.full(after.shape, -1, np.int32)])

    def _emission(self, run: int, state: int) -> list[str]:
        """The texts whose tokens the transition emits."""
        text, waiting = self._runs[run], WAITING[state]
        if type(text) is str and text == "'" and state == EMPTY:
            return []
        if type(text) is LastRun or not text.isspace():
            return [waiting + text]
        if text[-1] == " ":  # the last space waits for the next run
            return [waiting, text[:-1]]
        return [waiting, text[:-1], text[-1]]  # white space before other text leaves its last character alone

    def _states(self, runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The state before each run, by a parallel prefix scan. ``starts`` are the first runs of texts."""
        maps = self._next[runs].astype(np.int64)
        maps[starts] = maps[starts, :1]
        reach = 1
        while (undecided := np.flatnonzero((maps != maps[:, :1]).any(axis=1))).size:
            maps[undecided] = np.take_along_axis(maps[undecided], maps[undecided - reach], axis=1)
            reach *= 2
        before = np.concatenate([[EMPTY], maps[:-1, 0]])
        before[starts] = EMPTY
        return before

    def _count(self, texts: list[list[str]]) -> list[int]:
        for runs in texts:
            if runs:
                runs[-1] = LastRun(runs[-1])
        flat = list(chain.from_iterable(texts))
        if not flat:
            return [0] * len(texts)
        new = set(flat).difference(self._ids)
        if len(self._ids) + len(new) > COMPILED_RUNS:
            self._clear()
            new = set(flat)
        self._compile(list(new))
        runs = np.fromiter(map(self._ids.__getitem__, flat), np.int64, len(flat))
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes)
        states = self._states(runs, (ends - sizes)[sizes > 0])
        emitted = self._emits[runs, states]
        if (unknown := emitted < 0).any():
            needed = np.unique(runs[unknown] * 3 + states[unknown])
            emissions = [self._emission(*divmod(k, 3)) for k in needed.tolist()]
            counts = np.cumsum([0, *self._library(list(chain.from_iterable(emissions)))])
            last = np.cumsum([0, *map(len, emissions)])
            self._emits[needed // 3, needed % 3] = np.diff(counts[last])
            emitted = self._emits[runs, states]
        total = np.concatenate([[0], np.cumsum(emitted, dtype=np.int64)])
        return (total[ends] - total[ends - sizes]).tolist()


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(Tokenizer.from_str(definition))


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``: how many tokens the byte-level BPE tokenizer makes of each whole text.

    Special strings inside a text count as the library treats them by default. Null and empty texts
    have no tokens. The driver reads the tokenizer file, whose size does not grow with the corpus.
    """
    with open(tokenizer_file, encoding="utf-8") as lines:
        definition = docs.sparkSession.sparkContext.broadcast(lines.read())

    def counts(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(_counter(definition.value).count([t or "" for t in batch.column(text).to_pylist()]), pa.int64())

    return with_arrow_column(docs, "n_tokens", LongType(), counts)
