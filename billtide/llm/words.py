"""Texts as numbered words that tokenizers encode apart, and words encoded many at a time."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from itertools import chain, islice

import numpy as np

from billtide.llm.pieces import CHARACTERS_AT_ONCE, sections

#: ASCII punctuation but the apostrophe, which byte-level vocabularies join to letters behind it.
PUNCTUATION = r"!-&(-/:-@\[-`{-~"
#: Letters; the numerals among ``\w`` that vocabularies join to punctuation are left out.
LETTER = r"[^\W\d_²³¹¼-¾]"
#: Words end before a space or line feed behind other text, and between a letter and punctuation. Neither
#: byte-level patterns nor pieces of one script join characters across these places.
WORDS = re.compile(rf" {LETTER}++(?=[{PUNCTUATION} \n]|\Z)|[{PUNCTUATION}]++(?=[ \n]|\Z)|\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
JOINED_WORDS = 256


def byte_level_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of every id; added tokens, which have other characters, stand for their own text."""
    alphabet = byte_level_alphabet()
    tokens = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for entry, id in vocabulary.items():
        tokens[id] = bytes(map(alphabet.__getitem__, entry)) if alphabet.keys() >= set(entry) else entry.encode()
    return tokens


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``starts[k] .. starts[k] + counts[k] - 1`` of all k, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class WordNumbers:
    """Numbers words in the order in which they first come."""

    def __init__(self, find: Callable[[str], list[str]] = WORDS.findall):
        self._find, self._seen = find, 0
        self._index: defaultdict[str, int] = defaultdict()
        self._index.default_factory = self._index.__len__

    def __len__(self) -> int:
        return len(self._index)

    def number(self, text: str) -> np.ndarray:
        if len(text) > CHARACTERS_AT_ONCE and self._find == WORDS.findall:
            return np.concatenate([self._numbers(part) for part in sections(text)])
        return self._numbers(text)

    def _numbers(self, text: str) -> np.ndarray:
        words = self._find(text)
        return np.fromiter(map(self._index.__getitem__, words), np.int32, len(words))

    def new(self) -> list[str]:
        """The words numbered since the last call."""
        found = [*islice(reversed(self._index), len(self._index) - self._seen)]
        self._seen = len(self._index)
        return found[::-1]


def encode_words(words: list[str], encode: Callable[[list[str]], list[list[int]]], alone: Callable[[list[str]], list[list[int]]],
                 tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, one after another, and how many each word has.

    Words that begin with a space and end in text are joined to longer texts for ``encode``, and their ids
    are told apart by the bytes of ``tokens``. All others, and those whose bytes a tokenizer changes, go to
    ``alone`` one by one.
    """
    joined = [k for k, word in enumerate(words) if word[0] == " " and not word[-1].isspace()]
    single = [k for k, word in enumerate(words) if word[0] != " " or word[-1].isspace()]
    groups = [joined[at:at + JOINED_WORDS] for at in range(0, len(joined), JOINED_WORDS)]
    texts = ["".join(map(words.__getitem__, group)) for group in groups]
    kept, order = [], []
    for group, text, ids in zip(groups, texts, encode(texts)):
        if b"".join(map(tokens.__getitem__, ids)) == text.encode():
            kept.append(ids)
            order += group
        else:
            single += group
    flat = np.fromiter(chain.from_iterable(kept), np.int32)
    ends = np.cumsum(np.fromiter(map(len, map(tokens.__getitem__, flat.tolist())), np.int64, len(flat)))
    sizes = np.cumsum(np.fromiter((len(words[k].encode()) for k in order), np.int64, len(order)))
    counts = np.diff(np.searchsorted(ends, sizes, side="right"), prepend=0)

    found = alone([words[k] for k in single])
    flat = np.append(flat, np.fromiter(chain.from_iterable(found), np.int32))
    counts = np.append(counts, np.array([*map(len, found)], np.int64)).astype(np.int64)
    starts = np.cumsum(counts) - counts
    place = np.empty(len(words), np.int64)
    place[np.array(order + single, np.int64)] = np.arange(len(words))
    return flat[spread(starts[place], counts[place])], counts[place]


class Growing:
    """An array that is appended to without copying it each time."""

    def __init__(self, kind: type):
        self._space, self._size = np.zeros(1 << 16, kind), 0

    def append(self, values: np.ndarray) -> None:
        end = self._size + len(values)
        if end > len(self._space):
            self._space = np.concatenate([self._space[:self._size], np.zeros(max(end, len(self._space)), self._space.dtype)])
        self._space[self._size:end] = values
        self._size = end

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self._space[at]


class WordIds:
    """The ids of texts, with every word encoded once; beyond ``remembered`` words it starts over."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes], remembered: int):
        self._encode, self._tokens, self._remembered = encode, tokens, remembered
        self._clear()

    def _clear(self) -> None:
        self._numbers = WordNumbers()
        self._ids, self._starts, self._counts = Growing(np.int32), Growing(np.int64), Growing(np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self._numbers) > self._remembered:
            self._clear()
        numbered = [self._numbers.number(text) for text in texts]
        if new := self._numbers.new():
            ids, counts = encode_words(new, self._encode, self._encode, self._tokens)
            self._starts.append(len(self._ids) + np.cumsum(counts) - counts)
            self._counts.append(counts)
            self._ids.append(ids)
        words = np.concatenate(numbered) if numbered else np.zeros(0, np.int32)
        counts = self._counts[words]
        flat = self._ids[spread(self._starts[words], counts)]
        ends = np.append(0, np.cumsum(counts))[np.cumsum([*map(len, numbered)], dtype=np.int64)].tolist()
        return [flat[start:end] for start, end in zip([0, *ends], ends)]
