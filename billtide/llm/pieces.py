"""Texts to token ids piece by piece, remembering the ids of pieces seen before."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

#: How byte-level BPE vocabularies cut a text into the pieces that are merged separately.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space before which every piece ends and at which a new one begins.
CLEAN_CUT = re.compile(r"(?<=\w)(?= \w)")
#: All characters up to U+0377 are assigned.
BEYOND_LATIN = re.compile("[^\0-\u0377]")
REMEMBERED_PIECES = 400_000
CHARACTERS_AT_ONCE = 1 << 21


def sections(text: str) -> Iterator[str]:
    """``text`` in parts of about ``CHARACTERS_AT_ONCE`` that have the same pieces as the whole."""
    start = 0
    while len(text) - start > CHARACTERS_AT_ONCE and (cut := CLEAN_CUT.search(text, start + CHARACTERS_AT_ONCE)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def has_unassigned(text: str) -> bool:
    """Whether ``text`` has characters that a tokenizer's newer or older Unicode tables may class otherwise."""
    return (not text.isascii() and BEYOND_LATIN.search(text) is not None
            and any(unicodedata.category(c) == "Cn" for c in set(text)))


def with_arrow_column(frame: DataFrame, name: str, kind: DataType,
                      make: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """``frame`` with a column made from whole Arrow batches; a column of that name is replaced."""
    schema = StructType([f for f in frame.schema.fields if f.name != name]).add(name, kind)

    def added(batches):
        for batch in batches:
            kept = [column for column, field in zip(batch.columns, batch.schema.names) if field != name]
            yield pa.RecordBatch.from_arrays([*kept, make(batch)], schema.names)

    return frame.mapInArrow(added, schema)


class PieceEncoder:
    """Encodes texts by a function that cuts them and one from new pieces to their packed int32 ids.

    A worker keeps up to ``remembered`` pieces and then only those in use, so its memory is bounded.
    """

    def __init__(self, find: Callable[[str], list[str]], encode: Callable[[list[str]], list[bytes]],
                 remembered: int = REMEMBERED_PIECES):
        self._limit = remembered
        self._find = find
        self._encode = encode
        self._known: dict[str, bytes] = {}

    def pack(self, texts: list[list[str]]) -> list[bytes]:
        """The packed ids of texts given as pieces."""
        together = set(chain.from_iterable(texts))
        new = together.difference(self._known)
        if len(self._known) + len(new) > self._limit:
            self._known = {piece: self._known[piece] for piece in together.difference(new)}
        if new:
            ordered = list(new)
            self._known.update(zip(ordered, self._encode(ordered)))
        return [b"".join(map(self._known.__getitem__, pieces)) for pieces in texts]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """One list of ids per text; texts are taken together until they fill ``CHARACTERS_AT_ONCE``."""
        packed: list[bytes] = []
        waiting: list[list[str]] = []
        length = 0
        for text in texts:
            length += len(text)
            if length > CHARACTERS_AT_ONCE:
                packed += self.pack(waiting)
                waiting, length = [], len(text)
            if length > CHARACTERS_AT_ONCE:
                packed.append(b"".join(self.pack([self._find(part)])[0] for part in sections(text)))
                length = 0
            else:
                waiting.append(self._find(text))
        packed += self.pack(waiting)
        offsets = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                        pa.array(np.frombuffer(b"".join(packed), np.int32)))
