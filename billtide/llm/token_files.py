"""Corpora as compact files of token ids.

A file holds blocks of whole documents in ascending id order. Within a block, tokens are renumbered by
falling frequency, so that most fit one byte. Each number takes one to four bytes; how many is kept in
separate control bytes, four numbers to a byte. Decoding looks the lengths of a control byte up in a
table and gathers all numbers of a block at once. Blocks are rows of Parquet files, which any store
that Spark can write to takes, and which appear only when a write has succeeded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType
from tokenizers import Tokenizer

from billtide.llm.pieces import has_unassigned
from billtide.llm.words import WordIds, byte_level_tokens

BLOCK_TOKENS = 1 << 20
REMEMBERED_WORDS = 500_000
#: Small enough for arrays to reuse the memory of earlier ones.
CHARACTERS_AT_ONCE = 1 << 18
#: Byte lengths of the four numbers that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
LOW_BYTES = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    wide = np.ascontiguousarray(numbers, "<u4")
    extra = (wide > 0xFF).astype(np.uint8) + (wide > 0xFFFF) + (wide > 0xFFFFFF)
    data = wide.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    codes = np.zeros((len(wide) + 3) // 4 * 4, np.uint8)
    codes[:len(wide)] = extra
    codes = codes.reshape(-1, 4)
    return (codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6).tobytes(), data.tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`pack_numbers` packed."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    ends = np.cumsum(lengths)
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    at = ends - lengths
    words = padded[at].astype(np.uint32)
    for k in range(1, 4):
        more = np.flatnonzero(lengths > k) if k > 1 else slice(None)
        words[more] |= padded[at[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return words & LOW_BYTES[lengths]


class LibraryEncoder:
    """Encodes texts with the tokenizers library, asking it once for each word that texts share."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        cut = self._tokenizer.pre_tokenizer
        self._by_word = (type(cut).__name__ == "ByteLevel" and not cut.add_prefix_space
                         and self._tokenizer.normalizer is None)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._words = WordIds(self._library, byte_level_tokens(self._tokenizer.get_vocab()) if self._by_word else [], REMEMBERED_WORDS)

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [text.ids for text in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; texts are taken together until they fill ``CHARACTERS_AT_ONCE``."""
        waiting, length = [], 0
        for text in texts:
            waiting.append(text)
            length += len(text)
            if length >= CHARACTERS_AT_ONCE:
                yield from self._together(waiting)
                waiting, length = [], 0
        yield from self._together(waiting)

    def _together(self, texts: list[str]) -> list[np.ndarray]:
        whole = [k for k, text in enumerate(texts)
                 if not self._by_word or any(s in text for s in self._special) or has_unassigned(text)]
        apart = set(whole)
        out = self._words.encode(["" if k in apart else text for k, text in enumerate(texts)])
        for k, ids in zip(whole, self._library([texts[k] for k in whole])):
            out[k] = np.array(ids, np.int32)
        return out


@lru_cache(maxsize=2)
def _encoder(definition: str) -> LibraryEncoder:
    return LibraryEncoder(definition)


def _block(numbers: list[np.ndarray]) -> tuple[bytes, bytes, bytes]:
    """Renumbering table, control bytes and data bytes of a block's documents."""
    ids = np.concatenate(numbers)
    counts = np.bincount(ids)
    table = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), np.uint32)
    rank[table] = np.arange(len(table), dtype=np.uint32)
    return table.tobytes(), *pack_numbers(rank[ids])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, id: str = "doc_id",
                      text: str = "text") -> None:
    """Write the token ids of every whole text to ``folder``, each document followed by ``end_id``.

    Documents are in ascending id order, null ids first; rows that repeat an id stay next to each other.
    A null text counts as empty and is written as ``end_id`` alone. An empty table gives no blocks.
    """
    with open(tokenizer_file, encoding="utf-8") as lines:
        definition = docs.sparkSession.sparkContext.broadcast(lines.read())
    kind = docs.schema[id].dataType
    schema = (StructType().add("shard", IntegerType()).add("tokens_before", LongType())
              .add("ids", ArrayType(kind)).add("lengths", ArrayType(LongType()))
              .add("table", BinaryType()).add("control", BinaryType()).add("data", BinaryType()))

    def blocks(batches):
        shard, before = TaskContext.get().partitionId(), 0
        numbers: list[np.ndarray] = []
        ids: list = []

        def block(id_kind: pa.DataType) -> pa.RecordBatch:
            kinds = [pa.int32(), pa.int64(), pa.list_(id_kind), pa.list_(pa.int64()), *[pa.binary()] * 3]
            row = [shard, before, ids, [len(n) for n in numbers], *_block(numbers)]
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], schema.names)

        encoder, size = _encoder(definition.value), 0
        for batch in batches:
            encoded = encoder.encode([value or "" for value in batch.column(1).to_pylist()])
            for own, found in zip(batch.column(0).to_pylist(), encoded):
                numbers.append(np.append(found, np.int32(end_id)))
                ids.append(own)
                size += len(found) + 1
                if size >= BLOCK_TOKENS:
                    yield block(batch.column(0).type)
                    before, size, numbers, ids = before + size, 0, [], []
        if numbers:
            yield block(batch.column(0).type)

    ordered = docs.select(id, text).repartitionByRange(F.col(id)).sortWithinPartitions(id)
    ordered.mapInArrow(blocks, schema).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, id: str = "doc_id") -> DataFrame:
    """``<id>, start, n_tokens, token_ids`` per document of :func:`write_token_files`.

    ``start`` counts the ids of all documents before it, and ``token_ids`` holds its own as
    little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(folder)
    # One row per file that was written: a window over all of them stays small.
    shards = (stored.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
              .withColumn("first", F.sum("n").over(Window.orderBy("shard")) - F.col("n")).select("shard", "first"))
    kind = stored.schema["ids"].dataType.elementType
    schema = StructType().add(id, kind).add("start", LongType()).add("n_tokens", LongType()).add("token_ids", BinaryType())

    def documents(batches):
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch.column(k)[row] for k, name in enumerate(batch.schema.names)}
                lengths = one["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                ranks = unpack_numbers(one["control"].as_py(), one["data"].as_py(), int(ends[-1]))
                tokens = np.frombuffer(one["table"].as_py(), "<u4")[ranks]
                bytes_ = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(np.append(0, 4 * ends)), pa.py_buffer(tokens)])
                starts = one["first"].as_py() + one["tokens_before"].as_py() + ends - lengths
                yield pa.RecordBatch.from_arrays([one["ids"].values, pa.array(starts), pa.array(lengths),
                                                  bytes_.cast(pa.binary())], schema.names)

    return stored.join(F.broadcast(shards), "shard").mapInArrow(documents, schema)
