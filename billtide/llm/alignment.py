"""How the tokens of two tokenizers match, within every document and over the whole corpus.

Offsets at which a token of both tokenizers ends cut a text into groups; the tokens of a group are
linked. Most groups hold one token of each with the same bytes. Which these are is known from the two
vocabularies alone, so their documents are counted in vectors as long as a vocabulary, and only the
links of irregular groups are shuffled as pairs. Words never share a group, so each is aligned once.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from billtide.llm.words import LETTER, PUNCTUATION, WORDS, WordNumbers, byte_level_tokens, encode_words, spread
from billtide.session import Scratch

SPACE = "▁"
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
#: Text that is aligned at once, and words that a worker remembers.
CHUNK_CHARACTERS = 1 << 20
REMEMBERED_WORDS = 150_000
MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def _tally(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of the weights of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]


class WordAligner:
    """Aligns texts word by word and remembers each word's groups and links.

    Words are numbered as they come. ``starts`` and ``links`` give the distinct links of each, as
    numbers of ``pairs``, and ``times`` how often each occurs in the word.
    """

    def __init__(self, definition_a: str, model_b: bytes):
        self._a = Tokenizer.from_str(definition_a)
        cut = self._a.pre_tokenizer
        if type(cut).__name__ != "ByteLevel" or cut.add_prefix_space or self._a.normalizer is not None:
            raise ValueError("the first tokenizer must be byte-level, without a normalizer or prefix space")
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model_b)
        self.bytes_a = byte_level_tokens(self._a.get_vocab())
        pieces = [self._b.id_to_piece(k) for k in range(self._b.get_piece_size())]
        self.bytes_b = [bytes([int(code[1], 16)]) if (code := BYTE_PIECE.fullmatch(piece)) else piece.replace(SPACE, " ").encode()
                        for piece in pieces]
        written = [piece for k, piece in enumerate(pieces) if not (self._b.is_control(k) or self._b.is_unknown(k) or self._b.is_byte(k))]
        apart = not any(re.search(rf"\n|[^{SPACE}]{SPACE}|{LETTER}[{PUNCTUATION}]", piece) for piece in written)
        self._words = WORDS.findall if apart else lambda text: [text]
        self._length_a = np.array([*map(len, self.bytes_a)], np.int64)
        self._length_b = np.array([*map(len, self.bytes_b)], np.int64)
        by_bytes = {text: id for id, text in reversed([*enumerate(self.bytes_b)])}
        self.same_bytes = np.array([by_bytes.get(text, -1) for text in self.bytes_a], np.int64)
        self._cells: list[str] = []
        self.clear()

    def clear(self) -> None:
        self._numbers = WordNumbers(self._words)
        self._pair_index: defaultdict[int, int] = defaultdict()
        self._pair_index.default_factory = self._pair_index.__len__
        self.measures = np.zeros((0, len(MEASURES)), np.int64)
        self.whole = np.zeros(0, bool)
        self.groups: list[str] = []
        self.starts, self.links, self.times = np.zeros(1, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.pairs = np.zeros(0, np.int64)

    def number(self, text: str) -> np.ndarray:
        """The numbers of the words of a space and ``text``."""
        return self._numbers.number(" " + text)

    def is_full(self) -> bool:
        return len(self._numbers) > REMEMBERED_WORDS

    def _encode_a(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self._a.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_b(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that begin with a space, which the library adds itself."""
        return self._b.encode([text[1:] for text in texts], num_threads=1)

    def _encode_b_alone(self, words: list[str]) -> list[list[int]]:
        """Ids of any words: a line feed, which joins with nothing, holds off the space that the library adds."""
        return [ids[2:] for ids in self._b.encode(["\n" + word for word in words], num_threads=1)]

    def align_new(self) -> None:
        """Align the words numbered since the last call."""
        words = self._numbers.new()
        if not words:
            return
        a, n_a = encode_words(words, self._encode_a, self._encode_a, self.bytes_a)
        b, n_b = encode_words(words, self._encode_b, self._encode_b_alone, self.bytes_b)
        whole = np.ones(len(words), bool)
        if not self._joined(a, self.bytes_a) == self._joined(b, self.bytes_b) == "".join(words).encode():
            own, other = (np.split(ids, np.cumsum(n)[:-1]) for ids, n in ((a, n_a), (b, n_b)))
            whole = np.array([self._joined(i, self.bytes_a) == self._joined(j, self.bytes_b) == word.encode()
                              for word, i, j in zip(words, own, other)])
            a, b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)]
            n_a, n_b = n_a * whole, n_b * whole
        ends_a, ends_b = np.cumsum(self._length_a[a]), np.cumsum(self._length_b[b])
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        count_a, count_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))
        word = np.repeat(np.arange(len(words)), n_a)[np.cumsum(count_a) - 1]
        n_groups = np.bincount(word, minlength=len(words))
        n_links = np.bincount(word, count_a * count_b, minlength=len(words)).astype(np.int64)

        pair, times, n_pairs = self._link(a, b, group_a, group_b, count_a, count_b, word, len(words))
        distinct, place = np.unique(pair, return_inverse=True)
        number = np.fromiter(map(self._pair_index.__getitem__, distinct.tolist()), np.int32, len(distinct))
        known = np.zeros(len(self._pair_index), np.int64)
        known[:len(self.pairs)] = self.pairs
        known[number] = distinct
        self.pairs = known
        self.links, self.times = np.append(self.links, number[place]), np.append(self.times, times)
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(n_pairs))
        self.measures = np.concatenate([self.measures, np.stack([n_a, n_b, n_groups, n_links], 1)])
        self.whole = np.append(self.whole, whole)
        self.groups += self._written(a, b, group_a, group_b, n_a + n_b)

    @staticmethod
    def _joined(ids: np.ndarray, tokens: list[bytes]) -> bytes:
        return b"".join(map(tokens.__getitem__, ids.tolist()))

    def _link(self, a, b, group_a, group_b, count_a, count_b, word, n_words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked pairs in the order of words, how often each occurs, and how many each word has.

        Groups of one token each give their pair at once. In others, equal tokens count once with their
        number, so that long runs of one character stay short.
        """
        plain = (count_a == 1) & (count_b == 1)
        one = a[plain[group_a]].astype(np.int64) << 32 | b[plain[group_b]]
        left, right = ~plain[group_a], ~plain[group_b]
        size = np.int64(max(len(self.bytes_a), len(self.bytes_b)))
        keys_a, times_a = _tally(group_a[left] * size + a[left], np.ones(left.sum(), np.int64))
        keys_b, times_b = _tally(group_b[right] * size + b[right], np.ones(right.sum(), np.int64))
        own, distinct_b = keys_a // size, np.bincount(keys_b // size, minlength=len(plain))
        partner = spread((np.cumsum(distinct_b) - distinct_b)[own], distinct_b[own])
        link = np.repeat(np.arange(len(keys_a)), distinct_b[own])
        pairs = np.append(one, (keys_a[link] % size) << 32 | keys_b[partner] % size)
        times = np.append(np.ones(len(one), np.int64), times_a[link] * times_b[partner])
        owner = np.append(word[plain], word[own[link]])
        order = np.argsort(owner, kind="stable")
        return pairs[order], times[order], np.bincount(owner, minlength=n_words)

    def _written(self, a, b, group_a, group_b, lengths) -> list[str]:
        """Each word's groups as ``a1,a2|b1;a3|b2,b3``."""
        size = max(len(self.bytes_a), len(self.bytes_b))
        cells = np.concatenate([a + size * (np.diff(group_a, prepend=-1) != 0), b + size * (2 + (np.diff(group_b, prepend=-1) != 0))])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        if not self._cells:
            self._cells = [mark + str(id) for mark in ",;,|" for id in range(size)]
        ordered = [*map(self._cells.__getitem__, cells[order].tolist())]
        ends = np.cumsum(lengths).tolist()
        return ["".join(ordered[start:end])[1:] for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def _aligner(definition_a: str, model_b: bytes) -> WordAligner:
    return WordAligner(definition_a, model_b)


def _align_chunk(aligner: WordAligner, texts: list[str]) -> dict:
    """Measures and digests of each text, and for all of them together the distinct links with their documents."""
    if aligner.is_full():
        aligner.clear()
    numbered = [aligner.number(text) if text else np.zeros(0, np.int64) for text in texts]
    aligner.align_new()
    for k, words in enumerate(numbered):
        if not aligner.whole[words].all():
            numbered[k] = words[:0]
    lengths = np.array([*map(len, numbered)])
    words = np.concatenate(numbered) if numbered else np.zeros(0, np.int64)
    doc = np.repeat(np.arange(len(texts)), lengths)
    measures = np.stack([np.bincount(doc, aligner.measures[words, k], len(texts)) for k in range(len(MEASURES))]).astype(np.int64)
    digests = [hashlib.sha256(";".join(map(aligner.groups.__getitem__, own.tolist())).encode()).hexdigest() if len(own) else ""
               for own in numbered]

    size = np.int64(max(1, len(aligner.groups)))
    used, times = _tally(doc * size + words, np.ones(len(words), np.int64))
    word = used % size
    count = np.diff(aligner.starts)[word]
    at = spread(aligner.starts[word], count)
    size_pairs = np.int64(max(1, len(aligner.pairs)))
    held, weight = _tally(np.repeat(used // size, count) * size_pairs + aligner.links[at], np.repeat(times, count) * aligner.times[at])
    in_docs = np.bincount(held % size_pairs, minlength=len(aligner.pairs))
    present = np.flatnonzero(in_docs)
    a, b = aligner.pairs[present] >> 32, aligner.pairs[present] & 0xFFFFFFFF
    plain = aligner.same_bytes[a] == b
    # Plain links come first and are named by their token alone.
    order = np.argsort(~plain, kind="stable")
    place = np.zeros(len(aligner.pairs), np.int32)
    place[present[order]] = np.arange(len(present), dtype=np.int32)
    return {"measures": measures.astype("<i8").tobytes(), "digests": digests,
            "n_distinct": np.bincount(held // size_pairs, minlength=len(texts)).astype("<i4").tobytes(),
            "held": place[held % size_pairs].astype("<i4").tobytes(), "times": weight.astype("<i8").tobytes(),
            "plain": a[plain].astype("<i4").tobytes(), "plain_documents": in_docs[present[plain]].astype("<i8").tobytes(),
            "pairs": aligner.pairs[present[~plain]], "pair_documents": in_docs[present[~plain]]}


class Alignment:
    """The documents of ``docs`` aligned between two tokenizers, kept on shared storage until :meth:`remove`.

    ``tokenizer_a`` is the path of a byte-level definition for the tokenizers library and reads a space and
    the text; ``tokenizer_b`` that of a sentencepiece model, which adds the space itself. Special strings in
    texts are plain text. Null and empty texts, and those that a tokenizer does not keep byte for byte, have
    no tokens. Rows that repeat an id each count as a document. Columns besides ``id`` and ``text`` are not read.
    """

    def __init__(self, docs: DataFrame, tokenizer_a: str, tokenizer_b: str, id: str = "doc_id", text: str = "text"):
        spark = docs.sparkSession
        with open(tokenizer_a, encoding="utf-8") as a, open(tokenizer_b, "rb") as b:
            read = (a.read(), b.read())
        files = spark.sparkContext.broadcast(read)
        self._size = max(Tokenizer.from_str(read[0]).get_vocab().values()) + 1
        self._id, self._kind = id, docs.schema[id].dataType
        self._scratch = Scratch(spark, "alignment")
        schema = (StructType().add("chunk", LongType()).add("ids", ArrayType(self._kind)).add("measures", BinaryType())
                  .add("digests", ArrayType(StringType())).add("n_distinct", BinaryType()).add("held", BinaryType())
                  .add("times", BinaryType()).add("plain", BinaryType()).add("plain_documents", BinaryType())
                  .add("pairs", ArrayType(LongType())).add("pair_documents", ArrayType(LongType())))

        def chunks(batches):
            aligner, number = _aligner(*files.value), TaskContext.get().partitionId() << 32
            ids, texts, size = [], [], 0

            def chunk(kind: pa.DataType) -> pa.RecordBatch:
                found = {"chunk": number, "ids": ids} | _align_chunk(aligner, texts)
                kinds = [pa.int64(), pa.list_(kind), pa.binary(), pa.list_(pa.string()), *[pa.binary()] * 5, *[pa.list_(pa.int64())] * 2]
                return pa.RecordBatch.from_arrays([pa.array([found[name]], kind) for name, kind in zip(schema.names, kinds)], schema.names)

            for batch in batches:
                for own, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids.append(own)
                    texts.append(value.as_py() or "")
                    size += len(texts[-1])
                    if size >= CHUNK_CHARACTERS:
                        yield chunk(batch.column(0).type)
                        ids, texts, size, number = [], [], 0, number + 1
            if ids:
                yield chunk(batch.column(0).type)
            # Workers live on through the shuffles that follow, which need the memory.
            aligner.clear()
            pa.default_memory_pool().release_unused()

        self._chunks = self._scratch.store(docs.select(id, text).mapInArrow(chunks, schema))
        self._pairs = self._scratch.store(self._count_pairs())

    def _count_pairs(self) -> DataFrame:
        pair = F.arrays_zip("pairs", "pair_documents")
        return (self._chunks.select(F.inline(pair)).groupBy("pairs").agg(F.sum("pair_documents").alias("documents"))
                .select(F.shiftright("pairs", 32).cast("int").alias("a_id"), F.col("pairs").bitwiseAND(0xFFFFFFFF).cast("int").alias("b_id"), "documents"))

    def _plain_documents(self) -> np.ndarray:
        """Documents of each plain link by its first token: one vector as long as the vocabulary."""
        size = self._size

        def add_up(batches):
            total = np.zeros(size, np.int64)
            for batch in batches:
                for ids, documents in zip(batch["plain"], batch["plain_documents"]):
                    total[np.frombuffer(ids.as_py(), "<i4")] += np.frombuffer(documents.as_py(), "<i8")
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["a_id", "documents"])

        summed = self._chunks.select("plain", "plain_documents").mapInArrow(add_up, "a_id long, documents long")
        rows = summed.groupBy("a_id").agg(F.sum("documents").alias("documents")).toArrow()  # at most one row a vocabulary entry
        return self._vector(rows)

    def _vector(self, rows: pa.Table) -> np.ndarray:
        vector = np.zeros(self._size, np.int64)
        vector[rows["a_id"].to_numpy()] = rows["documents"].to_numpy()
        return vector

    def irregular_pairs(self) -> DataFrame:
        """``a_id, b_id, documents``: linked ids that differ in bytes, and how many documents hold the link."""
        return self._pairs

    def documents(self) -> DataFrame:
        """Per document: tokens, groups, links, the groups' digest, and how common its links are in the corpus.

        ``n_best`` counts the links whose pair is held by as many documents as any pair of its first id, and
        ``count_sum`` adds up the documents of all links.
        """
        plain = self._plain_documents()
        best = self._vector(self._pairs.groupBy("a_id").agg(F.max("documents").alias("documents")).toArrow())  # as above
        vectors = self._chunks.sparkSession.sparkContext.broadcast((plain, np.maximum(plain, best)))
        asked = (self._chunks.select(F.col("chunk").alias("asked_by"), F.posexplode("pairs").alias("at", "pair"))
                 .withColumns({"a_id": F.shiftright("pair", 32).cast("int"), "b_id": F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int")}))
        answers = asked.join(self._pairs, ["a_id", "b_id"]).select("asked_by", "at", "a_id", "documents")
        schema = StructType().add(self._id, self._kind)
        for name in (*MEASURES, "n_best", "count_sum"):
            schema = schema.add(name, LongType())
        schema = schema.add("groups_sha256", StringType())

        def rate(chunks: pa.Table, answers: pa.Table) -> pa.Table:
            plain, best = vectors.value
            one = {name: chunks[name][0] for name in chunks.schema.names}
            order = np.argsort(answers["at"].to_numpy())
            tokens = np.append(np.frombuffer(one["plain"].as_py(), "<i4"), answers["a_id"].to_numpy()[order])
            own = np.frombuffer(one["plain"].as_py(), "<i4")
            counts = np.append(plain[own], answers["documents"].to_numpy()[order])
            held, times = np.frombuffer(one["held"].as_py(), "<i4"), np.frombuffer(one["times"].as_py(), "<i8")
            n_distinct = np.frombuffer(one["n_distinct"].as_py(), "<i4")
            ends = np.append(0, np.cumsum(n_distinct, dtype=np.int64))
            add = lambda values: np.diff(np.append(0, np.cumsum(values))[ends])
            measures = np.frombuffer(one["measures"].as_py(), "<i8").reshape(len(MEASURES), -1)
            columns = [one["ids"].values, *map(pa.array, measures), pa.array(add(times * (counts == best[tokens])[held])),
                       pa.array(add(times * counts[held])), one["digests"].values]
            return pa.Table.from_arrays(columns, schema.names)

        stored = self._chunks.drop("plain_documents", "pairs", "pair_documents")
        return stored.groupBy("chunk").cogroup(answers.groupBy("asked_by")).applyInArrow(rate, schema)

    def remove(self) -> None:
        """Delete the stored tables; frames made from them can't be read afterwards."""
        self._scratch.remove()
