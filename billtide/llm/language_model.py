"""Scoring texts with an interpolated word n-gram model learned from the corpus.

The probability of a word after another mixes two maximum-likelihood estimates, that of the pair and that
of the word alone. How much the pair counts depends on how often the first word was seen (deleted
interpolation): for each frequency bucket, expectation-maximisation finds the share that best predicts
training tokens from counts from which the token itself is deleted.

The counts of a corpus fit no single machine. Documents are dealt to chunks; a chunk asks for the counts
of its distinct words and pairs, in hash order, from the shards that add them up. An n-gram is asked for
once in each chunk however frequent it is, so no shard has a hot key.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, IntegerType, LongType, StructField,
                               StructType)

from billtide.session import scratch_path

FACTOR = 0x9E3779B97F4A7C15
CHUNK_BYTES = 12_000_000
HASHED_AT_ONCE = 1 << 20
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: A-Z to a-z, and no byte to zero.
PLAIN = (np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)) + 1).astype(np.uint64)
END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
#: Steps of the ratio between both estimates, a quarter of a power of two each, and where ratio 1 lies.
RATIO_STEPS, RATIO_ONE, RATIOS = 4, 200, 400
BUCKETS = 48


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(FACTOR, -1, 2**64)
    steps = lambda by: np.cumprod(np.where(np.arange(size) == 0, np.uint64(1), np.uint64(by)), dtype=np.uint64)
    return steps(FACTOR), steps(inverse)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts in a row, and how many each text has.

    Tokens are words between ASCII white space, A-Z lower-cased, and one end for each text.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    word = np.concatenate([[False], ~IS_SPACE[raw], [False]])
    border = np.zeros(len(raw) + 1, bool)
    border[ends] = True
    first = np.flatnonzero(word[1:] & (~word[:-1] | border))
    last = np.flatnonzero(word[:-1] & (~word[1:] | border))
    hashes = np.zeros(len(first), np.uint64)
    at = 0
    while at < len(first):
        start = first[at]
        until = max(at + 1, int(np.searchsorted(last, start + HASHED_AT_ONCE, side="right")))
        size = int(last[until - 1] - start)
        up, down = _powers(max(HASHED_AT_ONCE, 1 << size.bit_length()))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(PLAIN[raw[start:start + size]] * up[:size], out=total[1:])
        a, b = first[at:until] - start, last[at:until] - start
        hashes[at:until] = _mixed((total[b] - total[a]) * down[a])
        at = until
    owner = np.searchsorted(ends, first, side="right") - 1
    counts = np.bincount(owner, minlength=len(texts)) + 1
    found = np.full(counts.sum(), END)
    found[np.arange(len(first)) + owner] = hashes
    return found, counts


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, the token before each, the hash of both, and tokens per text."""
    words, counts = tokens(texts)
    before = np.concatenate([[START], words[:-1]])
    before[np.cumsum(counts) - counts] = START
    return words, before, _mixed(before * np.uint64(FACTOR) + words), counts


def _shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard starts and ends in sorted hashes."""
    return np.searchsorted(hashes >> np.uint64(32), np.arange(shards + 1, dtype=np.uint64) * np.uint64(2**32) // np.uint64(shards))


def _text(table: pa.Table) -> pa.Array:
    return pa.concat_arrays(table["text"].chunks) if table.num_rows else pa.array([], pa.string())


class CorpusCounts:
    """Counts of words and pairs in the rows of ``docs`` where ``train`` holds, kept on shared storage.

    ``docs`` has ``id``, ``text`` (never null), ``train`` and ``tune``. Tuning documents have chunks of their own.
    """

    def __init__(self, docs: DataFrame):
        spark = docs.sparkSession
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        chunks = 1 + size // CHUNK_BYTES
        shards = 1 + chunks // 3
        deal = 2 * F.pmod(F.xxhash64("id", "text"), F.lit(chunks)) + F.col("tune").cast("int")
        self.docs = docs.withColumn("chunk", deal)
        asked = (StructType().add("part", IntegerType()).add("chunk", LongType()).add("hashes", BinaryType())
                 .add("counts", BinaryType()))

        def ask(table: pa.Table) -> pa.Table:
            words, _, pairs, sizes = _grams(_text(table))
            train = np.repeat(table["train"].to_numpy(), sizes)
            rows = []
            for kind, hashes in enumerate((words, pairs)):
                order = np.sort(hashes)
                distinct = order[np.concatenate([[True], order[1:] != order[:-1]])]
                known = np.sort(hashes[train])
                counts = (np.searchsorted(known, distinct, "right") - np.searchsorted(known, distinct)).astype(np.uint32)
                cuts = _shards(distinct, shards)
                rows += [(kind * shards + k, table["chunk"][0].as_py(), distinct[a:b].tobytes(), counts[a:b].tobytes())
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int32(), pa.int64(), pa.binary(), pa.binary()])],
                            asked.names)

        answered = (StructType().add("part", IntegerType()).add("chunk", LongType()).add("wide", BooleanType()).add("counts", BinaryType())
                    .add("n_tokens", LongType()).add("n_distinct", LongType()))

        def answer(table: pa.Table) -> pa.Table:
            hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["hashes"]]
            every = np.concatenate(hashes)
            order = np.argsort(every, kind="stable")
            new = np.concatenate([[True], np.diff(every[order]) != 0])[:len(every)]
            group = np.empty(len(every), np.int64)
            group[order] = np.cumsum(new) - 1
            counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["counts"]])
            total = np.bincount(group, weights=counts, minlength=1)
            wide = bool(total.max() >= 2**32)
            found = total[group].astype(np.uint64 if wide else np.uint32)
            cuts = np.cumsum([0, *map(len, hashes)])
            words = table["part"][0].as_py() < shards
            once = [0] * (table.num_rows - 1)
            return pa.table([table["part"], table["chunk"], pa.array([wide] * table.num_rows), pa.array([found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                             pa.array([int(total.sum()) if words else 0, *once]),
                             pa.array([int((total > 0).sum()) if words else 0, *once])], answered.names)

        path = scratch_path(spark, "ngram-counts")
        (self.docs.groupBy("chunk").applyInArrow(ask, asked).groupBy("part").applyInArrow(answer, answered).write.parquet(path))
        self.answers = spark.read.parquet(path)
        totals = self.answers.agg(F.sum("n_tokens"), F.sum("n_distinct")).first()
        self.n_tokens, self.n_distinct = totals[0] or 0, totals[1] or 0
        self.n_texts = docs.where("train").count()

    def per_chunk(self, use, schema: StructType, only: Column | None = None) -> DataFrame:
        """``use(table, sizes, word, context, pair)`` for each chunk, with the counts of every token."""
        docs, answers = self.docs, self.answers.select("chunk", "part", "wide", "counts")
        if only is not None:
            docs, answers = docs.where(only), answers.where(F.col("chunk") % 2 == 1)
        starts = self.n_texts

        def counted(table: pa.Table, answers: pa.Table) -> pa.Table:
            if not table.num_rows:
                return schema_table([[] for _ in schema.names])
            words, before, pairs, sizes = _grams(_text(table))
            answers = answers.sort_by("part")
            counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64 if wide else np.uint32)
                                     for x, wide in zip(answers["counts"], answers["wide"].to_pylist())])
            distinct_words, distinct_pairs = np.unique(words), np.unique(pairs)
            word = counts[np.searchsorted(distinct_words, words)].astype(np.float64)
            pair = counts[len(distinct_words) + np.searchsorted(distinct_pairs, pairs)].astype(np.float64)
            context = np.where(before == START, starts, np.concatenate([[0], word[:-1]]))
            return schema_table(use(table, sizes, word, context, pair))

        arrow = {LongType(): pa.int64(), IntegerType(): pa.int32(), DoubleType(): pa.float64(), BooleanType(): pa.bool_()}
        kinds = [arrow.get(field.dataType) for field in schema.fields]
        schema_table = lambda columns: pa.table([c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c, kind)
                                                 for c, kind in zip(columns, kinds)], schema.names)
        return docs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(counted, schema)


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)


def learn_shares(held_out: np.ndarray, rounds: int = 60) -> np.ndarray:
    """The pair estimate's share per bucket, by expectation-maximisation.

    ``held_out[bucket, ratio]`` counts tokens by how the pair estimate compares with the word estimate;
    ratio 0 stands for a pair that was not seen.
    """
    ratio = 2.0 ** ((np.arange(RATIOS) - RATIO_ONE) / RATIO_STEPS)
    ratio[0] = 0
    total = held_out.sum(axis=1)
    shares = np.where(total > 0, 0.5, 0.0)
    for _ in range(rounds):
        by_pair = shares[:, None] * ratio
        shares = (held_out * by_pair / (by_pair + 1 - shares[:, None] + 1e-300)).sum(axis=1) / np.maximum(total, 1)
    return np.minimum(shares, 0.999)


def score_texts(docs: DataFrame, train: Column, tune: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``<id>, train, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    The model learns from rows where ``train`` holds; of these, the ones where ``tune`` holds teach the
    mixture shares. ``n_known`` counts tokens seen in training, ``base_score`` is the log10 probability of
    the text by single words alone (each count raised by a half), and ``score`` that by the whole model.
    Null texts count as empty: they have only their end. Null flags count as false. Repeated rows are
    scored alike; if nothing is left to learn from, every word is unknown.
    """
    flag = lambda condition: F.coalesce(condition, F.lit(False))
    counts = CorpusCounts(docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                                      flag(train).alias("train"), (flag(train) & flag(tune)).alias("tune")))
    whole, n_tokens = counts.n_tokens + 0.5 * (counts.n_distinct + 1), counts.n_tokens

    def compared(table, sizes, word, context, pair):
        """Ratios of both estimates for tokens whose own occurrence is deleted from the counts."""
        single = np.maximum(word - 1, 0) + 0.5
        after = np.maximum(pair - 1, 0) / np.maximum(context - 1, 1)
        seen = np.round(np.log2(np.maximum(after * whole / single, 1e-12)) * RATIO_STEPS).astype(np.int64) + RATIO_ONE
        cell = _bucket(context - 1) * RATIOS + np.where(after > 0, np.clip(seen, 1, RATIOS - 1), 0)
        found = np.bincount(cell)
        cells = np.flatnonzero(found)
        return [cells, found[cells]]

    held_out = np.zeros(BUCKETS * RATIOS)
    cells = StructType().add("cell", LongType()).add("n", LongType())
    for row in counts.per_chunk(compared, cells, F.col("tune")).groupBy("cell").agg(F.sum("n").alias("n")).collect():
        held_out[row.cell] = row.n  # at most BUCKETS * RATIOS rows
    shares = learn_shares(held_out.reshape(BUCKETS, RATIOS))

    def scored(table, sizes, word, context, pair):
        single = (word + 0.5) / whole
        share = np.where(context > 0, shares[_bucket(context)], 0)
        both = share * pair / np.maximum(context, 1) + (1 - share) * single
        starts = np.cumsum(sizes) - sizes
        add = lambda values: np.add.reduceat(values, starts)
        return [table["id"], table["train"], sizes, add((word > 0).astype(np.int64)), np.full(len(sizes), n_tokens, np.int64),
                add(np.log10(single)), add(np.log10(both))]

    schema = StructType([StructField(id, docs.schema[id].dataType), StructField("train", BooleanType()),
                         *[StructField(name, LongType()) for name in ("n_tokens", "n_known", "train_tokens")],
                         StructField("base_score", DoubleType()), StructField("score", DoubleType())])
    return counts.per_chunk(scored, schema)
