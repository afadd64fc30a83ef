"""Long passages that repeat across documents, by a sparse suffix array.

Only suffixes that start at minimisers are kept: places whose next few words have the smallest hash
among their neighbours. Which places these are depends on the words around them alone, so wherever a
passage is copied, the same suffixes are kept. Sorting suffixes by their first words brings equal ones
together; around each match, every window of ``min_words`` words is then compared in turn, which extends
the match left and right to its exact ends.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from billtide.llm.pieces import with_arrow_column

SPACE = r"[ \x09-\x0D]+"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MINIMISER_WORDS = 8
WORDS_AT_ONCE = 1 << 20
FACTOR = 0x9E3779B97F4A7C15


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on; runs past the end get one of no use."""
    out, power, done = np.zeros(len(words), np.uint64), FACTOR, 0
    part, size = words, 1
    while True:
        if length & size:
            ahead = np.zeros_like(part)
            ahead[:max(0, len(part) - done)] = part[done:]
            out = out * np.uint64(power) + ahead
            done += size
        if done == length:
            return out
        later = np.zeros_like(part)
        later[:max(0, len(part) - size)] = part[size:]
        part, power, size = part * np.uint64(power) + later, power * power % 2**64, 2 * size


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, beyond: int) -> np.ndarray:
    """``pick`` over ``values[i:i + width]`` for each i."""
    size = 1
    ahead = lambda x, by: np.concatenate([x[by:], np.full(min(by, len(x)), beyond, x.dtype)])
    while 2 * size <= width:
        values, size = pick(values, ahead(values, size)), 2 * size
    return pick(values, ahead(values, width - size)) if size < width else values


def minimisers(words: np.ndarray, left: np.ndarray, width: int, size: int) -> np.ndarray:
    """Places that start the smallest run of ``size`` words among some ``width`` places in a row.

    ``left`` counts the words from each place to the end of its document.
    """
    most = np.uint64(2**64 - 1)
    order = run_hashes(words, size) >> np.uint64(1)
    whole = left >= width + size - 1
    least = np.where(whole, _sliding(order, width, np.minimum, int(most)), np.uint64(0))
    # A place is smallest in one of the windows that contain it: look back over their starts.
    highest = _sliding(least[::-1], width, np.maximum, 0)[::-1]
    return np.flatnonzero((highest == order) & (order > 0) & (left >= size))


def _parts(batches):
    """The batches in slices of about ``WORDS_AT_ONCE`` words, or one longer text."""
    for batch in batches:
        ends = np.cumsum(np.asarray(batch["words"].value_lengths()).astype(np.int64))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + WORDS_AT_ONCE, side="right")))
            yield batch.slice(start, end - start)
            start = end


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all lists in a row, words left from each on, and each one's row."""
    lengths = np.asarray(lists.value_lengths()).astype(np.int64)
    words = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return words, np.cumsum(lengths)[rows] - np.arange(len(words)), rows


def _word_hashes(text: Column) -> Column:
    return F.transform(F.filter(F.split(text, SPACE), lambda w: w != ""), lambda w: F.xxhash64(w))


def repeated_windows(docs: DataFrame, min_words: int, id: str, text: str) -> DataFrame:
    """``id, text_key, at, first_id``: each place from which ``min_words`` words occur in another text too.

    One row of ``docs`` stands for all with the same text. Shared windows are dealt anew before the last join,
    as adaptive execution splits frequent ones only where both sides come straight from a shuffle.
    """
    width = min_words // 2
    start = min_words - width + 1
    texts = docs.where(F.col(text).isNotNull()).select(F.col(id).alias("id"), F.xxhash64(text).alias("text_key"),
                                                       _word_hashes(F.col(text)).alias("words"))
    suffix_schema = StructType([StructField("key", LongType()), *texts.schema.fields[:2], StructField("at", ArrayType(IntegerType()))])

    def suffixes(batches):
        for batch in _parts(batches):
            words, left, rows = _flat(batch["words"])
            at = minimisers(words, left, width, min(MINIMISER_WORDS, start))
            at = at[left[at] >= start]
            place = np.asarray(batch["words"].value_lengths())[rows[at]] - left[at]
            keys = run_hashes(words, start)[at].view(np.int64)
            # A text gives each key once, with all its places: a line repeated in it makes no hot key.
            order = np.lexsort((keys, rows[at]))
            keys, owner = keys[order], rows[at][order]
            first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])[:len(keys)])
            places = pa.ListArray.from_arrays(pa.array(np.append(first, len(keys)).astype(np.int32)), pa.array(place[order].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(keys[first]), batch["id"].take(owner[first]),
                                              batch["text_key"].take(owner[first]), places], suffix_schema.names)

    kept = texts.mapInArrow(suffixes, suffix_schema)
    equal = (kept.groupBy("key").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"))
             .where("a <> b").select("key"))
    matched = (kept.join(equal, "key").groupBy("text_key")
               .agg(F.flatten(F.collect_set("at")).alias("matches"), F.min("id").alias("first")))

    window_schema = StructType([StructField("window", LongType()), *texts.schema.fields[:2], StructField("at", IntegerType())])

    def windows(batches):
        for batch in _parts(batches):
            words, left, rows = _flat(batch["words"])
            lengths = np.asarray(batch["words"].value_lengths()).astype(np.int64)
            begins = np.cumsum(lengths) - lengths
            matches = begins[np.repeat(np.arange(len(batch)), np.asarray(batch["matches"].value_lengths()))] \
                + batch["matches"].flatten().to_numpy()
            # Mark the places up to ``width`` words before each match, within its document.
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, np.maximum(matches - width + 1, begins[rows[matches]]), 1)
            np.add.at(edge, matches + 1, -1)
            at = np.flatnonzero((np.cumsum(edge[:-1]) > 0) & (left >= min_words))
            yield pa.RecordBatch.from_arrays([pa.array(run_hashes(words, min_words)[at].view(np.int64)), batch["id"].take(rows[at]),
                                              batch["text_key"].take(rows[at]), pa.array((at - begins[rows[at]]).astype(np.int32))],
                                             window_schema.names)

    chosen = (docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
              .join(matched, "text_key").where(F.col("id").eqNullSafe(F.col("first")))
              .select("id", "text_key", _word_hashes(F.col("text")).alias("words"), "matches"))
    around = chosen.mapInArrow(windows, window_schema)
    shared = around.groupBy("window").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"),
                                          F.min("id").alias("first_id")).where("a <> b").repartition("window", "first_id")
    return around.join(shared.select("window", "first_id"), "window").select("id", "text_key", "at", "first_id")


def _spans(windows: DataFrame, min_words: int, *keys: str) -> DataFrame:
    """``keys, start, end``: overlapping and adjacent windows with the same ``keys`` joined to spans of words."""
    order = Window.partitionBy(*keys).orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("at").over(order) > min_words, F.lit(True))
    return (windows.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
            .groupBy(*keys, "span").agg(F.min("at").alias("start"), (F.max("at") + min_words).alias("end")).drop("span"))


def _joined(passages: DataFrame) -> DataFrame:
    """``text_key, start, end, first_id, passages``: overlapping and adjacent passages of a text as one span that lists them."""
    order = Window.partitionBy("text_key").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached, F.lit(True))
    return (passages.withColumn("apart", apart.cast("int"))
            .withColumn("span", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("text_key", "span")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_id").alias("first_id"),
                 F.sort_array(F.collect_list(F.struct("start", "end", "first_id"))).alias("passages")).drop("span"))


def repeated_passages(docs: DataFrame, min_words: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``<id>, start, end, first_id, passages``: every span of words made of passages that two or more documents have.

    A passage has ``min_words`` words or more, and words lie between ASCII white space. ``start`` and
    ``end`` count words, and ``first_id`` is the smallest id of a document with a passage of the span
    (null if none has an id). ``passages`` lists the span's passages as ``start, end, first_id``, each with
    the first document that has it; only those with the same first document are joined.
    Each document with such a passage is listed, the first one included. A text that several documents
    share is one span from end to end in each of them, if it has ``min_words`` words; its passages are the
    whole text, with the first of its copies, and those that other texts have too. Null, empty and short
    texts have no spans; an empty table gives no rows.
    """
    rows = docs.where(F.col(text).isNotNull()).select(
        F.col(id).alias("id"), F.xxhash64(text).alias("text_key"),
        F.size(F.filter(F.split(F.col(text), SPACE), lambda w: w != "")).alias("n"))
    copied = (rows.groupBy("text_key", "n").agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("first_id"))
              .where((F.col("rows") > 1) & (F.col("n") >= min_words))
              .select("text_key", "first_id", F.lit(0).alias("start"), F.col("n").alias("end")))
    spans = _joined(_spans(repeated_windows(docs, min_words, id, text), min_words, "text_key", "first_id").unionByName(copied))
    return rows.join(spans, "text_key").select(F.col("id").alias(id), "start", "end", "first_id", "passages")


def cut_repeated_passages(docs: DataFrame, min_words: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the passages that a document with a smaller id has too; columns unchanged.

    So each passage stays in one document. Documents of which nothing is left go; a text that whole
    documents share stays as it is (near-duplicate removal decides on those). Documents that share an
    id count as one.
    """
    later = repeated_windows(docs, min_words, id, text).where("first_id < id")
    cuts = (_spans(later, min_words, "text_key").groupBy("text_key")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
            .select(F.col("text_key").alias("_passage_key"), F.col("cuts.start").alias("_passage_start"),
                    F.col("cuts.end").alias("_passage_end")))
    rows = docs.join(cuts, F.xxhash64(text) == F.col("_passage_key"), "left").drop("_passage_key")

    def cut(batch: pa.RecordBatch) -> pa.Array:
        found = zip(*(batch.column(name).to_pylist() for name in (text, "_passage_start", "_passage_end")))
        return pa.array([whole if starts is None else _without(whole, starts, ends) for whole, starts, ends in found], pa.string())

    left = with_arrow_column(rows, "_passage_left", StringType(), cut)
    gone = F.col("_passage_start").isNotNull() & (F.col("_passage_left") == "")
    return left.where(~gone).withColumn(text, F.col("_passage_left")).select(*docs.columns)


def _without(text: str, starts: list[int], ends: list[int]) -> str:
    """``text`` without the words of the spans and the white space behind them."""
    begins = [match.start() for match in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, end in zip(starts, ends):
        kept.append(text[at:begins[start]])
        at = begins[end]
    return "".join([*kept, text[at:]]).strip(" \t\n\v\f\r")
