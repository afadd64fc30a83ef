"""A text quality classifier by compression.

Two zstandard dictionaries are trained, one from good and one from bad labelled texts. A text resembles
the kind whose dictionary makes it smaller. The difference of the two sizes, over their sum, is turned
into a probability by a calibration on labelled texts that no dictionary has seen. The calibration also
knows how long a text is and how well it compresses at all, as the difference means less in texts that
repeat themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from billtide.llm.pieces import with_arrow_column

#: Texts are compressed in pieces of so many characters, so that dictionaries count from start to end.
PIECE = 4096
DICTIONARY_BYTES = 1 << 16
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries (good, bad) and the calibration of the measures that they give."""

    dictionaries: tuple[bytes, bytes]
    #: Least value, greatest value, mean, spread and weight of every calibrated measure.
    calibration: tuple[tuple[float, ...], ...]
    intercept: float

    def score(self, sizes: np.ndarray) -> np.ndarray:
        """Probability of being good for rows of ``(size by good, size by bad, bytes)``."""
        if not self.calibration:
            return np.full(len(sizes), _logistic(self.intercept))
        least, greatest, mean, spread, weight = np.array(self.calibration)
        return _logistic(self.intercept + (np.clip(_measures(sizes), least, greatest) - mean) / spread @ weight)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _measures(sizes: np.ndarray) -> np.ndarray:
    good, bad, length = np.asarray(sizes, np.float64).reshape(-1, 3).T
    difference = (bad - good) / np.maximum(bad + good, 1)
    ratio, size = np.log((np.minimum(good, bad) + 1) / (length + 1)), np.log(length + 1)
    return np.stack([difference, ratio, size, ratio * ratio, ratio * size], axis=1)


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:] or b"\n" * 8


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def compressed_sizes(text: str, dictionaries: tuple[bytes, bytes]) -> list[int]:
    """Bytes of the whole text compressed by each dictionary, and as it is."""
    pieces = [text[at:at + PIECE].encode() for at in range(0, len(text), PIECE)]
    return [*[sum(len(_compressor(d).compress(piece)) for piece in pieces) for d in dictionaries], sum(map(len, pieces))]


def _with_sizes(docs: DataFrame, dictionaries: tuple[bytes, bytes], text: str, name: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def sizes(batch: pa.RecordBatch) -> pa.Array:
        return pa.array([compressed_sizes(value.as_py() or "", shared.value) for value in batch[text]], pa.list_(pa.int64()))

    return with_arrow_column(docs, name, ArrayType(LongType()), sizes)


def _calibrate(sizes: np.ndarray, good: np.ndarray) -> tuple[tuple[tuple[float, ...], ...], float]:
    """Logistic regression with a slight pull to zero, by Newton's method."""
    x = _measures(sizes)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    a = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    pull = np.diag([1e-6, *[1e-2] * x.shape[1]])
    weights = np.zeros(a.shape[1])
    for _ in range(50):
        p = _logistic(a @ weights)
        step = np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + pull, a.T @ (good - p) - pull @ weights)
        weights = weights + np.clip(step, -2, 2)
    table = (x.min(axis=0), x.max(axis=0), mean, spread, weights[1:])
    return tuple(tuple(row.tolist()) for row in table), float(weights[0])


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_pieces: int = 8, id: str = "doc_id",
                text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from the documents that ``labels`` marks 1 (good) or 0 (bad).

    The model is fitted on a sample of at most ``max_documents`` labelled documents of each kind. Half of
    them make the dictionaries, with at most ``max_pieces`` pieces spread over each text, and the other half,
    whole, the calibration. Without labels of both kinds, every text gets the share of good labels as its
    score, or 0.5 if there are none.
    """
    marked = labels.where(F.col(label).isin(0, 1)).groupBy(id).agg(F.max(label).alias("good"))
    known = marked.join(docs.select(id).where(F.col(text).isNotNull()).distinct(), id)
    order = F.xxhash64(F.col(id).cast("string"))
    kinds = [known.where(F.col("good") == kind).orderBy(order, id).limit(max_documents) for kind in (1, 0)]
    chosen = F.broadcast(kinds[0].unionByName(kinds[1]))  # at most 2 * max_documents ids
    sample = docs.select(id, text).where(F.col(text).isNotNull()).join(chosen, id).select(
        F.col(text).alias("text"), F.col("good").cast("int").alias("good"), (F.pmod(order, F.lit(2)) == 0).alias("trains"))

    n_pieces = F.ceil(F.char_length("text") / PIECE)
    used = F.least(n_pieces, F.lit(max_pieces))
    piece = lambda k: F.substring("text", (F.floor(k * n_pieces / used) * PIECE + 1).cast("int"), F.lit(PIECE))
    pieces = sample.where("trains AND text != ''").select("good", F.transform(F.sequence(F.lit(0), used.cast("int") - 1), piece).alias("pieces"))
    found = pieces.limit(2 * max_documents).collect()
    of_kind = lambda kind: [piece.encode() for row in found if row.good == kind for piece in row.pieces]
    dictionaries = (_dictionary(of_kind(1)), _dictionary(of_kind(0)))

    measured = _with_sizes(sample.where("NOT trains").select("good", "text"), dictionaries, "text", "sizes").select("good", "sizes")
    rows = measured.limit(2 * max_documents).collect()
    good = np.array([row.good for row in rows], np.float64)
    if 0 < good.sum() < len(good) and {row.good for row in found} == {0, 1}:
        return QualityModel(dictionaries, *_calibrate(np.array([row.sizes for row in rows]), good))
    every = np.array([row.good for row in [*rows, *found]], np.float64)
    share = (every.sum() + 0.5) / (len(every) + 1)
    return QualityModel(dictionaries, (), float(np.log(share / (1 - share))))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability, in column ``name``, that each whole text is good.

    Null texts count as empty, and have a score too. A column called ``name`` is replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batch: pa.RecordBatch) -> pa.Array:
        model = shared.value
        sizes = [compressed_sizes(value.as_py() or "", model.dictionaries) for value in batch[text]]
        return pa.array(model.score(np.array(sizes).reshape(-1, 3)), pa.float64())

    return with_arrow_column(docs, name, DoubleType(), scores)
