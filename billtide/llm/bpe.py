"""Byte-level BPE encoding and decoding with a rank file.

Merging a piece of text repeatedly joins the leftmost pair of neighbours with the lowest rank. A
segment tree over the byte positions holds that minimum at its root; a merge changes at most three
leaves and the paths above them, so a piece of n bytes takes n log n steps. The trees of all new short
pieces of a batch are merged side by side as rows of one array.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from billtide.llm.pieces import BYTE_LEVEL_PATTERN, PieceEncoder, with_arrow_column

NONE = np.int64(1) << 62
#: Pieces of more bytes are merged one at a time.
SIDE_BY_SIDE_BYTES = 256
CELLS_AT_ONCE = 1 << 21


class BytePairs:
    """Merge ranks of byte strings; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {ranks[token[:k]] * self.size + ranks[token[k:]]: rank for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks}
        self._rank_of = pairs
        keys = np.array(sorted(pairs), np.int64)
        self._keys = np.append(keys, NONE)
        self._ranks = np.array([*(pairs[k] for k in keys.tolist()), 0], np.int64)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, packed as int32."""
        raw = [piece.encode("utf-8", "replace") for piece in pieces]
        out = [b""] * len(raw)
        widths: dict[int, list[int]] = {}
        for k, piece in enumerate(raw):
            widths.setdefault(1 << max(1, (len(piece) - 1).bit_length()), []).append(k)
        for width, members in widths.items():
            if width > SIDE_BY_SIDE_BYTES:
                for k in members:
                    out[k] = np.array(self._merge_one(raw[k]), np.int32).tobytes()
                continue
            step = CELLS_AT_ONCE // width
            for at in range(0, len(members), step):
                some = members[at:at + step]
                for k, ids in zip(some, self._merge_many([raw[k] for k in some], width)):
                    out[k] = ids
        return out

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        found = np.searchsorted(self._keys, key)
        return np.where(self._keys[found] == key, self._ranks[found], NONE)

    def _merge_many(self, pieces: list[bytes], width: int) -> list[bytes]:
        n, places = len(pieces), np.arange(width)
        length = np.fromiter(map(len, pieces), np.int64, n)
        ids = self.of_byte[np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8)].reshape(n, width)
        alive = places < length[:, None]
        following, before = np.tile(places + 1, (n, 1)), np.tile(places - 1, (n, 1))

        def leaf(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
            """Rank and place of the pair that starts at each place, in one number."""
            then = following[rows, at]
            inside = then < length[rows]
            ranks = self._pair_ranks(ids[rows, at], ids[rows, np.where(inside, then, at)])
            return np.where(inside & (ranks < NONE), ranks * width + at, NONE)

        tree = np.full((n, 2 * width), NONE)
        rows, at = np.nonzero(places + 1 < length[:, None])
        tree[rows, width + at] = leaf(rows, at)
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        rows = np.arange(n)
        while True:
            least = tree[rows, 1]
            rows, least = rows[least < NONE], least[least < NONE]
            if not len(rows):
                break
            rank, at = np.divmod(least, width)
            gone, ahead = following[rows, at], before[rows, at]
            then = following[rows, gone]
            ids[rows, at] = rank
            alive[rows, gone] = False
            following[rows, at] = then
            inside = then < length[rows]
            before[rows[inside], then[inside]] = at[inside]
            ahead = np.where(ahead < 0, at, ahead)
            tree[rows, width + gone] = NONE
            tree[rows, width + at] = leaf(rows, at)
            tree[rows, width + ahead] = leaf(rows, ahead)
            all_rows, nodes = np.concatenate([rows, rows, rows]), width + np.concatenate([gone, at, ahead])
            while nodes[0] > 1:
                nodes = nodes // 2
                tree[all_rows, nodes] = np.minimum(tree[all_rows, 2 * nodes], tree[all_rows, 2 * nodes + 1])
        packed = ids[alive].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(alive.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_one(self, piece: bytes) -> list[int]:
        n, size, ranks = len(piece), self.size, self._rank_of
        width = 1 << (n - 1).bit_length()
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        following, before = list(range(1, n + 1)), list(range(-1, n - 1))
        none = int(NONE)

        def leaf(at: int) -> int:
            then = following[at]
            rank = ranks.get(ids[at] * size + ids[then]) if then < n else None
            return none if rank is None else rank * width + at

        tree = [none] * width + [leaf(at) for at in range(n)] + [none] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(at: int, value: int) -> None:
            node = width + at
            tree[node] = value
            while node > 1:
                node >>= 1
                left, right = tree[2 * node], tree[2 * node + 1]
                least = left if left < right else right
                if tree[node] == least:
                    break
                tree[node] = least

        while tree[1] < none:
            rank, at = divmod(tree[1], width)
            gone = following[at]
            then = following[at] = following[gone]
            ids[at] = rank
            if then < n:
                before[then] = at
            update(gone, none)
            update(at, leaf(at))
            if before[at] >= 0:
                update(before[at], leaf(before[at]))
        out, at = [], 0
        while at < n:
            out.append(ids[at])
            at = following[at]
        return out


@lru_cache(maxsize=2)
def _coder(rank_file: bytes, pattern: str) -> tuple[PieceEncoder, pa.Array]:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    pairs = BytePairs(ranks)
    return PieceEncoder(regex.compile(pattern).findall, pairs.encode_pieces), pa.array(pairs.tokens, pa.binary())


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", pattern: str = BYTE_LEVEL_PATTERN) -> DataFrame:
    """``docs`` with ``token_ids``: the ids of every whole text, special strings as ordinary text.

    ``rank_file`` has a base64 token and its rank on each line; the driver reads it, as a vocabulary's
    size does not grow with the corpus. Null and empty texts have no ids. Repeated rows stay.
    """
    with open(rank_file, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())

    def ids(batch: pa.RecordBatch) -> pa.Array:
        coder, _ = _coder(ranks.value, pattern)
        return coder.encode([value or "" for value in batch.column(text).to_pylist()])

    return with_arrow_column(docs, "token_ids", ArrayType(IntegerType()), ids)


def decode_ids(docs: DataFrame, rank_file: str, ids: str = "token_ids", pattern: str = BYTE_LEVEL_PATTERN) -> DataFrame:
    """``docs`` with ``decoded``: the bytes that the ids of each row stand for; null ids give null."""
    with open(rank_file, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())

    def text(batch: pa.RecordBatch) -> pa.Array:
        _, tokens = _coder(ranks.value, pattern)
        lists = batch.column(ids)
        found = tokens.take(lists.flatten())
        ends = np.frombuffer(found.buffers()[1], np.int32)
        sizes = np.asarray(lists.value_lengths().fill_null(0))
        offsets = ends[np.concatenate([[0], np.cumsum(sizes)])].astype(np.int32)
        whole = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), found.buffers()[2]])
        return pc.if_else(lists.is_valid(), whole, None) if lists.null_count else whole

    return with_arrow_column(docs, "decoded", BinaryType(), text)
