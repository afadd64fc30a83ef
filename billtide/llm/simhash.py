"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint takes, for each bit, the majority among the hashes of its word
shingles, so similar texts get fingerprints that differ in few bits. Fingerprints are cut into pieces;
if two differ in at most ``max_bits`` bits, at least two pieces are equal (pigeonhole), so candidates
are found by equality on pairs of pieces and then verified by their Hamming distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from billtide.llm.components import connected_components
from billtide.session import materialize

SPACE = r"[ \x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Blocks with more fingerprints than this link through single-bit neighbours instead of a join.
JOINED_BLOCK = 128
HASHES_AT_ONCE = 1 << 19


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Per list of 64-bit hashes, the bits set in more than half of them; zero for an empty list."""
    ends = hashes.offsets.to_numpy()
    flat = hashes.values.to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
    out = np.zeros((len(hashes), 8), np.uint8)
    for row in range(len(hashes)):
        start, end = ends[row], ends[row + 1]
        if end == start:
            continue
        ones = np.zeros(64, np.int64)
        for at in range(start, end, HASHES_AT_ONCE):
            ones += np.unpackbits(flat[at:min(end, at + HASHES_AT_ONCE)], axis=1).sum(axis=0, dtype=np.int64)
        out[row] = np.packbits(2 * ones > end - start)
    return pa.array(out.reshape(-1).view(np.int64))


def fingerprints(docs: DataFrame, shingle: int, id: str, text: str) -> DataFrame:
    """``id, text_key, fingerprint`` of every document; the text key is a hash of the whole text.

    Words lie between ASCII white space, with A-Z lower-cased. Shingles of ``shingle`` words, repeats
    included, are hashed by XXH64 with seed 42. A text with fewer words is one shingle; a null text or
    one without words has fingerprint zero.
    """
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), CAPITALS, CAPITALS.lower())
    words = F.filter(F.split(plain, SPACE), lambda w: w != "")

    def hashed(ws: Column) -> Column:
        starts = F.slice(ws, 1, F.greatest(F.size(ws) - (shingle - 1), F.least(F.size(ws), F.lit(1))))
        return F.transform(starts, lambda w, i: F.xxhash64(
            F.concat_ws(" ", w, *[F.get(ws, i + k) for k in range(1, shingle)])))

    # The one-element array binds the words to a name, so that they are split once.
    hashes = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("text_key"),
                         F.get(F.transform(F.array(words), hashed), F.lit(0)).alias("fingerprint"))
    schema = StructType([*hashes.schema.fields[:2], StructField("fingerprint", LongType())])

    def majorities(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], _majority_bits(batch[2])], batch.schema.names)

    return hashes.mapInArrow(majorities, schema)


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``src, dst`` that join exactly the fingerprints reachable over steps of ``max_bits`` bits
    or fewer. ``prints`` has distinct bigints in ``fingerprint``.

    In blocks of up to ``JOINED_BLOCK`` members every close pair is a link. In larger blocks (many
    near copies) two members that differ in one or two bits share a value one bit away from both, so
    each member is sent to those values and linked to the first one there: the rows grow with the
    block, not with its square.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    pieces = max_bits + 2
    edges = [round(64 * k / pieces) for k in range(pieces + 1)]
    masks = [sum(((1 << (edges[k + 1] - edges[k])) - 1) << edges[k] for k in pair)
             for pair in combinations(range(pieces), 2)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    blocks = F.array(*[F.struct(F.lit(n).cast("int").alias("part"), F.lit(signed(mask)).alias("mask"))
                       for n, mask in enumerate(masks)])
    members = (prints.select("fingerprint", F.inline(blocks))
               .withColumn("block", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    sizes = members.groupBy("part", "block").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(members.join(sizes, ["part", "block"]))

    small = members.where(F.col("size") <= JOINED_BLOCK).select("part", "block", "fingerprint")
    other = small.withColumnRenamed("fingerprint", "dst")
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("dst")))
    joined = (small.join(other, ["part", "block"])
              .where((F.col("fingerprint") < F.col("dst")) & (distance <= max_bits))
              .select(F.col("fingerprint").alias("src"), "dst"))

    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda b: F.call_function("shiftleft", F.lit(1).cast("long"), b))
    free = F.filter(flips, lambda bit: bit.bitwiseAND(F.col("mask")) == 0)
    near = F.concat(F.array(F.lit(0).cast("long")), free) if max_bits else F.array(F.lit(0).cast("long"))
    sent = (members.where(F.col("size") > JOINED_BLOCK)
            .select("fingerprint", F.explode(near).alias("flip"))
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("via")))
    if max_bits == 1:  # two members one bit apart: one of them is the shared value
        own = sent.where("fingerprint = via").select("via")
        sent = sent.join(own.distinct(), "via", "left_semi")
        hubs = sent.select(F.col("via").alias("src"), F.col("fingerprint").alias("dst"))
    else:
        first = sent.groupBy("via").agg(F.min("fingerprint").alias("src"), F.count(F.lit(1)).alias("n")).where("n > 1")
        hubs = sent.join(first, "via").select("src", F.col("fingerprint").alias("dst"))
    return joined.unionByName(hubs.where("src <> dst")).distinct()


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``<id>, text_key, fingerprint, group, component_id``: one row per document.

    ``group`` names the documents that are linked, directly or through others, by fingerprints
    at most ``max_bits`` apart; ``component_id`` is the smallest non-null id among them (null if there
    is none). Repeated rows and ids give repeated rows; ``text_key`` is a hash of the text that tells
    rows with the same id apart. Null and empty texts have fingerprint zero and are linked like any
    other; an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle, id, text))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    groups = connected_components(close_fingerprints(distinct, max_bits))
    named = materialize(distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")))
    smallest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    found = named.join(smallest, "group").select("fingerprint", "group", "component_id")
    return prints.join(found, "fingerprint").select(F.col("id").alias(id), "text_key", "fingerprint", "group",
                                                    "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one document left of each group of :func:`simhash_groups`, the one with the
    smallest id (a null id comes last). All columns stay as they are.

    Of rows that repeat both that id and its text, one stays.
    """
    groups = simhash_groups(docs, shingle, max_bits, id, text)
    order = F.struct(F.col(id).isNull().alias("last"), F.col(id).alias("id"), "text_key")
    kept = (groups.groupBy("group", order.alias("row")).agg(F.count(F.lit(1)).alias("copies"))
            .groupBy("group").agg(F.min(F.struct("row", "copies")).alias("first"))
            .select(F.col("first.row.id").alias("_simhash_id"), F.col("first.row.text_key").alias("_simhash_key"),
                    F.col("first.copies").alias("_simhash_copies")))
    rows = (docs.withColumn("_simhash_own", F.xxhash64(text)).alias("d")
            .join(kept, F.col("_simhash_id").eqNullSafe(F.col(f"d.{id}")) & (F.col("_simhash_key") == F.col("_simhash_own"))))
    once = rows.where("_simhash_copies = 1").select("d.*").drop("_simhash_own")
    repeated = rows.where("_simhash_copies > 1").select("d.*").dropDuplicates([id, "_simhash_own"]).drop("_simhash_own")
    return once.unionByName(repeated)
