"""Near duplicates by SimHash, with candidates from a pigeonring filter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_spark.llm.graph import connected_components, join_hot, saved

BITS = 64
SEED = 42
# Shingles hashed at a time, so that a very long text needs little memory.
BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """64-bit fingerprint; a bit is set if over half of the shingle hashes have it.

    A-Z are lower-cased and words are split at ASCII white space.  A text of
    fewer words than a shingle is one shingle; a null, empty or blank text has
    fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(ends), BLOCK):
        stops = ends[at:at + BLOCK]
        hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in zip(starts[at:at + BLOCK], stops)),
                             np.dtype("<u8"), len(stops))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def simhash_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def bits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return bits(text)


def pigeonring_links(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints ``bits`` within ``max_distance`` bits.

    The bits form a ring of ``max_distance + 1`` segments.  If two
    fingerprints are close enough, then from some segment on every chain of l
    consecutive segments differs in at most l * max_distance / segments bits,
    which is l - 1.  So the first segment is equal and the second differs in
    at most one bit: one side looks up those two segments as they are, the
    other with no or one bit of the second flipped.  Longer chains prune what
    meets there before the full distance is taken.  This finds every pair.
    """
    segments = max_distance + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]

    def signed(x: int) -> int:
        return x - (1 << 64) if x >> 63 else x

    def chain(start: int, length: int) -> int:
        return signed(sum(masks[(start + i) % segments] for i in range(length)))

    def key(start: int, flip: int = 0):
        return F.struct(F.lit(start).alias("start"),
                        F.col("bits").bitwiseAND(F.lit(chain(start, 2))).bitwiseXOR(F.lit(signed(flip))).alias("key"))

    def second(start: int) -> list[int]:
        mask = masks[(start + 1) % segments]
        return [0, *(1 << i for i in range(BITS) if mask >> i & 1)]

    known = fingerprints.select(F.col("bits").alias("a"), F.explode(F.array(*(key(i) for i in range(segments)))).alias("k"))
    asked = fingerprints.select(F.col("bits").alias("b"), F.explode(
        F.array(*(key(i, flip) for i in range(segments) for flip in second(i)))).alias("k"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(True)
    for length in range(3, segments):
        ring = F.element_at(F.array(*(F.lit(chain(i, length)) for i in range(segments))), F.col("start") + 1)
        within = within & (F.bit_count(differing.bitwiseAND(ring)) <= length - 1)
    return (known.select("a", "k.*").join(asked.select("b", "k.*"), ["start", "key"])
            .where((F.col("a") < F.col("b")) & within & (F.bit_count(differing) <= max_distance))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links of at most
    ``max_distance`` differing bits reach, the document's own included.  Texts
    without words have fingerprint zero and are linked like any other.  Equal
    fingerprints are merged before links are searched, so copies cost no
    pairs.  Repeated rows are returned as often as they occur; a null doc_id
    is never a component_id unless its group has no other.  Columns besides
    doc_id and text are ignored.
    """
    marks = saved(docs.select("doc_id", simhash_column(F.col("text"), shingle_words).alias("bits")))
    distinct = saved(marks.groupBy("bits").agg(F.min("doc_id").alias("least")))
    roots = connected_components(pigeonring_links(distinct.select("bits"), max_distance))
    linked = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component"))
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = join_hot(linked, least, "component").select("bits", "component_id")
    return marks.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest doc_id.

    Columns stay as they are.  Rows that repeat a doc_id count as one document,
    of which one row remains.  Rows without a doc_id all stay.
    """
    found = near_duplicates(docs, shingle_words, max_distance).where(F.col("doc_id").isNotNull())
    ids = saved(found.groupBy("doc_id").agg(F.count("*").alias("n"),
                                            F.max(F.col("doc_id") == F.col("component_id")).alias("kept"))
                .where("n > 1 OR NOT kept"))
    again = docs.join(ids.where("kept"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(ids, "doc_id", "left_anti").unionByName(again).select(*docs.columns)
