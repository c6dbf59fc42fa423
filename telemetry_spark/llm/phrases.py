"""Document fingerprints from Lempel-Ziv phrases."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A signature has the least phrase hash of each of 128 bins, in 16 bits each;
# the top 7 bits of a hash choose its bin.
BINS = 128
EMPTY = np.uint64(2**64 - 1)
# Phrases after which the dictionary starts anew, so that a text of any length needs about 120 MB at most.
# Prose gets there after about ten million characters.
DICTIONARY = 1 << 20


class PhraseParser:
    """Splits text into phrases, each the shortest not seen before, and keeps their least hashes."""

    def __init__(self, other: PhraseParser | None = None):
        self.seen = set(other.seen) if other else set()
        self.rest = other.rest if other else ""
        self.least = other.least.copy() if other else np.full(BINS, EMPTY)

    def feed(self, text: str) -> PhraseParser:
        seen, phrase, new = self.seen, self.rest, []
        for char in text:
            phrase += char
            if phrase not in seen:
                seen.add(phrase)
                new.append(phrase)
                phrase = ""
                if len(seen) >= DICTIONARY:
                    self._keep(new)
                    seen.clear()
                    new = []
        self.rest = phrase
        self._keep(new)
        return self

    def _keep(self, phrases: list[str]) -> None:
        if phrases:
            digest = xxhash.xxh64_intdigest
            hashes = np.sort(np.fromiter((digest(p.encode("utf-8", "replace")) for p in phrases), np.uint64, len(phrases)))
            bins = (hashes >> np.uint64(57)).astype(np.int64)
            first = np.flatnonzero(np.diff(bins, prepend=-1))
            self.least[bins[first]] = np.minimum(self.least[bins[first]], hashes[first])

    def signature(self) -> np.ndarray:
        """16 bits for each bin; 65535 stands for a bin without phrases."""
        low = np.minimum(self.least & np.uint64(0xFFFF), np.uint64(0xFFFE)).astype(np.uint16)
        return np.where(self.least == EMPTY, np.uint16(0xFFFF), low)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common; 1 for two texts without any."""
    used = (a != 0xFFFF) | (b != 0xFFFF)
    return float((a == b)[used].mean()) if used.any() else 1.0


def _hex(signature: np.ndarray) -> str:
    return signature.astype(">u2").tobytes().hex()


def with_edited_tail(text: str, following: str) -> tuple[int, str]:
    """Where the last quarter of ``text`` begins, and what replaces it: as much of ``following``, or all."""
    tail = len(text) // 4
    return len(text) - tail, following[:tail]


OUTPUT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compared(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Fingerprints of the rows (bucket, is_head, doc_id, text), each compared with its successor.

    A bucket ends with heads: copies of the document after its last one.
    """
    last = None
    for bucket, head, doc_id, text in rows:
        text = text or ""
        cut = len(text) - len(text) // 4
        kept = PhraseParser().feed(text[:cut])
        own = PhraseParser(kept).feed(text[cut:]).signature()
        if last and last[0] == bucket:
            _, last_id, last_text, last_kept, last_own = last
            at, tail = with_edited_tail(last_text, text)
            edited = last_kept.feed(tail).signature()
            sha = hashlib.sha256((last_text[:at] + tail).encode("utf-8", "replace")).hexdigest()
            yield (last_id, len(last_text), sha, _hex(last_own), _hex(edited),
                   likeness(last_own, edited), likeness(last_own, own))
        last = None if head else (bucket, doc_id, text, kept, own)


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found = []
    for row in _compared(rows):
        found.append(row)
        if len(found) == 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), OUTPUT.types)], schema=OUTPUT)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), OUTPUT.types)], schema=OUTPUT)


def _bucket(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``, found in two steps."""
    if not bounds:
        return F.lit(0)
    width = math.isqrt(len(bounds)) + 1
    parts = [bounds[i:i + width] for i in range(0, len(bounds), width)]

    def passed(array: Column) -> Column:
        return F.size(F.filter(array, lambda x: x <= value))

    outer = passed(F.array(*(F.lit(p[0]) for p in parts)))
    inner = passed(F.get(F.array(*(F.array(*map(F.lit, p)) for p in parts)), outer - 1))
    return F.when(outer == 0, 0).otherwise((outer - 1) * width + inner)


def phrase_fingerprints(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Fingerprint every text, and its likeness to an edited copy and to the next document.

    A text is parsed into dictionary phrases; its fingerprint keeps the least
    hash of each of 128 bins of the phrase set, so two texts that would help
    compress each other agree in many bins.  The dictionary of a very long text
    starts anew after each 1,048,576 phrases.  The edited copy replaces the last
    quarter of the text with the beginning of the next document by ascending
    doc_id (after the last: the first).  A null text counts as empty; rows
    without a doc_id come last; rows that repeat a doc_id follow each other by
    text.  An only document is its own successor.  No rows give no rows, and
    columns besides doc_id and text are ignored.

    Documents are dealt into ``buckets`` by quantiles of doc_id and each task
    goes through one of them in order, holding two texts at a time; texts are
    shuffled once.  Only the least doc_id of each bucket reaches the driver.
    """
    spark = docs.sparkSession
    buckets = buckets or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rank = F.coalesce("doc_id", F.lit(2**63 - 1))
    ranked = docs.select(rank.alias("rank"), "doc_id", "text")
    bounds = sorted({int(x) for x in docs.where("doc_id IS NOT NULL").approxQuantile(
        "doc_id", [i / buckets for i in range(1, buckets)], 0.2 / buckets)}) if buckets > 1 else []
    ranked = ranked.withColumn("bucket", _bucket(F.col("rank"), bounds))
    firsts = sorted(tuple(r) for r in ranked.groupBy("bucket").agg(F.min("rank")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    heads = ranked.where(F.col("rank").isin(list(before))) if before else ranked.limit(0)
    if before:
        previous = F.create_map(*(F.lit(x) for item in before.items() for x in item))
        heads = heads.withColumn("bucket", F.element_at(previous, F.col("rank")))
    dealt = ranked.withColumn("head", F.lit(False)).unionByName(heads.withColumn("head", F.lit(True)))
    return (dealt.repartitionById(buckets, "bucket").sortWithinPartitions("bucket", "head", "rank", "text")
            .select("bucket", "head", "doc_id", "text")
            .mapInArrow(_compare_batches, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                          "edited_fingerprint string, near_edited double, near_next double"))
