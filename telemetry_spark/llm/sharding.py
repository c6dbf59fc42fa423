"""Assign records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_spark.llm.graph import numbered


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that scores highest for ``key``.

    Each shard draws a uniform number u from a hash of the key and its own
    number, and scores weight / -ln(u).  A shard gets a share of the keys in
    proportion to its weight, and a further shard only takes keys for itself.
    A null key is a key like any other; a shard of weight 0 gets nothing.
    """
    def score(shard: int, weight: float) -> Column:
        drawn = F.pmod(F.xxhash64(key, F.lit(shard)), F.lit(1 << 52)) + F.lit(0.5)
        return F.lit(float(weight)) / -F.log(drawn / F.lit(float(1 << 52)))

    scores = [F.struct(score(i, w).alias("score"), F.lit(-i).alias("shard")) for i, w in enumerate(weights)]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return (-best["shard"]).cast("int")


def shard_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row of ``docs``.

    ``law`` is ``key``: doc_id and the shards alone decide.  ``grown_shard``
    is the shard if one more, of the mean weight, is added.  ``size`` is the
    text's UTF-8 bytes plus 1 (a null text has none), ``text_crc32`` the
    checksum of these bytes.  ``slot`` numbers the rows of a shard from 0
    without gaps.  Rows that repeat a doc_id share its shard and get slots of
    their own.  Columns besides doc_id and text are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    grown = [*weights, sum(weights) / len(weights)]
    placed = docs.select(
        "doc_id", (F.length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), grown).alias("grown_shard"))
    return numbered(placed, "slot", ["shard"], ["doc_id"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
