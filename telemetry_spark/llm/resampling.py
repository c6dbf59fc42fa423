"""Draw the documents whose words are most like those of a target corpus."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_spark.llm.graph import numbered, saved

BUCKETS = 10_000
SEED = 2024
SHARE = 10  # percent
LEAST_WORDS = 20
# Runs of digits, letters and everything beyond ASCII, in UTF-8.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Rank error of the quantile sketch is one in this many rows.
ACCURACY = 10_000


def features(text: str | None, longest_run: int = 1) -> Counter:
    """Runs of 1 to ``longest_run`` words of ``text``, A-Z lower-cased, with their numbers."""
    words = WORD.findall((text or "").encode("utf-8", "replace").lower())
    found = Counter(words)
    for n in range(2, longest_run + 1):
        found.update(map(b" ".join, zip(*(words[i:] for i in range(n)))))
    return found


def hashed(found: Counter) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, number) of every distinct feature."""
    buckets = np.fromiter(map(zlib.crc32, found), np.int64, len(found)) % BUCKETS
    return buckets, np.fromiter(found.values(), np.int64, len(found))


def bucket_counts(texts: DataFrame, longest_run: int = 1) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket.

    Tasks count for themselves first; the driver gets one number for each bucket.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(total, *hashed(features(text.as_py(), longest_run)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the log of how much likelier the target corpus uses it, floored."""
    s_all, t_all = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """A Gumbel number times 1000, floored, from a hash of the seed and doc_id.

    Taking the rows with the greatest sums of log weight and Gumbel noise
    draws rows without replacement in proportion to their weights.
    """
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def scored(docs: DataFrame, target: DataFrame, longest_run: int = 1, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) for every row of ``docs``.

    ``weight`` is the floored mean gain of the document's features, 0 without
    any.  The gains are one array, which every task looks features up in.
    """
    gain = gains(bucket_counts(docs, longest_run), bucket_counts(target, longest_run))

    @F.pandas_udf("n_words long, n_features long, gain long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = features(text, longest_run)
                buckets, n = hashed(found)
                single = sum(c for w, c in found.items() if b" " not in w)
                rows.append((single, int(n.sum()), int((gain[buckets] * n).sum())))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "gain"])

    weight = F.when(F.col("w.n_features") > 0, F.expr("(w.gain - pmod(w.gain, w.n_features)) div w.n_features")).otherwise(F.lit(0))
    return (docs.select("doc_id", weigh("text").alias("w"))
            .select("doc_id", "w.n_words", "w.n_features", weight.cast("long").alias("weight"))
            .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))


def _bracket(rows: DataFrame, n: int, drawn: int) -> tuple[int, int, int]:
    """Scores (low, high) between which the last drawn row lies, and the exact number of rows above.

    A quantile sketch proposes them; the rows outside are counted, and the
    bracket is widened until the counts confirm it.
    """
    margin = 2 / ACCURACY
    while True:
        at = 1 - drawn / n
        low, high = rows.agg(F.approx_percentile("score", [max(at - margin, 0.0), min(at + margin, 1.0)], ACCURACY)).first()[0]
        if margin >= 1:  # the sketch's ends may be off as well
            low, high = rows.agg(F.min("score"), F.max("score")).first()
        above, within = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < drawn <= above + within:
            return low, high, above
        margin *= 8


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS,
             longest_run: int = 1, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``.

    Of the rows with ``least_words`` words or more, ``share`` percent with the
    greatest scores are drawn, ties by the lesser doc_id, and ranked from 1;
    the others have a null rank.  Null texts have no features and weight 0,
    rows without a doc_id come after others of their score, and repeated rows
    are scored and ranked one by one.  An empty target leaves the gains to the
    documents' own counts.  Columns besides doc_id and text are ignored.

    The cutoff is located by sorting only the rows of a narrow bracket of
    scores; ranks are given within steps of the score, in parallel.
    """
    rows = saved(scored(docs, target, longest_run, seed))
    fit = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    able = rows.where(fit)
    n = able.count()
    drawn = share * n // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    low, high, above = _bracket(able, n, drawn)

    def ranked(part: DataFrame, before: int) -> DataFrame:
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        part = numbered(part, "rank", [], order, cell=-F.floor(F.col("score") / 8))
        return part.select(*columns, (F.col("rank") + before + 1).alias("rank"))

    bracket = ranked(able.where(F.col("score").between(low, high)), above)
    rest = rows.where(~fit | (F.col("score") < low)).select(*columns, F.lit(None).cast("long").alias("rank"))
    return (ranked(able.where(F.col("score") > high), 0)
            .unionByName(bracket.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))).unionByName(rest))
