"""Compress vectors into codes of one byte for each part, by codebooks learned from all rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_spark.llm.graph import saved
from telemetry_spark.operators.joins import checked_broadcast

PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Components become integers of this many steps a unit; beyond LIMIT they are cut, so that distances fit 64 bits.
SCALE = 1024
LIMIT = 1 << 24
# Width of a grid cell, in these steps.
CELL = 64
# Cells remembered for each part of the vector in a task; then the memory starts anew.
REMEMBERED = 1 << 18
# Cells or pairs computed at a time, to bound memory.
BLOCK = 1 << 10


class NearestEntry:
    """Nearest codebook entry of many part vectors, exact, with a memory of grid cells.

    A part vector lies in a box of the grid.  An entry whose least distance to
    the box is above another entry's greatest one is never the nearest there.
    The entries left over are computed once for each cell and remembered; only
    these are compared with the vectors of the cell.
    """

    def __init__(self, entries: np.ndarray, cell: int = CELL):
        self.entries, self.cell = entries.astype(np.int64), cell
        self.known: dict[bytes, int] = {}
        self.left = np.zeros((0, len(entries)), bool)

    def _remember(self, cells: np.ndarray) -> None:
        found = [self.left]
        for at in range(0, len(cells), BLOCK):
            low = cells[at:at + BLOCK].astype(np.float64) * self.cell
            least, most = np.zeros((len(low), len(self.entries))), np.zeros((len(low), len(self.entries)))
            for d in range(low.shape[1]):
                below = low[:, d, None] - self.entries[None, :, d]
                above = -below - (self.cell - 1)
                least += np.maximum(np.maximum(below, above), 0) ** 2
                most += np.maximum(np.abs(below), np.abs(above)) ** 2
            # Sums beyond 2^53 are rounded; the margin keeps every entry that may be nearest.
            found.append(least <= most.min(1, keepdims=True) * (1 + 1e-12))
        self.left = np.concatenate(found)

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, squared distance) for each row; the lower index wins a tie."""
        cells = np.ascontiguousarray(vectors // self.cell)
        keys = [row.tobytes() for row in cells]
        if len(self.known) > REMEMBERED:
            self.known, self.left = {}, self.left[:0]
        new = {k: i for i, k in enumerate(keys) if k not in self.known}
        if new:
            start = len(self.left)
            self._remember(cells[list(new.values())])
            self.known.update(zip(new, range(start, start + len(new))))
        places = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))
        index, distance = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        for at in range(0, len(keys), BLOCK):
            row, entry = np.nonzero(self.left[places[at:at + BLOCK]])
            apart = ((vectors[at:at + BLOCK][row] - self.entries[entry]) ** 2).sum(1)
            first = np.flatnonzero(np.diff(row, prepend=-1))
            distance[at:at + BLOCK] = np.minimum.reduceat(apart, first)
            nearest = np.flatnonzero(apart == distance[at:at + BLOCK][row])
            once = nearest[np.flatnonzero(np.diff(row[nearest], prepend=-1))]
            index[at:at + BLOCK] = entry[once]
        return index, distance


def usable(vector: Column, width: int | None = None) -> Column:
    """Whether a vector is there and has only finite components (and ``width`` of them)."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN counts as greater
    right = vector.isNotNull() & finite
    return F.coalesce(right & (F.size(vector) == width) if width is not None else right, F.lit(False))


def _integers(column: pa.Array) -> np.ndarray:
    """Rows of floor(1024 x), cut to the limit."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * SCALE), -LIMIT, LIMIT).astype(np.int64).reshape(len(column), -1)


def _assigned(codebooks: list[np.ndarray]):
    """A function that gives the nearest entries and distances of each part of a batch of vectors."""
    nearest = [NearestEntry(entries) for entries in codebooks]

    def assign(vectors: np.ndarray):
        return [search(part) for search, part in zip(nearest, np.split(vectors, len(nearest), axis=1))]

    return assign


def _sums(kept: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """For each part and entry that got vectors: their number and componentwise sums."""
    size = codebooks[0].shape[1]
    names = ["part", "entry", "n", *(f"s{i}" for i in range(size))]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assign = _assigned(codebooks)
        counts = np.zeros((len(codebooks), len(codebooks[0]), 1 + size), np.int64)
        for batch in batches:
            vectors = _integers(batch.column(0))
            for part, (index, _) in enumerate(assign(vectors)):
                np.add.at(counts[part], index, np.insert(vectors[:, part * size:(part + 1) * size], 0, 1, axis=1))
        part, entry = np.nonzero(counts[:, :, 0])
        columns = [part, entry, *counts[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=names)

    partial = kept.select("vector").mapInArrow(summed, ", ".join(f"{n} long" for n in names))
    return partial.groupBy("part", "entry").agg(*(F.sum(n).alias(n) for n in names[2:]))


def learn_codebooks(kept: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Codebooks of integers for rows (vec_id, vector) of equal length, which ``parts`` must divide.

    They start as the vectors of the least vec_ids (of rows that share one,
    the least vector).  Each round assigns all rows, then moves every used
    entry to the floored mean of its rows.  Only sums for each entry reach the
    driver.
    """
    first = kept.select("vec_id").distinct().orderBy(F.asc_nulls_last("vec_id")).limit(entries).withColumnRenamed("vec_id", "_id")
    begun = (kept.join(F.broadcast(first), F.col("vec_id").eqNullSafe(F.col("_id")), "left_semi")
             .groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy(F.asc_nulls_last("vec_id")).collect())
    codebooks = np.split(_integers(pa.array([r["vector"] for r in begun])), parts, axis=1)
    for _ in range(rounds):
        for part, entry, n, *sums in _sums(kept, codebooks).collect():  # parts x entries rows at most
            codebooks[part][entry] = [s // n for s in sums]
    return codebooks


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def compress_vectors(rows: DataFrame, vector: str = "embedding", parts: int = PARTS) -> tuple[DataFrame, list[np.ndarray]]:
    """((vec_id, label, code, error), codebooks) for every usable row of (vec_id, label, ``vector``).

    Each component x becomes floor(1024 x).  ``code`` has two hex digits for
    each part: the nearest entry of its codebook.  ``error`` is the sum of the
    squared distances.  Rows whose vector is null, or has a null, an infinite
    or a NaN component, are left out, and so are vectors of another length
    than that of the least vec_id.  Repeated rows are returned as often as
    they occur; a null vec_id or label is kept.  Other columns are ignored.
    Without usable rows the result is empty and there are no codebooks.
    """
    plain = rows.select("vec_id", "label", F.col(vector).cast("array<double>").alias("vector"))
    known = plain.where(usable(F.col("vector")) & (F.size("vector") > 0))
    width = known.agg(F.min_by(F.size("vector"), F.struct(F.col("vec_id").isNull(), "vec_id", F.size("vector")))).first()[0]
    output = "vec_id long, label long, code string, error long"
    if width is None:
        return rows.sparkSession.createDataFrame([], output), []
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    kept = plain.where(usable(F.col("vector"), width))
    codebooks = learn_codebooks(kept.select("vec_id", "vector"), parts)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assign = _assigned(codebooks)
        for batch in batches:
            found = assign(_integers(batch.column(2)))
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(sum(distance for _, distance in found))], names=["vec_id", "label", "code", "error"])

    return kept.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector").mapInArrow(coded, output), codebooks


def compression_report(rows: DataFrame) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for every usable row of (vec_id, embedding, label).

    ``label_error`` is the error summed over all rows with the same label, null
    labels together; it is null if it exceeds 64 bits.
    """
    coded, codebooks = compress_vectors(rows)
    coded = saved(coded)
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return (coded.join(checked_broadcast(totals), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")))
