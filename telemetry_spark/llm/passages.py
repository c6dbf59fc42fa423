"""Remove lines and passages that repeat across documents.

Lines are hashed whole; passages are found by winnowed fingerprints of word
runs, which are then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALNUM = np.array([chr(c).isalnum() for c in range(0x110000)])
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)


def mixed(codes: np.ndarray) -> np.ndarray:
    for shift in (33, 29):
        codes = (codes ^ (codes >> np.uint64(shift))) * np.uint64(0xFF51AFD7ED558CCD)
    return codes ^ (codes >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


# Those for texts of usual length are kept; very long ones would hold too much memory.
kept_powers = lru_cache(64)(powers)


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of values that begins at one of ``starts`` and ends at the next; zeros at its end do not count."""
    size = 1 << len(values).bit_length()
    steps = kept_powers if size <= 1 << 18 else powers
    sums = np.add.reduceat(values * steps(FACTOR, size)[:len(values)], starts)
    return mixed(sums * steps(INVERSE, size)[starts])


def runs(covered: np.ndarray) -> np.ndarray:
    """(first, end) of each stretch of true values."""
    framed = np.zeros(len(covered) + 2, bool)
    framed[1:-1] = covered
    return np.flatnonzero(framed[1:] != framed[:-1]).reshape(-1, 2)


def least_of_some_window(codes: np.ndarray, width: int) -> np.ndarray:
    """Places of the codes that are the least in one of the windows of ``width`` codes around them."""
    count = len(codes) - width + 1
    least = codes[:count].copy()
    for i in range(1, width):
        np.minimum(least, codes[i:i + count], out=least)
    chosen = np.zeros(len(codes), bool)
    for i in range(width):
        chosen[i:i + count] |= codes[i:i + count] == least
    return np.flatnonzero(chosen)


class Words:
    """The words of a text, as runs of letters and digits without regard to case: their places and hashes."""

    def __init__(self, text: str):
        lower = text.lower()
        if len(lower) != len(text):
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        chars = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = ALNUM[chars]
        edges = runs(inside)
        self.text, self.starts, self.ends = text, edges[:, 0], edges[:, 1]
        self.hashes = run_hashes(chars * inside.astype(np.uint64), self.starts) if len(edges) else np.zeros(0, np.uint64)
        # The numbers of the words at which lines begin, and their count.
        breaks = np.searchsorted(self.starts, np.flatnonzero(chars == ord("\n")))
        self.lines = np.unique(np.concatenate([[0], breaks, [len(self.starts)]]))


class Marks:
    """Fingerprints of a text: of its lines, and of word runs so chosen that equal ones of ``min_words`` words have one in common.

    Those of runs cover ``span`` words each, and the next one begins at most
    ``reach`` words later, so those inside of a run leave no gap.  Lines of
    fewer than ``min_line_words`` words have none.
    """

    def __init__(self, text: str, min_words: int, min_line_words: int):
        self.words, self.span = Words(text), min_words // 2 + 1
        self.reach = min_words - self.span + 1
        hashes, count = self.words.hashes, len(self.words.hashes) - self.span + 1
        self.at, self.codes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        if count >= self.reach:
            codes = np.zeros(count, np.uint64)
            for i in range(self.span):
                codes = codes * np.uint64(FACTOR) + hashes[i:i + count]
            codes = mixed(codes)
            self.at = least_of_some_window(codes, self.reach)
            self.codes = codes[self.at]
        # No hash is 0, which stands for a place outside of the text.
        self.padded = np.zeros(len(hashes) + 2 * self.reach, np.uint32)
        self.padded[self.reach:self.reach + len(hashes)] = hashes.astype(np.uint32) | np.uint32(1)
        begins, ends = self.words.lines[:-1], self.words.lines[1:]
        long = ends - begins >= min_line_words
        self.begins, self.ends = begins[long], ends[long]
        self.line_codes = self.line_checks = np.zeros(0, np.uint64)
        if long.any():
            self.line_codes = run_hashes(hashes, begins)[long]
            self.line_checks = run_hashes(mixed(hashes + np.uint64(FACTOR)), begins)[long]

    def all_codes(self) -> np.ndarray:
        return np.unique(np.concatenate([self.codes, self.line_codes]))

    def beside(self, at: np.ndarray) -> np.ndarray:
        """For marks at some words: the hashes of ``reach`` words before them, nearest first, and of as many after them."""
        steps = np.arange(self.reach)
        middle = np.asarray(at)[:, None] + self.reach
        return np.concatenate([self.padded[middle - 1 - steps], self.padded[middle + self.span + steps]], 1)

    def record(self) -> np.dtype:
        return np.dtype([("code", "<u8"), ("beside", "<u4", (2 * self.reach,))])

    def records(self, codes: np.ndarray) -> np.ndarray:
        """Each of ``codes`` with the words beside its first place, or for a line with a second hash."""
        own, first = np.unique(self.codes, return_index=True)
        first = first[np.isin(own, codes)]
        found = np.zeros(len(first), self.record())
        found["code"], found["beside"] = self.codes[first], self.beside(self.at[first])
        own, first = np.unique(self.line_codes, return_index=True)
        first = first[np.isin(own, codes)]
        lines = np.zeros(len(first), self.record())
        lines["code"], lines["beside"][:, :2] = self.line_codes[first], self.line_checks[first, None].view(np.uint32)
        return np.concatenate([found, lines])

    def repeated_lines(self, earlier: np.ndarray) -> np.ndarray:
        """Which words stand in a line that an earlier place has too: one of the ``earlier`` records or of this text."""
        checks = np.ascontiguousarray(earlier["beside"][:, :2]).view(np.uint64)[:, 0]
        seen = set(zip(earlier["code"].tolist(), checks.tolist()))
        covered = np.zeros(len(self.words.hashes), bool)
        for begin, end, line in zip(self.begins, self.ends, zip(self.line_codes.tolist(), self.line_checks.tolist())):
            if line in seen:
                covered[begin:end] = True
            seen.add(line)
        return covered

    def repeated(self, earlier: np.ndarray) -> np.ndarray:
        """Which words stand in a run that an earlier place has too: one of the ``earlier`` records or of this text."""
        covered = np.zeros(len(self.words.hashes) + 1, np.int64)
        if not len(earlier) and len(set(self.codes.tolist())) == len(self.codes):
            return covered[:-1] > 0
        own, first, number = np.unique(self.codes, return_index=True, return_inverse=True)
        earlier = earlier[np.isin(earlier["code"], own)]
        there = self.beside(self.at[first])
        known = np.searchsorted(own, earlier["code"])
        there[known] = earlier["beside"]
        first[known] = -1
        later = np.flatnonzero(first[number] != np.arange(len(number)))
        same = self.beside(self.at[later]) == there[number[later]]
        same &= there[number[later]] != 0
        before = np.logical_and.accumulate(same[:, :self.reach], 1).sum(1)
        after = np.logical_and.accumulate(same[:, self.reach:], 1).sum(1)
        np.add.at(covered, self.at[later] - before, 1)
        np.add.at(covered, self.at[later] + self.span + after, -1)
        return covered.cumsum()[:-1] > 0


def without_repeats(text: str, earlier: bytes, min_words: int, min_line_words: int) -> tuple[str, list[tuple[int, int]]]:
    """The text without its repeated lines and its runs of ``min_words`` or more repeated words, and their (start, end) in the original."""
    marks = Marks(text, min_words, min_line_words)
    records = np.frombuffer(earlier, marks.record())
    covered = marks.repeated_lines(records)
    for first, end in runs(marks.repeated(records)):
        if end - first >= min_words:
            covered[first:end] = True
    removed = [stretch(marks.words, first, end) for first, end in runs(covered).tolist()]
    parts, at = [], 0
    for begin, end in removed:
        parts.append(text[at:begin])
        at = end
    return "".join(parts) + text[at:], removed


def stretch(words: Words, first: int, last: int) -> tuple[int, int]:
    """The (start, end) of some words: whole lines with their line break, or else with the punctuation and blanks after them."""
    text, begin, end = words.text, int(words.starts[first]), int(words.ends[last - 1])
    following = int(words.starts[last]) if last < len(words.starts) else len(text)
    opening = text.rfind("\n", int(words.ends[first - 1]) if first else 0, begin) + 1
    closing = text.find("\n", end, following) + 1 or (len(text) if following == len(text) else 0)
    if closing and (opening or not first):
        return opening, closing
    while end < following and not text[end].isspace():
        end += 1
    while end < following and text[end].isspace() and text[end] != "\n":
        end += 1
    return begin, end


def drop_repeated_passages(docs: DataFrame, min_words: int = 20, min_line_words: int = 5) -> DataFrame:
    """(doc_id, text, removed) for every row of ``docs``.

    Of equal lines of ``min_line_words`` words or more, and of equal runs of
    ``min_words`` words or more wherever in a sentence they begin and end, the
    first by doc_id and place stays and the others go.
    Case, white space and punctuation do not count.  ``removed`` holds the
    (start, end) of what went, in code points of the original text.

    A text is known by fingerprints of its lines and word runs.  Each that several documents
    have is looked up in the first of them, and the words beside it there tell
    how far the others repeat it.

    A null text stays null and an empty one empty, with nothing removed.  Rows
    without a doc_id have no rank: they stay as they are.  Rows repeated with
    their doc_id and text are one document and lose the same passages.
    Columns besides doc_id and text are ignored.
    """
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, texts = (column.to_pylist() for column in batch.slice(at, 500).columns)
                codes = [Marks(text, min_words, min_line_words).all_codes() for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.array(ids, np.int64), [len(c) for c in codes])),
                     pa.array(np.concatenate(codes).view(np.int64))], names=["doc_id", "code"])

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, found = [], []
                for doc_id, text, codes in zip(*(column.to_pylist() for column in batch.slice(at, 500).columns)):
                    if text and codes:
                        marks = Marks(text, min_words, min_line_words)
                        found.append(marks.records(np.array(codes, np.int64).view(np.uint64)))
                        ids += [doc_id] * len(found[-1])
                if found:
                    rows = np.concatenate(found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(rows["code"].view(np.int64)),
                         pa.array([r.tobytes() for r in rows], pa.binary())], names=["first", "code", "record"])

    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def cleaned(ids: pd.Series, texts: pd.Series, earlier: pd.Series) -> pd.DataFrame:
        rows = []
        for doc_id, text, own in zip(ids, texts, earlier):
            spans = []
            if text and not pd.isna(doc_id):
                text, spans = without_repeats(text, b"".join(own if own is not None else ()), min_words, min_line_words)
            rows.append((text, [{"start": a, "end": b} for a, b in spans]))
        return pd.DataFrame(rows, columns=["text", "removed"])

    docs = docs.select("doc_id", "text")
    marks = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(marked, "doc_id long, code long")
    shared = (marks.groupBy("code").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
              .groupBy(F.col("first").alias("doc_id")).agg(F.collect_list("code").alias("codes")))
    # Both joins with the texts are left ones, so that they share one shuffle of them.
    looked = docs.join(shared, "doc_id", "left").select("doc_id", "text", "codes").mapInArrow(
        looked_up, "first long, code long, record binary")
    # Rows repeated with their doc_id bring their records again.  As the code is a struct here, both sides are
    # shuffled for the join, and adaptive execution can split a passage that stands in very many documents.
    records = looked.groupBy("code").agg(F.min("first").alias("first"), F.min("record").alias("record")).select(
        F.struct("code").alias("key"), "first", "record")
    earlier = (marks.join(records, F.struct("code") == F.col("key")).where("doc_id != first")
               .groupBy("doc_id").agg(F.collect_set("record").alias("earlier")))
    return (docs.join(earlier, "doc_id", "left")
            .select("doc_id", cleaned("doc_id", "text", "earlier").alias("c")).select("doc_id", "c.*"))
