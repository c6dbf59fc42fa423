"""Find benchmark items inside documents by size-partitioned MinHash containment search."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scripts without blanks between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.  Each letter counts as a word.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
LETTER = re.compile(f"[{UNSPACED}]")
WORD = re.compile(r"\w+")
WORD_OR_LETTER = re.compile(rf"[^\W{UNSPACED}]+|(?=\w)[{UNSPACED}]")
SHINGLE = 5
# MinHash functions.  A window that holds four fifths of an item has a likeness of at least 0.19
# to it, so all functions miss it with a probability below 2 in a million.
HASHES = 64
# Characters of text searched at a time, and of items in one block.
SLICE = 1 << 20
BLOCK = 20_000_000

_draw = np.random.default_rng(7)
FACTORS = _draw.integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def words_of(text: str | None) -> list[str]:
    text = (text or "").lower()
    return (WORD_OR_LETTER if LETTER.search(text) else WORD).findall(text)


def shingle_hashes(words: Sequence[str]) -> np.ndarray:
    """A 64-bit hash for each run of ``SHINGLE`` words."""
    if len(words) < SHINGLE:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    count = len(words) - SHINGLE + 1
    mixed = np.zeros(count, np.uint64)
    for i in range(SHINGLE):
        mixed = (mixed ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def shingles(words: Sequence[str]) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(SHINGLE))))


class ItemIndex:
    """MinHash signatures of items, partitioned by the items' number of shingles.

    Items of (s/2, s] shingles are looked for in windows of 2s shingles, one
    every s, so each stretch of s lies whole in a window and no window is many
    times the item's size.  The likeness that a containment of ``threshold``
    implies is then high enough for single minima to serve as look-up keys.
    Items too short for a shingle are looked up whole, by their number of words.
    """

    def __init__(self, items: Sequence[tuple[object, str]], threshold: float):
        self.threshold = threshold
        self.items = [(item_id, shingles(words_of(text))) for item_id, text in items]
        self.short: dict[int, dict[tuple[str, ...], list[object]]] = {}
        for item_id, text in items:
            if 0 < len(own := tuple(words_of(text))) < SHINGLE:
                self.short.setdefault(len(own), {}).setdefault(own, []).append(item_id)
        by_size: dict[int, list[int]] = {}
        for n, (_, own) in enumerate(self.items):
            if own:
                size = 1
                while size < len(own):
                    size *= 2
                by_size.setdefault(size, []).append(n)
        self.sizes = {size: self._keys(numbers, items) for size, numbers in sorted(by_size.items())}

    @staticmethod
    def _keys(numbers: list[int], items) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each MinHash function: which last 16 bits occur, the sorted minima and their items."""
        hashes = [shingle_hashes(words_of(items[n][1])) for n in numbers]
        keys = []
        for factor in FACTORS:
            least = np.array([((h * factor) >> np.uint64(32)).min() for h in hashes], np.uint32)
            occurs = np.zeros(1 << 16, bool)
            occurs[least & 0xFFFF] = True
            order = np.argsort(least)
            keys.append((occurs, least[order], np.array(numbers)[order]))
        return keys

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """(item, first shingle, end) of the windows over ``hashes`` that share a minimum with an item."""
        found: set[tuple[int, int, int]] = set()
        smallest = min(self.sizes)
        blocks = -(-len(hashes) // smallest)
        padded = np.concatenate([hashes, np.repeat(hashes[-1:], blocks * smallest - len(hashes))])
        for function, factor in enumerate(FACTORS):
            least = ((padded * factor) >> np.uint64(32)).astype(np.uint32).reshape(blocks, smallest).min(1)
            at = smallest
            for size, keys in self.sizes.items():
                while at < size:
                    if len(least) % 2:
                        least = np.append(least, least[-1])
                    least, at = np.minimum(least[::2], least[1::2]), at * 2
                windows = np.minimum(least, np.append(least[1:], least[-1]))
                occurs, minima, numbers = keys[function]
                hit = np.flatnonzero(occurs[windows & 0xFFFF])
                low, high = np.searchsorted(minima, windows[hit], "left"), np.searchsorted(minima, windows[hit], "right")
                for window, a, b in zip(hit[low < high].tolist(), low[low < high], high[low < high]):
                    found.update((int(n), window * size, (window + 2) * size) for n in numbers[a:b])
        return found

    def search(self, texts: Sequence[str | None]) -> list[list[tuple[object, float]]]:
        """For each text the items that it contains, with the exact share of their shingles."""
        results: list[list[tuple[object, float]]] = [[] for _ in texts]
        at = 0
        while at < len(texts):
            words, starts, chars, first = [], [0], 0, at
            while at < len(texts) and (at == first or chars < SLICE):
                words += words_of(texts[at])
                starts.append(len(words))
                if self.short:
                    results[at] += self._short_items(words[starts[-2]:])
                chars += len(texts[at] or "")
                at += 1
            hashes = shingle_hashes(words)
            if len(hashes) and self.sizes:
                self._verify(words, np.array(starts), self.candidates(hashes), results, first)
        return results

    def _short_items(self, words: list[str]) -> list[tuple[object, float]]:
        found = []
        for length, items in self.short.items():
            for own in items.keys() & set(zip(*(words[i:] for i in range(length)))):
                found += [(item_id, 1.0) for item_id in items[own]]
        return found

    def _verify(self, words, starts, candidates, results, first) -> None:
        pairs: dict[int, set[int]] = {}
        for item, low, high in candidates:
            begin = int(np.searchsorted(starts, low, "right")) - 1
            end = int(np.searchsorted(starts, min(high + SHINGLE, len(words)), "left"))
            for doc in range(begin, end):
                pairs.setdefault(doc, set()).add(item)
        for doc, numbers in sorted(pairs.items()):
            own = shingles(words[starts[doc]:starts[doc + 1]])
            for n in sorted(numbers):
                item_id, wanted = self.items[n]
                share = len(wanted & own) / len(wanted)
                if share >= self.threshold:
                    results[first + doc].append((item_id, share))


def item_blocks(items: DataFrame, threshold: float) -> Iterator[ItemIndex]:
    """Indexes over ``items`` (item_id, text), each of about ``BLOCK`` characters at most, so any number of items fits."""
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for n in range(blocks):
        rows = items.where("text IS NOT NULL").where(block == n).select("item_id", "text").distinct().collect()
        yield ItemIndex(sorted((tuple(r) for r in rows), key=str), threshold)


def contained_column(text: Column, index: ItemIndex, item_type: str = "long") -> Column:
    """array<struct(item_id, containment)> of the items that a text contains."""
    @F.pandas_udf(f"array<struct<item_id:{item_type},containment:double>>")
    def contained(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"item_id": i, "containment": c} for i, c in found] for found in index.search(list(texts))])

    return contained(text)


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment): items of which a document has ``threshold`` or more of the five-word shingles.

    Words are runs of letters and digits without regard to case, or single
    letters in scripts without blanks.  An item of fewer than five words must
    occur whole.  Documents
    are searched whole and in place, so a long one costs no more than its
    length.  Null texts and items without words match nothing; repeated rows of documents are reported each,
    repeated items once.  Without items there are no rows.
    """
    item_type = items.schema["item_id"].dataType.simpleString()
    found = None
    for index in item_blocks(items, threshold):
        part = docs.select("doc_id", F.explode(contained_column(F.col("text"), index, item_type)).alias("m")).select(
            "doc_id", "m.item_id", "m.containment")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Rows of ``docs`` that contain none of ``items``; columns stay as they are."""
    item_type = items.schema["item_id"].dataType.simpleString()
    for index in item_blocks(items, threshold):
        docs = docs.where(F.size(contained_column(F.col("text"), index, item_type)) == 0)
    return docs
