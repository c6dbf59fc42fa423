"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_spark.operators.joins import checked_broadcast

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
# Windows that go through the network together.
CHUNK = 64


def byte_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The whole lower-cased text as rows of ``WINDOW`` bytes, zeros after its end, and the bytes in each row."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    rows = -(-len(data) // WINDOW)
    windows = np.zeros(rows * WINDOW, np.uint8)
    windows[:len(data)] = data
    return windows.reshape(rows, WINDOW), np.minimum(len(data) - WINDOW * np.arange(rows), WINDOW)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class ByteNetwork:
    """Filters of several widths over bytes, the maximum of each over a window, then softmax.

    ``filters[w]`` has, for each of w positions and each byte, what the byte
    adds to every filter: an embedding and a convolution in one table.
    """

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray
    _pairs: list | None = None

    def activations(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, what every filter finds at every place: (place, window, filter)."""
        across = windows.T
        for table in self.filters:
            places = WINDOW - len(table) + 1
            yield sum(np.take(part, across[i:i + places], axis=0) for i, part in enumerate(table))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each window."""
        if self._pairs is None:
            self._pairs = [pair_tables(table) for table in self.filters]
        parts = []
        for i in range(0, len(windows), CHUNK):
            across = windows[i:i + CHUNK].T.astype(np.int64)
            pairs, tops = across[:-1] * 256 + across[1:], []
            for table, (steps, tables) in zip(self.filters, self._pairs):
                places = WINDOW - len(table) + 1
                found = np.take(tables[0], pairs[:places], axis=0)
                for step, part in zip(steps[1:], tables[1:]):
                    codes = pairs if len(part) > 256 else across
                    found += np.take(part, codes[step:step + places], axis=0)
                tops.append(found.max(0))
            parts.append(np.concatenate(tops, 1))
        return softmax(np.maximum(np.concatenate(parts), 0) @ self.dense + self.bias)

    def predict(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """The likeliest language and its probability, averaged over all windows by their length."""
        return [self._predict(t) if has_letter(t) else (UNKNOWN, 0.0) for t in texts]

    def _predict(self, text: str) -> tuple[str, float]:
        windows, sizes = byte_windows(text)
        total = np.zeros(len(self.languages))
        for i in range(0, len(windows), 16 * CHUNK):
            total += sizes[i:i + 16 * CHUNK] @ self.probabilities(windows[i:i + 16 * CHUNK])
        best = int(total.argmax())
        return self.languages[best], min(1.0, float(total[best] / sizes.sum()))


def pair_tables(table: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """A filter table summed for each two bytes that follow each other: fewer look-ups for each place."""
    steps = list(range(0, len(table), 2))
    return steps, [(table[i][:, None] + table[i + 1][None]).reshape(65536, -1) if i + 1 < len(table) else table[i]
                   for i in steps]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(texts: Sequence[str], labels: Sequence[str], epochs: int = 10, rate: float = 0.01, seed: int = 1) -> ByteNetwork:
    """Fit a network on labelled texts by Adam; half of the windows are cut short, as texts are of any length."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    parts = [byte_windows(t)[0] for t in texts]
    windows = np.concatenate(parts)
    target = np.repeat([languages.index(x) for x in labels], [len(p) for p in parts])
    short = windows[rng.permutation(len(windows))[:len(windows) // 2]].copy()
    rng = np.random.default_rng(seed)
    target = np.concatenate([target, target[rng.permutation(len(windows))[:len(windows) // 2]]])
    short[np.arange(WINDOW) >= rng.integers(12, WINDOW, len(short))[:, None]] = 0
    windows = np.concatenate([windows, short])

    net = ByteNetwork(languages, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    for table in net.filters:
        table[:, 0] = 0
    weights = [*net.filters, net.dense, net.bias]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), CHUNK):
            x, y = windows[order[at:at + CHUNK]], target[order[at:at + CHUNK]]
            found = list(net.activations(x))
            places = [f.argmax(0) for f in found]
            top = np.maximum(np.concatenate([f.max(0) for f in found], 1), 0)
            error = softmax(top @ net.dense + net.bias)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.dense.T) * (top > 0)
            slopes = []
            for k, (table, place) in enumerate(zip(net.filters, places)):
                slope, own = np.zeros_like(table), back[:, k * FILTERS:(k + 1) * FILTERS]
                for i in range(len(table)):
                    np.add.at(slope[i], (np.take_along_axis(x, place + i, 1), np.arange(FILTERS)), own)
                slope[:, 0] = 0
                slopes.append(slope)
            step += 1
            for w, m, s, g in zip(weights, mean, square, [*slopes, top.T @ error, error.sum(0)]):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def labelled_sample(docs: DataFrame, per_language: int, chars: int) -> DataFrame:
    """(text, lang): about ``per_language`` pieces of ``chars`` characters for each language.

    Documents are chosen by a hash of doc_id and cut at a place that the hash
    chooses; those without text, lang or a letter are left out.
    """
    usable = docs.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").select("doc_id", "text", "lang")
    share = usable.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - chars + 1, F.lit(1))).cast("int")
    return (usable.join(checked_broadcast(share), "lang").where(drawn < F.col("share"))
            .select(F.substring("text", place + 1, F.lit(chars)).alias("text"), "lang"))


def train_on_documents(docs: DataFrame, per_language: int = 300, chars: int = 1000) -> ByteNetwork:
    """Train on a bounded sample of labelled documents, about ``per_language`` for each value of lang.

    The sample is all that reaches the driver.  Without labelled documents the
    network knows no language and predicts ``und`` for everything.
    """
    rows = sorted((r.lang, r.text) for r in labelled_sample(docs, per_language, chars).collect())
    if not rows:
        return ByteNetwork([], [], np.zeros((0, 0)), np.zeros(0))
    return train([t for _, t in rows], [lang for lang, _ in rows])


def language_column(text: Column, network: ByteNetwork) -> Column:
    """struct(lang, score) of a text; ``und`` and 0 if it is null or has no letter."""
    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = network.predict(texts) if network.languages else [(UNKNOWN, 0.0)] * len(texts)
            yield pd.DataFrame(found, columns=["lang", "score"])

    return predicted(text)


def learnable(fold: Column) -> Column:
    """Whether a document may be learned from: two thirds are, by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(fold.cast("string").cast("binary")), F.lit(3)) != 1, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs``.

    The network learns from two thirds of the documents that have a lang, and
    predicts from the text alone.  ``held_out`` marks the last third.  Null
    texts and texts without a letter are ``und`` with score 0.  A row without
    a doc_id is neither learned from nor held out.  Columns besides doc_id,
    text and lang are ignored.
    """
    network = train_on_documents(docs.where(learnable(F.col("doc_id"))))
    held_out = F.coalesce(~learnable(F.col("doc_id")) & F.col("doc_id").isNotNull(), F.lit(False))
    return docs.select("doc_id", held_out.alias("held_out"), language_column(F.col("text"), network).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def keep_identified(docs: DataFrame, learn_from: DataFrame, min_score: float = 0.35) -> DataFrame:
    """Rows of ``docs`` whose language is recognised with at least ``min_score``; columns stay as they are.

    Without labelled documents to learn from, all rows whose text has a letter stay.
    """
    network = train_on_documents(learn_from.where(learnable(F.col("doc_id"))))
    if not network.languages:
        return docs.where("text RLIKE '\\\\p{L}'")
    found = language_column(F.col("text"), network)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= min_score))
