"""Cut documents into power-of-two sequences of tokens, so that none crosses documents."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import islice
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAX_LENGTH = 4096
END_ID = 2
# Characters of text that are split into words together, and words whose ids a worker remembers.
SLICE = 1 << 24
REMEMBERED = 800_000


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# How byte-level tokenizers write the bytes of a character: printable ones as they are, the others from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: 256 + n for n, b in enumerate(sorted(set(range(256)).difference(PRINTABLE)))}


class WordEncoder:
    """Token ids of whole texts, with each different word encoded once.

    This needs a tokenizer to which white space only separates words and case
    means nothing.  Others, and texts with special tokens or characters that
    the two sides treat unlike, are encoded as they are.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unlike = "|".join(["[\x1c-\x1fİ]", *special])
        self.by_word = (self._ids(" Ab,\nÉ c.") == b"".join(map(self._ids, ("ab", ",", "é", "c", ".")))
                        and self.tokenizer.pre_tokenizer.pre_tokenize_str("é")[0][0] == "Ã©")
        self.known = {word: self._ids(word) for word in ["", *",."]}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            yield from map(self._ids, texts.to_pylist())
            return
        unlike = pc.match_substring_regex(texts, self.unlike)
        words = pc.utf8_split_whitespace(pc.utf8_lower(pc.if_else(unlike, "", texts)))
        codes = words.flatten().dictionary_encode()
        ids = self._ids_of_words(codes.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        by_word = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], sizes.cumsum())), pa.int32()),
                                           pa.array(np.frombuffer(b"".join(ids), "<u4")))
        stream = memoryview(by_word.take(codes.indices).flatten().to_numpy(zero_copy_only=False)).cast("B")
        ends = np.concatenate(([0], sizes[codes.indices.to_numpy(zero_copy_only=False)].cumsum()))
        places = ends[words.offsets.to_numpy() - words.offsets[0].as_py()] * 4
        for n, (start, end) in enumerate(zip(places[:-1].tolist(), places[1:].tolist())):
            yield self._ids(texts[n].as_py()) if unlike[n].as_py() else stream[start:end].tobytes()

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        known = self.known
        ids = list(map(known.get, words))
        new = [i for i, own in enumerate(ids) if own is None]
        # A stop or comma after letters is a token of its own, so the word before it is looked up alone.
        stems = [w[:-1] if w[-1] in ",." and w[:-1].isalpha() else w for w in map(words.__getitem__, new)]
        fresh = list(set(stems).difference(known))
        if len(known) + len(fresh) > REMEMBERED:
            known.clear()
            known.update(zip(["", *",."], [b"", *map(self._ids, ",.")]))
            fresh = list(set(stems))
        known.update(self._encoded(fresh))
        for i, stem in zip(new, stems):
            ids[i] = known[stem] if len(stem) == len(words[i]) else known[stem] + known[words[i][-1]]
        return ids

    def _encoded(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Tokenize words by the tokenizer's own steps, which costs less than a call for each."""
        tokenize, flat, ends = self.tokenizer.model.tokenize, [], [0]
        plain = [w for w in words if w.isalpha() and is_normalized("NFC", w)]
        other = list(set(words).difference(plain))
        for word in plain:
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(BYTE_CHARS)
            flat += [t.id for t in tokenize(word)]
            ends.append(len(flat))
        normal = " ".join(other)
        if self.tokenizer.normalizer:
            normal = self.tokenizer.normalizer.normalize_str(normal)
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal) if other else []
        starts = np.cumsum([0, *(len(w) + 1 for w in normal.split(" "))])
        counts = np.bincount(np.searchsorted(starts, [at for _, (at, _) in pieces], "right") - 1, minlength=len(other))
        pieces = iter(pieces)
        for count in counts[:len(other)].tolist():
            flat += [t.id for piece, _ in islice(pieces, count) for t in tokenize(piece)]
            ends.append(len(flat))
        stream = np.array(flat, "<u4").tobytes()
        return ((word, stream[4 * a:4 * b]) for word, a, b in zip([*plain, *other], ends, ends[1:]))


def binary_lengths(tokens: int, longest: int = MAX_LENGTH) -> list[int]:
    """``tokens`` as a sum of powers of two, the longest first and none over ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


_encoders: dict[int, WordEncoder] = {}


def binary_pieces(docs: DataFrame, tokenizer: str | None = None, longest: int = MAX_LENGTH,
                  end_id: int = END_ID) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens): every document's tokens and ``end_id``, in pieces of binary length.

    ``ids`` holds little-endian unsigned 32-bit ids.  A null text counts as
    empty and becomes one piece of one id.  ``tokenizer`` is a file of the
    tokenizers library, read on the driver and sent to the workers.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer or default_tokenizer()).read_text())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = WordEncoder(definition.value)
        encoder = _encoders[key]
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:
                done = int(sizes[at - 1]) if at else 0
                stop = max(at + 1, int(np.searchsorted(sizes, done + SLICE, "right")))
                own, rows = batch.slice(at, stop - at), []
                at = stop
                for doc_id, ids in zip(own["doc_id"].to_pylist(), encoder.encode(own["text"])):
                    ids, start = ids + end, 0
                    for length in binary_lengths(len(ids) // 4, longest):
                        rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4))
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long")


def bucketed_sequences(pieces: DataFrame) -> DataFrame:
    """Bring pieces of equal length together and add ``sequence_id`` and ``offset``.

    Each piece is a sequence of its own, so it needs no padding and no
    attention across documents.  A length with many pieces is dealt over many
    partitions; within one, equal lengths follow each other and have rising
    ids.
    """
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.lit(1024))
    partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (pieces.repartition(partitions, "length", salt).sortWithinPartitions("length")
            .withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, longest: int = MAX_LENGTH,
                   end_id: int = END_ID) -> DataFrame:
    """All pieces of ``docs`` as sequences: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    Repeated rows are packed each; no rows give no rows; columns besides
    doc_id and text are ignored.
    """
    return bucketed_sequences(binary_pieces(docs, tokenizer, longest, end_id))


def packing_report(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The sequences of ``docs`` with a checksum in place of their ids."""
    pieces = binary_pieces(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return bucketed_sequences(pieces)
