"""Find secrets: keywords first, then anchored patterns, then embedded checksums."""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each kind: the keywords near which its pattern is tried, and the pattern. Patterns begin with the keyword.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}
# A run of hexadecimal digits has no keyword, so its pattern goes over the whole text.
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "checked")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


@lru_cache(1)
def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def base62_crc32(text: str) -> str:
    """CRC-32 in six base-62 digits, as access tokens carry it at their end."""
    value, digits = zlib.crc32(text.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return base62_crc32(match[1]) == match[2]


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start, then kind.

    Matches of a kind don't overlap; those too short, or with a wrong
    checksum, are dropped afterwards.  A null text has none.
    """
    text = text or ""
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = text.translate(ASCII_LOWER)
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    hits = sorted((end - length + 1, kind) for end, (kind, length) in automaton().iter(lowered))
    done = dict.fromkeys(KEYWORDS, 0)
    for start, kind in hits:
        if start >= done[kind] and (match := PATTERNS[kind].match(text, start)):
            done[kind] = match.end()
            if accepted(kind, match):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redacted(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """``text`` with each stretch of overlapping or touching spans replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start > at or not parts:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def scan_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_checked) for every row of ``docs``.

    ``spans`` lists kind:start:end of every secret, in code points;
    ``base_sha256`` is the SHA-256 of that list without the checksummed tokens.
    A null text counts as empty.  Columns besides doc_id and text are ignored.
    """
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_checked long")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                spans = find_secrets(text)
                count = {kind: sum(s[0] == kind for s in spans) for kind in KINDS}
                base = listed([s for s in spans if s[0] != "checked"])
                rows.append((count["assign"], count["access"], count["hex"], hashlib.sha256(base.encode()).hexdigest(),
                             listed(spans), count["checked"]))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_checked"])

    return docs.select("doc_id", scanned(F.col("text")).alias("s")).select("doc_id", "s.*")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in text replaced by ``mark``; null texts stay null.

    Columns stay as they are; n_chars, where there is one, follows the new text.
    """
    @F.pandas_udf("string")
    def cleaned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([redacted(t, spans, mark) if t is not None and (spans := find_secrets(t)) else t
                             for t in texts], dtype=object)

    clean = docs.withColumn("text", cleaned(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(F.col("text").isNotNull(), length).otherwise(F.col("n_chars")))
    return clean
