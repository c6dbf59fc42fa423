"""Judge URLs by many wildcard rules at once with a bit-parallel automaton."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = 64
# URLs simulated together, in bytes of their padded table.
CHUNK = 1 << 20


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains and the paths that begin with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        """Over ``.`` + host + path.  ``*`` before the first slash stays within the host."""
        return f"*.{self.host}{self.path}*"


class GlobAutomaton:
    """All globs as one Shift-And automaton whose states fill the bits of several words.

    A glob has a start state and a state after each of its characters.  For
    every byte, ``step`` has the states that it may enter and ``stay`` those in
    which a ``*`` lets it pass.  ``*`` stands for any bytes, but before the
    glob's first slash for bytes other than a slash; ``?`` for any one byte.
    """

    def __init__(self, globs: Sequence[str]):
        states = []
        for glob in globs:
            states.append((None, None))
            in_host = True
            for char in glob.encode():
                if char == ord("*"):
                    states[-1] = (states[-1][0], "host" if in_host else "any")
                else:
                    in_host = in_host and char != ord("/")
                    states.append((char, None))
            states[-1] += (True,)
        self.words = -(-len(states) // WORD)
        self.step, self.stay = (np.zeros((256, self.words), np.uint64) for _ in range(2))
        self.start = np.zeros(self.words, np.uint64)
        self.final = []
        for n, state in enumerate(states):
            word, bit = n // WORD, np.uint64(1 << n % WORD)
            if state[0] is None:
                self.start[word] |= bit
            else:
                self.step[slice(None) if state[0] == ord("?") else state[0], word] |= bit
            if state[1]:
                self.stay[:, word] |= bit
                if state[1] == "host":
                    self.stay[ord("/"), word] &= ~bit
            if len(state) == 3:
                self.final.append((word, bit))

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """Whether each text (row) matches each glob (column)."""
        found = np.zeros((len(texts), len(self.final)), bool)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-sizes, kind="stable")
        at = 0
        while at < len(order):
            own = order[at:at + max(1, CHUNK // max(1, int(sizes[order[at]])))]
            at += len(own)
            found[own] = self._run([texts[i] for i in own], sizes[own])
        return found

    def _run(self, texts: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """Texts by falling length, so those still running are the first rows."""
        longest = int(sizes[0])
        table = np.frombuffer(b"".join(t.ljust(longest, b"\0") for t in texts), np.uint8).reshape(len(texts), longest)
        state = np.repeat(self.start[None], len(texts), 0)
        running = np.searchsorted(-sizes, -np.arange(longest), "left")
        for i in range(longest):
            now, byte = state[:running[i]], table[:running[i], i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(WORD - 1)
            state[:running[i]] = (moved & self.step[byte]) | (now & self.stay[byte])
        return np.stack([state[:, word] & bit != 0 for word, bit in self.final], 1)


def host_of(url: Column) -> Column:
    """After the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    Of the rules that fit, the longest by host and path decides, of equally
    long ones the first given.  Where none fits, ``rule`` is null and the
    verdict is ``otherwise``.  A null url, or one without ``://``, has an
    empty host and path and fits no rule.  Columns besides page_id and url are
    ignored.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = GlobAutomaton([r.glob for r in ranked]) if ranked else None

    @F.pandas_udf("rule string, verdict string")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        names = np.array([*(r.name for r in ranked), None], object)
        verdicts = np.array([*(r.verdict for r in ranked), otherwise], object)
        for hosts, paths in batches:
            first = np.full(len(hosts), len(ranked))
            if automaton and len(hosts):
                found = automaton.matches([f".{h}{p}".encode("utf-8", "replace") for h, p in zip(hosts, paths)])
                first = np.where(found.any(1), found.argmax(1), len(ranked))
            yield pd.DataFrame({"rule": names[first], "verdict": verdicts[first]})

    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return parts.select("page_id", "host", "path", judged("host", "path").alias("j")).select(
        "page_id", "host", "path", "j.rule", "j.verdict")
