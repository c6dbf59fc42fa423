"""Licence scans, vector codes and importance resampling against brute force. All texts and vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from telemetry_spark.llm import licenses, resampling, vectors

DOCS = "doc_id long, text string, words string, hits int, score string, rank int, n_words string"
rng = random.Random(11)
NOTICES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Licence notices in every position, odd texts, a very long one, and repeated rows."""
    pool = "gnu general public license apache cc by mit the a of İx éa É 3 zz".split()
    mixed = [" ".join(rng.choice(pool) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    odd = [None, "", " \n", "!?", "GNU-General\nPublic  LICENSE", "mit license", "by cc by cc by", "ÀCC BY", "x" * 5000,
           "mit license " * 20_000, "Übung MIT license", "gnu gnu general public license"]
    return [*mixed, *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "w", 1, "s", 2, "n") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:5], (None, texts[0], None, None, None, None, None)], DOCS).repartition(4)


def test_license_notices_equal_brute_force(docs, texts):
    seen = Counter()
    for r in licenses.license_report(docs).collect():
        words = words_of(texts[r.doc_id or 0])
        places = [(i, label) for phrase, label in NOTICES.items() for p in [phrase.split()]
                  for i in range(len(words)) if words[i] == p[0] and words[i:i + len(p)] == p]
        starts = [i for i, _ in places]
        labels = sorted({label for _, label in places})
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1
        seen[r.doc_id] += 1
    assert seen == Counter([*range(len(texts)), *range(5), None])
    assert licenses.license_report(docs.where("false")).count() == 0


def test_license_texts_are_found_with_edits(spark):
    texts = {t.label: t.text for t in licenses.TEXTS if t.phrases}
    rows = []
    for label, text in texts.items():
        w = text.upper().split()
        rows += [(label, " ".join(["intro", *w])), (label, ", ".join([*w[:-2], "inserted", *w[-2:]]))]
    rows += [("", "permission to use this software is hereby granted"), ("", "free and public software of the world")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "want string, text string")).collect()
    for r in found:
        assert r.want in {x.label for x in r.licenses} | ({""} if not r.licenses else set()), r


def reference_codes(rows):
    """Plain search of every entry, with Python integers."""
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][1]) // 4
    first = {}
    for i, v, _ in sorted(kept, key=lambda r: r[:2]):
        first.setdefault(i, v)
    books = [[first[i][p * size:(p + 1) * size] for i in sorted(first)[:256]] for p in range(4)]

    def nearest(v, p):
        part = v[p * size:(p + 1) * size]
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(4):
        groups = [{} for _ in range(4)]
        for _, v, _ in kept:
            for p in range(4):
                groups[p].setdefault(nearest(v, p)[1], []).append(v[p * size:(p + 1) * size])
        for p in range(4):
            for k, own in groups[p].items():
                books[p][k] = [math.floor(Fraction(sum(c), len(own))) for c in zip(*own)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    out = [(i, [nearest(v, p) for p in range(4)], label) for i, v, label in kept]
    sums = Counter()
    for _, found, label in out:
        sums[label] += sum(d for d, _ in found)
    return sorted((i, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), sums[label], digest)
                  for i, found, label in out)


def test_vector_codes_equal_brute_force(spark):
    rows = [(i, [rng.gauss(0, 0.1) for _ in range(8)], rng.choice([0, 1, None])) for i in range(330)]
    rows += [(1000 + i, rows[i % 3][1], 7) for i in range(60)]
    rows += [(400, None, 1), (401, [0.1] * 7 + [None], 1), (402, [0.1] * 7 + [float("nan")], 1),
             (403, [float("-inf")] + [0.1] * 7, 1), (404, [0.0] * 8, 1), (405, [-3.5] * 8, None), rows[-1]]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, vector string")
    exact = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    assert sorted(map(tuple, vectors.compression_report(df.repartition(5)).collect())) == reference_codes(exact)
    assert vectors.compression_report(df.where("embedding IS NULL")).count() == 0
    huge = spark.createDataFrame([(1, [3e38] * 4, 1), (2, [1.0] * 8, 1), (3, [-3e38] * 4, 1)], "vec_id long, embedding array<float>, label int")
    assert sorted(r.vec_id for r in vectors.compression_report(huge).collect()) == [1, 3]


@pytest.mark.parametrize("cell", [1, 7, 64, 5000])
def test_grid_cells_lose_no_nearest_entry(cell):
    random_ints = np.random.default_rng(3)
    entries, points = random_ints.integers(-300, 300, (40, 5)), random_ints.integers(-400, 400, (3000, 5))
    search = vectors.NearestEntry(np.concatenate([entries, entries[:5]]), cell)
    distances = ((points[:, None] - search.entries) ** 2).sum(2)
    for _ in range(2):
        index, distance = search(points)
        assert (index == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def reference_draw(rows, target):
    parsed = [(i, words_of(t)) for i, t in rows]
    source, wanted = ([0] * 10000, [0] * 10000)
    for counts, all_words in ((source, [w for _, w in parsed]), (wanted, map(words_of, target))):
        for own in all_words:
            for w in own:
                counts[zlib.crc32(w.encode()) % 10000] += 1
    s_all, t_all = sum(source) + 10000, sum(wanted) + 10000
    out = []
    for i, own in parsed:
        gain = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all)))
                   for b in (zlib.crc32(w.encode()) % 10000 for w in own))
        weight = gain // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {r[0]: k for k, r in enumerate(able[:10 * len(able) // 100], 1)}
    return sorted((*r, ranks.get(r[0])) for r in out)


def test_resampling_equals_brute_force(spark, texts):
    pool = [f"w{i}" for i in range(300)]
    rows = list(enumerate(texts)) + [(1000 + i, " ".join(rng.choices(pool, k=rng.randint(1, 90)))) for i in range(900)]
    rows += [(5000 + i, rows[-1][1]) for i in range(500)]
    target = [" ".join(rng.choices(pool[:40], k=50)) for _ in range(9)] + [None, ""]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, score string, rank int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    assert sorted(map(tuple, resampling.resample(docs, wanted).collect())) == reference_draw(rows, target)
    assert resampling.resample(docs.where("false"), wanted).count() == 0
    few = resampling.resample(docs.where("doc_id < 3"), wanted.where("false")).collect()
    assert len(few) == 3 and {r["rank"] for r in few} == {None}


def test_resampling_ranks_repeated_rows_one_by_one(spark):
    same = [(i % 3, "a b " * 15) for i in range(100)] + [(None, "a b " * 15)] * 100
    found = resampling.resample(spark.createDataFrame(same, "doc_id long, text string"),
                                spark.createDataFrame([("a",)], "text string")).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 21)) and len(found) == 200


def test_runs_of_several_words():
    assert resampling.features("A b, a B", 2) == {b"a": 2, b"b": 2, b"a b": 2, b"b a": 1}
