"""Corpus operators restated plainly, and the whole pipeline. All texts are made up."""

from __future__ import annotations

import math
import random
import struct
import zlib

import corpus_pipeline
import xxhash

from telemetry_spark.llm import graph, phrases, sharding, toolcalls
from telemetry_spark.sources.tables import read_table

rng = random.Random(23)


def plain_phrases(text):
    """The phrases of a text: each the shortest that is not known yet."""
    known, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in known:
            known.add(text[start:end])
            start = end
    return known


def plain_signature(text):
    least = [None] * 128
    for phrase in plain_phrases(text):
        h = xxhash.xxh64_intdigest(phrase.encode())
        least[h >> 57] = h if least[h >> 57] is None else min(least[h >> 57], h)
    return "".join("ffff" if h is None else f"{min(h & 0xFFFF, 0xFFFE):04x}" for h in least)


def test_phrase_fingerprints_equal_a_plain_parser(spark):
    texts = ["".join(rng.choice("abc é") for _ in range(rng.randint(0, 900))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for buckets in (1, 5, 150):
        for r in phrases.phrase_fingerprints(docs, buckets).collect():
            text, following = texts[r.doc_id], texts[(r.doc_id + 1) % len(texts)]
            n = len(text) // 4
            edited = text[:len(text) - n] + following[:n]
            assert (r.fingerprint, r.edited_fingerprint) == (plain_signature(text), plain_signature(edited))


def test_shards_equal_a_plain_search_for_the_highest_score(spark):
    rows = [(rng.getrandbits(40), rng.choice([None, "", "é", "text"])) for _ in range(2000)]
    weights = [1.0, 2.0, 0.5, 1.0]

    def shard(key, weights):
        def score(i):
            drawn = xxhash.xxh64_intdigest(struct.pack("<i", i), xxhash.xxh64_intdigest(struct.pack("<q", key), 42))
            signed = drawn - (1 << 64) if drawn >> 63 else drawn
            return weights[i] / -math.log((signed % (1 << 52) + 0.5) / (1 << 52))
        return max(range(len(weights)), key=score)

    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), weights).collect()
    texts = dict(rows)
    for r in found:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        assert (r.shard, r.grown_shard) == (shard(r.doc_id, weights), shard(r.doc_id, [*weights, 4.5 / 4]))
    for s in range(4):
        assert sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found)))


def test_components_with_a_hot_node(spark):
    edges = [(0, i) for i in range(1, 3000)] + [(5000 + i, 5001 + i) for i in range(40)]
    found = graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(3000), 0), **dict.fromkeys(range(5000, 5041), 5000)}


def test_results_without_an_id_stay_apart(spark):
    schema = ("conv_id long, turn int, text string, tool_call_id string, "
              "tool_calls array<struct<id: string, name: string, arguments: string>>, role string")
    rows = [(1, 2, t, None, None, "tool") for t in ("one", "two", "two")] + [(1, 3, "x", "lost", None, "tool")] * 2
    messages = spark.createDataFrame(rows, schema)
    found = toolcalls.link_tool_calls(messages, {}).collect()
    assert len(found) == 3 and {r.status for r in found} == {"unclaimed"}
    assert [r.call_id for r in toolcalls.link_tool_calls(messages.drop("role"), {}).collect()] == ["lost"]


def test_pipeline_stages_keep_and_pack_whole_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        docs = kept
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.count() > 0
    if "doc_id" in packed.columns:
        assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
