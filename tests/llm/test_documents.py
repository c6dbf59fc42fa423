"""Corpus operators against brute force on small rows, odd rows included. All texts and secrets are made up."""

from __future__ import annotations

import hashlib
import itertools
import json
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from telemetry_spark.llm import (contamination, graph, language, packing, passages, phrases, secrets, sharding, simhash,
                                 toolcalls, urls)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, _bits string"
rng = random.Random(5)
WORDS = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, empty and long texts, repeated rows and columns with clashing names."""
    base = [prose(rng.randint(1, 300)) for _ in range(40)]
    near = [" ".join([*t.split()[:-1], "changed"]) for t in base[:15]]
    texts = [*base, *near, *base[:5], None, "", " \n\t", "12 34", prose(30_000), "É " * 50, "İ Σ ß\x1c a"]
    rows = [(i, t, "xx" if i % 2 else None, None, None, "c", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:3], (None, "no name", None, None, None, None, None)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def reference_simhash(text):
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs, empty):
    rows = docs.select("doc_id", "text").collect()
    marks = [reference_simhash(r.text) for r in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        if (marks[i] ^ marks[j]).bit_count() <= 4:
            parent[root(i)] = root(j)
    least = {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            least[root(i)] = min(least.get(root(i), r.doc_id), r.doc_id)
    want = sorted((str(r.doc_id), f"{m:016x}", least.get(root(i))) for i, (r, m) in enumerate(zip(rows, marks)))
    got = sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert [str(x) for x in got] == [str(x) for x in want]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(least.values()))
    assert simhash.near_duplicates(empty).count() == simhash.drop_near_duplicates(empty).count() == 0


def test_pigeonring_finds_every_close_pair(spark):
    seeds = [rng.getrandbits(64) for _ in range(60)]
    values = set(seeds)
    for s in seeds:
        for flips in range(1, 7):
            for _ in range(4):
                values.add(s ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    found = simhash.pigeonring_links(spark.createDataFrame([(v,) for v in signed], "bits long"))
    assert {(r.a, r.b) for r in found.collect()} == want


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, 3), (3, 5), (7, 7), (3, 9)]
    found = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(100, 161), 100), 3: 3, 5: 3, 9: 3}


def test_phrase_fingerprints_follow_the_next_document(docs, empty):
    named = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    texts = {k: r.text or "" for k, r in by_id(named).items()}
    order = sorted(texts)
    got = by_id(phrases.phrase_fingerprints(named, buckets=7))
    assert sorted(got) == order
    for i, k in enumerate(order):
        following = texts[order[(i + 1) % len(order)]]
        n = len(texts[k]) // 4
        edited = texts[k][:len(texts[k]) - n] + following[:n]
        assert got[k].n_chars == len(texts[k])
        assert got[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        own = phrases.PhraseParser().feed(edited).signature()
        assert got[k].edited_fingerprint == own.astype(">u2").tobytes().hex()
        if edited == texts[k]:
            assert got[k].near_edited == 1
    same = {}
    for k in order:
        assert same.setdefault(texts[k], got[k].fingerprint) == got[k].fingerprint
    assert phrases.phrase_fingerprints(empty).count() == 0
    assert phrases.phrase_fingerprints(docs).count() == docs.count()
    only = phrases.phrase_fingerprints(docs.where("doc_id = 4")).collect()
    assert len(only) == 1 and only[0].near_next == 1


def test_likeness_estimates_the_shared_phrases():
    a, b = prose(800), prose(800)
    one, other = phrases.PhraseParser().feed(a), phrases.PhraseParser().feed(a[:3000] + b)
    exact = len(one.seen & other.seen) / len(one.seen | other.seen)
    assert abs(phrases.likeness(one.signature(), other.signature()) - exact) < 0.15


def test_contained_items_equal_brute_force(spark, docs, empty):
    texts = {r.doc_id: r.text for r in docs.collect() if r.text and len(r.text.split()) > 60 and r.doc_id is not None}
    items = []
    for n, (k, t) in enumerate(sorted(texts.items())):
        words = t.split()
        at = rng.randrange(len(words) - 50)
        items.append((n, " ".join(words[at:at + rng.randint(5, 50)]).upper()))
    items += [(900, prose(40)), (901, "too short"), (902, None), (0, items[0][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = set()
    for r in docs.select("doc_id", "text").distinct().collect():
        own = contamination.shingles(contamination.words_of(r.text))
        for i, t in set(items):
            wanted = contamination.shingles(contamination.words_of(t))
            if wanted and len(wanted & own) >= 0.8 * len(wanted):
                want.add((r.doc_id, i))
    assert len(want) >= len(texts)
    assert {(r.doc_id, r.item_id) for r in contamination.contaminated(docs, table).collect()} == want
    clean = contamination.drop_contaminated(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in docs.collect()} - {d for d, _ in want}
    assert contamination.contaminated(empty, table).count() == contamination.contaminated(docs, table.limit(0)).count() == 0


def test_short_and_unspaced_items_are_found(spark):
    items = spark.createDataFrame([(1, "Blue whale?"), (2, "鲸鱼是最大的动物"), (3, "whale blue"), (4, "?!")], "item_id long, text string")
    table = spark.createDataFrame([(1, "the blue whale sings"), (2, "我们知道鲸鱼是最大的动物因为它很重"), (3, "blue"), (4, "whale"), (5, None)],
                                  "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.contaminated(table, items).collect()} == {(1, 1), (2, 2)}


def test_shards_move_only_into_a_new_one(spark, docs, empty):
    rows = sharding.shard_documents(docs, [1.0] * 8).collect()
    assert len(rows) == docs.count()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    for shard, own in itertools.groupby(sorted(rows, key=lambda r: r.shard), lambda r: r.shard):
        assert sorted(r.slot for r in own) == list(range(sum(r.shard == shard for r in rows)))
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))
        assert r.grown_shard in (r.shard, 8)
    assert sharding.shard_documents(empty, [1.0, 2.0]).count() == 0
    many = spark.range(40_000).select(sharding.rendezvous_shard(F.col("id"), [1, 3, 0]).alias("s")).groupBy("s").count()
    counts = {r.s: r["count"] for r in many.collect()}
    assert 2 not in counts and abs(counts[1] / 40_000 - 0.75) < 0.02


def test_languages_are_learned_from_the_other_folds(spark, sf_dir, docs, empty):
    table = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = language.identify_languages(table).join(table.select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert np.mean([r.lang_pred == r.lang for r in held]) > 0.95
    odd = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    blank = [r.doc_id for r in docs.collect() if not any(map(str.isalpha, r.text or ""))]
    assert all((odd[k].lang_pred == "und") == (k in blank) and 0 <= odd[k].score <= 1 for k in odd)
    assert language.identify_languages(empty).count() == 0
    assert language.keep_identified(docs, docs).columns == docs.columns


def test_texts_stay_if_no_language_can_be_learned(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_identified(unlabelled, unlabelled)
    assert kept.columns == docs.columns
    assert kept.count() == sum(any(map(str.isalpha, r.text or "")) for r in docs.collect())


def test_repeated_passages_go_but_the_first(spark, empty):
    passage = ". ".join(prose(15).capitalize() for _ in range(4)) + "."
    rows = [(3, f"{prose(8)}. {passage} {prose(9)}"), (1, f"{prose(5)}.\n{passage}\n{prose(7)}"), (2, passage.upper()),
            (4, f"{prose(6)}. Short one. {prose(6)}."), (5, f"{prose(6)}. Short one. {prose(6)}."), (6, None), (7, ""), (7, ""),
            (None, passage), (8, f"{passage} {passage}")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = passages.drop_repeated_passages(table).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        if r.text is not None:
            kept, at = "", 0
            for a, b in r.removed:
                kept, at = kept + texts[r.doc_id][at:a], b
            assert r.text == kept + texts[r.doc_id][at:]
    found = {r.doc_id: r for r in got}
    assert [k for k, r in found.items() if r.removed and k is not None] and {k for k, r in found.items() if r.removed} == {2, 3, 8}
    assert found[2].text == "" and passage[-60:-1] not in found[3].text and found[8].text == ""
    assert passages.drop_repeated_passages(empty).count() == 0


def test_passages_pasted_into_sentences_go_whole(spark):
    passage, short = prose(70), prose(12)
    rows = [(1, f"{prose(9)} {passage} {short} {prose(6)}."), (2, f"{prose(7)} old {passage.title()}, new {prose(8)}."),
            (3, f"{prose(9)} {short} {prose(9)}")]
    got = by_id(passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1]
    assert got[2].text == rows[1][1].replace(f"{passage.title()}, ", "")


def test_repeated_lines_go_but_the_first(spark):
    line = prose(9)
    rows = [(1, f"{prose(8)}\n{line}\n{prose(7)}\n* {line}."), (2, f"{prose(8)}\n- {line.upper()}!\n\nTwo words\n{prose(6)}"),
            (3, f"Two words\n{prose(6)} {line}"), (4, line)]
    got = by_id(passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[1].text == rows[0][1].removesuffix(f"* {line}.")
    assert got[2].text == rows[1][1].replace(f"- {line.upper()}!\n", "")
    assert (got[3].text, got[4].text) == (rows[2][1], "")


def test_words_keep_their_offsets():
    for text in ("a. b\n\nc.. d. \n", "", ". . ", "x\n", "one. two. three", "İx ß\U0001f600É"):
        found = passages.Words(text)
        assert [text[a:b] for a, b in zip(found.starts, found.ends)] == re.findall(r"\w+", text)
        assert found.hashes.tolist() == passages.Words(text.swapcase() if text.isascii() else text).hashes.tolist()


def test_globs_equal_a_regex(spark):
    globs = ["*.example.com/en/*", "*.com/*", "*a?c*", "*.very-long-host-name-with-many-letters.example.org/a/long/path/that/fills/words*", "x*"]

    def regex(glob):
        host, slash, path = glob.partition("/")
        parts = re.escape(host).replace(r"\*", "[^/]*").replace(r"\?", "."), slash, re.escape(path).replace(r"\*", ".*")
        return re.compile("".join(parts), re.S)

    texts = ["", ".com/", ".a.example.com/en/1", ".b.com/.example.com/en/", "xabc", ".abc", ".x/abc",
             ".very-long-host-name-with-many-letters.example.org/a/long/path/that/fills/words/1", "x" * 5000]
    found = urls.GlobAutomaton(globs).matches([t.encode() for t in texts])
    assert found.tolist() == [[bool(regex(g).fullmatch(t)) for g in globs] for t in texts]


def test_longest_url_rule_decides(spark):
    rules = [urls.UrlRule("com", "/", "allow"), urls.UrlRule("example.com", "/en/", "block"),
             urls.UrlRule("www.example.com", "/en/", "allow")]
    cases = {"http://A.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
             "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
             "http://example.com?q=/en/": ("example.com", "", None, "allow"), "com/": ("", "", None, "allow"),
             "http://org/x.example.com/en/": ("org", "/x.example.com/en/", None, "allow"),
             "x://y://example.com/en/": ("y:", "//example.com/en/", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").withColumn("rule", F.lit(1))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(cases.values()))
    assert urls.judge_urls(pages.limit(0), rules).count() == 0 and urls.judge_urls(pages, []).count() == len(cases)


def test_secrets_equal_a_full_scan():
    token = "ghp_" + "Ab3" * 10
    token += secrets.base62_crc32(token[4:])
    pool = ["password", "token", "secret=", "api_key: ", "ApiKey", "AKIA", "ABCDEFGHIJ0123456789", "deadbeef0123", "\"", "'", " ",
            "=", ":", "İ", "ſecret", "x", "é", "passwd = abcdef", token, token[:-1] + "z"]
    for _ in range(3000):
        text = "".join(rng.choice(pool) for _ in range(rng.randint(0, 14)))
        want = [("assign", *m.span()) for m in secrets.ASSIGN.finditer(text) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in secrets.ACCESS.finditer(text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        found = secrets.find_secrets(text)
        assert [s for s in found if s[0] != "checked"] == sorted(want, key=lambda s: (s[1], secrets.KINDS.index(s[0])))
        assert all(text[a:b] == token for kind, a, b in found if kind == "checked")
    assert ("checked", 2, 42) in secrets.find_secrets("x " + token)


def test_scan_and_redaction(docs, empty, spark):
    rows = secrets.scan_documents(docs).collect()
    assert len(rows) == docs.count() and {r.spans for r in rows} == {""}
    table = spark.createDataFrame([(1, "a token = abcdef0123456789abcdef0123 b", 0), (2, None, None)], "doc_id long, text string, n_chars int")
    assert [tuple(r) for r in secrets.redact_secrets(table).orderBy("doc_id").collect()] == [(1, "a [secret] b", 12), (2, None, None)]
    assert secrets.scan_documents(empty).count() == 0


def test_packed_pieces_rebuild_the_token_ids(docs, empty):
    rows = packing.pack_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()
    texts = {k: r.text or "" for k, r in by_id(docs).items() if k is not None}
    encoder = packing.Tokenizer.from_file(packing.default_tokenizer())
    assert len({r.sequence_id for r in rows}) == len(rows)
    for k, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        ids = np.array([*encoder.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(r.ids for r in own) == ids
        assert all(r.length.bit_count() == 1 and r.length <= 4096 and len(r.ids) == 4 * r.length for r in own)
        assert [r.start for r in own] == list(itertools.accumulate([0, *(r.length for r in own[:-1])]))
    assert packing.pack_documents(empty).count() == 0


def test_tool_calls_are_linked_and_ordered(spark):
    call = "struct<id:string,name:string,arguments:string>"
    use = '{"q":{"$result":"%s"}}'
    rows = [  # made-up calls: c uses b, b uses a; d and e wait for each other
        (1, 5, "assistant", None, [("c", "f", use % "b"), ("b", "f", use % "a")], None),
        (1, 3, "assistant", None, [("a", "f", '{"q": "x", "n": 1}')], None), (1, 4, "tool", "one", None, "a"),
        (1, 6, "tool", "late", None, "a"), (1, 7, "tool", "nobody's", None, "z"),
        (2, 1, "assistant", None, [("d", "f", use % "e"), ("e", "f", use % "d"), (None, "g", "{"), ("h", "f", '{"n":"1"}')], None),
        (None, None, None, None, None, None)]
    table = spark.createDataFrame(rows, f"conv_id long, turn int, role string, text string, tool_calls array<{call}>, tool_call_id string")
    schemas = {"f": {"type": "object", "required": ["q"], "properties": {"n": {"type": "integer"}}}}
    got = {r.call_id: r for r in toolcalls.link_tool_calls(table, schemas).collect()}
    assert {k: (r.step, r.status) for k, r in got.items()} == {
        "a": (0, "linked"), "b": (1, "unanswered"), "c": (2, "unanswered"), "z": (None, "unclaimed"),
        "d": (None, "circular"), "e": (None, "circular"), "turn 1 call 2": (0, "unanswered"), "h": (0, "unanswered")}
    assert got["a"].message == '{"arguments":{"n":1,"q":"x"},"id":"a","name":"f","result":"one"}'
    assert json.loads(got["b"].message)["arguments"] == {"q": {"$result": "a"}}
    assert got["h"].problem == "q: missing; n: not of type integer" and got["turn 1 call 2"].problem == "arguments are not JSON"
    assert got["a"].problem is None and toolcalls.link_tool_calls(table.limit(0), schemas).count() == 0
