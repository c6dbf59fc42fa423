"""Operators on small hand-built rows: worked examples, edge cases and laws."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from telemetry_spark.operators import flatten as FL
from telemetry_spark.operators import incremental as INC
from telemetry_spark.operators import maintenance as M
from telemetry_spark.operators import paths as PA
from telemetry_spark.operators import selection as SE
from telemetry_spark.sources import payloads as P

T = 1_800_000_000_000
HOUR, DAY, MIN = 3_600_000, 86_400_000, 60_000


def paths_df(spark, paths, app="A"):
    return spark.createDataFrame([("c", app, p, i) for i, p in enumerate(paths)],
                                 "controller string, application string, path string, ordinal long")


def patterns(df):
    return sorted(r["pattern"] for r in df.collect())


@pytest.mark.parametrize("paths,plain,extra", [
    (["A|t1|cpu", "A|t2|cpu"], ["A|*|cpu"], []),
    (["A|t1|cpu", "A|t2|cpu", "A|t1|mem"], ["A|*|cpu"], ["A|t1|mem"]),
    (["A|b|c|m"], ["A|*|c|m", "A|b|*|m"], []),
    (["A|m"], [], ["A|m"]),
    (["A|b", "A|b|m"], [], ["A|b", "A|b|m"]),
])
def test_compress_paths_examples(spark, paths, plain, extra):
    df = paths_df(spark, paths)
    assert patterns(PA.compress_paths(df, cover=False)) == sorted(plain)
    assert patterns(PA.compress_paths(df, cover=True)) == sorted(plain + extra)


def test_covered_patterns_match_every_path(spark):
    ps = ["A|x|1", "A|y|1", "A|x|2", "B|q", "B|q|r|s", "A|*|1"]
    df = paths_df(spark, ps)
    pats = PA.compress_paths(df, cover=True)
    hit = PA.match_paths(df.select("controller", "application", "path"), pats, ("controller", "application"))
    assert {r["path"] for r in hit.collect()} == set(ps)


def test_match_paths_brute_force(spark):
    ps = ["a|b|c", "a|x|c", "a|b", "a|b|c|d", "q|b|c", "a||c"]
    pats = ["a|*|c", "*|b|*", "a|b", "*|*|*|*", "a||c"]
    got = PA.match_paths(spark.createDataFrame([(p,) for p in ps], "path string"),
                         spark.createDataFrame([(p,) for p in pats], "pattern string"))
    want = {(p, q) for p in ps for q in pats
            if len(p.split("|")) == len(q.split("|"))
            and all(b == "*" or a == b for a, b in zip(p.split("|"), q.split("|")))}
    assert {(r["path"], r["pattern"]) for r in got.collect()} == want


def event_body(events):
    return json.dumps(events)


def test_event_entity_fallback(spark):
    def ent(i, name="n"):
        return {"entityId": i, "entityType": "T", "name": name}

    evs = [{"id": 1, "triggeredEntity": ent(1, None), "affectedEntities": [ent(2)]},
           {"id": 2, "triggeredEntity": None, "affectedEntities": [ent(2), ent(3)]},
           {"id": 3, "triggeredEntity": None, "affectedEntities": None},
           {"id": 4, "triggeredEntity": None, "affectedEntities": []}]
    p = spark.createDataFrame([(1, "c", "a", event_body(evs))], "request_id long, controller string, "
                              "application string, body string")
    rows = {r["id"]: (r["triggeredentityid"], r["triggeredentityname"], r["triggeredentitytype"])
            for r in FL.flatten_events(P.decode_events(p)).collect()}
    assert rows == {1: (1, None, "T"), 2: (2, "n", "T"), 3: (-1, "", ""), 4: (-1, "", "")}


def test_decoding_dirty_bodies(spark):
    ok = json.dumps([{"metricId": 7, "metricName": "m", "metricValues": [{"startTimeInMillis": 5, "count": 2}]}])
    bodies = [ok, None, "[]", ok[:-5], '{"metricId": 1}', json.dumps([{"metricName": "METRIC DATA NOT FOUND"}]),
              json.dumps([{"metricName": None}])]
    p = spark.createDataFrame([(i, "c", "a", b) for i, b in enumerate(bodies)],
                              "request_id long, controller string, application string, body string")
    series = P.decode_metric_series(p)
    assert sorted(r["request_id"] for r in series.collect()) == [0, 5, 6]
    pts = FL.flatten_metrics(FL.drop_missing_metrics(series)).collect()
    assert len(pts) == 1 and pts[0]["sum"] == 0 and pts[0]["count"] == 2 and pts[0]["userange"] is False


@pytest.mark.parametrize("checkpoint,window", [
    (None, (T - 48 * HOUR, T - 5 * MIN)),
    (T - HOUR, (T - HOUR, T - 5 * MIN)),
    (T - 30 * DAY, (T - 30 * DAY, T - 16 * DAY)),
    (T - 5 * MIN, None),
    (T, None),
])
def test_plan_windows_examples(spark, checkpoint, window):
    src = spark.createDataFrame([("C", "App", "MetricData")], "controller string, application string, datatype string")
    cps = spark.createDataFrame([("c", "APP", "metricdata", checkpoint)] if checkpoint else [],
                                "controller string, application string, datatype string, lastruntimestamp long")
    r = INC.plan_windows(src, cps, T).collect()[0]
    if window is None:
        assert not r["planned"]
    else:
        assert r["planned"] and (r["window_start"], r["window_end"]) == window


def test_backfill_windows_tile(spark):
    src = spark.createDataFrame([("c", "a", "MetricData"), ("c", "b", "MetricData"), ("c", "z", "MetricData")],
                                "controller string, application string, datatype string")
    cps = spark.createDataFrame([("c", "a", "MetricData", T - 40 * DAY), ("c", "z", "MetricData", T)],
                                "controller string, application string, datatype string, lastruntimestamp long")
    w = INC.backfill_windows(src, cps, T).orderBy("application", "k").collect()
    by = {}
    for r in w:
        by.setdefault(r["application"], []).append((r["window_start"], r["window_end"]))
    assert "z" not in by
    for app, start in (("a", T - 40 * DAY), ("b", T - 48 * HOUR)):
        ws = by[app]
        assert ws[0][0] == start and ws[-1][1] == T - 5 * MIN
        assert all(a[1] == b[0] for a, b in zip(ws, ws[1:]))
        assert all(e - s <= 14 * DAY for s, e in ws)


def test_advance_checkpoints_is_idempotent(spark):
    cps = spark.createDataFrame([("C", "App", "MetricData", 1), ("c", "other", "EventData", 2)],
                                "controller string, application string, datatype string, lastruntimestamp long")
    done = spark.createDataFrame([("c", "app", "MetricData", 10), ("c", "new", "MetricData", 20)],
                                 "controller string, application string, datatype string, window_end long")
    once = INC.advance_checkpoints(cps, done)
    twice = INC.advance_checkpoints(once, done)
    want = {("C", "App", "MetricData", 10), ("c", "other", "EventData", 2), ("c", "new", "MetricData", 20)}
    assert {tuple(r) for r in once.collect()} == want == {tuple(r) for r in twice.collect()}


def test_resolve_applications_example(spark):
    def app(n, i):
        return {"name": n, "id": i, "active": True}

    body = json.dumps({"apmApplications": [app("shop", 1), app("ship", 2), app("map", 3), app("maps", 4)]})
    listings = spark.createDataFrame([(1, "c", body)], "snapshot_id long, controller string, body string") \
        .withColumn("listed_at", F.current_timestamp())
    rules = spark.createDataFrame([(0, "c", "SHOP", False), (1, None, "sh.*", True), (2, None, ".*p", True)],
                                  "ordinal int, controller string, name string, is_regex boolean")
    got = {(r["application"], r["rule_ordinal"]) for r in SE.resolve_applications(listings, rules).collect()}
    assert got == {("SHOP", 0), ("ship", 1), ("map", 2)}


def test_filter_events_example(spark):
    ev = spark.createDataFrame([(i, t, "INFO") for i, t in enumerate(["A", "B", "C", "Z", "a"])],
                               "id long, type string, severity string")
    cat = spark.createDataFrame([("A",), ("B",), ("C",)], "event_type string")
    got = {r["type"] for r in SE.filter_events(ev, cat, "a,b,z", "b", None).collect()}
    assert got == {"A"}
    assert {r["type"] for r in SE.filter_events(ev, cat, " ", None, None).collect()} == {"A", "B", "C"}


def test_purge_examples(spark):
    rows = spark.createDataFrame([(100,), (99,), (101,), (None,)], "t long")
    older = M.apply_delete(rows, M.purge_predicate(F.col("t"), "older", 100))
    newer = M.apply_delete(rows, M.purge_predicate(F.col("t"), "newer", 100))
    assert sorted((r["t"] for r in older.collect()), key=str) == sorted([100, 101, None], key=str)
    assert sorted((r["t"] for r in newer.collect()), key=str) == sorted([100, 99, None], key=str)
    both = M.apply_delete(older, M.purge_predicate(F.col("t"), "newer", 100))
    assert sorted((r["t"] for r in both.collect()), key=str) == sorted([100, None], key=str)
    win = spark.createDataFrame([(90, 110), (100, 110), (90, 100)], "window_start long, window_end long")
    keep_old = M.apply_delete(win, M.search_purge_predicate("older", 100))
    keep_new = M.apply_delete(win, M.search_purge_predicate("newer", 100))
    assert [tuple(r) for r in keep_old.collect()] == [(100, 110)]
    assert [tuple(r) for r in keep_new.collect()] == [(90, 100)]


def page(more, error=None, results=(("x",),)):
    return json.dumps([{"error": error, "moreData": more, "fields": [{"label": "l", "type": "string"}],
                        "results": None if results is None else [list(r) for r in results]}])


def points_df(spark, rows):
    return spark.createDataFrame(
        [("c", "a", m, "p", t, 1, cur, mn, mx, n, s, bool(u), sd) for m, t, cur, mn, mx, n, s, u, sd in rows],
        "controller string, application string, metricid long, metricpath string, starttimeinmillis long, "
        "occurrences long, currentvalue long, min long, max long, count long, sum long, userange boolean, "
        "standarddeviation double")
