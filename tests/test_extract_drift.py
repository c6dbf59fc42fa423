"""Parallel extraction with a stand-in fetch, schema drift classes, and the topology document."""

from __future__ import annotations

import json

from telemetry_spark.operators.conform import schema_drift
from telemetry_spark.plans import exports, maintenance, selection
from telemetry_spark.plans.common import table
from telemetry_spark.sinks.tables import declared
from telemetry_spark.sources.extract import extract_partitioned


def test_extract_retries_scrolls_and_reports_failures(spark):
    requests = spark.createDataFrame([("ok", 1), ("paged", 3), ("flaky", 1), ("down", 1)], "name string, pages int")

    def make_fetch():
        calls = {}

        # A stand-in for the remote service, made up for the test: "flaky" fails once,
        # "down" always fails, "paged" returns three pages linked by cursors.
        def fetch(req, cursor):
            key = (req["name"], cursor)
            calls[key] = calls.get(key, 0) + 1
            if req["name"] == "down" or (req["name"] == "flaky" and calls[key] == 1):
                raise ConnectionError("service unavailable")
            page = int(cursor or 0)
            nxt = str(page + 1) if page + 1 < req["pages"] else None
            return json.dumps([{"page": page}]), nxt
        return fetch

    out = extract_partitioned(requests, make_fetch(), partitions=4, attempts=3, backoff_s=0)
    got = {(r["name"], r["page_no"]): (r["status"], r["attempts"], r["body"]) for r in out.collect()}
    assert got[("ok", 0)] == ("ok", 1, '[{"page": 0}]')
    assert [got[("paged", i)][2] for i in range(3)] == ['[{"page": %d}]' % i for i in range(3)]
    assert got[("flaky", 0)][:2] == ("ok", 2)
    assert got[("down", 0)] == ("failed", 3, None)
    assert len(got) == 6


def test_schema_drift_classes(spark):
    cols = "table_name string, column_name string, data_type string, width int, nullable boolean"
    needed = spark.createDataFrame([("t", "a", "string", 80, False), ("t", "b", "bigint", None, True),
                                    ("t", "c", "string", 10, False), ("t", "D", "string", 5, False),
                                    ("t", "e", "double", None, False)], cols)
    declared = spark.createDataFrame([("t", "a", "string", 50, False), ("t", "b", "bigint", None, False),
                                      ("t", "c", "string", 50, False), ("t", "e", "string", 50, False),
                                      ("t", "x", "string", 9, True)], cols)
    got = {r["column_name"]: (r["status"], r["action"]) for r in schema_drift(needed, declared).collect()}
    assert got == {"a": ("wrong_size", "widen column"), "b": ("wrong_nullability", "report"), "c": ("ok", "none"),
                   "D": ("missing", "add column"), "e": ("wrong_type", "report"), "x": ("extra", "none")}


def test_topology_has_every_listed_tier_and_node_once(spark, sf_dir):
    topology = selection.build_topology(spark, sf_dir).collect()
    listed = {(r.controller, r.application) for r in topology}
    assert len(listed) == len(topology)
    assert {(r.controller, r.application) for r in selection.attach_application_ids(spark, sf_dir).where("application_id <> -1").select(
        "controller", "application").collect()} <= listed
    tiers = [t.id for r in topology for t in r.tiers or ()]
    placed = [(t.id, n.id) for r in topology for t in r.tiers or () for n in t.nodes or ()]
    others = [n.id for r in topology for n in r.other_nodes or ()]
    assert sorted(tiers) == sorted(r.id for r in table(spark, sf_dir, "tier_listings").collect())
    nodes = {r.id: r.tier_id for r in table(spark, sf_dir, "node_listings").collect()}
    assert sorted([n for _, n in placed] + others) == sorted(nodes)
    assert all(nodes[n] == t for t, n in placed) and all(nodes[n] not in tiers for n in others) and others


def test_older_tables_are_compared_with_the_declared_layout(spark, tmp_path):
    target = exports.ExportTarget(str(tmp_path / "tables"), str(tmp_path / "control"))
    old = spark.createDataFrame([("shop_events", "c", "s", 1)], "target_table string, controller string, summary string, id long")
    target.tables(spark, "event").put(old, ["controller"], declared(old, {"controller": 50, "summary": 60}, ["summary"]))
    got = {r.column_name: r.status for r in maintenance.table_drift(spark, target).where("table_name = 'shop_events'").collect()}
    assert got["summary"] == "wrong_size" and got["severity"] == "missing"
    assert got["id"] == "wrong_nullability" and len(got) == 12
