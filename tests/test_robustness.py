"""Long scrolls and deep trees, odd names, reruns after a stop, and plans that leave busy sources in place."""

from __future__ import annotations

import datetime
import os
from telemetry_spark.operators.flatten import METRIC_KEY
from telemetry_spark.operators.incremental import slice_by_windows
from telemetry_spark.operators.paths import walk_metric_tree
from telemetry_spark.plans import exports
from telemetry_spark.plans.common import table
from telemetry_spark.sinks import control
from telemetry_spark.sources.extract import extract_partitioned


def test_deep_leaves_and_long_scrolls_are_whole(spark):
    nodes = [(i, "c", "a", i - 1 if i else None, f"n{i}", "leaf" if i == 69 else "folder", i) for i in range(70)]
    tree = spark.createDataFrame(nodes, "node_id long, controller string, application string, parent_id long, name string, "
                                        "node_type string, ordinal long")
    assert [r.path for r in walk_metric_tree(tree).collect()] == ["|".join(f"n{i}" for i in range(70))]

    def fetch(request, cursor):  # a made-up service with 12,000 pages
        page = int(cursor or 0)
        return "[]", str(page + 1) if page < 11_999 else None

    assert extract_partitioned(spark.range(1), fetch, partitions=1).count() == 12_000


def test_rewind_of_a_name_with_blanks_leaves_no_old_rows(spark, sf_dir, monkeypatch):
    targets = []
    fresh = exports.ExportTarget.fresh
    monkeypatch.setattr(exports.ExportTarget, "fresh", lambda *a: targets.append(fresh(*a)) or targets[-1])
    source = table(spark, sf_dir, "metric_payloads").where("application = 'Payments Gateway'").first()
    reloaded = exports.rewind_and_replay(spark, sf_dir, source.controller, "payments gateway")
    assert reloaded.count() > 0
    stored = targets[0].tables(spark, "metric").read().where("application = 'Payments Gateway'")
    assert stored.count() == stored.select(*METRIC_KEY).distinct().count()


def test_loads_finish_after_a_stop_and_with_nothing_left(spark, sf_dir, tmp_path):
    target = exports.ExportTarget(str(tmp_path / "tables"), str(tmp_path / "control"))
    os.makedirs(f"{target.control_root}/v=0")  # as a stopped write leaves it
    first = exports.metric_backfill_export(spark, sf_dir, target=target)
    rows = first.count()
    assert rows == first.select(*METRIC_KEY).distinct().count() > 0
    for _ in range(2):
        exports.metric_backfill_export(spark, sf_dir, target=target)
    stored = target.tables(spark, "metric").read()
    assert stored.count() == stored.select(*METRIC_KEY).distinct().count() == rows


def test_windows_with_failed_captures_are_held(spark):
    windows = spark.createDataFrame([("c", a, 0, 100, True) for a in ("good", "none", "bad", "again")],
                                    "controller string, application string, window_start long, window_end long, planned boolean")
    payloads = spark.createDataFrame(
        [("c", "good", "m", 0, 100, "[]"), ("c", "none", "m", 200, 300, "[]"), ("c", "bad", "m", 50, 60, None), ("c", "bad", "n", 0, 100, "[]"),
         ("c", "again", "m", 50, 60, "[{"), ("c", "again", "m", 0, 100, "[]")],
        "controller string, application string, metric_pattern string, window_start long, window_end long, body string")
    assert {r.application for r in exports.failed_windows(payloads, windows).collect()} == {"bad"}


def test_each_search_has_its_own_checkpoint(spark, sf_dir, tmp_path):
    target = exports.ExportTarget(str(tmp_path / "tables"), str(tmp_path / "control"))
    done = {r.search_name: r for r in exports.analytics_search_export(spark, sf_dir, target=target).collect()}
    after = {r.application.partition("/")[2]: r.lastruntimestamp for r in control.read_control(spark, target.control_root).collect()
             if "/" in r.application}
    assert after == {n: r.window_end for n, r in done.items() if r.status == "ok"} and after
    for r in done.values():
        if r.status == "ok":
            assert spark.read.parquet(r.table_path).count() == r.rows


def test_repeated_capture_load_adds_no_rows(spark, sf_dir, tmp_path):
    target = exports.ExportTarget(str(tmp_path / "tables"), str(tmp_path / "control"))
    rows = exports.search_capture_export(spark, sf_dir, target).count()

    def stored():
        return sum(spark.read.parquet(str(p)).count() for p in (tmp_path / "tables").iterdir() if not p.name.endswith("__rejects"))

    assert stored() == rows
    exports.search_capture_export(spark, sf_dir, target)
    assert stored() == rows


def test_windows_are_broadcast_to_busy_sources(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        rows = spark.range(10).selectExpr("string(id % 2) AS controller", "string(id % 3) AS application", "id AS t")
        windows = spark.createDataFrame([("c", "a", 0, 5, True)], "controller string, application string, window_start long, "
                                                                  "window_end long, planned boolean")
        plan = slice_by_windows(rows, windows, "t")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
