"""Health-rule incidents, deployments, retired controllers and reject queues against SQL and made-up events."""

from __future__ import annotations

import pytest
from conftest import assert_same, data_root, duck

from telemetry_spark.operators.incidents import deploy_impact, health_rule_incidents
from telemetry_spark.plans import evolution, incidents, maintenance
from telemetry_spark.plans.common import distinct_events, table
from telemetry_spark.sinks import control
from telemetry_spark.sinks.tables import Field, TableStore, declared

CASES = [
    (incidents.health_rule_incidents, incidents.HEALTH_RULE_INCIDENTS_SQL),
    (incidents.deploy_impact, incidents.DEPLOY_IMPACT_SQL),
    (maintenance.retire_controller, maintenance.RETIRE_CONTROLLER_SQL),
    (evolution.replay_rejects, evolution.REPLAY_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    d = str(data_root() / scale)
    assert_same(job(spark, d), duck(d), sql)


def test_incidents_open_once_and_may_never_close(spark):
    day = 86_400_000
    types = [(1, 5, "HEALTH_CLOSE_WARN"), (2, 10, "HEALTH_CONTINUES_CRIT"), (3, 20, "HEALTH_OPEN_WARN"), (4, 30, "HEALTH_OPEN_CRIT"),
             (5, 3 * day, "HEALTH_CANCEL"), (6, 3 * day, "HEALTH_CLOSE_WARN"), (7, 3 * day + 1, "OTHER"),
             (9, 4 * day, "HEALTH_OPEN_WARN"), (8, 4 * day, "HEALTH_UPGRADED"), (10, 5 * day, "HEALTH_UPGRADE")]
    entity = "struct<entityId: long, entityType: string, name: string>"
    schema = ("controller string, application string, id long, eventtime long, type string, subtype string, severity string, "
              f"summary string, triggeredentity {entity}, affectedentities array<{entity}>")
    rows = [("c", a, i, t, kind, None, None, None, e, None) for i, t, kind in types for a, e in (("a", None), ("b", (7, "x", "y")))]
    got = {tuple(r) for r in health_rule_incidents(spark.createDataFrame(rows, schema)).collect()}
    want = {("c", a, e, 3, 20, 3 * day, 3, True) for a, e in (("a", -1), ("b", 7))}
    assert got == want | {("c", a, e, 9, 4 * day, None, 2, True) for a, e in (("a", -1), ("b", 7))}


def test_deployments_are_joined_by_hour(spark, small_dir):
    df = deploy_impact(distinct_events(spark, small_dir), table(spark, small_dir, "transactions"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_retired_controller_is_gone_from_tables_and_checkpoints(spark, small_dir, monkeypatch):
    targets = []
    fresh = maintenance.ExportTarget.fresh
    monkeypatch.setattr(maintenance.ExportTarget, "fresh", lambda *a: targets.append(fresh(*a)) or targets[-1])
    report = maintenance.retire_controller(spark, small_dir).collect()
    for kind in ("metric", "event"):
        store = targets[0].tables(spark, kind)
        assert set(store.tables()) == {r.target_table for r in report if r.kind == kind and not r.dropped}
        assert store.read().where("lower(controller) = 'ctl-north.example.net'").count() == 0
    assert control.read_control(spark, targets[0].control_root).where("lower(controller) = 'ctl-north.example.net'").count() == 0


def test_refused_rows_wait_until_a_column_is_widened(spark, tmp_path):
    store, by = TableStore(spark, str(tmp_path)), ["day"]
    rows = spark.createDataFrame([(1, "a" * 5, 1), (2, "b" * 9, 1), (3, None, 2), (4, "c" * 99, 2)], "id long, s string, day int")
    assert evolution.append_checked(store, "t", rows, declared(rows, {"s": 5}, ["s"]), by) == []
    queue = evolution.queue_of("t")
    for _ in range(2):
        assert [r.id for r in store.read(["t"]).collect()] == [1]
        assert {r.id: r.reasons for r in store.read([queue]).collect()} == {2: ["width:s"], 3: ["null:s"], 4: ["width:s"]}
        evolution.replay_queue(store, "t", ["id"], by)
    assert store.evolve("t", [Field("s", "string", 10)]) == ["s: table not null, batch nullable"]
    for _ in range(2):
        evolution.replay_queue(store, "t", ["id"], by)
        assert sorted((r.id, r.s) for r in store.read(["t"]).collect()) == [(1, "a" * 5), (2, "b" * 9)]
        assert {r.id: r.state for r in store.read([queue]).collect()} == {2: "loaded", 3: "rejected", 4: "rejected"}
