"""Causes of slow calls, call forecasts, audits and the downsampled history, against SQL and made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_root, duck

from telemetry_spark.operators.audits import node_audit, rule_audit
from telemetry_spark.operators.traffic import call_volume_forecast, slow_transaction_causes
from telemetry_spark.plans import audits
from telemetry_spark.plans.common import AS_OF_MS, table

HOUR = 3_600_000
SEGMENTS = "array<struct<tier: string, node: string, responseTime: long, errorCount: int>>"
CALL = ("requestGUID string, eventTimestamp timestamp, application string, transactionName string, userExperience string, "
        f"responseTime long, segments {SEGMENTS}")


def calls(spark, *rows):
    """Made-up calls: (guid, transaction, experience, segments)."""
    at = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(guid, at, "a", name, kind, 1, parts) for guid, name, kind, parts in rows], CALL)


def test_tiers_that_slow_calls_do_not_touch_count_as_nothing(spark):
    x, y = ("x", "n", 10, 0), (None, "n", None, None)
    df = calls(spark, ("1", None, "SLOW", [x, x, None]), ("1", None, "SLOW", [x, x, None]), ("2", None, "STALL", [y]), ("3", None, "NORMAL", [x]),
               ("4", None, "ERROR", [x]), ("5", None, "SLOW", [None]), ("6", None, "SLOW", None), ("7", "t", "SLOW", [x]))
    got = {tuple(r) for r in slow_transaction_causes(df).collect()}
    assert got == {("a", None, "x", 2, 1, 10.0, 10.0, 0.0), ("a", None, None, 2, 1, 0.0, 0.0, 0.0), ("a", "t", "x", 1, 0, 10.0, None, None)}


def test_a_call_counts_once_for_each_listing_of_its_node(spark):
    df = calls(spark, ("1", "t", "SLOW", [("x", "n", 10, 1), ("y", "n", None, None), ("y", "m", 1, 0), ("y", None, 5, 5)]))
    nodes = spark.createDataFrame([("c1", "a", "n", 1, "x", True), ("c2", "a", "n", 2, None, False), ("c1", "b", "n", 3, "x", True),
                                   ("c1", "a", "N", 4, "x", False)],
                                  "controller string, application string, name string, id long, tier_name string, app_agent_present boolean")
    got = {(r.controller, r.application, r.node): (r.status, r.calls, r.busy_ms, r.errors) for r in node_audit(nodes, df).collect()}
    assert got == {("c1", "a", "n"): ("active", 1, 10, 1), ("c2", "a", "n"): ("active", 1, 10, 1), ("c1", "b", "n"): ("idle", 0, 0, 0),
                   ("c1", "a", "N"): ("no_agent", 0, 0, 0), (None, "a", "m"): ("unlisted", 1, 1, 0)}


def test_patterns_that_match_no_path_are_found(spark):
    rules = spark.createDataFrame(
        [(0, None, "APP", False, ["r|*", "r|x|*", "*|leaf", "q|leaf", None], False, "seen, ,new", None), (1, None, ".*", True, ["z"], False, None, "NEW")],
        "ordinal int, controller string, name string, is_regex boolean, metric_patterns array<string>, all_metrics boolean, "
        "include_events string, exclude_events string")
    tree = spark.createDataFrame([(1, "c", "app", None, "r", "folder", 0), (2, "c", "app", 1, "leaf", "leaf", 0), (3, "c", "app", 9, "q", "leaf", 0)],
                                 "node_id long, controller string, application string, parent_id long, name string, node_type string, ordinal int")
    found = rule_audit(rules, tree, spark.createDataFrame([("Seen",)], "event_type string")).collect()
    assert {tuple(r) for r in found} == {(0, "no_metric", "r|x|*"), (0, "no_metric", "q|leaf"), (0, "unknown_event", "NEW"),
                                         (1, "no_application", ".*"), (1, "unknown_event", "NEW")}


def test_forecast_beats_repeating_the_week_before_and_does_not_look_ahead(spark, sf_dir):
    rows = table(spark, sf_dir, "transactions")
    df = call_volume_forecast(rows, AS_OF_MS).toPandas()
    assert (df.groupby("application").size() == 336).all() and df.forecast.ge(0).all() and not df.duplicated(["application", "hour"]).any()
    past = df[df.calls.notna()]
    assert len(past) * 2 == len(df)
    earlier = duck(sf_dir).execute(f"""SELECT application, make_timestamp((epoch_ms(eventTimestamp) // {HOUR} + 168) * {HOUR} * 1000) AS hour,
        count(DISTINCT requestGUID) AS before FROM transactions GROUP BY ALL""").df()
    both = past.assign(hour=past.hour.dt.tz_localize(None)).merge(
        earlier.assign(hour=earlier.hour.astype(past.hour.dtype)), how="left", on=["application", "hour"]).fillna({"before": 0})
    assert both.before.sum() > 0
    assert ((both.forecast - both.calls) ** 2).sum() < ((both.before - both.calls) ** 2).sum()
    cut = rows.where(f"eventTimestamp < timestamp_millis({AS_OF_MS - 168 * HOUR})")
    blind = call_volume_forecast(cut, AS_OF_MS).toPandas()
    keys = ["application", "hour"]
    known = past[past.application.isin(blind.application)].sort_values(keys)
    assert known.forecast.tolist() == pytest.approx(blind[blind.calls.notna()].sort_values(keys).forecast.tolist())


def test_forecast_follows_a_daily_and_weekly_rhythm(spark):
    # Made-up calls: 3,000 at noon each day but every seventh, which has none; a new application has calls in its first hour only.
    start = AS_OF_MS - 35 * 24 * HOUR
    noon = spark.range(35 * 3000).where("id div 3000 % 7 <> 0").selectExpr(
        "string(id) AS requestGUID", f"timestamp_millis({start} + (id div 3000 * 24 + 12) * {HOUR}) AS eventTimestamp", "'a' AS application")
    new = spark.range(48).selectExpr("concat('n', id)", f"timestamp_millis({AS_OF_MS} - 1)", "'b'")
    got = {(r.application, (r.hour.timestamp() * 1000 - AS_OF_MS) // HOUR): r for r in call_volume_forecast(noon.union(new), AS_OF_MS).collect()}
    for day in range(-7, 7):
        want = 0 if day % 7 == 0 else 3000
        assert got["a", day * 24 + 12].forecast == pytest.approx(want, abs=450) and got["a", day * 24 + 3].forecast < 150
        assert got["a", day * 24 + 12].calls == (want if day < 0 else None)
    assert got["b", -1].forecast == 0 and got["b", -1].calls == 48 and 0 < got["b", 5].forecast < 3
