"""Physical plans: filters reach the scan, and no Python runs per row in the jobs."""

from __future__ import annotations

import pytest

from telemetry_spark.plans import exports, loads, reports, selection


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = physical(reports.transaction_experience_daily(spark, sf_dir))
    assert "segments" not in plan and "httpStatus" not in plan


@pytest.mark.parametrize("job", [loads.first_window_stats,
                                 reports.event_daily_summary, selection.route_tables, exports.load_audit,
                                 ])
def test_no_python_evaluation(spark, sf_dir, job):
    plan = physical(job(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_bodies_are_decoded_once(spark, sf_dir):
    from telemetry_spark.plans.common import captures, table
    from telemetry_spark.sources import payloads as P
    p = captures(spark, sf_dir, "metric_payloads")
    governed = exports.governed_metric_points(P.decode_metric_series(p), table(spark, sf_dir, "app_rules"), p)
    assert physical(governed).count("from_json(") == 1
    assert physical(reports.event_storm_hours(spark, sf_dir)).count("from_json(") == 1
