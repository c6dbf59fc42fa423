"""Loads that stop at any step are finished by a later run, without duplicates or gaps."""

from __future__ import annotations

import pytest
from conftest import assert_same, data_root, duck, normalized_rows
from pyspark.sql import functions as F

from telemetry_spark import schemas
from telemetry_spark.functions.timefmt import HOUR_MS
from telemetry_spark.operators.flatten import EVENT_KEY, METRIC_KEY
from telemetry_spark.plans import exports
from telemetry_spark.plans.common import AS_OF_MS, table
from telemetry_spark.sinks import control

EARLIER = AS_OF_MS - HOUR_MS


class Stop(Exception):
    """Ends a load midway."""


def target_at(path):
    return exports.ExportTarget(str(path / "tables"), str(path / "control"))


def rows_of(df):
    return normalized_rows(df.toPandas())


def checkpoints(spark, target, datatype):
    return {(r.controller.lower(), r.application.lower()): r.lastruntimestamp
            for r in control.read_control(spark, target.control_root).collect() if r.datatype == datatype}


@pytest.mark.parametrize("job,kind,key,step", [(exports.metric_export, "metric", METRIC_KEY, "write_metrics"),
                                               (exports.metric_export, "metric", METRIC_KEY, "publish"),
                                               (exports.event_export, "event", EVENT_KEY, "publish")])
def test_a_stopped_load_is_finished_as_planned(spark, small_dir, tmp_path, monkeypatch, job, kind, key, step):
    whole, stopped = target_at(tmp_path / "whole"), target_at(tmp_path / "stopped")
    want = rows_of(job(spark, small_dir, EARLIER, whole))

    def stop(*_):
        raise Stop

    with monkeypatch.context() as patch:
        patch.setattr(exports, step, stop)
        with pytest.raises(Stop):
            job(spark, small_dir, EARLIER, stopped)
    assert rows_of(job(spark, small_dir, AS_OF_MS, stopped)) == want
    datatype = {"metric": schemas.METRIC_DATA, "event": schemas.EVENT_DATA}[kind]
    assert checkpoints(spark, stopped, datatype) == checkpoints(spark, whole, datatype)
    # The next load starts where the stored windows ended.
    job(spark, small_dir, AS_OF_MS, stopped)
    stored = stopped.tables(spark, kind).read()
    assert stored.count() == stored.select(*key).distinct().count() >= len(want)


def test_baselines_load_in_the_metric_window_in_either_order(spark, sf_dir, tmp_path):
    first, second = target_at(tmp_path / "first"), target_at(tmp_path / "second")
    want = rows_of(exports.baseline_export(spark, sf_dir, target=first))
    metrics = rows_of(exports.metric_export(spark, sf_dir, AS_OF_MS + HOUR_MS, first))
    assert rows_of(exports.metric_export(spark, sf_dir, target=second)) == metrics
    assert rows_of(exports.baseline_export(spark, sf_dir, target=second)) == want and want


def test_backfill_brings_every_source_to_the_present(spark, sf_dir, tmp_path):
    target = target_at(tmp_path)
    exports.metric_backfill_export(spark, sf_dir, target=target)
    payloads = table(spark, sf_dir, "metric_payloads")
    bad = payloads.where("body IS NULL OR body NOT LIKE '%]'").select("controller", "application").distinct().collect()
    failed = {(r.controller.lower(), r.application.lower()) for r in bad}
    loaded = exports.governed_sources(payloads, table(spark, sf_dir, "app_rules"), schemas.METRIC_DATA).collect()
    after = checkpoints(spark, target, schemas.METRIC_DATA)
    clean = [k for r in loaded if (k := (r.controller.lower(), r.application.lower())) not in failed]
    assert clean and {after[k] for k in clean if after[k] <= AS_OF_MS} == {AS_OF_MS - 300_000}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_points_are_added_once(spark, scale, tmp_path):
    data, target = str(data_root() / scale), target_at(tmp_path)
    late = exports.late_data_repair(spark, data, target)
    assert_same(late, duck(data), exports.LATE_DATA_REPAIR_SQL)
    before = rows_of(target.tables(spark, "metric").read())
    exports.late_data_repair(spark, data, target)
    assert rows_of(target.tables(spark, "metric").read()) == before and len(before) == late.count()
    assert not control.versions(spark, target.control_root)
    # A later load neither loses nor repeats them.
    exports.metric_export(spark, data, target=target)
    stored = target.tables(spark, "metric").read()
    assert stored.count() == stored.select(*METRIC_KEY).distinct().count()
    assert stored.join(late, list(METRIC_KEY), "left_semi").count() == len(before)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_events_are_added_once(spark, scale, tmp_path):
    data, target = str(data_root() / scale), target_at(tmp_path)
    late = exports.late_event_repair(spark, data, target)
    assert_same(late, duck(data), exports.LATE_EVENT_REPAIR_SQL)
    assert late.count()
    exports.late_event_repair(spark, data, target)
    exports.event_export(spark, data, target=target)
    stored = target.tables(spark, "event").read()
    assert stored.count() == stored.select(*EVENT_KEY).distinct().count()
    assert stored.join(late, list(EVENT_KEY), "left_semi").count() == late.count()


def test_a_rewind_that_stops_is_mended_by_the_next_load(spark, sf_dir, tmp_path, monkeypatch):
    target = target_at(tmp_path)
    exports.metric_export(spark, sf_dir, target=target)
    want = rows_of(exports.rewind_and_replay(spark, sf_dir))
    assert want

    def stop(*_):
        raise Stop

    with monkeypatch.context() as patch:
        patch.setattr(exports, "write_metrics", stop)
        with pytest.raises(Stop):
            exports.rewind_and_replay(spark, sf_dir, target=target)
    exports.metric_export(spark, sf_dir, target=target)
    stored = target.tables(spark, "metric").read().where("lower(application) = 'storefront-api' AND starttimeinmillis >= 1792022400000")
    assert rows_of(stored.where(F.col("controller") == "ctl-north.example.net").select(*schemas.METRIC_COLUMNS)) == want
