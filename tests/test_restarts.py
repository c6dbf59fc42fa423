"""Loads survive reruns and restarts without losing or duplicating rows."""

from __future__ import annotations

import pyarrow.parquet as pq
from conftest import normalized_rows
from telemetry_spark.operators.flatten import METRIC_KEY
from telemetry_spark.plans import exports
from telemetry_spark.plans.common import table
from telemetry_spark.sinks import control


def rows_of(df):
    return normalized_rows(df.toPandas())


def test_rerun_after_crash_before_checkpoint_adds_nothing(spark, sf_dir, tmp_path):
    first = exports.ExportTarget(str(tmp_path / "tables"), str(tmp_path / "control_a"))
    loaded = rows_of(exports.metric_export(spark, sf_dir, target=first))
    assert loaded
    # The control table of the first run is lost: the same windows are planned and written again.
    retry = exports.ExportTarget(first.data_root, str(tmp_path / "control_b"))
    again = rows_of(exports.metric_export(spark, sf_dir, target=retry))
    assert again == loaded
    # With the published control table the next run continues where the first stopped: lagging
    # sources get their following window, and no key is written twice.
    later = exports.metric_export(spark, sf_dir, target=first)
    assert later.count() == later.select(*METRIC_KEY).distinct().count()
    assert set(loaded) <= set(rows_of(later))
    # Checkpoints only move forward, and never past the settled time.
    before = {(r[0], r[1], r[2]): r[3] for r in table(spark, sf_dir, "checkpoints").collect()}
    after = {(r[0], r[1], r[2]): r[3] for r in control.read_control(spark, first.control_root).collect()}
    for key, ts in after.items():
        if key in before and ts != before[key]:
            assert before[key] < ts <= 1793491200000 - 300000


def test_load_records_write_time_audit(spark, sf_dir, tmp_path):
    target = exports.ExportTarget(str(tmp_path / "tables"), str(tmp_path / "control"))
    written = exports.event_export(spark, sf_dir, target=target).count()
    audit = spark.read.parquet(f"{target.control_root}_audit").collect()
    assert len(audit) == 1 and audit[0]["kind"] == "event" and audit[0]["rows"] == written
    assert audit[0]["over_width"] >= 0 and audit[0]["null_required"] >= 0
