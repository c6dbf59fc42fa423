"""Incremental export jobs.

One pass stores each source's next window beside the control table, decodes
the captured fetches, applies the source's export rule, flattens, keeps the
latest version of every row inside the window, writes the rows to their
target tables and only then publishes the advanced control table.

A load that stopped is finished by the next run, whenever that is: it takes
the stored windows as they are and replaces their partitions, so nothing is
loaded twice or left out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from telemetry_spark import schemas
from telemetry_spark.functions.json import body_status
from telemetry_spark.functions.names import postgresql_table_name
from telemetry_spark.operators import incremental as INC
from telemetry_spark.operators import searches as SR
from telemetry_spark.operators import selection as SE
from telemetry_spark.operators.conform import fit_to_size
from telemetry_spark.operators.flatten import (EVENT_KEY, METRIC_KEY, drop_missing_metrics, flatten_baselines,
                                               flatten_events, flatten_metrics, purge_empty_baselines)
from telemetry_spark.operators.joins import checked_broadcast
from telemetry_spark.operators.latest import latest_by_key
from telemetry_spark.plans import searches as SJ
from telemetry_spark.plans.common import AS_OF_MS, captures, table
from telemetry_spark.plans.decode import BASELINE_SLICES
from telemetry_spark.plans.sql_fragments import EVENT_ROWS, EVENT_RULES_FILTER, METRIC_OCCURRENCES, METRIC_RULES
from telemetry_spark.session import new_work_dir
from telemetry_spark.sinks import control, files
from telemetry_spark.sinks.tables import TableStore, declared
from telemetry_spark.sources import payloads as P


# Loads are stored by source and load window, so a partition is only ever replaced by a reload of
# the same source and window.  Rows added beside a load have no window.
LOAD_PARTITIONS = ["controller", "application", "window_start"]


@dataclass
class ExportTarget:
    """Where an export writes: the data tables and the control table."""
    data_root: str
    control_root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "ExportTarget":
        base = new_work_dir(spark, job)
        return cls(f"{base}/tables", f"{base}/control")

    def tables(self, spark: SparkSession, kind: str) -> TableStore:
        """The tables of one kind: metric, baseline or event."""
        return TableStore(spark, f"{self.data_root}/{kind}")


def stored_windows(spark: SparkSession, target: ExportTarget, sources: DataFrame, checkpoints: DataFrame, now_ms: int,
                   finished: bool = False) -> DataFrame:
    """The next load window of every source, stored before anything is loaded.

    A stored window that its source's checkpoint has not reached was never
    finished, so it is returned as it was, whenever the load runs again.  With
    ``finished`` the last window is returned even if it was, for what is
    loaded beside the rows that the checkpoint counts.
    """
    stored = INC.with_checkpoint(control.read_plan(spark, target.control_root), checkpoints)
    if not finished:
        stored = stored.where("checkpoint IS NULL OR checkpoint < window_end")
    stored = stored.select(*INC.KEY, F.struct("window_start", "window_end", "replay").alias("_stored"))
    windows = (INC.plan_windows(sources, checkpoints, now_ms).join(checked_broadcast(stored), list(INC.KEY), "left")
               .select(*INC.KEY, F.coalesce("_stored.window_start", "window_start").alias("window_start"),
                       F.coalesce("_stored.window_end", "window_end").alias("window_end"),
                       F.coalesce("_stored.replay", F.lit(False)).alias("replay"),
                       (F.col("_stored").isNotNull() | F.col("planned")).alias("planned"))).checkpoint()
    control.write_plan(spark, target.control_root, windows.where("planned"))
    return windows


def failed_windows(payloads: DataFrame, windows: DataFrame) -> DataFrame:
    """Planned windows with a failed capture: (controller, application, window_start).

    A null or invalid capture that overlaps the window has failed, unless a
    good capture of the same request covers it, as after a later fetch.  A
    window without any capture has not failed; what is captured for it later is late data.
    """
    source = ["controller", "application"]
    request = [*source, *(c for c in ("metric_pattern", "baseline_id") if c in payloads.columns)]
    w = checked_broadcast(windows.where("planned").select(*source, "window_start", "window_end"))
    fetched = payloads.select(*request, F.col("window_start").alias("_fs"), F.col("window_end").alias("_fe"), "body")
    within = fetched.join(w, source).where("_fs < window_end AND _fe > window_start").select(
        *request, "window_start", "_fs", "_fe", body_status(F.col("body")).isin("null", "invalid").alias("_bad")).distinct()
    good = within.where("NOT _bad").select(*request, "window_start", F.col("_fs").alias("_gs"), F.col("_fe").alias("_ge"))
    bad = within.where("_bad").join(good, [*request, "window_start"], "left").groupBy(*request, "window_start", "_fs", "_fe").agg(
        F.coalesce(F.bool_or((F.col("_gs") <= F.col("_fs")) & (F.col("_ge") >= F.col("_fe"))), F.lit(False)).alias("_again"))
    return bad.where("NOT _again").select(*source, "window_start").distinct()


def publish(spark: SparkSession, target: ExportTarget, checkpoints: DataFrame, windows: DataFrame,
            held: DataFrame | None = None) -> None:
    """Advance the checkpoints of loaded sources (not held ones) and publish the control table."""
    done = windows.where("planned")
    if held is not None:
        keys = [c for c in ("controller", "application", "window_start") if c in held.columns]
        done = done.join(held, on=keys, how="left_anti")
    current = control.read_control(spark, target.control_root, checkpoints)
    control.write_control(spark, target.control_root, INC.advance_checkpoints(current, done).checkpoint())


def observed(df: DataFrame, widths: dict[str, int], required: tuple[str, ...],
             name: str) -> tuple[DataFrame, Observation]:
    """Attach write-time audit metrics to ``df``: rows, rows breaking a NOT NULL rule, rows over a width.

    The metrics are gathered while the write runs (``DataFrame.observe``), so
    the audit costs no extra pass over the data.
    """
    obs = Observation(name)
    nulls = F.lit(False)
    for c in required:
        nulls = nulls | F.col(c).isNull()
    wide = F.lit(False)
    for c, w in widths.items():
        if c in df.columns:
            wide = wide | F.coalesce(F.length(F.col(c)) > w, F.lit(False))
    watched = df.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(nulls).alias("null_required"),
                         F.count_if(wide).alias("over_width"))
    return watched, obs


def record_audit(spark: SparkSession, target: "ExportTarget", kind: str, obs: Observation, partitions: int) -> None:
    """Append the metrics of one load to the audit table beside the control table."""
    m = obs.get if partitions else {}  # Spark may drop the observation from a plan that turns out empty
    row = [(kind, int(m.get("rows", 0)), int(m.get("null_required", 0)), int(m.get("over_width", 0)))]
    (spark.createDataFrame(row, "kind string, rows bigint, null_required bigint, over_width bigint")
     .withColumn("recorded_at", F.current_timestamp())
     .write.mode("append").parquet(f"{target.control_root}_audit"))


def governed_sources(payloads: DataFrame, rules: DataFrame, datatype: str) -> DataFrame:
    """Sources of a capture table that an export rule covers; other sources are not loaded
    and their checkpoints are left alone."""
    sources = payloads.select("controller", "application").distinct()
    covered = SE.assign_rules(sources, rules).select("controller", "application")
    return covered.withColumn("datatype", F.lit(datatype))


def governed_metric_points(series: DataFrame, rules: DataFrame, sources: DataFrame | None = None,
                           windows: DataFrame | None = None) -> DataFrame:
    """Point occurrences of series kept by their source's rule, with the rule's target table.

    With ``windows``, only points inside their source's windows, with ``window_start``.
    """
    kept = SE.governed(drop_missing_metrics(series), rules, sources).where(SE.metric_pattern_filter())
    kept = kept.withColumn("target_table", F.coalesce(F.col("rule_metric_table"), F.lit("metric")))
    extra = ("request_id", "fetched_at", "target_table")
    if windows is None:
        return flatten_metrics(kept, extra)
    return flatten_metrics(INC.slice_series(kept, windows, "points", "startTimeInMillis"), (*extra, "window_start"))


def selected_metrics(payloads: DataFrame, rules: DataFrame, windows: DataFrame) -> DataFrame:
    """Points inside their source's windows as its rule selects them, latest fetch winning."""
    occ = governed_metric_points(P.decode_metric_series(payloads), rules, payloads, windows)
    rows = latest_by_key(occ, METRIC_KEY, tiebreak=("series_no", "point_no"))
    return rows.select("target_table", "window_start", *schemas.METRIC_COLUMNS)


def write_metrics(spark: SparkSession, target: ExportTarget, rows: DataFrame, windows: DataFrame) -> None:
    """Write the points of ``windows``; a replayed source first loses what it has from its window's start on."""
    watched, obs = observed(rows, schemas.METRIC_WIDTHS, schemas.METRIC_COLUMNS, "metric_load")
    replaced = None
    for w in windows.where("planned AND replay").collect():  # sources that someone rewound
        own = ((F.col("controller") == w["controller"]) & (F.col("application") == w["application"])
               & (F.col("starttimeinmillis") >= w["window_start"]))
        replaced = own if replaced is None else replaced | own
    written = target.tables(spark, "metric").put(watched, LOAD_PARTITIONS, declared(rows, schemas.METRIC_WIDTHS, schemas.METRIC_COLUMNS),
                                                 instead_of=replaced)
    record_audit(spark, target, "metric", obs, written)


def exported(spark: SparkSession, target: ExportTarget, kind: str, columns: tuple[str, ...]) -> DataFrame:
    """What the target's tables of one kind hold."""
    return target.tables(spark, kind).read().select(*columns)


def metric_export(spark: SparkSession, data_dir: str, now_ms: int = AS_OF_MS, target: ExportTarget | None = None,
                  only: Column | None = None) -> DataFrame:
    """One incremental metric load (of the sources that match ``only``); returns what the target then holds."""
    target = target or ExportTarget.fresh(spark, "metric_export")
    payloads = captures(spark, data_dir, "metric_payloads").where(F.lit(True) if only is None else only)
    checkpoints = control.read_control(spark, target.control_root, table(spark, data_dir, "checkpoints"))
    rules = table(spark, data_dir, "app_rules")
    windows = stored_windows(spark, target, governed_sources(payloads, rules, schemas.METRIC_DATA), checkpoints, now_ms)
    write_metrics(spark, target, selected_metrics(payloads, rules, windows), windows)
    publish(spark, target, checkpoints, windows, failed_windows(payloads, windows))
    return exported(spark, target, "metric", ("target_table", *schemas.METRIC_COLUMNS))


def selected_definitions(defs: DataFrame, sources_with_rules: DataFrame) -> DataFrame:
    """Baseline definitions each source exports: its default one, or all when its rule says so."""
    default = SE.select_baselines(defs, "default").select("controller", "application",
                                                          F.col("id").alias("_default_id"))
    d = (defs.join(sources_with_rules.select("controller", "application", "rule_only_default_baseline",
                                             "rule_baseline_table"), on=["controller", "application"])
         .join(default, on=["controller", "application"], how="left"))
    keep = ~F.col("rule_only_default_baseline") | (F.col("id") == F.col("_default_id"))
    return d.where(F.coalesce(keep, F.lit(False))).select(
        "controller", "application", F.col("id").alias("baseline_id"), F.col("name").alias("baseline"),
        F.coalesce(F.col("rule_baseline_table"), F.lit("baseline")).alias("target_table"))


def baseline_export(spark: SparkSession, data_dir: str, now_ms: int = AS_OF_MS,
                    target: ExportTarget | None = None) -> DataFrame:
    """Incremental baseline load in each source's last metric window, whether or not its metrics are loaded yet."""
    target = target or ExportTarget.fresh(spark, "baseline_export")
    payloads = captures(spark, data_dir, "baseline_payloads")
    checkpoints = control.read_control(spark, target.control_root, table(spark, data_dir, "checkpoints"))
    sources = payloads.select("controller", "application").distinct()
    ruled = SE.assign_rules(sources, table(spark, data_dir, "app_rules"))
    windows = stored_windows(spark, target, ruled.select("controller", "application", F.lit(schemas.METRIC_DATA).alias("datatype")),
                             checkpoints, now_ms, finished=True)
    defs = selected_definitions(table(spark, data_dir, "baseline_defs"), ruled)
    fetched = payloads.join(checked_broadcast(defs), on=["controller", "application", "baseline_id"], how="inner")
    series = purge_empty_baselines(P.decode_baseline_series(fetched))
    flat = flatten_baselines(INC.slice_series(series, windows, "timeslices", "startTime"),
                             extra=("request_id", "fetched_at", "target_table", "window_start"))
    key = ("controller", "application", "baseline", "metricid", "starttimeinmillis")
    rows = latest_by_key(flat, key, tiebreak=("series_no", "slice_no"))
    out = rows.select("target_table", "window_start", *schemas.BASELINE_COLUMNS)
    target.tables(spark, "baseline").put(out, LOAD_PARTITIONS, declared(out, schemas.METRIC_WIDTHS, schemas.BASELINE_COLUMNS))
    return exported(spark, target, "baseline", ("target_table", *schemas.BASELINE_COLUMNS))


def governed_events(events: DataFrame, rules: DataFrame, catalog: DataFrame,
                    sources: DataFrame | None = None) -> DataFrame:
    """Decoded events kept by their source's rule (types, severities) and known to the catalog."""
    kept = SE.in_catalog(SE.governed(events, rules, sources).where(SE.event_rule_filter()), catalog)
    return kept.withColumn("target_table", F.coalesce(F.col("rule_event_table"), F.lit("event")))


def event_export(spark: SparkSession, data_dir: str, now_ms: int = AS_OF_MS,
                 target: ExportTarget | None = None) -> DataFrame:
    """One incremental event load; returns what the target then holds."""
    target = target or ExportTarget.fresh(spark, "event_export")
    payloads = captures(spark, data_dir, "event_payloads")
    checkpoints = control.read_control(spark, target.control_root, table(spark, data_dir, "checkpoints"))
    rules = table(spark, data_dir, "app_rules")
    windows = stored_windows(spark, target, governed_sources(payloads, rules, schemas.EVENT_DATA), checkpoints, now_ms)
    ev = governed_events(P.decode_events(payloads), rules, table(spark, data_dir, "event_catalog"), payloads)
    sliced = INC.slice_by_windows(ev, windows, "eventtime")
    rows = latest_by_key(sliced.select("controller", "application", "id", "request_id", "fetched_at", "event_no",
                                       "target_table", "window_start", "eventtime", "type", "subtype", "severity",
                                       "summary", "triggeredentity", "affectedentities"),
                         EVENT_KEY, tiebreak=("event_no",))
    out = flatten_events(rows, extra=("target_table", "window_start"))
    required = tuple(c for c in schemas.EVENT_COLUMNS if c not in schemas.EVENT_NULLABLE)
    watched, obs = observed(out, schemas.EVENT_WIDTHS, required, "event_load")
    written = target.tables(spark, "event").put(watched, LOAD_PARTITIONS, declared(out, schemas.EVENT_WIDTHS, required))
    record_audit(spark, target, "event", obs, written)
    publish(spark, target, checkpoints, windows, failed_windows(payloads, windows))
    return exported(spark, target, "event", ("target_table", *schemas.EVENT_COLUMNS))


def metric_backfill_export(spark: SparkSession, data_dir: str, now_ms: int = AS_OF_MS,
                           target: ExportTarget | None = None) -> DataFrame:
    """Catch a lagging metric load up in one run, window by window, checkpointing after each.

    The selected rows of all catch-up windows are computed once and saved.
    Each window is then stored in the plan, written and checkpointed before the
    next one, so a stop resumes at the next window.  A source's checkpoint
    stays before its first window with a failed capture.  Returns what the
    target holds.
    """
    target = target or ExportTarget.fresh(spark, "metric_backfill_export")
    payloads = captures(spark, data_dir, "metric_payloads")
    checkpoints = control.read_control(spark, target.control_root, table(spark, data_dir, "checkpoints"))
    rules = table(spark, data_dir, "app_rules")
    columns = [*INC.KEY, "window_start", "window_end", "replay", "planned", "k"]
    first = stored_windows(spark, target, governed_sources(payloads, rules, schemas.METRIC_DATA), checkpoints, now_ms).where("planned")
    further = INC.backfill_windows(first.select(*INC.KEY), first.select(*INC.KEY, F.col("window_end").alias("lastruntimestamp")), now_ms)
    windows = first.withColumn("k", F.lit(0)).select(*columns).unionByName(
        further.withColumns({"k": F.col("k") + 1, "replay": F.lit(False), "planned": F.lit(True)}).select(*columns)).checkpoint()
    failed = failed_windows(payloads, windows).groupBy("controller", "application").agg(F.min("window_start").alias("_failed"))
    windows = windows.join(checked_broadcast(failed), ["controller", "application"], "left").checkpoint()
    rows = selected_metrics(payloads, rules, windows).checkpoint()
    last = windows.agg(F.max("k")).first()[0]
    for k in range(last + 1 if last is not None else 0):
        now = windows.where(F.col("k") == k)
        if k:
            control.write_plan(spark, target.control_root, now.where("_failed IS NULL OR window_start <= _failed"))
        own = checked_broadcast(now.select("controller", "application", "window_start"))
        write_metrics(spark, target, rows.join(own, own.columns, "left_semi").select(*rows.columns), now)
        publish(spark, target, checkpoints, now.where("_failed IS NULL OR window_start < _failed"))
    if last is None:
        return rows
    return exported(spark, target, "metric", ("target_table", "window_start", *schemas.METRIC_COLUMNS))


def rewind_and_replay(spark: SparkSession, data_dir: str, controller: str = "ctl-north.example.net",
                      application: str = "STOREFRONT-API", datatype: str = "METRICDATA",
                      ts: int = 1_792_022_400_000, now_ms: int = AS_OF_MS, target: ExportTarget | None = None) -> DataFrame:
    """Move one checkpoint back and reload that source's metrics from there.

    Without a ``target``, a new one gets a regular load first.  The matching
    control row (all three keys equal ignoring case) is set to ``ts``; without
    a match nothing happens and no rows return.  The source's next load then
    replaces its stored rows at or after ``ts`` by those of the window
    ``[ts, min(now - delay, ts + span))``, selected as in any load, and moves
    the checkpoint to the window end.  A stop between these steps is mended by
    the next load, as the window is stored as a replay.  Returns the reloaded rows.
    """
    if target is None:
        target = ExportTarget.fresh(spark, "rewind_and_replay")
        metric_export(spark, data_dir, now_ms, target)
    current = control.read_control(spark, target.control_root, table(spark, data_dir, "checkpoints"))
    moved, matched = control.update_matching(current, controller, application, datatype, ts)
    own = (F.lower("controller") == controller.lower()) & (F.lower("application") == application.lower())
    if matched:
        source = governed_sources(table(spark, data_dir, "metric_payloads").where(own), table(spark, data_dir, "app_rules"),
                                  schemas.METRIC_DATA)
        window = INC.plan_windows(source, moved, now_ms).where("planned").withColumn("replay", F.lit(True))
        control.write_plan(spark, target.control_root, window.checkpoint())
        control.write_control(spark, target.control_root, moved.checkpoint())
        metric_export(spark, data_dir, now_ms, target, own)
    reloaded = target.tables(spark, "metric").read().where(own & (F.col("window_start") == ts) & F.lit(matched))
    return reloaded.select(*schemas.METRIC_COLUMNS)


def captured_late(rows: DataFrame, payloads: DataFrame, key: tuple[str, ...], time_col: str, datatype: str, checkpoints: DataFrame,
                  tiebreak: tuple[str, ...]) -> DataFrame:
    """The latest version of rows before their source's checkpoint that were first fetched after the load that should have read them.

    That load ran no earlier than the settle delay after the checkpoint.
    """
    sources = INC.with_checkpoint(payloads.select("controller", "application").distinct().withColumn("datatype", F.lit(datatype)),
                                  checkpoints).where("checkpoint IS NOT NULL").drop("datatype")
    before = rows.join(checked_broadcast(sources), ["controller", "application"]).where(F.col(time_col) < F.col("checkpoint"))
    loaded = F.timestamp_millis(F.col("checkpoint") + INC.DEFAULT_DELAY_MS)
    values = [c for c in rows.columns if c not in key]
    found = before.groupBy(*key).agg(F.max_by(F.struct(*values), F.struct("fetched_at", "request_id", *tiebreak)).alias("_latest"),
                                     F.bool_and(F.col("fetched_at") >= loaded).alias("_late")).where("_late")
    return found.select(*key, "_latest.*")


def add_late(store: TableStore, late: DataFrame, key: tuple[str, ...], widths: dict[str, int], required: tuple[str, ...]) -> None:
    """Add the rows that no table of the store has yet; they belong to no load window."""
    new = late.join(store.read().select(*key), list(key), "left_anti") if store.tables() else late
    rows = new.select("target_table", F.lit(None).cast("long").alias("window_start"), *(c for c in late.columns if c != "target_table"))
    store.put(rows, LOAD_PARTITIONS, declared(rows, widths, required), append=True)


def late_data_repair(spark: SparkSession, data_dir: str, target: ExportTarget | None = None) -> DataFrame:
    """Add late metric points to the target tables; returns all late points.

    Points that the target has already are left alone, so a second run adds
    nothing.  Checkpoints and stored windows stay as they are.
    """
    target = target or ExportTarget.fresh(spark, "late_data_repair")
    payloads = captures(spark, data_dir, "metric_payloads")
    checkpoints = control.read_control(spark, target.control_root, table(spark, data_dir, "checkpoints"))
    points = governed_metric_points(P.decode_metric_series(payloads), table(spark, data_dir, "app_rules"), payloads)
    late = captured_late(points, payloads, METRIC_KEY, "starttimeinmillis", schemas.METRIC_DATA, checkpoints, ("series_no", "point_no")).select(
        "target_table", *schemas.METRIC_COLUMNS).checkpoint()
    add_late(target.tables(spark, "metric"), late, METRIC_KEY, schemas.METRIC_WIDTHS, schemas.METRIC_COLUMNS)
    return late


def late_event_repair(spark: SparkSession, data_dir: str, target: ExportTarget | None = None) -> DataFrame:
    """Add late events to the target tables, as :func:`late_data_repair` does for metrics; returns all late events."""
    target = target or ExportTarget.fresh(spark, "late_event_repair")
    payloads = captures(spark, data_dir, "event_payloads")
    checkpoints = control.read_control(spark, target.control_root, table(spark, data_dir, "checkpoints"))
    events = governed_events(P.decode_events(payloads), table(spark, data_dir, "app_rules"), table(spark, data_dir, "event_catalog"), payloads)
    found = captured_late(events.select(*EVENT_KEY, "request_id", "fetched_at", "event_no", "target_table", "eventtime", "type", "subtype",
                                        "severity", "summary", "triggeredentity", "affectedentities"),
                          payloads, EVENT_KEY, "eventtime", schemas.EVENT_DATA, checkpoints, ("event_no",))
    late = flatten_events(found, extra=("target_table",)).checkpoint()
    required = tuple(c for c in schemas.EVENT_COLUMNS if c not in schemas.EVENT_NULLABLE)
    add_late(target.tables(spark, "event"), late, EVENT_KEY, schemas.EVENT_WIDTHS, required)
    return late


def finish_metric_load(spark: SparkSession, data_dir: str, now_ms: int, target: ExportTarget) -> DataFrame:
    """Load metrics and baselines, finishing windows that an earlier run stored; one row for each window.

    (controller, application, window_start, window_end, target_table, points):
    ``points`` counts the source's rows in its table inside the window.
    """
    metric_export(spark, data_dir, now_ms, target)
    baseline_export(spark, data_dir, now_ms, target)
    windows = control.read_plan(spark, target.control_root).where(F.col("datatype") == schemas.METRIC_DATA)
    ruled = SE.governed(windows, table(spark, data_dir, "app_rules"))
    stored = target.tables(spark, "metric").read().select("target_table", "controller", "application", "starttimeinmillis")
    points = INC.slice_by_windows(stored, windows.withColumn("planned", F.lit(True)), "starttimeinmillis").groupBy(
        "controller", "application", "target_table").agg(F.count("*").alias("points"))
    return (ruled.withColumn("target_table", F.coalesce("rule_metric_table", F.lit("metric")))
            .join(points, ["controller", "application", "target_table"], "left")
            .select("controller", "application", "window_start", "window_end", "target_table",
                    F.coalesce("points", F.lit(0)).alias("points")))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows attempted, loaded, rejected and truncated per target event table in one event load."""
    payloads = captures(spark, data_dir, "event_payloads")
    ev = latest_by_key(P.decode_events(payloads), EVENT_KEY, tiebreak=("event_no",))
    ruled = SE.governed(ev, table(spark, data_dir, "app_rules"), payloads).withColumn(
        "target_table", F.coalesce(F.col("rule_event_table"), F.lit("event")))
    flat = flatten_events(ruled, extra=("target_table",))
    required = ["controller", "application", "id", "eventtime", "type", "severity", "triggeredentityid",
                "triggeredentitytype"]
    rejected = F.lit(False)
    for c in required:
        rejected = rejected | F.col(c).isNull()
    fitted = fit_to_size(flat.withColumn("_rejected", rejected), schemas.EVENT_WIDTHS)
    return (fitted.groupBy("target_table")
            .agg(F.count(F.lit(1)).alias("attempted"), F.count_if(~F.col("_rejected")).alias("loaded"),
                 F.count_if(F.col("_rejected")).alias("rejected"),
                 F.count_if(~F.col("_rejected") & F.col("truncated")).alias("truncated")))



# DuckDB statements restating what the batch loads write.

_WINDOWS = """
cp AS (SELECT lower(controller) AS c, lower(application) AS a, lower(datatype) AS t,
              max(lastruntimestamp) AS checkpoint FROM checkpoints GROUP BY ALL),
win AS (SELECT s.controller, s.application, coalesce(checkpoint, 1793491200000 - 172800000) AS ws
        FROM (SELECT DISTINCT controller, application FROM {payloads}) s
        LEFT JOIN cp ON lower(s.controller) = c AND lower(s.application) = a AND t = '{datatype}'),
win2 AS (SELECT *, least(1793491200000 - 300000, ws + 1209600000) AS we FROM win)"""

METRIC_EXPORT_SQL = f"""WITH {METRIC_OCCURRENCES}, {METRIC_RULES},
{_WINDOWS.format(payloads='metric_payloads', datatype='metricdata').strip()}
SELECT target_table, controller, application, metricname, metricpath, frequency, metricid, userange,
       starttimeinmillis, occurrences, currentvalue, min, max, count, sum, value, standarddeviation,
       make_timestamp(starttimeinmillis * 1000) AS starttimestamp
FROM mgov JOIN win2 USING (controller, application)
WHERE we > ws AND starttimeinmillis >= ws AND starttimeinmillis < we
QUALIFY row_number() OVER (PARTITION BY controller, application, metricid, starttimeinmillis
                           ORDER BY fetched_at DESC, request_id DESC, series_no DESC, point_no DESC) = 1"""

EVENT_EXPORT_SQL = f"""WITH {EVENT_ROWS}, {EVENT_RULES_FILTER},
{_WINDOWS.format(payloads='event_payloads', datatype='eventdata').strip()}
SELECT target_table, controller, application, id, eventtime, type, subtype, severity, summary, triggeredentityid,
       triggeredentityname, triggeredentitytype, eventtimestamp
FROM egov JOIN win2 USING (controller, application)
WHERE we > ws AND eventtime >= ws AND eventtime < we
QUALIFY row_number() OVER (PARTITION BY controller, application, id
                           ORDER BY fetched_at DESC, request_id DESC, event_no DESC) = 1"""


def analytics_search_export(spark: SparkSession, data_dir: str, now_ms: int = AS_OF_MS,
                            target: ExportTarget | None = None) -> DataFrame:
    """Run each account's configured and saved searches over the search's next window,
    write one table per search, and advance the checkpoint of each search that succeeded.

    Returns one summary row per search (window, table, status, rows).
    """
    target = target or ExportTarget.fresh(spark, "analytics_search_export")
    defs = table(spark, data_dir, "saved_searches")
    checkpoints = control.read_control(spark, target.control_root, table(spark, data_dir, "checkpoints"))
    searches = defs.select(F.col("account").alias("controller"), "search_name", F.concat(
        F.lit(f"{schemas.ANALYTICS_APPLICATION}/"), "search_name").alias("application")).distinct()
    # A search without a checkpoint of its own goes on from its account's.
    shared = checkpoints.where(F.lower("application") == schemas.ANALYTICS_APPLICATION.lower()).select(
        F.lower("controller").alias("_account"), "datatype", "lastruntimestamp")
    own = INC.with_checkpoint(searches.withColumn("datatype", F.lit(schemas.ANALYTICS_DATA)), checkpoints)
    begun = (own.where("checkpoint IS NULL").drop("datatype").join(shared, F.lower("controller") == F.col("_account"))
             .select(*schemas.CONTROL_COLUMNS))
    windows = INC.plan_windows(searches.withColumn("datatype", F.lit(schemas.ANALYTICS_DATA)),
                               checkpoints.select(*schemas.CONTROL_COLUMNS).unionByName(begun), now_ms)
    plan = {(r["controller"], r["search_name"]): (r["window_start"], r["window_end"], r["planned"]) for r in windows.collect()}
    targets = SJ.search_targets(spark, data_dir, SJ.SEARCH_TABLE_PREFIX)
    tx = table(spark, data_dir, "transactions")
    out, failed = [], set()
    for s in defs.orderBy("ordinal").collect():
        ws, we, planned = plan[s["account"], s["search_name"]]
        if not planned:
            continue
        res = SJ.run_and_write(spark, s.asDict(), tx, (ws, we),
                               f"{target.data_root}/{targets[s['search_name']]}/window_start={ws}")
        if res["status"] != "ok":
            failed.add((s["account"], f"{schemas.ANALYTICS_APPLICATION}/{s['search_name']}"))
        out.append(res)
    held = spark.createDataFrame(sorted(failed), "controller string, application string")
    publish(spark, target, checkpoints, windows, held)
    return spark.createDataFrame(out, SJ.SUMMARY_SCHEMA)


def search_capture_export(spark: SparkSession, data_dir: str,
                          target: ExportTarget | None = None) -> DataFrame:
    """Load captured search responses: one typed table per search with PostgreSQL-legal columns,
    appended with additive schema evolution; cells that fail their declared type go to a reject
    table.  Returns every kept result row with its cells as a label-to-text map."""
    target = target or ExportTarget.fresh(spark, "search_capture_export")
    rows = SR.kept_result_rows(captures(spark, data_dir, "search_pages")).checkpoint()
    targets = _capture_targets(spark, rows, SJ.SEARCH_TABLE_PREFIX)
    for name, table_name in targets.items():
        one = rows.where(F.col("search_name") == name)
        fields = SR.search_fields(one)
        names = SR.legal_columns(spark, [label for label, _ in fields])
        typed = SR.tabulate_results(one, fields, names)
        path = f"{target.data_root}/{table_name}"
        if files.path_exists(spark, path):  # a repeated run adds only what is new
            stored = spark.read.parquet(path).select("request_id", "page_no", "row_no")
            one = one.join(stored, stored.columns, "left_anti").checkpoint()
            typed = SR.tabulate_results(one, fields, names)
        _, conflicts = files.append_evolving(spark, typed, path)
        if conflicts:
            raise ValueError(f"{table_name} was not changed: {'; '.join(conflicts)}")
        cells, texts = SR.cell_map(F.col("fields"), F.col("cells")), SR.cell_map(F.col("fields"), F.col("texts"))
        failed = F.array_compact(F.array(*[
            F.when(cells[label].isNotNull() & SR.typed_cell(texts[label], typ).isNull(), F.lit(label))
            for label, typ in fields])) if fields else F.array()
        rejects = one.select("search_name", "request_id", "page_no", "row_no", failed.alias("failed_labels"),
                             cells.alias("cells")).where(F.size("failed_labels") > 0)
        rejects.write.mode("append").parquet(f"{target.data_root}/{table_name}__rejects")
    return rows.select("search_name", "request_id", "page_no", "row_no",
                       F.timestamp_millis("window_start").alias("starttimestamp"),
                       F.timestamp_millis("window_end").alias("endtimestamp"),
                       SR.cell_map(F.col("fields"), F.col("cells")).alias("cells"))


def _capture_targets(spark: SparkSession, rows: DataFrame, prefix: str) -> dict[str, str]:
    names = rows.select("search_name").distinct().select(
        "search_name", postgresql_table_name(F.concat(F.lit(prefix), F.col("search_name"))).alias("t"))
    return SJ.distinct_targets({r["search_name"]: r["t"] for r in names.collect()})


LOAD_AUDIT_SQL = f"""WITH {EVENT_ROWS},
esrc AS (SELECT DISTINCT controller, application FROM event),
ruled AS (
  SELECT s.controller, s.application, arg_min(r.event_table, (r.is_regex, r.ordinal)) AS event_table
  FROM esrc s JOIN app_rules r
    ON (r.controller IS NULL OR r.controller = s.controller)
   AND ((NOT r.is_regex AND lower(r.name) = lower(s.application))
        OR (r.is_regex AND regexp_full_match(s.application, r.name)))
  GROUP BY ALL),
f AS (SELECT coalesce(event_table, 'event') AS target_table, e.*,
             controller IS NULL OR application IS NULL OR id IS NULL OR eventtime IS NULL OR type IS NULL
             OR severity IS NULL OR triggeredentityid IS NULL OR triggeredentitytype IS NULL AS rejected,
             coalesce(length(summary) > 120, false) OR coalesce(length(triggeredentityname) > 120, false)
             OR coalesce(length(triggeredentitytype) > 120, false) OR coalesce(length(severity) > 20, false)
             OR coalesce(length(controller) > 50, false) OR coalesce(length(application) > 50, false)
             OR coalesce(length(type) > 50, false) OR coalesce(length(subtype) > 50, false) AS cut
      FROM event e JOIN ruled USING (controller, application))
SELECT target_table, count(*) AS attempted, count(*) FILTER (WHERE NOT rejected) AS loaded,
       count(*) FILTER (WHERE rejected) AS rejected, count(*) FILTER (WHERE NOT rejected AND cut) AS truncated
FROM f GROUP BY ALL"""

METRIC_BACKFILL_EXPORT_SQL = f"""WITH {METRIC_OCCURRENCES}, {METRIC_RULES},
{_WINDOWS.format(payloads='metric_payloads', datatype='metricdata').strip()}
SELECT target_table, ws + ((starttimeinmillis - ws) // 1209600000) * 1209600000 AS window_start, controller,
       application, metricname, metricpath, frequency, metricid, userange, starttimeinmillis, occurrences,
       currentvalue, min, max, count, sum, value, standarddeviation,
       make_timestamp(starttimeinmillis * 1000) AS starttimestamp
FROM mgov JOIN win2 USING (controller, application)
WHERE starttimeinmillis >= ws AND starttimeinmillis < 1793491200000 - 300000
QUALIFY row_number() OVER (PARTITION BY controller, application, metricid, starttimeinmillis
                           ORDER BY fetched_at DESC, request_id DESC, series_no DESC, point_no DESC) = 1"""

BASELINE_EXPORT_SQL = f"""WITH {BASELINE_SLICES},
src AS (SELECT DISTINCT controller, application FROM baseline_payloads),
ruled AS (
  SELECT s.controller, s.application, arg_min(r.baseline_table, (r.is_regex, r.ordinal)) AS baseline_table,
         arg_min(r.only_default_baseline, (r.is_regex, r.ordinal)) AS only_default
  FROM src s JOIN app_rules r
    ON (r.controller IS NULL OR r.controller = s.controller)
   AND ((NOT r.is_regex AND lower(r.name) = lower(s.application))
        OR (r.is_regex AND regexp_full_match(s.application, r.name)))
  GROUP BY ALL),
dflt AS (SELECT controller, application, arg_max(id, ordinal) AS did FROM baseline_defs WHERE default_baseline
         GROUP BY ALL),
sel AS (SELECT d.controller, d.application, d.id AS baseline_id, d.name AS baseline,
               coalesce(baseline_table, 'baseline') AS target_table
        FROM baseline_defs d JOIN ruled USING (controller, application) LEFT JOIN dflt USING (controller, application)
        WHERE NOT only_default OR d.id = did),
{_WINDOWS.format(payloads='baseline_payloads', datatype='metricdata').strip()}
SELECT target_table, b.controller, b.application, metricname, baseline, frequency, metricid, userange,
       starttimeinmillis, occurrences, currentvalue, min, max, count, sum, value, standarddeviation, starttimestamp
FROM brow b JOIN sel USING (controller, application, baseline_id) JOIN win2 USING (controller, application)
WHERE we > ws AND starttimeinmillis >= ws AND starttimeinmillis < we
QUALIFY row_number() OVER (PARTITION BY b.controller, b.application, baseline, metricid, starttimeinmillis
                           ORDER BY fetched_at DESC, request_id DESC, series_no DESC, slice_no DESC) = 1"""

REWIND_AND_REPLAY_SQL = f"""WITH {METRIC_OCCURRENCES}, {METRIC_RULES}
SELECT controller, application, metricname, metricpath, frequency, metricid, userange, starttimeinmillis,
       occurrences, currentvalue, min, max, count, sum, value, standarddeviation,
       make_timestamp(starttimeinmillis * 1000) AS starttimestamp
FROM mgov
WHERE lower(controller) = 'ctl-north.example.net' AND lower(application) = 'storefront-api'
  AND starttimeinmillis >= 1792022400000 AND starttimeinmillis < least(1793491200000 - 300000, 1792022400000 + 1209600000)
  AND EXISTS (SELECT 1 FROM checkpoints WHERE lower(controller) = 'ctl-north.example.net'
              AND lower(application) = 'storefront-api' AND lower(datatype) = 'metricdata')
QUALIFY row_number() OVER (PARTITION BY controller, application, metricid, starttimeinmillis
                           ORDER BY fetched_at DESC, request_id DESC, series_no DESC, point_no DESC) = 1"""

LATE_DATA_REPAIR_SQL = f"""WITH {METRIC_OCCURRENCES}, {METRIC_RULES},
cp AS (SELECT lower(controller) AS c, lower(application) AS a, max(lastruntimestamp) AS checkpoint FROM checkpoints
       WHERE lower(datatype) = 'metricdata' GROUP BY ALL),
seen AS (SELECT mgov.*, checkpoint,
                min(fetched_at) OVER (PARTITION BY controller, application, metricid, starttimeinmillis) AS first_fetch
         FROM mgov JOIN cp ON lower(controller) = c AND lower(application) = a)
SELECT target_table, controller, application, metricname, metricpath, frequency, metricid, userange,
       starttimeinmillis, occurrences, currentvalue, min, max, count, sum, value, standarddeviation,
       make_timestamp(starttimeinmillis * 1000) AS starttimestamp
FROM seen WHERE starttimeinmillis < checkpoint AND epoch_us(first_fetch) >= (checkpoint + 300000) * 1000
QUALIFY row_number() OVER (PARTITION BY controller, application, metricid, starttimeinmillis
                           ORDER BY fetched_at DESC, request_id DESC, series_no DESC, point_no DESC) = 1"""

LATE_EVENT_REPAIR_SQL = f"""WITH {EVENT_ROWS}, {EVENT_RULES_FILTER},
cp AS (SELECT lower(controller) AS c, lower(application) AS a, max(lastruntimestamp) AS checkpoint FROM checkpoints
       WHERE lower(datatype) = 'eventdata' GROUP BY ALL),
seen AS (SELECT egov.*, checkpoint, min(fetched_at) OVER (PARTITION BY controller, application, id) AS first_fetch
         FROM egov JOIN cp ON lower(controller) = c AND lower(application) = a WHERE eventtime < checkpoint)
SELECT target_table, controller, application, id, eventtime, type, subtype, severity, summary, triggeredentityid, triggeredentityname,
       triggeredentitytype, eventtimestamp
FROM seen WHERE epoch_us(first_fetch) >= (checkpoint + 300000) * 1000
QUALIFY row_number() OVER (PARTITION BY controller, application, id ORDER BY fetched_at DESC, request_id DESC, event_no DESC) = 1"""

# Windows that a load at 2026-10-31T23:00Z stores, and the points of each.
FINISH_METRIC_LOAD_SQL = f"""WITH {METRIC_OCCURRENCES}, {METRIC_RULES},
src AS (SELECT DISTINCT p.controller, p.application FROM metric_payloads p),
named AS (SELECT s.controller, s.application, arg_min(r.metric_table, (r.is_regex, r.ordinal)) AS metric_table
          FROM src s JOIN app_rules r ON (r.controller IS NULL OR r.controller = s.controller)
           AND ((NOT r.is_regex AND lower(r.name) = lower(s.application))
                OR (r.is_regex AND regexp_full_match(s.application, r.name))) GROUP BY ALL),
{_WINDOWS.format(payloads='metric_payloads', datatype='metricdata').strip().replace('1793491200000', '1793487600000')},
points AS (SELECT DISTINCT controller, application, metricid, starttimeinmillis FROM mgov)
SELECT w.controller, w.application, ws AS window_start, we AS window_end, coalesce(any_value(metric_table), 'metric') AS target_table,
       count(starttimeinmillis) AS points
FROM win2 w JOIN named n ON n.controller = w.controller AND n.application = w.application
LEFT JOIN points p ON p.controller = w.controller AND p.application = w.application
 AND starttimeinmillis >= ws AND starttimeinmillis < we
WHERE we > ws GROUP BY w.controller, w.application, ws, we"""
