"""Maintenance jobs on exported tables: statistics, purges, ad-hoc statements, layouts.

Jobs that change a table first export it from the captures into a fresh
folder under the session's checkpoint root, apply the change there, and
return what the change reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_spark import schemas
from telemetry_spark.operators import conform as C
from telemetry_spark.operators import maintenance as M
from telemetry_spark.operators import selection as SE
from telemetry_spark.operators.flatten import flatten_baselines, flatten_events, flatten_metrics, purge_empty_baselines
from telemetry_spark.operators.joins import checked_broadcast
from telemetry_spark.operators.latest import latest_by_key
from telemetry_spark.operators.searches import kept_result_rows
from telemetry_spark.plans.common import CUTOFF_MS, captures, distinct_events, metric_points, table
from telemetry_spark.plans.exports import ExportTarget
from telemetry_spark.plans.sql_fragments import EVENT_ROWS, METRIC_OCCURRENCES
from telemetry_spark.session import new_work_dir
from telemetry_spark.sinks import control, files
from telemetry_spark.sinks.tables import TableStore
from telemetry_spark.sources import payloads as P

# Ad-hoc report: per application, one-minute rows, distinct series and newest point.
METRIC_ONE_MIN_SQL = ("SELECT application, count(*) AS n, count(DISTINCT metricid) AS series, "
                      "max(starttimeinmillis) AS newest FROM metric WHERE frequency = 'ONE_MIN' GROUP BY application")


def baseline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline table rows: distinct non-empty timeslices per baseline and series, latest fetch winning."""
    series = purge_empty_baselines(P.decode_baseline_series(captures(spark, data_dir, "baseline_payloads")))
    flat = flatten_baselines(series.withColumn("baseline", F.lit(None).cast("string")),
                             extra=("request_id", "fetched_at", "baseline_id"))
    return latest_by_key(flat, ("controller", "application", "baseline_id", "metricid", "starttimeinmillis"),
                         tiebreak=("series_no", "slice_no"))


def event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table: distinct events, latest fetch winning, one responsible entity each."""
    return flatten_events(distinct_events(spark, data_dir))


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest row, newest row and row count of each exported table per application."""
    return M.table_stats({"metric": metric_points(spark, data_dir),
                          "baseline": baseline_rows(spark, data_dir),
                          "event": event_rows(spark, data_dir)})


def _export(spark: SparkSession, df: DataFrame, job: str, name: str, time_col: str) -> TableStore:
    """Write ``df`` as the table ``name``, stored by day, into a fresh store."""
    store = TableStore(spark, new_work_dir(spark, job))
    store.put(df.withColumns({"target_table": F.lit(name), "day": F.to_date(F.timestamp_millis(F.col(time_col)))}), ["day"])
    return store


def purge_rows(spark: SparkSession, data_dir: str, direction: str = "newer", cutoff: int = CUTOFF_MS) -> DataFrame:
    """Delete exported metric rows strictly past a cutoff; deleted and kept counts per application."""
    store = _export(spark, metric_points(spark, data_dir), "purge_rows", "metric", "starttimeinmillis")
    doomed = M.purge_predicate(F.col("starttimeinmillis"), direction, cutoff)
    return store.delete(doomed, ["controller", "application"])


def search_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = kept_result_rows(captures(spark, data_dir, "search_pages"))
    return rows.select("search_name", "request_id", "page_no", "row_no", "window_start", "window_end", "cells")


def purge_search_rows(spark: SparkSession, data_dir: str, direction: str = "older",
                      cutoff: int = CUTOFF_MS) -> DataFrame:
    """Delete search rows whose window passes a cutoff; deleted and kept counts per search."""
    store = _export(spark, search_rows(spark, data_dir), "purge_search_rows", "search", "window_start")
    return store.delete(M.search_purge_predicate(direction, cutoff), ["search_name"])


def retention_purge(spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_MS) -> DataFrame:
    """Apply retention (rows strictly older than the cutoff) to every exported table kind.

    The tables are exported from every capture as received (repeats
    included): metric points, events, and the result rows of every
    successful search page.
    """
    occ = P.decode_metric_series(captures(spark, data_dir, "metric_payloads"))
    pages = P.decode_search_results(captures(spark, data_dir, "search_pages"))
    search = pages.select("search_name", "request_id", "page_no", "window_start", "window_end",
                          F.posexplode("results").alias("row_no", "cells"))
    tables = {
        "metric": (flatten_metrics(occ), "starttimeinmillis",
                   M.purge_predicate(F.col("starttimeinmillis"), "older", cutoff)),
        "event": (flatten_events(P.decode_events(captures(spark, data_dir, "event_payloads"))), "eventtime",
                  M.purge_predicate(F.col("eventtime"), "older", cutoff)),
        "search": (search, "window_start", M.search_purge_predicate("older", cutoff)),
    }
    counts = [_export(spark, df, "retention_purge", kind, time_col).delete(doomed)
              for kind, (df, time_col, doomed) in tables.items()]
    return reduce(DataFrame.unionByName, counts).select(
        F.col("target_table").alias("kind"), (F.col("deleted") + F.col("kept")).alias("before"), "deleted", "kept")


def retire(spark: SparkSession, target: ExportTarget, checkpoints: DataFrame, controller: str) -> DataFrame:
    """Remove everything of one controller (ignoring case) from an export target.

    Its rows go from every table, emptied tables are dropped, and its
    checkpoints go last, so a stopped run can simply be repeated.  Returns
    (kind, target_table, rows_before, rows_deleted, dropped) for each table
    there was, and one row for the control table.
    """
    own, counts = F.lower("controller") == controller.lower(), []
    for kind in ("metric", "baseline", "event"):
        store = target.tables(spark, kind)
        if store.tables():
            counts.append(store.delete(own).withColumn("kind", F.lit(kind)))
            store.drop_empty()
    current = control.read_control(spark, target.control_root, checkpoints)
    counts.append(current.agg(F.count_if(own).alias("deleted"), F.count_if(~own).alias("kept")).withColumns(
        {"kind": F.lit("control"), "target_table": F.lit("control")}).checkpoint())
    control.write_control(spark, target.control_root, current.where(~own).checkpoint())
    return reduce(DataFrame.unionByName, counts).select(
        "kind", "target_table", (F.col("deleted") + F.col("kept")).alias("rows_before"), F.col("deleted").alias("rows_deleted"),
        ((F.col("kept") == 0) & (F.col("kind") != "control")).alias("dropped"))


def retire_controller(spark: SparkSession, data_dir: str, controller: str = "CTL-NORTH.EXAMPLE.NET") -> DataFrame:
    """Export all metrics and events to their rules' tables, then retire one controller from them."""
    target = ExportTarget.fresh(spark, "retire_controller")
    rules = table(spark, data_dir, "app_rules")
    for kind, source, rows in (("metric", "metric_payloads", metric_points), ("event", "event_payloads", event_rows)):
        ruled = SE.governed(rows(spark, data_dir), rules, table(spark, data_dir, source))
        routed = ruled.withColumn("target_table", F.coalesce(f"rule_{kind}_table", F.lit(kind)))
        target.tables(spark, kind).put(routed.drop(*(c for c in routed.columns if c.startswith("rule_"))), ["controller", "application"])
    return retire(spark, target, table(spark, data_dir, "checkpoints"), controller)


def select_sql(spark: SparkSession, data_dir: str, sql: str = METRIC_ONE_MIN_SQL) -> DataFrame:
    """Run an ad-hoc SELECT over the exported metric and event tables."""
    return M.select_sql(spark, sql, {"metric": metric_points(spark, data_dir), "event": event_rows(spark, data_dir)})


def mutate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete agent status events, then raise CRITICAL severities to ERROR, in a stored event table."""
    store = _export(spark, event_rows(spark, data_dir), "mutate_table", "event", "eventtime")
    store.delete(F.expr("type = 'AGENT_STATUS'"))
    store.update("event", F.expr("severity = 'CRITICAL'"), {"severity": F.lit("ERROR")})
    return store.read(["event"]).select(*schemas.EVENT_COLUMNS)


def conform_oracle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric table made loadable into Oracle."""
    return C.conform_oracle(metric_points(spark, data_dir))


def legacy_csv_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event table rows as lines of the legacy comma-space CSV layout."""
    ev = event_rows(spark, data_dir)
    return ev.select("controller", "application", "id",
                     C.legacy_csv_line(ev, schemas.EVENT_COLUMNS, "eventtimestamp").alias("line"))


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the metric table to its CSV folder and read it back."""
    pts = metric_points(spark, data_dir)
    path = files.write_csv(pts, new_work_dir(spark, "write_csv"), "metric")
    return files.read_csv(spark, path, pts.schema)


# DuckDB statements restating some of these jobs over the raw tables.
BASELINE_ROWS = """
bl AS (
  SELECT p.request_id, p.fetched_at, p.controller, p.application, p.baseline_id, unnest(j) AS s,
         generate_subscripts(j, 1) AS series_no
  FROM (SELECT *, from_json(body, '[{"metricId":"BIGINT","dataTimeslices":[{"startTime":"BIGINT","metricValue":{"value":"BIGINT"}}]}]') AS j
        FROM baseline_payloads WHERE json_valid(body) AND json_type(body) = 'ARRAY') p),
bt AS (SELECT request_id, fetched_at, controller, application, baseline_id, series_no,
              coalesce(s.metricId, 0) AS metricid, unnest(s.dataTimeslices) AS t,
              generate_subscripts(s.dataTimeslices, 1) AS slice_no FROM bl WHERE s IS NOT NULL),
baseline AS (SELECT controller, application, baseline_id, metricid, coalesce(t.startTime, 0) AS starttimeinmillis
             FROM bt WHERE t.metricValue IS NOT NULL
             GROUP BY ALL)"""

TABLE_STATS_SQL = f"""WITH {METRIC_OCCURRENCES}, {EVENT_ROWS}, {BASELINE_ROWS}
SELECT 'metric' AS table_name, controller, application, min(starttimeinmillis) AS oldest,
       max(starttimeinmillis) AS newest, count(*) AS row_count FROM metric GROUP BY ALL
UNION ALL
SELECT 'baseline', controller, application, min(starttimeinmillis), max(starttimeinmillis), count(*)
FROM baseline GROUP BY ALL
UNION ALL
SELECT 'event', controller, application, min(eventtime), max(eventtime), count(*) FROM event GROUP BY ALL"""

SELECT_SQL_SQL = f"""WITH {METRIC_OCCURRENCES}
{METRIC_ONE_MIN_SQL}"""

PURGE_ROWS_SQL = f"""WITH {METRIC_OCCURRENCES}
SELECT controller, application, count(*) FILTER (WHERE starttimeinmillis > 1792022400000) AS deleted,
       count(*) FILTER (WHERE NOT (starttimeinmillis > 1792022400000)) AS kept
FROM metric GROUP BY ALL"""

LEGACY_CSV_LAYOUT_SQL = f"""WITH {EVENT_ROWS}
SELECT controller, application, id,
  concat_ws(', ', coalesce('"' || controller || '"', ''), coalesce('"' || application || '"', ''),
            CAST(id AS VARCHAR), CAST(eventtime AS VARCHAR), coalesce('"' || type || '"', ''),
            coalesce('"' || subtype || '"', ''), coalesce('"' || severity || '"', ''),
            coalesce('"' || summary || '"', ''), CAST(triggeredentityid AS VARCHAR),
            coalesce('"' || triggeredentityname || '"', ''), coalesce('"' || triggeredentitytype || '"', ''),
            '"' || strftime(eventtimestamp, '%a %b %d %H:%M:%S UTC %Y') || '"') AS line
FROM event"""


def _observed_catalog(name: str, df: DataFrame) -> DataFrame:
    """Per column of ``df``: Spark type, longest text and whether nulls occur (one aggregation pass)."""
    aggs = []
    for f in df.schema.fields:
        width = F.max(F.length(F.col(f.name))) if f.dataType.typeName() == "string" else F.lit(None).cast("int")
        aggs.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                             width.cast("int").alias("width"),
                             (F.count_if(F.col(f.name).isNull()) > 0).alias("nullable")))
    return df.agg(F.array(*aggs).alias("cols")).select(F.lit(name).alias("table_name"), F.inline("cols"))


def _declared_catalog(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Declared layouts (type, width, nullability) of tables, given by name with their kind."""
    layouts = {"metric": (schemas.METRIC_COLUMNS, schemas.METRIC_WIDTHS, ()),
               "baseline": (schemas.BASELINE_COLUMNS, schemas.METRIC_WIDTHS, ()),
               "event": (schemas.EVENT_COLUMNS, schemas.EVENT_WIDTHS, schemas.EVENT_NULLABLE)}
    types = {"userange": "boolean", "standarddeviation": "double", "starttimestamp": "timestamp",
             "eventtimestamp": "timestamp"}
    rows = []
    for name, kind in tables.items():
        columns, widths, nullable = layouts[kind]
        rows += [(name, c, "string" if c in widths else types.get(c, "bigint"), widths.get(c), c in nullable) for c in columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, width int, "
                                       "nullable boolean")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare what the exported data needs with the declared table layouts.

    The needed catalog is profiled from the metric, baseline and event tables
    built from the captures (type, longest text, nulls present); each column
    is classed ok, missing, extra, wrong type, wrong size (text longer than
    the declared width: widen) or wrong nullability (nulls in a NOT NULL
    column: report).
    """
    names = checked_broadcast(table(spark, data_dir, "baseline_defs").select(F.col("id").alias("baseline_id"), "name"))
    named = baseline_rows(spark, data_dir).join(names, "baseline_id", "left").withColumn("baseline", F.col("name")).select(
        *schemas.BASELINE_COLUMNS)
    needed = (_observed_catalog("metric", metric_points(spark, data_dir))
              .unionByName(_observed_catalog("baseline", named))
              .unionByName(_observed_catalog("event", event_rows(spark, data_dir))))
    declared = _declared_catalog(spark, {kind: kind for kind in ("metric", "baseline", "event")})
    drift = C.schema_drift(needed, declared)
    # A column that may hold nulls but has none is no conflict.
    fine = (F.col("status") == "wrong_nullability") & ~F.col("expected_nullable")
    return (drift.withColumn("action", F.when(fine, F.lit("none")).otherwise(F.col("action")))
            .withColumn("status", F.when(fine, F.lit("ok")).otherwise(F.col("status"))))


def table_drift(spark: SparkSession, target: ExportTarget) -> DataFrame:
    """Compare the tables that an export target holds with the declared layout of their kind.

    Classes are as in :func:`schema_drift`; what it calls missing or too narrow, the next load adds or widens.
    """
    found = []
    for kind in ("metric", "baseline", "event"):
        store = target.tables(spark, kind)
        stored = store.columns().where(~F.col("column_name").isin("window_start", "day"))
        found.append(C.schema_drift(_declared_catalog(spark, dict.fromkeys(store.tables(), kind)), stored))
    return reduce(DataFrame.unionByName, found)


WRITE_CSV_SQL = f"""WITH {METRIC_OCCURRENCES}
SELECT controller, application, metricname, metricpath, frequency, metricid, userange, starttimeinmillis,
       occurrences, currentvalue, min, max, count, sum, value, standarddeviation,
       make_timestamp(starttimeinmillis * 1000) AS starttimestamp
FROM metric"""

CONFORM_ORACLE_SQL = f"""WITH {METRIC_OCCURRENCES}
SELECT controller, application, metricname, metricpath, frequency, metricid, starttimeinmillis,
       occurrences, currentvalue, min, max, count, sum, value, standarddeviation,
       make_timestamp((starttimeinmillis // 1000) * 1000000) AS starttimestamp, CAST(userange AS INTEGER) AS userange
FROM metric"""

MUTATE_TABLE_SQL = f"""WITH {EVENT_ROWS}
SELECT controller, application, id, eventtime, type, subtype,
       CASE WHEN severity = 'CRITICAL' THEN 'ERROR' ELSE severity END AS severity, summary, triggeredentityid,
       triggeredentityname, triggeredentitytype, eventtimestamp
FROM event WHERE NOT coalesce(type = 'AGENT_STATUS', false)"""

RETENTION_PURGE_SQL = f"""WITH {METRIC_OCCURRENCES.replace("AND s.metricName IS DISTINCT FROM 'METRIC DATA NOT FOUND'", "")},
{EVENT_ROWS.strip()},
sr AS (SELECT window_start, window_end, unnest(r.results) AS cells FROM (
        SELECT window_start, window_end,
               unnest(from_json(body, '[{{"error":"VARCHAR","results":[["JSON"]]}}]')) AS r
        FROM search_pages WHERE json_valid(body) AND json_type(body) = 'ARRAY')
       WHERE r IS NOT NULL AND r.error IS NULL AND r.results IS NOT NULL)
SELECT 'metric' AS kind, count(*) AS before, count(*) FILTER (WHERE starttimeinmillis < 1792022400000) AS deleted,
       count(*) FILTER (WHERE NOT starttimeinmillis < 1792022400000) AS kept FROM m_flat
UNION ALL
SELECT 'event', count(*), count(*) FILTER (WHERE eventtime < 1792022400000),
       count(*) FILTER (WHERE NOT eventtime < 1792022400000) FROM e_flat
UNION ALL
SELECT 'search', count(*), count(*) FILTER (WHERE window_start < 1792022400000 OR window_end < 1792022400000),
       count(*) FILTER (WHERE NOT (window_start < 1792022400000 OR window_end < 1792022400000)) FROM sr"""


# Rule of each source of both kinds, whatever it selects.
_ROUTED = """
sources AS (SELECT DISTINCT controller, application FROM metric_payloads UNION SELECT DISTINCT controller, application FROM event_payloads),
ruled AS (SELECT s.controller, s.application, arg_min(struct_pack(m := r.metric_table, e := r.event_table), (r.is_regex, r.ordinal)) AS t
          FROM sources s JOIN app_rules r ON (r.controller IS NULL OR r.controller = s.controller)
           AND ((NOT r.is_regex AND lower(r.name) = lower(s.application))
                OR (r.is_regex AND regexp_full_match(s.application, r.name))) GROUP BY ALL)"""

RETIRE_CONTROLLER_SQL = f"""WITH {METRIC_OCCURRENCES}, {EVENT_ROWS}, {_ROUTED},
stored AS (SELECT 'metric' AS kind, coalesce(t.m, 'metric') AS target_table, controller FROM metric JOIN ruled USING (controller, application)
           UNION ALL
           SELECT 'event', coalesce(t.e, 'event'), controller FROM event JOIN ruled USING (controller, application)
           UNION ALL SELECT 'control', 'control', controller FROM checkpoints)
SELECT *, kind <> 'control' AND rows_before = rows_deleted AS dropped
FROM (SELECT kind, target_table, count(*) AS rows_before, count(*) FILTER (lower(controller) = 'ctl-north.example.net') AS rows_deleted
      FROM stored GROUP BY kind, target_table)"""
