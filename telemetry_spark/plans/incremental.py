"""Jobs over the control table: load windows, catch-up windows, status and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_spark import schemas
from telemetry_spark.functions.timefmt import readable
from telemetry_spark.operators import incremental as INC
from telemetry_spark.operators.flatten import metric_point_occurrences
from telemetry_spark.operators.joins import checked_broadcast
from telemetry_spark.plans.common import AS_OF_MS, captures, distinct_events, metric_points, table
from telemetry_spark.plans.sql_fragments import EVENT_ROWS, METRIC_OCCURRENCES


def all_sources(spark: SparkSession, data_dir: str, with_searches: bool = True) -> DataFrame:
    """Every source with captures: metric and event sources, and search accounts."""
    s = (INC.sources_of(table(spark, data_dir, "metric_payloads"), schemas.METRIC_DATA)
         .unionByName(INC.sources_of(table(spark, data_dir, "event_payloads"), schemas.EVENT_DATA)))
    if with_searches:
        s = s.unionByName(INC.sources_of(table(spark, data_dir, "search_pages"), schemas.ANALYTICS_DATA,
                                         controller="account", application=F.lit(schemas.ANALYTICS_APPLICATION)))
    return s


def plan_windows(spark: SparkSession, data_dir: str, now_ms: int = AS_OF_MS) -> DataFrame:
    """The next load window of every source."""
    w = INC.plan_windows(all_sources(spark, data_dir), table(spark, data_dir, "checkpoints"), now_ms)
    return w.select("controller", "application", "datatype", "window_start", "window_end", "planned")


def backfill_windows(spark: SparkSession, data_dir: str, now_ms: int = AS_OF_MS) -> DataFrame:
    """Every catch-up window of every lagging metric and event source."""
    w = INC.backfill_windows(all_sources(spark, data_dir, with_searches=False),
                             table(spark, data_dir, "checkpoints"), now_ms)
    return w.select("controller", "application", "datatype", "k", "window_start", "window_end")


def metric_windows(spark: SparkSession, data_dir: str, now_ms: int = AS_OF_MS) -> DataFrame:
    sources = INC.sources_of(table(spark, data_dir, "metric_payloads"), schemas.METRIC_DATA)
    return INC.plan_windows(sources, table(spark, data_dir, "checkpoints"), now_ms)


def advance_checkpoints(spark: SparkSession, data_dir: str, now_ms: int = AS_OF_MS) -> DataFrame:
    """The control table after completing every planned metric window."""
    done = metric_windows(spark, data_dir, now_ms).where("planned")
    return INC.advance_checkpoints(table(spark, data_dir, "checkpoints"), done)


def slice_by_windows(spark: SparkSession, data_dir: str, now_ms: int = AS_OF_MS) -> DataFrame:
    """Every captured point occurrence inside its source's planned metric window."""
    occ = metric_point_occurrences(captures(spark, data_dir, "metric_payloads"), extra=("request_id",))
    kept = INC.slice_by_windows(occ, metric_windows(spark, data_dir, now_ms), "starttimeinmillis")
    return kept.select("request_id", "controller", "application", "metricid", "starttimeinmillis",
                       "window_start", "window_end")


def checkpoint_status(spark: SparkSession, data_dir: str, controller: str | None = None, application: str | None = None,
                      datatype: str | None = None) -> DataFrame:
    """Every checkpoint (that matches the given keys) with a readable time and the number of source rows at or after it."""
    cp = INC.matching_checkpoints(table(spark, data_dir, "checkpoints"), controller, application, datatype)
    keyed = cp.select("*", F.lower("controller").alias("_c"), F.lower("application").alias("_a"),
                      F.lower("datatype").alias("_t"))
    pts = metric_points(spark, data_dir).select(F.lower("controller").alias("_c"),
                                                F.lower("application").alias("_a"),
                                                F.col("starttimeinmillis").alias("_time"),
                                                F.lit(schemas.METRIC_DATA.lower()).alias("_t"))
    ev = distinct_events(spark, data_dir).select(F.lower("controller").alias("_c"),
                                                 F.lower("application").alias("_a"),
                                                 F.col("eventtime").alias("_time"),
                                                 F.lit(schemas.EVENT_DATA.lower()).alias("_t"))
    rows = pts.unionByName(ev)
    stamps = keyed.select("_c", "_a", "_t", "lastruntimestamp").distinct()
    pending = (rows.join(checked_broadcast(stamps), on=["_c", "_a", "_t"], how="inner")
               .where(F.col("_time") >= F.col("lastruntimestamp"))
               .groupBy("_c", "_a", "_t", "lastruntimestamp").agg(F.count(F.lit(1)).alias("_pending")))
    out = keyed.join(pending, on=["_c", "_a", "_t", "lastruntimestamp"], how="left")
    counted = F.col("_t").isin(schemas.METRIC_DATA.lower(), schemas.EVENT_DATA.lower())
    return out.select("controller", "application", "datatype", "lastruntimestamp",
                      readable(F.col("lastruntimestamp")).alias("readable"),
                      F.when(counted, F.coalesce("_pending", F.lit(0))).alias("pending"))


# DuckDB statements restating some of these jobs over the raw tables.
SOURCES_SQL = """
src AS (
  SELECT DISTINCT controller, application, 'MetricData' AS datatype FROM metric_payloads
  UNION SELECT DISTINCT controller, application, 'EventData' FROM event_payloads
  UNION SELECT DISTINCT account, 'AnalyticsSearches', 'AnalyticsData' FROM search_pages),
cp AS (SELECT lower(controller) AS c, lower(application) AS a, lower(datatype) AS t,
              max(lastruntimestamp) AS checkpoint FROM checkpoints GROUP BY ALL),
w AS (SELECT src.*, coalesce(checkpoint, 1793491200000 - 172800000) AS window_start FROM src
      LEFT JOIN cp ON lower(src.controller) = c AND lower(src.application) = a AND lower(src.datatype) = t)"""

PLAN_WINDOWS_SQL = f"""WITH {SOURCES_SQL}
SELECT controller, application, datatype, window_start,
       least(1793491200000 - 300000, window_start + 1209600000) AS window_end,
       least(1793491200000 - 300000, window_start + 1209600000) > window_start AS planned
FROM w"""

BACKFILL_WINDOWS_SQL = f"""WITH {SOURCES_SQL},
k AS (SELECT controller, application, datatype, window_start AS s, unnest(range(0, 100)) AS k FROM w
      WHERE datatype <> 'AnalyticsData')
SELECT controller, application, datatype, CAST(k AS INTEGER) AS k, s + k * 1209600000 AS window_start,
       least(s + (k + 1) * 1209600000, 1793491200000 - 300000) AS window_end
FROM k WHERE s + k * 1209600000 < 1793491200000 - 300000"""

ADVANCE_CHECKPOINTS_SQL = f"""WITH {SOURCES_SQL},
done AS (SELECT controller, application, datatype,
                least(1793491200000 - 300000, window_start + 1209600000) AS window_end
         FROM w WHERE datatype = 'MetricData'
           AND least(1793491200000 - 300000, window_start + 1209600000) > window_start)
SELECT coalesce(k.controller, done.controller) AS controller, coalesce(k.application, done.application) AS application,
       coalesce(k.datatype, done.datatype) AS datatype, coalesce(done.window_end, k.lastruntimestamp) AS lastruntimestamp
FROM checkpoints k FULL OUTER JOIN done
  ON lower(k.controller) = lower(done.controller) AND lower(k.application) = lower(done.application)
 AND lower(k.datatype) = lower(done.datatype)"""

CHECKPOINT_STATUS_SQL = f"""WITH {METRIC_OCCURRENCES}, {EVENT_ROWS}
SELECT k.controller, k.application, k.datatype, k.lastruntimestamp,
       strftime(make_timestamp(k.lastruntimestamp * 1000), '%Y-%m-%d_%H:%M:%S') || '_UTC' AS readable,
       CASE lower(k.datatype)
         WHEN 'metricdata' THEN (SELECT count(*) FROM metric m WHERE lower(m.controller) = lower(k.controller)
                                 AND lower(m.application) = lower(k.application)
                                 AND m.starttimeinmillis >= k.lastruntimestamp)
         WHEN 'eventdata' THEN (SELECT count(*) FROM event e WHERE lower(e.controller) = lower(k.controller)
                                AND lower(e.application) = lower(k.application)
                                AND e.eventtime >= k.lastruntimestamp) END AS pending
FROM checkpoints k"""

SLICE_BY_WINDOWS_SQL = f"""WITH {METRIC_OCCURRENCES},
cp AS (SELECT lower(controller) AS c, lower(application) AS a, max(lastruntimestamp) AS checkpoint
       FROM checkpoints WHERE lower(datatype) = 'metricdata' GROUP BY ALL),
w AS (SELECT s.controller, s.application, coalesce(checkpoint, 1793491200000 - 172800000) AS ws
      FROM (SELECT DISTINCT controller, application FROM metric_payloads) s
      LEFT JOIN cp ON lower(s.controller) = c AND lower(s.application) = a),
w2 AS (SELECT *, least(1793491200000 - 300000, ws + 1209600000) AS we FROM w)
SELECT request_id, controller, application, metricid, starttimeinmillis, ws AS window_start, we AS window_end
FROM m_flat JOIN w2 USING (controller, application)
WHERE we > ws AND starttimeinmillis >= ws AND starttimeinmillis < we"""


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each metric and event source's checkpoint trails its newest captured data.

    Per source: the checkpoint (keys ignoring case, greatest; null if none),
    the newest point or event time in the exported table, the lag between
    them (never negative) and the number of span-capped windows a catch-up
    load needs.
    """
    newest = (metric_points(spark, data_dir)
              .groupBy("controller", "application").agg(F.max("starttimeinmillis").alias("newest"))
              .withColumn("datatype", F.lit(schemas.METRIC_DATA))
              .unionByName(distinct_events(spark, data_dir)
                           .groupBy("controller", "application").agg(F.max("eventtime").alias("newest"))
                           .withColumn("datatype", F.lit(schemas.EVENT_DATA))))
    cp = INC.with_checkpoint(newest, table(spark, data_dir, "checkpoints"))
    lag = F.greatest(F.col("newest") - F.col("checkpoint"), F.lit(0).cast("long"))
    return cp.select("datatype", "controller", "application", "checkpoint", "newest", lag.alias("lag_ms"),
                     F.ceil(lag / F.lit(INC.DEFAULT_MAX_SPAN_MS)).cast("int").alias("windows_behind"))


SOURCE_FRESHNESS_SQL = f"""WITH {METRIC_OCCURRENCES}, {EVENT_ROWS},
n AS (SELECT 'MetricData' AS datatype, controller, application, max(starttimeinmillis) AS newest FROM metric GROUP BY ALL
      UNION ALL SELECT 'EventData', controller, application, max(eventtime) FROM event GROUP BY ALL),
cp AS (SELECT lower(controller) AS c, lower(application) AS a, lower(datatype) AS t, max(lastruntimestamp) AS checkpoint
       FROM checkpoints GROUP BY ALL)
SELECT datatype, controller, application, checkpoint, newest, greatest(newest - checkpoint, 0) AS lag_ms,
       CAST(ceil(greatest(newest - checkpoint, 0) / 1209600000) AS INTEGER) AS windows_behind
FROM n LEFT JOIN cp ON lower(n.controller) = c AND lower(n.application) = a AND lower(n.datatype) = t"""
