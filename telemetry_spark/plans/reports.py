"""Operational report jobs over events, transactions, captures and the metric table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_spark import schemas
from telemetry_spark.functions.timefmt import DAY_MS, HOUR_MS
from telemetry_spark.operators import reports as R
from telemetry_spark.operators.flatten import drop_missing_metrics, metric_point_occurrences
from telemetry_spark.operators.incremental import checkpoint_lookup
from telemetry_spark.plans.common import AS_OF_MS, captures, distinct_events, metric_points, table
from telemetry_spark.plans.sql_fragments import EVENT_ROWS, METRIC_OCCURRENCES, TRANSACTIONS
from telemetry_spark.sources import payloads as P


def event_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per application, UTC day, type and severity, with distinct triggering entities."""
    return R.event_daily_summary(distinct_events(spark, data_dir))


def top_noisy_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten applications raising the most ERROR events, with their most frequent error type."""
    return R.top_noisy_applications(distinct_events(spark, data_dir), 10)


def event_storm_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with an unusual burst of events compared with the application's median hour."""
    return R.event_storm_hours(distinct_events(spark, data_dir))


def response_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 response time per application and transaction."""
    return R.response_time_quantiles(R.unique_transactions(table(spark, data_dir, "transactions")))


def transaction_experience_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of slow, very slow, stalled and error transactions per application."""
    return R.transaction_experience_daily(R.unique_transactions(table(spark, data_dir, "transactions")))


def tier_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rate and time spent per tier from the transactions' nested segments."""
    return R.tier_error_rate(R.unique_transactions(table(spark, data_dir, "transactions")))


def duplicate_point_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often points arrive more than once, and how often repeats disagree."""
    return R.duplicate_point_report(metric_point_occurrences(captures(spark, data_dir, "metric_payloads")))


def distinct_series_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct series and paths reported per application."""
    series = drop_missing_metrics(P.decode_metric_series(captures(spark, data_dir, "metric_payloads")))
    return R.distinct_series_estimate(series.where(F.size("points") > 0))


def metric_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour per-minute fetches missing expected data points."""
    p = captures(spark, data_dir, "metric_payloads")
    hourly = p.where(F.col("window_end") - F.col("window_start") == HOUR_MS).dropDuplicates(["request_id"])
    series = drop_missing_metrics(P.decode_metric_series(hourly)).where(F.col("frequency") == "ONE_MIN")
    return R.missing_minutes(series)


def window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union length, gaps and overlap of each source's fetch windows, per capture kind."""
    out = None
    for kind, name in (("metric", "metric_payloads"), ("event", "event_payloads"), ("baseline", "baseline_payloads")):
        part = R.window_coverage(table(spark, data_dir, name), kind)
        out = part if out is None else out.unionByName(part)
    return out


def application_health_summary(spark: SparkSession, data_dir: str, now_ms: int = AS_OF_MS) -> DataFrame:
    """One line per application for the last day before ``now``: call volume, error events,
    slow transactions and the metric load checkpoint."""
    lo, hi = now_ms - DAY_MS, now_ms
    pts = metric_points(spark, data_dir)
    apps = table(spark, data_dir, "metric_payloads").select("controller", "application").distinct()
    calls = (pts.where((F.col("starttimeinmillis") >= lo) & (F.col("starttimeinmillis") < hi) &
                       (F.col("metricpath") == "Service Health|Calls per Minute"))
             .groupBy("controller", "application").agg(F.sum("count").alias("calls")))
    errors = (distinct_events(spark, data_dir)
              .where((F.col("severity") == "ERROR") & (F.col("eventtime") >= lo) & (F.col("eventtime") < hi))
              .groupBy("controller", "application").agg(F.count(F.lit(1)).alias("error_events")))
    in_day = ((F.col("eventTimestamp") >= F.timestamp_millis(F.lit(lo))) &
              (F.col("eventTimestamp") < F.timestamp_millis(F.lit(hi))))
    slow_in_day = table(spark, data_dir, "transactions").where(F.col("userExperience").isin(*R.BAD_EXPERIENCES) & in_day)
    slow = (R.unique_transactions(slow_in_day)
            .groupBy("application").agg(F.count(F.lit(1)).alias("slow_txn")))
    cp = (checkpoint_lookup(table(spark, data_dir, "checkpoints"))
          .where(F.col("_k_datatype") == schemas.METRIC_DATA.lower()))
    keyed = apps.withColumn("_k_controller", F.lower("controller")).withColumn("_k_application", F.lower("application"))
    return (keyed.join(calls, ["controller", "application"], "left")
            .join(errors, ["controller", "application"], "left")
            .join(slow, ["application"], "left")
            .join(cp, ["_k_controller", "_k_application"], "left")
            .select("controller", "application", F.coalesce("calls", F.lit(0)).alias("calls"),
                    F.coalesce("error_events", F.lit(0)).alias("error_events"),
                    F.coalesce("slow_txn", F.lit(0)).alias("slow_txn"), F.col("checkpoint")))


# DuckDB statements restating some of these reports over the raw tables.

EVENT_DAILY_SUMMARY_SQL = f"""WITH {EVENT_ROWS}
SELECT controller, application, CAST(make_timestamp(eventtime * 1000) AS DATE) AS day, type, severity,
       count(*) AS events, count(DISTINCT trig.entityId) AS entities
FROM event GROUP BY ALL"""

TOP_NOISY_APPLICATIONS_SQL = f"""WITH {EVENT_ROWS},
t AS (SELECT controller, application, type, count(*) AS n FROM event WHERE severity = 'ERROR' GROUP BY ALL),
a AS (SELECT controller, application, sum(n)::BIGINT AS error_events,
             arg_min(type, (-n, type)) AS top_type, max(n) AS top_type_events FROM t GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY error_events DESC, controller, application) AS INTEGER) AS rank,
       controller, application, error_events, top_type, top_type_events
FROM a ORDER BY error_events DESC, controller, application LIMIT 10"""

TRANSACTION_EXPERIENCE_DAILY_SQL = f"""WITH {TRANSACTIONS}
SELECT application, CAST(eventTimestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE userExperience = 'NORMAL') AS normal,
       count(*) FILTER (WHERE userExperience = 'SLOW') AS slow,
       count(*) FILTER (WHERE userExperience = 'VERY_SLOW') AS very_slow,
       count(*) FILTER (WHERE userExperience = 'STALL') AS stall,
       count(*) FILTER (WHERE userExperience = 'ERROR') AS error,
       (count(*) - count(*) FILTER (WHERE userExperience = 'NORMAL')) / count(*) AS bad_share,
       avg(responseTime) AS avg_response
FROM tx GROUP BY ALL"""

TIER_ERROR_RATE_SQL = f"""WITH {TRANSACTIONS},
s AS (SELECT application, requestGUID, unnest(segments) AS seg FROM tx)
SELECT application, seg.tier AS tier, count(*) AS segments, count(DISTINCT requestGUID) AS transactions,
       sum(seg.errorCount)::BIGINT AS errors, sum(seg.errorCount) / count(*) AS error_rate,
       sum(seg.responseTime)::BIGINT AS total_time
FROM s GROUP BY ALL"""

DUPLICATE_POINT_REPORT_SQL = f"""WITH {METRIC_OCCURRENCES},
pp AS (SELECT controller, application, metricid, starttimeinmillis, count(*) AS n,
              count(DISTINCT (count, sum, value, min, max, currentvalue)) AS variants
       FROM m_flat GROUP BY ALL)
SELECT controller, application, sum(n)::BIGINT AS occurrences, count(*) AS distinct_points,
       (sum(n) - count(*))::BIGINT AS repeated, count(*) FILTER (WHERE variants > 1) AS conflicting
FROM pp GROUP BY ALL"""

VALIDATE_PAYLOADS_SQL = """
WITH allp AS (
  SELECT 'metric' AS kind, controller, application, request_id, body FROM metric_payloads
  UNION ALL SELECT 'baseline', controller, application, request_id, body FROM baseline_payloads
  UNION ALL SELECT 'event', controller, application, request_id, body FROM event_payloads)
SELECT kind, controller, application,
       CASE WHEN body IS NULL THEN 'null'
            WHEN NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'invalid'
            WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'ok' END AS status,
       count(*) AS fetches, count(DISTINCT request_id) AS distinct_requests
FROM allp GROUP BY ALL"""

WINDOW_COVERAGE_SQL = """
WITH iv AS (
  SELECT DISTINCT 'metric' AS kind, controller, application, window_start, window_end FROM metric_payloads
  UNION SELECT DISTINCT 'event', controller, application, window_start, window_end FROM event_payloads
  UNION SELECT DISTINCT 'baseline', controller, application, window_start, window_end FROM baseline_payloads
), m AS (
  SELECT *, max(window_end) OVER (PARTITION BY kind, controller, application ORDER BY window_start, window_end
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM iv
), isl AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR window_start > prev_end THEN 1 ELSE 0 END)
            OVER (PARTITION BY kind, controller, application ORDER BY window_start, window_end
                  ROWS UNBOUNDED PRECEDING) AS island FROM m
), g AS (
  SELECT kind, controller, application, island, min(window_start) s, max(window_end) e,
         sum(window_end - window_start) AS len, count(*) AS n FROM isl GROUP BY ALL)
SELECT kind, controller, application, sum(n)::BIGINT AS fetches, min(s) AS first_start, max(e) AS last_end,
       sum(e - s)::BIGINT AS covered_ms, (count(*) - 1)::BIGINT AS gaps, (sum(len) - sum(e - s))::BIGINT AS overlap_ms
FROM g GROUP BY ALL"""

METRIC_GAP_REPORT_SQL = f"""WITH {METRIC_OCCURRENCES},
hs AS (SELECT DISTINCT ON (request_id, series_no) request_id, series_no, controller, application, window_start,
              window_end, s FROM m_series m
       WHERE s IS NOT NULL AND window_end - window_start = 3600000
         AND s.metricName IS DISTINCT FROM 'METRIC DATA NOT FOUND' AND s.frequency = 'ONE_MIN'),
pts AS (SELECT request_id, coalesce(s.metricId, 0) AS metricid, controller, application, window_start, window_end,
               unnest(coalesce(s.metricValues, [])) AS v FROM hs),
ser AS (SELECT DISTINCT request_id, coalesce(s.metricId, 0) AS metricid, controller, application FROM hs),
pr AS (SELECT request_id, metricid, count(DISTINCT coalesce(v.startTimeInMillis, 0)) AS present FROM pts
       WHERE coalesce(v.startTimeInMillis, 0) >= window_start AND coalesce(v.startTimeInMillis, 0) < window_end
       GROUP BY ALL)
SELECT ser.request_id, ser.metricid, controller, application, 60 AS expected,
       CAST(coalesce(present, 0) AS INTEGER) AS present, CAST(60 - coalesce(present, 0) AS INTEGER) AS missing
FROM ser LEFT JOIN pr USING (request_id, metricid) WHERE 60 - coalesce(present, 0) > 0"""

EVENT_STORM_HOURS_SQL = f"""WITH {EVENT_ROWS},
h AS (SELECT controller, application, eventtime - (eventtime % 3600000) AS hour_start, count(*) AS events,
             count(DISTINCT type) AS distinct_types FROM event GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY controller, application ORDER BY events) AS i,
             count(*) OVER (PARTITION BY controller, application) AS n FROM h),
med AS (SELECT controller, application, events AS median FROM r WHERE i = (n + 1) // 2)
SELECT h.controller, h.application, hour_start, events, median, distinct_types
FROM h JOIN med USING (controller, application) WHERE events >= 5 * median AND events >= 20"""

APPLICATION_HEALTH_SUMMARY_SQL = f"""WITH {METRIC_OCCURRENCES}, {EVENT_ROWS}, {TRANSACTIONS},
apps AS (SELECT DISTINCT controller, application FROM metric_payloads),
calls AS (SELECT controller, application, sum(count)::BIGINT AS calls FROM metric
          WHERE starttimeinmillis >= 1793404800000 AND starttimeinmillis < 1793491200000
            AND metricpath = 'Service Health|Calls per Minute' GROUP BY ALL),
errs AS (SELECT controller, application, count(*) AS error_events FROM event
         WHERE severity = 'ERROR' AND eventtime >= 1793404800000 AND eventtime < 1793491200000 GROUP BY ALL),
slow AS (SELECT application, count(*) AS slow_txn FROM tx
         WHERE userExperience IN ('SLOW', 'VERY_SLOW', 'STALL')
           AND epoch_us(eventTimestamp) // 1000 >= 1793404800000 AND epoch_us(eventTimestamp) // 1000 < 1793491200000
         GROUP BY ALL),
cp AS (SELECT lower(controller) AS c, lower(application) AS a, max(lastruntimestamp) AS checkpoint FROM checkpoints
       WHERE lower(datatype) = 'metricdata' GROUP BY ALL)
SELECT apps.controller, apps.application, coalesce(calls, 0) AS calls, coalesce(error_events, 0) AS error_events,
       coalesce(slow_txn, 0) AS slow_txn, checkpoint
FROM apps LEFT JOIN calls USING (controller, application) LEFT JOIN errs USING (controller, application)
LEFT JOIN slow USING (application)
LEFT JOIN cp ON lower(apps.controller) = cp.c AND lower(apps.application) = cp.a"""
