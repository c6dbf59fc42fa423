"""Jobs over the flattened metric table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_spark import schemas
from telemetry_spark.functions.timefmt import DAY_MS
from telemetry_spark.operators.flatten import latest_metric_points
from telemetry_spark.operators.incremental import plan_windows, slice_by_windows, sources_of
from telemetry_spark.plans.common import AS_OF_MS, no_checkpoints, table


def first_window_stats(spark: SparkSession, data_dir: str, now_ms: int = AS_OF_MS,
                       lookback_ms: int = 30 * DAY_MS) -> DataFrame:
    """First load of a new deployment: the first 14-day metric window per source,
    then each application's oldest point, newest point and point count."""
    payloads = table(spark, data_dir, "metric_payloads")
    windows = plan_windows(sources_of(payloads, schemas.METRIC_DATA), no_checkpoints(spark),
                           now_ms, lookback_ms=lookback_ms)
    loaded = slice_by_windows(latest_metric_points(payloads), windows, "starttimeinmillis")
    return (loaded.groupBy("controller", "application")
            .agg(F.min("starttimeinmillis").alias("oldest"), F.max("starttimeinmillis").alias("newest"),
                 F.count(F.lit(1)).alias("points")))


# DuckDB statement computing the same report, over views named as the tables.
FIRST_WINDOW_STATS_SQL = """
WITH series AS (
  SELECT p.controller, p.application,
         unnest(from_json(p.body, '[{"metricId":"BIGINT","metricName":"VARCHAR","metricValues":[{"startTimeInMillis":"BIGINT"}]}]')) AS s
  FROM metric_payloads p WHERE json_valid(p.body) AND json_type(p.body) = 'ARRAY'
), pts AS (
  SELECT DISTINCT controller, application, coalesce(s.metricId, 0) AS metricid,
         coalesce(v.startTimeInMillis, 0) AS t
  FROM (SELECT controller, application, s, unnest(s.metricValues) AS v FROM series
        WHERE s.metricName IS DISTINCT FROM 'METRIC DATA NOT FOUND')
)
SELECT controller, application, min(t) AS oldest, max(t) AS newest, count(*) AS points
FROM pts
WHERE t >= 1790899200000 AND t < 1792108800000
GROUP BY controller, application
"""
