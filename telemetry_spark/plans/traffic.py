"""Jobs on the load of applications: causes of slow calls, and expected calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_spark.operators import traffic as TR
from telemetry_spark.plans.common import AS_OF_MS, table
from telemetry_spark.plans.sql_fragments import TRANSACTIONS


def slow_transaction_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tier makes each business transaction slow: time per tier in slow calls against normal ones."""
    return TR.slow_transaction_causes(table(spark, data_dir, "transactions"))


def call_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application's hourly calls in the coming week, with last week's forecast beside the true numbers."""
    return TR.call_volume_forecast(table(spark, data_dir, "transactions"), AS_OF_MS)


SLOW_TRANSACTION_CAUSES_SQL = f"""WITH {TRANSACTIONS},
c AS (SELECT requestGUID, application, transactionName, userExperience <> 'NORMAL' AS slow, list_filter(segments, lambda s: s IS NOT NULL) AS parts
      FROM tx WHERE userExperience IN ('SLOW', 'VERY_SLOW', 'STALL', 'NORMAL')),
used AS (SELECT * FROM c WHERE len(parts) > 0),
n AS (SELECT application, transactionName, count(*) FILTER (slow) AS slow_calls, count(*) FILTER (NOT slow) AS normal_calls FROM used GROUP BY ALL),
s AS (SELECT application, transactionName, slow, unnest(parts) AS p FROM used),
t AS (SELECT application, transactionName, p.tier AS tier, coalesce(sum(p.responseTime) FILTER (slow), 0) AS slow_sum,
             coalesce(sum(p.responseTime) FILTER (NOT slow), 0) AS normal_sum FROM s GROUP BY ALL)
SELECT t.application, t.transactionName AS transactionname, tier, slow_calls, normal_calls,
       slow_sum / nullif(slow_calls, 0) AS slow_ms, normal_sum / nullif(normal_calls, 0) AS normal_ms,
       slow_sum / nullif(slow_calls, 0) - normal_sum / nullif(normal_calls, 0) AS extra_ms
FROM t JOIN n ON t.application = n.application AND t.transactionName IS NOT DISTINCT FROM n.transactionName"""
