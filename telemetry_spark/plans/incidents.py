"""Jobs on what went wrong: health-rule violations and the effect of deployments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_spark.operators import incidents as I
from telemetry_spark.plans.common import distinct_events, table
from telemetry_spark.plans.sql_fragments import EVENT_ROWS, TRANSACTIONS


def health_rule_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each health-rule violation opened and closed, how bad it got, and which are still open."""
    return I.health_rule_incidents(distinct_events(spark, data_dir))


def deploy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deployment with its application's calls, response time and errors an hour before and after."""
    return I.deploy_impact(distinct_events(spark, data_dir), table(spark, data_dir, "transactions"))


HEALTH_RULE_INCIDENTS_SQL = f"""WITH {EVENT_ROWS},
h AS (SELECT controller, application, triggeredentityid AS entity_id, id, eventtime, type,
             (type LIKE 'HEALTH@_CLOSE@_%' ESCAPE '@' OR type = 'HEALTH_CANCEL') AS closes
      FROM event WHERE type LIKE 'HEALTH@_%' ESCAPE '@'),
o AS (SELECT *, coalesce(sum(closes::INT) OVER (PARTITION BY controller, application, entity_id ORDER BY eventtime, id
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS part FROM h),
p AS (SELECT *, count(*) FILTER (type LIKE 'HEALTH@_OPEN@_%' ESCAPE '@') OVER (PARTITION BY controller, application, entity_id, part
                                                                              ORDER BY eventtime, id) AS openings FROM o)
SELECT controller, application, entity_id, arg_min(id, (eventtime, id)) AS incident_id, min(eventtime) AS opened_at,
       max(eventtime) FILTER (closes) AS closed_at, count(*) AS events,
       bool_or(right(type, 5) = '_CRIT' OR type = 'HEALTH_UPGRADE') AS critical
FROM p WHERE openings > 0 GROUP BY controller, application, entity_id, part"""

DEPLOY_IMPACT_SQL = f"""WITH {EVENT_ROWS}, {TRANSACTIONS},
d AS (SELECT controller, application, id AS event_id, eventtime AS deployed_at FROM event WHERE type = 'APP_DEPLOY'),
j AS (SELECT d.*, responseTime AS ms, (userExperience = 'ERROR')::INT AS err, epoch_us(eventTimestamp) - deployed_at * 1000 AS apart
      FROM d LEFT JOIN tx ON tx.application = d.application
       AND epoch_us(eventTimestamp) BETWEEN (deployed_at - 3600000) * 1000 AND (deployed_at + 3600000) * 1000 - 1)
SELECT controller, application, event_id, deployed_at, count(*) FILTER (apart < 0) AS calls_before,
       count(*) FILTER (apart >= 0) AS calls_after, avg(ms) FILTER (apart < 0) AS avg_ms_before,
       avg(ms) FILTER (apart >= 0) AS avg_ms_after, avg(err) FILTER (apart < 0) AS error_share_before,
       avg(err) FILTER (apart >= 0) AS error_share_after
FROM j GROUP BY ALL"""
