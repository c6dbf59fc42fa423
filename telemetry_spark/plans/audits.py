"""Jobs that check listings and export rules against the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_spark.operators import audits as A
from telemetry_spark.plans.common import table
from telemetry_spark.plans.sql_fragments import TRANSACTIONS


def node_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy, idle and unlisted nodes, with the traffic that each handled."""
    return A.node_audit(table(spark, data_dir, "node_listings"), table(spark, data_dir, "transactions"))


def rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rules, metric patterns and event types that silently select nothing."""
    return A.rule_audit(*(table(spark, data_dir, name) for name in ("app_rules", "metric_tree", "event_catalog")))


NODE_AUDIT_SQL = f"""WITH {TRANSACTIONS},
s AS (SELECT requestGUID, application, eventTimestamp, unnest(segments) AS p FROM tx),
t AS (SELECT application, p.node AS node, count(DISTINCT requestGUID) AS calls, coalesce(sum(p.responseTime), 0)::BIGINT AS busy_ms,
             coalesce(sum(p.errorCount), 0)::BIGINT AS errors, max(eventTimestamp) AS last_seen
      FROM s WHERE p.node IS NOT NULL GROUP BY ALL)
SELECT l.controller, coalesce(l.application, t.application) AS application, coalesce(l.name, t.node) AS node, l.id AS node_id,
       l.tier_name AS tier,
       CASE WHEN l.id IS NULL THEN 'unlisted' WHEN calls > 0 THEN 'active' WHEN l.app_agent_present THEN 'idle' ELSE 'no_agent' END AS status,
       coalesce(calls, 0) AS calls, coalesce(busy_ms, 0) AS busy_ms, coalesce(errors, 0) AS errors, last_seen
FROM node_listings l FULL JOIN t ON l.application = t.application AND l.name = t.node"""

RULE_AUDIT_SQL = r"""WITH RECURSIVE walk AS (
  SELECT node_id, controller, application, node_type, name AS path FROM metric_tree WHERE parent_id IS NULL
  UNION ALL
  SELECT t.node_id, w.controller, w.application, t.node_type, w.path || '|' || t.name FROM walk w JOIN metric_tree t ON t.parent_id = w.node_id),
g AS (SELECT a.controller, a.application, arg_min(r.ordinal, (r.is_regex, r.ordinal)) AS ordinal
      FROM (SELECT DISTINCT controller, application FROM metric_tree) a JOIN app_rules r
        ON (r.controller IS NULL OR r.controller = a.controller)
       AND ((NOT r.is_regex AND lower(r.name) = lower(a.application)) OR (r.is_regex AND regexp_full_match(a.application, r.name)))
      GROUP BY ALL),
pat AS (SELECT DISTINCT ordinal, unnest(metric_patterns) AS item FROM app_rules WHERE NOT all_metrics AND ordinal IN (SELECT ordinal FROM g)),
ev AS (SELECT DISTINCT ordinal, upper(trim(unnest(string_split(concat_ws(',', include_events, exclude_events), ',')))) AS item FROM app_rules)
SELECT ordinal, 'no_application' AS problem, name AS item FROM app_rules WHERE ordinal NOT IN (SELECT ordinal FROM g)
UNION ALL
SELECT ordinal, 'no_metric', item FROM pat WHERE item IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM g JOIN walk w USING (controller, application) WHERE g.ordinal = pat.ordinal AND w.node_type = 'leaf'
    AND len(string_split(w.path, '|')) = len(string_split(pat.item, '|'))
    AND list_bool_and(list_transform(list_zip(string_split(w.path, '|'), string_split(pat.item, '|')), lambda z: z[2] = '*' OR z[1] = z[2])))
UNION ALL
SELECT ordinal, 'unknown_event', item FROM ev WHERE item <> '' AND item NOT IN (SELECT upper(event_type) FROM event_catalog)"""
