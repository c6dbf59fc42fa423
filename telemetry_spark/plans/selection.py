"""Jobs deciding what is exported: applications, rules, ids, baselines, topology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_spark.operators import selection as SE
from telemetry_spark.operators.flatten import drop_missing_metrics
from telemetry_spark.operators.latest import latest_by_key
from telemetry_spark.plans.common import captures, distinct_events, table
from telemetry_spark.plans.sql_fragments import EVENT_ROWS
from telemetry_spark.sources import payloads as P

# Event filter of the payments rule: types of interest and the severities kept.
PAYMENT_INCLUDE = "TXN_ERROR, TXN_SLOW,txn_very_slow,HEALTH_OPEN_CRIT,NOT_A_TYPE"
PAYMENT_SEVERITIES = "WARN,ERROR"


def union_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active applications of each controller's listing, with their ids."""
    return SE.listed_applications(table(spark, data_dir, "app_listings"))


def resolve_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications to export and the rule each one falls under."""
    return SE.resolve_applications(table(spark, data_dir, "app_listings"), table(spark, data_dir, "app_rules"))


def attach_application_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each metric source with its application id from the listing, or -1."""
    sources = table(spark, data_dir, "metric_payloads").select("controller", "application").distinct()
    return SE.attach_application_ids(sources, table(spark, data_dir, "app_listings"))


def select_baselines(spark: SparkSession, data_dir: str, mode: str = "default", name: str | None = None) -> DataFrame:
    """The baseline definition exported for each application."""
    chosen = SE.select_baselines(table(spark, data_dir, "baseline_defs"), mode, name)
    return chosen.select("controller", "application", "id", "name", "seasonality", "number_of_days")


def attach_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched metric series paired with its application's default baseline."""
    series = drop_missing_metrics(P.decode_metric_series(captures(spark, data_dir, "metric_payloads")))
    named = latest_by_key(series.select("controller", "application", "metricid", "metricname", "fetched_at",
                                        "request_id", "series_no"),
                          ("controller", "application", "metricid"), tiebreak=("series_no",))
    chosen = SE.select_baselines(table(spark, data_dir, "baseline_defs"), "default")
    return SE.attach_baselines(named.select("controller", "application", "metricid", "metricname"), chosen)


def filter_events(spark: SparkSession, data_dir: str, include: str = PAYMENT_INCLUDE, exclude: str = "",
                  severities: str = PAYMENT_SEVERITIES) -> DataFrame:
    """Distinct events of the allowed types and severities."""
    kept = SE.filter_events(distinct_events(spark, data_dir), table(spark, data_dir, "event_catalog"),
                            include, exclude, severities)
    return kept.select("controller", "application", "id", "type", "severity", "eventtime")


def build_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topology document per application: its listed tiers, each with its nodes.

    Every listed tier and node appears once, whether or not it had traffic.
    Nodes without a listed tier stand apart in ``other_nodes``.  Applications
    that only the tier or node listing has get the id -1.
    """
    source = ["controller", "application"]
    apps = SE.listed_applications(table(spark, data_dir, "app_listings")).select(
        "controller", F.col("name").alias("application"), F.col("id").alias("application_id"))
    tiers = table(spark, data_dir, "tier_listings")
    nodes = table(spark, data_dir, "node_listings").join(
        tiers.select(*source, F.col("id").alias("tier_id"), F.lit(True).alias("listed")), [*source, "tier_id"], "left")
    described = F.sort_array(F.collect_set(F.struct("name", "id", "type", "agent_type", "machine_name")))
    placed = nodes.where("listed").groupBy(*source, F.col("tier_id").alias("id")).agg(described.alias("nodes"))
    nested = tiers.join(placed, [*source, "id"], "left").groupBy(*source).agg(F.sort_array(F.collect_set(
        F.struct("name", "id", "type", "agent_type", "number_of_nodes", "nodes"))).alias("tiers"))
    others = nodes.where("listed IS NULL").groupBy(*source).agg(described.alias("other_nodes"))
    return (apps.join(nested, source, "full").join(others, source, "full")
            .select(*source, F.coalesce("application_id", F.lit(-1)).alias("application_id"), "tiers", "other_nodes"))


def route_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events counted per rule-named target table."""
    ev = distinct_events(spark, data_dir)
    ruled = SE.governed(ev.select("controller", "application", "id"), table(spark, data_dir, "app_rules"),
                        table(spark, data_dir, "event_payloads"))
    target = F.coalesce(F.col("rule_event_table"), F.lit("event"))
    return (ruled.groupBy(target.alias("target_table"), "controller", "application")
            .agg(F.count(F.lit(1)).alias("rows")))



# DuckDB statements restating some of these jobs over the raw tables.
EVENT_RULES = """
esrc AS (SELECT DISTINCT controller, application FROM event),
ruled AS (
  SELECT s.controller, s.application, arg_min(r.event_table, (r.is_regex, r.ordinal)) AS event_table,
         arg_min(r.ordinal, (r.is_regex, r.ordinal)) AS rule_ordinal
  FROM esrc s JOIN app_rules r
    ON (r.controller IS NULL OR r.controller = s.controller)
   AND ((NOT r.is_regex AND lower(r.name) = lower(s.application))
        OR (r.is_regex AND regexp_full_match(s.application, r.name)))
  GROUP BY ALL)"""

ROUTE_TABLES_SQL = f"""WITH {EVENT_ROWS}, {EVENT_RULES}
SELECT coalesce(event_table, 'event') AS target_table, controller, application, count(*) AS rows
FROM event JOIN ruled USING (controller, application) GROUP BY ALL"""

FILTER_EVENTS_SQL = f"""WITH {EVENT_ROWS}
SELECT controller, application, id, type, severity, eventtime FROM event
WHERE type IN (SELECT event_type FROM event_catalog
               WHERE event_type IN ('TXN_ERROR', 'TXN_SLOW', 'TXN_VERY_SLOW', 'HEALTH_OPEN_CRIT', 'NOT_A_TYPE'))
  AND severity IN ('WARN', 'ERROR')"""

LISTED = """
lst AS (SELECT controller, listed_at, snapshot_id,
               from_json(body, '{"analyticsApplication":{"name":"VARCHAR","id":"BIGINT","active":"BOOLEAN"},"apiMonitoringApplications":[{"name":"VARCHAR","id":"BIGINT","active":"BOOLEAN"}],"apmApplications":[{"name":"VARCHAR","id":"BIGINT","active":"BOOLEAN"}],"cloudMonitoringApplication":{"name":"VARCHAR","id":"BIGINT","active":"BOOLEAN"},"dbMonApplication":{"name":"VARCHAR","id":"BIGINT","active":"BOOLEAN"},"eumWebApplications":[{"name":"VARCHAR","id":"BIGINT","active":"BOOLEAN"}],"mobileAppContainers":[{"name":"VARCHAR","id":"BIGINT","active":"BOOLEAN"}],"simApplication":{"name":"VARCHAR","id":"BIGINT","active":"BOOLEAN"}}') AS j
        FROM app_listings),
apps AS (SELECT controller, listed_at, snapshot_id,
                flatten([[j.analyticsApplication], coalesce(j.apiMonitoringApplications, []),
                         coalesce(j.apmApplications, []), [j.cloudMonitoringApplication], [j.dbMonApplication],
                         coalesce(j.eumWebApplications, []), coalesce(j.mobileAppContainers, []),
                         [j.simApplication]]) AS l FROM lst),
ex AS (SELECT controller, listed_at, snapshot_id, unnest(l) AS a, generate_subscripts(l, 1) AS pos FROM apps),
listed AS (SELECT controller, a.name AS name, arg_max(coalesce(a.id, 0), (listed_at, snapshot_id, pos)) AS id
           FROM ex WHERE a IS NOT NULL AND coalesce(a.active, false) GROUP BY ALL)"""

UNION_APPLICATIONS_SQL = f"""WITH {LISTED}
SELECT controller, name, id FROM listed"""

ATTACH_APPLICATION_IDS_SQL = f"""WITH {LISTED}
SELECT s.controller, s.application, coalesce(l.id, -1) AS application_id
FROM (SELECT DISTINCT controller, application FROM metric_payloads) s
LEFT JOIN listed l ON l.controller = s.controller AND l.name = s.application"""

RESOLVE_APPLICATIONS_SQL = f"""WITH {LISTED},
ex_rules AS (SELECT controller, name AS application, min(ordinal) AS rule_ordinal FROM app_rules
             WHERE NOT is_regex AND controller IS NOT NULL GROUP BY ALL),
unc AS (SELECT l.controller, l.name FROM listed l WHERE l.name <> ''
        AND NOT EXISTS (SELECT 1 FROM ex_rules e WHERE e.controller = l.controller
                        AND lower(e.application) = lower(l.name))),
rx AS (SELECT u.controller, u.name AS application, min(r.ordinal) AS rule_ordinal FROM unc u JOIN app_rules r
       ON r.is_regex AND (r.controller IS NULL OR r.controller = u.controller)
      AND regexp_full_match(u.name, r.name) GROUP BY ALL)
SELECT controller, application, rule_ordinal, false AS is_regex FROM ex_rules
UNION ALL SELECT controller, application, rule_ordinal, true FROM rx"""

SELECT_BASELINES_SQL = """
SELECT controller, application, arg_max(id, ordinal) AS id, arg_max(name, ordinal) AS name,
       arg_max(seasonality, ordinal) AS seasonality, arg_max(number_of_days, ordinal) AS number_of_days
FROM baseline_defs WHERE default_baseline GROUP BY ALL"""

ATTACH_BASELINES_SQL = """
WITH s AS (
  SELECT p.request_id, p.fetched_at, p.controller, p.application, unnest(j) AS x, generate_subscripts(j, 1) AS series_no
  FROM (SELECT *, from_json(body, '[{"metricId":"BIGINT","metricName":"VARCHAR"}]') AS j FROM metric_payloads
        WHERE json_valid(body) AND json_type(body) = 'ARRAY') p),
named AS (SELECT controller, application, coalesce(x.metricId, 0) AS metricid, x.metricName AS metricname FROM s
          WHERE x IS NOT NULL AND x.metricName IS DISTINCT FROM 'METRIC DATA NOT FOUND'
          QUALIFY row_number() OVER (PARTITION BY controller, application, coalesce(x.metricId, 0)
                                     ORDER BY fetched_at DESC, request_id DESC, series_no DESC) = 1),
d AS (SELECT controller, application, arg_max(id, ordinal) AS baseline_id, arg_max(name, ordinal) AS baseline
      FROM baseline_defs WHERE default_baseline GROUP BY ALL)
SELECT controller, application, metricid, metricname, baseline_id, baseline FROM named JOIN d USING (controller, application)"""
