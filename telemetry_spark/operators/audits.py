"""Checks of the configuration against what is really there: listed nodes and export rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_spark.functions.text import upper_list
from telemetry_spark.operators.joins import checked_broadcast
from telemetry_spark.operators.paths import match_paths, walk_metric_tree
from telemetry_spark.operators.reports import unique_transactions
from telemetry_spark.operators.selection import assign_rules


def node_audit(nodes: DataFrame, transactions: DataFrame) -> DataFrame:
    """Listed nodes with the traffic they handled, and nodes with traffic that no listing has.

    ``status`` is ``active`` for a listed node with calls, else ``idle`` or,
    without an application agent, ``no_agent``; ``unlisted`` nodes have traffic only.
    Traffic belongs to every listed node of the same application and name.

    A call counts once for a node however many of its segments ran there: only
    the first of them is marked, within the call's own row.
    """
    on_node = F.filter("segments", lambda s: s["node"].isNotNull())
    calls = unique_transactions(transactions.select("requestGUID", "application", "eventTimestamp", on_node.alias("segments")).where(
        F.size("segments") > 0))
    parts = calls.select("application", "eventTimestamp", F.col("segments.node").alias("names"), F.posexplode("segments").alias("at", "s"))
    traffic = parts.groupBy("application", F.col("s.node").alias("node")).agg(
        F.count_if(F.array_position("names", F.col("s.node")) == F.col("at") + 1).alias("calls"),
        F.sum(F.coalesce("s.responseTime", F.lit(0))).cast("long").alias("busy_ms"),
        F.sum(F.coalesce("s.errorCount", F.lit(0))).cast("long").alias("errors"), F.max("eventTimestamp").alias("last_seen"))
    listed = nodes.select("controller", "application", F.col("name").alias("node"), F.col("id").alias("node_id"),
                          F.col("tier_name").alias("tier"), "app_agent_present")
    status = F.when(F.col("node_id").isNull(), "unlisted").when(F.col("calls") > 0, "active").when(
        F.col("app_agent_present"), "idle").otherwise("no_agent")
    return listed.join(traffic, ["application", "node"], "full").select(
        "controller", "application", "node", "node_id", "tier", status.alias("status"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("calls", "busy_ms", "errors")), "last_seen")


def rule_audit(rules: DataFrame, tree: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parts of export rules that have no effect: (ordinal, problem, item).

    ``no_application``: no application of the metric tree takes the rule;
    ``no_metric``: a metric pattern matches no path of the rule's applications;
    ``unknown_event``: an included or excluded event type is not in the catalog.
    """
    governed = assign_rules(tree.select("controller", "application").distinct(), rules).select(
        "controller", "application", F.col("rule_ordinal").alias("ordinal"))
    used = governed.select("ordinal").distinct()
    unused = rules.join(used, "ordinal", "left_anti").select("ordinal", F.lit("no_application").alias("problem"), F.col("name").alias("item"))

    patterns = rules.where(~F.col("all_metrics")).join(used, "ordinal", "left_semi").select(
        "ordinal", F.explode("metric_patterns").alias("pattern")).where(F.col("pattern").isNotNull()).distinct()
    paths = walk_metric_tree(tree).drop("ordinal").join(checked_broadcast(governed), ["controller", "application"]).select("ordinal", "path")
    found = match_paths(paths, patterns, ("ordinal",)).select("ordinal", "pattern").distinct()
    unmatched = patterns.join(found, ["ordinal", "pattern"], "left_anti").select("ordinal", F.lit("no_metric"), "pattern")

    types = F.concat(*(F.coalesce(upper_list(F.col(c)), F.array().cast("array<string>")) for c in ("include_events", "exclude_events")))
    unknown = rules.select("ordinal", F.explode(types).alias("item")).distinct().join(
        catalog.select(F.upper("event_type").alias("item")), "item", "left_anti").select("ordinal", F.lit("unknown_event"), "item")
    return unused.union(unmatched).union(unknown)
