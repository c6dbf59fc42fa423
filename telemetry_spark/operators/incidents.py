"""What events and transactions tell together: health-rule violations, and the effect of deployments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.functions.timefmt import DAY_MS, HOUR_MS, floor_to
from telemetry_spark.operators.flatten import flatten_events
from telemetry_spark.operators.joins import checked_broadcast

ENTITY = ["controller", "application", "entity_id"]
INCIDENT = [*ENTITY, "closings"]


def health_rule_incidents(events: DataFrame) -> DataFrame:
    """Violations of health rules, rebuilt from distinct decoded events.

    Per responsible entity, in order of time and id, the first opening event
    after a closing one opens an incident, and the next closing event ends it;
    further openings in between belong to it.  Events before an opening belong to none.
    Incidents that never close have a null ``closed_at``.

    An event's incident is known by the closing events before it.  These are
    counted by day first, so that no task orders the whole history of an entity.
    """
    health = flatten_events(events).where(F.col("type").startswith("HEALTH_")).select(
        "controller", "application", F.col("triggeredentityid").alias("entity_id"), "id", "eventtime", "type",
        F.col("type").startswith("HEALTH_OPEN_").alias("opens"),
        (F.col("type").startswith("HEALTH_CLOSE_") | (F.col("type") == "HEALTH_CANCEL")).alias("closes"),
        floor_to(F.col("eventtime"), DAY_MS).alias("day"))
    closing, before = F.col("closes").cast("long"), Window.unboundedPreceding
    days = health.groupBy(*ENTITY, "day").agg(F.sum(closing).alias("_n")).select(*ENTITY, "day", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*ENTITY).orderBy("day").rowsBetween(before, -1)), F.lit(0)).alias("_earlier"))
    same_day = F.sum(closing).over(Window.partitionBy(*ENTITY, "day").orderBy("eventtime", "id").rowsBetween(before, -1))
    placed = health.withColumn("_same_day", F.coalesce(same_day, F.lit(0))).join(days, [*ENTITY, "day"]).withColumn(
        "closings", F.col("_earlier") + F.col("_same_day"))
    opened = placed.where("opens").groupBy(*INCIDENT).agg(F.min(F.struct("eventtime", "id")).alias("_opened"))
    return (placed.join(opened, INCIDENT).where(F.struct("eventtime", "id") >= F.col("_opened")).groupBy(*INCIDENT).agg(
        F.min("_opened.id").alias("incident_id"), F.min("_opened.eventtime").alias("opened_at"),
        F.max(F.when(F.col("closes"), F.col("eventtime"))).alias("closed_at"), F.count("*").alias("events"),
        F.bool_or(F.col("type").endswith("_CRIT") | (F.col("type") == "HEALTH_UPGRADE")).alias("critical")).drop("closings"))


def deploy_impact(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Calls, mean response time and error share of an application in the hour before and after each deployment.

    Both sides are joined by application and clock hour, of which the two
    hours around a deployment touch three at most; the exact bounds are
    checked afterwards.  Transactions far from any deployment are dropped
    before repeated deliveries are merged.
    """
    deployed = events.where(F.col("type") == "APP_DEPLOY").select(
        "controller", "application", F.col("id").alias("event_id"), F.col("eventtime").alias("deployed_at"))
    begin = floor_to(F.col("deployed_at") - HOUR_MS, HOUR_MS)
    hours = deployed.withColumn("hour", F.explode(F.sequence(begin, begin + 2 * HOUR_MS, F.lit(HOUR_MS))))
    timed = transactions.select("application", "requestGUID", "eventTimestamp", "responseTime", "userExperience",
                                floor_to(F.unix_millis("eventTimestamp"), HOUR_MS).alias("hour"))
    near = timed.join(checked_broadcast(hours.select("application", "hour").distinct()), ["application", "hour"], "left_semi")
    apart = F.unix_micros("eventTimestamp") - F.col("deployed_at") * 1000
    around = near.dropDuplicates(["requestGUID"]).join(checked_broadcast(hours), ["application", "hour"]).where(
        (apart >= -HOUR_MS * 1000) & (apart < HOUR_MS * 1000))
    sides = {"before": apart < 0, "after": apart >= 0}
    error = (F.col("userExperience") == "ERROR").cast("double")
    found = around.groupBy("controller", "application", "event_id").agg(
        *(F.count_if(own).alias(f"calls_{side}") for side, own in sides.items()),
        *(F.avg(F.when(own, F.col("responseTime"))).alias(f"avg_ms_{side}") for side, own in sides.items()),
        *(F.avg(F.when(own, error)).alias(f"error_share_{side}") for side, own in sides.items()))
    return deployed.join(found, ["controller", "application", "event_id"], "left").fillna(0, ["calls_before", "calls_after"])
