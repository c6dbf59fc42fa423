"""Operational reports over events, transactions, fetch captures and points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.functions.json import body_status
from telemetry_spark.functions.timefmt import HOUR_MS, MINUTE_MS, floor_to

APP = ("controller", "application")
BAD_EXPERIENCES = ("SLOW", "VERY_SLOW", "STALL")


# ---- events -------------------------------------------------------------------------------------

def event_daily_summary(events: DataFrame) -> DataFrame:
    """Events per application, UTC day, type and severity, with distinct triggering entities."""
    return (events.groupBy(*APP, F.to_date(F.timestamp_millis("eventtime")).alias("day"), "type", "severity")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct(F.col("triggeredentity")["entityId"]).alias("entities")))


def top_noisy_applications(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` applications with the most ERROR events, with their most frequent error type.

    Counting is two grouped aggregations (per type, then per application), so
    a noisy application never funnels its raw events into one task.
    """
    by_type = (events.where(F.col("severity") == "ERROR")
               .groupBy(*APP, "type").agg(F.count(F.lit(1)).alias("n")))
    per_app = by_type.groupBy(*APP).agg(
        F.sum("n").alias("error_events"),
        F.min_by(F.struct(F.col("type").alias("top_type"), F.col("n").alias("top_type_events")),
                 F.struct((-F.col("n")).alias("neg"), F.col("type"))).alias("_top"))
    w = Window.orderBy(F.col("error_events").desc(), "controller", "application")
    return (per_app.orderBy(F.col("error_events").desc(), "controller", "application").limit(n)
            .select(F.row_number().over(w).alias("rank"), *APP, "error_events",
                    F.col("_top")["top_type"].alias("top_type"),
                    F.col("_top")["top_type_events"].alias("top_type_events")))


def event_storm_hours(events: DataFrame, factor: int = 5, minimum: int = 20) -> DataFrame:
    """Hours in which an application raised at least ``factor`` times its median hourly events
    (lower median over hours with events) and at least ``minimum`` events.

    The median is a ``percentile_disc`` window over the application's hourly
    counts (bounded by its number of hours), so the events are read once.
    """
    hourly = (events.groupBy(*APP, floor_to(F.col("eventtime"), HOUR_MS).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("type").alias("distinct_types")))
    med = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY events) OVER (PARTITION BY controller, application)")
    return (hourly.withColumn("median", med.cast("long"))
            .where((F.col("events") >= factor * F.col("median")) & (F.col("events") >= minimum))
            .select(*APP, "hour_start", "events", "median", "distinct_types"))


# ---- transactions -------------------------------------------------------------------------------

def unique_transactions(transactions: DataFrame) -> DataFrame:
    """Each request once; repeated deliveries carry identical values."""
    return transactions.dropDuplicates(["requestGUID"])


def response_time_quantiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 response time and exact calls per (application, transaction).

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    hot transaction is summarised on many tasks and merged, never sorted in one.
    """
    q = F.percentile_approx("responseTime", [0.5, 0.95, 0.99], accuracy)
    return (transactions.groupBy("application", "transactionName")
            .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
            .select("application", "transactionName", "calls",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def transaction_experience_daily(transactions: DataFrame) -> DataFrame:
    """Per application and UTC day: calls, counts per user experience, share not NORMAL, mean time."""
    ux = F.col("userExperience")
    out = transactions.groupBy("application", F.to_date("eventTimestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(ux == "NORMAL").alias("normal"), F.count_if(ux == "SLOW").alias("slow"),
        F.count_if(ux == "VERY_SLOW").alias("very_slow"), F.count_if(ux == "STALL").alias("stall"),
        F.count_if(ux == "ERROR").alias("error"), F.avg("responseTime").alias("avg_response"))
    return out.select("application", "day", "calls", "normal", "slow", "very_slow", "stall", "error",
                      ((F.col("calls") - F.col("normal")) / F.col("calls")).alias("bad_share"), "avg_response")


def tier_error_rate(transactions: DataFrame) -> DataFrame:
    """Per (application, tier) from the nested segments: segments, distinct transactions,
    errors, error rate and total time."""
    seg = transactions.select("application", "requestGUID", F.explode("segments").alias("s"))
    return (seg.groupBy("application", F.col("s")["tier"].alias("tier"))
            .agg(F.count(F.lit(1)).alias("segments"), F.count_distinct("requestGUID").alias("transactions"),
                 F.sum(F.col("s")["errorCount"].cast("long")).alias("errors"),
                 F.sum(F.col("s")["responseTime"]).alias("total_time"))
            .select("application", "tier", "segments", "transactions", "errors",
                    (F.col("errors") / F.col("segments")).alias("error_rate"), "total_time"))


# ---- captures -----------------------------------------------------------------------------------

def validate_payloads(payloads: DataFrame, kind: str) -> DataFrame:
    """Fetches per (application, outcome): null, invalid (not a JSON array), empty or ok."""
    return (payloads.select(F.lit(kind).alias("kind"), *APP, body_status(F.col("body")).alias("status"),
                            "request_id")
            .groupBy("kind", *APP, "status")
            .agg(F.count(F.lit(1)).alias("fetches"), F.count_distinct("request_id").alias("distinct_requests")))


def failed_captures(payloads: DataFrame, kind: str) -> DataFrame:
    """Captures to fetch again: rows whose body is null or invalid."""
    return (payloads.select(F.lit(kind).alias("kind"), "request_id", *APP, "window_start", "window_end",
                            body_status(F.col("body")).alias("status"))
            .where(F.col("status").isin("null", "invalid")))


def window_coverage(payloads: DataFrame, kind: str) -> DataFrame:
    """How the distinct fetch windows of each source cover time.

    Sorted intervals are swept once per source with a running maximum of
    window ends; an interval starting after every earlier end opens a new
    covered island, and the islands give the union length and the gaps.
    """
    iv = payloads.select(*APP, "window_start", "window_end").distinct()
    w = Window.partitionBy(*APP).orderBy("window_start", "window_end")
    prev_end = F.max("window_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = iv.withColumn("_prev", prev_end).withColumn(
        "_new", F.when(F.col("_prev").isNull() | (F.col("window_start") > F.col("_prev")), 1).otherwise(0))
    marked = marked.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    islands = marked.groupBy(*APP, "_island").agg(F.min("window_start").alias("s"), F.max("window_end").alias("e"),
                                                  F.sum(F.col("window_end") - F.col("window_start")).alias("len"),
                                                  F.count(F.lit(1)).alias("n"))
    return (islands.groupBy(*APP)
            .agg(F.sum("n").alias("fetches"), F.min("s").alias("first_start"), F.max("e").alias("last_end"),
                 F.sum(F.col("e") - F.col("s")).alias("covered_ms"), (F.count(F.lit(1)) - 1).alias("gaps"),
                 F.sum("len").alias("_total"))
            .select(F.lit(kind).alias("kind"), *APP, "fetches", "first_start", "last_end", "covered_ms", "gaps",
                    (F.col("_total") - F.col("covered_ms")).alias("overlap_ms")))


def duplicate_point_report(occurrences: DataFrame) -> DataFrame:
    """Point occurrences, distinct points, repeats, and points whose repeats disagree in value."""
    vals = F.struct("count", "sum", "value", "min", "max", "currentvalue")
    per_point = (occurrences.groupBy(*APP, "metricid", "starttimeinmillis")
                 .agg(F.count(F.lit(1)).alias("n"), F.min(vals).alias("lo"), F.max(vals).alias("hi")))
    return (per_point.groupBy(*APP)
            .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_points"),
                 F.count_if(F.col("lo") != F.col("hi")).alias("conflicting"))
            .select(*APP, "occurrences", "distinct_points",
                    (F.col("occurrences") - F.col("distinct_points")).alias("repeated"), "conflicting"))


def distinct_series_estimate(series: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct series ids and paths per application.

    Sketches merge across tasks, so the cost is one small partial sketch per
    task and application, whatever the number of repeats.
    """
    return series.groupBy(*APP).agg(F.approx_count_distinct("metricid", rsd).alias("series_estimate"),
                                    F.approx_count_distinct("metricpath", rsd).alias("paths_estimate"))


def missing_minutes(series: DataFrame) -> DataFrame:
    """Per one-hour fetch and per-minute series: expected, present and missing minutes.

    ``series`` are decoded series of one-hour fetches (one row per fetch and
    series).  Only rows with missing minutes are returned.
    """
    starts = F.filter(F.transform("points", lambda p: p["startTimeInMillis"]),
                      lambda t: (t >= F.col("window_start")) & (t < F.col("window_end")))
    per = (series.select("request_id", "metricid", *APP, starts.alias("_starts"),
                         ((F.col("window_end") - F.col("window_start")) / MINUTE_MS).cast("int").alias("expected"))
           .groupBy("request_id", "metricid", *APP, "expected")
           .agg(F.size(F.array_distinct(F.flatten(F.collect_list("_starts")))).alias("present")))
    return (per.select("request_id", "metricid", *APP, "expected", "present",
                       (F.col("expected") - F.col("present")).alias("missing"))
            .where(F.col("missing") > 0))
