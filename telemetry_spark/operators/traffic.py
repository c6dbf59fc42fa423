"""What transactions tell about load: where slow calls spend their time, and how many calls to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.functions.timefmt import HOUR_MS
from telemetry_spark.operators.reports import BAD_EXPERIENCES, unique_transactions

WEEK_HOURS = 168


def slow_transaction_causes(transactions: DataFrame) -> DataFrame:
    """Mean time that slow and normal calls of each business transaction spend in each tier.

    Slow calls are SLOW, VERY_SLOW or STALL.  Both means are over all such
    calls of the transaction, so a tier that a call does not touch counts as
    0 ms; they are null if there are no such calls.  Calls without segments are left out.

    Every call adds one marker row to its segments, so that one aggregation
    yields both the time per tier and the number of calls.  Only its result,
    one row per transaction and tier, is brought together by transaction.
    """
    slow = F.col("userExperience").isin(*BAD_EXPERIENCES)
    used = F.filter("segments", lambda s: s.isNotNull())
    parts = F.transform(used, lambda s: F.struct(s["tier"].alias("tier"), s["responseTime"].cast("long").alias("ms"),
                                                 F.lit(False).alias("is_call")))
    marker = F.struct(F.lit(None).cast("string").alias("tier"), F.lit(0).cast("long").alias("ms"), F.lit(True).alias("is_call"))
    calls = unique_transactions(transactions.where(slow | (F.col("userExperience") == "NORMAL")).where(F.size(used) > 0).select(
        "requestGUID", "application", F.col("transactionName").alias("transactionname"), slow.alias("slow"), parts.alias("parts")))
    rows = calls.select("application", "transactionname", "slow", F.inline(F.concat("parts", F.array(marker))))
    sides = {"slow": F.col("slow"), "normal": ~F.col("slow")}
    tiers = rows.groupBy("application", "transactionname", "tier", "is_call").agg(
        *(F.count_if(own).alias(f"{side}_n") for side, own in sides.items()),
        *(F.coalesce(F.sum(F.when(own, F.col("ms"))), F.lit(0)).alias(f"{side}_sum") for side, own in sides.items()))
    whole = Window.partitionBy("application", "transactionname")
    counted = tiers.withColumns({f"{side}_calls": F.sum(F.when(F.col("is_call"), F.col(f"{side}_n")).otherwise(0)).over(whole)
                                 for side in sides}).where(~F.col("is_call"))
    means = counted.withColumns({f"{side}_ms": F.when(F.col(f"{side}_calls") > 0, F.col(f"{side}_sum") / F.col(f"{side}_calls"))
                                 for side in sides})
    return means.select("application", "transactionname", "tier", "slow_calls", "normal_calls", "slow_ms", "normal_ms",
                        (F.col("slow_ms") - F.col("normal_ms")).alias("extra_ms"))


def call_volume_forecast(transactions: DataFrame, now_ms: int, weeks: int = 4, prior_calls: float = 100.0) -> DataFrame:
    """Hourly calls of every application in the week before ``now_ms`` and, forecast, in the week after it.

    Each week is forecast from the ``weeks`` before it alone, so the first one,
    shown beside the true numbers, tells how far the second can be trusted.

    A forecast is the application's mean calls per hour, times a factor for the
    hour of the day, times one for the hour of the week.  A factor compares
    the calls of its hours with what is expected without it, after ``prior_calls``
    are added to both: busy applications follow their own daily and
    weekly rhythm, and those with few calls stay near their mean instead of repeating chance.
    An application counts from its first call in the learning weeks, but for a day at least.

    Repeated deliveries are merged within the weeks that are read.  What is
    left, one row per application and hour, is saved, as both the forecasts and the true numbers need it.
    """
    now = now_ms // HOUR_MS
    before = transactions.where(F.col("eventTimestamp") < F.timestamp_millis(F.lit(now_ms)))
    since = F.timestamp_millis(F.lit((now - (weeks + 1) * WEEK_HOURS) * HOUR_MS))
    hour = F.floor(F.unix_millis("eventTimestamp") / HOUR_MS)
    hourly = unique_transactions(before.where(F.col("eventTimestamp") >= since).select(
        "requestGUID", "application", hour.alias("hour"))).groupBy("application", "hour").agg(F.count("*").alias("calls")).checkpoint()
    starts = F.explode(F.array(*(F.lit(s).cast("long") for s in (now - WEEK_HOURS, now))))
    # Hours are told by their place in the week that starts with the forecast.
    learnt = hourly.select("*", starts.alias("start")).where(
        (F.col("hour") < F.col("start")) & (F.col("hour") >= F.col("start") - weeks * WEEK_HOURS)).groupBy(
        "application", "start", F.pmod(F.col("hour") - F.col("start"), F.lit(WEEK_HOURS)).alias("place")).agg(
        F.sum("calls").alias("in_week"), F.min("hour").alias("first"))
    grid = before.select("application").distinct().select("application", starts.alias("start")).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(WEEK_HOURS - 1).cast("long"))).alias("place"))
    whole = Window.partitionBy("application", "start")
    daily = Window.partitionBy("application", "start", F.col("place") % 24)
    known = grid.join(learnt, ["application", "start", "place"], "left").withColumns({
        "in_week": F.coalesce("in_week", F.lit(0)),
        "hours": F.greatest(F.col("start") - F.min("first").over(whole), F.lit(24))}).withColumns({
            "mean": F.sum("in_week").over(whole) / F.col("hours"), "in_day": F.sum("in_week").over(daily),
            "days": F.floor((F.col("place") % 24 + F.col("hours")) / 24),
            "weeks": F.floor((F.col("place") + F.col("hours")) / WEEK_HOURS)})
    by_day = F.col("mean") * (F.col("in_day") + prior_calls) / (F.col("mean") * F.col("days") + prior_calls)
    by_week = F.col("by_day") * (F.col("in_week") + prior_calls) / (F.col("by_day") * F.col("weeks") + prior_calls)
    forecast = known.withColumn("by_day", by_day).select(
        "application", (F.col("start") + F.col("place")).alias("hour"), F.coalesce(by_week, F.lit(0.0)).alias("forecast"))
    true = F.when(F.col("hour") < now, F.coalesce("calls", F.lit(0)))
    return forecast.join(hourly, ["application", "hour"], "left").select(
        "application", F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour"), "forecast", true.alias("calls"))
