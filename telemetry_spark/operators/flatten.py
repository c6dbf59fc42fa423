"""Flatten decoded series and events into the exported table layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_spark import schemas
from telemetry_spark.operators.latest import latest_by_key
from telemetry_spark.sources import payloads as P

METRIC_KEY = ("controller", "application", "metricid", "starttimeinmillis")
EVENT_KEY = ("controller", "application", "id")


def point_columns(p: Column) -> list[Column]:
    """Point fields under their table names; ``current`` is stored as ``currentvalue``."""
    return [p["useRange"].alias("userange"), p["startTimeInMillis"].alias("starttimeinmillis"),
            p["occurrences"].alias("occurrences"), p["current"].alias("currentvalue"),
            p["min"].alias("min"), p["max"].alias("max"), p["count"].alias("count"),
            p["sum"].alias("sum"), p["value"].alias("value"),
            p["standardDeviation"].alias("standarddeviation")]


def drop_missing_metrics(series: DataFrame) -> DataFrame:
    """Remove placeholder series named exactly ``METRIC DATA NOT FOUND``; unnamed series pass."""
    return series.where(~F.col("metricname").eqNullSafe(F.lit(schemas.MISSING_METRIC_NAME)))


def flatten_metrics(series: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per data point in the metric table layout (plus ``extra`` columns).

    Series without points give no rows.  ``starttimestamp`` is the UTC
    instant of ``starttimeinmillis``.
    """
    exploded = series.select(*extra, "controller", "application", "metricname", "metricpath",
                             "frequency", "metricid", "series_no",
                             F.posexplode("points").alias("point_no", "p"))
    return exploded.select(*extra, "controller", "application", "metricname", "metricpath",
                           "frequency", "metricid", *point_columns(F.col("p")),
                           F.timestamp_millis(F.col("p")["startTimeInMillis"]).alias("starttimestamp"),
                           "series_no", "point_no")


def metric_point_occurrences(payloads: DataFrame, extra: tuple[str, ...] = ("request_id", "fetched_at")) -> DataFrame:
    """Every decoded data point of every fetch, placeholder series excluded."""
    return flatten_metrics(drop_missing_metrics(P.decode_metric_series(payloads)), extra)


def latest_metric_points(payloads: DataFrame) -> DataFrame:
    """The metric table: one row per (controller, application, metricid, starttimeinmillis).

    Values, including the series' name, path and frequency, come from the
    latest fetch holding the point.
    """
    occ = metric_point_occurrences(payloads)
    latest = latest_by_key(occ, METRIC_KEY, tiebreak=("series_no", "point_no"))
    return latest.select(*schemas.METRIC_COLUMNS)


def purge_empty_baselines(series: DataFrame) -> DataFrame:
    """Drop timeslices without a value, then series left without timeslices.

    Adds ``dropped_slices``, the number of timeslices removed from the series.
    """
    kept = F.filter("timeslices", lambda t: t["metricValue"].isNotNull())
    return (series.withColumn("dropped_slices", F.size("timeslices") - F.size(kept))
            .withColumn("timeslices", kept)
            .where(F.size("timeslices") > 0))


def flatten_baselines(series: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-empty timeslice, timed by the timeslice's ``startTime``.

    Expects a ``baseline`` column (the definition name) on ``series``.
    """
    exploded = series.select(*extra, "controller", "application", "metricname", "baseline",
                             "frequency", "metricid", "series_no",
                             F.posexplode("timeslices").alias("slice_no", "t"))
    p = F.col("t")["metricValue"]
    return (exploded.where(p.isNotNull())
            .select(*extra, "controller", "application", "metricname", "baseline", "frequency",
                    "metricid", p["useRange"].alias("userange"),
                    F.col("t")["startTime"].alias("starttimeinmillis"),
                    p["occurrences"].alias("occurrences"), p["current"].alias("currentvalue"),
                    p["min"].alias("min"), p["max"].alias("max"), p["count"].alias("count"),
                    p["sum"].alias("sum"), p["value"].alias("value"),
                    p["standardDeviation"].alias("standarddeviation"),
                    F.timestamp_millis(F.col("t")["startTime"]).alias("starttimestamp"),
                    "series_no", "slice_no"))


def responsible_entity() -> Column:
    """Triggering entity, else the first affected one, else (-1, '', '') — as a whole struct."""
    default = F.struct(F.lit(-1).cast("long").alias("entityId"), F.lit("").alias("entityType"),
                       F.lit("").alias("name"))
    return F.coalesce(F.col("triggeredentity"), F.get(F.col("affectedentities"), 0), default)


def flatten_events(events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Event table rows with one responsible entity each."""
    ent = responsible_entity()
    return events.select(*extra, "controller", "application", "id", "eventtime", "type", "subtype",
                         "severity", "summary", ent["entityId"].alias("triggeredentityid"),
                         ent["name"].alias("triggeredentityname"),
                         ent["entityType"].alias("triggeredentitytype"),
                         F.timestamp_millis("eventtime").alias("eventtimestamp"))


def latest_events(payloads: DataFrame) -> DataFrame:
    """Decoded events, one per (controller, application, id), latest fetch winning."""
    ev = P.decode_events(payloads.select("request_id", "fetched_at", "controller", "application", "body"))
    return latest_by_key(ev, EVENT_KEY, tiebreak=("event_no",))


def event_table(payloads: DataFrame) -> DataFrame:
    """The event table: distinct events flattened, latest fetch winning."""
    return flatten_events(latest_events(payloads))
