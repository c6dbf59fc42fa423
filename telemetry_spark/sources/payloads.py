"""Decoders of captured REST payloads.

A payload row carries provenance columns (request id, controller,
application, requested window, fetch time) and a JSON ``body``.  Each decoder
keeps the provenance columns, drops ``body`` and emits one row per element of
the body's top-level array.  Null, cut-off or non-array bodies yield no rows.

Numbers and flags in the service's objects are primitives, so an absent
number reads as 0 and an absent flag as false; absent strings and objects
stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_spark import schemas
from telemetry_spark.functions.json import array_text

_NUMBER_FIELDS = ("startTimeInMillis", "occurrences", "current", "min", "max", "count", "sum", "value")


def _provenance(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "body"]


def normalize_point(p: Column) -> Column:
    """Fill absent point fields with the service's primitive defaults."""
    fields = [F.coalesce(p[f], F.lit(0).cast("long")).alias(f) for f in _NUMBER_FIELDS]
    fields.append(F.coalesce(p["useRange"], F.lit(False)).alias("useRange"))
    fields.append(F.coalesce(p["standardDeviation"], F.lit(0.0)).alias("standardDeviation"))
    return F.struct(*fields)


def normalize_entity(e: Column) -> Column:
    return F.when(e.isNotNull(), F.struct(F.coalesce(e["entityId"], F.lit(0).cast("long")).alias("entityId"),
                                          e["entityType"].alias("entityType"), e["name"].alias("name")))


def _explode_body(payloads: DataFrame, schema, alias: str) -> DataFrame:
    parsed = F.from_json(array_text(F.col("body")), schema)
    keep = _provenance(payloads)
    return (payloads.select(*keep, F.posexplode(parsed).alias("_pos", alias))
            .where(F.col(alias).isNotNull()))


def decode_metric_series(payloads: DataFrame) -> DataFrame:
    """One row per metric series in each body, with ``series_no`` and ``points``.

    ``points`` is the series' list of data points in body order with every
    field filled; an absent list becomes an empty one.
    """
    s = F.col("s")
    exploded = _explode_body(payloads, schemas.METRIC_BODY, "s")
    return exploded.select(
        *_provenance(payloads),
        F.col("_pos").alias("series_no"),
        F.coalesce(s["metricId"], F.lit(0).cast("long")).alias("metricid"),
        s["metricName"].alias("metricname"),
        s["metricPath"].alias("metricpath"),
        s["frequency"].alias("frequency"),
        F.transform(F.coalesce(s["metricValues"], F.array().cast("array<" + schemas.POINT.simpleString() + ">")),
                    normalize_point).alias("points"),
    )


def decode_baseline_series(payloads: DataFrame) -> DataFrame:
    """One row per baseline series, with ``series_no`` and ``timeslices``.

    A timeslice keeps its ``startTime`` and its point (``metricValue``), which
    may be null when the service has no baseline value for that slice.
    """
    s = F.col("s")
    empty = F.array().cast("array<" + schemas.TIMESLICE.simpleString() + ">")
    exploded = _explode_body(payloads, schemas.BASELINE_BODY, "s")
    return exploded.select(
        *_provenance(payloads),
        F.col("_pos").alias("series_no"),
        F.coalesce(s["metricId"], F.lit(0).cast("long")).alias("metricid"),
        s["metricName"].alias("metricname"),
        s["frequency"].alias("frequency"),
        F.coalesce(s["granularityMinutes"], F.lit(0)).alias("granularityminutes"),
        F.transform(F.coalesce(s["dataTimeslices"], empty),
                    lambda t: F.struct(F.coalesce(t["startTime"], F.lit(0).cast("long")).alias("startTime"),
                                       F.when(t["metricValue"].isNotNull(), normalize_point(t["metricValue"]))
                                       .alias("metricValue"))).alias("timeslices"),
    )


def decode_events(payloads: DataFrame) -> DataFrame:
    """One row per event in each body, fields as decoded (text unchanged)."""
    e = F.col("e")
    exploded = _explode_body(payloads, schemas.EVENT_BODY, "e")
    return exploded.select(
        *_provenance(payloads),
        F.col("_pos").alias("event_no"),
        F.coalesce(e["id"], F.lit(0).cast("long")).alias("id"),
        F.coalesce(e["eventTime"], F.lit(0).cast("long")).alias("eventtime"),
        e["type"].alias("type"),
        e["subType"].alias("subtype"),
        e["severity"].alias("severity"),
        e["summary"].alias("summary"),
        normalize_entity(e["triggeredEntity"]).alias("triggeredentity"),
        F.transform(e["affectedEntities"], normalize_entity).alias("affectedentities"),
    )


def plain_cells(body: Column, place: Column, results: Column) -> Column:
    """The cell matrix ``results`` of one element of the body, with nested cells null.

    A decoded string such as ``[404] not found`` looks like a nested value.
    Only bodies with a string that begins so are parsed again, with types.
    """
    def nested(text: Column) -> Column:
        return text.startswith("[") | text.startswith("{")

    typed = F.get(F.from_json(body, "array<struct<results: array<array<variant>>>>"), place)["results"]
    by_look = F.transform(results, lambda row: F.transform(row, lambda cell: F.when(~nested(cell), cell)))
    by_type = F.transform(results, lambda row, i: F.transform(row, lambda cell, j: F.when(
        ~nested(cell) | ~F.schema_of_variant(F.get(F.get(typed, i), j)).rlike("^(ARRAY|OBJECT)"), cell)))
    return F.when(body.contains('"[') | body.contains('"{'), by_type).otherwise(by_look)


def decode_search_results(payloads: DataFrame, keep_failed: bool = False) -> DataFrame:
    """One row per result element of each analytics response page.

    Cells are kept as text: strings as their value, numbers, booleans and
    nested values as their JSON text, JSON null as null.  ``texts`` has the
    same cells without the nested ones.  Elements with an error or without
    results are dropped unless ``keep_failed``.
    """
    r = F.col("r")
    exploded = _explode_body(payloads.withColumn("_text", F.col("body")), schemas.SEARCH_BODY, "r")
    out = exploded.select(
        *_provenance(payloads),
        F.col("_pos").alias("result_no"),
        r["error"].alias("error"),
        F.coalesce(r["moreData"], F.lit(False)).alias("more_data"),
        F.coalesce(r["total"], F.lit(0).cast("long")).alias("total"),
        r["fields"].alias("fields"),
        r["results"].alias("results"),
        plain_cells(F.col("_text"), F.col("_pos"), r["results"]).alias("texts"),
    )
    if not keep_failed:
        out = out.where(F.col("error").isNull() & F.col("results").isNotNull())
    return out


def decode_listings(listings: DataFrame) -> DataFrame:
    """Parse application listing snapshots into the listing struct ``listing``."""
    return listings.select(*_provenance(listings),
                           F.from_json(F.col("body"), schemas.LISTING).alias("listing"))
