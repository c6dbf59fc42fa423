"""Incremental loading: load windows, catch-up windows and the control table.

Every source (controller, application, data type) resumes from its
checkpoint in the control table.  The next window starts at the checkpoint,
or ``lookback`` before ``now`` for a new source, and ends at the earlier of
``now - |delay|`` (data settles for ``delay`` before it is read) and
``start + max_span``.  A window whose end is not after its start is skipped.
Keys of the control table compare ignoring case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_spark import schemas
from telemetry_spark.functions.timefmt import DAY_MS, HOUR_MS, MINUTE_MS
from telemetry_spark.operators.joins import checked_broadcast

DEFAULT_LOOKBACK_MS = 48 * HOUR_MS
DEFAULT_DELAY_MS = 5 * MINUTE_MS
DEFAULT_MAX_SPAN_MS = 14 * DAY_MS
KEY = ("controller", "application", "datatype")


def _lower_keys(df: DataFrame) -> list[Column]:
    return [F.lower(F.col(k)).alias(f"_k_{k}") for k in KEY]


def checkpoint_lookup(checkpoints: DataFrame) -> DataFrame:
    """Greatest stored checkpoint per case-insensitive key."""
    return (checkpoints.select(*_lower_keys(checkpoints), "lastruntimestamp")
            .groupBy(*[f"_k_{k}" for k in KEY])
            .agg(F.max("lastruntimestamp").alias("checkpoint")))


def sources_of(payloads: DataFrame, datatype: str, controller: str = "controller",
               application: str | Column = "application") -> DataFrame:
    """Distinct (controller, application, datatype) sources in a payload table."""
    app = F.col(application) if isinstance(application, str) else application
    return (payloads.select(F.col(controller).alias("controller"), app.alias("application"))
            .distinct().withColumn("datatype", F.lit(datatype)))


def with_checkpoint(sources: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Attach the case-insensitive checkpoint (or null) to each source."""
    look = checkpoint_lookup(checkpoints)
    keyed = sources.select("*", *_lower_keys(sources))
    on = [f"_k_{k}" for k in KEY]
    return keyed.join(look, on=on, how="left").drop(*on)


def plan_windows(sources: DataFrame, checkpoints: DataFrame, now_ms: int,
                 lookback_ms: int = DEFAULT_LOOKBACK_MS, delay_ms: int = DEFAULT_DELAY_MS,
                 max_span_ms: int = DEFAULT_MAX_SPAN_MS) -> DataFrame:
    """Next load window of every source, with ``planned`` false where it is empty."""
    settled = now_ms - abs(delay_ms)
    start = F.coalesce(F.col("checkpoint"), F.lit(now_ms - lookback_ms))
    end = F.least(F.lit(settled).cast("long"), start + F.lit(max_span_ms))
    return (with_checkpoint(sources, checkpoints)
            .select(*sources.columns, start.alias("window_start"), end.alias("window_end"))
            .withColumn("planned", F.col("window_end") > F.col("window_start")))


def backfill_windows(sources: DataFrame, checkpoints: DataFrame, now_ms: int,
                     lookback_ms: int = DEFAULT_LOOKBACK_MS, delay_ms: int = DEFAULT_DELAY_MS,
                     max_span_ms: int = DEFAULT_MAX_SPAN_MS) -> DataFrame:
    """All consecutive catch-up windows ``[start + k*span, min(start + (k+1)*span, now - delay))``."""
    settled = now_ms - abs(delay_ms)
    start = F.coalesce(F.col("checkpoint"), F.lit(now_ms - lookback_ms))
    base = (with_checkpoint(sources, checkpoints)
            .select(*sources.columns, start.alias("_start"))
            .where(F.col("_start") < F.lit(settled)))
    n = ((F.lit(settled) - F.col("_start") + F.lit(max_span_ms - 1)) / F.lit(max_span_ms)).cast("int")
    return (base.select(*sources.columns, "_start", F.explode(F.sequence(F.lit(0), n - 1)).alias("k"))
            .select(*sources.columns, "k",
                    (F.col("_start") + F.col("k").cast("long") * max_span_ms).alias("window_start"),
                    F.least(F.col("_start") + (F.col("k").cast("long") + 1) * max_span_ms,
                            F.lit(settled).cast("long")).alias("window_end")))


def slice_by_windows(rows: DataFrame, windows: DataFrame, time_col: str,
                     keys: tuple[str, ...] = ("controller", "application"),
                     bounds: tuple[int, int] | None = None) -> DataFrame:
    """Keep rows inside their own source's ``[window_start, window_end)``.

    ``windows`` has one row per source, so the join is an equi-join on the
    source keys with the range as a residual predicate, and the windows are
    broadcast after a check of their number, so rows of a busy source stay put.  The planned window
    replaces any requested window the rows carry from their fetch.  Optional literal
    ``bounds`` (earliest start, latest end) filter rows before the join.
    """
    w = windows.where("planned").select(*keys, "window_start", "window_end")
    rows = rows.drop("window_start", "window_end")
    if bounds is not None:
        rows = rows.where((F.col(time_col) >= F.lit(bounds[0])) & (F.col(time_col) < F.lit(bounds[1])))
    joined = rows.join(checked_broadcast(w), on=list(keys), how="inner")
    return joined.where((F.col(time_col) >= F.col("window_start")) & (F.col(time_col) < F.col("window_end")))


def slice_series(series: DataFrame, windows: DataFrame, column: str, time_field: str) -> DataFrame:
    """Keep of each series' array ``column`` what lies in its source's ``[window_start, window_end)``.

    Windows are joined once for a series instead of once for each of its
    points, and points outside of them are gone before the array is exploded.
    A source with several windows gets its series once for each.
    """
    w = windows.where("planned").select("controller", "application", "window_start", "window_end")
    joined = series.drop("window_start", "window_end").join(checked_broadcast(w), ["controller", "application"])
    return joined.withColumn(column, F.filter(column, lambda p: (p[time_field] >= F.col("window_start")) & (p[time_field] < F.col("window_end"))))


def matching_checkpoints(checkpoints: DataFrame, controller: str | None = None, application: str | None = None,
                         datatype: str | None = None) -> DataFrame:
    """Checkpoints whose keys equal those given, ignoring case; a key that is left out matches all."""
    wanted = {"controller": controller, "application": application, "datatype": datatype}
    for key, value in wanted.items():
        if value is not None:
            checkpoints = checkpoints.where(F.lower(key) == value.lower())
    return checkpoints


def advance_checkpoints(checkpoints: DataFrame, done: DataFrame) -> DataFrame:
    """Upsert the control table with completed windows.

    ``done`` has (controller, application, datatype, window_end).  A stored row
    matching a completed source ignoring case takes its window end and keeps
    its own spelling; a completed source without a row is inserted as
    spelled in ``done``; other rows are unchanged.
    """
    stored = checkpoints.select(*schemas.CONTROL_COLUMNS, *_lower_keys(checkpoints))
    fin = (done.select(*_lower_keys(done), "window_end", *[F.col(k).alias(f"_d_{k}") for k in KEY])
           .groupBy(*[f"_k_{k}" for k in KEY])
           .agg(F.max("window_end").alias("window_end"),
                *[F.min(f"_d_{k}").alias(f"_d_{k}") for k in KEY]))
    on = [f"_k_{k}" for k in KEY]
    merged = stored.join(fin, on=on, how="full_outer")
    return merged.select(
        *[F.coalesce(F.col(k), F.col(f"_d_{k}")).alias(k) for k in KEY],
        F.coalesce(F.col("window_end"), F.col("lastruntimestamp")).alias("lastruntimestamp"))
