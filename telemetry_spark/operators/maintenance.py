"""Table statistics, retention purges and ad-hoc statements on exported tables.

Time rules per table kind: metric and baseline rows by ``starttimeinmillis``,
events by ``eventtime``, search rows by their window bounds.  A purge keeps a
row whose time is null, as SQL DELETE does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TIME_COLUMN = {"metric": "starttimeinmillis", "baseline": "starttimeinmillis", "event": "eventtime"}


def table_stats(tables: dict[str, DataFrame], time_cols: dict[str, str] | None = None,
                controller: str | None = None, application: str | None = None) -> DataFrame:
    """Oldest row, newest row and count per (table, controller, application), with optional exact filters."""
    out = None
    for name, df in tables.items():
        t = (time_cols or {}).get(name, TIME_COLUMN.get(name, "starttimeinmillis"))
        if controller is not None:
            df = df.where(F.col("controller") == controller)
        if application is not None:
            df = df.where(F.col("application") == application)
        s = df.groupBy("controller", "application").agg(
            F.min(t).alias("oldest"), F.max(t).alias("newest"), F.count(F.lit(1)).alias("row_count"))
        s = s.select(F.lit(name).alias("table_name"), "controller", "application", "oldest", "newest", "row_count")
        out = s if out is None else out.unionByName(s)
    return out


def search_table_stats(rows: DataFrame, searches: DataFrame) -> DataFrame:
    """Earliest window start, latest window end and row count per search, including empty searches."""
    s = rows.groupBy("search_name").agg(F.min("window_start").alias("min_start"),
                                        F.max("window_end").alias("max_end"), F.count(F.lit(1)).alias("row_count"))
    return (searches.select("search_name").distinct().join(s, on="search_name", how="left")
            .select("search_name", "min_start", "max_end", F.coalesce("row_count", F.lit(0)).alias("row_count")))


def purge_predicate(time: Column, direction: str, cutoff: int) -> Column:
    """True for rows to delete: strictly older or newer than the cutoff; null time is never deleted."""
    if direction == "older":
        return F.coalesce(time < F.lit(cutoff), F.lit(False))
    if direction == "newer":
        return F.coalesce(time > F.lit(cutoff), F.lit(False))
    raise ValueError(f"direction must be 'older' or 'newer', not {direction!r}")


def search_purge_predicate(direction: str, cutoff: int) -> Column:
    """A search row goes if either window bound passes the cutoff, so a straddling window
    is deleted in both directions."""
    return (purge_predicate(F.col("window_start"), direction, cutoff) |
            purge_predicate(F.col("window_end"), direction, cutoff))


def purge_counts(df: DataFrame, doomed: Column, keys: list[str]) -> DataFrame:
    """Deleted and kept counts per ``keys`` for a purge predicate."""
    return df.groupBy(*keys).agg(F.count_if(doomed).alias("deleted"), F.count_if(~doomed).alias("kept"))


def apply_delete(df: DataFrame, where: Column) -> DataFrame:
    """Rows surviving ``DELETE ... WHERE where``; rows where the predicate is null stay."""
    return df.where(~F.coalesce(where, F.lit(False)))


def apply_update(df: DataFrame, where: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE ... SET assignments WHERE where``; rows where the predicate is null are unchanged."""
    hit = F.coalesce(where, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                       for c in df.columns])


def mutate_table(df: DataFrame, op: str, where: str | None = None,
                 assignments: dict[str, str] | None = None) -> DataFrame:
    """Apply a DELETE or UPDATE given as SQL expression text to a table's rows."""
    pred = F.expr(where) if where else F.lit(True)
    if op.lower() == "delete":
        return apply_delete(df, pred)
    if op.lower() == "update":
        return apply_update(df, pred, {c: F.expr(e) for c, e in (assignments or {}).items()})
    raise ValueError(f"unsupported statement {op!r}")


def select_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run a SELECT over exported tables registered under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
