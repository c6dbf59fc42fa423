"""The control table: one checkpoint (epoch ms) per (controller, application, data type).

The table is stored as numbered versions; a new version is written only
after the data it accounts for has been written, and readers take the
highest complete version.  A crash between the data write and the control
write leaves the old checkpoints in place, and the window is reloaded into
the same partitions on the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_spark import schemas


def versions(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """Version numbers under ``root``; with ``complete`` only those whose write finished."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and (not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))):
            out.append(int(name[2:]))
    return sorted(out)


def read_control(spark: SparkSession, root: str, initial: DataFrame | None = None) -> DataFrame:
    """Latest version of the control table, or ``initial`` when none has been written."""
    v = versions(spark, root)
    if not v:
        if initial is None:
            raise FileNotFoundError(root)
        return initial.select(*schemas.CONTROL_COLUMNS)
    return spark.read.parquet(f"{root}/v={v[-1]}").select(*schemas.CONTROL_COLUMNS)


def write_control(spark: SparkSession, root: str, table: DataFrame) -> int:
    """Publish a new version of the control table and return its number.

    Numbers go on after every folder there is, also one that a stopped write left incomplete.
    """
    v = versions(spark, root, complete=False)
    nxt = (v[-1] + 1) if v else 0
    table.select(*schemas.CONTROL_COLUMNS).coalesce(1).write.mode("errorifexists").parquet(f"{root}/v={nxt}")
    return nxt


PLAN = "controller string, application string, datatype string, window_start long, window_end long, replay boolean"


def read_plan(spark: SparkSession, root: str) -> DataFrame:
    """The last window planned for each source beside the control table at ``root``.

    ``replay`` tells that the window replaces what the source has from its start on.
    """
    v = versions(spark, f"{root}_plan")
    return spark.read.schema(PLAN).parquet(f"{root}_plan/v={v[-1]}") if v else spark.createDataFrame([], PLAN)


def write_plan(spark: SparkSession, root: str, windows: DataFrame) -> None:
    """Store windows of sources, each in place of its last one, before anything is loaded."""
    keys = ["controller", "application", "datatype"]
    columns = [*keys, "window_start", "window_end", "replay"]
    v = versions(spark, f"{root}_plan", complete=False)
    others = read_plan(spark, root).join(windows, keys, "left_anti")
    (others.select(*columns).unionByName(windows.select(*columns)).coalesce(1).write.mode("errorifexists")
     .parquet(f"{root}_plan/v={v[-1] + 1 if v else 0}"))


def control_unchanged(a: DataFrame, b: DataFrame) -> bool:
    """True if two control tables hold the same rows."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def update_matching(checkpoints: DataFrame, controller: str, application: str, datatype: str,
                    ts: int) -> tuple[DataFrame, bool]:
    """Set one existing checkpoint (keys compared ignoring case) to ``ts``; never insert."""
    hit = ((F.lower("controller") == controller.lower()) & (F.lower("application") == application.lower()) &
           (F.lower("datatype") == datatype.lower()))
    matched = not checkpoints.where(hit).isEmpty()
    updated = checkpoints.withColumn("lastruntimestamp",
                                     F.when(hit, F.lit(ts).cast("long")).otherwise(F.col("lastruntimestamp")))
    return updated, matched
