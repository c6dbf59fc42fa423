"""Settings shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from telemetry_spark.operators.flatten import latest_events, latest_metric_points
from telemetry_spark.session import ensure_utc
from telemetry_spark.sources.tables import read_table, spread

# Load time the jobs are pinned to, 2026-11-01T00:00Z, so that reruns of a
# report over the same captures give the same answer.
AS_OF_MS = 1_793_491_200_000
# Cutoff used by the retention and purge jobs, 2026-10-18T00:00Z.
CUTOFF_MS = 1_792_022_400_000

CONTROL_SCHEMA = T.StructType([T.StructField("controller", T.StringType()),
                               T.StructField("application", T.StringType()),
                               T.StructField("datatype", T.StringType()),
                               T.StructField("lastruntimestamp", T.LongType())])


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


def no_checkpoints(spark: SparkSession) -> DataFrame:
    """An empty control table, for a first deployment."""
    return spark.createDataFrame([], CONTROL_SCHEMA)


PAYLOAD_TABLES = ("metric_payloads", "baseline_payloads", "event_payloads", "search_pages", "app_listings")


def captures(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A payload table, spread over the cluster for decoding when its scan is thin."""
    return spread(table(spark, data_dir, name))


def metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric table built from every capture: one row per point, latest fetch winning."""
    return latest_metric_points(captures(spark, data_dir, "metric_payloads"))


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events, one per (controller, application, id), latest fetch winning."""
    return latest_events(captures(spark, data_dir, "event_payloads"))
