"""Reading the captured telemetry tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Column selection and filters applied afterwards are pushed into the
    parquet scan by Catalyst, so callers never need to prune by hand.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a thin scan across the cluster before CPU-heavy decoding.

    Captured payload tables are few rows of large JSON bodies.  When the scan
    yields fewer partitions than the cluster has task slots, the decode would
    run on a handful of cores; then the rows are redistributed.  Large inputs
    already arrive in many splits and are left untouched (no extra shuffle).
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
