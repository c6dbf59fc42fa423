"""Metric path catalogs: files listing the metric paths to fetch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_metric_catalog(spark: SparkSession, path: str, groups: Sequence[str] | None = None,
                        grouped: bool = True) -> DataFrame:
    """Read a path catalog: a CSV with header ``group,path``, or (``grouped=False``) one path per line.

    Only paths of the listed groups are kept (exact, case-sensitive); no
    groups means all.  Repeated lines stay repeated; text is unchanged.
    """
    if grouped:
        df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .schema("group string, path string").csv(path)
              .select(F.col("group").alias("path_group"), "path"))
    else:
        df = spark.read.text(path).select(F.lit(None).cast("string").alias("path_group"),
                                          F.col("value").alias("path"))
    if groups:
        df = df.where(F.col("path_group").isin(list(groups)))
    return df
