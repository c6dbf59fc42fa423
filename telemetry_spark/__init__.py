"""Spark-native loading and analysis of application-monitoring telemetry.

Captured REST payloads (metric series, baselines, events, analytics search
pages) are decoded into flat tables, selected by export rules, loaded
incrementally with checkpoints, and summarised with rollups, baselines and
reports.  Every function takes and returns DataFrames; only sinks and the
jobs in :mod:`telemetry_spark.plans` write anything.
"""

__all__ = ["session", "schemas"]
