"""Runnable jobs.  Each job takes a SparkSession and the folder holding the
captured telemetry tables, and returns its result as a DataFrame.

Jobs that load or maintain tables write under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote.
"""
