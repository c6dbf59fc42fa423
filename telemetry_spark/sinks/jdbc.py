"""Append exported tables to relational databases over JDBC.

Spark's JDBC writer creates a missing table and appends in batches; the
column types below give text columns the widths of the exported table layouts.  Rows should pass :func:`telemetry_spark.operators.conform.conform_table`
for the dialect first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_WIDTH = 120


def column_types(df: DataFrame, widths: dict[str, int] | None = None) -> str:
    """``createTableColumnTypes`` text: the width of each text column.

    The option takes Spark SQL types, which Spark's dialect for the database
    translates; all other columns get the dialect's own type, so numbers keep
    their fraction.
    """
    return ", ".join(f"`{f.name}` VARCHAR({(widths or {}).get(f.name, DEFAULT_WIDTH)})"
                     for f in df.schema.fields if f.dataType.typeName() == "string")


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               widths: dict[str, int] | None = None, batch_size: int = 1000, partitions: int = 8) -> None:
    """Create ``table`` if absent and append ``df``.

    ``partitions`` bounds the concurrent connections, to protect the target.
    """
    (df.repartition(partitions).write.mode("append")
     .option("createTableColumnTypes", column_types(df, widths))
     .option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))
