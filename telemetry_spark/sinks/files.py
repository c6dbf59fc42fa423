"""CSV tables and search tables as plain files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def csv_folder_name(table: str) -> str:
    """Folder of a CSV table: runs of '.', '/', blanks or '_' become one '_' (as the column expression does)."""
    return re.sub(r"[./\s_]+", "_", table)


def write_csv(df: DataFrame, root: str, table: str) -> str:
    """Append rows to the table's CSV folder: header in every file, quoted and escaped, UTF-8,
    blanks kept.

    Null is written as an unquoted empty field and the empty string as
    ``""``, so the two read back apart.
    """
    path = f"{root.rstrip('/')}/{csv_folder_name(table)}"
    (df.write.mode("append").option("header", True).option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV table written by :func:`write_csv` with its schema (multi-line values allowed)."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
            .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            # Only an unquoted empty field is null; a quoted empty field is the empty string.
            .option("nullValue", "\u0000").option("emptyValue", "")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


# Column types whose every value also fits the wider type.
WIDER = {("int", "bigint"), ("smallint", "int"), ("smallint", "bigint"), ("float", "double"), ("int", "double")}


def append_evolving(spark: SparkSession, batch: DataFrame, path: str) -> tuple[DataFrame, list[str]]:
    """Append ``batch`` to the parquet table at ``path``, evolving its schema additively.

    Columns missing from the table are added (old rows read them as null);
    columns the batch lacks are kept and filled with null.  If a column's
    values may not fit the table's type, nothing is appended and the table
    stays as it is, so no value is altered or lost.  Returns the table as read
    back (table columns first, then new ones) and the conflicts found.
    """
    existing = (spark.read.option("mergeSchema", "true").parquet(path).schema if path_exists(spark, path)
                else T.StructType([]))
    types = {f.name: f.dataType.simpleString() for f in batch.schema.fields}
    conflicts = []
    for f in existing.fields:
        own, table = types.get(f.name, f.dataType.simpleString()), f.dataType.simpleString()
        if own != table and (own, table) not in WIDER:
            conflicts.append(f"{f.name}: table {table}, batch {own}")
    new = [c for c in batch.columns if c not in existing.names]
    if conflicts:
        return spark.read.option("mergeSchema", "true").parquet(path).select(*existing.names), conflicts
    cols = [(F.col(f.name) if f.name in types else F.lit(None)).cast(f.dataType).alias(f.name) for f in existing.fields]
    batch.select(*cols, *new).write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path).select(*existing.names, *new), []
