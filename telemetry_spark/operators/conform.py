"""Make exported rows loadable into a target: widths, not-null rules, dialect types, layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_spark import schemas


def fit_to_size(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Cut strings longer than their column width (in characters) and flag rows that were cut.

    Null stays null; padding and newlines count as characters.
    """
    cut = [F.coalesce(F.length(c) > w, F.lit(False)) for c, w in widths.items() if c in df.columns]
    flagged = F.lit(False)
    for c in cut:
        flagged = flagged | c
    cols = [F.substring(F.col(c), 1, widths[c]).alias(c) if c in widths else F.col(c) for c in df.columns]
    return df.select(*cols, flagged.alias("truncated"))


def reject_reasons(not_null: list[str], widths: dict[str, int], order: tuple[str, ...]) -> Column:
    """Array of broken rules: every ``null:COLUMN`` then every ``width:COLUMN``, in column order."""
    nulls = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in order if c in not_null]
    wide = [F.when(F.length(F.col(c)) > widths[c], F.lit(f"width:{c}")) for c in order if c in widths]
    return F.array_compact(F.array(*nulls, *wide))


def event_reject_reasons() -> Column:
    not_null = [c for c in schemas.EVENT_COLUMNS if c not in schemas.EVENT_NULLABLE]
    return reject_reasons(not_null, schemas.EVENT_WIDTHS, schemas.EVENT_COLUMNS)


def quarantine_rejects(rows: DataFrame, reasons: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into (loadable, rejected); rejected rows carry ``reasons``."""
    tagged = rows.withColumn("reasons", reasons)
    return (tagged.where(F.size("reasons") == 0).drop("reasons"),
            tagged.where(F.size("reasons") > 0))


def conform_oracle(df: DataFrame) -> DataFrame:
    """Oracle loadable rows: booleans as 0/1 (moved last, as NUMBER(1)), timestamps cut to whole seconds."""
    bools = [f.name for f in df.schema.fields if f.dataType.typeName() == "boolean"]
    cols = []
    for f in df.schema.fields:
        if f.name in bools:
            continue
        if f.dataType.typeName() == "timestamp":
            cols.append(F.date_trunc("second", F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    cols += [F.col(b).cast("int").alias(b) for b in bools]
    return df.select(*cols)


def conform_table(df: DataFrame, dialect: str) -> DataFrame:
    """Dialect types: booleans become 0/1 except in PostgreSQL; Oracle and SQL Server
    timestamps are kept at whole seconds."""
    d = dialect.lower()
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "boolean" and d != "postgresql":
            c = c.cast("int")
        elif f.dataType.typeName() == "timestamp" and d in ("oracle", "sqlserver"):
            c = F.date_trunc("second", c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def legacy_csv_line(df: DataFrame, columns: tuple[str, ...], date_col: str) -> Column:
    """One line of the legacy comma-space layout.

    Strings are double-quoted without escaping, numbers are decimal text,
    null is an empty field, and the timestamp column is quoted in
    ``EEE MMM dd HH:mm:ss UTC yyyy`` form.
    """
    types = dict(df.dtypes)
    parts = []
    for c in columns:
        col = F.col(c)
        if c == date_col:
            text = F.concat(F.lit('"'), F.date_format(col, "EEE MMM dd HH:mm:ss 'UTC' yyyy"), F.lit('"'))
        elif types[c] == "string":
            text = F.concat(F.lit('"'), col, F.lit('"'))
        else:
            text = col.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(", ", *parts)


def schema_drift(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Class each expected column against the actual catalogs of many tables.

    Both inputs have (table_name, column_name, data_type, width, nullable).
    Outcomes: ok, missing (add it), wrong_type and wrong_nullability (report,
    never change), wrong_size (widen when narrower), and extra (kept).
    """
    key = ["table_name", "_col"]
    e = expected.select("table_name", F.lower("column_name").alias("_col"), F.col("column_name").alias("column_name"),
                        F.col("data_type").alias("expected_type"), F.col("width").alias("expected_width"),
                        F.col("nullable").alias("expected_nullable"))
    a = actual.select("table_name", F.lower("column_name").alias("_col"), F.col("column_name").alias("_actual_name"),
                      F.col("data_type").alias("actual_type"), F.col("width").alias("actual_width"),
                      F.col("nullable").alias("actual_nullable"))
    j = e.join(a, on=key, how="full_outer")
    status = (F.when(F.col("expected_type").isNull(), F.lit("extra"))
              .when(F.col("actual_type").isNull(), F.lit("missing"))
              .when(F.lower("expected_type") != F.lower("actual_type"), F.lit("wrong_type"))
              .when(F.coalesce(F.col("expected_width"), F.lit(0)) > F.coalesce(F.col("actual_width"), F.lit(0)),
                    F.lit("wrong_size"))
              .when(F.col("expected_nullable") != F.col("actual_nullable"), F.lit("wrong_nullability"))
              .otherwise(F.lit("ok")))
    action = (F.when(status == "missing", F.lit("add column")).when(status == "wrong_size", F.lit("widen column"))
              .when(status.isin("wrong_type", "wrong_nullability"), F.lit("report")).otherwise(F.lit("none")))
    return j.select("table_name", F.coalesce("column_name", "_actual_name").alias("column_name"),
                    "expected_type", "actual_type", "expected_width", "actual_width", "expected_nullable",
                    "actual_nullable", status.alias("status"), action.alias("action"))
