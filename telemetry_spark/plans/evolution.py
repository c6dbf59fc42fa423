"""Loads into tables with rules: columns are widened and added first, and rows that break a rule wait in a queue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_spark import schemas
from telemetry_spark.operators.conform import fit_to_size, reject_reasons
from telemetry_spark.operators.flatten import EVENT_KEY, flatten_events
from telemetry_spark.plans.common import distinct_events
from telemetry_spark.plans.sql_fragments import EVENT_ROWS
from telemetry_spark.session import new_work_dir
from telemetry_spark.sinks.tables import Field, TableStore, declared


def _broken_rules(fields: list[Field]):
    """The NOT NULL and width rules of a table that a row breaks."""
    return reject_reasons([f.name for f in fields if not f.nullable], {f.name: f.width for f in fields if f.width is not None},
                          tuple(f.name for f in fields))


def queue_of(name: str) -> str:
    """The table of rows that ``name`` refused, each with its ``state`` and ``reasons``."""
    return f"{name}__rejects"


def append_checked(store: TableStore, name: str, rows: DataFrame, fields: list[Field], partition_by: Sequence[str],
                   cut: Sequence[str] = ()) -> list[str]:
    """Append ``rows`` to a table after adding and widening its columns to ``fields``; returns the conflicts.

    Texts in the columns ``cut`` are cut to the table's width.  Rows that break
    another rule of the table join its reject queue with the reasons.
    """
    conflicts = store.evolve(name, fields)
    rules = store.tables()[name].fields
    widths = {f.name: f.width for f in rules if f.name in cut and f.width is not None}
    fitted = fit_to_size(rows, widths).drop("truncated").withColumn("reasons", _broken_rules(rules))
    fitted = fitted.withColumn("target_table", F.when(F.size("reasons") == 0, name).otherwise(queue_of(name))).checkpoint()
    refused = fitted.where(F.size("reasons") > 0).withColumn("state", F.lit("rejected"))
    store.put(fitted.where(F.size("reasons") == 0).drop("reasons"), partition_by, fields, append=True)
    store.put(refused, partition_by, declared(refused), append=True)
    return conflicts


def replay_queue(store: TableStore, name: str, key: Sequence[str], partition_by: Sequence[str]) -> None:
    """Load the queued rows that the table's rules now allow, once, and write down what the others still break.

    Rows whose key the table has already are not added again, so a replay may stop and be repeated.
    """
    fields = store.tables()[name].fields
    queue = store.read([queue_of(name)]).withColumn("reasons", _broken_rules(fields))
    queue = queue.withColumn("state", F.when(F.size("reasons") == 0, "loaded").otherwise("rejected")).checkpoint()
    fit = queue.where("state = 'loaded'").join(store.read([name]).select(*key), list(key), "left_anti")
    store.put(fit.select(*(f.name for f in fields)).withColumn("target_table", F.lit(name)), partition_by, fields, append=True)
    store.put(queue, partition_by, whole=True)


def replay_rejects(spark: SparkSession, data_dir: str, widened: dict[str, int] | None = None) -> DataFrame:
    """Load all events, widen the event table's columns (by default ``summary`` to 235), and replay the rejected ones.

    One row for each event that the first load rejected, with its state, the
    rules it still breaks, and the number of its rows in the event table.
    """
    store, by = TableStore(spark, new_work_dir(spark, "replay_rejects")), ["day"]
    rows = flatten_events(distinct_events(spark, data_dir)).withColumn("day", F.to_date("eventtimestamp"))
    required = [c for c in schemas.EVENT_COLUMNS if c not in schemas.EVENT_NULLABLE]
    append_checked(store, "event", rows, declared(rows, schemas.EVENT_WIDTHS, required), by)
    store.evolve("event", [Field(name, "string", width) for name, width in (widened or {"summary": 235}).items()])
    replay_queue(store, "event", EVENT_KEY, by)
    stored = store.read(["event"]).groupBy(*EVENT_KEY).agg(F.count("*").alias("table_rows"))
    return store.read([queue_of("event")]).join(stored, list(EVENT_KEY), "left").select(
        *EVENT_KEY, "state", "reasons", F.coalesce("table_rows", F.lit(0)).alias("table_rows"))


_BROKEN = ", ".join(
    [f"CASE WHEN {c} IS NULL THEN 'null:{c}' END" for c in schemas.EVENT_COLUMNS if c not in schemas.EVENT_NULLABLE]
    + [f"CASE WHEN length({c}) > {{{c}}} THEN 'width:{c}' END" for c in schemas.EVENT_COLUMNS if c in schemas.EVENT_WIDTHS])

REPLAY_REJECTS_SQL = f"""WITH {EVENT_ROWS},
r AS (SELECT controller, application, id, list_filter([{_BROKEN.format(**schemas.EVENT_WIDTHS)}], lambda x: x IS NOT NULL) AS first,
             list_filter([{_BROKEN.format(**schemas.EVENT_WIDTHS | {"summary": 235})}], lambda x: x IS NOT NULL) AS reasons FROM event)
SELECT controller, application, id, CASE WHEN len(reasons) = 0 THEN 'loaded' ELSE 'rejected' END AS state, reasons,
       (len(reasons) = 0)::BIGINT AS table_rows FROM r WHERE len(first) > 0"""
