"""Exported tables of one folder, with a versioned manifest of their columns and live partitions.

Every write puts its files into a folder of its own.  It takes effect when a
new version of the manifest is published, so a write, a purge or a dropped
table is seen as a whole or not at all, and nothing is deleted or changed in
place: partitions that no manifest lists are simply not read.  One job at a
time may change a store; readers may go on meanwhile.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_spark.session import bounded_tasks
from telemetry_spark.sinks.control import versions

TABLE = "target_table"
MANIFEST = ("name string, fields array<struct<name: string, type: string, width: int, nullable: boolean>>, "
            "partitions map<string, array<string>>")
# Types whose values all fit the second one.
WIDER = {("int", "bigint"), ("smallint", "int"), ("smallint", "bigint"), ("float", "double"), ("int", "double")}


@dataclass(frozen=True)
class Field:
    """A column's declared rules; ``width`` counts the characters of a text."""
    name: str
    type: str
    width: int | None = None
    nullable: bool = True


@dataclass
class Table:
    fields: list[Field]
    # Each partition's path within a write, and the writes that hold rows of it.
    partitions: dict[str, list[str]] = field(default_factory=dict)


def declared(df: DataFrame, widths: dict[str, int] | None = None, required: Iterable[str] = ()) -> list[Field]:
    """The columns of ``df`` with their widths; those ``required`` are NOT NULL."""
    return [Field(f.name, f.dataType.simpleString(), (widths or {}).get(f.name), f.name not in set(required))
            for f in df.schema.fields if f.name != TABLE]


def evolved(own: list[Field], wanted: list[Field]) -> tuple[list[Field], list[str]]:
    """The fields after adding what is missing and widening what is narrow, and the conflicts that stay.

    A column's type and its NOT NULL rule never change; where the wanted ones
    are looser, that is a conflict.  An unlimited width is the widest.
    """
    asked, out, conflicts = {f.name: f for f in wanted}, [], []
    for f in own:
        new = asked.get(f.name, f)
        if new.type != f.type and (new.type, f.type) not in WIDER:
            conflicts.append(f"{f.name}: table {f.type}, batch {new.type}")
        if new.nullable and not f.nullable:
            conflicts.append(f"{f.name}: table not null, batch nullable")
        width = None if f.width is None or new.width is None else max(f.width, new.width)
        out.append(replace(f, width=width))
    names = {f.name for f in own}
    return out + [replace(f, nullable=True) if own else f for f in wanted if f.name not in names], conflicts


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def tables(self) -> dict[str, Table]:
        """All tables as the latest manifest has them."""
        found = versions(self.spark, f"{self.root}/manifest")
        if not found:
            return {}
        rows = self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifest/v={found[-1]}").collect()
        return {r["name"]: Table([Field(*f) for f in r["fields"]], dict(r["partitions"])) for r in rows}

    def publish(self, tables: dict[str, Table]) -> None:
        found = versions(self.spark, f"{self.root}/manifest", complete=False)
        rows = [(name, [(f.name, f.type, f.width, f.nullable) for f in t.fields], t.partitions) for name, t in tables.items()]
        (self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("errorifexists")
         .parquet(f"{self.root}/manifest/v={found[-1] + 1 if found else 0}"))

    def _load(self, tables: dict[str, Table], places: Sequence[str]) -> DataFrame:
        types = {f.name: f.type for t in tables.values() for f in t.fields}
        schema = T.StructType([T.StructField(TABLE, T.StringType())]
                              + [T.StructField(n, T.DataType.fromDDL(kind)) for n, kind in types.items()])
        if not places:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/data")
                .parquet(*(f"{self.root}/data/{p}" for p in places)))

    def _chosen(self, names: Iterable[str] | None) -> dict[str, Table]:
        return {n: t for n, t in self.tables().items() if names is None or n in names}

    @staticmethod
    def _places(tables: dict[str, Table]) -> list[str]:
        return [f"{write}/{part}" for t in tables.values() for part, writes in t.partitions.items() for write in writes]

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """Rows of the named tables (of all), with ``target_table``; a column that a table lacks is null."""
        tables = self._chosen(names)
        columns = dict.fromkeys(f.name for t in tables.values() for f in t.fields)
        return self._load(tables, self._places(tables)).select(TABLE, *columns)

    def _written(self, rows: DataFrame, partition_by: Sequence[str]) -> tuple[str, list[str]]:
        """Write ``rows`` into a new folder; its name and the partitions that it holds."""
        write = f"write=w{uuid.uuid4().hex}"
        columns = [TABLE, *partition_by]
        # Rows are brought together by partition, so that each gets few files; adaptive execution splits large ones.
        with bounded_tasks(rows.sparkSession):
            rows.hint("rebalance", *columns).write.partitionBy(*columns).parquet(f"{self.root}/data/{write}")
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/data/{write}" + "/*=*" * len(columns))
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
        return write, [f.getPath().toUri().getPath().rpartition(f"{write}/")[2] for f in found]

    def put(self, rows: DataFrame, partition_by: Sequence[str], fields: list[Field] | None = None, append: bool = False,
            instead_of: Column | None = None, whole: bool = False) -> int:
        """Replace the partitions that ``rows`` have, or add to them with ``append``; returns their number.

        Tables and columns that are missing are created, and widths grow; call
        :func:`evolved` first where conflicts matter.  Stored rows that match
        ``instead_of`` go in the same step, and so does, with ``whole``, all else in the tables that ``rows`` have.
        """
        write, parts = self._written(rows, partition_by)
        tables = self.tables()
        if instead_of is not None:
            self._without(tables, instead_of, ())
        names = {part: unquote(part.split("/")[0].partition("=")[2]) for part in parts}
        for name in set(names.values()) if whole else ():
            tables[name] = Table(tables[name].fields if name in tables else [])
        for part, name in names.items():
            table = tables.setdefault(name, Table([]))
            table.fields, _ = evolved(table.fields, fields or declared(rows))
            table.partitions[part] = [*(table.partitions.get(part, []) if append else []), write]
        self.publish(tables)
        return len(parts)

    def _without(self, tables: dict[str, Table], doomed: Column, by: Sequence[str],
                 names: Iterable[str] | None = None) -> DataFrame:
        """Take the rows that match ``doomed`` out of ``tables``; deleted and kept rows per ``by``.

        One scan counts them in every partition.  Partitions left without rows
        drop out, and only those that keep a part of their rows are rewritten.
        """
        doomed = F.coalesce(doomed, F.lit(False))
        chosen = {n: t for n, t in tables.items() if names is None or n in names}
        places = self._places(chosen)
        if not places:
            stored = self._load(chosen, places).withColumn("_place", F.lit(""))
        else:
            stored = self._load(chosen, places).withColumn("_place", F.regexp_extract(
                F.col("_metadata.file_path"), "/(write=[^/]*/.*)/[^/]*$", 1))
        census = stored.groupBy("_place", *by).agg(
            F.count_if(doomed).alias("deleted"), F.count_if(~doomed).alias("kept")).checkpoint()
        # At most one row for each partition and write reaches the driver.
        hit = {unquote(r["_place"]): r["kept"] for r in census.groupBy("_place").agg(
            F.sum("deleted").alias("deleted"), F.sum("kept").alias("kept")).where("deleted > 0").collect()}
        for table in chosen.values():
            table.partitions = {part: left for part, writes in table.partitions.items()
                                if (left := [w for w in writes if f"{w}/{part}" not in hit])}
        mixed: dict[tuple, list[str]] = {}
        for place, kept in hit.items():
            if kept:
                mixed.setdefault(tuple(p.partition("=")[0] for p in place.split("/")[2:]), []).append(place)
        for partition_by, places in mixed.items():
            write, parts = self._written(self._load(chosen, places).where(~doomed).drop("write"), partition_by)
            for part in parts:
                table = chosen[unquote(part.split("/")[0].partition("=")[2])]
                table.partitions[part] = [*table.partitions.get(part, []), write]
        return census.groupBy(*by).agg(F.sum("deleted").alias("deleted"), F.sum("kept").alias("kept"))

    def delete(self, doomed: Column, by: Sequence[str] = (TABLE,), names: Iterable[str] | None = None) -> DataFrame:
        """Delete rows; returns how many were ``deleted`` and ``kept`` per ``by``.  Null predicates keep a row."""
        tables = self.tables()
        counts = self._without(tables, doomed, by, names)
        self.publish(tables)
        return counts

    def update(self, name: str, where: Column, assignments: dict[str, Column]) -> None:
        """Change columns of the rows that match ``where``; only partitions that hold such rows are rewritten."""
        table = self.tables()[name]
        fixed = {p.partition("=")[0] for part in table.partitions for p in part.split("/")} & set(assignments)
        if fixed:
            raise ValueError(f"rows are stored by {', '.join(sorted(fixed))}, which can't be changed")
        hit = F.coalesce(where, F.lit(False))
        changed = self.read([name]).where(hit).withColumns(assignments)
        parts = [p.partition("=")[0] for p in next(iter(table.partitions), "").split("/")[1:]]
        self.put(changed.checkpoint(), parts, table.fields, append=True, instead_of=hit & (F.col(TABLE) == name))

    def drop(self, *names: str) -> None:
        """Remove whole tables; names that are not there are ignored."""
        self.publish({n: t for n, t in self.tables().items() if n not in names})

    def drop_empty(self) -> list[str]:
        """Remove tables without rows and return their names."""
        empty = [n for n, t in self.tables().items() if not t.partitions]
        if empty:
            self.drop(*empty)
        return empty

    def evolve(self, name: str, fields: list[Field]) -> list[str]:
        """Add missing columns to a table and widen narrow ones; returns the conflicts, which stay as they are."""
        tables = self.tables()
        table = tables.setdefault(name, Table([]))
        table.fields, conflicts = evolved(table.fields, fields)
        self.publish(tables)
        return conflicts

    def columns(self) -> DataFrame:
        """The catalog of all tables: (table_name, column_name, data_type, width, nullable)."""
        rows = [(name, f.name, f.type, f.width, f.nullable) for name, t in self.tables().items() for f in t.fields]
        return self.spark.createDataFrame(rows, "table_name string, column_name string, data_type string, width int, nullable boolean")
