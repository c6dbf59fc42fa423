"""The store of exported tables: replaced partitions, purges, dropped tables and evolving columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from telemetry_spark import session
from telemetry_spark.sinks.tables import Field, TableStore, declared, evolved

ROWS = "target_table string, app string, day long, v long, s string"


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    rows = [("m", "a b/c", 1, 1, "x"), ("m", "a b/c", 1, 2, None), ("m", "ü:%", 2, 3, "y"), ("n", "z", 1, 4, "z")]
    store.put(spark.createDataFrame(rows, ROWS), ["app", "day"])
    return store


def values(store, *names):
    return sorted(r.v for r in store.read(names or None).collect())


def test_partitions_are_replaced_or_added_to(store, spark):
    assert values(store) == [1, 2, 3, 4] and values(store, "n") == [4] and values(store, "none") == []
    store.put(spark.createDataFrame([("m", "a b/c", 1, 9, "x")], ROWS), ["app", "day"])
    assert values(store) == [3, 4, 9]
    store.put(spark.createDataFrame([("m", "a b/c", 1, 8, "x")], ROWS), ["app", "day"], append=True)
    assert values(store) == [3, 4, 8, 9]
    assert {r.app for r in store.read().collect()} == {"a b/c", "ü:%", "z"}
    store.put(spark.createDataFrame([], ROWS), ["app", "day"])
    assert values(store) == [3, 4, 8, 9]


def test_emptied_partitions_and_tables_are_gone(store):
    counts = store.delete(F.col("v") != 2)
    assert sorted(map(tuple, counts.collect())) == [("m", 2, 1), ("n", 1, 0)]
    assert values(store) == [2]
    tables = store.tables()
    assert [len(t.partitions) for t in (tables["m"], tables["n"])] == [1, 0]
    assert store.drop_empty() == ["n"] and set(store.tables()) == {"m"}
    store.delete(F.col("s") == "x")  # null: the row stays
    assert values(store) == [2]
    store.drop("m", "other")
    assert store.tables() == {} and store.read().count() == 0
    assert store.delete(F.lit(True)).count() == 0


def test_untouched_partitions_are_not_rewritten(store):
    before = store.tables()["m"].partitions
    store.delete(F.col("v") == 1)
    after = store.tables()["m"].partitions
    assert [p for p in after if after[p] == before[p]] == [p for p in before if "day=2" in p]


def test_update_changes_matching_rows_only(store):
    store.update("m", F.col("v") >= 2, {"s": F.concat(F.lit("new"), F.col("v"))})
    assert {r.v: r.s for r in store.read().collect()} == {1: "x", 2: "new2", 3: "new3", 4: "z"}
    with pytest.raises(ValueError):
        store.update("m", F.lit(True), {"app": F.lit("q")})


def test_rows_are_replaced_in_one_step(store, spark):
    versions = len(list(store.tables()))
    store.put(spark.createDataFrame([("m", "a b/c", 5, 7, "x")], ROWS), ["app", "day"], instead_of=F.col("v") <= 2)
    assert values(store) == [3, 4, 7] and versions == 2


def test_columns_are_added_and_widened_but_rules_stay(store, spark):
    own = [Field("a", "string", 60, False), Field("b", "bigint"), Field("c", "string", 5)]
    new, conflicts = evolved(own, [Field("a", "string", 120), Field("b", "double"), Field("c", "string", 3), Field("d", "int", None, False)])
    assert new == [Field("a", "string", 120, False), Field("b", "bigint"), Field("c", "string", 5), Field("d", "int")]
    assert conflicts == ["a: table not null, batch nullable", "b: table bigint, batch double"]
    more = spark.createDataFrame([("m", "z", 9, 5, "q", 1.5)], ROWS + ", extra double")
    assert store.evolve("m", declared(more, {"s": 10})) == []
    store.put(more, ["app", "day"])
    assert {r.v: r.extra for r in store.read(["m"]).collect()} == {1: None, 2: None, 3: None, 5: 1.5}
    assert ("m", "extra", "double", None, True) in set(map(tuple, store.columns().collect()))


def test_writes_bound_what_a_task_sorts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_BYTES", dict.fromkeys(session.TASK_BYTES, 200_000))
    before = {key: spark.conf.get(key) for key in session.TASK_BYTES}
    # Text without repeats, so that the rows of the one partition take over a megabyte.
    rows = spark.range(50_000).selectExpr("'t' AS target_table", "1 AS day", "id", "sha2(string(id), 256) AS text")
    TableStore(spark, str(tmp_path)).put(rows, ["day"])
    stored = TableStore(spark, str(tmp_path)).read()
    assert stored.count() == 50_000 and len(stored.inputFiles()) > 1
    assert {key: spark.conf.get(key) for key in session.TASK_BYTES} == before
    smallest = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(smallest, "64k")
    try:
        with session.bounded_tasks(spark):
            assert spark.conf.get(smallest) in ("65536", "65536b")
        assert spark.conf.get(smallest) in ("64k", "65536b")
    finally:
        spark.conf.set(smallest, before[smallest])
