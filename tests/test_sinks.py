"""Sinks: JDBC column types, CSV round trips with awkward text, evolving appends."""

from __future__ import annotations

import datetime

from telemetry_spark.sinks import files, jdbc


def test_jdbc_column_types(spark):
    df = spark.createDataFrame([("a", 1, 1.5, True, datetime.datetime(2026, 1, 1))],
                               "controller string, metricid long, standarddeviation double, userange boolean, "
                               "starttimestamp timestamp")
    assert jdbc.column_types(df, {"controller": 50}) == "`controller` VARCHAR(50)"


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    rows = [("plain", 1), ('quote " inside', 2), ("comma, inside", 3), ("line\nbreak", 4), ("", 5), (None, 6),
            ("Réservations — 東京", 7), ("  padded  ", 8)]
    df = spark.createDataFrame(rows, "application string, n long")
    path = files.write_csv(df, str(tmp_path), "my.table/name")
    assert path.endswith("/my_table_name")
    back = files.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    files.write_csv(df, str(tmp_path), "my.table/name")
    assert files.read_csv(spark, path, df.schema).count() == 2 * len(rows)


def test_append_evolving_adds_and_keeps_columns(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "x", 10)], "a long, b string, c long").write.parquet(path)
    out, conflicts = files.append_evolving(spark, spark.createDataFrame([(2, 3, "new")], "a int, c long, d string"), path)
    assert out.columns == ["a", "b", "c", "d"] and not conflicts
    stored = sorted([(1, "x", 10, None), (2, None, 3, "new")], key=repr)
    assert sorted(map(tuple, out.collect()), key=repr) == stored
    out, conflicts = files.append_evolving(spark, spark.createDataFrame([(3, 3.5)], "a long, c double"), path)
    assert conflicts == ["c: table bigint, batch double"]
    assert sorted(map(tuple, out.collect()), key=repr) == stored


def test_read_metric_catalog_both_layouts(spark, tmp_path):
    from telemetry_spark.sources.catalog import read_metric_catalog
    grouped = tmp_path / "grouped.csv"
    grouped.write_text('group,path\nshop,A|b|c\nshop,A|b|c\nShop,A|x\nbank,"B|q, r|s"\n', encoding="utf-8")
    got = [tuple(r) for r in read_metric_catalog(spark, str(grouped), ["shop", "bank"]).collect()]
    assert sorted(got) == sorted([("shop", "A|b|c"), ("shop", "A|b|c"), ("bank", "B|q, r|s")])
    assert read_metric_catalog(spark, str(grouped)).count() == 4
    plain = tmp_path / "plain.txt"
    plain.write_text("A|b|c\nA| padded |d\n", encoding="utf-8")
    got = [tuple(r) for r in read_metric_catalog(spark, str(plain), grouped=False).collect()]
    assert sorted(got) == [(None, "A| padded |d"), (None, "A|b|c")]


def test_conform_table_per_dialect(spark):
    from telemetry_spark.operators.conform import conform_table
    df = spark.createDataFrame([(True, datetime.datetime(2026, 1, 1, 12, 0, 0, 987000), "x")],
                               "flag boolean, ts timestamp, s string")
    pg = conform_table(df, "postgresql").collect()[0]
    assert pg["flag"] is True and pg["ts"].microsecond == 987000
    my = conform_table(df, "mysql").collect()[0]
    assert my["flag"] == 1 and my["ts"].microsecond == 987000
    ora = conform_table(df, "oracle").collect()[0]
    assert ora["flag"] == 1 and ora["ts"] == datetime.datetime(2026, 1, 1, 12, 0, 0)
