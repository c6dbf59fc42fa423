from conftest import assert_same, duck

from telemetry_spark.plans import loads


def test_first_window_stats_matches_sql(spark, sf_dir):
    assert_same(loads.first_window_stats(spark, sf_dir), duck(sf_dir), loads.FIRST_WINDOW_STATS_SQL)


def test_first_window_stats_small_and_odd(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(loads.first_window_stats(spark, d), duck(d), loads.FIRST_WINDOW_STATS_SQL)
