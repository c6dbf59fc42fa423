"""Approximate reports checked against exact answers computed with DuckDB."""

from conftest import duck

from telemetry_spark.plans import reports
from telemetry_spark.plans.sql_fragments import METRIC_OCCURRENCES, TRANSACTIONS

EXACT_DISTINCT = f"""WITH {METRIC_OCCURRENCES}
SELECT controller, application, count(DISTINCT metricid) AS s, count(DISTINCT metricpath) AS p FROM m_flat GROUP BY ALL"""


def test_distinct_series_estimate_within_five_percent(spark, sf_dir):
    want = {(r[0], r[1]): (r[2], r[3]) for r in duck(sf_dir).execute(EXACT_DISTINCT).fetchall()}
    got = {(r["controller"], r["application"]): (r["series_estimate"], r["paths_estimate"])
           for r in reports.distinct_series_estimate(spark, sf_dir).collect()}
    assert set(got) == set(want)
    for k, (s, p) in want.items():
        assert abs(got[k][0] - s) <= 0.05 * s and abs(got[k][1] - p) <= 0.05 * p


def test_response_time_quantiles_rank_within_one_percent(spark, sf_dir):
    con = duck(sf_dir)
    values = {}
    for app, name, rt in con.execute(f"WITH {TRANSACTIONS} SELECT application, transactionName, responseTime FROM tx").fetchall():
        values.setdefault((app, name), []).append(rt)
    got = reports.response_time_quantiles(spark, sf_dir).collect()
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[(r["application"], r["transactionName"])])
        n = len(vs)
        assert r["calls"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            assert v in vs
            exact = -(-q * n // 1)
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            assert min(abs(lo - exact), abs(hi - exact)) <= max(1, 0.01 * n) or lo <= exact <= hi
