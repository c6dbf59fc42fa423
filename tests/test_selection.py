import pytest
from conftest import assert_same, data_root, duck

from telemetry_spark.plans import selection

CASES = [
    (selection.route_tables, selection.ROUTE_TABLES_SQL),
    (selection.filter_events, selection.FILTER_EVENTS_SQL),
    (selection.union_applications, selection.UNION_APPLICATIONS_SQL),
    (selection.attach_application_ids, selection.ATTACH_APPLICATION_IDS_SQL),
    (selection.resolve_applications, selection.RESOLVE_APPLICATIONS_SQL),
    (selection.select_baselines, selection.SELECT_BASELINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_selection_job_matches_sql(spark, job, sql, scale):
    d = str(data_root() / scale)
    assert_same(job(spark, d), duck(d), sql)
