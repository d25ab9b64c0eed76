import datetime

import pytest

from clickscope.plans import visitors as V
from tests.oracle import assert_matches, duck_connection


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (V.visit_sessions_job, V.VISIT_SESSIONS_SQL),
        (V.visitor_retention_job, V.VISITOR_RETENTION_SQL),
        (V.visitor_identities_job, V.VISITOR_IDENTITIES_SQL),
    ],
)
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_matches(job(spark, data_dir), duck_connection(data_dir), sql)


def test_visits_across_hours(spark):
    # Made-up views: exactly the gap apart, just over it, and at one moment.
    start = datetime.datetime(2026, 3, 1, 9, 50)
    at = lambda minutes, seconds=0: start + datetime.timedelta(minutes=minutes, seconds=seconds)
    rows = [("g", at(0), "b"), ("g", at(0), "a"), ("g", at(30), "c"), ("g", at(60, 1), ""), ("h", at(5), "x")]
    views = spark.createDataFrame(rows, "guid string, time timestamp, url string")
    got = sorted(tuple(r) for r in V.visit_sessions(views).collect())
    assert got == [("g", at(0), at(30), 3, "a", "c"), ("g", at(60, 1), at(60, 1), 1, "", ""), ("h", at(5), at(5), 1, "x", "x")]
