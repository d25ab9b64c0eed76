import pytest
from pyspark.sql import functions as F

from clickscope.plans import tracking as T
from tests.oracle import assert_matches, duck_connection


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck_connection(sf_dir)


@pytest.mark.parametrize(
    "job,sql",
    [
        (T.daily_pv_uv_job, T.DAILY_PV_UV_SQL),
        (T.daily_pv_job, T.DAILY_PV_SQL),
        (T.daily_uv_job, T.DAILY_UV_SQL),
        (T.daily_visitor_pairs_job, T.DAILY_VISITOR_PAIRS_SQL),
        (T.weekly_pv_uv_job, T.WEEKLY_PV_UV_SQL),
        (T.track_log_first_rows_job, T.TRACK_LOG_FIRST_ROWS_SQL),
    ],
)
def test_reports_match_reference_sql(spark, sf_dir, con, job, sql):
    assert_matches(job(spark, sf_dir), con, sql)


def test_odd_tables_match(spark, odd_dir):
    assert_matches(T.daily_pv_uv_job(spark, odd_dir), duck_connection(odd_dir), T.DAILY_PV_UV_SQL)


# Made-up tracking lines for the edge cases below.
def _line(day_time, guid="g1", url="http://a/", short=False):
    fields = [""] * 25
    fields[0], fields[1], fields[5], fields[17] = "1", url, guid, day_time
    if short:
        fields = fields[:18]
    return "\t".join(fields)


def test_edge_rows(spark):
    lines = [
        _line("2026-03-01 10:00:00"),
        _line("2026-03-01 10:00:00"),  # repeated line counts twice
        _line("2026-03-01 11:00:00", guid=""),  # empty guid is a visitor
        _line("2026-03-01 12:00:00", url=""),  # empty url counts
        _line("2026-03-02 00:00:00.0", guid="G1", short=True),  # case differs
        _line("2026-03"),  # time too short
        "\t".join(["x"] * 17),  # too few fields
        "\t".join(["x"] * 17) + "\t\t\t",  # trailing empties do not count
        "",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.day: (r.pv, r.uv) for r in T.daily_pv_uv(T.parse_visits(df)).collect()}
    assert got == {"2026-03-01": (4, 2), "2026-03-02": (1, 1)}


def test_approx_within_five_percent(spark, sf_dir):
    exact = {r.day: r.uv for r in T.daily_uv_job(spark, sf_dir).collect()}
    approx = {r.day: (r.pv, r.uv_approx) for r in T.daily_uv_approx_job(spark, sf_dir).collect()}
    assert set(exact) == set(approx)
    for day, uv in exact.items():
        assert abs(approx[day][1] - uv) <= 0.05 * uv


def test_empty_guid_counts_in_sketches(spark):
    visits = spark.createDataFrame([("2026-03-01", "u", "")], "day string, url string, guid string")
    assert T.daily_uv_approx(visits).first().uv_approx == 1


def test_ingest_round_trip(spark, sf_dir):
    table = T.track_log_ingest_job(spark, sf_dir)
    visits = T.visits_from(spark, sf_dir)
    assert table.count() == visits.count()
    by_day = table.groupBy("day").count()
    assert by_day.join(T.daily_pv(visits), "day").where(F.col("count") != F.col("pv")).count() == 0


def test_first_rows_are_ordered(spark, sf_dir):
    rows = T.track_log_first_rows_job(spark, sf_dir).collect()
    assert len(rows) == 10
    ids = [r.id for r in rows]
    assert ids == sorted(ids)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_reference_sql(spark, data_root, scale, tmp_path):
    data_dir = f"{data_root}/{scale}"
    table = T.track_log_ingest_job(spark, data_dir, str(tmp_path / "visits"))
    assert_matches(table, duck_connection(data_dir), T.TRACK_LOG_INGEST_SQL)
    lines = spark.read.parquet(f"{data_dir}/track_log.parquet").count()
    rejected = spark.read.text(str(tmp_path / "visits-rejected"), lineSep="\n")
    assert table.count() + rejected.count() == lines


def test_weekly_visitors_from_daily_sketches(spark, sf_dir):
    sketches = T.daily_uv_sketches(T.visits_from(spark, sf_dir))
    approx = {r.week_start: (r.pv, r.uv_approx) for r in T.weekly_uv_from_sketches(sketches).collect()}
    exact = {r.week_start: (r.pv, r.uv) for r in T.weekly_pv_uv_job(spark, sf_dir).collect()}
    assert set(approx) == set(exact)
    for week, (pv, uv) in exact.items():
        assert approx[week][0] == pv
        assert abs(approx[week][1] - uv) <= 0.05 * uv
