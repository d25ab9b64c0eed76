import pytest
from pyspark.sql import functions as F

from clickscope.plans import access_log as A
from clickscope.plans import geo
from tests.oracle import assert_matches, duck_connection


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck_connection(sf_dir)


@pytest.mark.parametrize(
    "job,sql",
    [
        (A.access_log_ingest_job, A.ACCESS_LOG_INGEST_SQL),
        (A.access_rejected_lines_job, A.ACCESS_REJECTED_LINES_SQL),
        (A.access_valid_line_count_job, A.ACCESS_VALID_LINE_COUNT_SQL),
        (A.access_content_size_stats_job, A.ACCESS_CONTENT_SIZE_STATS_SQL),
        (A.access_status_counts_job, A.ACCESS_STATUS_COUNTS_SQL),
        (A.access_frequent_clients_job, A.ACCESS_FREQUENT_CLIENTS_SQL),
        (A.access_top_endpoints_job, A.ACCESS_TOP_ENDPOINTS_SQL),
        (A.access_daily_status_counts_job, A.ACCESS_DAILY_STATUS_COUNTS_SQL),
        (A.access_daily_unique_clients_job, A.ACCESS_DAILY_UNIQUE_CLIENTS_SQL),
        (A.access_requests_by_country_job, A.ACCESS_REQUESTS_BY_COUNTRY_SQL),
        (A.access_hourly_requests_job, A.ACCESS_HOURLY_REQUESTS_SQL),
        (A.access_log_report_job, A.ACCESS_LOG_REPORT_SQL),
        (geo.ip_city_ranges_job, geo.IP_CITY_RANGES_SQL),
    ],
)
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    assert_matches(job(spark, sf_dir), con, sql)


@pytest.mark.parametrize(
    "job,sql",
    [
        (A.access_status_counts_job, A.ACCESS_STATUS_COUNTS_SQL),
        (A.access_content_size_stats_job, A.ACCESS_CONTENT_SIZE_STATS_SQL),
        (A.access_requests_by_country_job, A.ACCESS_REQUESTS_BY_COUNTRY_SQL),
    ],
)
def test_odd_tables(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), duck_connection(odd_dir), sql)


# A made-up access-log line (documentation address range).
GOOD = '192.0.2.7 - - [03/Feb/2024:09:15:02 -0800] "GET /docs/a?x=1 HTTP/1.1" 200 512'


def test_edge_lines(spark):
    lines = [
        GOOD,
        GOOD + ' "http://ref/" "agent"',  # combined-format tail is ignored
        '192.0.2.7 - - [03/Feb/2024:09:15:02 -0800] "GET /a HTTP/1.1" 304 -',  # size '-'
        '192.0.2.8 - - [03/Feb/2024:09:15:02 -0800] "-" 408 0',  # request '-'
        " " + GOOD,  # leading space
        GOOD[:40],  # truncated
        "",
        "\x00\x01junk",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    valid = A.parse_access_log(df)
    assert valid.count() == 2
    assert A.rejected_access_lines(df).count() == 6
    row = valid.first()
    assert (row.ip_address, row.endpoint, row.response_code, row.content_size) == (
        "192.0.2.7", "/docs/a?x=1", 200, 512,
    )
    day = A.daily_status_counts(valid).first()
    assert (day.day, day.n) == ("2024-02-03", 2)


def test_empty_input_gives_nulls(spark):
    empty = spark.createDataFrame([], "line string")
    stats = A.content_size_stats(A.parse_access_log(empty)).first()
    assert tuple(stats) == (None, None, None, None)
    pct = A.content_size_percentiles(A.parse_access_log(empty)).first()
    assert tuple(pct) == (None, None, None)


def test_report_agrees_with_single_reports(spark, sf_dir):
    report = A.access_log_report_job(spark, sf_dir)
    sections = {}
    for r in report.collect():
        sections.setdefault(r.section, {})[r.key] = (r.n, r.value)
    status = {str(r.response_code): r.n for r in A.access_status_counts_job(spark, sf_dir).collect()}
    assert {k: v[0] for k, v in sections["status"].items()} == status
    top = [(r.endpoint, r.n) for r in A.access_top_endpoints_job(spark, sf_dir).collect()]
    assert sorted(top) == sorted((k, v[0]) for k, v in sections["top_endpoint"].items())
    freq = {r.ip_address: r.n for r in A.access_frequent_clients_job(spark, sf_dir).collect()}
    assert {k: v[0] for k, v in sections["frequent_client"].items()} == freq
    stats = A.access_content_size_stats_job(spark, sf_dir).first()
    assert sections["avg_size"][None] == (stats.avg_size_int, pytest.approx(stats.avg_size))
    assert sections["line_count"][None][0] == A.access_valid_line_count_job(spark, sf_dir).first().n


def test_ingest_partitions_every_line(spark, sf_dir, tmp_path):
    path = str(tmp_path / "ingest")
    lines = spark.read.parquet(f"{sf_dir}/access_log.parquet")
    A.ingest_access_lines(lines, path)
    assert A.ingested_requests(spark, path).count() + A.ingested_rejects(spark, path).count() == lines.count()


def test_approximate_reports_within_bounds(spark, sf_dir):
    logs = A.requests_from(spark, sf_dir)
    exact = logs.groupBy("endpoint").agg(F.count_distinct("ip_address").alias("c"))
    approx = A.endpoint_clients_approx(logs)
    worst = approx.join(exact, "endpoint").where(
        F.abs(F.col("clients_approx") - F.col("c"))
        > F.greatest(F.col("c") * 0.05, F.when(F.col("c") < 20, F.lit(1)).otherwise(0))
    )
    assert worst.count() == 0

    sizes = sorted(r.content_size for r in logs.select("content_size").collect())
    total = len(sizes)
    pct = A.content_size_percentiles(logs).first()
    for q, value in zip((0.5, 0.9, 0.99), pct):
        at_most = sum(1 for s in sizes if s <= value) / total
        below = sum(1 for s in sizes if s < value) / total
        assert at_most >= q - 0.01 and below <= q + 0.01

    heavy = {r.endpoint: r.n_approx for r in A.heavy_endpoints_approx(logs).collect()}
    counts = {r.endpoint: r["count"] for r in logs.groupBy("endpoint").count().collect()}
    for endpoint, n in counts.items():
        if n >= 0.01 * total:
            assert endpoint in heavy
        if n < 0.005 * total:
            assert endpoint not in heavy
    for endpoint, n in heavy.items():
        assert abs(n - counts[endpoint]) <= 0.001 * total


def test_geography_lookup_uses_no_nested_loop(spark, sf_dir):
    plan = A.access_requests_by_country_job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_threshold_and_rank_ties(spark):
    # Made-up lines: client .1 sends exactly 20 requests, client .2 sends 21;
    # endpoints /a../f tie at the fifth place.
    def line(host, endpoint):
        return f'{host} - - [03/Feb/2024:09:15:02 +0000] "GET {endpoint} HTTP/1.1" 200 1'

    lines = [line("10.0.0.1", "/a") for _ in range(20)] + [line("10.0.0.2", "/b") for _ in range(21)]
    lines += [line("10.0.0.3", e) for e in ("/c", "/d", "/e", "/f", "/g")]
    logs = A.parse_access_log(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert {r.ip_address for r in A.frequent_keys(logs, "ip_address", 20).collect()} == {"10.0.0.2"}
    inclusive = A.frequent_keys(logs, "ip_address", 20, inclusive=True).collect()
    assert {r.ip_address for r in inclusive} == {"10.0.0.1", "10.0.0.2"}
    top = [(r.endpoint, r.n) for r in A.top_k_by_count(logs, "endpoint", 5).collect()]
    assert top == [("/b", 21), ("/a", 20), ("/g", 1), ("/f", 1), ("/e", 1)]
    report = A.access_log_report(logs, 20, 5, inclusive=True)
    assert {r.key for r in report.where("section = 'frequent_client'").collect()} == {"10.0.0.1", "10.0.0.2"}
