import bisect
import datetime
from collections import Counter

import pytest

from clickscope.plans import beacons as B
from tests import beacon_reference as R


def _lines(spark, data_dir):
    return [r.line for r in spark.read.parquet(f"{data_dir}/beacon_log.parquet").collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, _lines(spark, data_dir)


def _maps(df):
    return Counter((r.line, tuple(sorted(r.params.items()))) for r in df.collect())


def test_strict_matches_statement(spark, table):
    data_dir, lines = table
    want = Counter((x, tuple(sorted(R.parse_strict(x).items()))) for x in lines)
    assert _maps(B.beacon_parse_strict_job(spark, data_dir)) == want


def test_lenient_matches_statement(spark, table):
    data_dir, lines = table
    want = Counter((x, tuple(sorted(R.parse_lenient(x).items()))) for x in lines)
    assert _maps(B.beacon_parse_lenient_job(spark, data_dir)) == want


# Made-up beacon lines covering each rule of the two dialects.
EDGE = [
    "10.0.0.1^A1700000000.123^A/log.gif?userId=7&en=e_pv&a=x%2By+z",
    "10.0.0.1^A1700000000.123^A/log.gif?userId=7&userId=8&ip=9.9.9.9",  # repeats, ip param
    "10.0.0.1^A1.001^A/log.gif?k=%zz&b=&c=null&d=%E4%BA%91&=x&novalue",  # stray %, blank, empty name
    "10.0.0.1^Aabc^A/log.gif?u=1",  # bad time
    "10.0.0.1^A1700000000^A/log.gif?s_time=5",  # whole seconds, s_time param
    "10.0.0.1^A1e3^A/log.gif?u=1",  # exponent is not plain decimal
    "10.0.0.1^A1700000000.5^A/log.gif",  # no query
    "10.0.0.1^A1700000000.5",  # two fields
    "10.0.0.1^A1700000000.5^A/log.gif?u=1^Aextra",  # fourth field
    "  10.0.0.1^A 1700000000.5 ^A/log.gif?u=1^A  ",  # padding, trailing separator
    "   ",
    "",
    "10.0.0.1^A1700000000.5^A/log.gif?v=a=b&w=%2526",  # '=' in a value, encoded '%'
]


def test_edge_lines(spark):
    df = spark.createDataFrame([(x,) for x in EDGE], "line string")
    got_s = {r.line: r.params for r in B.parsed_strict(df).collect()}
    got_l = {r.line: r.params for r in B.parsed_lenient(df).collect()}
    for line in EDGE:
        assert got_s[line] == R.parse_strict(line), line
        assert got_l[line] == R.parse_lenient(line), line
    assert got_s[EDGE[2]] == {"ip": "10.0.0.1", "s_time": "1001", "c": "null", "d": "云"}
    assert got_l[EDGE[2]]["k"] == "%zz" and got_l[EDGE[2]]["c"] == "无数据"
    assert got_l[EDGE[3]]["s_time"] is None
    reasons = {r.line: r.reason for r in B.rejected_strict(df).collect()}
    assert reasons == {
        EDGE[6]: "no_query", EDGE[7]: "fields", EDGE[8]: "fields", "   ": "blank", "": "blank",
    }


def test_rejected_lines(spark, table):
    data_dir, lines = table
    want = Counter()
    for x in lines:
        if R.is_blank(x):
            want[(x, "blank")] += 1
            continue
        fields = R.split_drop_trailing(R.java_trim(x), "^A")
        if len(fields) != 3:
            want[(x, "fields")] += 1
        elif "?" not in fields[2]:
            want[(x, "no_query")] += 1
    got = Counter((r.line, r.reason) for r in B.beacon_rejected_lines_job(spark, data_dir).collect())
    assert got == want


def test_server_times(spark, table):
    data_dir, lines = table
    want = {}
    for x in lines:
        parts = x.split("^A")
        if len(parts) >= 2:
            text = R.java_trim(parts[1])
            want[text] = R.seconds_to_millis(text)
    got = {r.time_text: r.epoch_ms for r in B.beacon_server_time_job(spark, data_dir).collect()}
    assert got == want


def test_derived_reports(spark, table):
    data_dir, lines = table
    strict = [R.parse_strict(x) for x in lines]
    lenient = [(x, R.parse_lenient(x)) for x in lines]

    kinds = Counter(m["en"] for m in strict if "en" in m)
    got = {r.en: (r.kind_id, r.n) for r in B.beacon_event_kinds_job(spark, data_dir).collect()}
    ids = {code: kid for code, kid, _ in B.EVENT_KINDS}
    assert got == {en: (ids.get(en), n) for en, n in kinds.items()}

    users = Counter(
        (x, m["userId"], None if m["s_time"] is None else int(m["s_time"]))
        for x, m in lenient if "userId" in m
    )
    got = Counter((r.line, r.user_id, r.s_time) for r in B.beacon_users_with_id_job(spark, data_dir).collect())
    assert got == users

    def month(ms):
        return datetime.datetime.fromtimestamp(int(ms) / 1000, datetime.timezone.utc).strftime("%Y%m")

    mau = {(month(m["s_time"]), m["userId"]) for _, m in lenient if "userId" in m and m["s_time"] is not None}
    got = {(r.month, r.user_id) for r in B.monthly_active_users_job(spark, data_dir).collect()}
    assert got == mau

    def day(ms):
        return datetime.datetime.fromtimestamp(int(ms) / 1000, datetime.timezone.utc).strftime("%Y-%m-%d")

    by_kind = Counter((day(m["s_time"]), m.get("en")) for m in strict if "s_time" in m)
    got = {(r.day, r.en): r.n for r in B.beacon_daily_events_by_kind_job(spark, data_dir).collect()}
    assert got == dict(by_kind)


def _ranges(spark, data_dir):
    ends = sorted(
        (r.ip_end, r.country, r.province, r.city)
        for r in spark.read.parquet(f"{data_dir}/ip_city_ends.parquet").collect()
    )
    return ends


def _valid_long(ip):
    import re

    octet = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
    first = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]?)"
    if not re.fullmatch(rf"{first}\.{octet}\.{octet}\.{octet}", ip):
        return None
    a, b, c, d = (int(x) for x in ip.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def test_geography_against_binary_search(spark, table):
    data_dir, lines = table
    addresses = {m["clientIp"] for m in (R.parse_strict(x) for x in lines) if "clientIp" in m}
    ends = _ranges(spark, data_dir)
    keys = [e[0] for e in ends]

    norm = {r.ip: (r.is_valid, r.ip_long) for r in B.ipv4_normalize_job(spark, data_dir).collect()}
    assert norm == {ip: (_valid_long(ip) is not None, _valid_long(ip)) for ip in addresses}

    want_city, want_geo = {}, {}
    for ip in addresses:
        value = _valid_long(ip)
        if value is None:
            want_geo[ip] = ("unknown",) * 3
            continue
        i = bisect.bisect_left(keys, value)
        _, country, province, city = ends[i]
        want_city[ip] = (value, country, province, city)
        want_geo[ip] = (country, province, city if city else "unknown")
    got = {r.ip: (r.ip_long, r.country, r.province, r.city) for r in B.ip_city_lookup_job(spark, data_dir).collect()}
    assert got == want_city
    got = {r.ip: (r.country, r.province, r.city) for r in B.enrich_geo_job(spark, data_dir).collect()}
    assert got == want_geo

    districts = [
        (r.ip_start, r.ip_end, r.country, r.province, r.city, r.district, r.isp)
        for r in spark.read.parquet(f"{data_dir}/ip_districts.parquet").collect()
    ]
    districts.sort()
    starts = [d[0] for d in districts]
    want = {}
    for ip in addresses:
        value = _valid_long(ip)
        if value is None:
            continue
        i = bisect.bisect_right(starts, value) - 1
        hit = districts[i] if i >= 0 and districts[i][1] >= value else None
        want[ip] = (value,) + (hit[2:] if hit else (None,) * 5)
    got = {
        r.ip: (r.ip_long, r.country, r.province, r.city, r.district, r.isp)
        for r in B.ip_district_lookup_job(spark, data_dir).collect()
    }
    assert got == want


def test_daily_uv_by_province(spark, table):
    data_dir, lines = table
    geo = {r.ip: (r.country, r.province) for r in B.enrich_geo_job(spark, data_dir).collect()}
    events, users = Counter(), {}
    for x in lines:
        m = R.parse_strict(x)
        if "s_time" not in m or "userId" not in m:
            continue
        d = datetime.datetime.fromtimestamp(int(m["s_time"]) / 1000, datetime.timezone.utc).strftime("%Y-%m-%d")
        place = geo.get(m.get("clientIp"), ("unknown", "unknown"))
        events[(d,) + place] += 1
        users.setdefault((d,) + place, set()).add(m["userId"])
    got = {(r.day, r.country, r.province): (r.events, r.users)
           for r in B.beacon_daily_uv_by_province_job(spark, data_dir).collect()}
    assert got == {k: (n, len(users[k])) for k, n in events.items()}


def test_odd_beacons_in_both_dialects(spark, tmp_path):
    """Made-up lines: names given twice, stray percent signs in names and values,
    the text null as value and as address, and lines that aren't beacons."""
    lines = [
        "1.2.3.4^A17.5^A/l?a=1&b=2&a=3&b=&a=null", "1.2.3.4^A17.5^A/l?ip=9.9.9.9&s_time=5&nginxTime=6&ip=8.8.8.8",
        " null ^A1.5^A/l?a=null&b=%6Eull&c=nul", "1.2.3.4^A17^A/50%?x%y=50%&x%25y=5%2&z=%zz%41&%=%", "1.2.3.4^Aoff^A/l?=1&a&b==&c=%FF",
        "^A^A/l?a=1", "1.2.3.4^A17^A/l?a=1^Amore^A^A", "1.2.3.4^A17^A/l", "1.2.3.4^A17", "^A^A^A", "no beacon?", "", " ",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r.line: r.params for r in B.parsed_lenient(df).collect()} == {x: R.parse_lenient(x) for x in lines}
    assert {r.line: r.params for r in B.parsed_strict(df).collect()} == {x: R.parse_strict(x) for x in lines}

    ends = spark.createDataFrame([(2**24 + 5, "c1", "p1", "t1"), (2**32 - 1, "c2", "p2", "")], "ip_end bigint, country string, province string, city string")
    B.beacon_etl(df, ends, str(tmp_path / "etl"))
    got = spark.read.schema(B.ETL_SCHEMA).parquet(str(tmp_path / "etl")).select("params").collect()
    places = {"1.2.3.4": ("c2", "p2", "unknown")}
    want = []
    for m in filter(None, map(R.parse_lenient, lines)):
        want.append(m | dict(zip(("country", "province", "city"), places.get(m["ip"], ("unknown",) * 3))))
    in_order = lambda maps: sorted(sorted((k, str(v)) for k, v in m.items()) for m in maps)
    assert in_order(r.params for r in got) == in_order(want)


def test_event_table_and_etl(spark, table, tmp_path):
    data_dir, lines = table
    table_df = B.beacon_event_table_job(spark, data_dir, str(tmp_path / "events"))
    strict = [R.parse_strict(x) for x in lines]
    assert table_df.count() == sum(1 for m in strict if m)
    row = table_df.where("user_id IS NOT NULL AND s_time IS NOT NULL").first()
    assert "userId" not in row.extra and "ip" not in row.extra

    etl = B.beacon_etl_job(spark, data_dir, str(tmp_path / "etl"))
    kept = [m for m in (R.parse_lenient(x) for x in lines) if m]
    assert etl.count() == len(kept)
    assert etl.where("params['country'] IS NULL OR params['city'] IS NULL").count() == 0
    # Rerunning replaces the written days instead of adding copies.
    B.beacon_etl_job(spark, data_dir, str(tmp_path / "etl"))
    assert spark.read.parquet(str(tmp_path / "etl")).count() == len(kept)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_server_time_matches_reference_sql(spark, data_root, scale):
    from tests.oracle import assert_matches, duck_connection

    data_dir = f"{data_root}/{scale}"
    assert_matches(B.beacon_server_time_job(spark, data_dir), duck_connection(data_dir), B.BEACON_SERVER_TIME_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejected_lines_match_reference_sql(spark, data_root, scale):
    from tests.oracle import assert_matches, duck_connection

    data_dir = f"{data_root}/{scale}"
    assert_matches(B.beacon_rejected_lines_job(spark, data_dir), duck_connection(data_dir), B.BEACON_REJECTED_LINES_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (B.ipv4_normalize_job, B.IPV4_NORMALIZE_SQL),
        (B.ip_city_lookup_job, B.IP_CITY_LOOKUP_SQL),
        (B.ip_district_lookup_job, B.IP_DISTRICT_LOOKUP_SQL),
        (B.enrich_geo_job, B.ENRICH_GEO_SQL),
    ],
)
def test_geography_matches_reference_sql(spark, data_root, scale, job, sql):
    from tests.oracle import assert_matches, duck_connection

    data_dir = f"{data_root}/{scale}"
    assert_matches(job(spark, data_dir), duck_connection(data_dir), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (B.beacon_event_kinds_job, B.BEACON_EVENT_KINDS_SQL),
        (B.beacon_daily_events_by_kind_job, B.BEACON_DAILY_EVENTS_BY_KIND_SQL),
        (B.beacon_daily_uv_by_province_job, B.BEACON_DAILY_UV_BY_PROVINCE_SQL),
        (B.beacon_users_with_id_job, B.BEACON_USERS_WITH_ID_SQL),
        (B.monthly_active_users_job, B.MONTHLY_ACTIVE_USERS_SQL),
    ],
)
def test_event_kinds_match_reference_sql(spark, data_root, scale, job, sql):
    from tests.oracle import assert_matches, duck_connection

    data_dir = f"{data_root}/{scale}"
    assert_matches(job(spark, data_dir), duck_connection(data_dir), sql)
