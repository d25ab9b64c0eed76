"""Reports over time, orders of events, hierarchies and ranks."""

import datetime
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickscope.operators.ranking import score_by_rank
from clickscope.operators.spreading import spread_join
from clickscope.operators.timeline import last_before, peak_in_span
from clickscope.plans import access_log, clicks, customers, funnel, log_messages, reporting_lines
from tests.beacon_reference import is_blank, parse_lenient
from tests.oracle import assert_matches, duck_connection, spark_rows

JOBS = {
    "client_peaks": (access_log.access_client_peaks_job, access_log.ACCESS_CLIENT_PEAKS_SQL),
    "device_lookup": (clicks.click_device_lookup_job, clicks.CLICK_DEVICE_LOOKUP_SQL),
    "recommendations": (clicks.item_recommendations_job, clicks.ITEM_RECOMMENDATIONS_SQL),
    "reporting_lines": (reporting_lines.staff_reporting_lines_job, reporting_lines.STAFF_REPORTING_LINES_SQL),
    "customer_value": (customers.customer_value_scores_job, customers.CUSTOMER_VALUE_SCORES_SQL),
    "revenue_trend": (customers.channel_revenue_trend_job, customers.CHANNEL_REVENUE_TREND_SQL),
    "message_patterns": (log_messages.log_message_patterns_job, log_messages.LOG_MESSAGE_PATTERNS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, data_root, scale, name):
    job, sql = JOBS[name]
    data_dir = f"{data_root}/{scale}"
    assert_matches(job(spark, data_dir), duck_connection(data_dir), sql, digits=5)


def test_peaks_across_blocks(spark):
    draw = random.Random(1)
    rows = [("hot" if i % 2 else f"c{i % 7}", draw.randrange(2000)) for i in range(600)] + [("late", None), (None, 5)]
    got = peak_in_span(spark.createDataFrame(rows, "client string, second bigint"), "client", "second", span=50, block=60)
    seconds = defaultdict(list)
    for client, second in rows:
        if second is not None:
            seconds[client].append(second)
    want = set()
    for client, times in seconds.items():
        peak, back = max((sum(t <= u < t + 50 for u in times), -t) for t in times)
        want.add((client, len(times), peak, -back))
    assert {tuple(r) for r in got.collect()} == want


def test_last_known_value_is_carried_over_hours(spark):
    draw = random.Random(2)
    at = lambda minutes: datetime.datetime(2026, 3, 1) + datetime.timedelta(minutes=minutes)
    asked = [(i, f"u{i % 3}", at(draw.randrange(2000))) for i in range(200)] + [(999, "nobody", at(5)), (1000, None, at(9))]
    known = [(f"u{draw.randrange(2)}", at(draw.randrange(0, 2000, 90)), i) for i in range(60)] + [(None, at(1), 1)]
    got = last_before(
        spark.createDataFrame(asked, "id int, user string, at timestamp"),
        spark.createDataFrame(known, "user string, at timestamp, n int"), "user", "at", ["n"],
    )
    want = {i: max(((t, n) for u, t, n in known if u == user and u and t <= time), default=None) for i, user, time in asked}
    assert {r.id: r["last"] and tuple(r["last"]) for r in got.collect()} == want and got.count() == len(asked)


def test_spread_join_equals_a_plain_join(spark):
    rows = spark.range(500).select((F.col("id") % 3).alias("k"), F.col("id").alias("a"))
    others = spark.range(40).select((F.col("id") % 4).alias("k"), F.col("id").alias("b"))
    assert spark_rows(spread_join(rows, others, "k", "a", per_task=20)) == spark_rows(rows.join(others, "k"))


def _plain_funnel(events):
    """``events`` are (user, millis, code)."""
    days = defaultdict(Counter)
    for user in {e[0] for e in events}:
        reached, since, started = 0, float("-inf"), None
        for code in funnel.REGISTRATION:
            times = [t for u, t, c in events if u == user and c == code and t >= since]
            if not times:
                break
            reached, since = reached + 1, min(times)
            started = since if started is None else started
        if reached:
            day = (datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=started)).date()
            days[day].update(range(1, reached + 1))
    return {(day, step): (n[step], n[step] / n[1]) for day, n in days.items() for step in range(1, 5)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_registration_funnel(spark, data_root, scale):
    lines = [r.line for r in spark.read.parquet(f"{data_root}/{scale}/beacon_log.parquet").collect()]
    events = []
    for params in map(parse_lenient, lines):
        user, time = params.get("userId"), params.get("s_time")
        if user is not None and not is_blank(user) and user != "无数据" and time:
            events.append((user, int(time), params.get("en")))
    got = funnel.registration_funnel_job(spark, f"{data_root}/{scale}")
    assert got.columns == ["launch_day", "step", "kind_name", "users", "share"]
    assert {(r.launch_day, r.step): (r.users, r.share) for r in got.collect()} == _plain_funnel(list(set(events)))


def test_funnel_orders_events_within_and_across_minutes(spark):
    draw = random.Random(3)
    events = [(f"u{draw.randrange(40)}", draw.randrange(0, 300_000, 7000), draw.choice(funnel.REGISTRATION + ["e_pv"])) for _ in range(250)]
    got = funnel.funnel(spark.createDataFrame(events * 2, "user string, millis bigint, en string"), funnel.REGISTRATION)
    assert {(r.launch_day, r.step): (r.users, r.share) for r in got.collect()} == _plain_funnel(events)


def test_deep_lines_and_circles(spark):
    # A chain of 300, a circle of three with someone below it, and one who leads themselves.
    rows = [(i, i - 1 if i else None) for i in range(300)] + [(500, 501), (501, 502), (502, 500), (503, 500), (504, 504), (505, 9999)]
    got = {r.id: tuple(r)[1:] for r in reporting_lines.hierarchy(spark.createDataFrame(rows, "id int, boss int"), "id", "boss").collect()}
    assert got == {i: (i, 0, 299 - i) for i in range(300)} | {i: (None,) * 3 for i in range(500, 505)} | {505: (0, 505, 0)}


def test_scores_follow_exact_ranks(spark):
    draw = random.Random(4)
    values = [draw.choice([1.0, 1.0, 2.5, draw.randrange(1000) / 4]) for _ in range(700)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.select("v", score_by_rank(df, "v", 5, ranges=10).alias("score")).distinct().collect()
    known = [v for v in values if v is not None]
    assert {r.v: r.score for r in got} == {None: None} | {v: 1 + 5 * sum(x < v for x in known) // len(known) for v in known}
    assert df.where("false").select(score_by_rank(df.where("false"), "v")).count() == 0
