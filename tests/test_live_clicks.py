"""Live visits and confirmed clicks against the same in plain Python and SQL."""

import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickscope.plans import topics
from clickscope.sources.streams import TOPIC_RECORD_SCHEMA, topic_archive_stream
from clickscope.streaming import jobs as J
from tests.oracle import assert_matches, duck_connection


def _clicks(spark, data_dir):
    records = topics.unique_records(spark.read.parquet(f"{data_dir}/topic_records.parquet"), "user-clicks", ["timestamp"])
    return topics.parse_click_lines(records, also=["timestamp"])


def _plain_visits(clicks):
    users = defaultdict(list)
    for r in clicks:
        users[r.user].append((r.timestamp, r.item, r.category))
    for user, seen in users.items():
        visit = []
        for click in [*sorted(seen), None]:
            if visit and (click is None or click[0] - visit[-1][0] > datetime.timedelta(minutes=30)):
                categories = Counter(c for _, _, c in visit)
                top = min(categories, key=lambda c: (-categories[c], c))
                yield user, visit[0][0], visit[-1][0], len(visit), len({i for _, i, _ in visit}), top
                visit = []
            visit.append(click)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_visits(spark, data_root, scale):
    got = J.stream_click_visits_job(spark, f"{data_root}/{scale}")
    assert got.columns == ["user", "visit_start", "visit_end", "clicks", "items", "top_category"]
    want = Counter(_plain_visits(_clicks(spark, f"{data_root}/{scale}").collect()))
    assert Counter(map(tuple, got.collect())) == want


def test_visits_over_many_batches(spark, tmp_path):
    """Made-up clicks, read one file at a time: pauses of exactly the gap and
    just over it, clicks out of order, and one that links two visits."""
    start = datetime.datetime(2026, 3, 2, 8)
    files = [
        [("a", 0, "i1", "x"), ("a", 30, "i2", "y"), ("b", 3, "i1", "x")],
        [("b", 41, "i1", "y"), ("c", 39, "i3", "z")],
        [("b", 33, "i2", "y"), ("a", 60.01, "i1", "x")],
        [("c", 300, "i3", "z"), ("c", 295, "i4", "w")],
        [("end", 9000, "i", "x")],
    ]
    rows, offset = [], 0
    for batch, clicks in enumerate(files):
        records = []
        for user, minutes, item, category in clicks:
            time = start + datetime.timedelta(minutes=minutes)
            records.append(("user-clicks", 0, offset, None, f"{user}\t{item}\t{category}".encode(), time))
            offset += 1
        schema = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
        spark.createDataFrame(records, schema).coalesce(1).write.parquet(f"{tmp_path}/in/file={batch}")
        rows += records
    stream = J.unique_records(topic_archive_stream(spark, f"{tmp_path}/in", max_files_per_trigger=1), "10 minutes")
    out = J.run_to_table(spark, J.click_visits(J.stream_click_lines(stream)), "visits", "append")
    clicks = topics.parse_click_lines(spark.createDataFrame(rows, schema), also=["timestamp"]).where("user != 'end'")
    got = spark.read.parquet(out)
    assert Counter(map(tuple, got.drop("batch_id").collect())) == Counter(_plain_visits(clicks.collect()))
    assert got.select("batch_id").distinct().count() > 1  # reported as they end, not all at the end


def test_visits_of_odd_records(spark, tmp_path):
    """Made-up records: pauses of exactly the gap and a microsecond more, copies,
    empty names, categories on a par, and texts that aren't clicks."""
    start, gap = datetime.datetime(2026, 3, 2, 8), datetime.timedelta(minutes=30)
    later = start + gap + datetime.timedelta(microseconds=1)
    seen = [
        (b"a\ti1\tx", start), (b"a\ti2\ty", start + gap), (b"b\ti1\tx", start), (b"b\ti1\tx", later),
        (b"\t\tz", start), (b"c\ti\t\xc3\xa9\t\t", start), (b"c\ti\tz", start), (None, start), (b"", start), (b"a\tb", start),
        (b"end\ti\tx", start + 9 * gap),
    ]
    records = [("user-clicks", 0, n, None, value, time) for n, (value, time) in enumerate(seen)]
    spark.createDataFrame([*records, *records], TOPIC_RECORD_SCHEMA).write.parquet(f"{tmp_path}/in")
    visits = J.click_visits(J.stream_click_lines(J.unique_records(topic_archive_stream(spark, f"{tmp_path}/in"), "10 minutes")))
    got = spark.read.parquet(J.run_to_table(spark, visits, "odd_visits", "append")).drop("batch_id")
    assert Counter(map(tuple, got.collect())) == Counter([
        ("a", start, start + gap, 2, 2, "x"), ("b", start, start, 1, 1, "x"), ("b", later, later, 1, 1, "x"),
        ("", start, start, 1, 1, "z"), ("c", start, start, 2, 1, "z"),
    ])


def test_visits_stay_in_the_engine(spark, tmp_path):
    """Visits are found by the engine's own session windows, not row by row in Python."""
    spark.createDataFrame([], TOPIC_RECORD_SCHEMA).write.parquet(f"{tmp_path}/in")
    visits = J.click_visits(J.stream_click_lines(J.unique_records(topic_archive_stream(spark, f"{tmp_path}/in"), "10 minutes")))
    plan = visits._jdf.queryExecution().analyzed().toString()
    assert "session_window" in plan and "Pandas" not in plan and "Python" not in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_confirmations(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = J.stream_click_confirmations_job(spark, data_dir)
    assert_matches(got.select(*CONFIRMATION_COLUMNS), duck_connection(data_dir), J.STREAM_CLICK_CONFIRMATIONS_SQL)
    assert got.columns == CONFIRMATION_COLUMNS and got.count() == _clicks(spark, data_dir).count()
    assert got.agg(F.max("confirmations")).first()[0] > 0


CONFIRMATION_COLUMNS = ["partition", "offset", "user", "item", "category", "clicked_at", "confirmations", "confirmed_at"]


def test_confirmations_without_pairs(spark, tmp_path):
    """Made-up records: a busy user with a click and an event each millisecond,
    and one with events just inside and just outside the minute."""
    start, n = 1_772_438_400_000_000, 3000
    edge = start + 59_999_999
    click, event = "concat(user, '\\ti\\tx')", "concat('{\"uid\": \"', user, '\"}')"
    busy = spark.range(n).select(F.lit("busy").alias("user"), (F.lit(start) + F.col("id") * 1000).alias("micros"))
    edges = [edge - 1, edge, edge + 60_000_000, edge + 60_000_001]
    events = busy.union(spark.createDataFrame([("edge", t) for t in edges], busy.schema))
    clicks = busy.union(spark.createDataFrame([("edge", edge), ("alone", edge)], busy.schema))
    end = spark.createDataFrame([("end", start + 10**10)], busy.schema)  # closes all before it
    for number, (topic, value, rows) in enumerate([
        ("user-clicks", click, clicks), ("click-events", event, events), ("user-clicks", click, end), ("click-events", event, end),
    ]):
        rows.selectExpr(
            f"'{topic}' topic", f"{number} partition", "monotonically_increasing_id() offset", "cast(null as binary) key",
            f"cast({value} as binary) value", "timestamp_micros(micros) timestamp",
        ).write.mode("append").parquet(f"{tmp_path}/in")

    records = topic_archive_stream(spark, f"{tmp_path}/in")
    confirmed = J.confirmed_clicks(
        topics.parse_click_lines(J.unique_records(J.topic_stream(records, "user-clicks"), "10 minutes"), also=["timestamp"]),
        topics.parse_click_events(J.unique_records(J.topic_stream(records, "click-events"), "10 minutes"), also=["timestamp"]),
    )
    assert "Join" not in confirmed._jdf.queryExecution().analyzed().toString()
    out = spark.read.parquet(J.run_to_table(spark, confirmed, "confirmed", "append"))
    got = out.select("user", F.unix_micros("clicked_at"), "confirmations", F.unix_micros("confirmed_at"))
    want = [("busy", start + i * 1000, n - i, start + i * 1000) for i in range(n)]
    assert Counter(map(tuple, got.collect())) == Counter([*want, ("edge", edge, 2, edge), ("alone", edge, 0, None)])


def test_confirmations_filter_events_without_parsing_again(spark, data_root):
    records = spark.read.parquet(f"{data_root}/sf0.01/topic_records.parquet")
    confirmed = J.confirmed_clicks(
        topics.parse_click_lines(J.topic_stream(records, "user-clicks"), also=["timestamp"]),
        topics.parse_click_events(J.topic_stream(records, "click-events"), also=["timestamp"]),
    )
    lines = confirmed._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("from_json" in x for x in lines)
    assert not [x for x in lines if "Filter" in x and "from_json" in x]
