import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickscope.plans import spend as S
from clickscope.plans import topics as T
from clickscope.plans import words as W
from tests.oracle import assert_matches, duck_connection

CASES = [
    (S.spend_ingest_job, S.SPEND_INGEST_SQL),
    (S.spend_rejected_lines_job, S.SPEND_REJECTED_LINES_SQL),
    (S.top_spend_per_name_job, S.TOP_SPEND_PER_NAME_SQL),
    (S.top_spend_per_name_salted_job, S.TOP_SPEND_PER_NAME_SQL),
    (S.top_scores_bounded_job, S.TOP_SCORES_BOUNDED_SQL),
    (S.spend_date_spine_job, S.SPEND_DATE_SPINE_SQL),
    (W.tokenize_lines_job, W.TOKENIZE_LINES_SQL),
    (W.word_count_job, W.WORD_COUNT_SQL),
    (W.dirty_token_count_job, W.DIRTY_TOKEN_COUNT_SQL),
    (T.well_formed_click_lines_job, T.WELL_FORMED_CLICK_LINES_SQL),
    (T.click_counts_by_key_job, T.CLICK_COUNTS_BY_KEY_SQL),
    (T.top_items_per_category_job, T.TOP_ITEMS_PER_CATEGORY_SQL),
    (T.publish_click_messages_job, T.PUBLISH_CLICK_MESSAGES_SQL),
    (T.replay_from_offsets_job, T.REPLAY_FROM_OFFSETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_matches(job(spark, data_dir), duck_connection(data_dir), sql)


def test_word_edges(spark):
    # Made-up log text.
    lines = ["a 1 11 12 a", "  a", "a  b ", "   ", "", "x\ty 10"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    counts = {r.word: r.n for r in W.word_count(df).collect()}
    assert counts == {"a": 4, "11": 1, "": 4, "b": 1, "x\ty": 1}
    assert W.dirty_token_count(df).first().n == 3
    counted, observation = W.word_count_observed(df)
    assert {r.word: r.n for r in counted.collect()} == counts
    assert observation.get["dirty"] == 3


def test_unreadable_money(spark):
    # Made-up purchases: exponent, unreadable, empty, short.
    lines = ["1\t2026-01-02\tann\t1e3\tweb", "2\t2026-01-01\tann\tn/a\tweb", "3\t2026-01-04\tbob\t\tweb", "4\t2026-01-05"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    spend = S.parse_spend(df)
    assert sorted((r.name, r.money is None, r.money or 0) for r in spend.collect()) == [
        ("ann", False, 1000.0), ("ann", True, 0), ("bob", False, 0.0)
    ]
    assert {r.line: r.reason for r in S.rejected_spend(df).collect()} == {lines[1]: "money", lines[3]: "fields"}
    days = sorted(str(r.day) for r in S.date_spine(spend).collect())
    assert days == ["2026-01-01", "2026-01-02", "2026-01-03", "2026-01-04"]


def test_click_event_edges(spark):
    # Made-up messages: a count beyond 2**53, text after the object, two objects.
    texts = ['{"uid": "a", "click_count": 9007199254740993}', '{"uid": "b", "click_count": 1} junk', "{'uid': 'c'}, {}"]
    rows = [(0, i, bytearray(x.encode())) for i, x in enumerate(texts)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    got = {r.offset: (r.uid, r.click_count) for r in T.parse_click_events(df).collect()}
    assert got == {0: ("a", 9007199254740993), 1: (None, None), 2: (None, None)}


def test_word_count_writes_text(spark, sf_dir, tmp_path):
    counts = W.word_count_job(spark, sf_dir, str(tmp_path / "words"))
    lines = spark.read.text(str(tmp_path / "words"), lineSep="\n").collect()
    assert sorted(x.value for x in lines) == sorted(f"{r.word}\t{r.n}" for r in counts.collect())


def test_salted_equals_plain_under_skew(spark):
    # One name holds most rows; repeated values are kept.
    rows = [("hot", float(i % 50)) for i in range(5000)] + [("cold", 1.0), ("cold", 1.0), ("one", 3.0)]
    df = spark.createDataFrame(rows, "name string, money double")
    plain = {r.name: r.top_values for r in S.top_values_per_key(df, "name", "money", 2).collect()}
    salted = {r.name: r.top_values for r in S.top_values_salted(df, "name", "money", 2, salts=8).collect()}
    assert plain == salted == {"hot": [49.0, 49.0], "cold": [1.0, 1.0], "one": [3.0]}


def test_bounded_plan_limits_before_shuffle(spark, sf_dir):
    plan = S.top_scores_bounded_job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def _event(value):
    text = value.decode("utf-8")
    for candidate in (text, text.replace("'", '"')):
        try:
            doc = json.loads(candidate)
        except ValueError:
            continue
        if isinstance(doc, dict):
            return doc
    return None


def test_click_events_against_python(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/topic_records.parquet").where(F.col("topic") == "click-events").collect()
    want = {}
    for r in rows:
        doc = _event(r.value)

        def num(x):
            return None if x is None else int(float(x))

        want[(r.partition, r.offset)] = (
            None if doc is None else doc.get("uid"),
            None if doc is None else num(doc.get("event_time")),
            None if doc is None else doc.get("os_type"),
            None if doc is None else num(doc.get("click_count")),
        )
    got = {(r.partition, r.offset): (r.uid, r.event_time, r.os_type, r.click_count)
           for r in T.click_events_extract_job(spark, sf_dir).collect()}
    assert got == want
    labels = T.event_time_labels_job(spark, sf_dir).collect()
    import datetime

    for r in labels:
        ts = datetime.datetime.fromtimestamp(r.event_time / 1000, datetime.timezone.utc)
        assert r.day == ts.strftime("%Y-%m-%d") and r.month == ts.strftime("%Y%m")
        assert r.full == ts.strftime("%Y-%m-%d %H:%M:%S.") + f"{r.event_time % 1000:03d}"
    assert len(labels) == len({v[1] for v in want.values() if v[1] is not None})


def test_replay_counts_copies_once(spark, odd_dir):
    df = T.replay_from_offsets_job(spark, odd_dir)
    keys = Counter((r.topic, r.partition, r.offset) for r in df.collect())
    assert all(n == 1 for n in keys.values())
    assert all(r.partition in T.REPLAY_OFFSETS for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_click_events_match_reference_sql(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    assert_matches(T.click_events_extract_job(spark, data_dir), duck_connection(data_dir), T.CLICK_EVENTS_EXTRACT_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_event_time_labels_match_reference_sql(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    assert_matches(T.event_time_labels_job(spark, data_dir), duck_connection(data_dir), T.EVENT_TIME_LABELS_SQL)
