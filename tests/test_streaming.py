import datetime
import os

import pytest
from pyspark.sql import functions as F

from clickscope.sources.streams import kafka_options, socket_stream, topic_archive_stream
from clickscope.streaming import jobs as J
from tests.oracle import spark_rows


@pytest.fixture(scope="module")
def records(spark, sf_dir):
    return spark.read.parquet(f"{sf_dir}/topic_records.parquet").dropDuplicates(["topic", "partition", "offset"])


def _words(records):
    app = records.where(F.col("topic") == "app-words")
    return app.select("timestamp", F.explode(F.split(F.col("value").cast("string"), " ", -1)).alias("word")).where(
        F.col("word") != ""
    )


def test_decode_and_union_equal_batch(spark, sf_dir, records):
    text = F.col("value").cast("string")
    want = records.select("topic", "partition", "offset", "timestamp", F.col("key").cast("string"), text)
    decoded = J.stream_decode_topic_values_job(spark, sf_dir)
    assert decoded.columns == ["topic", "partition", "offset", "timestamp", "key", "value"]
    assert spark_rows(decoded) == spark_rows(want)
    raw = spark.read.parquet(f"{sf_dir}/topic_records.parquet")  # copies stay in the union
    assert spark_rows(J.stream_union_topics_job(spark, sf_dir)) == spark_rows(
        raw.select("topic", "partition", "offset", text)
    )


def test_window_counts_equal_batch(spark, sf_dir, records):
    words = _words(records)
    tumbling = words.groupBy(F.window("timestamp", "5 seconds").alias("w"), "word").count()
    want = spark_rows(tumbling.select(F.col("w.end"), "word", "count"))
    assert spark_rows(J.stream_word_count_job(spark, sf_dir)) == want

    totals = words.groupBy(F.window("timestamp", "5 seconds").alias("w")).count()
    assert spark_rows(J.stream_token_total_job(spark, sf_dir)) == spark_rows(totals.select(F.col("w.end"), "count"))

    share = J.stream_word_share_job(spark, sf_dir)
    assert spark_rows(share.select("window_end", "word")) == spark_rows(tumbling.select(F.col("w.end"), "word"))
    sums = share.groupBy("window_end").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
    assert share.columns == ["window_end", "word", "share"]

    sliding = words.groupBy(F.window("timestamp", "15 seconds", "10 seconds", "5 seconds").alias("w"), "word").count()
    want = spark_rows(sliding.select(F.col("w.end"), "word", "count"))
    assert spark_rows(J.stream_sliding_word_count_job(spark, sf_dir)) == want

    running = words.groupBy("word").count()
    assert spark_rows(J.stream_running_word_count_job(spark, sf_dir)) == spark_rows(running)


def test_windows_end_on_slide_multiples():
    assert J.window_start_offset("15 seconds", "10 seconds") == "5 seconds"
    assert J.window_start_offset("60 seconds", "50 seconds") == "40 seconds"


def test_zero_windows_worked_example(spark):
    t0 = datetime.datetime(2026, 3, 2, 8, 0, 0)
    rows = [("a", t0 + datetime.timedelta(seconds=s)) for s in (1, 7)] + [
        ("b", t0 + datetime.timedelta(seconds=s)) for s in (12, 26)
    ]
    df = spark.createDataFrame(rows, "word string, timestamp timestamp")
    counts = J.windowed_counts(df, ["word"], "15 seconds", "10 seconds")
    got = {(r.window_end, r.word): r.n for r in J.with_zero_windows(counts, "word").collect()}

    def end(s):
        return t0 + datetime.timedelta(seconds=s)

    assert got == {
        (end(10), "a"): 2, (end(20), "a"): 1, (end(20), "b"): 1,
        (end(30), "a"): 0, (end(30), "b"): 1, (end(40), "a"): 0, (end(40), "b"): 1,
    }


def test_clicks_equal_batch(spark, sf_dir, records):
    events = records.where(F.col("topic") == "click-events")
    parsed = J.stream_click_events(events)
    sums = parsed.groupBy(F.window("timestamp", "5 seconds").alias("w"), "uid").agg(F.sum("click_count"))
    assert spark_rows(J.stream_user_clicks_job(spark, sf_dir)) == spark_rows(sums.select(F.col("w.end"), "uid", "sum(click_count)"))

    totals = parsed.groupBy("uid").agg(F.sum("click_count").alias("c"))
    assert spark_rows(J.stream_running_clicks_state_job(spark, sf_dir)) == spark_rows(totals)

    clicks = J.stream_click_lines(records.where(F.col("topic") == "user-clicks"))
    counts = J.windowed_counts(clicks, ["category", "item"], "60 seconds", "50 seconds")
    want = spark_rows(J.top_items_in_windows(counts))
    assert spark_rows(J.stream_top_items_per_category_job(spark, sf_dir)) == want


def test_batches_and_rate_limit(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/topic_records.parquet")
    per_topic = {r.topic: r["count"] for r in raw.groupBy("topic").count().collect()}
    per_batch = J.stream_transform_batches_job(spark, sf_dir)
    assert {r.topic: r.n for r in per_batch.groupBy("topic").agg(F.sum("n").alias("n")).collect()} == per_topic
    unique = {r.topic: r["count"] for r in raw.distinct().groupBy("topic").count().collect()}
    assert {r.topic: r.n for r in J.stream_rate_limited_job(spark, sf_dir, cap=200).collect()} == unique
    preview = J.stream_batch_preview_job(spark, sf_dir)
    assert all(r["count"] <= 10 for r in preview.groupBy("batch_id").count().collect())


def test_no_batch_exceeds_the_intake_cap(spark, sf_dir):
    def busiest(batch, batch_id):
        return batch.groupBy("topic", "partition").count()

    path = J.run_to_table(spark, J._capped_archive(spark, sf_dir, 200), "capped", "append", busiest)
    batches = spark.read.parquet(path).where("batch_id >= 0")
    assert batches.agg(F.max("count")).first()[0] <= 200
    assert batches.select("batch_id").distinct().count() > 1


def test_capped_triggers_keep_no_state(spark, sf_dir):
    """Else each of many small triggers would take longer than the one before."""
    totals = J.stream_rate_limited_job(spark, sf_dir, cap=200)
    base = totals.inputFiles()[0].removeprefix("file://").partition("/out/")[0]
    assert os.path.isdir(f"{base}/checkpoint/commits") and not os.path.exists(f"{base}/checkpoint/state")


def test_capped_read_of_an_empty_archive(spark, sf_dir, tmp_path):
    spark.read.parquet(f"{sf_dir}/topic_records.parquet").limit(0).write.parquet(f"{tmp_path}/topic_records.parquet")
    assert J.stream_rate_limited_job(spark, str(tmp_path)).collect() == []
    assert J.stream_checkpoint_restart_job(spark, str(tmp_path)).collect() == []


def test_restart_resumes_from_checkpoint(spark, sf_dir, records):
    final = J.stream_checkpoint_restart_job(spark, sf_dir, cap=300)
    assert spark_rows(final) == spark_rows(_words(records).groupBy("word").count())


def test_restart_reads_the_rest_at_once(spark, sf_dir, records):
    """What has piled up while the job was stopped takes one batch, however many
    capped ones it would fill."""
    final = J.stream_checkpoint_restart_job(spark, sf_dir, cap=50)
    out = final.inputFiles()[0].partition("/batch_id=")[0]
    totals = spark.read.parquet(out).groupBy("batch_id").agg(F.sum("n").alias("n")).orderBy("batch_id").collect()
    assert [r.batch_id for r in totals] == [0, 1]
    assert 0 < totals[0].n < totals[1].n == _words(records).count()


def test_newest_records_first(spark, sf_dir, records, tmp_path):
    """Part files are read like one file. With the newest records landed first,
    running totals don't change, and windows fail instead of losing rows."""
    raw = spark.read.parquet(f"{sf_dir}/topic_records.parquet")
    half_hour = F.floor(F.col("timestamp").cast("double") / 1800)
    table = str(tmp_path / "topic_records.parquet")
    for (part,) in sorted(raw.select(half_hour).distinct().collect(), reverse=True):
        raw.where(half_hour == part).coalesce(1).write.mode("append").parquet(table)
    running = spark_rows(_words(records).groupBy("word").count())
    assert spark_rows(J.stream_running_word_count_job(spark, str(tmp_path))) == running

    one_by_one = J.topic_stream(topic_archive_stream(spark, table, max_files_per_trigger=1), "app-words")
    path = J.run_to_table(spark, J.running_words(one_by_one), "late", "complete")
    assert spark_rows(J.latest_batch(spark, path)) == running
    windows = J.windowed_counts(J.stream_words(J.unique_records(one_by_one, J.DELAY)), ["word"])
    with pytest.raises(RuntimeError, match="closed"):
        J.run_to_table(spark, windows, "late_windows")


def test_every_batch_writes_all_running_counts(spark, sf_dir):
    words = J.topic_stream(J._capped_archive(spark, sf_dir, 300), "app-words")
    path = J.run_to_table(spark, J.running_words(words), "all_keys", "complete")
    kinds = [r["count"] for r in spark.read.parquet(path).groupBy("batch_id").count().orderBy("batch_id").collect()]
    assert len(kinds) > 1 and kinds == sorted(kinds)


def test_word_shares_are_written_as_text(spark, sf_dir, tmp_path):
    share = J.stream_word_share_job(spark, sf_dir, str(tmp_path / "share"))
    texts = spark.read.text(str(tmp_path / "share-*.txt"))
    assert spark_rows(texts) == spark_rows(share.select(F.concat_ws("\t", *share.columns)))


def test_source_options_only(spark):
    opts = kafka_options("broker:9092", ["user-clicks"], max_offsets_per_trigger=400)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "user-clicks",
        "startingOffsets": "earliest", "maxOffsetsPerTrigger": "400",
    }
    replay = kafka_options("broker:9092", assign={"user-clicks": [0, 1]}, starting={"user-clicks": {0: 100, 1: 200}})
    assert replay["assign"] == '{"user-clicks": [0, 1]}'
    assert replay["startingOffsets"] == '{"user-clicks": {"0": 100, "1": 200}}'
    lines = socket_stream(spark, "localhost", 9999)  # built, never started
    assert lines.isStreaming and lines.columns == ["value", "timestamp"]


def test_compacted_changelog_reads_the_same(spark, tmp_path):
    from clickscope.streaming.sinks import compact_changelog, latest_rows, latest_rows_since

    path = str(tmp_path / "log")
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)]]):
        spark.createDataFrame(rows, "word string, n bigint").write.parquet(f"{path}/batch_id={batch_id}")
    upto = compact_changelog(spark, path, ["word"], str(tmp_path / "snap"))
    spark.createDataFrame([("b", 7)], "word string, n bigint").write.parquet(f"{path}/batch_id=3")
    merged = latest_rows_since(spark, str(tmp_path / "snap"), path, ["word"], upto)
    assert spark_rows(merged) == spark_rows(latest_rows(spark, path, ["word"]))
    assert {r.word: r.n for r in merged.collect()} == {"a": 2, "b": 7, "c": 5}


def test_replay_options():
    from clickscope.sources.streams import replay_options

    opts = replay_options("broker:9092", "user-clicks", {0: 100, 1: 200, 2: 0, 3: 500})
    assert opts["assign"] == '{"user-clicks": [0, 1, 2, 3]}'
    assert opts["startingOffsets"] == '{"user-clicks": {"0": 100, "1": 200, "2": 0, "3": 500}}'
    assert opts["endingOffsets"] == "latest"


def test_streams_equal_batch_on_odd_tables(spark, odd_dir):
    records = spark.read.parquet(f"{odd_dir}/topic_records.parquet").dropDuplicates(["topic", "partition", "offset"])
    words = _words(records)
    tumbling = words.groupBy(F.window("timestamp", "5 seconds").alias("w"), "word").count()
    assert spark_rows(J.stream_word_count_job(spark, odd_dir)) == spark_rows(tumbling.select(F.col("w.end"), "word", "count"))
    assert spark_rows(J.stream_running_word_count_job(spark, odd_dir)) == spark_rows(words.groupBy("word").count())
    events = J.stream_click_events(records.where(F.col("topic") == "click-events"))
    totals = events.groupBy("uid").agg(F.sum("click_count").alias("c"))
    assert spark_rows(J.stream_running_clicks_state_job(spark, odd_dir)) == spark_rows(totals)
