from pyspark.sql import functions as F

from clickscope.functions.json_docs import json_build, json_extract
from clickscope.operators.ranking import limit_rows, rank_top_n, top_k_by_count
from clickscope.operators.relational import count_by_predicate, distinct_rows, filter_well_formed
from clickscope.streaming.sinks import stream_sink_text


def test_well_formed_lines(spark):
    # Made-up click lines.
    lines = ["u1\ti1\tphone", "u2\ti2", "", "u3\ti3\tpc\t", "u4\ti4\tpc\tx"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r.line for r in filter_well_formed(df, "\t", exactly=3).collect()] == [lines[0], lines[3]]
    assert filter_well_formed(df, "\t", at_least=2).count() == 4


def test_json_extract_and_build(spark):
    # Made-up click-event messages, one with single quotes and one broken.
    rows = [('{"uid": "a", "n": {"k": 3}}',), ("{'uid': 'b', 'n': {'k': 4}}",), ('{"uid": "c"',)]
    df = spark.createDataFrame(rows, "value string")
    got = json_extract(df, "value", "uid string, n struct<k: int>", {"uid": "uid", "k": "n.k"}).collect()
    assert [(r.uid, r.k) for r in got] == [("a", 3), ("b", 4), (None, None)]
    built = spark.createDataFrame([("x", None)], "a string, b int").select(json_build(["a", "b"]).alias("j"))
    assert built.first().j == '{"a":"x"}'


def test_ranking_ties_and_limits(spark):
    df = spark.createDataFrame([("k", "b", 2), ("k", "a", 2), ("k", "c", 1), ("j", "z", 5)], "key string, name string, n int")
    ranked = rank_top_n(df, "key", [F.col("n").desc(), F.col("name")], 2).collect()
    assert sorted((r.key, r.name, r.rank) for r in ranked) == [("j", "z", 1), ("k", "a", 1), ("k", "b", 2)]
    top = top_k_by_count(spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "e string"), "e", 2).collect()
    assert [(r.e, r.n) for r in top] == [("b", 2), ("c", 1)]  # ties broken by key descending
    assert [r.n for r in limit_rows(df, 2, "n").collect()] == [1, 2]
    flags = {r.flag: r.n for r in count_by_predicate(df, F.col("n") >= 2).collect()}
    assert flags == {True: 3, False: 1}
    assert distinct_rows(df, ["key"]).count() == 2


def test_stream_text_sink(spark, sf_dir, tmp_path):
    stream = spark.readStream.schema("name string, age bigint").option("pathGlobFilter", "members.parquet").parquet(sf_dir)
    query = stream_sink_text(stream, str(tmp_path / "out"), "txt", str(tmp_path / "ckpt"), ["name", "age"])
    query.awaitTermination()
    back = spark.read.text(str(tmp_path / "out-0.txt"))
    assert back.count() == spark.read.parquet(f"{sf_dir}/members.parquet").count()


def test_stop_list_as_table_and_click_layout(spark):
    from clickscope.plans.topics import parse_click_lines
    from clickscope.plans.words import filter_stop_list

    tokens = spark.createDataFrame([("a",), ("1",), ("12",), ("11",)], "word string")
    stop = spark.createDataFrame([("1",), ("12",)], "word string")
    assert sorted(r.word for r in filter_stop_list(tokens, stop).collect()) == ["11", "a"]
    # Made-up comma-separated click messages.
    records = spark.createDataFrame(
        [(0, 1, bytearray(b"u1,brand,model,")), (0, 2, bytearray(b"u2,brand"))], "partition int, offset bigint, value binary"
    )
    got = parse_click_lines(records, ",", ["user", "brand", "model"]).collect()
    assert [(r.user, r.brand, r.model) for r in got] == [("u1", "brand", "model")]
