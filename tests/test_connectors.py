import pytest
from pyspark.sql import functions as F

from clickscope.sinks.files import sink_csv, sink_json, sink_parquet, sink_text
from clickscope.sinks.jdbc import jdbc_write_options
from clickscope.sinks.messages import encode_delimited, encode_json
from clickscope.sources.catalog import save_catalog_table, scan_catalog_table, sql_over_views
from clickscope.sources.files import scan_delimited, scan_json, scan_text
from clickscope.sources.jdbc import jdbc_read_options
from clickscope.sources.streams import decode_records
from clickscope.streaming.sinks import replace_batch_jdbc
from tests.oracle import spark_rows


def test_jdbc_bounds_query():
    from clickscope.sources.jdbc import bounds_query

    assert bounds_query("staff", "eid") == "(SELECT MIN(eid) AS lo, MAX(eid) AS hi FROM staff) bounds"


def test_jdbc_options():
    opts = jdbc_read_options("jdbc:db://host/x", "staff", "eid", 0, 10_000, 8, user="u")
    assert opts["partitionColumn"] == "eid" and opts["numPartitions"] == "8" and opts["user"] == "u"
    with pytest.raises(ValueError):
        jdbc_read_options("jdbc:db://host/x", "staff", "eid")
    assert jdbc_write_options("jdbc:db://host/x", "t", column_types="ename VARCHAR(64)")["createTableColumnTypes"]


def test_file_round_trips(spark, sf_dir, tmp_path):
    staff = spark.read.parquet(f"{sf_dir}/staff.parquet")
    sink_parquet(staff, str(tmp_path / "p"))
    assert spark_rows(spark.read.parquet(str(tmp_path / "p"))) == spark_rows(staff)
    with pytest.raises(Exception):
        sink_parquet(staff, str(tmp_path / "p"))  # fails when the path exists
    sink_json(staff, str(tmp_path / "j"))
    back = scan_json(spark, str(tmp_path / "j"), staff.schema)
    assert spark_rows(back.select(*staff.columns)) == spark_rows(staff)
    sink_csv(staff.select("eid", "ename"), str(tmp_path / "c"))
    assert spark.read.csv(str(tmp_path / "c")).count() == staff.count()
    sink_text(staff, str(tmp_path / "t"), ["eid", "ename", "salary"])
    lines = scan_text(spark, str(tmp_path / "t"))
    typed = scan_delimited(lines, "\t", {"eid": (0, "bigint"), "ename": (1, "string"), "salary": (2, "double")})
    assert spark_rows(typed) == spark_rows(staff.select("eid", "ename", "salary"))


def test_catalog_and_views(spark, sf_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS scratch_catalog")
    depts = spark.read.parquet(f"{sf_dir}/departments.parquet")
    save_catalog_table(depts, "scratch_catalog.departments")
    assert spark_rows(scan_catalog_table(spark, "scratch_catalog.departments")) == spark_rows(depts)
    counted = sql_over_views(spark, "SELECT count(*) AS n FROM (SELECT * FROM {d} WHERE deptno > :lo)", {"lo": 100}, d=depts)
    assert counted.first().n == depts.where(F.col("deptno") > 100).count()


def test_message_encodings(spark, sf_dir):
    members = spark.read.parquet(f"{sf_dir}/members.parquet").limit(5)
    assert encode_json(members, ["name", "age"]).columns == ["key", "value"]
    assert encode_delimited(members, ["name", "favorite_color"]).where("key IS NOT NULL").count() == 0


def test_invalid_bytes_become_replacement_characters(spark):
    rows = [("t", 0, 0, None, b"caf\xc3\xa9"), ("t", 0, 1, b"\xff", b"a\xc3(b")]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary")
    decoded = decode_records(records.withColumn("timestamp", F.current_timestamp())).orderBy("offset").collect()
    assert [(r.key, r.value) for r in decoded] == [(None, "café"), ("\ufffd", "a\ufffd(b")]


def test_replayed_batches_replace_their_rows_in_a_database(spark):
    held = []  # stands for the database table

    def execute(statement):
        assert statement.startswith("DELETE FROM counts WHERE batch_id = ")
        held[:] = [row for row in held if row.batch_id != int(statement.split()[-1])]

    for batch_id, size in [(0, 3), (1, 2), (1, 4), (2, 0)]:
        replace_batch_jdbc(spark.range(size), batch_id, "counts", execute, lambda rows, to: held.extend(rows.collect()))
    assert [(r.id, r.batch_id) for r in held] == [(i, 0) for i in range(3)] + [(i, 1) for i in range(4)]
