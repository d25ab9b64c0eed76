from clickscope.session import ensure_checkpoint_dir, scratch_path


def test_scratch_paths_are_unique_and_shared(spark):
    base = ensure_checkpoint_dir(spark)
    first, second = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert first != second
    assert first.startswith(base) and second.startswith(base)


def test_checkpoint_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id % 7 AS k").groupBy("k").count()
    ensure_checkpoint_dir(spark)
    cut = df.checkpoint(eager=True)
    assert "Exchange" not in cut._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["count"] for r in cut.collect()) == sorted(r["count"] for r in df.collect())
