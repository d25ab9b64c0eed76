"""Physical-plan properties the jobs rely on at scale."""

import inspect

import pytest

from clickscope.plans import access_log, beacons, people, spend, topics, tracking, words
# Jobs that write tables or checkpoints as a side effect are left out here.
WRITERS = {"track_log_ingest_job", "access_log_ingest_job", "beacon_event_table_job", "beacon_etl_job",
           "access_log_report_job", "word_count_job", "review_tag_profiles_job"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [topics.top_items_per_category_job, spend.top_spend_per_name_job,
     spend.top_spend_per_name_salted_job, spend.top_scores_bounded_job],
)
def test_top_n_limits_before_the_shuffle(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "WindowGroupLimit" in plan
    # The partial limit sits below the exchange that feeds the final window.
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    plan = _plan(people.staff_salary_above_job(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(salary), GreaterThan(salary,1000.0)]" in plan
    assert "ReadSchema: struct<eid:bigint,ename:string,salary:double>" in plan
    plan = _plan(people.members_older_than_20_job(spark, sf_dir))
    assert "GreaterThan(age,20)" in plan and "ReadSchema: struct<name:string,age:bigint>" in plan


def test_top_k_is_not_a_full_sort(spark, sf_dir):
    assert "TakeOrderedAndProject" in _plan(access_log.access_top_endpoints_job(spark, sf_dir))


def test_aggregates_are_partial_before_the_shuffle(spark, sf_dir):
    plan = _plan(tracking.daily_pv_uv_job(spark, sf_dir))
    assert plan.count("HashAggregate") >= 2


def test_beacon_geography_parses_once_and_keeps_events_in_place(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/beacon_log.parquet")
    ends = spark.read.parquet(f"{sf_dir}/ip_city_ends.parquet")
    plan = _plan(beacons.add_geography(beacons.parsed_lenient(lines), ends))
    assert plan.count("beacon_log.parquet") == 1
    assert "Exchange hashpartitioning" not in plan


def test_beacon_load_keeps_events_in_place_beside_many_ranges(spark, sf_dir, monkeypatch):
    """The listed ranges are too large to send to every task; the few addresses aren't."""
    written = []
    monkeypatch.setattr(beacons, "write_partitioned", lambda df, path, days: written.append(_plan(df)))
    lines = spark.read.parquet(f"{sf_dir}/beacon_log.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        beacons.beacon_etl(lines, spark.read.parquet(f"{sf_dir}/ip_city_ends.parquet"), "unused")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Exchange hashpartitioning" not in written[0] and "BroadcastHashJoin" in written[0]


@pytest.mark.parametrize("job", [topics.click_counts_by_key_job, topics.replay_from_offsets_job])
def test_record_copies_are_found_by_hashing(spark, sf_dir, job):
    assert "SortAggregate" not in _plan(job(spark, sf_dir))
