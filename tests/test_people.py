import json

import pytest

from clickscope.plans import people as P
from tests.oracle import assert_matches, duck_connection

CASES = [
    (P.members_salary_raise_job, P.MEMBERS_SALARY_RAISE_SQL),
    (P.members_salary_at_least_job, P.MEMBERS_SALARY_AT_LEAST_SQL),
    (P.members_older_than_20_job, P.MEMBERS_OLDER_THAN_20_SQL),
    (P.members_by_salary_flag_job, P.MEMBERS_BY_SALARY_FLAG_SQL),
    (P.members_color_not_blank_job, P.MEMBERS_COLOR_NOT_BLANK_SQL),
    (P.members_count_by_name_job, P.MEMBERS_COUNT_BY_NAME_SQL),
    (P.member_favorite_number_elements_job, P.MEMBER_FAVORITE_NUMBER_ELEMENTS_SQL),
    (P.staff_salary_above_job, P.STAFF_SALARY_ABOVE_SQL),
    (P.staff_department_join_job, P.STAFF_DEPARTMENT_JOIN_SQL),
    (P.hire_date_parse_job, P.HIRE_DATE_PARSE_SQL),
    (P.hire_date_shape_check_job, P.HIRE_DATE_SHAPE_CHECK_SQL),
    (P.hire_calendar_dimensions_job, P.HIRE_CALENDAR_DIMENSIONS_SQL),
    (P.hire_week_bounds_job, P.HIRE_WEEK_BOUNDS_SQL),
    (P.hire_month_starts_job, P.HIRE_MONTH_STARTS_SQL),
    (P.hire_shift_days_job, P.HIRE_SHIFT_DAYS_SQL),
    (P.hire_previous_week_range_job, P.HIRE_PREVIOUS_WEEK_RANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_matches(job(spark, data_dir), duck_connection(data_dir), sql)


def test_members_json_round_trip(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/members.parquet").collect()
    got = sorted(json.dumps(json.loads(r.json), sort_keys=True) for r in P.members_to_json_job(spark, odd_dir).collect())
    want = sorted(
        json.dumps({k: v for k, v in r.asDict().items() if v is not None}, sort_keys=True) for r in rows
    )
    assert got == want


def test_strict_hire_dates(spark):
    texts = ["1981-2-3", "2018-99-99", "1981-2-30 ", "1981/2/20", "", None, "1998-003-19", "19981-3-19", "2024-02-29"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "eid bigint, hiredate string")
    got = {r.eid: r.hire_date for r in P.hire_dates(df).collect()}
    assert sorted(got) == [0, 8]


def test_year_boundary_weeks(spark):
    import datetime

    days = [datetime.date(2016, 12, 31), datetime.date(2017, 1, 1), datetime.date(2020, 12, 27), datetime.date(2021, 1, 2)]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "eid bigint, hire_date date")
    weeks = {r.eid: r.week for r in P.calendar_dimensions(df).collect()}
    # 2016-12-31 is a Saturday in the week of 2016-12-25 (week 53); 2020-12-27
    # is a Sunday whose week holds 1 January 2021, so it is week 1.
    assert weeks == {0: 53, 1: 1, 2: 1, 3: 1}


def test_staff_join_writes_csv_and_json(spark, sf_dir, tmp_path):
    rows = P.staff_department_join_job(spark, sf_dir, str(tmp_path)).collect()
    salaries = [r.salary for r in rows]
    known = [s for s in salaries if s is not None]
    assert salaries == [None] * (len(salaries) - len(known)) + sorted(known)
    ids = sorted(r.eid for r in rows)
    assert sorted(int(r.eid) for r in spark.read.csv(str(tmp_path / "csv"), header=True).collect()) == ids
    assert sorted(r.eid for r in spark.read.json(str(tmp_path / "json")).collect()) == ids
