"""Member and employee tables: projections, filters, counts, JSON, joins
and hire-date calendar work.

All of these are narrow projections or single aggregations that Spark
pushes into the Parquet scan (filters and column pruning) and aggregates
partially before any shuffle. Hire-date parsing is strict: a four-digit
year, one- or two-digit month and day, a real calendar date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.dates import (
    has_padded_ymd_shape,
    midnight_utc_millis,
    month_start,
    parse_ymd_strict,
    week_of_year_sunday,
    week_start_sunday,
)
from clickscope.operators.relational import (
    array_elements,
    count_by_key,
    count_by_predicate,
    filter_compare,
    filter_not_equal,
    filter_parameterized,
    project_arithmetic,
)
from clickscope.session import scratch_path
from clickscope.sinks.files import sink_csv, sink_json
from clickscope.sinks.jdbc import write_jdbc
from clickscope.sources.catalog import register_parquet_table, scan_catalog_table
from clickscope.sources.files import read_table, table_path
from clickscope.sources.jdbc import read_jdbc_partitioned

MEMBER_COLUMNS = ["name", "age", "salary", "favorite_color", "favorite_numbers"]


def members_to_json(members: DataFrame) -> DataFrame:
    """One JSON object per member; NULL fields are left out and an empty
    list stays ``[]``."""
    return members.select(F.to_json(F.struct(*MEMBER_COLUMNS)).alias("json"))


def join_federated(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, order_by: str | None = None
) -> DataFrame:
    """Inner join of two sources (for example a warehouse table and a
    database table), optionally ordered, NULLs first. Spark chooses broadcast or
    shuffle by the sides' sizes; adaptive execution revisits it."""
    joined = left.join(right, left[left_key] == right[right_key], "inner")
    return joined.orderBy(F.col(order_by).asc_nulls_first()) if order_by else joined


def hire_dates(staff: DataFrame) -> DataFrame:
    """Staff rows with a strictly parsed ``hire_date`` (NULL rows dropped)."""
    return staff.select("eid", parse_ymd_strict(F.col("hiredate")).alias("hire_date")).where(
        F.col("hire_date").isNotNull()
    )


def calendar_dimensions(
    dated: DataFrame, col: str = "hire_date", keep: tuple[str, ...] = ("eid",), with_hour: bool = False
) -> DataFrame:
    """Year, quarter, month, Sunday-based week and day of month; with
    ``with_hour`` also the hour, for timestamp columns."""
    d = F.col(col)
    hour = [F.hour(d).alias("hour")] if with_hour else []
    return dated.select(
        *keep, col,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        week_of_year_sunday(d).alias("week"), F.dayofmonth(d).alias("day"), *hour,
    )


def week_bounds(dated: DataFrame, offset: int = 0, col: str = "hire_date") -> DataFrame:
    start = week_start_sunday(F.col(col), offset)
    return dated.select("eid", col, start.alias("week_start"), F.date_add(start, 6).alias("week_end"))


def month_starts(dated: DataFrame, col: str = "hire_date") -> DataFrame:
    d = F.col(col)
    return dated.select(
        "eid", col, month_start(d).alias("this_month"),
        month_start(d, -1).alias("prev_month"), month_start(d, 1).alias("next_month"),
    )


def shift_days(dated: DataFrame, before: int = 1, after: int = 30, col: str = "hire_date") -> DataFrame:
    d = F.col(col)
    return dated.select(
        "eid", col, F.date_sub(d, before).alias("day_before"), F.date_add(d, after).alias("day_30_after")
    )


def previous_week_ranges(dated: DataFrame, max_weeks: int = 4, col: str = "hire_date") -> DataFrame:
    """Sunday-to-Saturday ranges 1..max_weeks weeks before each date."""
    weeks = dated.select("eid", col, F.explode(F.sequence(F.lit(1), F.lit(max_weeks))).alias("weeks_back"))
    start = F.date_sub(week_start_sunday(F.col(col)), F.col("weeks_back") * 7)
    return weeks.select(
        "eid", "weeks_back", start.alias("range_start"), F.date_add(start, 6).alias("range_end")
    )


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def members_to_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return members_to_json(_members(spark, data_dir))


def members_salary_raise_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_arithmetic(
        _members(spark, data_dir),
        {"salary_plus_500": F.col("salary") + 500, "age_plus_1": F.col("age") + 1},
        keep=["name"],
    )


def members_salary_at_least_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_compare(_members(spark, data_dir), "salary", ">=", 4000).select(*MEMBER_COLUMNS)


def members_older_than_20_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_compare(_members(spark, data_dir), "age", ">", 20).select("name", "age")


def members_by_salary_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_predicate(_members(spark, data_dir), F.col("salary") >= 4000)


def members_color_not_blank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_not_equal(_members(spark, data_dir), "favorite_color", " ").select(
        "name", "favorite_color"
    )


def members_count_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_key(_members(spark, data_dir), "name")


def member_favorite_number_elements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return array_elements(
        _members(spark, data_dir), "favorite_numbers",
        {"first": 0, "third": 2, "tenth": 9}, keep=["name", "favorite_numbers"],
    )


def staff_salary_above_job(spark: SparkSession, data_dir: str, bound: int = 1000) -> DataFrame:
    """Employees paid more than a bound passed as a query parameter."""
    return filter_parameterized(
        spark,
        "SELECT eid, ename, salary FROM {staff} WHERE salary > :bound",
        {"bound": bound},
        staff=_staff(spark, data_dir),
    )


def staff_department_join_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Employees joined to their departments, ordered by salary, also written
    as CSV and as JSON Lines (``<path>/csv`` and ``<path>/json``).

    Employees are read through the session catalog. Departments come from the
    table folder; with a database, read them with ``sources.jdbc.read_jdbc``.
    """
    path = out_path or scratch_path(spark, "staff-departments")
    table = register_parquet_table(spark, table_path(data_dir, "staff"), "staff")
    staff = scan_catalog_table(spark, table).select("eid", "ename", "job", "salary", "deptid")
    depts = read_table(spark, data_dir, "departments")
    joined = join_federated(staff, depts, "deptid", "deptno", "salary").select(
        "eid", "ename", "job", "salary", "deptid", "dname", "loc"
    )
    sink_csv(joined, f"{path}/csv", header=True)
    sink_json(joined, f"{path}/json")
    return joined


def copy_staff_to_database(
    spark: SparkSession, data_dir: str, url: str, table: str = "staff",
    num_partitions: int = 8, **properties: str,
) -> DataFrame:
    """Replace ``table`` in the database with the staff table and return it
    as read back in parallel ranges of ``eid``. Running it twice leaves one
    copy. Needs a reachable database, so it takes its URL as an argument."""
    write_jdbc(_staff(spark, data_dir), url, table, mode="overwrite", **properties)
    return read_jdbc_partitioned(spark, url, table, "eid", num_partitions, **properties)


def hire_date_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    staff = _staff(spark, data_dir)
    return staff.select(
        "eid", "hiredate", midnight_utc_millis(parse_ymd_strict(F.col("hiredate"))).alias("epoch_ms")
    )


def hire_date_shape_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staff(spark, data_dir).select(
        "eid", has_padded_ymd_shape(F.col("hiredate")).alias("is_valid")
    )


def hire_calendar_dimensions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_dimensions(hire_dates(_staff(spark, data_dir)))


def hire_week_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return week_bounds(hire_dates(_staff(spark, data_dir)), 0)


def hire_month_starts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_starts(hire_dates(_staff(spark, data_dir)))


def hire_shift_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shift_days(hire_dates(_staff(spark, data_dir)))


def hire_previous_week_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return previous_week_ranges(hire_dates(_staff(spark, data_dir)))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

MEMBERS_SALARY_RAISE_SQL = (
    "SELECT name, salary + 500 AS salary_plus_500, age + 1 AS age_plus_1 FROM members"
)
MEMBERS_SALARY_AT_LEAST_SQL = "SELECT * FROM members WHERE salary >= 4000"
MEMBERS_OLDER_THAN_20_SQL = "SELECT name, age FROM members WHERE age > 20"
MEMBERS_BY_SALARY_FLAG_SQL = (
    "SELECT salary >= 4000 AS flag, count(*) AS n FROM members GROUP BY 1"
)
MEMBERS_COLOR_NOT_BLANK_SQL = (
    "SELECT name, favorite_color FROM members WHERE favorite_color <> ' '"
)
MEMBERS_COUNT_BY_NAME_SQL = "SELECT name, count(*) AS n FROM members GROUP BY name"
MEMBER_FAVORITE_NUMBER_ELEMENTS_SQL = """
SELECT name, favorite_numbers, favorite_numbers[1] AS first,
       favorite_numbers[3] AS third, favorite_numbers[10] AS tenth
FROM members
"""
STAFF_SALARY_ABOVE_SQL = "SELECT eid, ename, salary FROM staff WHERE salary > 1000"
STAFF_DEPARTMENT_JOIN_SQL = """
SELECT s.eid, s.ename, s.job, s.salary, s.deptid, d.dname, d.loc
FROM staff s JOIN departments d ON s.deptid = d.deptno
"""

_HIRE_SQL = """
WITH h AS (
  SELECT eid, hiredate,
         CASE WHEN regexp_full_match(hiredate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN try_strptime(hiredate, '%Y-%m-%d')::DATE END AS hire_date
  FROM staff
), d AS (SELECT eid, hire_date FROM h WHERE hire_date IS NOT NULL)
"""

HIRE_DATE_PARSE_SQL = _HIRE_SQL + """
SELECT eid, hiredate, (epoch(hire_date::TIMESTAMP) * 1000)::BIGINT AS epoch_ms FROM h
"""
HIRE_DATE_SHAPE_CHECK_SQL = """
SELECT eid, coalesce(regexp_full_match(hiredate, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AS is_valid
FROM staff
"""
HIRE_CALENDAR_DIMENSIONS_SQL = _HIRE_SQL + """
SELECT eid, hire_date, year(hire_date)::INTEGER AS year, quarter(hire_date)::INTEGER AS quarter,
       month(hire_date)::INTEGER AS month,
       ((dayofyear(hire_date + (6 - dayofweek(hire_date))::INTEGER) - 1) // 7 + 1)::INTEGER AS week,
       day(hire_date)::INTEGER AS day
FROM d
"""
HIRE_WEEK_BOUNDS_SQL = _HIRE_SQL + """
SELECT eid, hire_date, (hire_date - dayofweek(hire_date)::INTEGER) AS week_start,
       (hire_date - dayofweek(hire_date)::INTEGER + 6) AS week_end
FROM d
"""
HIRE_MONTH_STARTS_SQL = _HIRE_SQL + """
SELECT eid, hire_date, date_trunc('month', hire_date)::DATE AS this_month,
       (date_trunc('month', hire_date) - INTERVAL 1 MONTH)::DATE AS prev_month,
       (date_trunc('month', hire_date) + INTERVAL 1 MONTH)::DATE AS next_month
FROM d
"""
HIRE_SHIFT_DAYS_SQL = _HIRE_SQL + """
SELECT eid, hire_date, hire_date - 1 AS day_before, hire_date + 30 AS day_30_after FROM d
"""
HIRE_PREVIOUS_WEEK_RANGE_SQL = _HIRE_SQL + """
SELECT eid, w::INTEGER AS weeks_back,
       hire_date - dayofweek(hire_date)::INTEGER - 7 * w::INTEGER AS range_start,
       hire_date - dayofweek(hire_date)::INTEGER - 7 * w::INTEGER + 6 AS range_end
FROM d, range(1, 5) t(w)
"""
