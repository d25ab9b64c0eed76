"""IP geography: normalize addresses, rebuild city ranges, look up cities
and districts, and enrich tables with country, province and city.

Reports aggregate per address before they look it up, so a crawler holding a
tenth of all lines costs a few rows; load jobs look up every event as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.ipv4 import ipv4_to_long, is_valid_ipv4
from clickscope.operators.ranges import range_lookup, ranges_from_ends
from clickscope.sources.files import read_table

UNKNOWN = "unknown"
CITY_ATTRS = ["country", "province", "city"]
DISTRICT_ATTRS = ["country", "province", "city", "district", "isp"]


def normalize_ipv4(df: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``is_valid`` and ``ip_long`` (NULL when not valid)."""
    ip = F.col(ip_col)
    return df.withColumn("is_valid", is_valid_ipv4(ip)).withColumn("ip_long", ipv4_to_long(ip))


def city_ranges(city_ends: DataFrame) -> DataFrame:
    """Explicit ``ip_start, ip_end, country, province, city`` ranges."""
    return ranges_from_ends(city_ends).select("ip_start", "ip_end", *CITY_ATTRS)


def lookup_city(addresses: DataFrame, city_ends: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Valid addresses with the city range they fall in (as stored).

    An address equal to a range end belongs to the range it ends.
    """
    valid = normalize_ipv4(addresses, ip_col).where("is_valid").drop("is_valid")
    return range_lookup(valid, "ip_long", city_ranges(city_ends), "ip_start", "ip_end", CITY_ATTRS)


def lookup_district(addresses: DataFrame, districts: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Valid addresses with the district range holding them; NULLs in gaps."""
    valid = normalize_ipv4(addresses, ip_col).where("is_valid").drop("is_valid")
    return range_lookup(valid, "ip_long", districts, "ip_start", "ip_end", DISTRICT_ATTRS)


def enrich_geo(
    addresses: DataFrame, city_ends: DataFrame, ip_col: str = "ip", unknown: str = UNKNOWN
) -> DataFrame:
    """Add ``country, province, city`` to every row of ``addresses``.

    Invalid or unmatched addresses get ``unknown`` three times; an empty
    or NULL city gets it for the city only.
    """
    normalized = normalize_ipv4(addresses, ip_col)
    looked = range_lookup(
        normalized, "ip_long", city_ranges(city_ends), "ip_start", "ip_end", CITY_ATTRS,
        matched_col="_matched",
    )
    matched = F.col("_matched")
    label = F.lit(unknown)
    return looked.select(
        *[c for c in addresses.columns],
        F.when(matched, F.col("country")).otherwise(label).alias("country"),
        F.when(matched, F.col("province")).otherwise(label).alias("province"),
        F.when(matched, F.coalesce(F.nullif(F.col("city"), F.lit("")), label))
        .otherwise(label)
        .alias("city"),
    )


def ip_city_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_ranges(read_table(spark, data_dir, "ip_city_ends"))


# Reference SQL (DuckDB) pieces shared by the geography reports.
_IPV4_SQL = (
    "'(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]?)"
    + r"\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])" * 3
    + "'"
)


def ipv4_valid_sql(col: str) -> str:
    return f"coalesce(regexp_full_match({col}, {_IPV4_SQL}), false)"


def ipv4_long_sql(col: str) -> str:
    parts = " + ".join(
        f"split_part({col}, '.', {i + 1})::BIGINT * {256 ** (3 - i)}" for i in range(4)
    )
    return f"CASE WHEN {ipv4_valid_sql(col)} THEN {parts} END"


CITY_RANGES_CTE = """ranges AS (
  SELECT coalesce(lag(ip_end) OVER (ORDER BY ip_end) + 1, 0) AS ip_start,
         ip_end, country, province, city
  FROM ip_city_ends)"""

IP_CITY_RANGES_SQL = f"WITH {CITY_RANGES_CTE} SELECT * FROM ranges"
