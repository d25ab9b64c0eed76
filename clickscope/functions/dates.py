"""Calendar expressions with an explicit time zone.

Every helper takes the zone as an argument instead of relying on the
session clock. Weeks run Sunday to Saturday; week 1 is the week holding
1 January (the US convention), which differs from Spark's ISO
``weekofyear`` and ``date_trunc('week')``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Plain decimal numbers: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Year-month-day with a four-digit year and one- or two-digit month and day.
LOOSE_YMD = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# The padded dddd-dd-dd shape, calendar not checked.
PADDED_YMD = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return "UTC"
    return spark.conf.get("spark.sql.session.timeZone")


def wall_clock(ts: Column, tz: str) -> Column:
    """The local date-time of instant ``ts`` in zone ``tz`` (timestamp_ntz)."""
    return F.convert_timezone(
        F.lit(_session_zone()), F.lit(tz), ts.cast("timestamp_ntz")
    )


def format_instant(ts: Column, pattern: str, tz: str = "UTC") -> Column:
    """Format instant ``ts`` with a datetime pattern as seen in ``tz``."""
    return F.date_format(wall_clock(ts, tz), pattern)


def local_date(ts: Column, tz: str = "UTC") -> Column:
    """Calendar date of instant ``ts`` in ``tz``."""
    return F.to_date(wall_clock(ts, tz))


def seconds_text_to_millis(text: Column) -> Column:
    """Epoch seconds written as decimal text to whole milliseconds.

    The text is read exactly (decimal, not floating point), so ``1.001``
    gives 1001; the product is truncated toward zero. Anything that is not
    a plain decimal number (empty, letters, exponent) gives NULL.
    """
    exact = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("decimal(38,18)"))
    return (exact * F.lit(1000)).try_cast("bigint")


def parse_ymd_strict(text: Column) -> Column:
    """``yyyy-M-d`` text to a date; NULL unless it is a real calendar date
    written with a four-digit year and nothing else around it."""
    return F.when(text.rlike(LOOSE_YMD), F.try_to_date(text, "yyyy-M-d"))


def has_padded_ymd_shape(text: Column) -> Column:
    """True when the whole text is dddd-dd-dd; NULL and '' give false."""
    return F.coalesce(text.rlike(PADDED_YMD), F.lit(False))


def week_start_sunday(d: Column, offset_weeks: int = 0) -> Column:
    """The Sunday on or before date ``d``, moved by ``offset_weeks`` weeks."""
    start = F.date_sub(d, F.dayofweek(d) - 1)
    return F.date_add(start, 7 * offset_weeks) if offset_weeks else start


def week_of_year_sunday(d: Column) -> Column:
    """Sunday-based week number: the week holding 1 January is week 1.

    Computed from the Saturday that ends the week of ``d``; late-December
    dates in the week of 1 January get week 1.
    """
    saturday = F.date_add(d, 7 - F.dayofweek(d))
    return (F.floor((F.dayofyear(saturday) - 1) / 7) + 1).cast("int")


def month_start(d: Column, offset_months: int = 0) -> Column:
    """First day of the month of ``d``, moved by ``offset_months``."""
    first = F.trunc(d, "month")
    return F.add_months(first, offset_months) if offset_months else first


def midnight_utc_millis(d: Column) -> Column:
    """Epoch milliseconds of midnight UTC starting date ``d``."""
    return (F.unix_date(d).cast("bigint") * F.lit(86_400_000)).cast("bigint")
