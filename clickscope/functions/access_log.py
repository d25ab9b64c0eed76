"""Common Log Format lines as column expressions.

A line is valid when the pattern below matches at its first character;
text after the match (the combined format's referrer and agent) is
ignored. Java regular-expression classes are ASCII here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The access-log pattern: host, ident, user, [time], "method endpoint
# protocol", status and a numeric size.
ACCESS_LOG_PATTERN = (
    r'^(\S+) (-|\S+) (-|\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)'
)

# Output columns and the pattern group each one comes from.
ACCESS_FIELDS = [
    ("ip_address", 1, "string"),
    ("client_ident", 2, "string"),
    ("user_id", 3, "string"),
    ("date_time", 4, "string"),
    ("method", 5, "string"),
    ("endpoint", 6, "string"),
    ("protocol", 7, "string"),
    ("response_code", 8, "int"),
    ("content_size", 9, "bigint"),
]

# Format of the bracketed request time.
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def is_valid_access_line(line: Column) -> Column:
    return F.coalesce(line.rlike(ACCESS_LOG_PATTERN), F.lit(False))


def access_field(line: Column, name: str) -> Column:
    """One typed field of a valid line, by output column name."""
    for field, group, dtype in ACCESS_FIELDS:
        if field == name:
            value = F.regexp_extract(line, ACCESS_LOG_PATTERN, group)
            return value if dtype == "string" else value.try_cast(dtype)
    raise KeyError(name)


def request_time(date_time: Column) -> Column:
    """The instant of a bracketed time with its offset; NULL if unreadable."""
    return F.try_to_timestamp(date_time, F.lit(ACCESS_TIME_FORMAT))
