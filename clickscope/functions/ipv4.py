"""IPv4 dotted-quad validation and packing into unsigned 32-bit numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One number 0-255 without leading zeros; the first number must be 1-255.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_FIRST = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]?)"
IPV4_PATTERN = rf"\A{_FIRST}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def is_valid_ipv4(ip: Column) -> Column:
    """True when the whole text is a dotted quad as above; no spaces."""
    return F.coalesce(ip.rlike(IPV4_PATTERN), F.lit(False))


def ipv4_to_long(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a valid address, else NULL."""
    parts = F.split(ip, r"\.")
    packed = (
        F.get(parts, 0).try_cast("bigint") * 16777216
        + F.get(parts, 1).try_cast("bigint") * 65536
        + F.get(parts, 2).try_cast("bigint") * 256
        + F.get(parts, 3).try_cast("bigint")
    )
    return F.when(is_valid_ipv4(ip), packed)
