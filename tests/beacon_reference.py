"""Plain-Python statement of the two beacon dialects, row by row.

Tests run it over whole tables and compare with the Spark parsers.
"""

from __future__ import annotations

import re
import urllib.parse
from decimal import Decimal, InvalidOperation

SEP = "^A"
PLAIN_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
HEX2 = re.compile(r"%(?![0-9a-fA-F]{2})")


def java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def is_blank(s: str | None) -> bool:
    if s is None:
        return True
    return all(_java_whitespace(c) for c in s)


def _java_whitespace(c: str) -> bool:
    if c in " \t\n\x0b\f\r\x1c\x1d\x1e\x1f":
        return True
    if c in "   ":
        return False
    import unicodedata

    return unicodedata.category(c) in ("Zs", "Zl", "Zp")


def split_drop_trailing(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def seconds_to_millis(text: str) -> int | None:
    if not PLAIN_DECIMAL.fullmatch(text):
        return None
    try:
        value = Decimal(text) * 1000
    except InvalidOperation:
        return None
    return int(value)  # truncates toward zero


def url_decode(value: str) -> str | None:
    """Decode like java.net.URLDecoder: None when a '%' lacks two hex digits."""
    if HEX2.search(value):
        return None
    raw = value.replace("+", " ")
    out = bytearray()
    i = 0
    while i < len(raw):
        if raw[i] == "%":
            out.append(int(raw[i + 1 : i + 3], 16))
            i += 3
        else:
            j = i
            while j < len(raw) and raw[j] != "%":
                j += 1
            out.extend(raw[i:j].encode("utf-8"))
            i = j
    return out.decode("utf-8", errors="replace")


def parse_strict(line: str) -> dict:
    if is_blank(line):
        return {}
    fields = split_drop_trailing(java_trim(line), SEP)
    if len(fields) != 3 or "?" not in fields[2]:
        return {}
    result = {"ip": java_trim(fields[0])}
    ms = seconds_to_millis(java_trim(fields[1]))
    if ms is not None:
        result["s_time"] = str(ms)
    query = fields[2][fields[2].index("?") + 1 :]
    for piece in query.split("&"):
        if is_blank(piece) or "=" not in piece:
            continue
        name, value = piece.split("=", 1)
        decoded = url_decode(value)
        if decoded is None or is_blank(name) or is_blank(decoded):
            continue
        result.pop(name, None)
        result[name] = decoded
    return result


def parse_lenient(line: str, null_label: str = "无数据") -> dict:
    fields = split_drop_trailing(line, SEP)
    if len(fields) < 3 or "?" not in fields[2]:
        return {}
    result = {}
    query = fields[2][fields[2].index("?") + 1 :]
    for piece in query.split("&"):
        index = piece.find("=")
        if index < 1:
            continue
        name = piece[:index]
        decoded = url_decode(HEX2.sub("%25", piece[index + 1 :]))
        if decoded == "null":
            decoded = null_label
        result.pop(name, None)
        result[name] = decoded
    ms = seconds_to_millis(java_trim(fields[1]))
    s_time = None if ms is None else str(ms)
    for name, value in (("ip", java_trim(fields[0])), ("s_time", s_time), ("nginxTime", s_time)):
        result.pop(name, None)
        result[name] = value
    return result
