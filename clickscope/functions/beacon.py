"""Tracking-beacon lines to parameter maps, in two dialects.

A beacon line is ``server_ip^Aepoch_seconds.millis^A/path?query`` where
``^A`` is the two characters ``^`` and ``A``. The query is split on ``&``
and each piece at its first ``=``; values are URL-decoded as UTF-8 with
``+`` as space, and a repeated name keeps its last value.

- strict: exactly three fields; pieces whose value fails to decode, or
  whose name or value is blank, are skipped; ``ip`` and ``s_time`` are
  set first, so query parameters of those names win.
- lenient: extra fields are ignored; a stray ``%`` is kept literally;
  blank values stay; the value ``null`` is relabelled; ``ip``, ``s_time``
  and ``nginxTime`` are set last and override parameters of those names.

Everything is built from native higher-order functions (``transform``,
``filter``, ``exists``), so parsing stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.dates import seconds_text_to_millis
from clickscope.functions.delimited import is_blank, java_trim, split_fields

SEPARATOR = "^A"
# Label the lenient dialect gives to a decoded value of "null" ("no data").
NULL_LABEL = "无数据"
# A percent sign not followed by two hexadecimal digits.
_STRAY_PERCENT = r"%(?![0-9a-fA-F]{2})"


def empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def _entry(k: Column, v: Column, place: Column) -> Column:
    """A name and its value; of entries with the same name, the one with the
    highest ``place`` counts."""
    return F.struct(k.alias("k"), (-place).alias("pos"), v.alias("v"))


def _query_of(request: Column) -> Column:
    """Text after the first ``?``."""
    return F.substr(request, F.instr(request, "?") + 1)


def _pieces(request: Column) -> Column:
    return F.split(_query_of(request), "&", -1)


def _with_last_wins_map(df: DataFrame, entries: str, out: str) -> DataFrame:
    """Build a map, sorted by name, from entries where a repeated name keeps its
    last value, in O(n log n) per row.

    Entries are sorted by name and by place descending. Most rows repeat no name,
    and their map is made of the sorted names and values as they are. Otherwise
    each entry is paired with its predecessor (``zip_with`` against the array
    shifted by one), and only the first entry of each name is kept. No lambda
    refers to the array itself, so no rewrite of the plan can make the work
    quadratic.
    """
    df = df.withColumn("_sorted", F.sort_array(entries))
    names, values = F.col("_sorted.k"), F.col("_sorted.v")
    shifted = F.concat(F.array(F.lit(None).cast("string")), names)
    paired = F.zip_with(
        F.col("_sorted"),
        shifted,
        lambda cur, prev: F.struct(
            cur["k"].alias("k"),
            cur["v"].alias("v"),
            (cur.isNotNull() & (prev.isNull() | (prev != cur["k"]))).alias("first"),
        ),
    )
    kept = F.transform(F.filter(paired, lambda x: x["first"]), lambda x: F.struct(x["k"], x["v"]))
    return df.withColumn(
        out,
        F.when(F.size(F.array_distinct(names)) == F.size(names), F.map_from_arrays(names, values))
        .otherwise(F.map_from_entries(kept)),
    ).drop("_sorted")


def server_millis_text(field: Column) -> Column:
    """Server time field (trimmed) as epoch milliseconds text, or NULL."""
    return seconds_text_to_millis(java_trim(field)).cast("string")


def logging_address(line: Column) -> Column:
    """The first field, trimmed: the address of the server that logged the line."""
    return java_trim(F.substring_index(line, SEPARATOR, 1))


def strict_fields(line: Column) -> Column:
    return split_fields(java_trim(line), SEPARATOR)


def _reason(line: Column, fields: Column) -> Column:
    return (
        F.when(is_blank(line), F.lit("blank"))
        .when(F.size(fields) != 3, F.lit("fields"))
        .when(F.instr(F.get(fields, 2), "?") == 0, F.lit("no_query"))
    )


def strict_reject_reason(line: Column) -> Column:
    """'blank', 'fields' or 'no_query' for lines the strict dialect cannot
    use; NULL for usable lines."""
    return _reason(line, strict_fields(line))


def with_strict_params(df: DataFrame, line_col: str = "line", out: str = "params") -> DataFrame:
    """Add the strict-dialect map of ``line_col`` as ``out``; the map is
    empty for unusable lines. Intermediate arrays are kept as columns so
    each is computed once per row."""
    line = F.col(line_col)
    df = df.withColumn("_f", strict_fields(line))
    fields = F.col("_f")
    ip = java_trim(F.get(fields, 0))
    s_time = server_millis_text(F.get(fields, 1))

    def piece(p: Column) -> Column:
        eq = F.instr(p, "=")
        raw = F.substr(p, eq + 1)
        return F.struct(
            F.substring_index(p, "=", 1).alias("k"),
            F.when(~raw.rlike(_STRAY_PERCENT), F.try_url_decode(raw)).alias("v"),
            ((eq > 0) & ~is_blank(p)).alias("ok"),
        )

    kept = F.filter(
        F.transform(_pieces(F.get(fields, 2)), piece),
        lambda e: e["ok"] & e["v"].isNotNull() & ~is_blank(e["k"]) & ~is_blank(e["v"]),
    )
    params = F.transform(kept, lambda e, i: _entry(e["k"], e["v"], i))
    first = F.lit(-1)
    base = F.when(s_time.isNull(), F.array(_entry(F.lit("ip"), ip, first))).otherwise(
        F.array(_entry(F.lit("ip"), ip, first), _entry(F.lit("s_time"), s_time, first))
    )
    df = df.withColumn("_usable", _reason(line, fields).isNull())
    df = df.withColumn("_e", F.when(F.col("_usable"), F.concat(base, params)))
    df = _with_last_wins_map(df, "_e", "_m")
    return df.withColumn(
        out, F.when(F.col("_usable"), F.col("_m")).otherwise(empty_map())
    ).drop("_f", "_usable", "_e", "_m")


def with_lenient_params(
    df: DataFrame, line_col: str = "line", out: str = "params", null_label: str = NULL_LABEL
) -> DataFrame:
    """Add the lenient-dialect map of ``line_col`` as ``out``; empty when
    the line has fewer than three fields or no ``?`` in the third.
    ``s_time`` and ``nginxTime`` are NULL when the server time is
    unreadable."""
    df = df.withColumn("_f", split_fields(F.col(line_col), SEPARATOR))
    fields = F.col("_f")
    request = F.get(fields, 2)
    ip = logging_address(F.col(line_col))
    s_time = F.col("_ms")

    def repaired(p: Column) -> Column:
        eq = F.instr(p, "=")
        return F.concat(F.left(p, eq), F.regexp_replace(F.substr(p, eq + 1), _STRAY_PERCENT, "%25"))

    def decoded(p: Column) -> Column:
        value = F.try_url_decode(F.substr(p, F.instr(p, "=") + 1))
        return F.struct(F.substring_index(p, "=", 1).alias("k"), value.alias("v"))

    def labelled(e: Column, i: Column) -> Column:
        return _entry(e["k"], F.when(e["v"] == "null", F.lit(null_label)).otherwise(e["v"]), i)

    named = F.filter(_pieces(request), lambda p: F.instr(p, "=") > 1)
    # Few requests have a stray percent sign; one look at the whole text tells.
    named = F.when(request.rlike(_STRAY_PERCENT), F.transform(named, repaired)).otherwise(named)
    # The label is set in a step of its own, which reads the decoded value twice.
    params = F.transform(F.transform(named, decoded), labelled)
    last = F.lit(2**31 - 1)
    fixed = F.array(
        _entry(F.lit("ip"), ip, last),
        _entry(F.lit("s_time"), s_time, last),
        _entry(F.lit("nginxTime"), s_time, last),
    )
    df = df.withColumn("_usable", (F.size(fields) >= 3) & (F.instr(request, "?") > 0))
    df = df.withColumn("_ms", server_millis_text(F.get(fields, 1)))
    df = df.withColumn("_e", F.when(F.col("_usable"), F.concat(params, fixed)))
    df = _with_last_wins_map(df, "_e", "_m")
    return df.withColumn(
        out, F.when(F.col("_usable"), F.col("_m")).otherwise(empty_map())
    ).drop("_f", "_usable", "_ms", "_e", "_m")
