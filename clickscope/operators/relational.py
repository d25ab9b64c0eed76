"""Relational building blocks: projections, filters, counts, casts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_OPS = {
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    "=": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
}


def project_columns(df: DataFrame, cols: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Select columns; a mapping renames ``{source: alias}``. ``*`` works."""
    if isinstance(cols, Mapping):
        return df.select(*[F.col(src).alias(alias) for src, alias in cols.items()])
    return df.select(*cols)


def project_arithmetic(df: DataFrame, exprs: Mapping[str, Column], keep: Sequence[str] = ()) -> DataFrame:
    """Derived columns such as ``salary + 500``; NULL in gives NULL out."""
    return df.select(*keep, *[expr.alias(name) for name, expr in exprs.items()])


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Threshold filter; rows whose column is NULL never pass."""
    return df.where(_OPS[op](F.col(col), F.lit(value)))


def filter_not_equal(df: DataFrame, col: str, value: str = " ") -> DataFrame:
    """Drop rows equal to ``value`` and rows where the column is NULL."""
    return df.where(F.col(col) != F.lit(value))


def filter_parameterized(spark: SparkSession, sql: str, args: Mapping[str, object], **views: DataFrame) -> DataFrame:
    """Run SQL with bound named parameters (``:name``) over DataFrames
    passed as keyword arguments, each usable by its keyword as a table."""
    return spark.sql(sql, args=dict(args), **views)


def count_rows(df: DataFrame, out: str = "n") -> DataFrame:
    """One row with the number of rows; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(out))


def count_by_key(df: DataFrame, key: str | Sequence[str], out: str = "n") -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def count_by_predicate(df: DataFrame, predicate: Column, flag: str = "flag", out: str = "n") -> DataFrame:
    """Count rows by a boolean expression; NULL forms its own group."""
    return df.groupBy(predicate.alias(flag)).agg(F.count(F.lit(1)).alias(out))


def frequent_keys(
    df: DataFrame, key: str, threshold: int = 20, inclusive: bool = False, out: str = "n"
) -> DataFrame:
    """Keys seen more than ``threshold`` times (at least, when inclusive)."""
    counts = count_by_key(df, key, out)
    cond = F.col(out) >= threshold if inclusive else F.col(out) > threshold
    return counts.where(cond)


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def array_elements(df: DataFrame, col: str, indexes: Mapping[str, int], keep: Sequence[str] = ()) -> DataFrame:
    """Zero-based element access; a NULL or short array gives NULL."""
    return df.select(*keep, *[F.get(F.col(col), i).alias(name) for name, i in indexes.items()])


def cast_with_default(col: Column, dtype: str, default=0) -> Column:
    """Numeric text to a number: empty text gives ``default``, unreadable
    text gives NULL."""
    return F.when(col == "", F.lit(default).cast(dtype)).otherwise(col.try_cast(dtype))


def pin_column(df: DataFrame, col: str) -> DataFrame:
    """Fix an expensive computed column behind a one-row generator.

    Filter pushdown and projection collapsing substitute a column's whole
    expression wherever it is read; for a parse result read by several
    filters and keys that means parsing each row several times. Neither
    rewrite crosses a generator, so the value is computed once per row.
    """
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.explode(F.array(col)).alias(col))


def filter_well_formed(
    lines: DataFrame, sep: str, exactly: int | None = None, at_least: int | None = None,
    line_col: str = "line",
) -> DataFrame:
    """Keep non-empty lines whose field count (trailing empty fields not
    counted) is ``exactly`` or ``at_least`` the given number."""
    from clickscope.functions.delimited import split_fields

    size = F.size(split_fields(F.col(line_col), sep))
    cond = F.col(line_col) != ""
    if exactly is not None:
        cond = cond & (size == exactly)
    if at_least is not None:
        cond = cond & (size >= at_least)
    return lines.where(cond)
