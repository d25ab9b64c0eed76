"""JSON text to typed columns and back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def json_extract(
    df: DataFrame, col: str, schema: DataType | str, fields: Mapping[str, str], keep: list[str] | None = None
) -> DataFrame:
    """Typed fields of JSON text by path into the parsed value
    (``{"alias": "a.b"}``); single-quoted names and strings are accepted,
    missing fields and unparsable text give NULL."""
    doc = F.from_json(F.col(col), schema, {"allowSingleQuotes": "true"})
    parsed = df.withColumn("_doc", doc)
    return parsed.select(*(keep or []), *[F.col(f"_doc.{path}").alias(name) for name, path in fields.items()])


def json_build(cols: list[str]) -> Column:
    """A JSON object of ``cols``; NULL fields are left out."""
    return F.to_json(F.struct(*cols))
