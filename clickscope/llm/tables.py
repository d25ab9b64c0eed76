"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space as a character class: space, tab, line feed, vertical
#: tab, form feed and carriage return.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def uniform(*key: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) drawn from ``key``."""
    bits = F.shiftrightunsigned(F.xxhash64(*key), 11)
    return bits / F.lit(float(1 << 53))


def training_rows(doc_id: Column) -> Column:
    """Documents a model may learn from: two thirds by checksum of the id.
    The remaining third measures accuracy on unseen documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of ``column`` in each part hold at most
    ``max_bytes``; a longer text is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    first, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if held + size > max_bytes and row > first:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += size
    if batch.num_rows > first:
        yield batch.slice(first)
