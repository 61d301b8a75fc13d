"""Words of a text: runs of characters other than ASCII white space."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes, nulls as empty ones.

    ``bytes.split()`` cuts at exactly the white space that ``WORD`` excludes,
    and ``bytes.lower()`` changes only A to Z."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]
