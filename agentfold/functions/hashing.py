"""Hashes used as ids and change detectors.

``record_hash`` encodes each business value as ``<length>:<text>`` and NULL
as ``~`` before hashing, so that ``('a', NULL)``, ``(NULL, 'a')`` and
``('a', '')`` all hash differently.  Timestamps are rendered in UTC with
microseconds and decimals with their declared two places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DecimalType, TimestampType, ArrayType


def sha256_hex(c: Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes of a string column (NULL stays NULL)."""
    return F.sha2(c, 256)


def internal_id(agent_id: Column) -> Column:
    """Stable internal id of an agent: SHA-256 of its public id."""
    return sha256_hex(agent_id)


def _as_text(c: Column, dtype: DataType | None) -> Column:
    if isinstance(dtype, TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(dtype, DecimalType):
        return c.cast(DecimalType(38, dtype.scale)).cast("string")
    if isinstance(dtype, ArrayType):
        return F.to_json(c)
    return c.cast("string")


def encode_value(c: Column, dtype: DataType | None = None) -> Column:
    text = _as_text(c, dtype)
    return F.when(text.isNull(), F.lit("~")).otherwise(
        F.concat(F.length(text).cast("string"), F.lit(":"), text)
    )


def record_hash(cols: list[tuple[Column, DataType | None]]) -> Column:
    """SHA-256 over the length-prefixed encoding of the given (column, type) pairs."""
    return sha256_hex(F.concat(*[encode_value(c, t) for c, t in cols]))
