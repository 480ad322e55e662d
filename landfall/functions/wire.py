"""Fields of the broker wire frame.

A framed value is a magic byte (0), a 4-byte big-endian schema id and then one
Avro binary datum. These are native expressions over the BINARY column; nothing
is validated here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unsigned_byte(value: Column, position: int) -> Column:
    return F.conv(F.hex(F.substring(value, position, 1)), 16, 10).cast("bigint")


def magic_byte(value: Column | str) -> Column:
    """First byte as 0-255; NULL when the value is NULL or empty."""
    v = _col(value)
    return F.when(F.octet_length(v) >= 1, _unsigned_byte(v, 1).cast("int"))


def schema_id(value: Column | str) -> Column:
    """Bytes 2-5 as an unsigned big-endian integer; NULL when shorter than 5 bytes."""
    v = _col(value)
    return F.when(F.octet_length(v) >= HEADER_BYTES,
                  F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint"))


def datum(value: Column | str) -> Column:
    """The value without its first 5 bytes: empty when 5 bytes or fewer, NULL when NULL."""
    v = _col(value)
    return F.when(F.octet_length(v) > HEADER_BYTES, F.substring(v, F.lit(HEADER_BYTES + 1), F.octet_length(v))) \
        .when(v.isNotNull(), F.lit(b"").cast("binary"))


def well_framed(value: Column | str) -> Column:
    """True when the value has a full header and a zero magic byte."""
    v = _col(value)
    return (F.octet_length(v) >= HEADER_BYTES) & (F.substring(v, 1, 1) == F.lit(b"\x00"))
