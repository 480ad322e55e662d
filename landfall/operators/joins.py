"""Joins against side tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Side tables within both bounds are broadcast; larger ones take a shuffle join.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows and ``max_bytes`` bytes, else ``df`` unchanged.

    Bytes are measured on the rows written out as JSON. The check reads at most
    ``max_rows + 1`` rows, so it stays cheap even when the side table turns out
    to be large; AQE may still pick a broadcast at run time from real sizes.
    """
    width = F.octet_length(F.to_json(F.struct("*")))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width)).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def semi_join_small(df: DataFrame, small: DataFrame, on: list[str], how: str = "left_semi") -> DataFrame:
    """Semi or anti join of ``df`` with a small keyed side table."""
    return df.join(bounded_broadcast(small.select(*on).dropDuplicates(on)), on, how).select(*df.columns)
