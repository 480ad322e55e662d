"""Column helpers shared by the text operators; all of them run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space separates words; everything else, other Unicode spaces included, belongs to a word.
SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` reads it.

    A plain column reference inside a higher-order function may be replaced by
    its expression, which would then run again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column], body: Callable[[Callable[[Column], Column]], Column],
            block: int = 512) -> Column:
    """``body(before)``, where ``before(i)`` combines the first ``i`` of the whole numbers ``values``, starting from 0.

    Totals are kept per block of values and per block, so that long arrays are not copied for every value.
    ``values`` must not be empty.
    """
    def totals(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array(F.lit(0)), lambda t, x: F.array_append(t, combine(F.element_at(t, -1), x)))

    def place(i: Column) -> Column:
        return F.floor(i / block).cast("int")

    blocks = F.transform(F.sequence(F.lit(0), place(F.size(values) - 1)),
                         lambda b: totals(F.slice(values, b * block + 1, F.lit(block))))
    return let(blocks, lambda inner: let(totals(F.transform(inner, lambda t: F.element_at(t, -1))), lambda outer: body(
        lambda i: combine(F.get(outer, place(i)), F.get(F.get(inner, place(i)), i % block)))))


def words(text: Column) -> Column:
    """Words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def row_key(text: Column) -> Column:
    """64-bit key of a text that, beside its id, tells repeated ids with different texts apart; null has its own."""
    return F.when(text.isNull(), F.lit(0)).otherwise(F.xxhash64(text))
