"""Time columns of a landed record.

All values are computed from the instant's microseconds since the epoch, so they
are UTC whatever ``spark.sql.session.timeZone`` says, and they stay native,
code-generated Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Device time text the landing job accepts: yyyy-MM-dd'T'HH:mm:ss with ASCII digits,
# hour 00-23 and minute and second 00-59.
CLIENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros_utc(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC of a TIMESTAMP column."""
    return F.unix_micros(_col(ts))


def utc_date_string(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp as yyyy-MM-dd."""
    days = F.floor(epoch_micros_utc(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def ingest_date(ts: Column | str) -> Column:
    """The ``dt`` partition value: UTC date of the broker time, yyyy-MM-dd."""
    return utc_date_string(ts)


def ingest_hour(ts: Column | str) -> Column:
    """The ``hour`` partition value: UTC hour of the broker time, '00' to '23'."""
    hour = F.floor(F.pmod(epoch_micros_utc(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR))
    return F.lpad(hour.cast("string"), 2, "0")


def minute_bucket(ts: Column | str, minutes: int = 30) -> Column:
    """The ``minute`` partition value.

    The UTC minute of the hour floored to a multiple of ``minutes`` and written
    as two digits. Buckets restart every hour (they are not aligned to the
    epoch), so a width of 60 or more always gives '00'.
    """
    if int(minutes) <= 0:
        raise ValueError("minute bucket width must be a positive number of minutes")
    n = int(minutes)
    minute = F.floor(F.pmod(epoch_micros_utc(ts), F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE))
    bucket = minute - F.pmod(minute, F.lit(n))
    return F.lpad(bucket.cast("string"), 2, "0")


def client_timestamp(text: Column | str) -> Column:
    """Parse device time text as a UTC instant; anything off-pattern is NULL.

    Only exactly ``yyyy-MM-dd'T'HH:mm:ss`` with ASCII digits and a real calendar
    date parses. Fractions, zone suffixes, spaces, unpadded or full-width digits,
    hour 24 and impossible dates give NULL rather than an error.
    """
    s = _col(text)
    ok = s.rlike(CLIENT_TIME_PATTERN)

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).cast("int")

    parsed = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
        part(18, 2).cast("decimal(8,6)"), F.lit("UTC"),
    )
    return F.when(ok, parsed)


def client_date(text: Column | str) -> Column:
    """UTC calendar date (yyyy-MM-dd) of the parsed device time; NULL when it is."""
    s = _col(text)
    return F.when(client_timestamp(s).isNotNull(), F.substring(s, 1, 10))
