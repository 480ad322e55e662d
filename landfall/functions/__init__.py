"""Column-level functions: time partition values, wire header fields, Avro decoding."""

from landfall.functions.timecols import (
    client_date,
    client_timestamp,
    epoch_micros_utc,
    ingest_date,
    ingest_hour,
    minute_bucket,
    utc_date_string,
)
from landfall.functions.wire import datum, magic_byte, schema_id

__all__ = [
    "client_date",
    "client_timestamp",
    "datum",
    "epoch_micros_utc",
    "ingest_date",
    "ingest_hour",
    "magic_byte",
    "minute_bucket",
    "schema_id",
    "utc_date_string",
]
