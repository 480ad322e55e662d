"""Writes and reads single Avro datums, one value at a time."""

import struct

import pyarrow as pa
from landfall.functions.avro_schemas import Schema, parse_schema


def _write_long(n: int, out: bytearray) -> None:
    z = ((n << 1) ^ (n >> 63)) & ((1 << 64) - 1)
    while z > 0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)


def _encode(s: Schema, v, out: bytearray) -> None:
    t = s.type
    if t == "null":
        return
    if t == "boolean":
        out.append(1 if v else 0)
    elif t in ("int", "long"):
        _write_long(int(v), out)
    elif t == "float":
        out += struct.pack("<f", v)
    elif t == "double":
        out += struct.pack("<d", v)
    elif t in ("bytes", "string"):
        raw = v.encode("utf-8") if isinstance(v, str) else bytes(v)
        _write_long(len(raw), out)
        out += raw
    elif t == "fixed":
        out += bytes(v)
    elif t == "enum":
        _write_long(s.symbols.index(v), out)
    elif t == "array":
        if v:
            _write_long(len(v), out)
            for item in v:
                _encode(s.items, item, out)
        _write_long(0, out)
    elif t == "map":
        items = list(v.items()) if isinstance(v, dict) else list(v)
        if items:
            _write_long(len(items), out)
            for k, item in items:
                _encode(Schema("string"), k, out)
                _encode(s.values, item, out)
        _write_long(0, out)
    elif t == "record":
        for f in s.fields:
            _encode(f.schema, v.get(f.name), out)
    elif t == "union":
        for i, b in enumerate(s.branches):
            if (v is None) == (b.type == "null"):
                _write_long(i, out)
                _encode(b, v, out)
                return
        raise ValueError("no union branch for value")


def encode_datum(schema, value) -> bytes:
    """Avro binary encoding of ``value``."""
    out = bytearray()
    _encode(parse_schema(schema), value, out)
    return bytes(out)


class Damaged(ValueError):
    """The library finds no value in a datum."""


def plain_value(s: Schema, data: bytes, at: int):
    """The value of schema ``s`` at a position and the position after it, read step by step; IndexError past the end."""
    def number(at):
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return (value >> 1) ^ -(value & 1), at

    def taken(size, at):
        if size < 0 or at + size > len(data):
            raise IndexError(size)
        return data[at:at + size], at + size

    if s.type == "null":
        return None, at
    if s.type == "boolean":
        return data[at] == 1, at + 1
    if s.type in ("int", "long"):
        return number(at)
    if s.type == "double":
        raw, at = taken(8, at)
        return struct.unpack("<d", raw)[0], at
    if s.type == "string":
        raw, at = taken(*number(at))
        return raw.decode("utf-8", "replace"), at
    if s.type in ("enum", "union"):
        index, at = number(at)
        if index < 0:
            raise IndexError(index)
        return (s.symbols[index], at) if s.type == "enum" else plain_value(s.branches[index], data, at)
    if s.type == "record":
        record = {}
        for f in s.fields:
            record[f.name], at = plain_value(f.schema, data, at)
        return record, at
    values = []
    while True:
        count, at = number(at)
        if not count:
            return values, at
        if count < 0:
            count, (_, at) = -count, number(at)
        for _ in range(count):
            if s.type == "map":
                key, at = plain_value(Schema("string"), data, at)
            value, at = plain_value(s.items or s.values, data, at)
            values.append((key, value) if s.type == "map" else value)
