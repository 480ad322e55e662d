"""Avro schemas: parsing, Spark types, defaults and compatibility of versions."""

from __future__ import annotations

import json
from decimal import Decimal
from typing import Any

from pyspark.sql import types as T

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")
NAMED = ("record", "enum", "fixed")

# Numeric and text promotions allowed by the Avro specification, writer -> readers.
PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}

_NO_DEFAULT = object()


class Schema:
    """A parsed Avro schema node."""

    __slots__ = ("type", "name", "fields", "symbols", "items", "values",
                 "branches", "size", "logical", "precision", "scale", "default_symbol")

    def __init__(self, type_: str):
        self.type = type_
        self.name = None
        self.fields: list[Field] = []
        self.symbols: list[str] = []
        self.items = None
        self.values = None
        self.branches: list[Schema] = []
        self.size = 0
        self.logical = None
        self.precision = 0
        self.scale = 0
        self.default_symbol = None

    @property
    def nullable_member(self) -> "Schema | None":
        """For a two-branch union with one ``null`` branch, the other branch."""
        if self.type != "union":
            return None
        non_null = [b for b in self.branches if b.type != "null"]
        if len(non_null) == 1 and len(self.branches) == 2:
            return non_null[0]
        return None


class Field:
    __slots__ = ("name", "schema", "default", "aliases")

    def __init__(self, name: str, schema: Schema, default: Any, aliases: list[str]):
        self.name = name
        self.schema = schema
        self.default = default
        self.aliases = aliases

    @property
    def has_default(self) -> bool:
        return self.default is not _NO_DEFAULT


def parse_schema(schema: str | dict | list) -> Schema:
    """Parse Avro schema JSON text (or its decoded JSON value)."""
    if isinstance(schema, str):
        text = schema.strip()
        if text.startswith(("{", "[", '"')):
            schema = json.loads(text)
    return _parse(schema, {}, None)


def _full_name(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


def _parse(node: Any, names: dict[str, Schema], namespace: str | None) -> Schema:
    if isinstance(node, str):
        if node in PRIMITIVES:
            return Schema(node)
        ref = names.get(_full_name(node, namespace)) or names.get(node)
        if ref is None:
            raise ValueError(f"unknown Avro type {node!r}")
        return ref
    if isinstance(node, list):
        s = Schema("union")
        s.branches = [_parse(b, names, namespace) for b in node]
        return s
    if not isinstance(node, dict):
        raise ValueError(f"bad Avro schema node {node!r}")
    t = node.get("type")
    if isinstance(t, (dict, list)) and len(node) == 1:
        return _parse(t, names, namespace)
    if isinstance(t, (dict, list)):
        return _parse(t, names, namespace)
    if t in NAMED:
        s = Schema(t)
        ns = node.get("namespace", namespace)
        s.name = _full_name(node["name"], ns)
        ns = s.name.rsplit(".", 1)[0] if "." in s.name else ns
        names[s.name] = s
        if t == "record":
            for f in node.get("fields", []):
                s.fields.append(Field(f["name"], _parse(f["type"], names, ns),
                                      f.get("default", _NO_DEFAULT), f.get("aliases", [])))
        elif t == "enum":
            s.symbols = list(node["symbols"])
            s.default_symbol = node.get("default")
        else:
            s.size = int(node["size"])
    elif t == "array":
        s = Schema("array")
        s.items = _parse(node["items"], names, namespace)
    elif t == "map":
        s = Schema("map")
        s.values = _parse(node["values"], names, namespace)
    elif t in PRIMITIVES:
        s = Schema(t)
    else:
        return _parse(t, names, namespace)
    logical = node.get("logicalType")
    if logical:
        s.logical = logical
        s.precision = int(node.get("precision", 0))
        s.scale = int(node.get("scale", 0))
    return s


def top_level_fields(schema: str | dict) -> list[str]:
    """Names of a record schema's top-level fields, in schema order."""
    return [f.name for f in parse_schema(schema).fields]


def spark_type(s: Schema) -> T.DataType:
    """The Spark type a decoded value of ``s`` has. All fields are nullable."""
    t = s.type
    if t == "null":
        return T.NullType()
    if t == "boolean":
        return T.BooleanType()
    if t == "int":
        if s.logical == "date":
            return T.DateType()
        return T.IntegerType()
    if t == "long":
        if s.logical in ("timestamp-millis", "timestamp-micros"):
            return T.TimestampType()
        if s.logical in ("local-timestamp-millis", "local-timestamp-micros"):
            return T.TimestampNTZType()
        return T.LongType()
    if t == "float":
        return T.FloatType()
    if t == "double":
        return T.DoubleType()
    if t in ("bytes", "fixed"):
        if s.logical == "decimal":
            return T.DecimalType(s.precision, s.scale)
        return T.BinaryType()
    if t in ("string", "enum"):
        return T.StringType()
    if t == "record":
        return T.StructType([T.StructField(f.name, spark_type(f.schema), True) for f in s.fields])
    if t == "array":
        return T.ArrayType(spark_type(s.items), True)
    if t == "map":
        return T.MapType(T.StringType(), spark_type(s.values), True)
    if t == "union":
        member = s.nullable_member
        if member is not None:
            return spark_type(member)
        non_null = [b for b in s.branches if b.type != "null"]
        kinds = sorted(b.type for b in non_null)
        if kinds == ["int", "long"]:
            return T.LongType()
        if kinds == ["double", "float"]:
            return T.DoubleType()
        if len(non_null) == 1:
            return spark_type(non_null[0])
        return T.StructType([T.StructField(f"member{i}", spark_type(b), True)
                             for i, b in enumerate(non_null)])
    raise ValueError(f"no Spark type for Avro {t}")


def struct_type(schema: str | dict) -> T.StructType:
    """Spark struct type of a record schema given as JSON."""
    st = spark_type(parse_schema(schema))
    if not isinstance(st, T.StructType):
        raise ValueError("payload schema must be a record")
    return st


def promotable(old: Schema, new: Schema) -> bool:
    """Whether values written as ``old`` may be read as the other type ``new``."""
    return new.type in PROMOTIONS.get(old.type, ())


def branch_for(w: Schema, r: Schema) -> int | None:
    """Index of the branch of the reader union ``r`` that values written as ``w`` belong to."""
    def last_name(s: Schema) -> str | None:
        return s.name and s.name.rsplit(".", 1)[-1]

    rules = (lambda b: b.type == w.type and b.name == w.name,
             lambda b: b.type == w.type and last_name(b) == last_name(w),
             lambda b: promotable(w, b))
    return next((i for rule in rules for i, b in enumerate(r.branches) if rule(b)), None)


def union_member(r: Schema, index: int) -> str | None:
    """Field that holds branch ``index`` where Spark shows the union as a struct; None where it shows the value itself."""
    others = [i for i, b in enumerate(r.branches) if b.type != "null"]
    if isinstance(spark_type(r), T.StructType) and len(others) > 1 and index in others:
        return f"member{others.index(index)}"
    return None


def default_value(s: Schema, value: Any) -> Any:
    """A JSON field default converted to the Spark representation of ``s``."""
    t = s.type
    if t == "union":
        inner, member = default_value(s.branches[0], value), union_member(s, 0)
        return {member: inner} if member else inner
    if value is None or t == "null":
        return None
    if t in ("bytes", "fixed"):
        raw = value.encode("latin-1") if isinstance(value, str) else bytes(value)
        if s.logical == "decimal":
            return Decimal(int.from_bytes(raw, "big", signed=True)).scaleb(-s.scale)
        return raw
    if t in ("float", "double"):
        return float(value)
    if t in ("int", "long"):
        return int(value)
    if t == "array":
        return [default_value(s.items, v) for v in value]
    if t == "map":
        return [(k, default_value(s.values, v)) for k, v in value.items()]
    if t == "record":
        out = {}
        for f in s.fields:
            if f.name in value:
                out[f.name] = default_value(f.schema, value[f.name])
            elif f.has_default:
                out[f.name] = default_value(f.schema, f.default)
            else:
                out[f.name] = None
        return out
    return value


def _compatible_type(old: Schema, new: Schema) -> bool:
    """Whether data written as ``old`` can be read as ``new``, by the landing rules."""
    if new.type == "union":
        if old.type == "union":
            return all(any(_compatible_type(ob, nb) for nb in new.branches) for ob in old.branches)
        return any(_compatible_type(old, nb) for nb in new.branches)
    if old.type == "union":
        return False
    if old.type == new.type:
        if old.type == "record":
            return _first_incompatible_field(old, new) is None
        if old.type == "enum":
            return set(old.symbols) <= set(new.symbols)
        if old.type == "array":
            return _compatible_type(old.items, new.items)
        if old.type == "map":
            return _compatible_type(old.values, new.values)
        if old.type == "fixed":
            return old.size == new.size
        return True
    return promotable(old, new)


def _first_incompatible_field(old: Schema, new: Schema) -> str | None:
    old_fields = {f.name: f for f in old.fields}
    for nf in new.fields:
        of = old_fields.get(nf.name)
        if of is None:
            if not nf.has_default:
                return nf.name
        elif not _compatible_type(of.schema, nf.schema):
            return nf.name
    return None


def first_incompatible_field(previous: str, current: str) -> str | None:
    """First top-level field of ``current`` that cannot read ``previous`` data, or None."""
    return _first_incompatible_field(parse_schema(previous), parse_schema(current))
