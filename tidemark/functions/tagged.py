"""Fingerprints of schemaless documents: JSON with a type tag on every value.

Each value is a one-key object naming its type::

    {"n": {"integer": 42}, "at": {"timestamp": [1000, 0]},
     "xs": {"array": [{"string": "a"}, {"null": null}]}}

and ``{}`` is the unset value. Such documents have mixed arrays and unbounded
nesting, so no Spark schema fits them; they are parsed and hashed by one
Arrow-batched pandas UDF whose per-row work is a small recursive encoder.
The digests equal the typed ones for the same values (see
:mod:`tidemark.functions.hashing` for the byte layout).
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import ship_with_tasks

ship_with_tasks(__name__)

# Type names of the tagged JSON and their fingerprint tags.
TYPE_TAGS = {
    "string": 1, "integer": 2, "double": 3, "boolean": 4, "timestamp": 5, "null": 6,
    "reference": 7, "geo": 8, "array": 9, "map": 10, "bytes": 11,
}


def _int_or_negative_zero(text: str):
    # JSON "-0" must stay a negative zero when it is a double's value.
    return -0.0 if text.strip() == "-0" else int(text)


def parse_body(body: str) -> dict:
    return json.loads(body, parse_int=_int_or_negative_zero)


def _sized(b: bytes, strict: bool) -> bytes:
    return len(b).to_bytes(4, "big") + b if strict else b


def _key_order(keys) -> list[str]:
    return sorted(keys, key=lambda k: k.encode("utf-16-be"))


def encode_tagged(value: dict, strict: bool = False) -> bytes:
    """Tagged bytes of one value object."""
    if not value:
        return b"\x00"
    if len(value) != 1:
        raise ValueError(f"a tagged value needs exactly one type key: {sorted(value)}")
    kind, x = next(iter(value.items()))
    tag = TYPE_TAGS[kind]
    if kind in ("string", "reference"):
        body = _sized(x.encode("utf-8"), strict)
    elif kind == "integer":
        body = struct.pack(">q", int(x))
    elif kind == "double":
        body = struct.pack(">d", float(x))
    elif kind == "boolean":
        body = b"\x01" if x else b"\x00"
    elif kind == "timestamp":
        body = struct.pack(">qi", int(x[0]), int(x[1]))
    elif kind == "null":
        body = b""
    elif kind == "geo":
        body = struct.pack(">dd", float(x[0]), float(x[1]))
    elif kind == "array":
        inner = b"".join(encode_tagged(e, strict) for e in x)
        body = (len(x).to_bytes(4, "big") + inner) if strict else inner
    elif kind == "map":
        body = encode_members(x, strict)
    else:
        body = _sized(base64.b64decode(x), strict)
    return bytes([tag]) + body


def encode_members(members: dict, strict: bool = False) -> bytes:
    """Members in UTF-16 key order: key bytes, then the tagged value."""
    out = [len(members).to_bytes(4, "big")] if strict else []
    for k in _key_order(members):
        out.append(_sized(k.encode("utf-8"), strict))
        out.append(encode_tagged(members[k], strict))
    return b"".join(out)


def tagged_digests_of(body: str) -> tuple[str, str]:
    """(verifier digest hex, strict digest hex) of one tagged JSON body."""
    doc = parse_body(body)
    verifier = hashlib.sha256(encode_members(doc)).hexdigest()
    strict = hashlib.sha256(b"\x0a" + encode_members(doc, strict=True)).hexdigest()
    return verifier, strict


DIGESTS_TYPE = T.StructType([
    T.StructField("digest", T.StringType()),
    T.StructField("fields_digest", T.StringType()),
])


@F.pandas_udf(DIGESTS_TYPE)
def _tagged_digests(bodies: pd.Series) -> pd.DataFrame:
    pairs = [tagged_digests_of(b) if b is not None else (None, None) for b in bodies]
    return pd.DataFrame(pairs, columns=["digest", "fields_digest"])


def tagged_digests(body: Column) -> Column:
    """Struct of ``digest`` (verifier layout, 64 hex) and ``fields_digest`` (strict)."""
    return _tagged_digests(body)


def relink_value(value: dict, old: str, new: str) -> int:
    """Replace the prefix ``old`` of all references in a value object by ``new``, in place; returns how many had it."""
    changed = 0
    for kind, x in value.items():
        if kind == "reference" and x.startswith(old):
            value[kind] = new + x[len(old):]
            changed += 1
        elif kind in ("array", "map"):
            changed += sum(relink_value(v, old, new) for v in (x if kind == "array" else x.values()))
    return changed


def relinked(body: Column, old: str, new: str) -> Column:
    """Struct of the ``body`` with references moved from the prefix ``old`` to ``new``, and their number ``relinked``.

    A body without such references stays as it is, byte for byte.
    """
    @F.pandas_udf("body string, relinked bigint")
    def relink(bodies: pd.Series) -> pd.DataFrame:
        out = []
        for text in bodies:
            members = parse_body(text) if text is not None else {}
            changed = sum(relink_value(v, old, new) for v in members.values())
            out.append((json.dumps(members) if changed else text, changed))
        return pd.DataFrame(out, columns=["body", "relinked"])

    return relink(body)


def _value_types(value: dict, path: str, found: set) -> None:
    kind, x = next(iter(value.items()), ("unset", None))
    found.add((path, kind))
    if kind == "array":
        for v in x:
            _value_types(v, path + "[]", found)
    elif kind == "map":
        _member_types(x, path, found)


def _member_types(members: dict, path: str, found: set) -> None:
    for key, value in members.items():
        escaped = key.replace("~", "~0").replace("/", "~1").replace("[", "~2")
        _value_types(value, f"{path}/{escaped}", found)


FIELD_TYPES_TYPE = T.ArrayType(T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("type", T.StringType()),
]))


@F.pandas_udf(FIELD_TYPES_TYPE)
def _field_types(bodies: pd.Series) -> pd.Series:
    out = []
    for text in bodies:
        found: set = set()
        _member_types(parse_body(text) if text is not None else {}, "", found)
        out.append([{"field": f, "type": t} for f, t in found])
    return pd.Series(out, dtype=object)


def field_types(body: Column) -> Column:
    """The distinct (``field``, ``type``) pairs of a body's values at any depth.

    A field is a path of ``/key`` for members and ``[]`` for array elements;
    ``~``, ``/`` and ``[`` in keys are written ``~0``, ``~1`` and ``~2``.
    """
    return _field_types(body)
