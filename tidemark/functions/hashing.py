"""Content fingerprints, shard ids and 256-bit checksums as column expressions.

Everything here stays inside Spark's JVM expressions; the byte layout is built
from the DataFrame schema on the driver, once, and evaluated per row on the
executors.

Fingerprint (compatible with the document verifier): SHA-256 over, for each
top-level field in key order, the key's UTF-8 bytes followed by the tagged
value. Keys are ordered by UTF-16 code units (Java string order). Value tags::

    0 unset   1 string   2 integer   3 double   4 boolean   5 timestamp
    6 null    7 reference   8 geo point   9 array   10 map   11 bytes

Integers and doubles are 8 bytes big-endian (doubles as raw IEEE-754 bits, so
-0.0 and 0.0 differ), booleans one byte, timestamps 8 bytes of seconds and 4 of
nanoseconds, arrays their tagged elements in order, maps their members in key
order (key bytes, tagged value). The digest is printed as a non-negative
integer in lower-case hex without leading zeros.

That layout has no lengths, so ``{m:{a:1},z:2}`` and ``{m:{a:1,z:2}}`` collide
and the names are not hashed. The *strict* encoding length-prefixes every
variable-length value and every container and can bind the relative path, so
two strict digests are equal exactly when paths and typed values are equal.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.ordering import floor_div, ntz_micros

# Value type tags of the fingerprint, in tag order.
TAG_UNSET, TAG_STRING, TAG_INTEGER, TAG_DOUBLE, TAG_BOOLEAN, TAG_TIMESTAMP = 0, 1, 2, 3, 4, 5
TAG_NULL, TAG_REFERENCE, TAG_GEO, TAG_ARRAY, TAG_MAP, TAG_BYTES = 6, 7, 8, 9, 10, 11

# Field metadata key that marks a string as a reference or a struct as a geo point.
VALUE_KIND_METADATA = "docdb_type"

_TWO_POW_32 = 4294967296
_TWO_POW_31 = 2147483648


@dataclass(frozen=True)
class ValueHints:
    """Which typed columns carry document-model types Spark has no type for.

    Paths are dot-separated member names below the fields struct
    (``owner``, ``meta.link``). Field metadata ``{"docdb_type": "reference"}``
    or ``{"docdb_type": "geo"}`` is honoured as well.
    """

    references: frozenset[str] = field(default_factory=frozenset)
    geo_points: frozenset[str] = field(default_factory=frozenset)


def _bytes(b: bytes) -> Column:
    return F.lit(bytearray(b))


def _empty() -> Column:
    return F.unhex(F.lit(""))


def _tag(tag: int) -> Column:
    return _bytes(bytes([tag]))


def long_bytes(c: Column) -> Column:
    """8 bytes big-endian two's complement of a bigint."""
    return F.unhex(F.lpad(F.hex(c.cast("bigint")), 16, "0"))


def u32_bytes(c: Column) -> Column:
    """4 bytes big-endian of a non-negative int below 2^32."""
    return F.unhex(F.lpad(F.hex(c.cast("bigint")), 8, "0"))


def double_bits(c: Column) -> Column:
    """Raw IEEE-754 bits of a double as a bigint (keeps the sign of zero)."""
    return F.reflect(F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"),
                     c.cast("double")).cast("bigint")


def utf16_sort_key(name: str) -> bytes:
    """Java string order: compare UTF-16 code units."""
    return name.encode("utf-16-be")


def _kind(path: str, meta: dict | None, hints: ValueHints) -> str | None:
    if meta and meta.get(VALUE_KIND_METADATA):
        return meta[VALUE_KIND_METADATA]
    if path in hints.references:
        return "reference"
    if path in hints.geo_points:
        return "geo"
    return None


def _sized(c: Column, strict: bool) -> Column:
    """Variable-length bytes, length-prefixed in strict mode."""
    return F.concat(u32_bytes(F.octet_length(c)), c) if strict else c


def _timestamp_bytes(c: Column, dt: T.DataType) -> Column:
    micros = ntz_micros(c) if isinstance(dt, T.TimestampNTZType) else F.unix_micros(c)
    seconds = floor_div(micros, 1_000_000)
    nanos = F.pmod(micros, F.lit(1_000_000)) * 1000
    return F.concat(long_bytes(seconds), u32_bytes(nanos))


def encode_value(c: Column, dt: T.DataType, path: str, hints: ValueHints,
                 strict: bool = False, meta: dict | None = None) -> Column:
    """Tagged bytes of one value (never null: a SQL NULL is tag 6)."""
    kind = _kind(path, meta, hints)
    if isinstance(dt, T.NullType):
        return _tag(TAG_NULL)
    if kind == "reference":
        body = F.concat(_tag(TAG_REFERENCE), _sized(F.encode(c.cast("string"), "UTF-8"), strict))
    elif kind == "geo":
        body = F.concat(_tag(TAG_GEO), long_bytes(double_bits(c.getField("latitude"))),
                        long_bytes(double_bits(c.getField("longitude"))))
    elif isinstance(dt, T.StringType):
        body = F.concat(_tag(TAG_STRING), _sized(F.encode(c, "UTF-8"), strict))
    elif isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        body = F.concat(_tag(TAG_INTEGER), long_bytes(c))
    elif isinstance(dt, (T.DoubleType, T.FloatType)):
        body = F.concat(_tag(TAG_DOUBLE), long_bytes(double_bits(c)))
    elif isinstance(dt, T.BooleanType):
        body = F.concat(_tag(TAG_BOOLEAN), F.when(c, _bytes(b"\x01")).otherwise(_bytes(b"\x00")))
    elif isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        body = F.concat(_tag(TAG_TIMESTAMP), _timestamp_bytes(c, dt))
    elif isinstance(dt, T.BinaryType):
        body = F.concat(_tag(TAG_BYTES), _sized(c, strict))
    elif isinstance(dt, T.ArrayType):
        elements = F.aggregate(
            c, _empty(),
            lambda acc, e: F.concat(acc, encode_value(e, dt.elementType, path + "[]", hints, strict)))
        prefix = F.concat(_tag(TAG_ARRAY), u32_bytes(F.size(c))) if strict else _tag(TAG_ARRAY)
        body = F.concat(prefix, elements)
    elif isinstance(dt, T.StructType):
        body = F.concat(_tag(TAG_MAP), encode_members(c, dt, hints, strict, prefix=path + "."))
    elif isinstance(dt, T.MapType):
        entries = F.array_sort(
            F.map_entries(c),
            lambda l, r: F.when(F.encode(l.key, "UTF-16BE") < F.encode(r.key, "UTF-16BE"), -1)
            .when(F.encode(l.key, "UTF-16BE") > F.encode(r.key, "UTF-16BE"), 1).otherwise(0))
        members = F.aggregate(
            entries, _empty(),
            lambda acc, e: F.concat(acc, _sized(F.encode(e.key, "UTF-8"), strict),
                                    encode_value(e.value, dt.valueType, path + ".*", hints, strict)))
        prefix = F.concat(_tag(TAG_MAP), u32_bytes(F.size(c))) if strict else _tag(TAG_MAP)
        body = F.concat(prefix, members)
    else:
        raise TypeError(f"no document-model encoding for {dt.simpleString()} at {path!r}")
    return F.when(c.isNull(), _tag(TAG_NULL)).otherwise(body)


def encode_members(c: Column, schema: T.StructType, hints: ValueHints, strict: bool = False,
                   prefix: str = "") -> Column:
    """Members of a struct in key order: key bytes, then the tagged value."""
    ordered = sorted(schema.fields, key=lambda f: utf16_sort_key(f.name))
    pieces: list[Column] = []
    if strict:
        pieces.append(u32_bytes(F.lit(len(ordered))))
    for f in ordered:
        key = f.name.encode("utf-8")
        if strict:
            key = len(key).to_bytes(4, "big") + key
        pieces.append(_bytes(key))
        pieces.append(encode_value(c.getField(f.name), f.dataType, prefix + f.name, hints, strict,
                                   f.metadata))
    return F.concat(*pieces) if pieces else _empty()


def hex_without_leading_zeros(hex_digest: Column) -> Column:
    """Print a hex digest as a non-negative integer: no leading zeros, '0' for zero."""
    return F.regexp_replace(F.lower(hex_digest), "^0+(?=.)", "")


def fingerprint_digest(fields: Column, schema: T.StructType, hints: ValueHints) -> Column:
    """64-character SHA-256 hex of the verifier layout; null when fields are null."""
    return F.when(fields.isNotNull(), F.sha2(encode_members(fields, schema, hints), 256))


def fingerprint(fields: Column, schema: T.StructType, hints: ValueHints) -> Column:
    """Content hash of a typed fields struct, printed as in the verifier."""
    return hex_without_leading_zeros(fingerprint_digest(fields, schema, hints))


def strict_fields_digest(fields: Column, schema: T.StructType, hints: ValueHints) -> Column:
    """Collision-free digest of typed field values alone (for field equality)."""
    body = F.when(fields.isNull(), _tag(TAG_NULL)).otherwise(
        F.concat(_tag(TAG_MAP), encode_members(fields, schema, hints, strict=True)))
    return F.sha2(body, 256)


def strict_digest(path: Column, fields: Column, schema: T.StructType, hints: ValueHints) -> Column:
    """Digest binding the relative path and the length-prefixed typed values."""
    path_bytes = F.encode(path, "UTF-8")
    body = F.when(fields.isNull(), _tag(TAG_NULL)).otherwise(
        F.concat(_tag(TAG_MAP), encode_members(fields, schema, hints, strict=True)))
    return F.sha2(F.concat(u32_bytes(F.octet_length(path_bytes)), path_bytes, body), 256)


def java_string_hash(s: Column) -> Column:
    """``String.hashCode()`` of a string: h = 31*h + unit over UTF-16 code units, as int.

    Evaluated by the JVM's own ``String.hashCode`` through ``reflect``
    (``java.util.Objects.hashCode`` takes the string as an ``Object``), so it is
    exact by construction and costs one call per row.
    """
    return F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), s).cast("int")


def java_string_hash_folded(s: Column) -> Column:
    """The same hash as :func:`java_string_hash`, folded unit by unit in SQL.

    Kept for engines or settings where ``reflect`` is disabled: longs modulo
    2^32, read as a signed 32-bit value at the end (ANSI mode rejects int
    overflow). About twenty times slower.
    """
    hx = F.hex(F.encode(s, "UTF-16BE"))
    units = (F.length(hx) / 4).cast("int")
    folded = F.aggregate(
        F.sequence(F.lit(0), units - 1),
        F.lit(0).cast("bigint"),
        lambda acc, i: F.pmod(acc * 31 + F.conv(hx.substr(i * 4 + 1, F.lit(4)), 16, 10).cast("bigint"),
                              F.lit(_TWO_POW_32)))
    unsigned = F.when(units > 0, folded).otherwise(F.lit(0).cast("bigint"))
    return F.when(unsigned >= _TWO_POW_31, unsigned - _TWO_POW_32).otherwise(unsigned).cast("int")


def shard_of(path: Column, shards: int = 100) -> Column:
    """Verification shard: ``|hashCode(path) % shards|`` with a truncating remainder."""
    return F.abs(java_string_hash(path) % F.lit(shards)).cast("int")


XOR_LANES = 8


def digest_lanes(hex_digest: Column) -> list[Column]:
    """Split a 64-character hex digest into eight 32-bit lanes (as bigints)."""
    padded = F.lpad(hex_digest, 64, "0")
    return [F.conv(padded.substr(8 * i + 1, 8), 16, 10).cast("bigint") for i in range(XOR_LANES)]


def lanes_to_hex(lanes: list[Column]) -> Column:
    """Reassemble XOR-ed lanes into lower-case hex without leading zeros."""
    return hex_without_leading_zeros(F.concat(*[F.lpad(F.hex(l), 8, "0") for l in lanes]))
