"""Plain-Python models of the document semantics, used as test oracles.

They run on rows the tests read with pyarrow, one document at a time, and
follow the written rules directly (no Spark), so a disagreement points at the
Spark plan.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
REFERENCES = {"owner"}
GEO_POINTS = {"location"}


def _key_order(keys):
    return sorted(keys, key=lambda k: k.encode("utf-16-be"))


def ns_datetime(ns: int) -> dt.datetime:
    """Naive UTC datetime of nanoseconds since the epoch, cut to microseconds."""
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=ns // 1000)


def _micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - EPOCH) // dt.timedelta(microseconds=1)


def encode_value(path: str, v) -> bytes:
    """Verifier bytes of a typed value as pyarrow returns it."""
    if v is None:
        return b"\x06"
    if path in REFERENCES:
        return b"\x07" + v.encode("utf-8")
    if path in GEO_POINTS:
        return b"\x08" + struct.pack(">dd", v["latitude"], v["longitude"])
    if isinstance(v, bool):
        return b"\x04" + (b"\x01" if v else b"\x00")
    if isinstance(v, int):
        return b"\x02" + struct.pack(">q", v)
    if isinstance(v, float):
        return b"\x03" + struct.pack(">d", v)
    if isinstance(v, str):
        return b"\x01" + v.encode("utf-8")
    if isinstance(v, bytes):
        return b"\x0b" + v
    if isinstance(v, dt.datetime):
        micros = _micros(v)
        return b"\x05" + struct.pack(">qi", micros // 1_000_000, (micros % 1_000_000) * 1000)
    if isinstance(v, list):
        return b"\x09" + b"".join(encode_value(path + "[]", e) for e in v)
    if isinstance(v, dict):
        return b"\x0a" + b"".join(k.encode("utf-8") + encode_value(f"{path}.{k}", v[k])
                                  for k in _key_order(v))
    raise TypeError(type(v))


def fingerprint(fields: dict | None) -> str | None:
    """Printed verifier fingerprint: lower-case hex without leading zeros."""
    if fields is None:
        return None
    body = b"".join(k.encode("utf-8") + encode_value(k, fields[k]) for k in _key_order(fields))
    return format(int.from_bytes(hashlib.sha256(body).digest(), "big"), "x")


def java_hash(s: str) -> int:
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def shard(path: str, shards: int = 100) -> int:
    h = java_hash(path)
    r = abs(h) % shards
    return r


def relative_path(name: str) -> str | None:
    i = name.find("/documents/")
    return None if i < 0 else name[i + len("/documents/"):]


def journal_key(name: str) -> str:
    import base64
    return base64.urlsafe_b64encode(hashlib.sha256(name.encode("utf-8")).digest()).decode().rstrip("=")


# --------------------------------------------------------------------------- migration models

SOURCE_ROOT = "projects/src-proj-41/databases/prod-db/documents/"
DEST_ROOT = "projects/dst-proj-07/databases/replica-db/documents/"
CUTOFF_NS = 1772431200000000000
BACKFILL_NS = 1772431320000000000


def rows(folder: str, table: str, columns=None) -> list[dict]:
    import pyarrow.parquet as pq
    return pq.read_table(f"{folder}/{table}.parquet", columns=columns).to_pylist()


def comparable(name: str) -> bool:
    return "/documents/" in name and "_SyncJournal" not in name


def events(folder: str, database: str = "prod-db") -> dict[str, dict]:
    """One event per event_id (rows with an event time), values of the first delivery."""
    deliveries: dict[str, list] = {}
    for r in rows(folder, "change_feed"):
        if r["database"] == database and r["event_ns"] is not None:
            deliveries.setdefault(r["event_id"], []).append(r)
    out = {}
    for event_id, rs in deliveries.items():
        r = min(rs, key=lambda x: (x["arrival_ns"], x["attempt"]))
        data = r["data"] or {}
        value, old = data.get("value"), data.get("old_value")
        vname = value["name"] if value else None
        oname = old["name"] if old else None
        out[event_id] = {
            "event_id": event_id, "event_ns": r["event_ns"],
            "first_arrival": min(x["arrival_ns"] for x in rs), "deliveries": len(rs),
            "name": vname if vname is not None else oname,
            "is_delete": False if vname is not None else (True if oname is not None else None),
            "fields": value["fields"] if vname is not None else None}
    return out


def live_mutations(folder: str) -> list[dict]:
    return [e for e in events(folder).values()
            if e["event_ns"] > CUTOFF_NS and e["name"] is not None]


def migration_winners(folder: str) -> dict[str, tuple]:
    """name -> (is_delete, fields, version) of each name's winning snapshot row or live change."""
    cands: dict[str, list] = {}
    for d in rows(folder, "source_docs", ["name", "version_ns", "fields"]):
        if comparable(d["name"]):
            cands.setdefault(d["name"], []).append(
                ((-d["version_ns"], BACKFILL_NS, 0, ""), False, d["fields"], d["version_ns"]))
    for e in live_mutations(folder):
        cands.setdefault(e["name"], []).append(
            ((-e["event_ns"], e["first_arrival"], 1, e["event_id"]), e["is_delete"], e["fields"],
             e["event_ns"]))
    out = {}
    for name, cs in cands.items():
        cs = [c for c in cs if c[3] > 0]
        if cs:
            out[name] = min(cs, key=lambda c: c[0])[1:]
    return out


def full_migration(folder: str) -> dict[str, str | None]:
    """name -> content hash of a fresh destination after snapshot + live changes."""
    return {DEST_ROOT + relative_path(name): fingerprint(fields)
            for name, (deleted, fields, _) in migration_winners(folder).items() if not deleted}


def tombstone_census(folder: str) -> dict[tuple, tuple]:
    """(root collection, age in hours before the newest mark) -> (count, oldest, newest)."""
    winners = migration_winners(folder)
    as_of = max(v for _, _, v in winners.values())
    out: dict[tuple, list] = {}
    for name, (deleted, _, v) in winners.items():
        if deleted:
            path = relative_path(name)
            key = (path.split("/")[0] if path is not None else None, (as_of - v) // 3_600_000_000_000)
            out.setdefault(key, []).append(v)
    return {k: (len(vs), min(vs), max(vs)) for k, vs in out.items()}


def live_replication(folder: str) -> dict[str, str | None]:
    """name -> content hash of the destination after every live change is applied."""
    marks = {r["journal_key"]: r["hwm_ns"] for r in rows(folder, "hwm_journal")}
    docs = {}
    for d in rows(folder, "dest_docs", ["name", "fields"]):
        if "/documents/" in d["name"]:
            docs[SOURCE_ROOT + relative_path(d["name"])] = d["fields"]
    best: dict[str, tuple] = {}
    for e in live_mutations(folder):
        key = (-e["event_ns"], e["first_arrival"], e["event_id"])
        if e["name"] not in best or key < best[e["name"]][0]:
            best[e["name"]] = (key, e)
    for name, (_, e) in best.items():
        mark = marks.get(journal_key(name)) or 0
        if e["event_ns"] > mark:
            if e["is_delete"]:
                docs.pop(name, None)
            else:
                docs[name] = e["fields"]
    return {DEST_ROOT + relative_path(n): fingerprint(f) for n, f in docs.items()}


def canon(v):
    """Canonical form for typed equality: doubles by bits, containers as tuples."""
    if isinstance(v, float):
        return ("d", struct.pack(">d", v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, list):
        return ("a", tuple(canon(e) for e in v))
    if isinstance(v, dict):
        return ("m", tuple((k, canon(v[k])) for k in sorted(v)))
    return (type(v).__name__, v)


def sides(folder: str) -> dict[str, dict[str, dict]]:
    out = {"source": {}, "destination": {}}
    for side, table in (("source", "source_docs"), ("destination", "dest_docs")):
        for d in rows(folder, table, ["name", "fields"]):
            if comparable(d["name"]):
                out[side][relative_path(d["name"])] = d["fields"]
    return out


def diff(src: dict, dst: dict) -> dict[str, str]:
    kinds = {}
    for p in src.keys() | dst.keys():
        if p not in dst:
            kinds[p] = "MISSING"
        elif p not in src:
            kinds[p] = "EXTRA"
        elif canon(src[p]) != canon(dst[p]):
            kinds[p] = "MISMATCH"
    return kinds


def shard_sums(docs: dict) -> dict[int, tuple[int, str]]:
    acc: dict[int, list] = {}
    for p, f in docs.items():
        s = shard(p)
        c = acc.setdefault(s, [0, 0])
        c[0] += 1
        c[1] ^= int(fingerprint(f), 16)
    return {s: (n, format(x, "x")) for s, (n, x) in acc.items()}
