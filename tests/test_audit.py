"""Write order, explained differences, references, repair after an outage and live checksums."""

import os
import random
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import models
from test_streaming import _split_feed
from tidemark.operators import audit as A
from tidemark.plans import audit, live, verification
from tidemark.session import work_location
from tidemark.sources.tables import table_path

LOG = "commit_id long, origin string, commit_ns long, writes array<struct<name: string, source_ns: long, is_delete: boolean>>"


def breaches(log):
    """The sequential rule: replay the log and remember each document's newest write."""
    newest, found = {}, set()
    for commit_id, origin, commit_ns, writes in sorted({r[0]: r for r in log}.values(), key=lambda r: (r[2], r[0])):
        for pos, (name, version, deleted) in enumerate(writes):
            if name is None or version is None:
                continue
            mark, was_deleted = newest.get(name, (0, False))
            if version <= mark:
                found.add((commit_id, pos, name, version, mark, was_deleted and not deleted))
            else:
                newest[name] = version, bool(deleted)
    return found


def test_write_order_equals_a_replay_with_a_hot_document(spark):
    # Made up: a third of all writes go to one document, versions often repeat and arrive out of order.
    rng = random.Random(5)
    log = [(i, rng.choice(["backfill", "live"]), rng.randrange(40) * 250_000_000,
            [(rng.choice(["hot", "hot", "a", "b", "c", None]), rng.choice([None, *range(1, 60)]), rng.choice([True, False, False, None]))
             for _ in range(rng.randrange(5))]) for i in range(300)]
    rows = log + log[:40]
    rng.shuffle(rows)
    got = A.write_order_breaches(A.committed_writes(spark.createDataFrame(rows, LOG)))
    assert {(r.commit_id, r.pos, r.name, r.source_ns, r.newest_ns, r.revived) for r in got.collect()} == breaches(log)
    assert len(breaches(log)) > 50


def test_differences_name_members_and_causes(spark, odd):
    docs = models.sides(odd)
    kinds = models.diff(docs["source"], docs["destination"])
    versions = {models.relative_path(r["name"]): r["version_ns"] for r in models.rows(odd, "source_docs", ["name", "version_ns"])
                if models.comparable(r["name"])}
    marks = {r["journal_key"]: r["hwm_ns"] for r in models.rows(odd, "hwm_journal")}
    expected = {}
    for path, kind in kinds.items():
        mark, version = marks.get(models.journal_key(models.SOURCE_ROOT + path)) or 0, versions.get(path, 0)
        fields = None
        if kind == "MISMATCH":
            a, b = docs["source"][path], docs["destination"][path]
            fields = sorted((k for k in a if models.canon(a[k]) != models.canon(b[k])), key=str.encode)
        expected[path] = (kind, "ahead" if mark > version else "behind" if mark < version else "fault", fields)
    assert {r.path: (r.kind, r.cause, r.fields) for r in audit.explain_differences(spark, odd).collect()} == expected


def _tables(spark, folder, source, dest, marks):
    """Tables of the migration with the given (path, version, fields) rows and marks by path."""
    fields = "fields struct<owner: string, amount: double, meta: struct<note: string>>"
    os.makedirs(folder, exist_ok=True)
    for name, root, rows in (("source_docs", models.SOURCE_ROOT, source), ("dest_docs", models.DEST_ROOT, dest)):
        spark.createDataFrame([(root + p, v, f) for p, v, f in rows], f"name string, version_ns long, {fields}").write.parquet(table_path(folder, name))
    keys = [(models.journal_key(models.SOURCE_ROOT + p), h) for p, h in marks.items()]
    spark.createDataFrame(keys, "journal_key string, hwm_ns long").write.parquet(table_path(folder, "hwm_journal"))
    return folder


def test_nested_and_null_members_differ_by_name(spark, tmp_path):
    source = [("a/1", 5, ("x", 0.0, ("n",))), ("a/2", 5, ("x", None, None)), ("a/3", 5, None), ("a/4", 5, ("x", 1.0, (None,)))]
    dest = [("a/1", 9, ("x", -0.0, ("m",))), ("a/2", 9, ("x", None, (None,))), ("a/3", 9, (None, None, None)), ("a/4", 9, ("x", 1.0, (None,)))]
    folder = _tables(spark, str(tmp_path / "t"), source, dest, {"a/1": 5, "a/2": 7, "a/3": None})
    got = {r.path: (r.cause, r.fields) for r in audit.explain_differences(spark, folder).collect()}
    assert got == {"a/1": ("fault", ["amount", "meta"]), "a/2": ("ahead", ["meta"]), "a/3": ("behind", ["amount", "meta", "owner"])}


def test_references_with_one_missing_target_in_a_third_of_the_rows(spark, tmp_path):
    def ref(path, root=models.SOURCE_ROOT):
        return (root + path, None, None)

    dest = [("u/1", 1, ref("u/1")), ("u/2", 1, (None, None, None)), ("u/3", 1, ref("u/1", "projects/other/databases/x/documents/")),
            ("u/4", 1, ("no name", None, None)), ("u/5", 1, ref("U/1")), *((f"o/{i}", 1, ref("u/gone")) for i in range(200)),
            *((f"p/{i}", 1, ref("u/lost")) for i in range(100)), *((f"q/{i}", 1, ref(f"r/{i}")) for i in range(300))]
    folder = _tables(spark, str(tmp_path / "t"), [("u/lost", 1, None), ("r/7", 1, None)], dest, {"x": 1})
    lost = {"u/lost", "r/7"}
    expected = {models.DEST_ROOT + p: models.relative_path(f[0]) in lost for p, _, f in dest if f[0] and p not in ("u/1", "u/3")}
    for common in (1000, 4):
        got = A.broken_references(spark.read.parquet(table_path(folder, "dest_docs")), spark.read.parquet(table_path(folder, "source_docs")),
                                  F.col("fields.owner"), common)
        assert {r.name: r.in_source for r in got.collect()} == expected and got.count() == len(expected)


def test_live_checksums_equal_a_rescan_after_a_restart_and_redelivery(spark, odd, tmp_path):
    expected = models.shard_sums({models.relative_path(n): f for n, f in _latest(odd).items() if models.comparable(n)})
    files = _split_feed(odd, 4)
    random.Random(1).shuffle(files)
    feed, location = tmp_path / "feed", str(tmp_path / "state")
    feed.mkdir()
    for f in files[:2]:
        shutil.copy(f, feed)
    live.run_live_checksums(spark, odd, location, max_files_per_trigger=1, feed_location=str(feed))
    for f in files[2:]:
        shutil.copy(f, feed)
    shutil.copy(files[0], feed / "delivered-again.parquet")
    got = live.run_live_checksums(spark, odd, location, max_files_per_trigger=1, feed_location=str(feed))
    assert {r.shard: (r.doc_count, r.checksum) for r in got.collect()} == expected
    untimed = sum(r["event_ns"] is None and r["database"] == "prod-db" for f in [*files, files[0]] for r in pq.read_table(f).to_pylist())
    assert spark.read.parquet(f"{location}/quarantine").count() == untimed


def _latest(folder):
    """name -> fields of the source after all changes, by the rule of a scan without a read time."""
    best = {r["name"]: ((-r["version_ns"], 1, 0, ""), r["fields"], False) for r in models.rows(folder, "source_docs", ["name", "version_ns", "fields"])}
    for e in models.events(folder).values():
        if e["name"] is not None:
            key = (-e["event_ns"], 0, e["first_arrival"], e["event_id"])
            if e["name"] not in best or key < best[e["name"]][0]:
                best[e["name"]] = key, e["fields"], e["is_delete"]
    return {n: f for n, (_, f, deleted) in best.items() if not deleted}


def test_live_checksums_of_an_empty_feed_are_those_of_the_snapshot(spark, odd, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    pq.write_table(pq.read_table(table_path(odd, "change_feed")).slice(0, 0), feed / "none.parquet")
    got = live.run_live_checksums(spark, odd, str(tmp_path / "state"), feed_location=str(feed))
    sums = verification.shard_checksums(spark, odd).where("side = 'source'").drop("side")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, sums.collect()))


def test_live_checksums_are_kept_without_a_call_for_each_document(spark, odd, tmp_path):
    expected = models.shard_sums({models.relative_path(n): f for n, f in _latest(odd).items() if models.comparable(n)})
    feed, location = tmp_path / "feed", str(tmp_path / "state")
    feed.mkdir()
    for f in _split_feed(odd, 4):
        shutil.copy(f, feed)
    got = live.run_live_checksums(spark, odd, location, max_files_per_trigger=1, feed_location=str(feed), compact_every=2)
    assert {r.shard: (r.doc_count, r.checksum) for r in got.collect()} == expected
    assert {f.name for f in (tmp_path / "state" / "bases").iterdir()} >= {"covered=1", "covered=3"}
    assert not (tmp_path / "state" / "progress" / "state").exists()  # no keyed state, so no call for each key
