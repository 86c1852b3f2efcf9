"""Verification: checksums, comparison, diff, report, repair, against the Python model."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import models
from tidemark.functions import hashing as H
from tidemark.operators import verify as V
from tidemark.plans import verification as VP

FIELDS = T.StructType([T.StructField("status", T.StringType()), T.StructField("amount", T.DoubleType())])


def _docs(spark, rows):
    schema = T.StructType([T.StructField("side", T.StringType()), T.StructField("name", T.StringType()),
                           T.StructField("path", T.StringType()), T.StructField("fields", FIELDS)])
    return spark.createDataFrame(rows, schema)


def test_injected_faults_are_found_and_clean_copy_is_clean(spark):
    src = [("source", f"s/documents/c/{i}", f"c/{i}", {"status": "paid", "amount": float(i)})
           for i in range(200)]
    dst = [("destination", f"d/documents/c/{i}", f"c/{i}", {"status": "paid", "amount": float(i)})
           for i in range(200)]
    clean = V.verify_digests(V.typed_digests(_docs(spark, src + dst), FIELDS, H.ValueHints()))
    assert clean.summary.first().mismatched_shards == 0
    assert clean.diffs.count() == 0
    faulty = [r for r in dst if r[2] != "c/7"]                       # missing
    faulty = [("destination", r[1], r[2], {"status": "PAID ", "amount": r[3]["amount"]})
              if r[2] == "c/8" else r for r in faulty]                 # mismatching status
    faulty = [("destination", r[1], r[2], {"status": "paid", "amount": -0.0})
              if r[2] == "c/0" else r for r in faulty]                 # sign of zero
    faulty.append(("destination", "d/documents/c/extra", "c/extra", {"status": "x", "amount": 1.0}))
    result = V.verify_digests(V.typed_digests(_docs(spark, src + faulty), FIELDS, H.ValueHints()))
    kinds = {r.path: r.kind for r in result.diffs.collect()}
    assert kinds == {"c/7": "MISSING", "c/8": "MISMATCH", "c/0": "MISMATCH", "c/extra": "EXTRA"}
    summary = result.summary.first()
    assert (summary.src_total, summary.dst_total) == (200, 200)


def test_swapped_contents_hide_from_checksums(spark):
    # Two documents of one shard swap their contents: counts and XOR agree (the checksum
    # ignores names), so only the full diff sees it.
    paths = [f"k/{i}" for i in range(400)]
    by_shard = {}
    for p in paths:
        by_shard.setdefault(models.shard(p), []).append(p)
    a, b = next(v for v in by_shard.values() if len(v) >= 2)[:2]
    src = [("source", "s/documents/" + p, p, {"status": p, "amount": 1.0}) for p in (a, b)]
    dst = [("destination", "d/documents/" + a, a, {"status": b, "amount": 1.0}),
           ("destination", "d/documents/" + b, b, {"status": a, "amount": 1.0})]
    digests = V.typed_digests(_docs(spark, src + dst), FIELDS, H.ValueHints())
    assert V.verify_digests(digests).diffs.count() == 0
    assert {r.kind for r in V.diff_documents(digests).collect()} == {"MISMATCH"}


def test_checksums_and_verify_match_model(spark, odd):
    sd = models.sides(odd)
    ss, ds = models.shard_sums(sd["source"]), models.shard_sums(sd["destination"])
    got = {r.shard: (r.src_count, r.src_checksum, r.dst_count, r.dst_checksum, r.mismatch)
           for r in VP.compare_shards(spark, odd).collect()}
    expected = {}
    for s in set(ss) | set(ds):
        sc, sx = ss.get(s, (0, "0"))
        dc, dx = ds.get(s, (0, "0"))
        expected[s] = (sc, sx, dc, dx, (sc, sx) != (dc, dx))
    assert got == expected
    bad = {s for s, v in expected.items() if v[4]}
    kinds = models.diff(sd["source"], sd["destination"])
    got = {r.path: (r.shard, r.kind) for r in VP.verify_migration(spark, odd).collect()}
    assert got == {p: (models.shard(p), k) for p, k in kinds.items() if models.shard(p) in bad}
    assert {r.path: r.kind for r in VP.diff_documents(spark, odd).collect()} == kinds


def test_report_lines(spark, odd):
    lines = VP.verification_report(spark, odd).collect()
    by = {}
    for r in lines:
        by.setdefault(r.section, []).append((r.ord, r.text))
    summary = VP.verification_summary(spark, odd).first()
    totals = [t for _, t in sorted(by["totals"])]
    assert totals[0] == f"* Total Source Documents Examined      : {summary.src_total:,}"
    assert totals[2] == f"* Total Mismatching Shards             : {summary.mismatched_shards:,}"
    first = sorted(by["shards"])[0][1]
    assert first.startswith("  - Shard ") and "SrcCount=" in first and first.endswith(("true", "false"))
    diffs = [t for _, t in sorted(by.get("diffs", []))]
    assert diffs == sorted(diffs, key=lambda t: (t.split(":")[0], t.split(": ", 1)[1].split(" | ")[0]))


def test_report_file_is_one_file_in_order(spark, odd):
    from tidemark.session import work_location
    location = work_location(spark, "report-test")
    digests = VP._digests(spark, odd, VP.RUN)
    VP.run_verification(spark, digests, location)
    parts = [f for f in os.listdir(os.path.join(location, "report")) if f.startswith("part-")]
    assert len(parts) == 1
    text = open(os.path.join(location, "report", parts[0]), encoding="utf-8").read().splitlines()
    assert text[0].startswith("* Total Source") and text[3].startswith("  - Shard 00")


def test_repair_converges_on_source(spark, odd):
    sd = models.sides(odd)
    got = {r.name: (r.content_hash, r.rounds) for r in VP.repair_until_clean(spark, odd).collect()}
    rounds = 2 if models.diff(sd["source"], sd["destination"]) else 1
    assert got == {models.DEST_ROOT + p: (models.fingerprint(f), rounds) for p, f in sd["source"].items()}


def test_tagged_export(spark, odd):
    import json
    docs = models.rows(odd, "tagged_docs")
    canon = {}
    for d in docs:
        side = canon.setdefault(d["side"], {})
        side[models.relative_path(d["name"])] = json.loads(d["body"], parse_int=lambda s: ("i", int(s)),
                                                           parse_float=lambda s: ("f", float(s).hex()))
    src, dst = canon.get("source", {}), canon.get("destination", {})
    expected = {}
    for p in src.keys() | dst.keys():
        if p not in dst:
            expected[p] = "MISSING"
        elif p not in src:
            expected[p] = "EXTRA"
        elif src[p] != dst[p]:
            expected[p] = "MISMATCH"
    got = {r.path: r.kind for r in VP.diff_tagged_documents(spark, odd).collect()}
    assert got == expected
    sums = VP.tagged_shard_checksums(spark, odd).collect()
    assert sum(r.src_count for r in sums) == len(src) and sum(r.dst_count for r in sums) == len(dst)
    hashes = VP.fingerprint_tagged_documents(spark, odd).collect()
    assert len(hashes) == len(docs)
    assert all(h.content_hash == h.content_hash.lower() and not h.content_hash.startswith("0") for h in hashes)


def test_strict_checksums_see_swapped_contents(spark):
    paths = [f"k/{i}" for i in range(400)]
    by_shard = {}
    for p in paths:
        by_shard.setdefault(models.shard(p), []).append(p)
    a, b = next(v for v in by_shard.values() if len(v) >= 2)[:2]
    src = [("source", "s/documents/" + p, p, {"status": p, "amount": 1.0}) for p in (a, b)]
    dst = [("destination", "d/documents/" + a, a, {"status": b, "amount": 1.0}),
           ("destination", "d/documents/" + b, b, {"status": a, "amount": 1.0})]
    digests = V.typed_digests(_docs(spark, src + dst), FIELDS, H.ValueHints(), strict=True)
    assert {r.kind for r in V.verify_digests(digests).diffs.collect()} == {"MISMATCH"}


def test_scan_database(spark):
    from tidemark.operators import replicate as R
    docs = spark.createDataFrame([
        ("projects/p/databases/d/documents/users/u",), ("projects/p/databases/d/documents/users/u/devices/x",),
        ("projects/p/databases/d/documents/_SyncJournal/k",), ("projects/p/databases/d/users",)], "name string")
    assert R.scan_database(docs).count() == 2
    assert R.scan_database(docs, root_groups_only=True).count() == 1


def test_verify_strict_finds_every_difference(spark, odd):
    sd = models.sides(odd)
    expected = {p: (models.shard(p), k) for p, k in models.diff(sd["source"], sd["destination"]).items()}
    assert {r.path: (r.shard, r.kind) for r in VP.verify_strict(spark, odd).collect()} == expected


def test_repair_removes_extra_only_shards(spark, tmp_path):
    from tidemark.plans.settings import RUN
    import pyarrow as pa
    import pyarrow.parquet as pq
    folder = str(tmp_path)
    fields = pa.struct([("stage", pa.string())])
    src_root, dst_root = RUN.source_root, RUN.destination_root
    paths = [f"c/{i}" for i in range(300)]
    lonely = next(p for p in (f"x/{i}" for i in range(1000))
                  if models.shard(p) not in {models.shard(q) for q in paths})
    src = pa.table({"name": [src_root + p for p in paths], "create_ns": [1] * 300, "version_ns": [1] * 300,
                    "fields": pa.array([{"stage": p} for p in paths], fields)})
    dst_paths = paths[:-1] + [lonely]  # one document missing, one extra in a shard of its own
    dst = pa.table({"name": [dst_root + p for p in dst_paths], "version_ns": [1] * 300,
                    "fields": pa.array([{"stage": p} for p in dst_paths], fields)})
    pq.write_table(src, f"{folder}/source_docs.parquet")
    pq.write_table(dst, f"{folder}/dest_docs.parquet")
    got = {r.name: r.rounds for r in VP.repair_until_clean(spark, folder).collect()}
    assert got == {dst_root + p: 2 for p in paths}


def test_shard_cap_is_repeatable(spark):
    compared = spark.createDataFrame([(s, s % 3 == 0) for s in range(100)], "shard int, mismatch boolean")
    first = [r.shard for r in V.sample_mismatched_shards(compared, k=5).collect()]
    again = [r.shard for r in V.sample_mismatched_shards(compared, k=5).collect()]
    assert len(first) == 5 and first == again and all(s % 3 == 0 for s in first)
    assert {r.shard for r in V.sample_mismatched_shards(compared).collect()} == {s for s in range(100) if s % 3 == 0}


def test_dataframe_verify_matches_folder_job(spark, odd):
    from tidemark.session import work_location
    from tidemark.sources.tables import read_table
    result = VP.verify(read_table(spark, odd, "source_docs"), read_table(spark, odd, "dest_docs"),
                       work_location(spark, "verify-df"))
    got = {r.path: r.kind for r in result.diffs.collect()}
    assert got == {r.path: r.kind for r in VP.verify_migration(spark, odd).collect()}
    group = VP.verify(read_table(spark, odd, "source_docs"), read_table(spark, odd, "dest_docs"),
                      work_location(spark, "verify-df-group"), collection="test_data")
    assert group.summary.first().src_total == sum(
        r.src_count for r in VP.verify_collection_group(spark, odd).collect())


def _with_empty(spark, folder, tmp_path, *names):
    """A copy of the folder's tables that the jobs read here, some of them without rows."""
    for name in ("source_docs", "dest_docs", "hwm_journal", "change_feed"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        (table.limit(0) if name in names else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_all_mismatching_shards_are_diffed(spark, tiny, tmp_path):
    folder = _with_empty(spark, tiny, tmp_path, "dest_docs")
    run = VP.MigrationRun(shards=1000)
    expected = VP.diff_documents(spark, folder, run).count()
    assert expected > 50 and VP.verify_migration(spark, folder, run).count() == expected
    few = V.verify_digests(VP._digests(spark, folder, run), k=5)
    assert few.diffs.select("shard").distinct().count() == 5


def test_repair_fills_an_empty_destination(spark, tiny, tmp_path):
    folder = _with_empty(spark, tiny, tmp_path, "dest_docs")
    documents = VP.diff_documents(spark, folder).count()
    assert VP.repair_until_clean(spark, folder).count() == documents


def test_repair_writes_only_differing_documents(spark, tmp_path, monkeypatch):
    from tidemark.plans.settings import RUN
    paths = [f"c/{i}" for i in range(300)]
    held = [p for p in paths if p != "c/7"] + ["c/extra"]  # one missing, one extra, and c/8 differs
    for table, root, own in (("source_docs", RUN.source_root, paths), ("dest_docs", RUN.destination_root, held)):
        rows = [(root + p, 1, ("old" if (table, p) == ("dest_docs", "c/8") else p,)) for p in own]
        spark.createDataFrame(rows, "name string, version_ns long, fields struct<stage:string>").write.parquet(f"{tmp_path}/{table}.parquet")
    work = f"{tmp_path}/work"
    monkeypatch.setattr(VP, "work_location", lambda *_: work)
    got = VP.repair_until_clean(spark, str(tmp_path)).collect()
    assert {r.name for r in got} == {RUN.destination_root + p for p in paths} and len(got) == 300
    assert sorted(r.path for r in spark.read.parquet(f"{work}/repairs").collect()) == ["c/7", "c/8"]
    assert {(r.path, r.kind) for r in spark.read.parquet(f"{work}/diffs").collect()} == {
        ("c/7", "MISSING"), ("c/8", "MISMATCH"), ("c/extra", "EXTRA")}


def test_repair_warns_when_rounds_run_out(spark, tiny, tmp_path):
    folder = _with_empty(spark, tiny, tmp_path, "dest_docs")
    with pytest.warns(UserWarning, match="still differed"):
        VP.repair_until_clean(spark, folder, max_rounds=1)


def test_report_numbers_lines_over_many_tasks(spark, tmp_path):
    kinds = ["EXTRA", "MISMATCH", "MISSING"]
    rows = [(f"c/{i:04d}", i % 100, kinds[i % 3], "a", "b") for i in range(1000)]
    diffs = spark.createDataFrame(rows, "path string, shard int, kind string, src_hash string, dst_hash string").repartition(7)
    V.in_report_order(diffs).write.parquet(f"{tmp_path}/diffs")
    compared = spark.createDataFrame([(0, 1, 1, True)], "shard int, src_count long, dst_count long, mismatch boolean")
    lines = V.report_lines(V.verification_summary(compared), compared, spark.read.parquet(f"{tmp_path}/diffs"))
    got = [(r.ord, r.text.split(" |")[0]) for r in lines.where("section = 'diffs'").orderBy("ord").collect()]
    assert got == [(i + 1, f"{k}: {p}") for i, (k, p) in enumerate(sorted((r[2], r[0]) for r in rows))]


def test_hourly_replication_of_an_empty_feed(spark, tiny, tmp_path):
    from tidemark.plans import live
    folder = _with_empty(spark, tiny, tmp_path, "change_feed")
    assert live.hourly_incremental_replication(spark, folder).count() == 0


def test_each_table_is_scanned_once(spark, tiny):
    for job in (VP.diff_documents, VP.compare_shards):
        plan = job(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == 2
