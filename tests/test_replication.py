"""The HWM merge: the merge table, change-event gating, an end-to-end scenario and properties."""

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

import models
from tidemark.functions import names as N
from tidemark.operators import replicate as R
from tidemark.plans import replication as RP

S = 1_000_000_000
DOC1 = "projects/test-project/databases/(default)/documents/test_data/doc1"
DOC2 = "projects/test-project/databases/(default)/documents/test_data/doc2"
FIELDS = T.StructType([T.StructField("stage", T.StringType())])
MUT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("version_ns", T.LongType()),
    T.StructField("deleted", T.BooleanType()), T.StructField("seq_ns", T.LongType()),
    T.StructField("event_id", T.StringType()), T.StructField("fields", FIELDS),
])


def muts_frame(spark, rows):
    df = spark.createDataFrame(rows, MUT_SCHEMA)
    return df.select("name", N.journal_key("name").alias("journal_key"), "version_ns", "deleted",
                     F.lit(R.LIVE).alias("origin"), F.lit(1).alias("origin_rank"), "seq_ns",
                     "event_id", "fields")


def journal_frame(spark, marks):
    df = spark.createDataFrame([(n, h) for n, h in marks.items()], "name string, hwm_ns long")
    return df.select(N.journal_key("name").alias("journal_key"), "hwm_ns")


# (stored marks, incoming [(name, version, deleted)], expected ops, expected marks after)
MERGE_CASES = [
    ({DOC1: 1000 * S}, [(DOC1, 1001 * S, False)], ["WRITE"], {DOC1: 1001 * S}),
    ({DOC1: 1000 * S}, [(DOC1, 999 * S, False)], ["NOOP_WRITE"], {DOC1: 1000 * S}),
    ({DOC1: 1000 * S}, [(DOC1, 1000 * S, False)], ["NOOP_WRITE"], {DOC1: 1000 * S}),
    ({}, [(DOC1, 100 * S, False)], ["WRITE"], {DOC1: 100 * S}),
    ({DOC1: 1000 * S}, [(DOC1, 1001 * S, True)], ["DELETE"], {DOC1: 1001 * S}),
    ({DOC1: 1000 * S}, [(DOC1, 999 * S, True)], ["NOOP_DELETE"], {DOC1: 1000 * S}),
    ({}, [(DOC1, 100 * S, True)], ["DELETE"], {DOC1: 100 * S}),
    ({DOC1: 1000 * S, DOC2: 2000 * S}, [(DOC1, 1001 * S, False), (DOC2, 2001 * S, False)],
     ["WRITE", "WRITE"], {DOC1: 1001 * S, DOC2: 2001 * S}),
    ({DOC1: 1000 * S, DOC2: 2000 * S}, [(DOC1, 1001 * S, False), (DOC2, 1999 * S, False)],
     ["WRITE", "NOOP_WRITE"], {DOC1: 1001 * S, DOC2: 2000 * S}),
    ({DOC1: 1000 * S, DOC2: 2000 * S}, [(DOC1, 999 * S, False), (DOC2, 1999 * S, False)],
     ["NOOP_WRITE", "NOOP_WRITE"], {DOC1: 1000 * S, DOC2: 2000 * S}),
    ({}, [(DOC1, 0, False)], ["NOOP_WRITE"], {}),
    ({DOC1: 1000 * S}, [(DOC1, 1000 * S + 1, False)], ["WRITE"], {DOC1: 1000 * S + 1}),
    ({}, [(DOC1, 20 * S, True), (DOC1, 10 * S, False)], ["DELETE", "NOOP_WRITE"], {DOC1: 20 * S}),
    ({}, [(DOC1, 20 * S, False), (DOC1, 10 * S, False)], ["WRITE", "NOOP_WRITE"], {DOC1: 20 * S}),
]


@pytest.mark.parametrize("marks,incoming,ops,after", MERGE_CASES)
def test_merge_table(spark, marks, incoming, ops, after):
    rows = [(n, v, d, i, f"e{i}", None if d else {"stage": f"v{i}"})
            for i, (n, v, d) in enumerate(incoming)]
    muts = muts_frame(spark, rows)
    journal = journal_frame(spark, marks) if marks else None
    labelled = R.label_mutations(muts, journal, segment_ns=1).orderBy("seq_ns").collect()
    assert [r.op for r in labelled] == ops
    rebuilt = R.build_journal(journal, muts).collect()
    expected = {models.journal_key(n): h for n, h in after.items()}
    assert {r.journal_key: r.hwm_ns for r in rebuilt} == expected
    state = R.apply_mutations(None, journal, muts, payload=["fields"]).collect()
    marks_after = {r.journal_key: r.hwm_ns for r in state if r.hwm_ns is not None}
    assert marks_after == expected


def events_frame(spark, rows):
    schema = "event_id string, event_ns long, first_arrival_ns long, deliveries long, name string, is_delete boolean"
    return spark.createDataFrame(rows, schema)


def test_change_event_gate_and_decode(spark):
    far_past = 1
    ev = events_frame(spark, [
        ("e1", 1000 * S, 1000 * S, 1, DOC1, False),
        ("e2", 2000 * S + 500, 2001 * S, 1, DOC1, True),
        ("e3", 3000 * S, 3000 * S, 1, None, None),  # null data or unnamed document
    ])
    muts = {r.event_id: r for r in R.decode_changes(ev, far_past).collect()}
    assert set(muts) == {"e1", "e2"}
    assert (muts["e1"].version_ns, muts["e1"].deleted) == (1000 * S, False)
    assert (muts["e2"].version_ns, muts["e2"].deleted) == (2000 * S + 500, True)
    assert all(not r.passed for r in R.gate_sync_start(ev, None).collect())
    cutoff = 1780087500 * S  # 2026-05-29T20:45:00Z
    gated = events_frame(spark, [("a", cutoff - 300 * S, 0, 1, DOC1, False),
                                 ("b", cutoff, 0, 1, DOC1, False),
                                 ("c", cutoff + 1, 0, 1, DOC1, False)])
    got = {r.event_id: (r.passed, r.op) for r in R.gate_sync_start(gated, cutoff).collect()}
    assert got == {"a": (False, "NOOP_TIMEDELAY"), "b": (False, "NOOP_TIMEDELAY"), "c": (True, None)}


def test_missing_event_time_is_an_error(spark):
    ev = events_frame(spark, [("x", None, 1, 1, DOC1, False)])
    with pytest.raises(PySparkException):
        R.gate_sync_start(ev, 1).collect()


def _doc(path):
    return "projects/src/databases/db/documents/test_data/" + path


VERSIONED = st.lists(st.tuples(st.sampled_from([DOC1, DOC2]), st.booleans(), st.integers(0, 50)),
                     min_size=1, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(muts=VERSIONED, marks=st.dictionaries(st.sampled_from([DOC1, DOC2]), st.one_of(st.none(), st.integers(0, 40))),
       seed=st.randoms(use_true_random=False))
def test_labels_and_state_match_sequential_model(spark, muts, marks, seed):
    """Any arrival order: labels follow the sequential rule; the state keeps the newest version."""
    rows = [(n, v * S + i, d, seed.randint(0, 5) * S, f"e{i:03d}", None if d else {"stage": str(i)})
            for i, (n, d, v) in enumerate(muts)]
    journal = journal_frame(spark, {n: (h * S if h is not None else None) for n, h in marks.items()})
    labelled = {r.event_id: r.op for r in
                R.label_mutations(muts_frame(spark, rows), journal, segment_ns=2 * S).collect()}
    hwm = {n: (h * S if h else 0) for n, h in marks.items()}
    state = {}
    for n, v, d, seq, eid, f in sorted(rows, key=lambda r: (r[3], r[4])):
        applies = v > hwm.get(n, 0)
        assert labelled[eid] == ("DELETE" if d else "WRITE") if applies else ("NOOP_DELETE" if d else "NOOP_WRITE")
        if applies:
            hwm[n] = v
            state[n] = None if d else f["stage"]
    got = R.apply_mutations(None, journal, muts_frame(spark, rows), payload=["fields"]).collect()
    docs = {r.name: r.fields.stage for r in got if not r.deleted and r.name is not None}
    assert docs == {n: s for n, s in state.items() if s is not None}


def test_quirks(spark):
    docs = spark.createDataFrame([
        ("projects/p/databases/d/documents/users/u/orders/o1",),
        ("projects/p/databases/d/documents/users/u/devices/d1",),
        ("projects/p/databases/d/documents/orders/o2",),
        ("projects/p/databases/d/documents/notes/x_SyncJournal_y",),
        ("projects/p/databases/d/users/u",),
    ], "name string")
    roots = {r.name.rsplit("/", 1)[1] for r in R.scan_root_groups_only(docs).collect()}
    assert roots == {"o1", "o2", "x_SyncJournal_y"}  # devices has no root collection of that name
    assert R.exclude_journal(docs).count() == 4  # the marker test also drops a user document
    with pytest.raises(PySparkException):
        R.rekey(docs, "projects/q/databases/r/documents/").collect()
    moved = R.rekey(R.well_formed(docs), "projects/q/databases/r/documents/").collect()
    assert all(r.name.startswith("projects/q/databases/r/documents/") for r in moved)


def test_full_migration_matches_model(spark, odd):
    got = {r.name: r.content_hash for r in RP.full_migration(spark, odd).collect()}
    assert got == models.full_migration(odd)


def test_event_totals_match_model(spark, odd):
    evs = models.events(odd)
    got = {r.event_id: (r.event_ns, r.first_arrival_ns, r.deliveries, r.name, r.is_delete)
           for r in RP.change_feed_intake(spark, odd).collect()}
    assert got == {k: (e["event_ns"], e["first_arrival"], e["deliveries"], e["name"], e["is_delete"])
                   for k, e in evs.items()}


def test_decode_changes_hash_the_new_value(spark, odd):
    got = {r.event_id: (r.name, r.deleted, r.content_hash) for r in RP.decode_changes(spark, odd).collect()}
    expected = {e["event_id"]: (e["name"], e["is_delete"], None if e["is_delete"] else models.fingerprint(e["fields"]))
                for e in models.live_mutations(odd)}
    assert got == expected


def test_backfill_snapshot_matches_model(spark, odd):
    marks = {r["journal_key"]: r["hwm_ns"] for r in models.rows(odd, "hwm_journal")}
    docs = {}
    for d in models.rows(odd, "dest_docs", ["name", "fields"]):
        if "/documents/" in d["name"]:
            docs[models.relative_path(d["name"])] = (models.fingerprint(d["fields"]), False)
    for d in models.rows(odd, "source_docs", ["name", "version_ns", "fields"]):
        if models.comparable(d["name"]) and d["version_ns"] > (marks.get(models.journal_key(d["name"])) or 0):
            docs[models.relative_path(d["name"])] = (models.fingerprint(d["fields"]), True)
    expected = {models.DEST_ROOT + p: v for p, v in docs.items()}
    got = {r.name: (r.content_hash, r.from_snapshot) for r in RP.backfill_snapshot(spark, odd).collect()}
    assert got == expected


def test_scan_as_of_matches_model(spark, odd):
    read = 1772460000000000000
    cands = {}
    for d in models.rows(odd, "source_docs", ["name", "version_ns", "fields"]):
        if "/documents/" in d["name"] and d["version_ns"] <= read:
            cands.setdefault(d["name"], []).append(((-d["version_ns"], 1, 0, ""), False, d["fields"], d["version_ns"]))
    for e in models.events(odd).values():
        if e["name"] is not None and e["event_ns"] <= read:
            cands.setdefault(e["name"], []).append(
                ((-e["event_ns"], 0, e["first_arrival"], e["event_id"]), e["is_delete"], e["fields"], e["event_ns"]))
    expected = {}
    for n, cs in cands.items():
        best = min(cs, key=lambda c: c[0])
        if not best[1]:
            expected[n] = (best[3], models.fingerprint(best[2]))
    got = {r.name: (r.version_ns, r.content_hash) for r in RP.scan_as_of(spark, odd).collect()}
    assert got == expected


def test_tombstone_census_matches_model(spark, odd):
    got = {(r.root_collection, r.age_hours): (r.tombstones, r.oldest, r.newest)
           for r in RP.tombstone_census(spark, odd).collect()}
    want = {k: (n, models.ns_datetime(lo), models.ns_datetime(hi))
            for k, (n, lo, hi) in models.tombstone_census(odd).items()}
    assert got and got == want


def test_backfill_and_migration_write_documents_marks_and_quarantine(spark, odd):
    from tidemark.session import work_location
    from tidemark.sources.tables import read_table
    bad = {r.name for r in read_table(spark, odd, "source_docs").collect() if "/documents/" not in r.name}

    place = work_location(spark, "backfill-test")
    RP.run_backfill(spark, odd, place)
    state = spark.read.parquet(f"{place}/state")
    assert {"name", "hwm_ns", "fields"} <= set(state.columns) and state.where("NOT deleted").count()
    labels = [r.op for r in RP.backfill_outcomes(spark, odd).collect()]
    counts = {(r.origin, r.op): r.n for r in spark.read.parquet(f"{place}/outcomes").collect()}
    assert counts == {("backfill", op): labels.count(op) for op in set(labels)}
    assert {r.name for r in spark.read.parquet(f"{place}/quarantine").collect()} == bad

    place = work_location(spark, "migration-test")
    docs = RP.run_full_migration(spark, odd, place)
    assert docs.count() and "hwm_ns" not in docs.columns and not os.path.exists(f"{place}/state")
    assert {r.name for r in spark.read.parquet(f"{place}/quarantine/names").collect()} == bad
    assert spark.read.parquet(f"{place}/quarantine/changes").where("event_ns IS NOT NULL").isEmpty()


def test_tagged_verification_returns_the_differences_of_mismatching_shards(spark, odd):
    from tidemark.plans import verification as V
    bad = {r.shard for r in V.tagged_shard_checksums(spark, odd).collect() if r.mismatch}
    got = {(r.path, r.kind): r.shard for r in V.verify_tagged_migration(spark, odd).collect()}
    assert got and set(got.values()) <= bad
    assert set(got) <= {(r.path, r.kind) for r in V.diff_tagged_documents(spark, odd).collect()}


def test_journal_checks_on_a_few_documents(spark, tmp_path):
    from tidemark.functions import names as N
    from tidemark.plans.settings import RUN
    source = [(RUN.source_root + p, 1, v, ("x",)) for p, v in (("users/a", 5), ("users/b", 5), ("orders/x/items/1", 5))]
    held = [(RUN.destination_root + p, 5, ("x",)) for p in ("users/a", "users/c", "users/d")]
    marks = [(RUN.source_root + p, v) for p, v in (("users/a", 10), ("users/b", 10), ("users/c", None))]
    for table, df in (
            ("source_docs", spark.createDataFrame(source, "name string, create_ns long, version_ns long, fields struct<stage:string>")),
            ("dest_docs", spark.createDataFrame(held, "name string, version_ns long, fields struct<stage:string>")),
            ("hwm_journal", spark.createDataFrame(marks, "name string, hwm_ns long").select(N.journal_key("name").alias("journal_key"), "hwm_ns"))):
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    folder = str(tmp_path)
    # b was deleted after its snapshot version; a still exists in the destination.
    assert [(r.name, r.version_ns, r.hwm_ns) for r in RP.blocked_resurrections(spark, folder).collect()] == [(RUN.source_root + "users/b", 5, 10)]
    assert {(r.kind, r.name) for r in RP.journal_orphans(spark, folder).collect()} == {
        ("tombstone", None), ("null_hwm", RUN.destination_root + "users/c"), ("no_journal", RUN.destination_root + "users/d")}
    assert {(r.collection_id, r.src_count, r.dst_count, r.diff) for r in RP.collection_counts_compare(spark, folder).collect()} == {
        ("users", 2, 3, 1), ("items", 1, 0, -1)}
