"""Version history, undelivered changes, undoing, relinked references and the field census against plain Python."""

import json

import pytest
from pyspark.sql import functions as F

import models
from tidemark.functions import tagged as TG
from tidemark.operators import history as P
from tidemark.operators import replicate as R
from tidemark.plans import documents, history, replication, verification

SINCE, UNTIL = 1772452800000000000, 1772456400000000000


def test_history_equals_a_replay_and_gives_the_scan_of_any_time(spark, odd, tmp_path):
    best = {(r["name"], r["version_ns"]): ((1, 0, ""), False, r["fields"]) for r in models.rows(odd, "source_docs", ["name", "version_ns", "fields"])
            if "/documents/" in r["name"]}
    for e in models.events(odd).values():
        key, entry = (e["name"], e["event_ns"]), ((0, e["first_arrival"], e["event_id"]), e["is_delete"], e["fields"])
        if e["name"] is not None and (key not in best or entry[0] < best[key][0]):
            best[key] = entry
    versions = {}
    for name, version in best:
        versions.setdefault(name, []).append(version)
    expected = {(n, v, min((x for x in versions[n] if x > v), default=None), models.fingerprint(fields))
                for (n, v), (_, deleted, fields) in best.items() if not deleted}
    rows = history.document_history(spark, odd, location=str(tmp_path / "history")).collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
    assert "fields" in spark.read.parquet(str(tmp_path / "history" / "history")).columns
    at = 1772460000000000000
    scanned = {(r.name, r.content_hash) for r in replication.scan_as_of(spark, odd, read_ns=at).select("name", "content_hash").collect()}
    assert {(r.name, r.content_hash) for r in rows if r.valid_from_ns <= at and (r.valid_to_ns is None or r.valid_to_ns > at)} == scanned


def test_lost_changes_are_found_by_what_later_ones_saw(spark):
    # Made up: (event, name, time, deletes, had a document before, its time, time written).
    events = [("a1", "a", 20, False, False, None, 20), ("a2", "a", 40, False, True, 30, 40), ("a3", "a", 50, True, True, 40, None),
              ("b1", "b", 20, False, False, None, 21), ("b2", "b", 30, False, True, 21, 30), ("b3", "b", 60, False, False, None, 60),
              ("c1", "c", 5, False, False, None, 5), ("c2", "c", 15, False, True, 7, 15), ("d", None, 30, None, False, None, None),
              ("e1", "e", 20, False, False, None, 20), ("e2", "e", 20, True, True, 20, None), ("e3", "e", 30, False, False, None, 30)]
    schema = "event_id string, name string, event_ns long, is_delete boolean, had_before boolean, before_ns long, written_ns long"
    for segment in (1, 1000):
        got = P.lost_changes(spark.createDataFrame(events, schema), 10, segment).collect()
        assert {tuple(r) for r in got} == {("a2", "a", 40, "write", 20), ("b3", "b", 60, "delete", 30)}


def undone(folder):
    """name -> (action, fields) by walking each document's changes in order."""
    first = {}
    for r in sorted((r for r in models.rows(folder, "change_feed") if r["database"] == "prod-db" and r["event_ns"] is not None),
                    key=lambda r: (r["event_ns"], r["arrival_ns"], r["event_id"])):
        data = r["data"] or {}
        old, new = data.get("old_value") or {}, data.get("value") or {}
        name = new.get("name") if new.get("name") is not None else old.get("name")
        if name is None or r["event_ns"] < SINCE:
            continue
        if r["event_ns"] < UNTIL:
            first.setdefault(name, ("restore", old["fields"]) if old.get("name") is not None else ("delete", None))
        elif name in first:
            first[name] = ("conflict", None)
    return first


def test_undo_restores_what_was_there_before_and_replication_applies_it(spark, odd, tmp_path):
    expected = undone(odd)
    got = {r.name: (r.action, r.content_hash) for r in history.undo_changes(spark, odd, location=str(tmp_path / "undo")).collect()}
    assert got == {n: (a, models.fingerprint(f)) for n, (a, f) in expected.items()} and len(set(a for a, _ in got.values())) > 1
    mutations = spark.read.parquet(str(tmp_path / "undo" / "mutations"))
    feed = replication.change_feed(spark, odd)
    changes = R.decode_changes(R.delivery_events(feed, "prod-db", {"fields": F.when(~R.change_is_delete(), F.col("data.value.fields"))}),
                               models.CUTOFF_NS, ["fields"])
    state = R.apply_mutations(None, None, changes.unionByName(mutations))
    after = {r.name: r.deleted for r in state.select("name", "deleted").collect()}
    assert all(after[n] == (a == "delete") for n, (a, _) in expected.items() if a != "conflict")
    assert {r.name for r in spark.read.parquet(str(tmp_path / "undo" / "conflicts")).collect()} == {n for n, (a, _) in expected.items() if a == "conflict"}


def test_relinking_moves_references_once_and_leaves_the_rest(spark, odd, tmp_path):
    old, new = models.SOURCE_ROOT, models.DEST_ROOT
    got = {(r.form, r.name): (r.relinked, r.content_hash) for r in documents.relink_references(spark, odd, location=str(tmp_path / "moved")).collect()}
    for r in models.rows(odd, "dest_docs", ["name", "fields"]):
        if "/documents/" in r["name"]:
            owner = (r["fields"] or {}).get("owner")
            moved = owner is not None and owner.startswith(old)
            fields = {**r["fields"], "owner": new + owner[len(old):]} if moved else r["fields"]
            assert got.pop(("typed", r["name"])) == (int(moved), models.fingerprint(fields))
    before = {r.name: r.content_hash for r in verification.fingerprint_tagged_documents(spark, odd).where("side = 'destination'").collect()}
    assert got and all(form == "tagged" and (n > 0) == (h != before[name]) for (form, name), (n, h) in got.items())
    tagged = spark.read.parquet(str(tmp_path / "moved" / "tagged"))
    assert tagged.where(TG.relinked(F.col("body"), old, new)["relinked"] > 0).isEmpty()


# Made up: references at several depths, and members and strings that only look like some.
BODY = {"reference": {"string": "old/x"}, "a/b": {"map": {"~[": {"array": [{"reference": "old/x"}, {"reference": "else/old/x"}, {}]}}},
        "n": {"double": -0.0}, "r": {"reference": "old/"}, "empty": {"map": {}}, "none": {"array": []}}


def test_references_and_field_paths_of_nested_values(spark):
    df = spark.createDataFrame([(json.dumps(BODY),), ("{}",), (None,)], "body string")
    first, empty, null = df.select(TG.relinked(F.col("body"), "old/", "new/").alias("r"), TG.field_types(F.col("body")).alias("t")).collect()
    values = json.loads(first.r.body)
    assert first.r.relinked == 2 and values["r"] == {"reference": "new/"} and values["reference"] == {"string": "old/x"}
    assert values["a/b"]["map"]["~["]["array"] == [{"reference": "new/x"}, {"reference": "else/old/x"}, {}]
    assert tuple(empty.r) == ("{}", 0) and tuple(null.r) == (None, 0) and empty.t == null.t == []
    assert {tuple(x) for x in first.t} == {
        ("/reference", "string"), ("/a~1b", "map"), ("/a~1b/~0~2", "array"), ("/a~1b/~0~2[]", "reference"), ("/a~1b/~0~2[]", "unset"),
        ("/n", "double"), ("/r", "reference"), ("/empty", "map"), ("/none", "array")}


@pytest.mark.parametrize("side, column", [("source", "src_docs"), ("destination", "dst_docs")])
def test_census_counts_documents_of_each_side(spark, odd, side, column):
    bodies = [json.loads(r["body"]) for r in models.rows(odd, "tagged_docs") if r["side"] == side]
    rows = documents.schema_census(spark, odd).collect()
    top = {(f"/{k}", next(iter(v), "unset")) for b in bodies for k, v in b.items() if not set(k) & set("~/[")}
    counted = {(r.field, r.type): r[column] for r in rows}
    assert top and all(counted[f, t] == sum(f[1:] in b and next(iter(b[f[1:]]), "unset") == t for b in bodies) for f, t in top)
