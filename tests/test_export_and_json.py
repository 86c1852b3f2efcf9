"""Exports by collection group, and change records as JSON."""

import re

from pyspark.sql import functions as F

import models
from tidemark.operators import replicate as R
from tidemark.plans import export
from tidemark.sources.json_feed import parse_records
from tidemark.sources.tables import read_table

ROOT = "projects/p/databases/d/documents/"


def test_groups_come_back_exactly_and_a_second_export_replaces_the_first(spark, tmp_path):
    ids = ["orders", "Orders", "007", "7", " x ", "é/b"[:1], "a=b%2F", "", "null", "none", "*?:\"<>|"]
    rows = [(f"{ROOT}{c}/{i}", i, (c,)) for c in ids for i in range(3)] + [(f"{ROOT}alone", 1, ("n",)), ("malformed", 1, ("m",))]
    docs = spark.createDataFrame(rows, "name string, version_ns long, fields struct<stage: string>")
    place = str(tmp_path / "export")
    export.write_export(docs, place)
    export.write_export(docs, place)
    counts = {r.collection_id: r["count"] for r in export.read_export(spark, place).groupBy("collection_id").count().collect()}
    assert counts == {**{c: 3 for c in ids}, None: 1}
    for c in ids:
        back = export.read_collection_group(spark, place, c)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, R.scan_collection_group(docs, c).collect()))


def test_only_the_wanted_groups_files_are_read(spark, odd, tmp_path):
    place = str(tmp_path / "export")
    export.write_export(read_table(spark, odd, "source_docs"), place)
    one = export.read_collection_group(spark, place, "orders")
    assert re.search(r"PartitionFilters: \[[^\]]*group_key", one._jdf.queryExecution().executedPlan().toString())
    files = {r[0] for r in one.select(F.input_file_name()).distinct().collect()}
    assert len({f.split("group_key=")[1].split("/")[0] for f in files}) == 1
    some = spark.createDataFrame([("orders",), ("users",)], "collection_id string").where("collection_id <> 'x'")
    several = export.read_collection_groups(spark, place, some)
    assert several.count() == sum(R.scan_collection_group(read_table(spark, odd, "source_docs"), c).count() for c in ("orders", "users"))


def test_each_group_has_its_count_newest_version_and_checksum(spark, odd):
    expected = {}
    for r in models.rows(odd, "source_docs", ["name", "version_ns", "fields"]):
        if "/documents/" in r["name"]:
            path = models.relative_path(r["name"]).split("/")
            group = expected.setdefault(path[-2] if len(path) > 1 else None, [0, 0, 0])
            group[:] = group[0] + 1, max(group[1], r["version_ns"]), group[2] ^ int(models.fingerprint(r["fields"]) if r["fields"] is not None else "0", 16)
    got = {r.collection_id: [r.doc_count, r.newest_ns, int(r.checksum, 16)] for r in export.export_collections(spark, odd).collect()}
    assert got == expected and len(got) > 1


def test_broken_records_are_set_aside_whole(spark):
    # Made-up records, some cut off or damaged on purpose.
    good = '{"event_id":"a","event_ns":5,"unknown":{"x":[1]},"data":{"value":{"name":"n","fields":{"amount":-0.0,"blob":"AAE="}}}}'
    turned = ' {"data":{"value":{"fields":{"blob":"AAE=","amount":-0.0},"name":"n"}},"event_ns":5,"event_id":"a"} '
    broken = [good[:60], good + "x", good + good, f"{good},{good}", "[1]", "5", "", "null", '{"event_id":"a","event_ns":"soon"}', '{"event_id":"a"']
    rows = parse_records(spark.createDataFrame([(r,) for r in [good, turned, *broken]], "value string")).collect()
    assert [r.broken for r in rows] == [None, None, *broken]
    assert {(r.event_id, r.event_ns, str(r.data.value.fields.amount), bytes(r.data.value.fields.blob)) for r in rows[:2]} == {("a", 5, "-0.0", b"\x00\x01")}
    assert all(r.event_id is None and r.data is None for r in rows[2:])
