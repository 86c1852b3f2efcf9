"""Names, journal keys, shard ids and fingerprints against fixed vectors and a Python model."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import models
from tidemark.functions import hashing as H
from tidemark.functions import names as N
from tidemark.functions import tagged as TG

SHARD_VECTORS = [
    ("coll1/doc1", 1016444675, 75), ("coll2/doc1", 1045073826, 26),
    ("test_data/doc1", -309596719, 19), ("load_test_data/load-0000000042", -71016236, 36),
    ("c/é😀", 94825568, 68), ("polygenelubricants", -2147483648, 48), ("", 0, 0),
]


def test_shard_vectors(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in SHARD_VECTORS], "p string")
    got = df.select("p", H.java_string_hash(F.col("p")).alias("h"),
                    H.java_string_hash_folded(F.col("p")).alias("f"),
                    H.shard_of(F.col("p")).alias("s")).collect()
    expected = {p: (h, s) for p, h, s in SHARD_VECTORS}
    for r in got:
        assert (r.h, r.s) == expected[r.p]
        assert r.f == r.h
        assert models.java_hash(r.p) == r.h


def test_names(spark):
    rows = [
        ("projects/p/databases/d/documents/users/u1/documents/d7",),  # subcollection called documents
        ("projects/p/databases/d/users/u1",),  # malformed: no documents segment
        ("projects/p/databases/d/documents/c/é 😀 x",),
    ]
    df = spark.createDataFrame(rows, "name string").select(
        "name", N.relative_path("name").alias("path"))
    got = {r.name: r.path for r in df.collect()}
    assert got[rows[0][0]] == "users/u1/documents/d7"
    assert got[rows[1][0]] is None
    assert got[rows[2][0]] == "c/é 😀 x"
    cid = df.select(N.collection_id("path").alias("c"), N.root_collection("path").alias("r")).collect()
    assert (cid[0].c, cid[0].r) == ("documents", "users")


def test_journal_key(spark):
    name = "projects/test-project/databases/(default)/documents/test_data/doc1"
    got = spark.createDataFrame([(name,)], "n string").select(N.journal_key("n")).first()[0]
    assert got == "NgpBm_tNhifWeSSphG-RsDa7qjuKPbX6LgO-3qHHa0c" == models.journal_key(name)


def _fp(spark, schema, value):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("f", schema)]))
    return df.select(H.fingerprint(F.col("f"), schema, H.ValueHints()).alias("h")).first().h


@pytest.mark.parametrize("schema,value,expected", [
    (T.StructType([T.StructField("field1", T.StringType())]), {"field1": "value1"},
     "2f4a9a60393ee97129c639fcfa43967220ce199481ad2ac32aa7d325439aaae6"),
    (T.StructType([T.StructField("field1", T.StringType())]), {"field1": "value2"},
     "100a2bf26f19a6dc4dfca624ffdfc4d8f73a1414460ed8b7c572ca9bea5b8e3a"),
    (T.StructType([]), {}, "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"),
    (T.StructType([T.StructField("n", T.LongType())]), {"n": 42},
     "fb0477aa5c887db2cf816c153d36385a932806511d5c2a7b46064a448bb2fb9b"),
    (T.StructType([T.StructField("n", T.DoubleType())]), {"n": 42.0},
     "c0c21201bb44ffef951b2ff1d0ed184d934f313f32db0a9fc935feeeccb5de3f"),
])
def test_fingerprint_vectors(spark, schema, value, expected):
    assert _fp(spark, schema, value) == expected


def test_xor_of_two_fingerprints(spark):
    a = int("2f4a9a60393ee97129c639fcfa43967220ce199481ad2ac32aa7d325439aaae6", 16)
    b = int("100a2bf26f19a6dc4dfca624ffdfc4d8f73a1414460ed8b7c572ca9bea5b8e3a", 16)
    df = spark.createDataFrame([(format(a, "064x"),), (format(b, "064x"),)], "d string")
    lanes = H.digest_lanes(F.col("d"))
    got = df.agg(*[F.bit_xor(l).alias(f"x{i}") for i, l in enumerate(lanes)]).select(
        H.lanes_to_hex([F.col(f"x{i}") for i in range(8)])).first()[0]
    assert got == "3f40b19256274fad643a9fd8059c52aad7f40d80c7a3f274efd519bea9c124dc" == format(a ^ b, "x")


def test_fingerprints_match_model_on_tables(spark, odd):
    from tidemark.plans import verification
    expected = {}
    for side, table in (("source", "source_docs"), ("destination", "dest_docs")):
        for r in models.rows(odd, table, ["name", "fields"]):
            if models.comparable(r["name"]):
                expected[(side, r["name"])] = models.fingerprint(r["fields"])
    got = {(r.side, r.name): r.content_hash
           for r in verification.fingerprint_documents(spark, odd).collect()}
    assert got == expected


NESTED = T.StructType([
    T.StructField("m", T.StructType([T.StructField("a", T.LongType()), T.StructField("z", T.LongType())])),
    T.StructField("z", T.LongType()),
])


def test_strict_digest_closes_collisions(spark):
    # {m:{a:1},z:2} and {m:{a:1,z:2}} share the verifier bytes but not the strict ones.
    s1 = T.StructType([T.StructField("m", T.StructType([T.StructField("a", T.LongType())])),
                       T.StructField("z", T.LongType())])
    s2 = T.StructType([T.StructField("m", T.StructType([T.StructField("a", T.LongType()),
                                                        T.StructField("z", T.LongType())]))])
    d1 = spark.createDataFrame([({"m": {"a": 1}, "z": 2},)], T.StructType([T.StructField("f", s1)]))
    d2 = spark.createDataFrame([({"m": {"a": 1, "z": 2}},)], T.StructType([T.StructField("f", s2)]))
    h = H.ValueHints()
    v1 = d1.select(H.fingerprint(F.col("f"), s1, h), H.strict_fields_digest(F.col("f"), s1, h)).first()
    v2 = d2.select(H.fingerprint(F.col("f"), s2, h), H.strict_fields_digest(F.col("f"), s2, h)).first()
    assert v1[0] == v2[0]
    assert v1[1] != v2[1]


def test_strict_digest_binds_path_and_types(spark):
    schema = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("s", T.StringType())])
    rows = [("a/1", {"x": 0.0, "s": "p"}), ("a/2", {"x": 0.0, "s": "p"}),
            ("a/1", {"x": -0.0, "s": "p"}), ("a/1", {"x": 0.0, "s": None})]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("p", T.StringType()),
                                                   T.StructField("f", schema)]))
    got = [r[0] for r in df.select(H.strict_digest(F.col("p"), F.col("f"), schema,
                                                   H.ValueHints())).collect()]
    assert len(set(got)) == 4


# Tagged bodies below are made up for the test.
TAGGED_CASES = [
    ('{"field1": {"string": "value1"}}', "2f4a9a60393ee97129c639fcfa43967220ce199481ad2ac32aa7d325439aaae6"),
    ('{"n": {"integer": 42}}', "fb0477aa5c887db2cf816c153d36385a932806511d5c2a7b46064a448bb2fb9b"),
    ('{"n": {"double": 42.0}}', "c0c21201bb44ffef951b2ff1d0ed184d934f313f32db0a9fc935feeeccb5de3f"),
    ("{}", "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"),
]


@pytest.mark.parametrize("body,expected", TAGGED_CASES)
def test_tagged_matches_typed_vectors(body, expected):
    digest, _ = TG.tagged_digests_of(body)
    assert format(int(digest, 16), "x") == expected


def test_tagged_laws():
    same = ['{"a": {"integer": 1}, "b": {"string": "é"}}', '{"b": {"string": "\\u00e9"}, "a": {"integer": 1}}']
    assert TG.tagged_digests_of(same[0]) == TG.tagged_digests_of(same[1])
    assert TG.tagged_digests_of('{"n": {"integer": 5}}') != TG.tagged_digests_of('{"n": {"double": 5.0}}')
    assert TG.tagged_digests_of('{"n": {"double": 0.0}}') != TG.tagged_digests_of('{"n": {"double": -0.0}}')
    assert TG.tagged_digests_of('{"n": {"null": null}}')[1] != TG.tagged_digests_of("{}")[1]
    assert TG.tagged_digests_of('{"xs": {"array": [{"string": "a"}, {"integer": 1}]}}') != \
        TG.tagged_digests_of('{"xs": {"array": [{"integer": 1}, {"string": "a"}]}}')


def test_tagged_equals_typed_for_shared_types(spark):
    schema = T.StructType([
        T.StructField("s", T.StringType()), T.StructField("i", T.LongType()),
        T.StructField("d", T.DoubleType()), T.StructField("b", T.BooleanType()),
        T.StructField("xs", T.ArrayType(T.StringType())),
        T.StructField("m", T.StructType([T.StructField("k", T.LongType()), T.StructField("j", T.StringType())])),
        T.StructField("raw", T.BinaryType()), T.StructField("nothing", T.StringType()),
    ])
    value = {"s": "x", "i": -3, "d": 2.5, "b": True, "xs": ["a", None], "m": {"k": 7, "j": "q"},
             "raw": bytearray(b"\x00\xff"), "nothing": None}
    typed = _fp(spark, schema, value)
    body = ('{"s": {"string": "x"}, "i": {"integer": -3}, "d": {"double": 2.5}, "b": {"boolean": true},'
            ' "xs": {"array": [{"string": "a"}, {"null": null}]},'
            ' "m": {"map": {"k": {"integer": 7}, "j": {"string": "q"}}},'
            ' "raw": {"bytes": "AP8="}, "nothing": {"null": null}}')
    digest, _ = TG.tagged_digests_of(body)
    assert format(int(digest, 16), "x") == typed
