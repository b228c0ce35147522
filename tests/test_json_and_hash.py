from pyspark.sql import functions as F

from agentfold.functions import json as J
from agentfold.functions.hashing import record_hash
from pyspark.sql.types import StringType


def test_strict_validity(spark):
    cases = {
        '{"a":1}': True, ' {"a":1}\n': True, '{"a":': False, '{"a":1} x': False, '{"a":1,"a":2}': False,
        '{"a":1,}': False, "[1]": True, "null": True, "{}": True, "": False, "   ": False, '{"a":1}, 2': False,
        '{"b":{"c":1,"c":2}}': False, "NaN": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    valid, _ = J.parse_strict(F.col("t"))
    got = {r["t"]: r["v"] for r in df.select("t", valid.alias("v")).collect()}
    assert got == cases


def test_typed_accessors_are_strict(spark):
    df = spark.createDataFrame([('{"s":"x","n":5,"b":true,"bs":"true","o":{"k":1}}',)], "t string")
    v = F.try_parse_json("t")
    r = df.select(
        J.as_string(J.field(v, "s")).alias("s"), J.as_string(J.field(v, "n")).alias("n"),
        J.as_boolean(J.field(v, "b")).alias("b"), J.as_boolean(J.field(v, "bs")).alias("bs"),
        J.as_string(J.field(v, "missing")).alias("m"), J.json_text(J.field(v, "o")).alias("o"),
    ).first()
    assert (r.s, r.n, r.b, r.bs, r.m, r.o) == ("x", None, True, None, None, '{"k":1}')


def test_string_items(spark):
    df = spark.createDataFrame([('["a", " b ", ""]',), ("a, b ,, c",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(J.string_items(F.col("t"))).collect()]
    assert got == [["a", "b"], ["a", "b", "c"], [], None]


def test_record_hash_separates_null_and_empty(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "")], "x string, y string")
    h = record_hash([(F.col("x"), StringType()), (F.col("y"), StringType())])
    hashes = [r[0] for r in df.select(h).collect()]
    assert len(set(hashes)) == 3
