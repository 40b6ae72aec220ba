"""Strict reading of JSON texts, all made up for the tests."""

import json

from pyspark.sql import functions as F

from reelhouse.functions.jsonish import json_array_of_objects, json_object


def test_only_whole_objects_are_objects(spark):
    good = ['{"a":1}', ' {"a":{"b":[1]}} ', "{}", '{"a":null}', '{"a":"]"}']
    bad = [
        '{"a":1}] garbage', '{"a":1} x', '{"a":1},{"b":2}', '{"a":1', "[1]", '"text"', "1", "", "null", None, '{"a":1}}',
        '{"a":1},{"":"end"}] x', "{'a':1}",
    ]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(good + bad)], "k int, t string")
    found = {r.k for r in rows.where(json_object(F.col("t")).isNotNull()).collect()}
    assert found == set(range(len(good)))


def test_strings_that_look_like_objects_are_none(spark):
    texts = [json.dumps([{"a": "1"}, '{"a":"1"}', 5, None, [1], {}]), "[]", '{"a":1}', "null", None, "[1"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    found = {r.k: r.e for r in rows.select("k", json_array_of_objects(F.col("t")).alias("e")).collect()}
    assert found == {0: [{"a": "1"}, None, None, None, None, {}], 1: [], 2: None, 3: None, 4: None, 5: None}
