"""What counts as valid JSON arguments. The texts are made up for the tests."""

from pyspark.sql import functions as F

from tidemark.functions import json as J


def test_only_one_whole_value_is_valid(spark):
    texts = {'{"a": 1}': True, ' {"a": [1, {"b": "]}"}]} ': True, '{"a": 1} junk': False, '{"a": 1}, "b": 2': False,
             '{"a": 1}],[': False, '{"a": 1, "a": 2}': False, '{"a": ': False, "": False}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", J.parse(F.col("t")).isNotNull()).collect()
    assert dict(map(tuple, found)) == texts
