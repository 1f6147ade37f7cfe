"""Outputs that are read back, replaced by reruns, and queries with bound values."""

import datetime as dt
from towerlens.sources import  run_query

# Made up: texts that a careless CSV reader or writer would change.
ODD = [None, "", " ", "007", "a,b", 'say "hi"', '"', "line\nbreak", "cr\r\nlf", "back\\slash\\", '\\"', " padded ", "null", "Ä\U0001F600", "#c", "'"]


def test_bound_values_stay_values(spark):
    value = "x' OR '1'='1"
    t = spark.createDataFrame([("x",), (value,)], "name string")
    query = "SELECT name FROM IDENTIFIER(:people) WHERE name = :wanted"
    before = len(spark.catalog.listTables())
    assert [r.name for r in run_query(spark, query, {"people": t}, wanted=value).collect()] == [value]
    assert len(spark.catalog.listTables()) == before
