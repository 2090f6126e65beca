"""Comparing two lines makes the shingle set of each only once."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyfold.llm.line_dedup import LineRule, _shingles, _similar


def test_each_shingle_set_is_made_once(spark):
    lines = ["one line of text that is long enough", "one line of text that is long enough.", "quite another line, as long as these"]
    texts = spark.createDataFrame(list(enumerate(lines)), "number long, line string")
    pairs = texts.crossJoin(texts.select(F.col("number").alias("other"), F.col("line").alias("other_line")))
    rule = LineRule()
    sets = pairs.select("number", "other", _shingles("line", rule).alias("a"), _shingles("other_line", rule).alias("b"))
    similar = sets.where(_similar("a", "b", rule)).select("number", "other")
    assert similar._jdf.queryExecution().optimizedPlan().toString().count("array_distinct") == 2
    assert {tuple(r) for r in similar.collect()} == {(0, 0), (0, 1), (1, 0), (1, 1), (2, 2)}
