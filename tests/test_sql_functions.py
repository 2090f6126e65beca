"""The library's SQL functions against its column expressions. Texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyfold.functions.sql import register
from tallyfold.functions.text import normalize_line_endings, split_tokens

TEXTS = [None, "", " ", " \n\t", "a  b", " a", "a \n\t", "a\r\nb\rc\n\n", "a\\nb", "é  中 x\n"]


def test_tokens_follow_the_same_rule_in_sql(spark):
    register(spark)
    texts = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    rows = texts.select(
        F.expr("tokens(document_text(text))").alias("sql"), split_tokens(normalize_line_endings(F.col("text"))).alias("columns")).collect()
    assert len(rows) == len(TEXTS) and all(r["sql"] == r["columns"] for r in rows)


def test_years_and_report_texts(spark):
    register(spark)
    row = spark.sql("SELECT strict_year('2019.12.31'), text_year('2019-12-31'), text_year(NULL), count_line('car', 3), price_text(0.887)").first()
    assert tuple(row) == (2019, "2019", None, "car -> 3", "{maxPrice=0.887}")
