"""Jobs written as SQL texts with the library's own functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.functions.sql import register
from tallyfold.plans.workspace import stored
from tallyfold.sources.catalog import FOREX_TABLE
from tallyfold.sources.tables import read_table

YEARLY_CLOSE = """
SELECT symbol, text_year(day) AS year, max(close) AS max_close
FROM (SELECT inline(array(struct('EURUSD' AS symbol, eurusd_date AS day, eurusd_close AS close),
                          struct('EURGBP' AS symbol, eurgbp_date AS day, eurgbp_close AS close))) FROM {forex})
GROUP BY ALL
"""
WORDS_BY_YEAR = """
SELECT year, word, count(*) AS n
FROM (SELECT utc_year(modified_at) AS year, tokens(document_text(content)) AS found FROM {files})
LATERAL VIEW explode(found) AS word
WHERE word != '' GROUP BY ALL
"""
KEYWORDS = """
WITH years AS (SELECT year, sum(n) AS r FROM {counts} GROUP BY year),
words AS (SELECT word, sum(n) AS c FROM {counts} GROUP BY word),
every AS (SELECT sum(r) AS total FROM years),
scored AS (
  SELECT year, word, n AS count, n / r AS share, c, r, (SELECT total FROM every) AS total
  FROM {counts} JOIN years USING (year) JOIN words USING (word) WHERE n >= 5
)
SELECT year, word, count, share, log_likelihood(count, r, c, total) AS score
FROM scored WHERE share > c / total AND log_likelihood(count, r, c, total) >= 10.83
"""


def yearly_close_in_sql(spark: SparkSession, table: str = FOREX_TABLE) -> DataFrame:
    """The yearly maximum close of a catalog table, as a SQL text computes it."""
    register(spark)
    return spark.sql(YEARLY_CLOSE, forex=spark.table(table))


def yearly_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that are typical of each year's text files: ``year, word, count, share, score``.

    A word is typical if it makes up a larger share of the year's tokens than
    of all, by a log-likelihood ratio that chance reaches once in a thousand times.
    """
    register(spark)
    counts = stored(spark.sql(WORDS_BY_YEAR, files=read_table(spark, tables_dir, "text_files")), "words-by-year")
    return spark.sql(KEYWORDS, counts=counts)
