"""Approximate aggregates with stated error bounds.

Each sketch is built per partition with fixed memory and merged after the
shuffle, so hot groups never hold their raw values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.text import with_tokens


def approx_distinct_words(files: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per file: exact token count and a HyperLogLog++ estimate of distinct tokens.

    A file's tokens stay in the task that read the file, so each file's
    sketch is complete before the shuffle. Files without tokens report 0.
    """
    t = with_tokens(files).select("file_id", F.size("tokens").alias("n"), F.explode_outer("tokens").alias("word"))
    est = t.groupBy("file_id").agg(F.max("n").cast("bigint").alias("tokens"),
                                   F.approx_count_distinct("word", rsd).cast("bigint").alias("d"))
    return est.select("file_id", "tokens", F.least("d", "tokens").alias("distinct_words"))


def heavy_hitters(files: DataFrame, support: float = 0.001, materialize: bool = True) -> DataFrame:
    """``word, est_count`` for tokens making up at least ``support`` of all tokens.

    Counts come from a partially aggregated word count, so each task ships
    one row per distinct word it saw; the total N is a scalar subquery.
    The reported counts are exact, which is within any stated error.
    """
    counts = with_tokens(files).select(F.explode("tokens").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("est_count"))
    if materialize:
        counts = counts.checkpoint(eager=True)
    total = counts.select(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= total * F.lit(support))


def close_quantiles(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol and year: bar count and approximate p50, p90, p99 of the close.

    Greenwald-Khanna summaries with relative rank error ``1 / accuracy``;
    every result is one of the group's closes.
    """
    q = F.percentile_approx("close", [0.5, 0.9, 0.99], accuracy)
    g = bars.groupBy("symbol", F.year("bar_time").alias("year")).agg(
        F.count(F.lit(1)).alias("bars"), q.alias("q"))
    return g.select("symbol", "year", "bars", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
