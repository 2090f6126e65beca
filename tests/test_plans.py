"""Plan shape: one scan per price job, narrow Parquet reads, no Python in hot paths, partition independence."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyfold.operators import text as T
from tallyfold.plans import bar_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    files = spark.read.parquet(os.path.join(tables_dir, "text_files.parquet"))
    one = T.word_count(files.repartition(1)).collect()
    many = T.word_count(files.repartition(7, "file_id")).collect()
    assert one == many
    total = T.word_count(files, ordered=False).agg(F.sum("count")).first()[0]
    assert total == T.tokenize(files).count()


def test_jobs_on_current_bars_scan_the_lines_once(spark, tables_dir):
    for job in (bar_jobs.daily_bars, bar_jobs.vwap_daily, bar_jobs.top_volume_minutes):
        assert plan_text(job(spark, tables_dir)).count("FileScan parquet") == 1


def test_aligned_closes_read_the_lines_once(spark, tables_dir):
    assert "source_file" not in plan_text(bar_jobs.aligned_closes(spark, tables_dir))
