"""Reports that replace earlier ones, and the folders they refuse."""

from __future__ import annotations

import os

import pytest

from tallyfold.plans import text_jobs


def lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "line string").coalesce(1)


def report(spark, out) -> list[str]:
    return [r.value for r in spark.read.text(out).collect()]


def test_word_count_report_can_be_written_every_day(spark, tables_dir, scratch):
    out = os.path.join(scratch, "words")
    for _ in range(2):
        expected = text_jobs.word_count_report(spark, tables_dir, out)
    assert report(spark, out) == [r.line for r in expected.collect()]
