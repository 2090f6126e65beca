"""Bars over time, tables that deliveries update in part, and recovered bars. All quote lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tallyfold.operators import bars as B
from tallyfold.operators import clock, versions
from tallyfold.plans import history_jobs
from tallyfold.sources import yearly_table

LINES = "source_file string, line_no bigint, line string, file_time timestamp"
FEED = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def delivered(spark, seed: int, files: int = 8, lines: int = 25):
    """Deliveries that correct few minutes around a new year again and again, some of them landing together."""
    rng = random.Random(seed)
    rows = []
    for file in range(files):
        landed = FEED + dt.timedelta(days=rng.randrange(5))
        for line in range(lines):
            blocks = []
            for _ in range(3):
                at = dt.datetime(2019, 12, 31, 23, 50) + dt.timedelta(minutes=rng.randrange(20))
                price = f"1.{rng.randrange(80):02d}00"
                blocks.append(f"{at:%Y.%m.%d,%H:%M},{price},{price},{price},{price},{rng.randrange(2)}")
            rows.append((f"f{file}.csv", line, ",".join(blocks), landed))
    return spark.createDataFrame(rows + rows[:20], LINES)


def values(bars) -> set[tuple]:
    rows = [tuple(r) for r in bars.select("symbol", "bar_time", *B.BAR_VALUES).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_the_versions_known_at_any_moment_are_the_current_bars_of_that_moment(spark):
    lines = delivered(spark, 1)
    history = versions.bar_history(B.extract_bars(lines)).cache()
    for day in range(6):
        moment = F.lit(FEED + dt.timedelta(days=day))
        assert values(versions.known_at(history, moment)) == values(B.current_bars(lines.where(F.col("file_time") <= moment)))


def test_highs_fall_again_after_a_correction(spark):
    lines = delivered(spark, 2)
    found = versions.high_revisions(versions.bar_history(B.extract_bars(lines))).cache()
    assert found.where("max_high < previous_high").count() > 0
    for day in range(5):
        moment = F.lit(FEED + dt.timedelta(days=day))
        bars = B.current_bars(lines.where(F.col("file_time") <= moment))
        for period, start in (("day", F.to_date("bar_time")), ("month", F.trunc("bar_time", "month")), ("year", F.trunc("bar_time", "year"))):
            expected = bars.groupBy("symbol", start.alias("start")).agg(F.max("high").alias("high")).collect()
            known = versions.known_at(found.where(F.col("period") == period), moment).select("symbol", "start", "max_high").collect()
            assert {tuple(r) for r in known} == {tuple(r) for r in expected}


def test_a_delivery_rewrites_only_the_years_it_touches(spark, scratch):
    name, lines = "market.bars_test", delivered(spark, 3)
    yearly_table.create_table(spark, name, os.path.join(scratch, "bars"))
    assert history_jobs.merge_into_bars_by_year(spark, lines, name) == [2019, 2020]
    assert values(spark.table(name)) == values(B.current_bars(lines))

    def files(year: int) -> set[str]:
        return {r[0] for r in spark.table(name).where(F.col("year") == year).select("_metadata.file_path").distinct().collect()}

    before = files(2019), files(2020)
    late = "2020.01.01,00:03,2.0,2.0,2.0,2.0,5," * 3
    more = spark.createDataFrame([("late.csv", 0, late, FEED + dt.timedelta(days=30))], LINES)
    assert history_jobs.merge_into_bars_by_year(spark, more, name) == [2020]
    assert files(2019) == before[0] and not files(2020) & before[1]
    assert values(spark.table(name)) == values(B.current_bars(lines.unionByName(more)))
    plan = spark.table(name).where("year = 2019")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(year" in plan or "PartitionFilters: [(year" in plan or "PartitionCount: 1" in plan


def test_closes_are_carried_over_days_without_bars(spark):
    rows = [("EURUSD", dt.datetime(2020, 1, 1, 9), 1.0), ("EURGBP", dt.datetime(2020, 1, 5, 9), 2.0), ("EURUSD", dt.datetime(2021, 2, 1, 9), 3.0)]
    found = clock.aligned_closes(spark.createDataFrame(rows, "symbol string, bar_time timestamp_ntz, close double")).orderBy("bar_time").collect()
    assert [(r.eurusd_close, r.eurgbp_close, r.eurchf_close) for r in found] == [(1.0, None, None), (1.0, 2.0, None), (3.0, 2.0, None)]
    assert found[1].eurusd_time == rows[0][1] and found[2].eurgbp_time == rows[1][1]


def test_the_change_log_parses_lines_once(spark, scratch, monkeypatch):
    delivered(spark, 5).write.parquet(os.path.join(scratch, "quote_lines.parquet"))
    calls, extract = [], B.extract_bars
    monkeypatch.setattr(B, "extract_bars", lambda *a, **k: calls.append(1) or extract(*a, **k))
    assert history_jobs.delivery_change_log(spark, scratch).count() > 0
    assert len(calls) == 1


BARS = ("symbol string, bar_time timestamp_ntz, open double, high double, low double, close double, volume bigint, "
        "source_file string, file_time timestamp, line_no bigint")


def bar(file: str, day: int, line: int, price: float | None, volume: int | None = 1, minute: int | None = 0, symbol: str | None = "EURUSD") -> tuple:
    at = None if minute is None else dt.datetime(2019, 12, 31, 23, 50) + dt.timedelta(minutes=minute)
    return symbol, at, price, price, price, price, volume, file, FEED + dt.timedelta(days=day), line


def minute_shuffles(frame) -> int:
    """How often rows are dealt out by the minute of their bar."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning(" in line and "bar_time" in line for line in plan.splitlines())


def test_changes_are_found_in_one_shuffle_by_minute(spark):
    assert minute_shuffles(versions.delivery_changes(spark.createDataFrame([], BARS))) == 1


def test_changes_with_missing_values_and_repeated_lines(spark):
    rows = [
        bar("a", 0, 1, 1.0, None), bar("b", 1, 1, 1.0, None), bar("c", 1, 1, 9.0), bar("c", 1, 2, 1.0), bar("d", 2, 1, None), bar("e", 3, 1, None),
        bar("a", 0, 2, 1.0, minute=None), bar("b", 1, 2, 2.0, minute=None), bar("b", 1, 3, 2.0, symbol=None), bar("b", 1, 4, 2.0, minute=15)]
    found = versions.delivery_changes(spark.createDataFrame(rows + rows[2:5], BARS)).collect()
    assert {(r.source_file, r.year): (r.added, r.changed, r.unchanged) for r in found} == {
        ("a", 2019): (1, 0, 0), ("b", 2019): (1, 0, 1), ("c", 2019): (0, 1, 0), ("d", 2019): (0, 1, 0), ("e", 2019): (0, 0, 1),
        ("a", None): (1, 0, 0), ("b", None): (0, 1, 0), ("b", 2020): (1, 0, 0)}
    assert versions.delivery_changes(spark.createDataFrame([], BARS)).count() == 0


def test_a_merge_picks_the_current_bars_once(spark, scratch, monkeypatch):
    calls, pick = [], B.winning_bars
    monkeypatch.setattr(B, "winning_bars", lambda bars: calls.append(1) or pick(bars))
    yearly_table.create_table(spark, "market.bars_once", os.path.join(scratch, "bars"))
    for seed in (6, 7):
        history_jobs.merge_into_bars_by_year(spark, delivered(spark, seed), "market.bars_once")
    assert len(calls) == 2


def test_highs_are_reduced_before_they_are_shuffled(spark):
    history = versions.bar_history(spark.createDataFrame([bar("a", 0, 1, 1.0)], BARS)).localCheckpoint()
    plan = versions.high_revisions(history)._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [i for i, line in enumerate(plan) if "Scan " in line]
    shuffles = [max(i for i in range(scan) if "Exchange" in plan[i]) for scan in scans]
    assert scans and all("HashAggregate" in plan[i + 1] for i in shuffles)


def test_highs_with_missing_values_and_repeated_versions(spark):
    at, days = dt.datetime(2020, 1, 1), [FEED + dt.timedelta(days=day) for day in range(3)]
    rows = [("EURUSD", at, days[0], days[2], 1.0), ("EURUSD", at, days[2], None, None), ("EURUSD", at + dt.timedelta(minutes=1), days[1], None, None),
            (None, at, days[0], None, 5.0), ("EURUSD", None, days[0], None, 5.0)]
    schema = "symbol string, bar_time timestamp_ntz, known_from timestamp, known_to timestamp, high double"
    found = versions.high_revisions(spark.createDataFrame(rows + rows[:2], schema)).withColumn("day", F.datediff("known_from", F.lit(FEED)))
    assert sorted(tuple(r) for r in found.select("period", "symbol", "day", "max_high", "previous_high").collect()) == [
        (period, "EURUSD", *high) for period in ("day", "month", "year") for high in ((0, 1.0, None), (2, None, 1.0))]
    assert versions.high_revisions(spark.createDataFrame([], schema)).count() == 0


def test_the_history_takes_one_shuffle_by_minute(spark):
    assert minute_shuffles(versions.bar_history(spark.createDataFrame([], BARS))) == 1


def test_a_history_with_missing_values_and_repeated_lines(spark):
    rows = [
        bar("a", 0, 1, 1.0, None), bar("b", 1, 9, 1.0), bar("c", 1, 1, 9.0), bar("c", 1, 2, 1.0), bar("d", 2, 1, None), bar("e", 3, 1, None),
        bar("a", 0, 2, 1.0, minute=None), bar("b", 1, 2, 2.0, minute=None), bar("b", 1, 3, 2.0, symbol=None)]
    found = versions.bar_history(spark.createDataFrame(rows + rows[2:5], BARS))
    day = [F.datediff(c, F.lit(FEED)) for c in ("known_from", "known_to")]
    assert {tuple(r) for r in found.select("symbol", F.minute("bar_time"), *day, "high", "volume", "source_file").collect()} == {
        ("EURUSD", 50, 0, 1, 1.0, None, "a"), ("EURUSD", 50, 1, 2, 1.0, 1, "c"), ("EURUSD", 50, 2, None, None, 1, "d"),
        ("EURUSD", None, 0, 1, 1.0, 1, "a"), ("EURUSD", None, 1, None, 2.0, 1, "b"), (None, 50, 1, None, 2.0, 1, "b")}
    assert found.count() == 6 and versions.bar_history(spark.createDataFrame([], BARS)).count() == 0
