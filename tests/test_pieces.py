"""User reducers over rows in pieces, against plain loops over made-up series."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tallyfold.operators.pieces import directional_changes, reduce_in_pieces


@pytest.fixture(autouse=True)
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_a_hot_key_is_read_in_order_and_in_small_pieces(spark):
    rows = spark.range(5_000).select(F.when(F.col("id") % 50 == 0, F.col("id") % 7).alias("key"), (F.lit(5_000) - F.col("id")).alias("pos"))

    def sizes(key, pieces):
        last, count, most = 0, 0, 0
        for piece in pieces:
            assert piece["pos"].is_monotonic_increasing and piece["pos"].iloc[0] > last
            last, count, most = int(piece["pos"].iloc[-1]), count + len(piece), max(most, len(piece))
        yield None if key[0] is None else int(key[0]), count, most

    found = {r.key: (r.rows, r.most) for r in reduce_in_pieces(rows, ["key"], ["pos"], sizes, "key bigint, rows bigint, most bigint").collect()}
    assert found[None][0] == 4_900 and len(found) == 8 and sum(n for n, _ in found.values()) == 5_000
    assert max(most for _, most in found.values()) <= 100


def test_a_reducer_may_stop_early_or_return_many_rows(spark):
    rows = spark.range(3_000).select((F.col("id") % 3).alias("key"), "id")
    first = reduce_in_pieces(rows, ["key"], ["id"], lambda key, pieces: [(int(next(pieces)["id"].iloc[0]),)], "id bigint")
    assert sorted(r.id for r in first.collect()) == [0, 1, 2]
    every = reduce_in_pieces(rows, ["key"], ["id"], lambda key, pieces: ((int(i),) for p in pieces for i in p["id"]), "id bigint")
    assert every.count() == every.distinct().count() == 3_000


def plain_turns(closes: list[float]) -> list[tuple]:
    """Looks back over the whole phase at every close."""
    start, direction, turns = 0, None, []
    for i, close in enumerate(closes):
        phase = closes[start:i]
        if phase and direction != "down" and close <= max(phase) * 0.995 + 1e-9:
            turns.append((i, "down", start + phase.index(max(phase))))
            start, direction = i, "down"
        elif phase and direction != "up" and close >= min(phase) * 1.005 - 1e-9:
            turns.append((i, "up", start + phase.index(min(phase))))
            start, direction = i, "up"
    return turns


def test_directional_changes(spark):
    rng, start, rows, expected = random.Random(4), dt.datetime(2020, 1, 1), [], set()
    for symbol in ("EURUSD", "EURGBP", "EURCHF"):
        closes = [1.0]
        for _ in range(1_500):
            closes.append(round(closes[-1] * (1 + rng.choice((-1, 1)) * rng.choice((0.0005, 0.001, 0.005))), 4))
        times = [start + dt.timedelta(minutes=i) for i in range(len(closes))]
        rows += [(symbol, at, close) for at, close in zip(times, closes)]
        expected |= {(symbol, times[i], way, closes[i], closes[e], times[e]) for i, way, e in plain_turns(closes)}
    rng.shuffle(rows)
    found = directional_changes(spark.createDataFrame([*rows, ("EURUSD", start - dt.timedelta(1), 0.0)], "symbol string, bar_time timestamp_ntz, close double"))
    assert len(expected) > 50 and {tuple(r) for r in found.collect()} == expected
