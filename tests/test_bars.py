"""Bar extraction, the upsert and bar/daily analytics against pandas brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyfold.operators import bars as B
from tallyfold.operators import series, sketches

BARS_SCHEMA = ("symbol string, bar_time timestamp_ntz, open double, high double, low double, close double, "
               "volume bigint, source_file string, file_time timestamp, line_no bigint")


def made_up_bars(seed=5, days=40):
    """Made-up minute bars: gaps, weekends skipped, bars near midnight, zero volumes."""
    rnd = random.Random(seed)
    rows = []
    start = dt.datetime(2019, 12, 20)
    ft = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    for sym, base in (("EURUSD", 1.1), ("EURGBP", 0.85), ("EURCHF", 1.05)):
        price = base
        for d in range(days):
            day = start + dt.timedelta(days=d)
            if day.weekday() == 5:
                continue
            for m in sorted(set(rnd.sample(range(1, 1439), 40)) | {0, 1439}):
                price *= math.exp(rnd.gauss(0, 0.002))
                o = price * math.exp(rnd.gauss(0, 0.0005))
                rows.append((sym, day + dt.timedelta(minutes=m), o, max(o, price) + 0.0001, min(o, price) - 0.0001,
                             price, rnd.choice([0, 3, 10, 25]), "f", ft, len(rows)))
    return rows


@pytest.fixture(scope="module")
def bars(spark):
    return spark.createDataFrame(made_up_bars(), BARS_SCHEMA)


@pytest.fixture(scope="module")
def pdf():
    p = pd.DataFrame(made_up_bars(), columns=["symbol", "bar_time", "open", "high", "low", "close", "volume",
                                              "source_file", "file_time", "line_no"])
    return p.sort_values(["symbol", "bar_time"]).reset_index(drop=True)


def test_bars_are_parsed_by_methods_that_the_jvm_compiles(spark, capsys):
    """The JVM only interprets methods of more than 8,000 bytes, which is many times slower."""
    block = "2019.01.01,00:0{},1.1,1.2,1.0,1.1,{}"  # made up for the test
    rows = [("a.csv", i, ",".join(block.format(b, i) for b in range(3)), dt.datetime(2019, 1, 2)) for i in range(3)]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string, file_time timestamp")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        B.extract_bars(lines, dedupe=False).explain(mode="codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
    assert sorted(B.extract_bars(lines, dedupe=False).collect()) == sorted(B.extract_bars(lines).collect())


def test_upsert_precedence_is_order_independent(spark):
    t0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2020, 2, 1, tzinfo=dt.timezone.utc)
    m = dt.datetime(2019, 12, 31, 10, 0)
    cands = [("EURUSD", m, 1.0, 1.0, 1.0, 1.0, 1, "a", t0, 5), ("EURUSD", m, 2.0, 2.0, 2.0, 2.0, 2, "a", t1, 1),
             ("EURUSD", m, 3.0, 3.0, 3.0, 3.0, 3, "b", t1, 0), ("EURUSD", m, 4.0, 4.0, 4.0, 4.0, 4, "b", t1, 2)]
    for order in (cands, cands[::-1]):
        row = B.upsert_bars(spark.createDataFrame(order, BARS_SCHEMA)).first()
        assert (row.close, row.source_file) == (4.0, "b")
    table = B.winning_bars(spark.createDataFrame(cands[:2], BARS_SCHEMA))
    merged = B.merge_bars(table, spark.createDataFrame(cands[2:], BARS_SCHEMA))
    again = B.merge_bars(merged, spark.createDataFrame(cands[2:], BARS_SCHEMA))
    earlier_line = B.merge_bars(merged, spark.createDataFrame(cands[2:3], BARS_SCHEMA))
    assert merged.first().close == 4.0 and again.collect() == merged.collect() == earlier_line.collect()
    conf = B.bar_conflicts(spark.createDataFrame(cands + cands[:1], BARS_SCHEMA)).first()
    assert (conf.candidates, conf.versions, conf.close_spread, conf.winner_file) == (5, 4, 3.0, "b")


def test_daily_hourly_yearly_resampling(bars, pdf):
    p = pdf.assign(day=pdf.bar_time.dt.date)
    exp = p.groupby(["symbol", "day"]).agg(open=("open", "first"), high=("high", "max"), low=("low", "min"),
                                           close=("close", "last"), volume=("volume", "sum"), bars=("close", "size"))
    got = B.daily_bars(bars).toPandas().set_index(["symbol", "day"]).sort_index()
    pd.testing.assert_frame_equal(got[exp.columns].astype(float), exp.sort_index().astype(float), check_names=False)
    hourly = B.hourly_bars(bars).toPandas()
    assert hourly.bars.sum() == len(pdf) and (hourly.hour.dt.minute == 0).all()
    yearly = B.yearly_ohlc(bars).toPandas().set_index(["symbol", "year"])
    assert yearly.loc[("EURUSD", 2019), "open"] == pdf[pdf.symbol == "EURUSD"].iloc[0].open


def test_vwap_gaps_and_fill(bars, pdf):
    v = B.vwap_daily(bars).toPandas()
    p = pdf.assign(day=pdf.bar_time.dt.date, pv=pdf.close * pdf.volume)
    g = p.groupby(["symbol", "day"]).agg(volume=("volume", "sum"), pv=("pv", "sum")).reset_index()
    m = v.merge(g, on=["symbol", "day"], suffixes=("", "_b"))
    assert len(m) == len(g)
    for r in m.itertuples():
        assert (r.vwap is None or math.isnan(r.vwap)) if r.volume == 0 else abs(r.vwap - r.pv / r.volume) < 1e-12
    gaps = B.minute_gap_report(bars).toPandas()
    for r in gaps.head(20).itertuples():
        mins = sorted(int((t - dt.datetime.combine(r.day, dt.time())).total_seconds() // 60)
                      for t in pdf[(pdf.symbol == r.symbol) & (pdf.bar_time.dt.date == r.day)].bar_time)
        assert r.missing_minutes == mins[-1] - mins[0] + 1 - len(mins)
        assert r.longest_gap == max([b - a - 1 for a, b in zip(mins, mins[1:])] + [0])
    fill = B.gap_fill_minutes(bars)
    assert fill.where(~F.col("filled")).count() == len(pdf)
    assert fill.count() == int((gaps.missing_minutes + gaps.bars).sum())


def test_moving_average_across_midnight(bars, pdf):
    got = B.moving_average_close(bars).toPandas().set_index(["symbol", "bar_time"])
    for sym, g in pdf.groupby("symbol"):
        g = g.set_index("bar_time")
        for t in list(g.index[:5]) + list(g.index[40:46]):
            w = g[(g.index > t - pd.Timedelta(minutes=60)) & (g.index <= t)]
            assert got.loc[(sym, t), "bars"] == len(w)
            assert abs(got.loc[(sym, t), "ma_close"] - w.close.mean()) < 1e-12


def test_price_jumps_use_previous_bar_across_days(bars, pdf):
    got = B.price_jump_alerts(bars, 0.003).toPandas()
    exp = []
    for sym, g in pdf.groupby("symbol"):
        r = np.log(g.close.values[1:] / g.close.values[:-1])
        exp += [(sym, t) for t, x in zip(g.bar_time.values[1:], r) if abs(x) > 0.003]
    assert sorted(zip(got.symbol, got.bar_time.values)) == sorted(exp)


def test_top_volume_and_max_high_time(bars, pdf):
    top = B.top_volume_minutes(bars).toPandas()
    assert top.groupby(["symbol", "year"]).size().max() == 10
    first = top[(top.symbol == "EURUSD") & (top.year == 2020)].sort_values("rank")
    p = pdf[(pdf.symbol == "EURUSD") & (pdf.bar_time.dt.year == 2020)].sort_values(["volume", "bar_time"],
                                                                                    ascending=[False, True])
    assert list(first.bar_time) == list(p.bar_time[:10])
    hi = B.yearly_max_high_time(bars).toPandas().set_index(["symbol", "year"])
    g = pdf[(pdf.symbol == "EURGBP") & (pdf.bar_time.dt.year == 2020)]
    assert hi.loc[("EURGBP", 2020), "max_high"] == g.high.max()
    assert hi.loc[("EURGBP", 2020), "first_time"] == g[g.high == g.high.max()].bar_time.min()
    days = B.trading_days_per_year(bars).toPandas().set_index(["symbol", "year"])
    assert days.loc[("EURUSD", 2020), "days"] == g.bar_time.dt.date.nunique()


def test_consistency_and_cross_rate(spark, bars, pdf):
    bad = spark.createDataFrame([("EURUSD", dt.datetime(2020, 1, 1), 1.0, 0.9, 1.1, 1.2, 0, "f", None, 1)], BARS_SCHEMA)
    row = B.consistency_problems(bad).first()
    assert row.problems == ["close_outside", "high_below_low", "open_outside", "zero_volume"]
    cross = B.cross_rate(bars).toPandas()
    a = pdf[pdf.symbol == "EURUSD"].set_index("bar_time").close
    b = pdf[pdf.symbol == "EURGBP"].set_index("bar_time").close
    both = a.index.intersection(b.index)
    assert len(cross) == len(both)
    c = cross.set_index("bar_time").loc[both[0]]
    assert abs(c.gbpusd - a[both[0]] / b[both[0]]) < 1e-15


def test_daily_series(bars):
    daily = B.daily_bars(bars)
    d = daily.toPandas().sort_values(["symbol", "day"])
    ret = series.daily_returns(daily).toPandas().set_index(["symbol", "day"]).sort_index()
    vol = series.rolling_volatility(series.daily_returns(daily), 20).toPandas().set_index(["symbol", "day"]).sort_index()
    ema = series.ema(daily).toPandas().set_index(["symbol", "day"]).sort_index()
    dd = series.drawdown(daily).toPandas().set_index(["symbol", "day"]).sort_index()
    for sym, g in d.groupby("symbol"):
        lr = np.log(g.close.values[1:] / g.close.values[:-1])
        assert np.allclose(ret.loc[sym].log_return.values, lr)
        for end in range(19, len(lr)):
            assert abs(vol.loc[(sym, g.day.values[end + 1]), "volatility"] - np.std(lr[end - 19:end + 1], ddof=1)) < 1e-12
        assert len(vol.loc[sym]) == max(0, len(lr) - 19)
        e = g.close.ewm(alpha=2 / 21, adjust=False).mean().values
        assert np.allclose(ema.loc[sym].ema.values, e, rtol=1e-12, atol=0)
        peak = np.maximum.accumulate(g.close.values)
        assert np.allclose(dd.loc[sym].drawdown.values, g.close.values / peak - 1)
    corr = series.return_correlation(series.daily_returns(daily)).toPandas()
    assert set(zip(corr.symbol_a, corr.symbol_b)) == {("EURCHF", "EURGBP"), ("EURCHF", "EURUSD"), ("EURGBP", "EURUSD")}
    r = ret.reset_index().pivot(index="day", columns="symbol", values="log_return")
    r = r[pd.to_datetime(r.index).year == 2020][["EURGBP", "EURUSD"]].dropna()
    c = corr[(corr.year == 2020) & (corr.symbol_a == "EURGBP")].iloc[0]
    assert c.days == len(r) and abs(c.correlation - np.corrcoef(r.EURGBP, r.EURUSD)[0, 1]) < 1e-9
    h = series.hedge_ratio(series.daily_returns(daily)).toPandas().set_index("year").loc[2020]
    slope, intercept = np.polyfit(r.EURUSD, r.EURGBP, 1)
    assert abs(h.slope - slope) < 1e-9 and abs(h.intercept - intercept) < 1e-9


def test_quantiles_rank_error(bars, pdf):
    q = sketches.close_quantiles(bars).toPandas()
    for r in q.itertuples():
        closes = np.sort(pdf[(pdf.symbol == r.symbol) & (pdf.bar_time.dt.year == r.year)].close.values)
        n = len(closes)
        assert r.bars == n and r.p50 <= r.p90 <= r.p99
        for value, qq in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            ranks = np.nonzero(closes == value)[0] + 1
            assert len(ranks) and min(abs(ranks - qq * n)) <= max(1, 0.001 * n)


@pytest.mark.parametrize("closes", [[1.0, 1.1, 1.3], [1.0, 1.0, 1.0, 1.0, 1.0]])
def test_correlation_of_too_few_or_constant_returns_is_null(spark, closes):
    other = [1.0, 1.2, 1.1, 1.3, 1.2]
    rows = [(s, dt.date(2020, 1, 1) + dt.timedelta(days=i), c) for s, v in (("EURUSD", closes), ("EURGBP", other))
            for i, c in enumerate(v[: len(closes)])]
    daily = spark.createDataFrame(rows, "symbol string, day date, close double")
    found = series.return_correlation(series.daily_returns(daily)).collect()
    assert found and all(r.correlation is None for r in found)


def test_daily_series_across_several_sparse_years(spark):
    # Made-up daily closes over five years; 2017 has only five trading days, so windows span blocks.
    rnd = random.Random(2)
    rows, price = [], 1.0
    day = dt.date(2015, 3, 1)
    while day < dt.date(2019, 6, 1):
        keep = rnd.random() < (0.02 if day.year == 2017 else 0.7)
        if keep:
            price *= math.exp(rnd.gauss(0, 0.01))
            rows.append(("EURUSD", day, price))
        day += dt.timedelta(days=1)
    daily = spark.createDataFrame(rows, "symbol string, day date, close double")
    closes = np.array([r[2] for r in rows])
    lr = np.log(closes[1:] / closes[:-1])
    ret = series.daily_returns(daily).toPandas().sort_values("day")
    assert np.allclose(ret.log_return.values, lr, rtol=1e-12, atol=0)
    vol = series.rolling_volatility(series.daily_returns(daily), 20).toPandas().sort_values("day")
    exp = [np.std(lr[i - 19:i + 1], ddof=1) for i in range(19, len(lr))]
    assert np.allclose(vol.volatility.values, exp, rtol=1e-9, atol=0)
    e = pd.Series(closes).ewm(alpha=2 / 21, adjust=False).mean().values
    got = series.ema(daily).toPandas().sort_values("day").ema.values
    assert np.allclose(got, e, rtol=1e-12, atol=0)
    dd = series.drawdown(daily).toPandas().sort_values("day")
    assert np.allclose(dd.peak.values, np.maximum.accumulate(closes))
