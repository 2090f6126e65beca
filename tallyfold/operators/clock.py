"""Several series on one clock, and trading rules that are tested on whole series at once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tallyfold.functions.quotes import SYMBOLS
from tallyfold.operators.ordered import carry_forward, lookback_rows
from tallyfold.plans.workspace import stored


def aligned_closes(bars: DataFrame, symbols: Sequence[str] = SYMBOLS) -> DataFrame:
    """One row for each minute in which any instrument has a bar, with the latest known close of all.

    ``<symbol>_close`` and ``<symbol>_time``, the time of that close's own bar,
    are null before the instrument's first bar.
    """
    latest = {s.lower(): F.max(F.when(F.col("symbol") == s, F.struct("bar_time", "close"))) for s in symbols}
    minutes = bars.where(F.col("symbol").isin(*symbols)).groupBy("bar_time").agg(*[c.alias(s) for s, c in latest.items()])
    # Read twice: for the gaps within days, and for what is carried from day to day.
    minutes = stored(minutes, "minutes")
    filled = carry_forward(minutes, [], F.to_date("bar_time"), "bar_time", list(latest))
    return filled.select(
        "bar_time",
        *[F.col(f"{s}.{field}").alias(f"{s}_{name}") for s in latest for name, field in (("close", "close"), ("time", "bar_time"))])


def _mean_close(window: WindowSpec, bars: int, back: int) -> Column:
    """The mean of the last ``bars`` closes as of ``back`` rows ago: the difference of two running sums."""
    upto = F.sum("close").over(window.rowsBetween(Window.unboundedPreceding, -back))
    before = F.sum("close").over(window.rowsBetween(Window.unboundedPreceding, -back - bars))
    return (upto - F.coalesce(before, F.lit(0.0))) / bars


def crossover_backtest(bars: DataFrame, short: Sequence[int] = (15, 30, 60), long: Sequence[int] = (120, 240, 480),
                       equal: float = 1e-8) -> DataFrame:
    """What trading by the crossover of two moving averages would have earned, for every pair of window lengths.

    After a bar the rule holds the instrument (1) if the short average of
    closes is above the long one, sells it (-1) if it is below, and does
    nothing (0) if they are equal or there are fewer than ``long`` bars yet. The
    next bar earns that position times its log return. ``trades`` counts the
    bars on which the position changes.

    All pairs are computed in one pass over short runs of bars, each of which
    starts with as many earlier bars as the longest window needs.
    """
    columns = {"seen": lambda w: F.col("_idx") + 1, "previous": lambda w: F.lag("close").over(w)}
    for bars_back, back in product((*short, *long), (0, 1)):
        columns[f"mean_{bars_back}_{back}"] = lambda w, n=bars_back, b=back: _mean_close(w, n, b)
    series = bars.where("close > 0").select("symbol", "bar_time", "close")
    rows = lookback_rows(series, ["symbol"], F.to_date("bar_time"), "bar_time", max(long) + 1, columns)

    def position(s: int, n: int, back: int) -> Column:
        apart = F.col(f"mean_{s}_{back}") - F.col(f"mean_{n}_{back}")
        return F.when((F.col("seen") - back >= n) & (F.abs(apart) >= equal), F.signum(apart)).otherwise(0.0)

    pairs = list(product(short, long))
    earned = F.ln(F.col("close") / F.col("previous"))
    totals = [
        total
        for s, n in pairs
        for total in (
            F.count_if(position(s, n, 0) != position(s, n, 1)).alias(f"trades_{s}_{n}"),
            F.coalesce(F.sum(position(s, n, 1) * earned), F.lit(0.0)).alias(f"return_{s}_{n}"),
        )
    ]
    first, last = F.min_by("close", "bar_time"), F.max_by("close", "bar_time")
    summed = rows.groupBy("symbol").agg(F.count("*").alias("bars"), F.ln(last / first).alias("hold_return"), *totals)
    results = F.array(*[
        F.struct(F.lit(s).alias("short_bars"), F.lit(n).alias("long_bars"), F.col(f"trades_{s}_{n}").alias("trades"),
                 F.col(f"return_{s}_{n}").alias("strategy_return"))
        for s, n in pairs])
    return summed.select("symbol", "bars", "hold_return", F.inline(results)).select(
        "symbol", "short_bars", "long_bars", "bars", "trades", "strategy_return", "hold_return")
