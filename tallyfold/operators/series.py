"""Daily series analytics: returns, volatility, EMA, drawdown, correlation and regression.

Inputs are daily bars ``(symbol, day, close, ...)``. Series are processed
in yearly blocks: windows are partitioned by symbol and year (or by small
row buckets), and what crosses a year boundary (the previous close, the
peak so far, the EMA state, the last 19 returns) is carried through
one-row-per-block summaries. No task holds a symbol's whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.quotes import SYMBOLS
from tallyfold.operators.ordered import lookback_rows, running_max, segmented_lag


def _year_block(day: str = "day"):
    return F.year(day)


def daily_returns(daily: DataFrame) -> DataFrame:
    """``symbol, day, prev_day, log_return``: close-to-close log returns; gaps are skipped."""
    prev = segmented_lag(daily.select("symbol", "day", "close"), ["symbol"], _year_block(), "day", ["close"])
    return prev.where(F.col("prev_day").isNotNull()).select(
        "symbol", "day", "prev_day", F.log(F.try_divide(F.col("close"), F.col("prev_close"))).alias("log_return"))


def rolling_volatility(returns: DataFrame, n: int = 20) -> DataFrame:
    """``symbol, day, volatility``: sample std of the ``n`` returns ending at each day.

    Days with fewer than ``n - 1`` earlier returns are absent.
    """
    cols = {
        "k": lambda w: F.count(F.lit(1)).over(w.rowsBetween(-(n - 1), 0)),
        "volatility": lambda w: F.stddev_samp("log_return").over(w.rowsBetween(-(n - 1), 0)),
    }
    rolled = lookback_rows(returns.select("symbol", "day", "log_return"), ["symbol"], _year_block(), "day", n - 1, cols)
    return rolled.where(F.col("k") == n).select("symbol", "day", "volatility")


def ema(daily: DataFrame, alpha: float = 2 / 21, value: str = "close") -> DataFrame:
    """``symbol, day, ema``: exponential moving average seeded with the first day's value.

    ``ema_t = a * x_t + (1 - a) * ema_{t-1}``. Within a yearly block, with
    ``k`` the row's position in the block and ``S`` the EMA entering the
    block, ``ema = r^(k+1) * S + r^k * sum_{i<=k} a * r^(-i) * x_i`` where
    ``r = 1 - a`` (``k`` stays below 366, so the powers stay in range). The
    block states ``S`` come from folding the per-block summaries of each
    symbol in order, the first block starting from the first value.
    """
    r = 1.0 - alpha
    x = daily.select("symbol", "day", F.col(value).alias("_x"), _year_block().alias("_blk"))
    w = Window.partitionBy("symbol", "_blk").orderBy("day")
    x = x.withColumn("_k", F.row_number().over(w) - 1)
    x = x.withColumn("_local", F.pow(F.lit(r), F.col("_k")) * F.sum(
        F.lit(alpha) * F.pow(F.lit(r), -F.col("_k")) * F.col("_x")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    blocks = x.groupBy("symbol", "_blk").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("_local", "day").alias("last"), F.min_by("_x", "day").alias("first"))
    ordered = blocks.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_blk").alias("blk"), "n", "last", "first"))).alias("bs"))
    start = F.struct(F.lit(None).cast("double").alias("s"),
                     F.array().cast("array<struct<blk:int,s_in:double>>").alias("out"))

    def step(acc, b):
        s_in = F.coalesce(acc.getField("s"), b.getField("first"))
        s_out = F.pow(F.lit(r), b.getField("n")) * s_in + b.getField("last")
        entry = F.struct(b.getField("blk").alias("blk"), s_in.alias("s_in"))
        return F.struct(s_out.alias("s"), F.concat(acc.getField("out"), F.array(entry)).alias("out"))

    states = ordered.select("symbol", F.inline(F.aggregate("bs", start, step).getField("out")))
    joined = x.join(states.withColumnRenamed("blk", "_blk"), ["symbol", "_blk"])
    out = F.pow(F.lit(r), F.col("_k") + 1) * F.col("s_in") + F.col("_local")
    return joined.select("symbol", "day", out.alias("ema"))


def drawdown(daily: DataFrame) -> DataFrame:
    """``symbol, day, peak, drawdown``: running peak close and close / peak - 1."""
    peaked = running_max(daily.select("symbol", "day", "close"), ["symbol"], _year_block(), "day", "close", "peak")
    return peaked.select("symbol", "day", "peak", (F.col("close") / F.col("peak") - 1).alias("drawdown"))


def _returns_by_day(returns: DataFrame, symbols: Sequence[str]) -> DataFrame:
    cols = [F.max(F.when(F.col("symbol") == s, F.col("log_return"))).alias(s) for s in symbols]
    return returns.where(F.col("symbol").isin(*symbols)).groupBy("day").agg(*cols)


def _paired_stats(x: str, y: str) -> list:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    px, py = F.when(both, F.col(x)), F.when(both, F.col(y))
    return [F.count(F.when(both, 1)).alias("days"), F.var_samp(px).alias("vx"), F.var_samp(py).alias("vy"),
            F.covar_samp(px, py).alias("cxy"), F.avg(px).alias("mx"), F.avg(py).alias("my")]


def return_correlation(returns: DataFrame, symbols: Sequence[str] = SYMBOLS) -> DataFrame:
    """Per year and symbol pair (a < b): days with both returns and their Pearson correlation.

    The day's returns are pivoted side by side first (three known symbols)
    and all pairs are summarised in one aggregate, so no pairs are generated
    by a join. Correlation is null below 3 days or with a zero variance.
    """
    wide = _returns_by_day(returns, symbols).withColumn("year", F.year("day"))
    pairs = [(a, b) for a in sorted(symbols) for b in sorted(symbols) if a < b]
    stats = wide.groupBy("year").agg(*[F.struct(*_paired_stats(a, b)).alias(f"{a}_{b}") for a, b in pairs])
    rows = F.array(*[F.struct(F.lit(a).alias("symbol_a"), F.lit(b).alias("symbol_b"), F.col(f"{a}_{b}").alias("s"))
                     for a, b in pairs])
    long = stats.select("year", F.inline(rows))

    def s(c: str):
        return F.col("s").getField(c)

    corr = F.when((s("days") >= 3) & (s("vx") > 0) & (s("vy") > 0), F.least(F.greatest(s("cxy") / F.sqrt(s("vx") * s("vy")), F.lit(-1.0)), F.lit(1.0)))
    return long.where(s("days") > 0).select(
        "year", "symbol_a", "symbol_b", s("days").alias("days"),
        corr.alias("correlation"))


def hedge_ratio(returns: DataFrame, x: str = "EURUSD", y: str = "EURGBP") -> DataFrame:
    """Per year: ordinary least squares ``y = intercept + slope * x`` on paired daily returns."""
    s = _returns_by_day(returns, (x, y)).withColumn("year", F.year("day")).groupBy("year").agg(*_paired_stats(x, y))
    ok = (F.col("days") >= 3) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).otherwise(F.lit(None))
    return s.where(F.col("days") > 0).select(
        "year", "days", F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"), F.when(ok, r2).alias("r2"))
