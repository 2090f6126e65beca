"""Analytics over the current one-minute bars and the daily bars built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators import bars as B
from tallyfold.operators import clock, learn, pieces, series, sketches
from tallyfold.plans.feed_jobs import current_bars, stored_current_bars
from tallyfold.plans.workspace import stored


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV bars per instrument."""
    return B.daily_bars(current_bars(spark, tables_dir))


def hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly OHLCV bars per instrument."""
    return B.hourly_bars(current_bars(spark, tables_dir))


def yearly_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly OHLCV per instrument."""
    return B.yearly_ohlc(current_bars(spark, tables_dir))


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly OHLCV bars per instrument."""
    return B.monthly_bars(current_bars(spark, tables_dir))


def intraday_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars and volume per instrument and hour of day."""
    return B.intraday_volume_profile(current_bars(spark, tables_dir))


def vwap_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average close per instrument and day."""
    return B.vwap_daily(current_bars(spark, tables_dir))


def yearly_max_high_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly high per instrument and the earliest minute that reached it."""
    return B.yearly_max_high_time(stored_current_bars(spark, tables_dir))


def trading_days_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days and minutes per instrument and year."""
    return B.trading_days_per_year(current_bars(spark, tables_dir))


def minute_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing minutes and the longest gap per instrument and day."""
    return B.minute_gap_report(current_bars(spark, tables_dir))


def top_volume_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-volume minutes per instrument and year."""
    return B.top_volume_minutes(current_bars(spark, tables_dir))


def gap_fill_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete minute series within each day, carrying the close forward."""
    return B.gap_fill_minutes(current_bars(spark, tables_dir))


def moving_average_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixty-minute trailing average close for every current bar."""
    return B.moving_average_close(stored_current_bars(spark, tables_dir))


def price_jump_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose close moves more than 0.3 percent (log) from the previous bar."""
    return B.price_jump_alerts(stored_current_bars(spark, tables_dir))


def aligned_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest known close of every instrument at each minute in which any has a bar."""
    return clock.aligned_closes(current_bars(spark, tables_dir))


def crossover_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving-average crossover trading on the minute bars, for nine pairs of window lengths, against holding."""
    return clock.crossover_backtest(stored_current_bars(spark, tables_dir))


def directional_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each instrument's closes turned by half a percent."""
    return pieces.directional_changes(current_bars(spark, tables_dir))


def cross_rate_gbpusd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GBPUSD derived from EURUSD / EURGBP at every minute both have a bar."""
    return B.cross_rate(current_bars(spark, tables_dir))


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(B.daily_bars(current_bars(spark, tables_dir)), "daily-bars")


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close daily log returns per instrument."""
    return series.daily_returns(_daily(spark, tables_dir))


def rolling_volatility_20d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-day rolling volatility of daily log returns."""
    return series.rolling_volatility(series.daily_returns(_daily(spark, tables_dir)), 20)


def ema_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponential moving average of the daily close, smoothing factor 2/21."""
    return series.ema(_daily(spark, tables_dir), 2 / 21)


def drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily drawdown of the close from its running peak."""
    return series.drawdown(_daily(spark, tables_dir))


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly correlation of daily log returns for each instrument pair."""
    return series.return_correlation(series.daily_returns(_daily(spark, tables_dir)))


def hedge_ratio_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly least-squares hedge ratio of EURGBP returns on EURUSD returns."""
    return series.hedge_ratio(series.daily_returns(_daily(spark, tables_dir)))


def close_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 close per instrument and year."""
    return sketches.close_quantiles(current_bars(spark, tables_dir))


def kmeans_daily_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster trading days by the shape of their intraday path."""
    return learn.kmeans_day_profiles(stored_current_bars(spark, tables_dir))


def direction_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a higher next daily close from recent returns; later days held out."""
    return learn.direction_classifier(_daily(spark, tables_dir))


def bar_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each current bar's range, return and volume are for its instrument."""
    return learn.bar_anomaly_scores(stored_current_bars(spark, tables_dir))
