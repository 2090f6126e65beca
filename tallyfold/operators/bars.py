"""One-minute bars: extraction from raw quote lines, the current-bar upsert and bar analytics.

A *bar* is ``(symbol, bar_time, open, high, low, close, volume)`` with its
lineage ``(source_file, file_time, line_no)``. The *current bars* keep one
bar per symbol and minute: the one from the most recently landed file
version (then the greatest source_file, then the greatest line_no).

Current bars are bounded by the time grid (one per symbol and minute), so
daily or hourly groups hold at most 1,440 or 60 rows; windows here are
partitioned by symbol and day, never by symbol alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions import quotes as q
from tallyfold.functions.time import bar_timestamp, hour_start, ntz_epoch_minutes, ntz_epoch_seconds
from tallyfold.operators.ordered import segmented_lag
from tallyfold.sources.quotes import dedupe_lines, valid_line_fields

BAR_VALUES = ("open", "high", "low", "close", "volume")
LINEAGE = ("source_file", "file_time", "line_no")


def _bar(fields: Column, base: int = 0) -> list[Column]:
    """Time, prices and volume of the bar whose fields start at ``base``."""
    date, time, *prices, volume = (q.field(fields, base + i) for i in range(q.BLOCK_WIDTH))
    return [
        bar_timestamp(date, time).alias("bar_time"),
        *(price.cast("double").alias(name) for price, name in zip(prices, BAR_VALUES)),
        volume.try_cast("bigint").alias("volume"),
    ]


def parse_bars(valid: DataFrame) -> DataFrame:
    """Three long bars per line known to be valid, from its split ``fields``.

    A line becomes one row per block before its values are parsed: all three
    blocks at once make a method too long for the JVM to compile.
    """
    blocks = [F.struct(F.lit(symbol).alias("symbol"), F.slice("fields", block * q.BLOCK_WIDTH + 1, q.BLOCK_WIDTH).alias("block"))
              for block, symbol in enumerate(q.SYMBOLS)]
    bars = valid.select(*LINEAGE, F.inline(F.array(*blocks))).select("symbol", *_bar(F.col("block")), *LINEAGE)
    return bars.select("symbol", "bar_time", *BAR_VALUES, *LINEAGE)


def extract_bars(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Three long bars per valid quote line, each block on its own clock, with lineage.

    Invalid lines contribute nothing. A volume beyond 64 bits is null. With
    ``dedupe`` repeated listings of one line of a file version count once; the
    upsert does not need that, since identical candidates collapse in its
    aggregate anyway. The typed bars are what is shuffled, not the text.
    """
    valid = valid_line_fields(lines, LINEAGE)
    if not dedupe:
        return parse_bars(valid)
    bars = [F.struct(F.lit(symbol).alias("symbol"), *_bar(F.col("fields"), block * q.BLOCK_WIDTH)) for block, symbol in enumerate(q.SYMBOLS)]
    typed = dedupe_lines(valid.select(*LINEAGE, F.array(*bars).alias("bars")))
    return typed.select(*LINEAGE, F.inline("bars")).select("symbol", "bar_time", *BAR_VALUES, *LINEAGE)


def winning_bars(bars: DataFrame) -> DataFrame:
    """One current bar per (symbol, bar_time): latest file_time, then source_file, then line_no.

    A single aggregate over a struct whose leading fields are the precedence
    keys; it is order-independent and idempotent, so merging the same file
    version twice changes nothing. Rows are sorted for it; times come first
    because they tell more rows apart than symbols.
    """
    pick = F.max(F.struct("file_time", "source_file", "line_no", *BAR_VALUES)).alias("w")
    return bars.groupBy("bar_time", "symbol").agg(pick).select(
        "symbol", "bar_time", *[F.col(f"w.{c}").alias(c) for c in BAR_VALUES],
        *[F.col(f"w.{c}").alias(c) for c in LINEAGE])


def upsert_bars(bars: DataFrame) -> DataFrame:
    """The current bars (see :func:`winning_bars`) without their line numbers."""
    return winning_bars(bars).drop("line_no")


def current_bars(lines: DataFrame) -> DataFrame:
    """Current bars straight from raw quote lines."""
    return upsert_bars(extract_bars(lines, dedupe=False))


def merge_bars(table: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Merge extracted bars into an existing current-bars table with the upsert rule.

    Existing rows keep their precedence through their file version and line
    number, so merging any part of a version again changes nothing.
    """
    columns = ["symbol", "bar_time", *BAR_VALUES, *LINEAGE]
    return winning_bars(table.select(*columns).unionByName(new_bars.select(*columns)))


def bar_conflicts(bars: DataFrame) -> DataFrame:
    """Minutes whose extracted bars disagree: candidates, versions, close spread and winner file."""
    values = F.struct(*BAR_VALUES)
    return bars.groupBy("symbol", "bar_time").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct(values).alias("versions"),
        (F.max("close") - F.min("close")).alias("close_spread"),
        F.max(F.struct("file_time", "source_file", "line_no")).getField("source_file").alias("winner_file"),
    ).where(F.col("versions") >= 2)


def consistency_problems(bars: DataFrame) -> DataFrame:
    """Current bars breaking at least one rule, with the sorted names of the broken rules."""
    h, l, o, c = (F.col(x) for x in ("high", "low", "open", "close"))
    checks = F.array(
        F.when((c > h) | (c < l), F.lit("close_outside")),
        F.when(h < l, F.lit("high_below_low")),
        F.when((o > h) | (o < l), F.lit("open_outside")),
        F.when(F.col("volume") == 0, F.lit("zero_volume")),
    )
    problems = F.filter(checks, lambda x: x.isNotNull())
    return bars.select("symbol", "bar_time", "source_file", problems.alias("problems")).where(F.size("problems") > 0)


def _ohlcv(period, name: str):
    return [
        period.alias(name),
        F.min_by("open", "bar_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_time").alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    ]


def resample(bars: DataFrame, period, name: str) -> DataFrame:
    """OHLCV per symbol and period: first open, highest high, lowest low, last close, volume, bars."""
    cols = _ohlcv(period, name)
    return bars.groupBy("symbol", cols[0]).agg(*cols[1:])


def daily_bars(bars: DataFrame) -> DataFrame:
    """Daily bars per symbol and calendar date of bar_time."""
    return resample(bars, F.to_date("bar_time"), "day")


def hourly_bars(bars: DataFrame) -> DataFrame:
    """Hourly bars per symbol and hour (bar_time truncated to the hour, zone-less)."""
    return resample(bars, hour_start(F.col("bar_time")), "hour")


def yearly_ohlc(bars: DataFrame) -> DataFrame:
    """Yearly OHLCV per symbol and calendar year."""
    return resample(bars, F.year("bar_time"), "year")


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Monthly OHLCV per symbol; ``month`` is the first day of the bar's calendar month."""
    return resample(bars, F.trunc("bar_time", "month"), "month")


def intraday_volume_profile(bars: DataFrame) -> DataFrame:
    """Per symbol and hour of day (0-23): trading days seen, bars, total and mean volume per bar.

    Shows when in the day each pair trades; computed from one partial
    aggregate per (symbol, day, hour), then per (symbol, hour).
    """
    per_day = bars.groupBy("symbol", F.to_date("bar_time").alias("day"), F.hour("bar_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("volume").alias("v"))
    return per_day.groupBy("symbol", "hour").agg(
        F.count(F.lit(1)).alias("days"), F.sum("n").cast("bigint").alias("bars"),
        F.sum("v").cast("bigint").alias("volume"), (F.sum("v") / F.sum("n")).alias("mean_volume"))


def vwap_daily(bars: DataFrame) -> DataFrame:
    """``symbol, day, volume, vwap``; vwap is null when the day's volume is 0."""
    grouped = bars.groupBy("symbol", F.to_date("bar_time").alias("day")).agg(
        F.sum("volume").cast("bigint").alias("volume"),
        F.sum(F.col("close") * F.col("volume")).alias("pv"),
    )
    return grouped.select("symbol", "day", "volume",
                          F.when(F.col("volume") != 0, F.col("pv") / F.col("volume")).alias("vwap"))


def yearly_max_high_time(bars: DataFrame) -> DataFrame:
    """Yearly maximum high, the earliest minute reaching it and how many minutes did.

    The yearly maxima (one row per symbol and year) are joined back on their
    keys, then the matching bars are counted.
    """
    yb = bars.select("symbol", F.year("bar_time").alias("year"), "bar_time", "high")
    peaks = yb.groupBy("symbol", "year").agg(F.max("high").alias("max_high"))
    hits = yb.join(peaks, ["symbol", "year"]).where(F.col("high") == F.col("max_high"))
    return hits.groupBy("symbol", "year", "max_high").agg(
        F.min("bar_time").alias("first_time"), F.count(F.lit(1)).alias("times"))


def trading_days_per_year(bars: DataFrame) -> DataFrame:
    """``symbol, year, days, bars``: distinct trading dates and bars per calendar year."""
    per_day = bars.groupBy("symbol", F.to_date("bar_time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("symbol", F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("n").cast("bigint").alias("bars"))


def minute_gap_report(bars: DataFrame) -> DataFrame:
    """Per symbol and day: bars, first/last minute, missing minutes and the longest gap."""
    day = F.to_date("bar_time")
    m = ntz_epoch_minutes(F.col("bar_time"))
    w = Window.partitionBy("symbol", "day").orderBy("m")
    gaps = bars.select("symbol", day.alias("day"), "bar_time", m.alias("m")).withColumn(
        "gap", F.col("m") - F.lag("m").over(w) - 1)
    out = gaps.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("bar_time").alias("first_time"),
        F.max("bar_time").alias("last_time"),
        (F.max("m") - F.min("m") + 1 - F.count(F.lit(1))).cast("bigint").alias("missing_minutes"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    )
    return out


def top_volume_minutes(bars: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-volume minutes per symbol and year (volume desc, then time).

    ``row_number() <= k`` lets Spark cut each partition to its top rows
    before the shuffle.
    """
    yb = bars.select("symbol", F.year("bar_time").alias("year"), "bar_time", "volume", "close")
    w = Window.partitionBy("symbol", "year").orderBy(F.col("volume").desc(), F.col("bar_time").asc())
    return yb.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "symbol", "year", "rank", "bar_time", "volume", "close")


def gap_fill_minutes(bars: DataFrame) -> DataFrame:
    """Every minute from each symbol-day's first bar to its last, carrying the close forward.

    Each bar expands to the minutes up to the next bar of the same day, so
    no join with a generated calendar is needed.
    """
    day = F.to_date("bar_time")
    w = Window.partitionBy("symbol", "day").orderBy("bar_time")
    spans = bars.select("symbol", day.alias("day"), "bar_time", "close").withColumn(
        "next_time", F.lead("bar_time").over(w))
    last_minute = F.greatest(F.coalesce(F.col("next_time") - F.expr("INTERVAL 1 MINUTE"), F.col("bar_time")),
                             F.col("bar_time"))
    minutes = F.sequence(F.col("bar_time"), last_minute, F.expr("INTERVAL 1 MINUTE"))
    return spans.select("symbol", F.explode(minutes).alias("minute"), "close", "bar_time").select(
        "symbol", "minute", "close", (F.col("minute") != F.col("bar_time")).alias("filled"))


def moving_average_close(bars: DataFrame, minutes: int = 60) -> DataFrame:
    """Trailing ``minutes``-minute average close (window ``(t - minutes, t]``) for every bar.

    Windows run per symbol and day; bars from the last ``minutes`` of a day
    are also emitted (by the same generator, in one pass) into the next
    day's partition as context rows.
    """
    secs = ntz_epoch_seconds(F.col("bar_time"))
    base = bars.select("symbol", "bar_time", "close", F.to_date("bar_time").alias("day"), secs.alias("s"))
    day_end = (F.unix_date(F.col("day")).cast("bigint") + 1) * 86400
    own = F.struct(F.col("day").alias("part"), F.lit(False).alias("ctx"))
    spill = F.struct(F.date_add("day", 1).alias("part"), F.lit(True).alias("ctx"))
    copies = F.when(F.col("s") > day_end - minutes * 60, F.array(own, spill)).otherwise(F.array(own))
    placed = base.select("symbol", "bar_time", "close", "s", F.inline(copies))
    w = Window.partitionBy("symbol", "part").orderBy("s").rangeBetween(-(minutes * 60 - 1), 0)
    rolled = placed.select(
        "symbol", "bar_time", "ctx", F.count(F.lit(1)).over(w).alias("bars"), F.avg("close").over(w).alias("ma_close"))
    return rolled.where(~F.col("ctx")).select("symbol", "bar_time", "bars", "ma_close")


def price_jump_alerts(bars: DataFrame, threshold: float = 0.003) -> DataFrame:
    """Bars whose log close change from the symbol's previous bar exceeds ``threshold``.

    The previous bar may lie days earlier; it is found per day and carried
    across days through a one-row-per-day summary.
    """
    prev = segmented_lag(bars.select("symbol", "bar_time", "close"), ["symbol"], F.to_date("bar_time"),
                         "bar_time", ["close"])
    r = F.log(F.try_divide(F.col("close"), F.col("prev_close")))
    return prev.where(F.col("prev_bar_time").isNotNull()).select(
        "symbol", "bar_time", F.col("prev_bar_time").alias("prev_time"), "prev_close", "close",
        r.alias("log_return")).where(F.abs("log_return") > threshold)


def cross_rate(bars: DataFrame, numerator: str = "EURUSD", denominator: str = "EURGBP") -> DataFrame:
    """Cross rate at each minute where both instruments have a current bar.

    One aggregate per minute pivots the two closes side by side: no join.
    """
    a, b = numerator.lower(), denominator.lower()
    pair = bars.where(F.col("symbol").isin(numerator, denominator)).groupBy("bar_time").agg(
        F.max(F.when(F.col("symbol") == numerator, F.col("close"))).alias(f"{a}_close"),
        F.max(F.when(F.col("symbol") == denominator, F.col("close"))).alias(f"{b}_close"),
    )
    name = f"{b[3:]}{a[3:]}"
    return pair.where(F.col(f"{a}_close").isNotNull() & F.col(f"{b}_close").isNotNull()).select(
        "bar_time", f"{a}_close", f"{b}_close", F.try_divide(F.col(f"{a}_close"), F.col(f"{b}_close")).alias(name))
