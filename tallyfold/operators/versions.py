"""Bars as they were known over time: every version of a bar, and what each delivery changed.

A bar can be delivered again with other values. Here no version is dropped:
each one is valid from the time its file landed until the next different one.
All windows run over the versions of one minute of one instrument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.bars import BAR_VALUES

MINUTE = ("symbol", "bar_time")


def bar_history(bars: DataFrame) -> DataFrame:
    """Every version of each bar with the span of time, ``known_from`` to ``known_to``, in which it was the known one.

    Takes extracted bars with their lineage. Of the bars that land at the same
    time for one minute, that of the greatest ``source_file`` and then
    ``line_no`` counts, as in the current bars. A version equal to the one
    before it goes on with that one. ``known_to`` is null for the current
    bars, so the rows valid at any moment are the current bars of that moment.
    The bars are dealt by minute first, so that the aggregate and the windows
    after it share one shuffle and one sort.
    """
    pick = F.max(F.struct("source_file", "line_no", *BAR_VALUES)).alias("w")
    landed = bars.repartition(*MINUTE).groupBy(*MINUTE, "file_time").agg(pick).select(*MINUTE, "file_time", "w.*")
    order = Window.partitionBy(*MINUTE).orderBy("file_time")
    values = F.struct(*BAR_VALUES)
    # The first version has no predecessor, and a struct of values is never null, so it always stays.
    versions = landed.withColumn("before", F.lag(values).over(order)).where(~values.eqNullSafe(F.col("before")))
    return versions.select(
        *MINUTE, F.col("file_time").alias("known_from"), F.lead("file_time").over(order).alias("known_to"),
        *BAR_VALUES, "source_file")


def known_at(history: DataFrame, moment) -> DataFrame:
    """The versions that were valid at ``moment``."""
    return history.where((F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment)))


def delivery_changes(bars: DataFrame) -> DataFrame:
    """How many bars of each file version and year were ``added``, ``changed`` or ``unchanged``.

    A file version's bar is compared with that of the nearest earlier file
    version (by ``file_time``, then ``source_file``) with the same minute.
    The bars are dealt by minute first, so that the aggregate and the window
    after it share one shuffle and one sort.
    """
    version = ("file_time", "source_file")
    pick = F.max(F.struct("line_no", *BAR_VALUES)).alias("w")
    given = bars.repartition(*MINUTE).groupBy(*MINUTE, *version).agg(pick).select(*MINUTE, *version, F.struct(*[F.col(f"w.{c}") for c in BAR_VALUES]).alias("v"))
    before = F.lag("v").over(Window.partitionBy(*MINUTE).orderBy(*version))
    compared = given.select(*version, F.year("bar_time").alias("year"), "v", before.alias("before"))
    same = F.col("v").eqNullSafe(F.col("before"))
    return compared.groupBy("source_file", "file_time", "year").agg(
        F.count_if(F.col("before").isNull()).alias("added"),
        F.count_if(F.col("before").isNotNull() & ~same).alias("changed"),
        F.count_if(same).alias("unchanged"))


def _revised(spans: DataFrame, period) -> DataFrame:
    """``symbol, start, known_from, known_to, high``: each period's highest known high, and when it was that.

    ``spans`` are such rows of shorter periods. A period's high can only change
    when one of theirs does, so it is computed for those moments only. Of a
    period's rows with the same span, only the highest can count. Most rows
    share theirs with many others, so they are reduced before they are shuffled.
    """
    rows = spans.groupBy("symbol", period.alias("start"), "known_from", "known_to").agg(F.max("high").alias("high"))
    moments = rows.select("symbol", "start", F.explode(F.array("known_from", "known_to")).alias("moment"))
    moments = moments.where("moment is not null").distinct()
    valid = (F.col("known_from") <= F.col("moment")) & (F.col("known_to").isNull() | (F.col("known_to") > F.col("moment")))
    highs = moments.join(rows, ["symbol", "start"]).where(valid).groupBy("symbol", "start", "moment").agg(F.max("high").alias("high"))
    order = Window.partitionBy("symbol", "start").orderBy("moment")
    changed = highs.withColumn("before", F.lag("high").over(order)).where(~F.col("high").eqNullSafe(F.col("before")))
    return changed.select(
        "symbol", "start", F.col("moment").alias("known_from"), F.lead("moment").over(order).alias("known_to"), "high")


def high_revisions(history: DataFrame) -> DataFrame:
    """When the known high of each year, month and day changed: upwards, or downwards by a correction.

    ``symbol, period, start, known_from, max_high, previous_high`` with the
    spans' ends in ``known_to``, null for the current highs. Days are computed
    from the versions of their bars, months from days and years from months,
    so each step compares few rows.
    """
    days = _revised(history, F.to_date("bar_time"))
    months = _revised(days, F.trunc("start", "month"))
    years = _revised(months, F.trunc("start", "year"))
    order = Window.partitionBy("symbol", "period", "start").orderBy("known_from")
    every = days.withColumn("period", F.lit("day")).unionByName(months.withColumn("period", F.lit("month")))
    every = every.unionByName(years.withColumn("period", F.lit("year")))
    return every.select(
        "symbol", "period", "start", "known_from", "known_to", F.col("high").alias("max_high"),
        F.lag("high").over(order).alias("previous_high"))
