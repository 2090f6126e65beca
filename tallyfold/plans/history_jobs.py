"""Jobs that follow bars and their highs through all deliveries, and keep tables that a delivery updates in part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators import bars as B
from tallyfold.operators import salvage, versions
from tallyfold.plans.feed_jobs import extract_bars, quote_lines
from tallyfold.plans.workspace import fresh_path, stored
from tallyfold.sources import yearly_table


def bar_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each bar with the time span in which it was the known one."""
    return versions.bar_history(extract_bars(spark, tables_dir))


def salvage_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sound bars inside rejected quote lines."""
    return salvage.salvage_bars(quote_lines(spark, tables_dir))


def high_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the known yearly, monthly and daily highs changed as quote files landed; all revisions are kept in a table."""
    history = stored(bar_history(spark, tables_dir), "bar-history")
    return stored(versions.high_revisions(history), "high-revisions").drop("known_to")


def merge_into_bars_by_year(spark: SparkSession, lines: DataFrame, name: str = yearly_table.BARS_TABLE) -> list[int]:
    """Merge the bars of quote lines into the catalog table of current bars; return the years that were rewritten.

    Only the years for which the lines have bars are read and written again.
    """
    return merge_bars_by_year(spark, stored(B.extract_bars(lines, dedupe=False), "delivered-bars"), name)


def merge_bars_by_year(spark: SparkSession, bars: DataFrame, name: str = yearly_table.BARS_TABLE) -> list[int]:
    """As :func:`merge_into_bars_by_year`, for bars that are extracted and stored already: they are read twice."""
    years = sorted(r["year"] for r in bars.select(F.year("bar_time").alias("year")).distinct().collect())
    table = yearly_table.read_years(spark, name, years)
    merged = B.winning_bars(bars) if table is None else B.merge_bars(table, bars)
    yearly_table.replace_years(merged.withColumn("year", F.year("bar_time")), years, name, fresh_path(spark, "bars-by-year"))
    return years


def delivery_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each file version added, corrected or left unchanged, by year; the current bars are kept by year.

    The table starts afresh and gets the file versions in two deliveries, by landing time. Lines are parsed once.
    """
    bars = stored(extract_bars(spark, tables_dir), "extracted-bars")
    changes = stored(versions.delivery_changes(bars), "delivery-changes")
    yearly_table.create_table(spark, yearly_table.BARS_TABLE, fresh_path(spark, "bars-by-year"))
    middle = changes.agg(F.percentile_approx(F.col("file_time").cast("double"), 0.5)).first()[0]
    landed = F.col("file_time").cast("double")
    for delivery in (bars.where(landed <= F.lit(middle)), bars.where(landed > F.lit(middle))):
        merge_bars_by_year(spark, delivery)
    return changes
