"""Bars recovered from quote lines that fail validation as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions import quotes as q
from tallyfold.functions.time import bar_timestamp
from tallyfold.operators.bars import BAR_VALUES, LINEAGE, extract_bars
from tallyfold.sources.quotes import DATE, PRICE, TIME, VOLUME, dedupe_lines, real_date, select_lines


def _block(fields: Column, number: int) -> Column:
    """The bar in a line's block, or null unless every field of the block is sound."""
    date, time, *prices, volume = (
        F.trim(q.field(fields, number * q.BLOCK_WIDTH + i), F.lit(" \t\r")) for i in range(q.BLOCK_WIDTH))
    dotted = F.when(date.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), F.translate(date, "-", ".")).otherwise(date)
    whole = volume.try_cast("bigint")
    sound = dotted.rlike(f"^{DATE}\\z") & time.rlike(f"^{TIME}\\z") & volume.rlike(f"^{VOLUME}\\z") & whole.isNotNull()
    for price in prices:
        sound = sound & price.rlike(f"^{PRICE}\\z")
    # Nested, so that only well-formed dates and numbers are converted.
    bar = F.struct(
        F.lit(q.SYMBOLS[number]).alias("symbol"), bar_timestamp(dotted, time).alias("bar_time"),
        *[price.cast("double").alias(name) for price, name in zip(prices, BAR_VALUES)], whole.alias("volume"))
    return F.when(sound, F.when(real_date(dotted), bar))


def salvage_bars(lines: DataFrame) -> DataFrame:
    """The sound bars of invalid quote lines, each block judged alone, with their lineage.

    Spaces, tabs and carriage returns around fields don't matter, and dates may
    be written with hyphens. ``new_minute`` tells whether no valid line has a bar
    for the same instrument and minute.
    """
    rejected = dedupe_lines(select_lines(lines, False, list(LINEAGE)))
    blocks = F.array(*[_block(F.col("fields"), number) for number in range(len(q.SYMBOLS))])
    found = rejected.select(*LINEAGE, F.explode(F.filter(blocks, lambda b: b.isNotNull())).alias("bar")).select("bar.*", *LINEAGE)
    known = extract_bars(lines, dedupe=False).select("symbol", "bar_time").distinct().withColumn("known", F.lit(True))
    joined = found.join(known, ["symbol", "bar_time"], "left")
    return joined.select("symbol", "bar_time", *BAR_VALUES, *LINEAGE, F.col("known").isNull().alias("new_minute"))
