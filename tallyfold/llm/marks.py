"""A set of keys as marks in a bitmap of fixed size, to leave most other rows out before a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the bitmap: eight megabytes, whatever the number of keys.
BITS = 1 << 26


def marks(rows: DataFrame, *keys: str) -> DataFrame:
    """``word, bits``: the bitmap, 64 bits a row, in which the rows' keys are marked."""
    slot = f"pmod(xxhash64({', '.join(f'`{k}`' for k in keys)}), {BITS})"
    placed = rows.select(F.expr(f"{slot} div 64").alias("__word"), F.expr(f"shiftleft(1L, cast({slot} % 64 as int))").alias("__bit"))
    return placed.groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))


def marked(rows: DataFrame, bitmap: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with a column ``__marked``: true for every key in the bitmap, and for few others.

    The more keys there are, the more others are marked too; rows must be
    joined with the real keys afterwards. The bitmap's size is fixed, so it is
    always small enough to broadcast. Rows with a null key are handled as others.
    """
    slot = f"pmod(xxhash64({', '.join(f'`{k}`' for k in keys)}), {BITS})"
    joined = rows.withColumn("__slot", F.expr(f"{slot}")).join(F.broadcast(bitmap), F.expr("__slot div 64 = __word"), "left")
    hit = F.coalesce(F.expr("(__bits & shiftleft(1L, cast(__slot % 64 as int))) != 0"), F.lit(False))
    return joined.withColumn("__marked", hit).drop("__slot", "__word", "__bits")


def leave_out(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` isn't in ``dropped``; only those that may be are moved to find out."""
    split = marked(rows, marks(dropped, key), key)
    doubtful = split.where("__marked").drop("__marked").join(dropped.select(key), key, "left_anti")
    return split.where("not __marked").drop("__marked").unionByName(doubtful)
