"""Order-dependent helpers that keep window partitions small.

A window partitioned only by instrument (or by file) puts a whole series in
one task. These helpers split the series into segments (a day, a block of
line numbers), run the window per segment in parallel, and carry the
boundary rows between segments through a summary table with one row per
segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def segmented_lag(df: DataFrame, partition: Sequence[str], segment: Column | str, order: str,
                  values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<value>``: the previous row in ``partition`` by ``order``.

    The window runs per (partition, segment); the first row of a segment takes
    the last row of the nearest earlier segment that has rows. The summary
    table has one row per segment, so its window is short.
    ``order`` must be unique within a partition.
    """
    seg = F.col(segment) if isinstance(segment, str) else segment
    part = list(partition)
    base = df.withColumn("_seg", seg)
    w = Window.partitionBy(*part, "_seg").orderBy(order)
    cols = [order, *values]
    lagged = base
    for c in cols:
        lagged = lagged.withColumn(f"_lag_{c}", F.lag(c).over(w))
    last = base.groupBy(*part, "_seg").agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
    ws = Window.partitionBy(*part).orderBy("_seg")
    carry = last.select(*part, "_seg", F.lag("_last").over(ws).alias("_carry"))
    joined = lagged.join(carry, [*part, "_seg"], "left")
    first_in_seg = F.col(f"_lag_{order}").isNull()
    out = joined
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.when(first_in_seg, F.col("_carry").getField(c)).otherwise(F.col(f"_lag_{c}")))
    return out.drop("_seg", "_carry", *[f"_lag_{c}" for c in cols])


def global_index(df: DataFrame, partition: Sequence[str], segment: Column, order: str,
                 name: str = "_idx") -> DataFrame:
    """Add ``name``: each row's 0-based position in its partition by ``order``.

    Positions are numbered within segments in parallel and offset by the row
    counts of earlier segments, taken from a one-row-per-segment summary.
    """
    part = list(partition)
    base = df.withColumn("_seg", segment)
    local = base.withColumn("_local", F.row_number().over(Window.partitionBy(*part, "_seg").orderBy(order)) - 1)
    counts = base.groupBy(*part, "_seg").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, "_seg", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    indexed = local.join(offsets, [*part, "_seg"])
    return indexed.withColumn(name, F.col("_off") + F.col("_local")).drop("_local", "_off", "_seg")


def lookback_rows(df: DataFrame, partition: Sequence[str], segment: Column, order: str, lookback: int,
                  columns: dict) -> DataFrame:
    """Add window columns that look back at most ``lookback`` rows, without a whole-partition window.

    Rows are numbered (:func:`global_index`) and cut into buckets of
    ``lookback + 1`` rows; each row is also copied into the next bucket as a
    context row, so every window ``rowsBetween(-lookback, 0)`` finds its rows
    inside one small partition. ``columns`` maps a name to a function of the
    window spec (ordered by position) returning a Column.
    """
    part = list(partition)
    indexed = global_index(df, part, segment, order)
    size = lookback + 1
    bucket = F.floor(F.col("_idx") / size)
    copies = F.array(F.struct(bucket.alias("_b"), F.lit(False).alias("_ctx")),
                     F.struct((bucket + 1).alias("_b"), F.lit(True).alias("_ctx")))
    placed = indexed.select("*", F.inline(copies))
    w = Window.partitionBy(*part, "_b").orderBy("_idx")
    out = placed.select("*", *[fn(w).alias(name) for name, fn in columns.items()])
    return out.where(~F.col("_ctx")).drop("_b", "_ctx", "_idx")


def running_max(df: DataFrame, partition: Sequence[str], segment: Column, order: str, value: str,
                name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` up to and including each row, carried across segments."""
    part = list(partition)
    base = df.withColumn("_seg", segment)
    upto = Window.partitionBy(*part, "_seg").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = base.withColumn("_run", F.max(value).over(upto))
    seg_max = base.groupBy(*part, "_seg").agg(F.max(value).alias("_m"))
    before = Window.partitionBy(*part).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = seg_max.select(*part, "_seg", F.max("_m").over(before).alias("_prev"))
    joined = local.join(carry, [*part, "_seg"])
    return joined.withColumn(name, F.greatest("_run", "_prev")).drop("_run", "_prev", "_seg")


def carry_forward(df: DataFrame, partition: Sequence[str], segment: Column, order: str,
                  values: Sequence[str]) -> DataFrame:
    """Fill nulls in ``values`` with the last non-null value before them in ``partition`` by ``order``.

    Gaps are filled within each segment; what is still missing comes from the
    last value known at the end of an earlier segment. ``order`` must be
    unique within a partition.
    """
    part = list(partition)
    base = df.withColumn("_seg", segment)
    upto = Window.partitionBy(*part, "_seg").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*part).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    ends = base.groupBy(*part, "_seg").agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(order))).alias(f"_end_{v}") for v in values])
    carry = ends.select(*part, "_seg", *[F.last(f"_end_{v}", ignorenulls=True).over(before).alias(f"_carry_{v}") for v in values])
    filled = base.select("*", *[F.last(v, ignorenulls=True).over(upto).alias(f"_last_{v}") for v in values])
    joined = filled.join(carry, [*part, "_seg"])
    known = {v: F.coalesce(f"_last_{v}", f"_carry_{v}") for v in values}
    return joined.select(*[known[c].alias(c) if c in known else F.col(c) for c in df.columns])
