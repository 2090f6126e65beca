"""Generic key/value operators: concatenation, ordered grouping, reduction and statistics.

Key/value records are rows ``(input_id, pos, key, value)``; ``(input_id,
pos)`` gives their order. Keys compare exactly and null keys form one group.
Keys can be heavily skewed (one key may hold a large share of all rows), so
every operator pre-aggregates before shuffling on the key alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_inputs(inputs: Sequence[DataFrame], number_as: str = "input_no") -> DataFrame:
    """Concatenate key/value collections, tagging each row with its input number.

    Keeps duplicates; columns are matched by name.
    """
    tagged = [df.select(F.lit(i).cast("int").alias(number_as), *df.columns) for i, df in enumerate(inputs)]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def union_results(results: Sequence[DataFrame]) -> DataFrame:
    """Positional union of results whose column names may differ; duplicates kept."""
    return reduce(lambda a, b: a.union(b), results)


def group_values(kv: DataFrame, key: str = "key", value: str = "value",
                 order: Sequence[str] = ("input_id", "pos")) -> DataFrame:
    """``key, values, count``: each key's values in ``order``, duplicates and nulls kept.

    Built in two levels so that a hot key is not sorted in one task: values
    are first ordered per (key, first order column) in parallel, then the
    per-input runs are concatenated per key in order of that column.
    """
    outer, inner = order[0], list(order[1:])
    run_item = F.struct(*[F.col(c) for c in inner], F.col(value).alias("v")) if inner else F.struct(F.col(value).alias("v"))
    runs = kv.groupBy(key, outer).agg(
        F.sort_array(F.collect_list(run_item)).getField("v").alias("run"),
    )
    return runs.groupBy(key).agg(
        F.flatten(F.sort_array(F.collect_list(F.struct(F.col(outer), F.col("run")))).getField("run")).alias("values")
    ).select(key, "values", F.size("values").cast("bigint").alias("count"))


def alternating_sum(values: Column) -> Column:
    """``v1 - v2 + v3 - ...`` over an ordered array; null elements count as 0."""
    signed = F.transform(
        values, lambda v, i: F.coalesce(v.cast("bigint"), F.lit(0).cast("bigint")) * F.when(i % 2 == 0, 1).otherwise(-1)
    )
    return F.aggregate(signed, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def reduce_by_key(kv: DataFrame, reducer: Callable[[Column], Column], key: str = "key", value: str = "value",
                  order: Sequence[str] = ("input_id", "pos"), result: str = "result") -> DataFrame:
    """Reduce each key's ordered values with ``reducer`` (a function of the value array).

    The reducer sees the whole group in order, so it need not be
    associative; it runs as a JVM-side expression (for example with
    ``F.aggregate``). Results are not grouped again.
    """
    grouped = group_values(kv, key, value, order)
    return grouped.select(key, reducer(F.col("values")).alias(result))


def ordered_fold(kv: DataFrame, lift: Callable[[Column], Column], combine: Callable[[Column, Column], Column],
                 zero: Column, key: str = "key", value: str = "value", source: str = "input_id",
                 position: str = "pos", segment: int = 100_000, result: str = "result") -> DataFrame:
    """Fold each key's values in (source, position) order with an associative ``combine``.

    ``lift`` turns one value into a summary struct, ``combine(a, b)`` merges
    the summaries of two consecutive runs (a before b) and ``zero`` is its
    identity. The fold runs in three levels: within segments of ``segment``
    consecutive positions of one source, then over the segments of each
    (key, source), then over the sources of each key. No level holds more
    than one segment, one source's segment summaries or one key's source
    summaries, so a key holding a large share of the rows is never gathered
    into one task.
    """
    def fold(items: Column) -> Column:
        return F.aggregate(F.sort_array(items).getField("s"), zero, combine)

    seg = F.floor(F.col(position) / segment).alias("_seg")
    lifted = kv.select(key, source, seg, F.struct(F.col(position).alias("o"), lift(F.col(value)).alias("s")).alias("_item"))
    level1 = lifted.groupBy(key, source, "_seg").agg(fold(F.collect_list("_item")).alias("_sum"))
    level2 = level1.groupBy(key, source).agg(
        fold(F.collect_list(F.struct(F.col("_seg").alias("o"), F.col("_sum").alias("s")))).alias("_sum"))
    level3 = level2.groupBy(key).agg(
        fold(F.collect_list(F.struct(F.col(source).alias("o"), F.col("_sum").alias("s")))).alias("_sum"))
    return level3.select(key, F.col("_sum").alias(result))


def alternating_sum_monoid() -> tuple[Callable[[Column], Column], Callable[[Column, Column], Column], Column]:
    """``(lift, combine, zero)`` for ``v1 - v2 + v3 - ...`` with nulls as 0.

    A run is summarised as (n, s): its length and its alternating sum; a run
    following one of odd length contributes with the opposite sign.
    """
    def lift(v: Column) -> Column:
        return F.struct(F.lit(1).cast("bigint").alias("n"), F.coalesce(v.cast("bigint"), F.lit(0).cast("bigint")).alias("s"))

    def combine(a: Column, b: Column) -> Column:
        sign = F.when(a.getField("n") % 2 == 0, F.lit(1)).otherwise(F.lit(-1))
        return F.struct((a.getField("n") + b.getField("n")).alias("n"),
                        (a.getField("s") + sign * b.getField("s")).alias("s"))

    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("s"))
    return lift, combine, zero


def alternating_sum_by_key(kv: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``key, result``: each key's alternating sum in (input_id, pos) order, via :func:`ordered_fold`."""
    lift, combine, zero = alternating_sum_monoid()
    folded = ordered_fold(kv, lift, combine, zero, key=key, value=value, result="_r")
    return folded.select(key, F.col("_r").getField("s").alias("result"))


def reduce_to_pairs(kv: DataFrame, reducer: Callable[[Column, Column], tuple[Column, Column]], key: str = "key",
                    value: str = "value", order: Sequence[str] = ("input_id", "pos")) -> DataFrame:
    """``key, value`` as ``reducer(key, ordered values)`` returns them, one row per group.

    The reducer may return another key; rows are not grouped again if
    returned keys coincide.
    """
    grouped = group_values(kv, key, value, order)
    new_key, result = reducer(F.col(key), F.col("values"))
    return grouped.select(new_key.alias("key"), result.alias("value"))


def reduce_groups_in_pandas(kv: DataFrame, fn: Callable[[object, pd.Series], tuple[object, object]], schema: str,
                            key: str = "key", value: str = "value",
                            order: Sequence[str] = ("input_id", "pos")) -> DataFrame:
    """Reduce each key's ordered values with an arbitrary Python function.

    ``fn(key, values)`` gets the values as a pandas Series in order and
    returns a key, the same or another one, and a result; ``schema`` names
    these two columns. Each group is handed to one Python worker, so use it
    only when the reducer cannot be written as a column expression.
    """
    order = list(order)

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        return pd.DataFrame([fn(pdf[key].iloc[0], pdf[value].reset_index(drop=True))])

    return kv.groupBy(key).applyInPandas(per_group, schema)


def sum_by_key(kv: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``key, total, pairs``: sum of non-null values (null if none) and row count per key."""
    return kv.groupBy(key).agg(
        F.sum(F.col(value).cast("bigint")).alias("total"),
        F.count(F.lit(1)).alias("pairs"),
    )


def key_stats(kv: DataFrame, key: str = "key", value: str = "value", source: str = "input_id") -> DataFrame:
    """Per key: rows, share of all rows, null values, min/max value and number of inputs.

    The total row count is a scalar subquery, so no window spans all rows.
    The distinct-input count is computed from per-(key, input) partial
    counts, which keeps a hot key's shuffle small.
    """
    per_source = kv.groupBy(key, source).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(value).isNull(), 1)).alias("null_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    total = kv.select(F.count(F.lit(1))).scalar()
    stats = per_source.groupBy(key).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("null_values").cast("bigint").alias("null_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.count(F.lit(1)).alias("inputs"),
    )
    return stats.select(key, "rows", (F.col("rows") / total).alias("share"), "null_values",
                        "min_value", "max_value", "inputs")


def approx_distinct_keys(kv: DataFrame, key: str = "key", source: str = "input_id",
                         rsd: float = 0.01) -> DataFrame:
    """Per input: exact row count and a HyperLogLog++ estimate of distinct non-null keys.

    ``rsd`` is the target relative standard deviation; each partition builds
    a fixed-size sketch, so the shuffle carries sketches, not keys.
    """
    return kv.groupBy(source).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).cast("bigint").alias("distinct_keys"),
    )
