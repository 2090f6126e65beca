"""Jobs over the key/value pairs table and over mixed key/value sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators import keyed as K
from tallyfold.plans.text_jobs import token_pairs
from tallyfold.sources.tables import read_table


def kv_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's key/value pairs."""
    return read_table(spark, tables_dir, "kv_pairs")


def group_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's values in input then position order."""
    return K.group_values(kv_pairs(spark, tables_dir))


def reduce_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's ordered values reduced with an alternating sum.

    The alternating sum is associative over consecutive runs, so it is
    folded hierarchically (:func:`tallyfold.operators.keyed.ordered_fold`)
    instead of gathering a hot key's whole group; ``K.reduce_by_key`` is the
    whole-group path for reducers without that property.
    """
    return K.alternating_sum_by_key(kv_pairs(spark, tables_dir))


def union_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text tokens (input 0) and key/value pairs (input 1) as one collection."""
    kv = kv_pairs(spark, tables_dir).select("key", "value")
    return K.union_inputs([token_pairs(spark, tables_dir), kv])


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and count of values per key."""
    return K.sum_by_key(kv_pairs(spark, tables_dir))


def key_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-key frequency and value statistics."""
    return K.key_stats(kv_pairs(spark, tables_dir))


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input: row count and estimated distinct keys."""
    return K.approx_distinct_keys(kv_pairs(spark, tables_dir))


def reduce_to_new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum each exact key's values under its normalised name: A-Z lower-cased, trailing spaces removed.

    Keys that become equal stay separate rows.
    """
    def total(key: Column, values: Column) -> tuple[Column, Column]:
        upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        add = F.aggregate(values, F.lit(0).cast("bigint"), lambda so_far, v: so_far + F.coalesce(v, F.lit(0)))
        return F.rtrim(F.translate(key, upper, upper.lower()), F.lit(" ")), add

    return K.reduce_to_pairs(kv_pairs(spark, tables_dir), total)
