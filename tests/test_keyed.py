"""Key/value operators against brute-force results on small hand-built inputs."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tallyfold.operators import keyed as K

KV_SCHEMA = "input_id bigint, pos bigint, key string, value int"


def kv_rows(seed=3, n=400):
    """Made-up pairs with a hot key, case/space variants, empty and null keys, and null values."""
    rnd = random.Random(seed)
    keys = ["hot"] * 6 + ["key", "KEY", "key ", "", None, "b", "c"]
    rows = []
    for input_id in (7, 2, 5):
        for pos in range(n // 3):
            value = rnd.choice([1, 1, 1, -3, 12, None])
            rows.append((input_id, pos, rnd.choice(keys), value))
    rnd.shuffle(rows)
    return rows


def test_group_values_order_and_nulls(spark):
    rows = kv_rows()
    got = {r.key: (list(r["values"]), r["count"]) for r in K.group_values(spark.createDataFrame(rows, KV_SCHEMA)).collect()}
    expected = defaultdict(list)
    for input_id, pos, key, value in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[key].append(value)
    assert got == {k: (v, len(v)) for k, v in expected.items()}


def test_reduce_by_key_respects_order(spark):
    rows = kv_rows()
    df = spark.createDataFrame(rows, KV_SCHEMA)
    got = {r.key: r.result for r in K.reduce_by_key(df, K.alternating_sum).collect()}
    expected = defaultdict(int)
    counters = defaultdict(int)
    for input_id, pos, key, value in sorted(rows, key=lambda r: (r[0], r[1])):
        sign = 1 if counters[key] % 2 == 0 else -1
        counters[key] += 1
        expected[key] += sign * (value or 0)
    assert got == dict(expected)
    reversed_df = df.withColumn("pos", -F.col("pos")).withColumn("input_id", -F.col("input_id"))
    rev = {r.key: r.result for r in K.reduce_by_key(reversed_df, K.alternating_sum).collect()}
    for key, n in counters.items():
        if n % 2 == 0:
            assert rev[key] == -got[key]


def test_ordered_fold_matches_whole_group_reduction(spark):
    rows = kv_rows(seed=11, n=3000)
    df = spark.createDataFrame(rows, KV_SCHEMA)
    whole = {r.key: r.result for r in K.reduce_by_key(df, K.alternating_sum).collect()}
    lift, combine, zero = K.alternating_sum_monoid()
    for segment in (1, 7, 1000):
        folded = K.ordered_fold(df, lift, combine, zero, segment=segment)
        got = {r.key: r.result.s for r in folded.collect()}
        assert got == whole
    assert {r.key: r.result for r in K.alternating_sum_by_key(df).collect()} == whole


def test_reduce_in_pandas_matches_column_reducer(spark):
    df = spark.createDataFrame(kv_rows(seed=9, n=90), KV_SCHEMA).where(F.col("key").isNotNull())

    def alt(key, values):
        return f"{key}!", int(sum((0 if v != v or v is None else int(v)) * (1 if i % 2 == 0 else -1) for i, v in enumerate(values)))

    py = {r.key.removesuffix("!"): r.result for r in K.reduce_groups_in_pandas(df, alt, "key string, result bigint").collect()}
    jvm = {r.key: r.result for r in K.reduce_by_key(df, K.alternating_sum).collect()}
    assert py == jvm


def test_sum_stats_and_union(spark):
    rows = kv_rows()
    df = spark.createDataFrame(rows, KV_SCHEMA)
    sums = {r.key: (r.total, r.pairs) for r in K.sum_by_key(df).collect()}
    stats = {r.key: r for r in K.key_stats(df).collect()}
    for key in {r[2] for r in rows}:
        vals = [r[3] for r in rows if r[2] == key]
        nn = [v for v in vals if v is not None]
        assert sums[key] == ((sum(nn) if nn else None), len(vals))
        s = stats[key]
        assert (s.rows, s.null_values, s.min_value, s.max_value) == (len(vals), len(vals) - len(nn),
                                                                      min(nn) if nn else None, max(nn) if nn else None)
        assert s.inputs == len({r[0] for r in rows if r[2] == key})
    assert abs(sum(s.share for s in stats.values()) - 1) < 1e-12
    union = K.union_inputs([df.select("key", "value"), df.select("key", "value").limit(5)])
    assert union.count() == len(rows) + 5
    assert union.where("input_no = 1").count() == 5


def test_approx_distinct_keys_within_bound(spark):
    rows = [(i % 3, i, f"k{i % 997}" if i % 11 else None, 1) for i in range(20000)]
    got = {r.input_id: (r.rows, r.distinct_keys) for r in K.approx_distinct_keys(spark.createDataFrame(rows, KV_SCHEMA)).collect()}
    for input_id in range(3):
        exact = len({r[2] for r in rows if r[0] == input_id and r[2] is not None})
        n, est = got[input_id]
        assert n == sum(1 for r in rows if r[0] == input_id)
        assert abs(est - exact) <= max(2, 0.05 * exact)


def test_grouping_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(kv_rows(seed=4, n=600), KV_SCHEMA)
    one = sorted(map(tuple, K.group_values(df.repartition(1)).collect()), key=repr)
    many = sorted(map(tuple, K.group_values(df.repartition(9, "pos")).collect()), key=repr)
    assert one == many
    a = sorted(map(tuple, K.alternating_sum_by_key(df.repartition(1)).collect()), key=repr)
    b = sorted(map(tuple, K.alternating_sum_by_key(df.repartition(5, "key")).collect()), key=repr)
    assert a == b
