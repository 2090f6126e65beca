"""Hard negatives against a comparison of every anchor with all rows. Vectors of small frames are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tallyfold.llm import hard_negatives as module
from tallyfold.llm.hard_negatives import hard_negatives
from tallyfold.sources.tables import read_table

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def plain_negatives(rows, anchors: set[int]) -> set[tuple]:
    usable = [
        (i, np.floor(256 * np.array(v, float)).astype(np.int64), label)
        for i, v, label in rows
        if label is not None and v is not None and None not in v and np.isfinite(v).all()
    ]
    ids, q, labels = (np.array(c) for c in zip(*usable))
    out = set()
    for i, v, label in usable:
        if i in anchors:
            order = np.lexsort((ids, -(q @ v)))
            scores = (q @ v).tolist()
            for p in [r for r in order if labels[r] == label and ids[r] != i][:5]:
                fits = [r for r in order if labels[r] != label and 50 * scores[p] <= 100 * scores[r] <= 95 * scores[p]]
                out |= {(i, ids[p], rank + 1, ids[r], scores[p], scores[r]) for rank, r in enumerate(fits[:3])}
    return {tuple(map(int, row)) for row in out}


def found(vectors, anchors) -> set[tuple]:
    rows = hard_negatives(vectors, anchors).collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


def test_given_embeddings(spark, data_root):
    vectors = read_table(spark, f"{data_root}/sf0.1", "embeddings")
    rows = [tuple(r) for r in vectors.select("vec_id", "embedding", "label").collect()]
    expected = plain_negatives(rows, {i for i, *_ in rows if i % 50 == 0})
    assert len(expected) > 300 and found(vectors, vectors.where("vec_id % 50 = 0")) == expected


@pytest.mark.parametrize(("per_pass", "size", "scale"), [(16_384, 3, 1.0), (7, 12, 0.02), (16_384, 5, 1e5)])
def test_ties_odd_rows_and_clashing_columns(spark, monkeypatch, per_pass, size, scale):
    monkeypatch.setattr(module, "ANCHORS_PER_PASS", per_pass)
    rng = np.random.default_rng(size)
    made = np.round(rng.normal(size=(300, size)) * rng.choice([1, 1, 1, 30], 300)[:, None], 1) * scale
    rows = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(made)]
    rows += [(i + 300, v, label) for i, (_, v, label) in enumerate(rows[:60])]
    odd = [None, [None] * size, [float("nan")] * size, [float("inf")] * size]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, [0.0] * size, 0), (2002, [0.0] * size, 1)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as near", "'x' as q", "2 as anchor", "3 as vec").repartition(3)
    asked = {i for i, *_ in rows if i % 9 == 0 or i > 999}
    assert found(frame, frame.where("vec_id % 9 = 0 or vec_id > 999")) == plain_negatives(rows, asked)


def test_empty_table_and_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert found(empty, empty) == set()
    assert found(spark.createDataFrame([(1, [1.0], 1)], SCHEMA), empty) == set()
