"""Near-duplicate vectors against a comparison of all pairs. Vectors of small frames are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tallyfold.llm import vector_dedup
from tallyfold.llm.vector_dedup import Codes, near_duplicate_vectors
from tallyfold.sources.tables import read_table

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def plain_links(rows, cosine: float) -> dict[int, tuple]:
    usable = {
        i: (np.array(v) / np.linalg.norm(v), label)
        for i, v, label in rows
        if label is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)
    }
    ids = sorted(usable)
    links = {i: set() for i, *_ in rows}
    matrix, labels = np.array([usable[i][0] for i in ids]), np.array([usable[i][1] for i in ids])
    near = (matrix @ matrix.T >= cosine) & (labels[:, None] == labels) & ~np.eye(len(ids), dtype=bool)
    for a, b in zip(*np.nonzero(near)):
        links[ids[a]].add(ids[b])
    component: dict[int, int] = {}
    for start in sorted(links):
        todo = [start]
        while todo:
            i = todo.pop()
            if i not in component:
                component[i] = start
                todo += links[i]
    return {i: (len(links[i]), component[i], component[i] == i) for i in links}


def found(frame, **options) -> dict[int, tuple]:
    rows = near_duplicate_vectors(frame, **options).collect()
    assert len({r["vec_id"] for r in rows}) == len(rows)
    return {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in rows}


def test_given_embeddings(spark, data_root):
    vectors = read_table(spark, f"{data_root}/sf0.1", "embeddings")
    expected = plain_links([tuple(r) for r in vectors.select("vec_id", "embedding", "label").collect()], 0.98)
    assert found(vectors) == expected


@pytest.mark.parametrize("block", [1_024, 16])
def test_large_groups_odd_rows_and_clashing_columns(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "ROWS_PER_BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 24))
    near = [centres[i % 4] + rng.normal(size=24) * 0.03 for i in range(120)]
    rows = [(i, [float(x) for x in v], i % 3) for i, v in enumerate([*near, *[centres[0]] * 30, *rng.normal(size=(60, 24))])]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, [-x for x in rows[0][1]], 0)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as links", "'x' as key", "2 as component", "3 as vec")
    assert found(frame) == plain_links([r if r[1] else (r[0], None, r[2]) for r in rows], 0.98)


def test_empty_table(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == {}


def test_estimates_rule_out_no_similar_pair():
    rng = np.random.default_rng(1)
    codes = Codes.for_table(100_000, 64, 0.98)
    one = rng.normal(size=(600, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    across = rng.normal(size=one.shape)
    across -= (across * one).sum(axis=1, keepdims=True) * one
    other = 0.98 * one + np.sqrt(1 - 0.98**2) * across / np.linalg.norm(across, axis=1, keepdims=True)
    turned = np.concatenate([one, other]) @ codes.rotations()[:, :64]
    step = np.abs(turned).max(axis=1) / 126
    near = codes.possible(np.sign(turned), np.round(turned / step[:, None]), step, np.abs(turned).sum(axis=1) / 8)
    assert near[np.arange(600), np.arange(600) + 600].all() and near.mean() < 0.01
