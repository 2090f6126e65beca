"""Approximate nearest neighbours by inner product, with learned partitions.

On a bounded sample of the vectors a graph of nearest neighbours is built and
cut into parts of equal size with few edges between them. A small classifier
learns which parts a vector's neighbours are in. It puts every vector into its
most probable part, and sends every query to the several most probable ones,
where all vectors are compared with it exactly. Parts that are too large for
that are cut again in the same way, each on a sample of its own, so that the
work for a query doesn't grow with the table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tallyfold.llm.samples import bounded_sample
from tallyfold.plans.workspace import stored
from tallyfold.sources.tables import read_table

# Vectors, and queries, that one comparing task holds.
ROWS_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 2_048
# Sampled vectors that a part is learnt from at least.
SAMPLE_PER_PART = 64


@dataclass(frozen=True)
class Router:
    """A linear softmax over parts; ``probes`` parts are searched for each query."""

    layer: np.ndarray
    bias: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """The most probable parts of each vector, best first."""
        logits = _unit(vectors) @ self.layer + self.bias
        return np.argsort(-logits, axis=1, kind="stable")[:, : self.probes].astype(np.int32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _neighbours(vectors: np.ndarray, count: int) -> np.ndarray:
    """Row numbers of the ``count`` other vectors with the largest inner product."""
    found = []
    for start in range(0, len(vectors), 128):
        scores = vectors[start : start + 128] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, neighbours: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each vertex of the neighbour graph: near equal sizes, few edges between parts.

    Starts from repeated halving along the main direction. Then vertices move
    to the part of most of their neighbours, those that gain most first, as
    long as it has room.
    """
    label = np.zeros(len(vectors), np.int64)
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        groups.sort(key=len)
        group = groups.pop()
        centred = vectors[group] - vectors[group].mean(axis=0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = group[np.argsort(centred @ direction, kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    for number, group in enumerate(groups):
        label[group] = number
    room = int(np.ceil(1.1 * len(vectors) / parts))
    for _ in range(rounds):
        votes = _votes(label, neighbours, parts)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(len(label)), best] - votes[np.arange(len(label)), label]
        sizes, moved = np.bincount(label, minlength=parts), 0
        for vertex in np.argsort(-gain, kind="stable"):
            if gain[vertex] <= 0:
                break
            if sizes[best[vertex]] < room:
                sizes[label[vertex]] -= 1
                sizes[best[vertex]] += 1
                label[vertex] = best[vertex]
                moved += 1
        if not moved:
            break
    return label


def _votes(label: np.ndarray, neighbours: np.ndarray, parts: int) -> np.ndarray:
    """How many neighbours of each vertex are in each part."""
    cells = np.arange(len(label))[:, None] * parts + label[neighbours]
    return np.bincount(cells.ravel(), minlength=len(label) * parts).reshape(len(label), parts)


def fit_router(vectors: np.ndarray, parts: int, wanted_recall: float = 0.97, near: int = 20, seed: int = 11) -> Router:
    """Cut the sample's neighbour graph and learn to find the parts of a vector's neighbours.

    As many parts are searched as reach ``wanted_recall`` of the neighbours on a fifth of the
    sample that the classifier isn't trained on.
    """
    units = _unit(vectors)
    neighbours = _neighbours(vectors, min(near, len(vectors) - 1))
    label = balanced_parts(units, neighbours, parts)
    target = _votes(label, neighbours, parts) + (np.arange(parts) == label[:, None])
    target = target / target.sum(axis=1, keepdims=True)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(units))
    checked, trained = order[: len(order) // 5], order[len(order) // 5 :]
    layer, bias = np.zeros((units.shape[1], parts)), np.zeros(parts)
    speed_layer, speed_bias = np.zeros_like(layer), np.zeros_like(bias)
    for epoch in range(40):
        for batch in np.array_split(rng.permutation(trained), max(1, len(trained) // 128)):
            logits = units[batch] @ layer + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - target[batch]) / len(batch)
            speed_layer = 0.9 * speed_layer - (1 - epoch / 40) * 2 * units[batch].T @ error
            speed_bias = 0.9 * speed_bias - (1 - epoch / 40) * 0.2 * error.sum(axis=0)
            layer, bias = layer + speed_layer, bias + speed_bias
    ranked = Router(layer, bias, parts).ranked(vectors)
    homes = ranked[:, 0]
    places = np.argsort(ranked[checked], axis=1)
    needed = np.take_along_axis(places, homes[neighbours[checked]], axis=1).ravel()
    probes = int(np.quantile(needed, wanted_recall, method="higher")) + 1
    return Router(layer, bias, min(parts, probes))


def fit_inner_routers(placed: DataFrame, rows_per_part: int, sample_rows: int) -> dict[int, Router]:
    """A router for each ``part`` of ``part, vec, v`` that is worth cutting again.

    Each is learnt in a task of its own, on about ``sample_rows`` vectors of the part.
    """
    sizes = placed.groupBy("part").agg(F.count("*").alias("size")).where(f"size >= {2 * rows_per_part}")
    chosen = F.pmod(F.xxhash64(F.lit("inner"), "vec"), F.lit(1_000_000)) < F.lit(1e6 * sample_rows) / F.col("size")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows.sort_values("vec")["v"].to_numpy())
        parts = min(int(rows["size"].iloc[0]) // rows_per_part, len(vectors) // SAMPLE_PER_PART)
        if parts < 2:
            return pd.DataFrame({"part": [], "layer": [], "bias": [], "probes": []})
        router = fit_router(vectors, parts)
        return pd.DataFrame(
            {"part": rows["part"].iloc[:1], "layer": [router.layer.ravel()], "bias": [router.bias], "probes": [router.probes]}
        )

    sampled = placed.join(sizes, "part").where(chosen)
    found = sampled.groupBy("part").applyInPandas(fit, "part int, layer array<double>, bias array<double>, probes int")
    return {
        r["part"]: Router(np.reshape(r["layer"], (-1, len(r["bias"]))), np.array(r["bias"]), r["probes"]) for r in found.collect()
    }


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec, v`` of the vectors that can be compared: filled, finite, not zero, and of the usual length."""
    rows = vectors.select(F.col(vec_id).alias("vec"), F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(finite, F.lit(False)) & F.exists("v", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("v"), deterministic=True)).first()[0]
    return rows.where(F.size("v") == F.lit(length))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    rows_per_part: int = 4_000,
    sample_rows: int = 8_000,
) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` vectors found nearest to each query.

    ``queries`` has the same columns as ``vectors``; a vector with a query's
    id isn't a candidate for it. The score is the inner product in double
    precision; equal scores go to the smaller id. Vectors that are null, zero,
    of another length than most or hold a null or non-finite component take no
    part. The partitions are learnt on about ``sample_rows`` vectors, and those
    inside a large part on as many of its own; a table small enough for one
    part is searched whole. A part that very many vectors fall into is
    compared in blocks.
    """
    rows = stored(usable(vectors, vec_id, vector), "vectors")
    wanted = usable(queries, vec_id, vector).where(F.size("v") == F.lit(rows.agg(F.max(F.size("v"))).first()[0]))
    count = rows.count()
    parts = min(max(1, count // rows_per_part), sample_rows // SAMPLE_PER_PART)
    router = None
    if parts > 1:
        sample = bounded_sample(rows, "vec", sample_rows).orderBy("vec").select("v").toArrow()["v"].combine_chunks()
        router = fit_router(sample.flatten().to_numpy().reshape(len(sample), -1), parts)

    @F.pandas_udf(ArrayType(IntegerType()))
    def ranked(v: pd.Series) -> pd.Series:
        if router is None or not len(v):
            return pd.Series([[0]] * len(v))
        return pd.Series(list(router.ranked(np.stack(v.to_numpy()))))

    placed = stored(rows.withColumn("part", F.get(ranked("v"), F.lit(0))), "placed-vectors")
    sent = stored(wanted.withColumn("part", F.explode(ranked("v"))), "sent-queries")
    if count >= 2 * parts * rows_per_part:
        inner = fit_inner_routers(placed, rows_per_part, sample_rows)

        @F.pandas_udf(ArrayType(IntegerType()))
        def ranked_inside(part: pd.Series, v: pd.Series) -> pd.Series:
            places: list = [[0]] * len(v)
            for number, at in part.groupby(part.to_numpy()).indices.items():
                if number in inner:
                    for i, found in zip(at, inner[number].ranked(np.stack(v.iloc[at].to_numpy()))):
                        places[i] = found
            return pd.Series(places)

        most = sample_rows // SAMPLE_PER_PART + 1
        placed = placed.withColumn("inner", F.get(ranked_inside("part", "v"), F.lit(0)))
        sent = sent.withColumn("inner", F.explode(ranked_inside("part", "v")))
        placed, sent = (
            stored(rows.withColumn("part", F.col("part") * most + F.col("inner")).drop("inner"), name)
            for rows, name in ((placed, "vectors-placed-inside"), (sent, "queries-sent-inside"))
        )
    blocks = placed.groupBy("part").agg(F.ceil(F.count("*") / ROWS_PER_BLOCK).alias("row_blocks"))
    blocks = blocks.join(sent.groupBy("part").agg(F.ceil(F.count("*") / QUERIES_PER_BLOCK).alias("query_blocks")), "part")
    row_block, query_block = F.expr("pmod(xxhash64(vec), row_blocks)"), F.expr("pmod(xxhash64(vec), query_blocks)")
    every_row, every_query = (F.explode(F.expr(f"sequence(0, {c} - 1)")) for c in ("row_blocks", "query_blocks"))
    keys = ["part", "row_block", "query_block"]
    left = placed.join(blocks, "part").select("part", row_block.alias("row_block"), every_query.alias("query_block"), "vec", "v")
    right = sent.join(blocks, "part").select("part", every_row.alias("row_block"), query_block.alias("query_block"), "vec", "v")
    kind = rows.schema["vec"].dataType.simpleString()

    def compare(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(candidates) and len(asked):
            candidates = candidates.sort_values("vec")
            ids, matrix = candidates["vec"].to_numpy(), np.stack(candidates["v"].to_numpy())
            for query, v in zip(asked["vec"], asked["v"]):
                # Not a matrix product: equal vectors must get exactly equal scores.
                scores = np.einsum("nd,d->n", matrix, v)
                scores[ids == query] = -np.inf
                least = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) > k else -np.inf
                close = np.flatnonzero((scores >= least) & (scores > -np.inf))
                close = close[np.argsort(-scores[close], kind="stable")][:k]
                found += zip([query] * len(close), ids[close], scores[close])
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    close = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        compare, f"query_id {kind}, vec_id {kind}, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return close.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
