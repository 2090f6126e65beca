"""Hard negatives: vectors of another label that score almost as high with an anchor as its positives do.

Vectors are rounded to integers, so scores are exact. The angle between every
vector and the nearest of a few reference directions is stored with it, and
vectors are kept in the order of these angles. By the triangle inequality, the
anchor's own angle to a reference then bounds the cosines of all vectors near
that reference, and norms turn them into bounds on scores. They are widened by
more than rounding can do. What can't fall into the scores that an anchor still
looks for is a range of angles at either end, which is never scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.samples import bounded_sample
from tallyfold.plans.workspace import stored

# Anchors that are looked for in one pass over the vectors, at most, and the numbers these may have together.
ANCHORS_PER_PASS = 16_384
NUMBERS_PER_PASS = 4_000_000
# Anchors that are scored together, over the angles that any of them needs.
ANCHORS_AT_ONCE = 64
# Reference directions, and the vectors that they are fitted to.
REFERENCES = 32
SAMPLE_ROWS = 4_096
# More than the rounding errors of an angle (in radians) and, relatively, of a bound.
ANGLE_SLACK = 1e-6
BOUND_SLACK = 1e-9


def integer_vectors(vectors: DataFrame, vec_id: str, vector: str, label: str, scale: int) -> DataFrame:
    """``vec, label, q`` of the rows that take part; each component x becomes floor(``scale`` * x)."""
    rows = vectors.select(F.col(vec_id).alias("vec"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    usual = rows.agg(F.mode(F.size("v"), deterministic=True)).first()[0]
    return rows.where(F.size("v") == F.lit(usual)).select("vec", "label", F.transform("v", lambda x: F.floor(x * scale)).alias("q"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _directions(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and norms; a zero vector stays as it is."""
    norms = np.linalg.norm(matrix.astype(np.float64), axis=1)
    return matrix / np.where(norms > 0, norms, 1)[:, None], norms


def reference_directions(rows: DataFrame, seed: int = 5) -> np.ndarray:
    """Directions that most vectors are close to one of: means of the groups in a bounded sample."""
    sample = bounded_sample(rows, "vec", SAMPLE_ROWS).orderBy("vec").select("q").toArrow()["q"]
    if not len(sample):
        return np.ones((1, 1))
    units = _directions(_matrix(sample))[0]
    centres = units[np.random.default_rng(seed).permutation(len(units))[:REFERENCES]]
    for _ in range(8):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.stack([units[nearest == i].sum(axis=0) for i in range(len(centres))])
        centres = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, sums, centres)
        centres = _directions(centres)[0]
    return centres


def _angles(units: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(units @ references.T, -1, 1))


def by_angle(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """The rows with their nearest reference, ``near``, and the ``angle`` to it, in the order of both."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                angles = _angles(_directions(_matrix(batch.column(2)))[0], references)
                added = [pa.array(angles.argmin(axis=1)), pa.array(angles.min(axis=1))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=["vec", "label", "q", "near", "angle"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = f"vec {kinds['vec']}, label {kinds['label']}, q array<bigint>, near bigint, angle double"
    return rows.mapInArrow(measure, schema).repartitionByRange("near", "angle", "vec").sortWithinPartitions("near", "angle")


def _quotient(bound: np.ndarray, norms: np.ndarray, at_zero: np.ndarray) -> np.ndarray:
    """The cosine at which a score reaches the bound; ``at_zero`` where the norms are zero."""
    return np.clip(np.where(norms > 0, bound / np.where(norms > 0, norms, 1), at_zero), -1, 1)


class Anchors:
    """Anchors with the scores that each of them looks for, and the best rows found so far.

    ``windows[i]`` holds (lowest, highest) score pairs of anchor ``i``. For
    each of them the ``most`` highest scores are kept, equal ones by smaller id.
    """

    def __init__(self, anchors: pa.Table, windows: list[list[tuple]], most: int, same_label: bool, references: np.ndarray) -> None:
        self.ids, self.labels = anchors["vec"].to_pylist(), anchors["label"].to_pylist()
        self.q, self.most, self.same_label = _matrix(anchors["q"]), most, same_label
        units, self.norms = _directions(self.q)
        self.angles = _angles(units, references)
        self.windows = windows
        self.found: list[list[list[tuple]]] = [[[] for _ in w] for w in windows]
        # A float step further out, as scores beyond 2 ** 53 are rounded when they are compared with these.
        self.low = np.nextafter([float(min((w[0] for w in ws), default=np.inf)) for ws in windows], -np.inf)
        self.high = np.nextafter([float(max((w[1] for w in ws), default=-np.inf)) for ws in windows], np.inf)

    def ranges(self, near: int, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each anchor, from where to where in ``angles`` (ascending) a score can lie between its low and high."""
        own, least, most = self.angles[:, near], self.norms * norms.min(), self.norms * norms.max()
        low = self.low - BOUND_SLACK * most
        high = self.high + BOUND_SLACK * most
        reach = np.arccos(_quotient(low, np.where(low > 0, most, least), np.where(low > 0, 1.0, -1.0)))
        apart = np.arccos(_quotient(high, np.where(high < 0, most, least), np.where(high < 0, -1.0, 1.0)))
        first = np.maximum(own - reach, apart - own) - ANGLE_SLACK
        start, end = np.searchsorted(angles, first), np.searchsorted(angles, own + reach + ANGLE_SLACK, side="right")
        return start, np.where(self.low <= self.high, np.maximum(start, end), start)

    def search(self, near: int, ids: np.ndarray, labels: np.ndarray, q: np.ndarray, angles: np.ndarray) -> None:
        """Score rows that are close to one reference, in the order of their angles, where they can matter."""
        norms = np.linalg.norm(q.astype(np.float64), axis=1)
        # Products of floats are exact, and fast, as long as all sums stay below 2 ** 53.
        kind = np.float64 if self.norms.max(initial=0) * norms.max() < 2**52 else np.int64
        rows = q.astype(kind)
        start, end = self.ranges(near, angles, norms)
        order = np.argsort(start, kind="stable")
        order = order[end[order] > start[order]]
        for at in range(0, len(order), ANCHORS_AT_ONCE):
            some = order[at : at + ANCHORS_AT_ONCE]
            first, last = start[some].min(), end[some].max()
            for anchor, scores in zip(some, self.q[some].astype(kind) @ rows[first:last].T):
                close = first + np.flatnonzero((scores >= self.low[anchor]) & (scores <= self.high[anchor]))
                close = close[((labels[close] == self.labels[anchor]) == self.same_label) & (ids[close] != self.ids[anchor])]
                if len(close):
                    self._keep(anchor, ids[close], scores[close - first])

    def _keep(self, anchor: int, ids: np.ndarray, scores: np.ndarray) -> None:
        found, limits = self.found[anchor], []
        for i, (low, high) in enumerate(self.windows[anchor]):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            if len(inside) > self.most:
                least = np.partition(scores[inside], -self.most)[-self.most]
                inside = inside[scores[inside] >= least]
            new = [(-int(s), v) for s, v in zip(scores[inside], ids[inside].tolist())]
            found[i] = sorted(found[i] + new)[: self.most]
            limits.append(-found[i][-1][0] if len(found[i]) == self.most else low)
        self.low[anchor] = np.nextafter(float(min(limits)), -np.inf)


def _best(
    rows: DataFrame, anchors: pa.Table, windows: list[list[tuple]], most: int, same_label: bool, references: np.ndarray
) -> DataFrame:
    """``anchor, place, vec, score``: each task's best rows for each anchor's windows, numbered by ``place``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = Anchors(anchors, windows, most, same_label, references)
        for batch in batches:
            near = batch.column(3).to_numpy()
            edges = [0, *(np.flatnonzero(near[1:] != near[:-1]) + 1), len(near)] if len(near) else []
            labels = np.array(batch.column(1).to_pylist())
            for start, end in zip(edges, edges[1:]):
                part = batch.slice(start, end - start)
                asked.search(near[start], part.column(0).to_numpy(), labels[start:end], _matrix(part.column(2)), part.column(4).to_numpy())
        found = [
            (anchor, place, vec, -score)
            for anchor, windows_found in zip(asked.ids, asked.found)
            for place, best in enumerate(windows_found)
            for score, vec in best
        ]
        names = ["anchor", "place", "vec", "score"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 4)], names=names)

    found = rows.select("vec", "label", "q", "near", "angle").mapInArrow(scan, "anchor bigint, place bigint, vec bigint, score bigint")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _in_passes(anchors: DataFrame, search: Callable[[pa.Table], DataFrame]) -> DataFrame | None:
    """The union of ``search`` over all anchors, a bounded number of which are gathered for each pass."""
    row = anchors.agg(F.count("*"), F.max(F.size("q"))).first()
    passes = -(-row[0] // max(1, min(ANCHORS_PER_PASS, NUMBERS_PER_PASS // max(1, row[1] or 1))))
    numbered = anchors.withColumn("pass", F.pmod(F.xxhash64("vec"), F.lit(passes or 1)))
    tables = (numbered.where(F.col("pass") == i).drop("pass").orderBy("vec").toArrow() for i in range(passes))
    found = [stored(search(table), "anchor-matches") for table in tables if len(table)]
    return reduce(DataFrame.unionByName, found) if found else None


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for each anchor's positives.

    Scores are inner products of the vectors after each component x became
    floor(``scale`` * x). An anchor's positives are the ``positives`` other
    vectors of its label with the highest scores. Each gets up to ``negatives``
    vectors of other labels, those with the highest scores of all that lie
    between the two ``percent`` of the positive's score. A positive with a
    negative score has none. Equal scores go to the smaller id.

    ``anchors`` holds the ids, in a column ``vec_id``, of vectors to start from.
    Rows with a null label, a null vector, one of another length than most or a
    null or non-finite component take no part. Ids must be integers without
    nulls or repeats, and scores must fit 64 bits. Other columns are ignored; an
    empty table gives no rows.
    """
    usual = stored(integer_vectors(vectors, vec_id, vector, label, scale), "integer-vectors")
    references = reference_directions(usual)
    rows = stored(by_angle(usual, references), "vectors-by-angle")
    wanted = stored(usual.join(anchors.select(F.col(vec_id).alias("vec")).distinct(), "vec", "left_semi"), "anchors")

    def closest(table: pa.Table) -> DataFrame:
        return _best(rows, table, [[(-np.inf, np.inf)]] * len(table), positives, True, references)

    found = _in_passes(wanted, closest)
    if found is None:
        columns = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
        return vectors.sparkSession.createDataFrame([], columns)
    scores = found.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score", "vec"))).alias("positives"))

    def between(table: pa.Table) -> DataFrame:
        windows = [
            [(-(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100) for p in ps] for ps in table["positives"].to_pylist()
        ]
        return _best(rows, table, windows, negatives, False, references)

    asked = stored(wanted.join(scores.withColumnRenamed("anchor", "vec"), "vec"), "anchors-with-positives")
    matches = _in_passes(asked, between)
    matches = found.limit(0) if matches is None else matches
    positive = found.select(
        F.col("anchor").alias("anchor_id"), F.col("vec").alias("positive_id"), (F.col("rank") - 1).alias("place"), F.col("score").alias("positive_score")
    )
    matches = matches.select(F.col("anchor").alias("anchor_id"), "place", "rank", F.col("vec").alias("negative_id"), F.col("score").alias("negative_score"))
    return matches.join(positive, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
