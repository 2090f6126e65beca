"""Near-duplicate vectors, found by randomised-rotation binary codes and confirmed exactly.

Unit vectors are turned by random rotations, and the signs of what comes out
are their codes. A code, its stored correction factor and the other vector,
rounded to a byte a component, give an unbiased estimate of an inner product.
How far that can be off is known, so most pairs are ruled out by their
estimates, and only the vectors of the others are read again and compared
exactly.

Pairs are looked for among vectors that agree on a band of code bits. There are
as many bands as leave less than one pair in a thousand at the threshold
without a common one; more similar pairs are missed far less often.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.components import connected_components
from tallyfold.llm.vector_search import usable
from tallyfold.plans.workspace import stored
from tallyfold.sources.tables import read_table

# Vectors that share a band's bits by chance, about, and how many of one group are compared at once at most.
ROWS_PER_BAND_KEY = 16
ROWS_PER_BLOCK = 1_024
# Share of the pairs right at the threshold that may have no band in common.
MISSED = 1e-3
# Standard deviations by which an estimate may be off before a pair is ruled out.
DEVIATIONS = 5.0


@dataclass(frozen=True)
class Codes:
    """How vectors of ``size`` components are coded, to find pairs whose cosine reaches ``cosine``."""

    size: int
    cosine: float
    bits: int
    bands: int
    seed: int = 17

    @classmethod
    def for_table(cls, rows: int, size: int, cosine: float) -> Codes:
        """Bands get longer with the table, so that few vectors share one by chance, and thereby more numerous."""
        bits = int(np.clip(np.ceil(np.log2(max(rows, 1) / ROWS_PER_BAND_KEY)), 4, 31))
        agree = (1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi) ** bits
        return cls(size, cosine, bits, int(np.ceil(np.log(MISSED) / np.log1p(-min(agree, 0.999)))))

    def rotations(self) -> np.ndarray:
        """Random rotations side by side, with a column for each code bit at least."""
        rng = np.random.default_rng(self.seed)
        count = -(-self.bits * self.bands // self.size)
        return np.hstack([np.linalg.qr(rng.normal(size=(self.size, self.size)))[0] for _ in range(count)])

    def band_keys(self, turned: np.ndarray) -> np.ndarray:
        """The bits of each band as a number, for each row."""
        signs = (turned[:, : self.bits * self.bands] > 0).reshape(len(turned), self.bands, self.bits)
        return (signs * (1 << np.arange(self.bits))).sum(axis=2).astype(np.uint32)

    def possible(self, signs: np.ndarray, levels: np.ndarray, step: np.ndarray, factor: np.ndarray) -> np.ndarray:
        """Which pairs of rows can reach the cosine, judged by their estimates in both directions.

        ``factor`` is each unit vector's inner product with its own code. What
        a code leaves out of a vector points in a random direction, so at a
        given cosine the estimate's error is spread as is one component of a
        random unit vector.
        """
        estimate = (signs @ levels.T) * step / (np.sqrt(self.size) * factor[:, None])
        spread = np.minimum(1, DEVIATIONS / np.sqrt(max(1, self.size - 1)))
        off = spread * np.sqrt((1 - self.cosine**2) * np.maximum(0, 1 - factor**2)) / factor
        rounding = np.minimum(np.sqrt(self.size), DEVIATIONS) * step / factor[:, None]
        near = estimate >= self.cosine - off[:, None] - rounding - 1e-6
        return near & near.T


def _units(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_keys(rows: DataFrame) -> DataFrame:
    """``vec, label, key`` where equal vectors have equal keys."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Adding zero turns a negative zero into a positive one.
            keys = [xxhash.xxh3_128_digest((np.asarray(v.values) + 0.0).tobytes()) for v in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(keys, pa.binary())], names=["vec", "label", "key"]
            )

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.select("vec", "label", "v").mapInArrow(keyed, f"vec {kinds['vec']}, label {kinds['label']}, key binary")


def _coded(rows: DataFrame, codes: Codes) -> DataFrame:
    """``vec, label`` and the code of each row of ``vec, label, v``."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations, rng = codes.rotations(), np.random.default_rng(codes.seed)
        for batch in batches:
            if not len(batch):
                continue
            turned = _units(batch.column(2)) @ rotations
            keys, first = codes.band_keys(turned), turned[:, : codes.size]
            step = np.abs(first).max(axis=1) / 126
            # Rounded up or down by chance, so that the estimates stay unbiased.
            levels = np.floor(first / step[:, None] + rng.random(first.shape)).astype(np.int8)
            columns = [
                pa.array([k.tobytes() for k in keys], pa.binary()),
                pa.array([x.tobytes() for x in np.packbits(first > 0, axis=1)], pa.binary()),
                pa.array([x.tobytes() for x in levels], pa.binary()),
                pa.array(step),
                pa.array(np.abs(first).sum(axis=1) / np.sqrt(codes.size)),
                pa.array(list(keys.astype(np.int64)), pa.list_(pa.int64())),
            ]
            names = ["vec", "label", "band_keys", "signs", "levels", "step", "factor", "bands"]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=names)

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.select("vec", "label", "v").mapInArrow(
        code,
        f"vec {kinds['vec']}, label {kinds['label']}, band_keys binary, signs binary, levels binary, step double, "
        "factor double, bands array<bigint>",
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows with the same first column, if there are several."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)] if len(keys) else []
        for start, end in zip(edges, edges[1:]):
            if held and held[0].column(0)[0].as_py() != keys[start]:
                if sum(map(len, held)) > 1:
                    yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(start, end - start))
    if sum(map(len, held)) > 1:
        yield pa.Table.from_batches(held).combine_chunks()


def _bytes(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.stack([np.frombuffer(x, kind) for x in column.to_pylist()])


def _units_of_comparison(coded: DataFrame) -> DataFrame:
    """The coded rows once for each unit they are compared in, with ``unit, band, own, whole``.

    A unit holds the vectors of one label that agree on one band, or two parts
    of these where there are many. ``whole`` units compare all their pairs,
    others only those of different parts.
    """
    placed = coded.select("*", F.posexplode("bands").alias("band", "bits")).drop("bands", "bits")
    group = F.xxhash64("label", "band", F.expr("substring(band_keys, 4 * band + 1, 4)"))
    placed = placed.withColumn("group", group).drop("label")
    sizes = placed.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    sizes = sizes.select("group", F.ceil(F.col("size") / ROWS_PER_BLOCK).alias("parts"))
    cut = placed.join(sizes, "group").withColumn("own", F.expr("pmod(xxhash64(vec), parts)"))
    cut = cut.withColumn("partner", F.explode(F.expr("sequence(0, parts - 1)")))
    unit = F.xxhash64("group", F.least("own", "partner"), F.greatest("own", "partner"))
    return cut.select(unit.alias("unit"), "band", "own", (F.col("own") == F.col("partner")).alias("whole"), *coded.drop("label", "bands").columns)


def _possible_partners(units: DataFrame, codes: Codes) -> DataFrame:
    """``unit, band, own, whole, vec, band_keys`` of the rows whose estimates leave a link in their unit possible."""
    kept = ["unit", "band", "own", "whole", "vec", "band_keys"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            signs = np.unpackbits(_bytes(run["signs"], np.uint8), axis=1)[:, : codes.size].astype(np.float32) * 2 - 1
            levels = _bytes(run["levels"], np.int8).astype(np.float32)
            near = codes.possible(signs, levels, run["step"].to_numpy(), run["factor"].to_numpy())
            near &= _compared(run)
            if near.any():
                yield from run.select(kept).filter(pa.array(near.any(axis=1))).to_batches()

    kind = units.schema["vec"].dataType.simpleString()
    dealt = units.repartition("unit").sortWithinPartitions("unit")
    return dealt.mapInArrow(judge, f"unit bigint, band int, own bigint, whole boolean, vec {kind}, band_keys binary")


def _compared(run: pa.Table) -> np.ndarray:
    """Which pairs of a unit's rows are this unit's to compare."""
    own = run["own"].to_numpy()
    if run["whole"][0].as_py():
        return ~np.eye(len(own), dtype=bool)
    return own[:, None] != own


def _exact_links(partners: DataFrame, rows: DataFrame, cosine: float) -> DataFrame:
    """``vec, links, root``: how many vectors each one links with in a unit, and the smallest one it is joined to there.

    A pair that shares several bands counts in the first of them only.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            vectors = _units(run["v"].combine_chunks())
            linked = (vectors @ vectors.T >= cosine) & _compared(run)
            if not linked.any():
                continue
            ids, copies = run["vec"].to_numpy(), run["copies"].to_numpy()
            first, keys = linked.copy(), _bytes(run["band_keys"], np.uint32)
            for band in range(run["band"][0].as_py()):
                first &= keys[:, band, None] != keys[:, band]
            root = ids
            while True:
                lower = np.minimum(root, np.where(linked, root, ids.max()).min(axis=1))
                if (lower == root).all():
                    break
                root = lower
            found = pa.RecordBatch.from_arrays([run["vec"].combine_chunks(), pa.array(first @ copies), pa.array(root)], names=["vec", "links", "root"])
            yield found.filter(pa.array(linked.any(axis=1)))

    kind = rows.schema["vec"].dataType.simpleString()
    dealt = partners.join(rows.select("vec", "v", "copies"), "vec").select("unit", "band", "own", "whole", "vec", "band_keys", "v", "copies")
    return dealt.repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, f"vec {kind}, links bigint, root {kind}")


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``.

    Two vectors link if their labels are equal and their cosine, in double
    precision, is ``cosine`` or more. ``n_links`` counts the others a vector
    links with, ``component_id`` is the smallest id that links lead to, its own
    included, and ``kept`` marks the one vector of each component with that id.

    Rows with a null label link with nothing, nor do vectors that are null,
    zero, of another length than most or hold a null or non-finite component.
    Equal vectors are compared once. ``vec_id`` must be an integer without nulls
    or repeats; other columns are ignored. An empty table gives no rows.

    Every vector's links are counted, so in a group of vectors that all link
    without being equal, work grows with the square of the group's size. It is
    done in blocks of bounded size by many tasks.
    """
    usual = usable(vectors.where(F.col(label).isNotNull()), vec_id, vector)
    labels = vectors.select(F.col(vec_id).alias("vec"), F.col(label).alias("label"))
    rows = stored(usual.join(labels, "vec"), "labelled-vectors")
    keyed = stored(_with_keys(rows), "vector-keys")
    different = stored(keyed.groupBy("label", "key").agg(F.min("vec").alias("vec"), F.count("*").alias("copies")), "different-vectors")
    size = rows.select(F.size("v")).first()
    codes = Codes.for_table(different.count(), size[0] if size else 1, cosine)
    compared = stored(rows.join(different.select("vec", "copies"), "vec"), "compared-vectors")
    units = _units_of_comparison(stored(_coded(compared, codes), "vector-codes"))
    partners = stored(_possible_partners(units, codes), "possible-partners")
    links = stored(_exact_links(partners, compared, cosine), "vector-links")
    classes = connected_components(links.where("vec != root").select(F.col("vec").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("vec").agg(F.sum("links").alias("links"))
    joined = different.join(counts, "vec", "left").join(classes.withColumnRenamed("node", "vec"), "vec", "left")
    joined = joined.where("copies > 1 or links > 0").select(
        "label", "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec").alias("component")
    )
    found = keyed.join(joined, ["label", "key"]).select(F.col("vec").alias("of"), "links", "component")
    component = F.coalesce("component", vec_id)
    return vectors.select(vec_id).join(found, F.col(vec_id) == F.col("of"), "left").select(
        vec_id, F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col(vec_id)).alias("kept")
    )


def deduplicated_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings with their near duplicates of the same label."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
