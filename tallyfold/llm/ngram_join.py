"""Exact similarity join of texts on their word n-grams, by vertical partitioning.

Each text is the set of its distinct word n-grams; two texts link when the
Jaccard similarity of their sets reaches a threshold. N-grams have a global
order (their 64-bit hash), which is cut into fragments, and a text's set is
cut with it:

1. *Candidates.* Similar sets differ in few n-grams. With more fragments than
   possible differences, at least one fragment must hold the same n-grams in
   both, so texts are matched on whole fragments instead of on single,
   possibly very frequent n-grams.
2. *Overlaps.* Candidates are compared in blocks of bounded size. The overlap
   of a pair is counted separately in each fragment and summed.
3. *Classes.* Links are joined to connected components.

Equal sets are collapsed first and compared once. Within a group of texts that
share a fragment, each is first compared with one centre only. Just where that
leaves a group in several classes, its other pairs are considered too, so that
no link is lost: block by block on outlines of a few hundred bytes, which show
how many fragments differ at least, and then exactly where these leave a link
possible.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.components import connected_components
from tallyfold.llm.marks import marked, marks
from tallyfold.llm.words import mix, shingle_set, text_bytes
from tallyfold.plans.workspace import stored
from tallyfold.sources.tables import read_table

# N-grams that the texts of one compared unit have at most (more only where one text has more).
BLOCK_SHINGLES = 400_000
# Signatures carry their size level in this many low bits.
LEVEL_BITS = 7
# Bits of the short form in which signatures are moved to find repeated ones; texts with equal short forms only are told apart later.
SHORT_BITS = 40
# Columns of the incidence matrices that are multiplied for one fragment.
FRAGMENT_SHINGLES = 4_096


@dataclass(frozen=True)
class Similarity:
    """Texts link when ``den * |intersection| >= num * |union|`` over their n-gram sets."""

    ngram: int = 5
    num: int = 4
    den: int = 5

    def level_bounds(self) -> np.ndarray:
        """Smallest set size of each size level; linked sets are in the same or neighbouring levels."""
        growth = max(1.3, 1.05 * self.den / self.num)
        bounds = [1]
        while bounds[-1] < 2**40:
            bounds.append(int(bounds[-1] * growth) + 1)
        return np.array(bounds)

    def most_apart(self, sizes: int) -> int:
        """Size of the symmetric difference of two linked sets, at most, given the sum of their sizes."""
        return (self.den - self.num) * sizes // (self.den + self.num)


class Fragments:
    """Cuts n-gram sets into fragments so that linked sets agree on at least one of them."""

    def __init__(self, rule: Similarity) -> None:
        self.rule = rule
        self.bounds = rule.level_bounds()

    def levels(self, size: int) -> list[int]:
        """The set's own level, and the next one if it can link with a set there."""
        level = int(np.searchsorted(self.bounds, size, side="right")) - 1
        near_next = self.rule.den * size >= self.rule.num * int(self.bounds[level + 1])
        return [level, level + 1] if near_next else [level]

    def differ(self, level: int) -> int:
        """How many n-grams two linked sets that share this level can have apart from each other."""
        return self.rule.most_apart(2 * (int(self.bounds[level + 1]) - 1))

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Keys of which linked sets share at least one; ``shingles`` are sorted and distinct."""
        keys = [self._level_keys(shingles, level) for level in self.levels(len(shingles))] if len(shingles) else []
        return np.concatenate([np.empty(0, np.uint64), *keys])

    def _level_keys(self, shingles: np.ndarray, level: int) -> np.ndarray:
        """Keys at one size level.

        Two linked sets of this level are at most ``differ`` n-grams apart,
        so of ``differ + 1 + spare`` fragments at least ``1 + spare`` are the
        same in both. A set with more than ``spare`` empty fragments could
        agree with another on empty ones only; such sets also get the keys
        of a prefix filter, which linked sets share in any case.
        """
        num, den = self.rule.num, self.rule.den
        differ, low = self.differ(level), int(self.bounds[max(level - 1, 0)])
        spare = min(int(np.ceil(2 * (differ + 1) * np.exp(-low / (differ + 1)))), 2 + differ // 4) if differ else 0
        count = differ + 1 + spare
        fragment, starts = _cut(shingles, count)
        keys = mix(np.add.reduceat(mix(shingles), starts) + mix(fragment[starts]))
        if count - len(starts) > spare:
            prefix = len(shingles) - -(-num * len(shingles) // den) + 1
            keys = np.r_[keys, mix(~shingles[:prefix])]
        return (keys << np.uint64(LEVEL_BITS)) | np.uint64(level)

    def outline(self, shingles: np.ndarray, level: int) -> bytes:
        """One byte for each of many small fragments; sets whose bytes differ there differ in that fragment."""
        count = 4 * self.differ(level) + 1
        fragment, starts = _cut(shingles, count)
        out = np.zeros(count, np.uint8)
        out[fragment[starts].astype(np.int64)] = mix(np.add.reduceat(mix(shingles), starts)) >> np.uint64(56)
        return out.tobytes()


def _cut(shingles: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram's fragment, of ``count`` equal ranges of the hash order, and where fragments start."""
    fragment = ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    return fragment, np.flatnonzero(np.r_[True, fragment[1:] != fragment[:-1]])


def shingle_sketches(docs: DataFrame, rule: Similarity) -> DataFrame:
    """``doc, n_shingles, set_key`` for each row of ``doc, text``: the size of its n-gram set, and a key that equal sets share."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingle_set(value, rule.ngram) for value in text_bytes(batch.column(1)))
            found = [(len(s), xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None) for s in sets]
            sizes, keys = pa.array([n for n, _ in found], pa.int64()), pa.array([k for _, k in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, keys], names=["doc", "n_shingles", "set_key"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "text").mapInArrow(sketch, f"doc {kind}, n_shingles bigint, set_key binary")


def shingle_signatures(docs: DataFrame, rule: Similarity) -> DataFrame:
    """``signature, doc, n`` for each fragment key of each row of ``doc, text``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = Fragments(rule)
        for batch in batches:
            sets = [shingle_set(value, rule.ngram) for value in text_bytes(batch.column(1))]
            keys = [pa.array(fragments.signatures(s).view(np.int64)) for s in sets]
            signatures = pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)], dtype=np.int32), pa.concat_arrays(keys)) if keys else pa.array([], pa.list_(pa.int64()))
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, signatures], names=["doc", "n", "signatures"])

    kind = docs.schema["doc"].dataType.simpleString()
    signed = docs.select("doc", "text").mapInArrow(sign, f"doc {kind}, n bigint, signatures array<bigint>")
    return signed.select(F.explode("signatures").alias("signature"), "doc", "n")


def outlined_texts(docs: DataFrame, rule: Similarity) -> DataFrame:
    """``doc, text`` (as bytes), ``n`` (size of its n-gram set) and ``outlines`` by level for each row of ``doc, text``."""

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = Fragments(rule)
        for batch in batches:
            sets = [shingle_set(value, rule.ngram) for value in text_bytes(batch.column(1))]
            # A text without n-grams only gets here by chance, with another one's mark.
            levels = [fragments.levels(len(s)) if len(s) else [] for s in sets]
            outlines = [[(level, fragments.outline(s, level)) for level in own] for s, own in zip(sets, levels)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1).cast(pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(outlines, pa.map_(pa.int64(), pa.binary())),
                ],
                names=["doc", "text", "n", "outlines"],
            )

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "text").mapInArrow(
        outline, f"doc {kind}, text binary, n bigint, outlines map<bigint, binary>"
    )


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common n-grams of each pair of sets, counted fragment by fragment and summed."""
    total = np.zeros((len(left), len(right)), np.int64)

    def flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])

    (a, a_row), (b, b_row) = flat(left), flat(right)
    common = np.intersect1d(a, b)
    for start in range(0, len(common), FRAGMENT_SHINGLES):
        fragment = common[start : start + FRAGMENT_SHINGLES]
        sides = []
        for values, rows, count in ((a, a_row, len(left)), (b, b_row, len(right))):
            column = np.searchsorted(fragment, values)
            column[column == len(fragment)] = 0
            here = fragment[column] == values
            side = np.zeros((count, len(fragment)), np.float32)
            side[rows[here], column[here]] = 1
            sides.append(side)
        total += (sides[0] @ sides[1].T).astype(np.int64)
    return total


def linked_pairs(pairs: DataFrame, texts: DataFrame, rule: Similarity) -> DataFrame:
    """``a, b`` for those of the pairs ``centre, doc`` that link.

    A centre is compared with its partners in units of bounded size. Texts are
    moved there, not their n-gram sets, which take several times the space.
    """
    sizes = texts.select("doc", "n")
    parts = pairs.join(sizes, "doc").groupBy("centre").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts"))
    partners = pairs.join(parts, "centre").select("centre", F.expr("pmod(xxhash64(doc), parts)").alias("part"), "doc")
    centres = partners.select("centre", "part", F.col("centre").alias("doc")).distinct()
    kind = texts.schema["doc"].dataType.simpleString()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        central = (rows["doc"] == rows["centre"]).to_numpy()
        sets = [shingle_set(bytes(text), rule.ngram) for text in rows["text"]]
        centre, others = sets[int(np.argmax(central))], [s for s, c in zip(sets, central) if not c]
        common = overlaps([centre], others)[0]
        union = len(centre) + np.array([len(s) for s in others]) - common
        linked = rows[~central][rule.den * common >= rule.num * union]
        return linked[["centre", "doc"]].set_axis(["a", "b"], axis=1)

    units = centres.unionByName(partners).join(texts.select("doc", "text"), "doc")
    return units.groupBy("centre", "part").applyInPandas(compare, f"a {kind}, b {kind}")


def near_duplicate_classes(
    docs: DataFrame, rule: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id reachable by links, the row's own id
    included. A null text, an empty text and one of white space only have no
    n-grams and link with nothing, not even with each other. Repeated texts
    are one set and always link. ``doc_id`` must be an integer without nulls
    or repeats; other columns of ``docs`` are ignored, whatever their names.
    An empty table gives an empty result.
    """
    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    sketches = stored(shingle_sketches(texts, rule), "sketches")
    sets = stored(sketches.where("set_key is not null").groupBy("set_key").agg(F.min("doc").alias("doc")), "sets")
    # One text of each set; a few others that slip through change nothing, as they link with it.
    # Texts stay where they are: a few that aren't involved do no harm.
    firsts = marked(texts, marks(sets, "doc"), "doc").where("__marked")
    members = stored(_groups(shingle_signatures(firsts, rule)), "groups")
    involved = marked(texts, marks(members.select("doc").distinct(), "doc"), "doc").where("__marked")
    involved = stored(outlined_texts(involved, rule), "involved-texts")

    to_centre = members.where("doc != centre").select("centre", "doc").distinct()
    found = stored(linked_pairs(to_centre, involved, rule), "centre-links")
    others = stored(_other_pairs(members, connected_components(found), involved, rule), "other-pairs")
    classes = connected_components(stored(found.unionByName(linked_pairs(others, involved, rule)), "links"))

    roots = sets.select("set_key", "doc").join(classes.withColumnRenamed("node", "doc"), "doc", "left")
    roots = roots.select("set_key", F.coalesce("component", "doc").alias("component_id"))
    return sketches.join(roots, "set_key", "left").select(
        F.col("doc").alias(doc_id), "n_shingles", F.coalesce("component_id", "doc").alias("component_id")
    )


def _groups(keyed: DataFrame) -> DataFrame:
    """``signature, centre, doc, n`` for those of the rows ``signature, doc, n`` whose fragment another text has too.

    Most fragments are in one text only. To find the others, nothing but a
    short form of each signature is moved; signatures are computed again
    afterwards, which takes less space than keeping them all.
    """
    short = F.expr(f"pmod(xxhash64(signature), {1 << SHORT_BITS})").alias("short")
    repeated = stored(keyed.select(short).groupBy("short").count().where("count > 1").select("short"), "repeated-fragments")
    likely = marked(keyed.select("*", short), marks(repeated, "short"), "short").where("__marked")
    likely = stored(likely.select("signature", "doc", "n"), "shared-fragments")
    shared = likely.groupBy("signature").agg(F.min("doc").alias("centre"), F.max("doc").alias("last"))
    return likely.join(shared.where("centre != last").select("signature", "centre"), "signature")


def _other_pairs(members: DataFrame, classes: DataFrame, texts: DataFrame, rule: Similarity) -> DataFrame:
    """Pairs ``centre, doc`` that may link, from groups that are still in several classes.

    A group's centre has been compared with all others. Groups with the same
    members are treated once. A large group is cut into parts, and each unit
    holds two of them.
    """
    placed = members.join(classes.withColumnRenamed("node", "doc"), "doc", "left").where("doc != centre")
    placed = placed.select("signature", "doc", "n", F.coalesce("component", "doc").alias("class_id"))
    groups = placed.groupBy("signature").agg(
        F.min("class_id").alias("low"),
        F.max("class_id").alias("high"),
        F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts"),
        F.count("*").alias("docs"),
        F.bit_xor(F.xxhash64("doc")).alias("same"),
        F.bit_xor(F.xxhash64("doc", "n")).alias("same_too"),
    )
    groups = groups.where("low != high").groupBy("docs", "same", "same_too").agg(
        F.min("signature").alias("signature"), F.min_by("parts", "signature").alias("parts")
    )
    cut = placed.join(groups.select("signature", "parts"), "signature").select(
        "doc",
        "n",
        "class_id",
        F.col("signature").alias("unit"),
        F.expr("pmod(xxhash64(doc), parts)").alias("own"),
        F.explode(F.expr("sequence(0, parts - 1)")).alias("partner"),
    )
    level = F.col("unit").bitwiseAND(F.lit(2**LEVEL_BITS - 1))
    units = cut.join(texts.select("doc", "outlines"), "doc").select(
        "unit",
        F.least("own", "partner").alias("low"),
        F.greatest("own", "partner").alias("high"),
        "own",
        "doc",
        "n",
        "class_id",
        F.col("outlines")[level].alias("outline"),
    )
    kind = texts.schema["doc"].dataType.simpleString()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        whole = rows["low"].iloc[0] == rows["high"].iloc[0]
        left = rows if whole else rows[rows["own"] == rows["low"]]
        right = rows if whole else rows[rows["own"] == rows["high"]]
        outlines = np.stack([np.frombuffer(x, np.uint8) for x in right["outline"]]) if len(right) else None
        docs, sizes, placed_in = (right[c].to_numpy() for c in ("doc", "n", "class_id"))
        found = []
        for doc, size, class_id, outline in zip(left["doc"], left["n"], left["class_id"], left["outline"]):
            if outlines is None:
                break
            apart = (outlines != np.frombuffer(outline, np.uint8)).sum(axis=1)
            near = (apart <= rule.most_apart(size + sizes)) & (placed_in != class_id)
            found += [(min(doc, other), max(doc, other)) for other in docs[near]]
        return pd.DataFrame(found, columns=["centre", "doc"]).drop_duplicates()

    return units.groupBy("unit", "low", "high").applyInPandas(compare, f"centre {kind}, doc {kind}").distinct()


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents whose sets of three-word shingles agree to nine tenths."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"), Similarity(ngram=3, num=9, den=10))
